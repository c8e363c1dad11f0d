"""Compare each query with its reference SQL, if any, on regular, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postlens.queries import available_queries
from postlens.queries.specifications import get_reference_sql
from tests.conftest import LARGE_DATA_CONF
from tests.helpers import assert_same_table, run_sql

QUERIES_WITH_SPEC = [
    query for query in available_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SPEC = [
    query for query in available_queries().values() if not get_reference_sql(query)
]

# The edge-case archive also exercises large-data plans and a time zone with midnight DST changes.
SPARK_CONF_BY_DATASET = {
    "awkward_dir": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/Santiago"}
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's query. The jobs are small, so run them concurrently."""

    def run_query(query, archive_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return query(session, archive_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["archive"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, archive): pool.submit(
            run_query,
            query,
            request.getfixturevalue(archive),
            SPARK_CONF_BY_DATASET.get(archive, {}),
        )
        for query, archive in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_query_matches_reference_sql(request, results, query, archive):
    expected = run_sql(request.getfixturevalue(archive), get_reference_sql(query))
    assert expected.num_rows > 0 or archive == "empty_dir"
    assert_same_table(results[query, archive].result(), expected)


@pytest.mark.parametrize("archive", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SPEC)
def test_empty_archive_returns_no_rows(results, query, archive):
    assert results[query, archive].result().num_rows == 0
