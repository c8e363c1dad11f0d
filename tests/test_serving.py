"""Test publishing to the Spark catalog and to a JDBC database.

The JDBC tests use the Derby library bundled with Spark, running in memory in the test JVM.
"""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from postlens.operators.audits import IntegrityError
from postlens.operators.relational import ServingModel
from postlens.plans import publish
from postlens.queries import serving
from postlens.queries.inputs import Inputs
from postlens.sources.jdbc import JdbcStore
from postlens.sources.serving import CatalogStore
from tests.helpers import (
    failing,
    get_file_mtimes,
    make_df,
    keyword_classifier,
    killed_after,
    explain_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    make_stored_posts,
)

DDL = "company STRING, id BIGINT, Sentimiento STRING"
TABLE = publish.SERVING_TABLE
EXISTING_ROWS = [("acme", 1, "old"), ("acme", 2, "old"), ("it's", 1, None)]


def in_memory_database(spark):
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture(params=["catalog", "jdbc"])
def store(request, spark, layout):
    use_catalog = request.param == "catalog"
    serving_store = (
        CatalogStore(spark, layout.serving)
        if use_catalog
        else in_memory_database(spark)
    )
    assert not serving_store.exists(TABLE)
    serving_store.replace(TABLE, make_df(spark, EXISTING_ROWS, DDL))
    return serving_store


def test_overwrite_is_idempotent_and_replaces_only_selected_companies(spark, store):
    for _ in range(2):
        result_df = publish.write_serving_rows(
            make_df(spark, [("acme", 3, "new")], DDL), store, ["acme"]
        )
    assert collect_sorted_rows(result_df) == [("acme", 3, "new"), EXISTING_ROWS[2]]
    store.replace(TABLE, make_df(spark, [], DDL), ["it's"])
    assert collect_sorted_rows(store.read(TABLE)) == [("acme", 3, "new")]


def test_append_is_idempotent_and_inserts_only_new_posts(spark, store):
    df = make_df(spark, [("acme", 2, "new"), ("zeta", 2, "new")], DDL)
    for _ in range(2):
        result_df = publish.write_serving_rows(df, store, mode="append")
    assert collect_sorted_rows(result_df) == [*EXISTING_ROWS, ("zeta", 2, "new")]


def test_merge_and_replace_can_run_in_sequence(spark, store):
    for _ in range(2):
        store.merge(TABLE, make_df(spark, [("acme", 2, None), ("zeta", 1, "new")], DDL))
    assert collect_sorted_rows(store.read(TABLE)) == [
        EXISTING_ROWS[0],
        ("acme", 2, None),
        EXISTING_ROWS[2],
        ("zeta", 1, "new"),
    ]
    store.replace(TABLE, make_df(spark, [("acme", 3, "new")], DDL), ["acme", "zeta"])
    assert collect_sorted_rows(store.read(TABLE)) == [
        ("acme", 3, "new"),
        EXISTING_ROWS[2],
    ]
    store.replace(TABLE, make_df(spark, EXISTING_ROWS, DDL))
    assert collect_sorted_rows(store.read(TABLE)) == EXISTING_ROWS


def test_schema_change_requires_full_overwrite(spark, layout):
    store = CatalogStore(spark, layout.serving)
    store.replace(TABLE, make_df(spark, EXISTING_ROWS, DDL))
    extra_column_df = make_df(spark, [("", 1, "new", "pay")], f"{DDL}, topic STRING")
    with pytest.raises(ValueError, match="other columns"):
        store.replace(TABLE, extra_column_df, [""])
    with pytest.raises(ValueError, match="other columns"):
        store.append(TABLE, extra_column_df)
    store.replace(TABLE, extra_column_df)
    assert collect_sorted_rows(store.read(TABLE)) == collect_sorted_rows(
        extra_column_df
    )


def test_rejected_or_failed_write_preserves_existing_rows(spark, store):
    df = make_df(spark, [("acme", 5, "new")], DDL)
    with pytest.raises(FileExistsError):
        publish.write_serving_rows(df, store, mode="error")
    with pytest.raises(ValueError, match="write mode"):
        publish.write_serving_rows(df, store, mode="merge")
    with pytest.raises(ValueError, match="plain SQL name"):
        store.replace("posts; DROP TABLE x", df)
    for invalid_df in (df.union(df), make_df(spark, [("acme", None, "new")], DDL)):
        with pytest.raises(IntegrityError):
            publish.write_serving_rows(invalid_df, store)
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(TABLE, failing(df))
    assert collect_sorted_rows(store.read(TABLE)) == EXISTING_ROWS


def test_republish_replaces_one_company_only_on_success(spark, layout, store):
    def republish(*texts):
        rows = [
            {"id": post_id, "text": text} for post_id, text in enumerate(texts, start=2)
        ]
        posts = make_stored_posts(
            spark, [*rows, {"company": "it's", "id": 1, "text": "crash"}]
        )
        return publish.republish_company(
            posts, layout, store, "acme", keyword_classifier()
        )

    with pytest.raises(Exception, match="made-up breakdown"):
        republish("good", "crash")
    assert collect_sorted_rows(store.read(TABLE)) == EXISTING_ROWS
    assert collect_sorted_rows(republish("", "bad")) == [
        ("acme", 3, "Negativo"),
        EXISTING_ROWS[2],
    ]


@pytest.mark.parametrize(
    "ddl", [DDL, DDL.replace("company", "name")], ids=["by company", "whole"]
)
def test_crash_during_swap_preserves_existing_rows(spark, layout, ddl):
    store = CatalogStore(spark, layout.serving)
    store.replace(TABLE, make_df(spark, EXISTING_ROWS, ddl))
    with killed_after(renames=1):
        store.replace(TABLE, make_df(spark, [("acme", 5, "new")], ddl))
    assert collect_sorted_rows(store.read(TABLE)) == EXISTING_ROWS


def test_new_catalog_store_registers_tables_from_existing_files(spark, layout):
    CatalogStore(spark, layout.serving).replace(
        TABLE, make_df(spark, [("007", 1, "x")], DDL)
    )
    new_store = CatalogStore(spark, layout.serving, f"later_{uuid.uuid4().hex}")
    assert collect_sorted_rows(new_store.read(TABLE)) == [("007", 1, "x")]
    assert new_store.database in explain_plan(new_store.read(TABLE))
    assert collect_sorted_rows(
        spark.sql(f"SELECT id FROM {new_store.database}.{TABLE}")
    ) == [(1,)]


def test_duplicates_from_task_retry_are_not_published(spark, monkeypatch):
    store = in_memory_database(spark)
    original_create = JdbcStore._create
    store.replace(TABLE, make_df(spark, EXISTING_ROWS, DDL))
    monkeypatch.setattr(
        JdbcStore,
        "_create",
        lambda db, name, df: original_create(db, name, df.union(df)),
    )
    with pytest.raises(RuntimeError, match="repeated rows"):
        store.replace(TABLE, make_df(spark, [("acme", 5, "new")], DDL))
    assert collect_sorted_rows(store.read(TABLE)) == EXISTING_ROWS


def test_enrichment_rerun_rewrites_only_selected_partitions(spark, layout, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    publish.enrich_companies(inputs["posts"], inputs.assignments(), layout)
    mtimes_before = get_file_mtimes(layout.table("processed"))
    publish.enrich_companies(inputs["posts"], inputs.assignments(), layout, ["tavenor"])

    changed_files = (
        mtimes_before.items() ^ get_file_mtimes(layout.table("processed")).items()
    )
    assert {path.partition("/")[0] for path, _ in changed_files} == {"company=tavenor"}
    assert (
        publish.get_processed_table(spark, layout).read().count()
        == inputs["posts"].count()
    )


def test_serving_model_load_is_valid_and_idempotent(spark, layout, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    store = CatalogStore(spark, layout.serving)
    posts = inputs["posts"]
    table_names = list(ServingModel.__annotations__)

    def load_tables():
        publish.load_serving_model(
            posts, inputs.sentiments(), inputs.assignments(), layout, store
        )
        return {name: collect_sorted_rows(store.read(name)) for name in table_names}

    tables = load_tables()
    assert load_tables() == tables
    [expected_counts] = fetch_sql_rows(
        awkward_dir,
        """SELECT count(DISTINCT user_id), (SELECT count(*) FROM locations),
                  (SELECT count(*) FROM topics), (SELECT count(*) FROM all_sentiments),
                  (SELECT count(*) FROM current_posts), count(*) - count(id)
           FROM posts""",
    )
    quarantined_count = spark.read.parquet(layout.rejects("serving_model")).count()
    assert (*map(len, tables.values()), quarantined_count) == expected_counts

    model = ServingModel(**{name: store.read(name) for name in table_names})
    with pytest.raises(IntegrityError, match="unknown author"):
        replace(model, users=model.users.where(col("id") != 1)).validate()
    with pytest.raises(IntegrityError, match="ubicaciones: null or repeated key"):
        replace(
            model, ubicaciones=model.ubicaciones.union(model.ubicaciones)
        ).validate()
