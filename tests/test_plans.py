"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from postlens.operators.collection import ingest_posts
from postlens.operators.search import get_latest_posts
from postlens.queries import available_queries, collection, raw_files, reports
from postlens.queries.inputs import COLLECTION_RULES, Inputs
from tests.helpers import explain_plan

REPORT_QUERIES = [
    query
    for query in available_queries().values()
    if query.__module__ == reports.__name__
]
TEXT_REPORT_QUERIES = (
    reports.most_seen_negative_posts,
    reports.sentiment_words,
    reports.top_mentions,
)


@pytest.fixture(autouse=True)
def unabridged_plans(configure, as_if_large):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_ingest_and_audit_avoid_shuffles_and_python_udfs(spark, data_dir):
    ingested_df = ingest_posts(
        Inputs(spark, data_dir)["search_pages"], COLLECTION_RULES
    )
    for df in (ingested_df, raw_files.audit_null_ids(spark, data_dir)):
        assert not re.search("Exchange|Python", explain_plan(df))


def test_search_is_single_scan_with_timestamp_predicate_pushdown(spark, data_dir):
    plan = explain_plan(collection.search_posts(spark, data_dir))
    assert "LessThan(created_at_datetime" in plan
    assert not re.search("Exchange|Join", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    latest_df = get_latest_posts(Inputs(spark, data_dir).current_posts())
    assert re.search("WindowGroupLimit.*Partial", explain_plan(latest_df))


@pytest.mark.parametrize(
    "query", [collection.latest_posts, reports.most_seen_negative_posts]
)
def test_top_n_fetches_text_without_shuffle(spark, data_dir, query):
    plan = explain_plan(query(spark, data_dir))
    assert "text:string" in plan and "hashpartitioning" not in plan


def test_stall_detection_second_scan_does_not_recompute_first(spark, data_dir):
    assert (
        len(
            re.findall(
                r"\bExchange", explain_plan(collection.detect_stalls(spark, data_dir))
            )
        )
        == 3
    )


def test_crawl_yield_prunes_text_column(spark, data_dir):
    assert "text:string" not in explain_plan(collection.crawl_yield(spark, data_dir))


@pytest.mark.parametrize("query", REPORT_QUERIES)
def test_reports_use_equi_joins_and_prune_unused_text_column(spark, data_dir, query):
    plan = explain_plan(query(spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert ("text:string" in plan) == (query in TEXT_REPORT_QUERIES)
