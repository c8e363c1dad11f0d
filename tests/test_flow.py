"""End-to-end batch and streaming tests, from landing pages to hand-computed dashboard metrics."""

from pathlib import Path
from unittest.mock import patch

import pytest

from postlens import schema
from postlens.operators.collection import CollectionRules
from postlens.operators.enrichment import Assignments
from postlens.plans import collect, end_to_end, publish, repair, score
from postlens.sources.archive import restore_pages
from postlens.sources.raw_csv import RawZone
from postlens.sources.serving import CatalogStore
from postlens.streaming import pages, runtime, serving
from tests.helpers import (
    assert_replay_is_idempotent,
    entry,
    make_df,
    sort_rows,
    keyword_classifier,
    page,
    collect_sorted_rows,
    make_stored_posts,
)

RULES = CollectionRules()
MAY = "2024-05-01 10:00:00+00:00"
# Post 1 is fetched three times; deduplication keeps the 30-view row. Posts 3 and 4 can't be scored.
SEARCH_PAGES = [
    page(
        1,
        [
            entry(1, "bad", view_count=10),
            entry(2, "bad", view_count=5),
            entry(3, "\U0001f600"),
        ],
    ),
    page(
        2,
        [entry(1, "good", view_count=30, created_at_datetime=MAY), entry(4, "reject")],
    ),
    page(3, [entry(1, "bad", view_count=20), entry(None, "good")]),
]
DASHBOARD_METRICS = [
    *(
        (subject, item, 1, 1, 30, 1.0)
        for subject, item in [("posts", "2024-05"), ("topics", "pay")]
    ),
    *((subject, "N/A", 1, 1, 5, -1.0) for subject in ("posts", "topics")),
    ("sentiments", "Positivo", 1, 1, 30, 1.0),
    ("sentiments", "Negativo", 1, 1, 5, -1.0),
    ("locations", "Sevilla", 2, 1, 35, 0.0),
]
EXPECTED_DASHBOARD = sort_rows(
    (company, *row) for company in ("acme", "ALL") for row in DASHBOARD_METRICS
)


@pytest.fixture
def assigned(spark):
    locations = [
        (1, "Sevilla", "España"),
        (2, "Córdoba", "España"),
        (3, "Córdoba", "Argentina"),
    ]
    return Assignments(
        make_df(
            spark,
            [(1, "acme", 1, 1), (2, "acme", 2, 1), (3, "acme", 3, 9)],
            schema.POST_LOCATIONS_SCHEMA,
        ),
        make_df(spark, [(1, "acme", 1, 1)], schema.POST_TOPICS_SCHEMA),
        make_df(spark, locations, schema.LOCATIONS_SCHEMA),
        make_df(spark, [(1, "pay")], schema.TOPICS_SCHEMA),
    )


@pytest.fixture
def store(spark, layout):
    return CatalogStore(spark, layout.serving)


def write_landing_pages(spark, layout, *page_rows):
    restore_pages(
        make_df(spark, page_rows, schema.SEARCH_PAGES_SCHEMA).coalesce(1),
        layout.landing,
    )


def test_dashboard_pipeline_runs_end_to_end_and_is_idempotent(
    spark, layout, store, assigned
):
    write_landing_pages(spark, layout, *SEARCH_PAGES)
    for _ in range(2):
        report = end_to_end.run_dashboard_pipeline(
            assigned, layout, store, RULES, keyword_classifier()
        )
        assert collect_sorted_rows(report) == EXPECTED_DASHBOARD
        assert collect_sorted_rows(
            spark.read.parquet(layout.rejects("scored_datasets")), "id"
        ) == [(3,), (4,)]


def test_pipeline_parses_raw_files_once_and_matches_standalone_enrichment(
    spark, layout, store, assigned
):
    edge_cases = [
        entry(5, "bad"),
        entry(5, "good"),
        entry(5, None, view_count=9),
        entry(6, ""),
        None,
    ]
    other_pages = [page(1, [entry(1)], "c2", ""), page(1, [], "c3", "idle")]
    write_landing_pages(
        spark, layout, *SEARCH_PAGES, *SEARCH_PAGES, page(4, edge_cases), *other_pages
    )
    with patch.object(
        RawZone, "fields", autospec=True, side_effect=RawZone.fields
    ) as parse_spy:
        end_to_end.run_dashboard_pipeline(
            assigned, layout, store, RULES, keyword_classifier()
        )
    assert parse_spy.call_count == 1 and not list(Path(layout.root).glob("_staging-*"))

    processed_df = publish.get_processed_table(spark, layout).read()
    expected_texts = [(1, "good"), (1, "hello"), (2, "bad"), (4, "reject"), (5, "good")]
    assert collect_sorted_rows(processed_df, "id", "text") == expected_texts
    pipeline_rows = collect_sorted_rows(processed_df)
    assert pipeline_rows == collect_sorted_rows(
        publish.enrich_datasets(assigned, layout, ["", "acme", "idle"])
    )


def test_batch_jobs_consume_streaming_ingestion_output(spark, layout, store, assigned):
    job = pages.collect_posts(
        runtime.stream_pages(spark, layout.landing), layout, RULES
    )
    for batch in (SEARCH_PAGES[:1], SEARCH_PAGES[1:]):
        write_landing_pages(spark, layout, *batch)
        job.catch_up()
    assert_replay_is_idempotent(job)
    assert collect.load_raw_posts(spark, layout, ["acme"]).count() == 7

    score.score_datasets(spark, layout, ["acme"], keyword_classifier())
    publish.enrich_datasets(assigned, layout, ["acme"])
    publish.publish_posts(spark, layout, store)
    assert (
        collect_sorted_rows(publish.refresh_dashboard(layout, store))
        == EXPECTED_DASHBOARD
    )


def test_streaming_job_updates_serving_table_incrementally(
    spark, layout, store, assigned
):
    text_counter = spark.sparkContext.accumulator(0)
    page_input = runtime.stream_pages(spark, layout.landing)
    job = serving.serve_posts(
        page_input, assigned, layout, store, RULES, keyword_classifier(text_counter, 1)
    )
    for page_input, expected_views in zip(SEARCH_PAGES, (10, 30, 30)):
        write_landing_pages(spark, layout, page_input)
        job.catch_up()
        serving_df = spark.sql(
            f"SELECT id, view_count FROM {store.database}.{publish.SERVING_TABLE}"
        )
        assert collect_sorted_rows(serving_df) == [(1, expected_views), (2, 5)]
    assert_replay_is_idempotent(job)

    assert (
        text_counter.value == 4
        and RawZone(spark, layout.raw).read(["acme"]).count() == 7
    )
    assert collect_sorted_rows(
        spark.read.parquet(layout.rejects(publish.SERVING_TABLE)), "id"
    ) == [(3,), (4,)]
    assert (
        collect_sorted_rows(publish.refresh_dashboard(layout, store))
        == EXPECTED_DASHBOARD
    )


def test_enrichment_uses_resolved_profile_locations(spark, layout, assigned):
    cases = {
        2: ("Córdoba, Argentina", 1, "assigned"),
        3: ("\U0001f4cd CÓRDOBA (españa)", 2, "resolved"),
        4: ("Córdoba", None, "ambiguous"),
        5: ("Cordoba", None, "unknown"),
        6: ("--", None, "missing"),
    }
    rows = [
        {"id": n, "text": "hello", "location": location}
        for n, (location, *_) in cases.items()
    ]
    RawZone(spark, layout.raw).replace(make_stored_posts(spark, rows))
    located_df = repair.locate_collected_posts(assigned, layout, ["acme"])
    assert collect_sorted_rows(located_df) == [
        ("acme", n, *expected) for n, expected in cases.items()
    ]
    enriched_df = publish.enrich_datasets(assigned, layout, ["acme"])
    assert collect_sorted_rows(enriched_df, "id", "location_id") == collect_sorted_rows(
        located_df, "id", "location_id"
    )


def test_rounded_parent_id_is_repaired_only_on_unique_match(spark, layout):
    id_1e18, id_2e18, id_3e18 = (n * 10**18 + 1 for n in (1, 2, 3))
    cases = [
        (1, "7", 7, "intact"),
        (2, "N/A", None, "none"),
        (3, "1e+18", id_1e18, "repaired"),
        (4, "2.0e+18", None, "ambiguous"),
        (5, "1E18", None, "unreadable"),
        (id_2e18, "2e+18", id_2e18 + 1, "repaired"),
        (id_3e18, "3e+18", None, "unmatched"),
    ]
    # Synthetic records with only the ID and parent ID populated.
    Path(layout.raw).mkdir(parents=True)
    Path(layout.raw, "acme.csv").write_text(
        "".join(f"**{c[0]}{'*' * 10}{c[1]}**\n" for c in cases)
    )
    known_posts = make_stored_posts(
        spark,
        [{"id": id_1e18}, {"id": id_2e18 + 1}, {"id": id_1e18 + 1, "company": "zeta"}],
    )

    repaired_df = repair.repair_parent_ids(known_posts, layout, ["acme"])
    assert collect_sorted_rows(repaired_df, "id", "in_reply_to", "parent_status") == [
        (n, *expected) for n, _, *expected in cases
    ]
    rejected_df = spark.read.parquet(layout.rejects("repaired_posts"))
    assert collect_sorted_rows(rejected_df, "id", "parent_field") == [
        (4, "2.0e+18"),
        (5, "1E18"),
        (id_3e18, "3e+18"),
    ]
