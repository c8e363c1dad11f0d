"""Test operators and reports on small inputs with hand-computed results."""

from datetime import date

from postlens import schema
from postlens.operators import authors, backfill, crawls, enrichment
from postlens.operators.collection import CollectionRules
from postlens.reports import conversations, sentiment, volume
from tests.helpers import (
    at,
    entry,
    make_df,
    page,
    collect_sorted_rows,
    make_stored_posts,
)

SENTIMENT_DDL = (
    f"company STRING, {schema.CREATED_AT} TIMESTAMP, {schema.SENTIMENT_FIELDS}"
)


def test_detects_stall_at_every_third_repeat(spark):
    last_ids = [9, 7, None, 7, None, 7, 7, 7, 5]
    page_rows = [
        page(n, [entry(last_id), entry(1, lang="hi")])
        for n, last_id in enumerate(last_ids, 1)
    ]
    tails = crawls.page_tails(
        make_df(spark, page_rows * 2, schema.SEARCH_PAGES_SCHEMA), CollectionRules()
    )
    assert collect_sorted_rows(
        crawls.detect_stalls(tails).where("stalled"), "page_no"
    ) == [(5,), (8,)]


def test_crawl_yield_includes_crawls_without_new_posts(spark):
    page_rows = [
        page(1, [entry(1), entry(2), None], "early"),
        page(4, [entry(2)], "early"),
        page(5, [entry(1), entry(2), entry(None)], "late"),
        page(1, None, "empty"),
    ]
    pages = make_df(spark, page_rows, schema.SEARCH_PAGES_SCHEMA)
    assert collect_sorted_rows(
        crawls.compute_crawl_yield(pages, make_stored_posts(spark, [{"id": 1}]))
    ) == [
        ("early", 2, 2, 3, 2, 1),
        ("empty", 1, 0, 0, 0, 0),
        ("late", 1, 0, 3, 2, 0),
    ]


def test_backfill_uses_initial_cursor_for_company_without_posts(spark):
    companies = make_df(
        spark, [("acme", "Acme"), ("new", "New Co")], schema.COMPANIES_SCHEMA
    )
    posts = make_stored_posts(
        spark, [{schema.CREATED_AT: at(days=days)} for days in (0, -61)]
    )
    assert collect_sorted_rows(
        backfill.backfill_requests(posts, companies), "next_search", "fallback_day"
    ) == [
        ("Acme until:2024-03-01", "2024-02-29"),
        ("New Co until:2024-12-31", "2024-12-30"),
    ]


def test_only_attach_sentiment_fans_out_on_duplicate_ids(spark):
    posts = make_stored_posts(
        spark, [{"id": post_id} for post_id in (1, 2, 2, 3, None)]
    )
    sentiment_rows = [
        (n, "acme", post_id, "Neutral", 0.0)
        for n, post_id in enumerate([1, 2, 2, 4, None])
    ]
    sentiments = make_df(spark, sentiment_rows, schema.SENTIMENTS_SCHEMA)

    def collect_ids(join_fn):
        return [
            post_id
            for (post_id,) in collect_sorted_rows(join_fn(posts, sentiments), "id")
        ]

    assert collect_ids(enrichment.attach_sentiment) == [None, 1, 2, 2, 2, 2, 3]
    assert collect_ids(enrichment.keep_scored) == [1, 2, 2]
    assert collect_ids(enrichment.merge_sentiments) == [1, 2, 4]
    assert collect_ids(enrichment.sentiments_per_post) == [1, 2, 3]


def test_reused_handle_starts_new_validity_period(spark):
    handles = ["ana", "ana", "Ana", None, "ana"]
    rows = [
        {"user_id": 7, "username": handle, schema.CREATED_AT: at(days=day)}
        for day, handle in enumerate(handles)
    ]
    assert collect_sorted_rows(
        authors.build_handle_history(make_stored_posts(spark, rows))
    ) == [
        (7, 1, "ana", at(), at(days=2)),
        (7, 2, "Ana", at(days=2), at(days=4)),
        (7, 3, "ana", at(days=4), None),
    ]


def test_shared_audience_includes_pairs_without_overlap(spark):
    rows = [
        {"company": "a", "user_id": 1, "id": 1},
        {"company": "a", "user_id": 2},
        {"company": "b", "user_id": 1, "id": 1},
        {"company": "c"},
        {"company": "D"},
    ]
    pairs = collect_sorted_rows(volume.shared_audience(make_stored_posts(spark, rows)))
    assert len(pairs) == 6
    assert {("a", "b", 1, 1, 0.5), ("a", "c", 0, 0, 0.0), ("D", "c", 0, 0, None)} < set(
        pairs
    )


def test_sentiment_trend_fills_date_gaps(spark):
    rows = [
        ("acme", at(), "Positivo", 1.0),
        *[("acme", at(days=3), "Negativo", -0.5)] * 2,
    ]
    assert collect_sorted_rows(
        sentiment.sentiment_trend(make_df(spark, rows, SENTIMENT_DDL), days=2)
    ) == [
        ("acme", date(2024, 5, 1), 1, 1, 1.0, 1.0),
        ("acme", date(2024, 5, 2), 0, 1, 1.0, 1.0),
        ("acme", date(2024, 5, 3), 0, 0, None, None),
        ("acme", date(2024, 5, 4), 2, 2, -0.5, -1.0),
    ]


def test_spike_must_exceed_three_times_baseline(spark):
    topics_by_day = {0: [None] * 56, 28: [1] * 6, 29: [None, None, None, 9, 4]}
    rows = [
        ("acme", at(days=day), "Negativo", -1.0, topic)
        for day, topics in topics_by_day.items()
        for topic in topics
    ]
    posts = make_df(spark, rows, f"{SENTIMENT_DDL}, id_tema_conversacion BIGINT")
    assert collect_sorted_rows(sentiment.negative_spikes(posts)) == [
        ("acme", date(2024, 5, 1), 56, 0.0, None),
        ("acme", date(2024, 5, 30), 5, 6 / 28, 4),
    ]


def test_response_time_uses_first_official_reply_not_before_post(spark):
    def make_post(post_id, user_id, seconds, parent_id=None):
        created_at = {schema.CREATED_AT: at(seconds=seconds)}
        return {
            "id": post_id,
            "user_id": user_id,
            "in_reply_to": parent_id,
            **created_at,
        }

    user_posts = [
        make_post(1, 7, 0),
        make_post(2, 7, 0),
        make_post(3, 7, 0),
        make_post(4, 8, 1, parent_id=3),
    ]
    official_replies = [
        make_post(5, 1, -9, 1),
        make_post(6, 1, 10, 1),
        make_post(7, 1, 99, 1),
        make_post(8, 1, 15, 2),
    ]
    companies = make_df(spark, [("acme", "Acme", 1)], schema.COMPANIES_SCHEMA)
    posts = make_stored_posts(spark, user_posts + official_replies)
    report = conversations.official_response_times(posts, companies)
    assert collect_sorted_rows(report) == [("acme", "2024-05", 4, 2, 12.5)]
