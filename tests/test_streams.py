"""Test streaming jobs after each input batch, across restarts and on interrupted-batch replay."""

import random
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import input_file_name

from postlens import schema
from postlens.operators.collection import CollectionRules
from postlens.operators.sessions import detect_author_bursts
from postlens.queries.streams import stream_unique_posts
from postlens.sources.archive import restore_pages
from postlens.streaming import bursts, pages, posts, runtime
from tests.conftest import LARGE_DATA_CONF
from tests.helpers import (
    assert_replay_is_idempotent,
    at,
    entry,
    make_df,
    keyword_classifier,
    page,
    response,
    collect_sorted_rows,
    fetch_sql_rows,
    make_stored_posts,
    written_plans,
)

RULES = CollectionRules()


class FileStreamSource:
    """A file-based streaming source with a helper for writing rows to its input directory."""

    def __init__(self, spark, input_dir, ddl):
        self._spark = spark
        self._folder = input_dir
        self._ddl = ddl
        if ddl == schema.SEARCH_PAGES_SCHEMA:
            self.stream = runtime.stream_pages(spark, input_dir)
        else:
            self.stream = runtime.stream_rows(spark, input_dir, ddl)

    def deliver(self, *rows):
        batch_df = make_df(
            self._spark, [{"company": "acme", **row} for row in rows], self._ddl
        )
        if self._ddl == schema.SEARCH_PAGES_SCHEMA:
            restore_pages(batch_df.coalesce(1), self._folder)
        else:
            batch_df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def landing(spark, layout):
    return FileStreamSource(spark, layout.landing, schema.SEARCH_PAGES_SCHEMA)


@pytest.fixture
def arrivals(spark, layout):
    return FileStreamSource(spark, layout.arrivals("posts"), schema.STORED_POSTS_SCHEMA)


def collect_stream_result(job, *columns):
    job.catch_up()
    return collect_sorted_rows(job.result(), *columns)


def entry_on_day(post_id, day):
    return entry(post_id, created_at_datetime=f"2024-01-{day:02} 10:00:00+00:00")


def post(row_no, post_id, **overrides):
    return {
        "row_no": row_no,
        "id": post_id,
        "user_id": 7,
        "created_at_datetime": at(),
        **overrides,
    }


def test_collects_pages_arriving_in_reverse_event_time_order(landing, layout):
    job = pages.collect_posts(landing.stream, layout, RULES)
    for page_no, day in enumerate([20, 10, 5], start=1):
        landing.deliver(page(page_no, [entry_on_day(page_no, day)]))
        assert len(collect_stream_result(job)) == page_no
    assert_replay_is_idempotent(job)


def test_deduplicates_posts_within_and_across_batches(landing, layout):
    job = pages.append_unique_posts(landing.stream, layout, RULES)
    landing.deliver(page(1, [entry_on_day(1, 20)] * 3))
    assert collect_stream_result(job, "id", "page_no") == [(1, 1)]
    landing.deliver(
        page(2, [entry_on_day(1, 20), entry_on_day(2, 1)]),
        page(3, [entry_on_day(1, 20)], "c2", "other"),
    )
    assert collect_stream_result(job, "id", "page_no") == [(1, 1), (1, 3), (2, 2)]
    assert_replay_is_idempotent(job)


def test_archive_replay_emits_one_source_row_per_post(spark, any_dir):
    actual_rows = collect_sorted_rows(stream_unique_posts(spark, any_dir))
    columns = "company, id, crawl_id, page_no, user_id, view_count"
    source_rows = fetch_sql_rows(
        any_dir, f"SELECT {columns} FROM collected WHERE id IS NOT NULL"
    )
    assert set(actual_rows) <= set(source_rows)
    assert [row[:2] for row in actual_rows] == sorted({row[:2] for row in source_rows})


def test_backfill_cursor_only_moves_backward(spark, landing, layout):
    companies = make_df(spark, [("acme", "Acme Co")], schema.COMPANIES_SCHEMA)
    job = pages.track_backfill_cursors(landing.stream, companies, layout, RULES)
    for page_no, (day, cursor_day) in enumerate([(10, "10"), (20, "10"), (5, "05")]):
        landing.deliver(page(page_no, [entry_on_day(page_no, day)]))
        assert collect_stream_result(job, "next_search") == [
            (f"Acme Co until:2024-01-{cursor_day}",)
        ]
    assert_replay_is_idempotent(job)


@pytest.mark.parametrize("lookup_values", [1000, 1], ids=["filtered log", "whole log"])
def test_late_page_updates_or_retracts_stall_alert(
    landing, layout, monkeypatch, lookup_values
):
    monkeypatch.setattr(runtime, "LOOKUP_VALUES", lookup_values)
    job = pages.stall_alerts(landing.stream, layout, RULES)
    crawl_ids = ("c1", "c2", "c3")
    landing.deliver(
        *(page(n, [entry(7)], crawl_id) for n in (1, 4, 5, 6) for crawl_id in crawl_ids)
    )
    assert collect_stream_result(job) == [(crawl_id, 6, 7) for crawl_id in crawl_ids]
    landing.deliver(page(2, []), page(3, [entry(8)], "c2"), page(6, [entry(7)]))
    assert collect_stream_result(job) == [("c1", 5, 7), ("c3", 6, 7)]
    assert_replay_is_idempotent(job)


def test_batch_log_adds_only_batch_id_column_for_large_batch_ids(spark, tmp_path):
    df = make_df(spark, [("c1",)], "crawl_id STRING")
    log = runtime.BatchLog(spark, str(tmp_path), df.schema, index="crawl_id")
    for batch_id in (999, 1000):
        log.add(df, batch_id)
    assert collect_sorted_rows(log.near(df)) == [("c1", 999), ("c1", 1000)]


def test_daily_sentiment_counts_duplicates_once(spark, arrivals, layout):
    job = posts.daily_sentiment(arrivals.stream, layout, keyword_classifier())
    arrivals.deliver(
        post(1, 1, text="good"), post(2, 1, text="good"), post(3, None, text="good")
    )
    assert collect_stream_result(job, "Sentimiento", "posts") == [("Positivo", 1)]

    late_post = post(7, 3, text="bad", created_at_datetime=at(days=-121))
    arrivals.deliver(
        post(4, 1, text="good"), post(5, 2, text="good"), post(6, 4), late_post
    )
    arrivals.deliver(post(8, 5, text="reject"))
    assert collect_stream_result(job, "day", "Sentimiento", "posts") == [
        (date(2024, 1, 1), "Negativo", 1),
        (date(2024, 5, 1), "Positivo", 2),
    ]
    assert_replay_is_idempotent(job)
    assert collect_sorted_rows(
        spark.read.parquet(layout.rejects("daily_sentiment")), "row_no"
    ) == [(3,), (6,)]
    assert collect_sorted_rows(
        spark.read.parquet(layout.rejects("daily_scores")), "id"
    ) == [(5,)]


def test_upsert_ignores_stale_updates(spark, arrivals, layout):
    locations_df = make_df(
        spark, [(1, "acme", 1, 10), (2, "acme", 1, 11)], schema.POST_LOCATIONS_SCHEMA
    )
    job = posts.upsert_posts(
        arrivals.stream,
        locations_df,
        make_df(spark, [], schema.POST_TOPICS_SCHEMA),
        layout,
    )
    arrivals.deliver(post(9, None))
    assert collect_stream_result(job) == []
    arrivals.deliver(post(5, 1, text="later"), post(6, 2, text="earlier"))
    job.catch_up()
    arrivals.deliver(post(4, 1, text="earlier"), post(7, 2), post(8, None))
    assert collect_stream_result(job, "id", "text", "location_id") == [
        (1, "later", 11),
        (2, None, None),
    ]
    assert_replay_is_idempotent(job)
    assert collect_sorted_rows(
        spark.read.parquet(layout.rejects("enriched_posts")), "row_no"
    ) == [(8,), (9,)]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["by keys", "by range"])
def test_upsert_handles_duplicates_nulls_and_empty_batches(
    spark, arrivals, layout, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(posts, "BROADCAST_ROWS", broadcast_rows)
    locations = [
        (1, "acme", 1, 10),
        (2, "acme", 1, None),
        (3, "", 1, 12),
        (4, None, 2, 13),
    ]
    topics = [
        (1, "acme", 1, 20),
        (8, "acme", 2, 21),
        (9, "acme", 2, 22),
        (10, "acme", None, 23),
    ]
    assignment_dfs = make_df(spark, locations, schema.POST_LOCATIONS_SCHEMA), make_df(
        spark, topics, schema.POST_TOPICS_SCHEMA
    )
    job = posts.upsert_posts(arrivals.stream, *assignment_dfs, layout)
    batches = [
        [
            post(5, 1, text="twice"),
            post(5, 1, text="twice"),
            post(6, 2, text="between"),
        ],
        [],
        [
            post(7, 1),
            post(1, 1, company="", text=""),
            post(8, 2, company=None),
            post(2, 3),
        ],
    ]
    for rows in batches:
        arrivals.deliver(*rows)
        job.catch_up()
    columns = ("company", "id", "text", "location_id", "id_tema_conversacion")
    assert collect_sorted_rows(job.result(), *columns) == [
        ("", 1, "", 12, None),
        ("acme", 1, None, None, 20),
        ("acme", 2, "between", None, 22),
        ("acme", 3, None, None, None),
    ]
    assert_replay_is_idempotent(job)
    assert spark.read.parquet(layout.table("enriched_posts")).count() == 5


def test_upsert_shuffles_large_batch_only_once(
    spark, arrivals, layout, monkeypatch, configure
):
    configure({**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(posts, "BROADCAST_ROWS", 0)
    ddls = (schema.POST_LOCATIONS_SCHEMA, schema.POST_TOPICS_SCHEMA)
    assignment_dfs = (make_df(spark, [(1, "acme", 1, 10)], ddl) for ddl in ddls)
    job = posts.upsert_posts(arrivals.stream, *assignment_dfs, layout)
    arrivals.deliver(post(1, 1))
    job.catch_up()
    arrivals.deliver(post(2, 1), post(3, 2))
    with written_plans() as plans:
        job.catch_up()

    _, merge_plan = plans.values()
    # One shuffle each for the batch, the assignments and the target table.
    assert merge_plan.count("Exchange hashpartitioning") == 3
    [target_scan] = (line for line in merge_plan.splitlines() if "FileScan" in line)
    assert "LessThanOrEqual(id,2)" in target_scan and "text:string" not in target_scan


def test_joins_posts_and_responses_in_either_arrival_order(spark, arrivals, layout):
    responses = FileStreamSource(
        spark, layout.arrivals("model_outputs"), schema.MODEL_OUTPUTS_SCHEMA
    )
    job = posts.match_scores(arrivals.stream, responses.stream, layout)
    valid_response = response(1.0, 0.0, 0.0)

    arrivals.deliver(post(1, 1), post(2, None))
    responses.deliver(
        {"row_no": 11, "id": 2, "raw": valid_response},
        {"row_no": 12, "raw": valid_response},
    )
    assert collect_stream_result(job) == []
    arrivals.deliver(post(3, 2), post(4, 1))
    responses.deliver(
        {"row_no": 13, "id": 1, "raw": valid_response},
        {"row_no": 14, "id": 1, "raw": []},
    )
    assert collect_stream_result(job, "row_no", "output_row_no") == [
        (1, 13),
        (3, 11),
        (4, 13),
    ]
    assert_replay_is_idempotent(job)


def test_hot_key_in_later_batch_is_spread_across_tasks(
    spark, arrivals, layout, configure
):
    configure({**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "8"})
    responses = FileStreamSource(
        spark, layout.arrivals("model_outputs"), schema.MODEL_OUTPUTS_SCHEMA
    )
    job = posts.match_scores(arrivals.stream, responses.stream, layout)
    responses.deliver({"row_no": 1, "id": 1, "raw": response(1.0, 0.0, 0.0)})
    job.catch_up()
    arrivals.deliver(*(post(row_no, 1) for row_no in range(4000)))
    job.catch_up()
    rows_per_task = [
        n
        for (n,) in collect_sorted_rows(
            job.result().groupBy(input_file_name()).count(), "count"
        )
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 1200


def test_late_row_merges_two_sessions(arrivals, layout):
    def post_at_minute(minute, post_id, **overrides):
        return post(
            minute, post_id, created_at_datetime=at(minutes=minute), **overrides
        )

    job = bursts.track_author_bursts(arrivals.stream, layout)
    other_author_posts = [
        post_at_minute(minute, minute, user_id=8) for minute in (1, 2, 3)
    ]
    arrivals.deliver(
        *(post_at_minute(minute, minute) for minute in (0, 10, 20, 50, 60, 70)),
        *other_author_posts,
    )
    columns = ("user_id", "first_at", "posts")
    assert collect_stream_result(job, *columns) == [
        (7, at(), 3),
        (7, at(minutes=50), 3),
        (8, at(minutes=1), 3),
    ]
    arrivals.deliver(post_at_minute(35, post_id=10))
    assert collect_stream_result(job, *columns) == [(7, at(), 6), (8, at(minutes=1), 3)]
    assert_replay_is_idempotent(job)


def test_multi_day_sessions_match_batch_result(spark, arrivals, layout):
    rng, rows = random.Random(0), []
    # Per author: the number of possible post IDs and the possible gaps between rows, in minutes.
    author_profiles = [(999, [14]), (2, [14]), (3, [29, 30]), (999, [5, 29, 45])]
    for user_id, (num_ids, gaps) in enumerate(author_profiles):
        minutes = accumulate(rng.choices(gaps, k=400))
        events = [
            {"user_id": user_id, "created_at_datetime": at(minutes=minute)}
            for minute in minutes
        ]
        rows += [post(0, rng.randrange(num_ids), **event) for event in events]
    rng.shuffle(rows)
    # A third distinct post turns a four-day session with only two post IDs into a burst.
    rows.append(post(0, 5, user_id=1, created_at_datetime=at(days=2)))

    job = bursts.track_author_bursts(arrivals.stream, layout)
    for start, end in pairwise([0, 1300, 1590, 1600, 1601]):
        arrivals.deliver(*rows[start:end])
        assert collect_stream_result(job) == collect_sorted_rows(
            detect_author_bursts(make_stored_posts(spark, rows[:end]))
        )


def test_job_runs_on_trigger_interval_and_preserves_session_conf(
    spark, landing, layout
):
    original_conf = spark.conf.getAll
    job = pages.append_unique_posts(landing.stream, layout, RULES)
    [query] = job.start("100 milliseconds")
    try:
        landing.deliver(page(1, [entry(1)]))
        query.processAllAvailable()
        assert "rocksdb" in str(query.recentProgress)
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "id") == [(1,)]
    assert spark.conf.getAll == original_conf
