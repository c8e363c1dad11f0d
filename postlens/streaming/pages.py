"""Streaming jobs that consume search pages, such as those from ``runtime.stream_pages``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from postlens.functions.times import build_search_query
from postlens.operators.backfill import backfill_cursor, get_oldest_post_times
from postlens.operators.collection import CollectionRules, ingest_posts
from postlens.operators.crawls import detect_stalls, page_tails
from postlens.operators.skew import deduplicate_stream, join_dimension, salted_join
from postlens.schema import POST_KEY
from postlens.sources.keyed import KeyedTable
from postlens.sources.layout import StorageLayout
from postlens.sources.raw_csv import RawZone
from postlens.streaming import runtime
from postlens.streaming.runtime import StreamJob

CURSORS_SCHEMA = (
    "company STRING, oldest_at TIMESTAMP, cursor_day STRING, next_search STRING"
)
ALERTS_SCHEMA = "crawl_id STRING, page_no BIGINT, tail_id BIGINT"


def collect_posts(
    pages: DataFrame, layout: StorageLayout, rules: CollectionRules
) -> StreamJob:
    """Filter and clean each page's posts and append them to the raw datasets. Stateless.

    The ``collected`` table stores the same posts with typed columns plus crawl, page and position.
    """
    spark = pages.sparkSession
    path = layout.table("collected")
    posts_df = ingest_posts(pages, rules).drop("fetched_at")

    def write_posts(batch_df: DataFrame, batch_id: int) -> None:
        saved_df = runtime.write_batch(batch_df, path, batch_id)
        RawZone(spark, layout.raw).append(
            saved_df, runtime.get_batch_name(batch_df, batch_id)
        )

    writers = {
        layout.checkpoint("collected"): posts_df.writeStream.foreachBatch(write_posts)
    }
    return StreamJob(
        spark, writers, lambda: runtime.read_appended(spark, path, posts_df.schema)
    )


def append_unique_posts(
    pages: DataFrame, layout: StorageLayout, rules: CollectionRules
) -> StreamJob:
    """Deduplicate posts and append each to ``first_sightings`` in the batch where it first appears."""
    posts_df = (
        ingest_posts(pages, rules)
        .where(isnotnull("id"))
        .select(*POST_KEY, "crawl_id", "page_no", "user_id", "view_count")
    )
    deduplicated_df = deduplicate_stream(posts_df, POST_KEY)
    return runtime.create_append_job(deduplicated_df, layout, "first_sightings")


def track_backfill_cursors(
    pages: DataFrame,
    companies: DataFrame,
    layout: StorageLayout,
    rules: CollectionRules,
) -> StreamJob:
    """Maintain each company's oldest day and next search query in ``cursors``.

    Streaming state holds one row per company.
    """
    spark = pages.sparkSession
    table = KeyedTable(spark, layout.table("cursors"), CURSORS_SCHEMA, ["company"])

    def upsert_cursors(batch_df: DataFrame, batch_id: int) -> None:
        cursor_day = backfill_cursor("oldest_at")
        cursors_df = join_dimension(batch_df, companies, "company").select(
            "company",
            "oldest_at",
            cursor_day.alias("cursor_day"),
            build_search_query("keyword", cursor_day).alias("next_search"),
        )
        table.upsert(cursors_df)

    oldest_times_df = get_oldest_post_times(ingest_posts(pages, rules))
    writer = oldest_times_df.writeStream.outputMode("update").foreachBatch(
        upsert_cursors
    )
    return StreamJob(spark, {layout.checkpoint("cursors"): writer}, table.read)


def stall_alerts(
    pages: DataFrame, layout: StorageLayout, rules: CollectionRules
) -> StreamJob:
    """Maintain the stalled pages in ``stall_alerts``.

    A late page can shift or retract any later alert in its crawl, so each batch's crawls are
    recomputed from a log of page tails. Keyed state would send all of a long crawl to one task.
    """
    spark = pages.sparkSession
    tails_df = page_tails(pages, rules)
    table = KeyedTable(
        spark, layout.table("stall_alerts"), ALERTS_SCHEMA, ["crawl_id", "page_no"]
    )
    tails_log = runtime.BatchLog(
        spark, layout.table("page_tails"), tails_df.schema, index="crawl_id"
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        crawl_ids_df = tails_log.add(batch_df, batch_id).select("crawl_id").distinct()
        history_df = salted_join(
            tails_log.near(crawl_ids_df),
            crawl_ids_df,
            ["crawl_id"],
            "left_semi",
            ["page_no"],
        )
        alerts_df = detect_stalls(history_df.drop("batch")).where("stalled")
        table.rewrite(table.read(crawl_ids_df), alerts_df)

    writer = tails_df.writeStream.foreachBatch(update_alerts)
    return StreamJob(spark, {layout.checkpoint("stall_alerts"): writer}, table.read)
