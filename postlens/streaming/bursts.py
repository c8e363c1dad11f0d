"""Incrementally maintain author bursts when rows can arrive arbitrarily late.

Spark's session windows require a watermark, and keyed state would send all of a high-volume
author's rows to one task. Instead, each batch is appended to a log and only the sessions around its
rows are recomputed.

The table stores every session with at least ``BURST_MIN_POSTS`` rows, once per day that it spans.
Smaller sessions have a bounded duration, so any row that can share a session with a new row lies
either within ``_BURST_SEARCH_RADIUS`` of it or in a stored session that overlaps that range. The
cost of a batch therefore scales with the days it affects, not with the length of the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from postlens.functions.times import utc_day
from postlens.operators import sessions
from postlens.operators.sessions import AUTHOR_KEY, BURST_GAP, BURST_MIN_POSTS
from postlens.operators.skew import salted_join
from postlens.schema import CREATED_AT
from postlens.sources.keyed import KeyedTable
from postlens.sources.layout import StorageLayout
from postlens.sources.workspace import scratch_tables
from postlens.streaming.runtime import BatchLog, StreamJob

SESSIONS_SCHEMA = "company STRING, user_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, posts BIGINT"

_BURST_SEARCH_RADIUS = BURST_GAP * (BURST_MIN_POSTS - 1)
_AUTHOR_DAY_KEY = [*AUTHOR_KEY, "day"]


def track_author_bursts(posts: DataFrame, layout: StorageLayout) -> StreamJob:
    """Maintain each author's bursts in ``sessions``. Late rows can extend or merge sessions."""
    spark = posts.sparkSession
    keys = ["day", *AUTHOR_KEY, "first_at"]
    table = KeyedTable(
        spark, layout.table("sessions"), f"{SESSIONS_SCHEMA}, day DATE", keys
    )
    activity_df = sessions.activity(posts).withColumn("day", utc_day(CREATED_AT))
    activity_log = BatchLog(
        spark, layout.table("activity"), activity_df.schema, index="day"
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_df = activity_log.add(batch_df, batch_id)
        with scratch_tables(spark) as save:
            affected_days_df = save(_get_affected_author_days(new_df))
            scan_days_df = save(
                affected_days_df.union(
                    table.read(affected_days_df).select(
                        *AUTHOR_KEY, _explode_day_range()
                    )
                ).distinct()
            )
            history_df = salted_join(
                activity_log.near(scan_days_df),
                scan_days_df,
                _AUTHOR_DAY_KEY,
                "inner",
                ["id", CREATED_AT],
            )
            sessionized_df = sessions.sessionize(save(history_df))
            # Skip sessions with no new rows: they are unchanged and may extend past the days scanned.
            has_new_rows = F.max(col("batch") == batch_id).alias("changed")
            changed_df = save(
                sessions.aggregate_sessions(sessionized_df, has_new_rows)
                .where("changed")
                .drop("changed")
            )
            table.rewrite(
                _find_superseded_sessions(table.read(scan_days_df), changed_df),
                changed_df.select("*", _explode_day_range()),
            )

    def read_bursts() -> DataFrame:
        unique_sessions_df = (
            table.read().where(col("day") == utc_day("first_at")).drop("day")
        )
        return unique_sessions_df.where(col("posts") >= BURST_MIN_POSTS)

    writer = activity_df.writeStream.foreachBatch(update_sessions)
    return StreamJob(spark, {layout.checkpoint("sessions"): writer}, read_bursts)


def _explode_day_range(
    start: Column | str = "first_at", end: Column | str = "last_at"
) -> Column:
    return explode(sequence(utc_day(start), utc_day(end))).alias("day")


def _get_affected_author_days(new_df: DataFrame) -> DataFrame:
    epoch_seconds = unix_seconds(CREATED_AT)
    radius_seconds = int(_BURST_SEARCH_RADIUS.total_seconds())
    affected_day = _explode_day_range(
        timestamp_seconds(epoch_seconds - radius_seconds),
        timestamp_seconds(epoch_seconds + radius_seconds),
    )
    return new_df.select(*AUTHOR_KEY, affected_day).distinct()


def _find_superseded_sessions(stored_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the stored sessions that are now part of a changed session.

    An author's sessions never share a time bucket, so it is enough to join on each stored session's
    first bucket.
    """
    first_bucket = sessions.time_bucket("first_at")
    last_bucket = sessions.time_bucket("last_at")
    changed_buckets_df = changed_df.select(
        *AUTHOR_KEY, explode(sequence(first_bucket, last_bucket)).alias("slot")
    )
    return stored_df.withColumn("slot", first_bucket).join(
        changed_buckets_df, changed_buckets_df.columns, "left_semi"
    )
