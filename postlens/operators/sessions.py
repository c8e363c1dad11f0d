"""Sessionize posts by company and author. Inactivity of at least ``gap`` ends a session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, unix_micros, when

from postlens.functions.times import epoch_period_index
from postlens.operators.ranking import drop_null_keys
from postlens.operators.skew import salted_join
from postlens.schema import CREATED_AT

AUTHOR_KEY = ("company", "user_id")
BURST_GAP = timedelta(minutes=30)
BURST_MIN_POSTS = 3


def detect_author_bursts(
    posts: DataFrame, gap: timedelta = BURST_GAP, min_posts: int = BURST_MIN_POSTS
) -> DataFrame:
    """Return sessions with at least ``min_posts`` distinct posts. Accepts stored rows as is."""
    sessions = aggregate_sessions(sessionize(activity(posts), gap, min_posts))
    return sessions.where(col("posts") >= min_posts)


def activity(posts: DataFrame) -> DataFrame:
    """Select company, author, post id and timestamp, dropping rows where any of them is null."""
    columns = (*AUTHOR_KEY, "id", CREATED_AT)
    return drop_null_keys(posts, columns).select(*columns)


def time_bucket(timestamp: Column | str, gap: timedelta = BURST_GAP) -> Column:
    """Return the index of a timestamp's ``gap``-long bucket. ``gap`` must be whole seconds."""
    return epoch_period_index(timestamp, gap // timedelta(seconds=1))


def sessionize(
    events: DataFrame, gap: timedelta = BURST_GAP, min_rows: int = BURST_MIN_POSTS
) -> DataFrame:
    """Keep rows in sessions of at least ``min_rows`` rows and add the session start, ``first_at``.

    Rows in the same time bucket always belong to the same session, so the window needs only one row
    per bucket regardless of how active the author is.
    """
    bucketed = events.withColumn("slot", time_bucket(CREATED_AT, gap))
    bucket_keys = [*AUTHOR_KEY, "slot"]
    buckets = bucketed.groupBy(*bucket_keys).agg(
        F.min(CREATED_AT).alias("opened"),
        F.max(CREATED_AT).alias("closed"),
        count("*").alias("rows"),
    )
    author_window = Window.partitionBy(*AUTHOR_KEY).orderBy("slot")
    idle_micros = unix_micros("opened") - unix_micros(lag("closed").over(author_window))
    session_start = when(
        idle_micros < gap // timedelta(microseconds=1), None
    ).otherwise(col("opened"))
    qualifying_buckets = (
        buckets.withColumn("start", session_start)
        .withColumn("first_at", F.max("start").over(author_window))
        .withColumn(
            "rows", F.sum("rows").over(Window.partitionBy(*AUTHOR_KEY, "first_at"))
        )
        .where(col("rows") >= min_rows)
        .select(*bucket_keys, "first_at")
    )
    return salted_join(
        bucketed, qualifying_buckets, bucket_keys, "inner", ["id", CREATED_AT]
    ).drop("slot")


def aggregate_sessions(sessionized: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``sessionize`` output to each session's end time and distinct post count."""
    return sessionized.groupBy(*AUTHOR_KEY, "first_at").agg(
        F.max(CREATED_AT).alias("last_at"),
        count_distinct("id").alias("posts"),
        *aggregates
    )
