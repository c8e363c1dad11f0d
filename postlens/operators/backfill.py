"""Plan backfill searches. Collection runs backward from each company's oldest stored day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lead,
    lit,
)

from postlens.functions.times import (
    format_day,
    previous_day,
    build_search_query,
    utc_day,
)
from postlens.schema import CREATED_AT

# Starting cursor for a company that has no posts yet.
INITIAL_CURSOR = "2024-12-31"


def get_oldest_post_times(posts: DataFrame) -> DataFrame:
    """Return each company's earliest creation time, ``oldest_at``. Supports batch and streaming."""
    dated_posts = posts.where(isnotnull(CREATED_AT))
    return dated_posts.groupBy("company").agg(F.min(CREATED_AT).alias("oldest_at"))


def backfill_cursor(oldest_at: Column | str, default: str = INITIAL_CURSOR) -> Column:
    """Return the end date of the next search, or ``default`` if ``oldest_at`` is null."""
    return coalesce(format_day(utc_day(oldest_at)), lit(default))


def backfill_requests(
    posts: DataFrame, companies: DataFrame, default: str = INITIAL_CURSOR
) -> DataFrame:
    """Build each listed company's next search, plus a fallback a day earlier in case it stalls."""
    cursor = backfill_cursor("oldest_at", default)
    fallback = previous_day(cursor)
    return companies.join(get_oldest_post_times(posts), "company", "left").select(
        "company",
        "oldest_at",
        cursor.alias("cursor_day"),
        fallback.alias("fallback_day"),
        build_search_query("keyword", cursor).alias("next_search"),
        build_search_query("keyword", fallback).alias("fallback_search"),
    )


def find_collection_gaps(posts: DataFrame, companies: DataFrame) -> DataFrame:
    """Find date gaps in each listed company's post history, with a search to backfill each gap."""
    days = posts.where(isnotnull(CREATED_AT)).select(
        "company", utc_day(CREATED_AT).alias("day")
    )
    # Each window partition has at most one row per calendar day.
    next_post_day = lead("day").over(Window.partitionBy("company").orderBy("day"))
    gap_days = datediff("resumed", "day") - 1
    gaps = days.distinct().withColumn("resumed", next_post_day).where(gap_days > 0)
    return gaps.join(companies, "company").select(
        "company",
        date_add("day", 1).alias("first_day"),
        date_sub("resumed", 1).alias("last_day"),
        gap_days.alias("days"),
        build_search_query("keyword", format_day("resumed")).alias("search"),
    )


def append_posts(history: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Append ``new_posts`` to ``history``, keeping only its columns. Does not deduplicate."""
    return history.unionByName(new_posts.select(*history.columns))
