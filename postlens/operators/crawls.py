"""Crawl monitoring: stall detection and yield metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from postlens.operators.collection import CollectionRules
from postlens.operators.enrichment import without_partner
from postlens.operators.sequences import (
    Sequences,
    last_non_null_before,
    exclusive_prefix_sum,
)
from postlens.schema import POST_KEY

STALL_REPEATS = 3


def page_tails(pages: DataFrame, rules: CollectionRules) -> DataFrame:
    """Return the last post id stored from each landed page as ``last_id``, or null if none."""

    def is_stored(entry: Column) -> Column:
        is_blocked = rules.blocks_language(entry["lang"])
        return (
            entry["id"].isNotNull()
            & ~is_blocked
            & ~rules.is_namesake(entry["user"]["screen_name"])
        )

    last_entry = try_element_at(F.filter("posts", is_stored), lit(-1))
    return pages.select("crawl_id", "page_no", last_entry["id"].alias("last_id"))


def detect_stalls(page_last_ids: DataFrame, repeats: int = STALL_REPEATS) -> DataFrame:
    """Flag a page as ``stalled`` after every ``repeats`` consecutive repeats of ``tail_id``.

    Returns one row per page. ``tail_id`` is the crawl's last stored id, forward-filled, so a page
    that stores no posts counts as a repeat.
    """
    last_id = col("last_id")
    previous_id = col("previous_id")
    ordinal = col("ordinal")
    change_ordinal = when(
        last_id.isNotNull() & ~last_id.eqNullSafe(previous_id), ordinal
    )
    pages = (
        Sequences.of(page_last_ids.distinct(), ["crawl_id"], ["page_no"])
        .scan(
            previous_id=last_non_null_before("last_id"),
            ordinal=exclusive_prefix_sum(lit(1)),
        )
        .transform(lambda df: df.withColumn("moved_at", change_ordinal))
        .saved()
        .scan(last_moved_at=last_non_null_before("moved_at"))
    )
    repeat_count = ordinal - coalesce("moved_at", "last_moved_at")
    return pages.rows.select(
        "crawl_id",
        "page_no",
        "last_id",
        coalesce(last_id, previous_id).alias("tail_id"),
        coalesce((repeat_count > 0) & (repeat_count % repeats == 0), lit(False)).alias(
            "stalled"
        ),
    )


def compute_crawl_yield(pages: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """Count landed and missing pages, entries, distinct posts and new posts per crawl.

    A post that isn't in ``stored_posts`` counts as new only for the first crawl that fetched it.
    """
    entry_count = zeroifnull(array_size(array_compact("posts"))).alias("entries")
    page_stats = (
        pages.select("crawl_id", "page_no", entry_count)
        .distinct()
        .groupBy("crawl_id")
        .agg(
            count("*").alias("pages"),
            (F.max("page_no") - F.min("page_no") + 1 - count("*")).alias(
                "missing_pages"
            ),
            F.sum("entries").alias("entries"),
        )
    )
    fetched_posts = pages.withColumn("id", explode("posts.id")).where(isnotnull("id"))
    distinct_counts = fetched_posts.groupBy("crawl_id").agg(
        count_distinct(*POST_KEY).alias("distinct_posts")
    )
    new_counts = (
        fetched_posts.groupBy(*POST_KEY)
        .agg(F.min(struct("fetched_at", "crawl_id"))["crawl_id"].alias("crawl_id"))
        .transform(without_partner, stored_posts)
        .groupBy("crawl_id")
        .agg(count("*").alias("new_posts"))
    )
    return (
        page_stats.join(distinct_counts, "crawl_id", "left")
        .join(new_counts, "crawl_id", "left")
        .fillna(0)
    )
