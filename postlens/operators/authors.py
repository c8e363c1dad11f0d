"""Build the user dimension and handle history from post authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    lower,
    max_by,
    size,
    struct,
    when,
)

from postlens.operators.ranking import drop_null_keys
from postlens.operators.sequences import (
    Sequences,
    last_non_null_before,
    next_value,
    exclusive_prefix_sum,
)
from postlens.operators.skew import salted_join
from postlens.schema import CREATED_AT

_OBSERVATION_COLUMNS = ("user_id", "username", CREATED_AT)


def build_user_dimension(posts: DataFrame) -> DataFrame:
    """Return each author's latest handle, distinct post and company counts, and post time range."""
    author_stats = _aggregate_by_author(
        posts,
        size(collect_set("company")).cast("bigint").alias("companies"),
        F.min(CREATED_AT).alias("first_post_at"),
        F.max(CREATED_AT).alias("last_post_at"),
    )
    # Count distinct ids separately so that they are shuffled without the other aggregates.
    post_counts = posts.groupBy("user_id").agg(count_distinct("id").alias("posts"))
    return author_stats.join(post_counts, "user_id").select(
        "user_id", "username", "posts", "companies", "first_post_at", "last_post_at"
    )


def users(posts: DataFrame) -> DataFrame:
    """Derive the user table from posts: ``id`` and the latest ``username``."""
    return _aggregate_by_author(posts).withColumnRenamed("user_id", "id")


def get_last_seen_users(posts: DataFrame) -> DataFrame:
    """Derive ``users`` from rows with a handle and timestamp; ``seen_at`` is the latest time."""
    last_seen = _aggregate_by_author(
        drop_null_keys(posts, _OBSERVATION_COLUMNS), F.max(CREATED_AT).alias("seen_at")
    )
    return last_seen.withColumnRenamed("user_id", "id")


def attach_author(posts: DataFrame, known_users: DataFrame) -> DataFrame:
    """Look up each stored row's author, adding ``known``, ``known_username`` and ``renamed``."""
    lookup = known_users.select(
        col("id").alias("user_id"),
        lit(True).alias("known"),
        col("username").alias("known_username"),
    )
    return salted_join(
        posts, lookup, ["user_id"], "left", spread_by=["row_no"]
    ).withColumns(
        {
            "known": isnotnull("known"),
            "renamed": lower("username") != lower("known_username"),
        }
    )


def build_handle_history(posts: DataFrame) -> DataFrame:
    """Build each author's SCD Type 2 handle history. The current row has a null ``valid_to``."""
    observations = drop_null_keys(posts, _OBSERVATION_COLUMNS).select(
        *_OBSERVATION_COLUMNS, "row_no"
    )
    changes = (
        Sequences.of(observations, ["user_id"], [CREATED_AT, "row_no"])
        .scan(previous=last_non_null_before("username"))
        .transform(lambda df: df.where(~col("username").eqNullSafe(col("previous"))))
        .scan(earlier=exclusive_prefix_sum(lit(1)), valid_to=next_value(CREATED_AT))
    )
    return changes.rows.select(
        "user_id",
        (col("earlier") + 1).cast("int").alias("version"),
        "username",
        col(CREATED_AT).alias("valid_from"),
        "valid_to",
    )


def _aggregate_by_author(posts: DataFrame, *aggregates: Column) -> DataFrame:
    sort_key = when(isnotnull("username"), struct(CREATED_AT, "row_no"))
    latest_handle = max_by("username", sort_key).alias("username")
    return (
        posts.where(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(latest_handle, *aggregates)
    )
