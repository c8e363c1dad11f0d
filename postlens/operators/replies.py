"""Operators for replies, conversation threads and the author reply graph.

Inputs must have one row per post. A post's parent is the post of the same company whose id matches
its ``in_reply_to``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, greatest, isnotnull, least

from postlens.functions.times import seconds_between
from postlens.operators import graphs
from postlens.operators.skew import salted_join
from postlens.schema import CREATED_AT, POST_KEY
from postlens.sources.workspace import truncate_lineage


def join_parent_posts(
    replies: DataFrame, parents: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add ``parent_id`` and ``parent_<column>`` to each reply; null if the parent is missing.

    The replies are checkpointed because they are read twice: to detect hot keys, then to join.
    """
    lookup = parents.select(
        "company",
        col("id").alias("in_reply_to"),
        *(col(name).alias(f"parent_{name}") for name in ("id", *columns)),
    )
    return salted_join(
        truncate_lineage(replies), lookup, ["company", "in_reply_to"], how, ["id"]
    )


def select_replies(posts: DataFrame, *columns: str) -> DataFrame:
    """Filter to replies and select the post key, ``in_reply_to`` and ``columns``."""
    return posts.where(isnotnull("in_reply_to")).select(
        *POST_KEY, "in_reply_to", *columns
    )


def link_replies(posts: DataFrame) -> DataFrame:
    """Return each reply with its delay and parent's author and text; null for a missing parent."""
    replies = select_replies(posts, "user_id", CREATED_AT)
    return join_parent_posts(replies, posts, "user_id", "text", CREATED_AT).select(
        "company",
        "id",
        "user_id",
        "in_reply_to",
        isnotnull("parent_id").alias("parent_found"),
        "parent_user_id",
        "parent_text",
        seconds_between(f"parent_{CREATED_AT}", CREATED_AT).alias("delay_seconds"),
    )


def find_thread_roots(posts: DataFrame) -> DataFrame:
    """Return each post's ``root_id``, ``depth`` and ``status``. See ``graphs.trace_roots``."""
    nodes = posts.select("company", "id", col("in_reply_to").alias("parent"))
    return graphs.trace_roots(nodes, scope=["company"])


def build_author_edges(posts: DataFrame) -> DataFrame:
    """Count replies (``weight``) from each author (``source``) to every other (``target``)."""
    with_author = posts.where(isnotnull("user_id"))
    return (
        join_parent_posts(
            select_replies(with_author, "user_id"), with_author, "user_id", how="inner"
        )
        .select(col("user_id").alias("source"), col("parent_user_id").alias("target"))
        .where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_author_pagerank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reply graph, so replies from often-replied-to authors count for more."""
    ranks = graphs.page_rank(build_author_edges(posts), iterations, damping)
    return ranks.toDF("user_id", "influence", "replies_received")


def find_author_communities(posts: DataFrame) -> DataFrame:
    """Find connected components of the mutual-reply graph, labelled by minimum ``user_id``."""
    pair = greatest("source", "target").alias("high"), least("source", "target").alias(
        "low"
    )
    direction_counts = build_author_edges(posts).groupBy(*pair).count()
    mutual_edges = truncate_lineage(
        direction_counts.where(col("count") == 2).drop("count")
    )

    members = graphs.connected_components(mutual_edges).toDF("user_id", "circle_id")
    sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    degrees = (
        mutual_edges.select(explode(array("high", "low")).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("partners"))
    )
    members_with_size = salted_join(
        members, sizes, ["circle_id"], "inner", spread_by=["user_id"]
    )
    return members_with_size.join(degrees, "user_id")
