"""Reports on post volume, languages and audience overlap per company."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from postlens.functions.text import empty_to_null, fill_missing
from postlens.functions.times import utc_day, utc_month
from postlens.operators.companies import filter_companies
from postlens.operators.ranking import share_of_group_total
from postlens.reports import measures
from postlens.schema import CREATED_AT

_TOTAL_ALIASES = {
    "reply_count": "replies",
    "retweet_count": "retweets",
    "favorite_count": "favorites",
    "view_count": "views",
    "quote_count": "quotes",
}


def post_summary(posts: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return daily counts of posts, authors and reply posts, plus view and engagement totals."""
    dated = posts.where(isnotnull(CREATED_AT))
    return dated.groupBy(*by, utc_day(CREATED_AT).alias("day")).agg(
        measures.posts(),
        measures.authors(),
        count("in_reply_to").alias("reply_posts"),
        *(measures.total(column, alias) for column, alias in _TOTAL_ALIASES.items()),
    )


def language_summary(posts: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return post count, author count, views and share of posts per language code."""
    return (
        posts.groupBy(*by, fill_missing(empty_to_null("lang")).alias("lang"))
        .agg(measures.posts(), measures.authors(), measures.views())
        .withColumn("share", share_of_group_total("posts", *by))
    )


def compare_companies(
    posts: DataFrame, companies: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly post share, view share and rank by post count among the selected companies."""
    return (
        filter_companies(posts, companies)
        .where(isnotnull(CREATED_AT))
        .groupBy("company", utc_month(CREATED_AT).alias("month"))
        .agg(measures.posts(), measures.views())
        .withColumns(
            {
                "post_share": share_of_group_total("posts", "month"),
                "view_share": share_of_group_total("views", "month"),
                "rank": rank().over(Window.partitionBy("month").orderBy(desc("posts"))),
            }
        )
    )


def shared_audience(stored_posts: DataFrame) -> DataFrame:
    """Count the authors and posts shared by each pair of companies.

    Takes stored rows, which may contain duplicates. Authors and posts are first counted by the set
    of companies they appear under. Only those few sets are exploded into company pairs, so the
    cost of pairing doesn't grow with the row count.
    """
    # Every row also emits a constant "roll" sentinel, whose set therefore contains all companies.
    # This keeps pairs with no overlap in the result.
    member_cols = {"author": col("user_id"), "post": col("id"), "roll": lit(0)}
    members = (
        struct(lit(k).alias("kind"), v.alias("member")) for k, v in member_cols.items()
    )
    company_sets = (
        stored_posts.select("company", inline(array(*members)))
        .where(isnotnull("member"))
        .groupBy("kind", "member")
        .agg(sort_array(collect_set("company")).alias("companies"))
        .groupBy("kind", "companies")
        .count()
    )

    def count_shared(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("count")).otherwise(0))

    remaining_companies = F.slice("companies", col("at") + 1, size("companies"))
    pairs = (
        company_sets.select("*", posexplode("companies").alias("at", "company_a"))
        .withColumn("company_b", explode(remaining_companies))
        .groupBy("company_a", "company_b")
        .agg(
            count_shared("author").alias("shared_authors"),
            count_shared("post").alias("shared_posts"),
        )
    )
    # A company's self-pair holds its total author count, which the Jaccard index needs.
    is_self_pair = col("company_a") == col("company_b")
    intersection_size = col("shared_authors")
    author_count = F.max(when(is_self_pair, intersection_size))
    union_size = (
        sum(
            author_count.over(Window.partitionBy(side))
            for side in ("company_a", "company_b")
        )
        - intersection_size
    )
    return pairs.withColumn(
        "author_overlap", try_divide(intersection_size, union_size)
    ).where(~is_self_pair)
