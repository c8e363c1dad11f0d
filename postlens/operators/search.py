"""The search service's two queries, implemented over the stored posts."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from postlens.operators.ranking import top_n_per_group
from postlens.operators.skew import join_dimension
from postlens.schema import CREATED_AT

# Up to this many keywords are inlined as literal substring checks, which avoids a join.
INLINE_KEYWORDS = 200
_ANCHOR_LENGTH = 4


def search_posts(posts: DataFrame, companies: DataFrame, until: date) -> DataFrame:
    """Return one row per company and post before ``until`` that contains the company's keyword.

    Matches are case-insensitive literal substrings. ``searched_company`` is the keyword's company.
    """
    posts_in_range = posts.where(
        col(CREATED_AT) < datetime.combine(until, time(), timezone.utc)
    )
    texts = posts_in_range.withColumn("_text", lower("text"))
    keywords = companies.select(
        col("company").alias("searched_company"), lower("keyword").alias("_keyword")
    )
    keyword_rows = keywords.take(INLINE_KEYWORDS + 1)
    if len(keyword_rows) > INLINE_KEYWORDS:
        matched = _match_by_anchor(texts, keywords)
    else:
        hits = array(
            *(
                when(col("_text").contains(keyword), company)
                for company, keyword in keyword_rows
            )
        )
        matched = texts.withColumn(
            "searched_company", explode(hits.cast("array<string>"))
        )
    return matched.where(isnotnull("searched_company")).select(
        "searched_company", *posts.columns
    )


def get_latest_posts(posts: DataFrame, count: int = 100) -> DataFrame:
    """Return each company's latest posts, ranked from 1. ``posts`` must have one row per post."""
    with_timestamp = posts.where(isnotnull(CREATED_AT))
    return top_n_per_group(
        with_timestamp, ["company"], [desc(CREATED_AT), desc("id")], count
    )


def _match_by_anchor(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each text's character n-grams to keyword prefixes, then verify the full match."""
    [min_keyword_length] = keywords.agg(F.min(length("_keyword"))).first()
    ngram_length = min(min_keyword_length, _ANCHOR_LENGTH)
    ngrams = regexp_extract_all("_text", lit(f"(?s)(?=(.{{{ngram_length}}}))"), 1)
    candidates = join_dimension(
        texts.withColumn("_anchor", explode(array_distinct(ngrams))),
        keywords.withColumn("_anchor", left("_keyword", lit(ngram_length))),
        "_anchor",
        "inner",
    )
    return candidates.where(col("_text").contains(col("_keyword")))
