"""Flatten, filter and clean the posts in landed search pages.

Nothing up to ``ingest_posts`` shuffles, so the same code works for batch and streaming.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from postlens.functions.text import clean_text, empty_to_null, has_text
from postlens.functions.times import parse_timestamp
from postlens.operators.ranking import top_n_per_group
from postlens.schema import CREATED_AT, POST_COLUMNS, POST_KEY

# The language codes that collection drops by default: Hindi, Tagalog and Indonesian.
BLOCKED_LANGUAGES = ("hi", "tl", "in")

_AUTHOR_FIELDS = {"user_id": "id", "username": "screen_name", "location": "location"}
_FETCH_ORDER = ("fetched_at", "crawl_id", "page_no", "pos")


@dataclass(frozen=True)
class CollectionRules:
    """Rules for filtering out search results that aren't about the company.

    Searches also return posts by people who share the company's name. An author whose handle
    contains ``namesake_term`` is treated as a namesake unless the handle is in ``allowed_handles``.
    """

    blocked_languages: tuple[str, ...] = BLOCKED_LANGUAGES
    namesake_term: str | None = None
    allowed_handles: tuple[str, ...] = ()

    def blocks_language(self, lang: Column) -> Column:
        """Return whether ``lang`` exactly matches a blocked language; false for null."""
        return lang.isNotNull() & lang.isin(*self.blocked_languages)

    def is_namesake(self, handle: Column) -> Column:
        """Return whether ``handle`` belongs to a namesake (case-insensitive); false for null."""
        if not self.namesake_term:
            return lit(False)
        lower_handle = lower(handle)
        is_allowed = lower_handle.isin(*(name.lower() for name in self.allowed_handles))
        return (
            handle.isNotNull()
            & lower_handle.contains(self.namesake_term.lower())
            & ~is_allowed
        )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per non-null ``entry``, with its array index ``pos``."""
    entries = pages.select("*", posexplode("posts").alias("pos", "entry"))
    return entries.where(isnotnull("entry")).drop("posts")


def flatten_posts(entries: DataFrame) -> DataFrame:
    """Flatten the ``entry`` struct into the 15 post columns. Other columns pass through."""
    field_paths = (
        (
            f"entry.user.{_AUTHOR_FIELDS[name]}"
            if name in _AUTHOR_FIELDS
            else f"entry.{name}"
        )
        for name in POST_COLUMNS
    )
    return entries.withColumns(dict(zip(POST_COLUMNS, map(col, field_paths)))).drop(
        "entry"
    )


def exclude_languages(posts: DataFrame, rules: CollectionRules) -> DataFrame:
    """Drop posts in a blocked language."""
    return posts.where(~rules.blocks_language(col("lang")))


def exclude_namesake_authors(posts: DataFrame, rules: CollectionRules) -> DataFrame:
    """Drop posts by authors who only share the company's name."""
    return posts.where(~rules.is_namesake(col("username")))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Clean the text, parse the timestamp, and set empty language, location or hashtags to null."""
    return posts.withColumns(
        {
            "text": clean_text("text"),
            CREATED_AT: parse_timestamp(CREATED_AT),
            "lang": empty_to_null("lang"),
            "location": empty_to_null("location"),
            "hashtags": when(size("hashtags") > 0, col("hashtags")),
        }
    )


def ingest_posts(pages: DataFrame, rules: CollectionRules) -> DataFrame:
    """Return filtered, cleaned posts with their page metadata. Duplicates and null ids are kept."""
    return (
        explode_pages(
            pages.select("company", "crawl_id", "page_no", "fetched_at", "posts")
        )
        .transform(flatten_posts)
        .transform(exclude_languages, rules)
        .transform(exclude_namesake_authors, rules)
        .transform(clean_posts)
    )


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the most recently fetched row, which has the latest counters."""
    newest_first = [desc(name) for name in _FETCH_ORDER]
    latest = top_n_per_group(posts.where(isnotnull("id")), POST_KEY, newest_first, 1)
    return latest.select(*posts.columns)


def compute_collection_funnel(pages: DataFrame, rules: CollectionRules) -> DataFrame:
    """Count, per company, the landed entries dropped at each step and those ready to score."""
    entry = col("entry")
    # Order matters: each entry gets the first outcome whose condition matches.
    outcomes = {
        "dropped_language": rules.blocks_language(entry["lang"]),
        "dropped_namesake": rules.is_namesake(entry["user"]["screen_name"]),
        "no_id": entry["id"].isNull(),
        "no_text": ~has_text(clean_text(entry["text"])),
        "ready": lit(True),
    }
    outcome = when(entry.isNull(), None)
    for name, condition in outcomes.items():
        outcome = outcome.when(condition, name)

    entries = pages.select("company", explode_outer("posts").alias("entry"))
    classified = entries.select(
        "company", entry["id"].alias("id"), outcome.alias("fate")
    )
    return classified.groupBy("company").agg(
        count("fate").alias("entries"),
        *(count_if(col("fate") == name).alias(name) for name in outcomes),
        count_distinct(when(col("fate") == "ready", col("id"))).alias("ready_posts"),
    )
