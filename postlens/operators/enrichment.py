"""Join posts to their locations, topics and sentiments on company and id.

``join_latest_rows`` and ``without_partner`` expect deduplicated posts, so there are no hot keys and
their joins reuse the partitioning from deduplication. The other functions accept stored rows, which
may contain duplicates and null ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from postlens.operators.ranking import (
    merge_latest_rows,
    get_latest_rows,
    drop_null_keys,
)
from postlens.operators.skew import (
    HotKeys,
    join_dimension,
    many_to_many_join,
    salted_join,
)
from postlens.schema import POST_KEY
from postlens.sources.workspace import truncate_lineage


@dataclass(frozen=True)
class Assignments:
    """Precomputed location and topic assignments for posts, with their dimension tables."""

    post_locations: DataFrame
    post_topics: DataFrame
    locations: DataFrame
    topics: DataFrame

    def of_companies(self, companies: Sequence[str] | None) -> "Assignments":
        """Filter the assignments to the given companies. ``None`` keeps all of them."""
        return (
            self if companies is None else self.where(col("company").isin(*companies))
        )

    def where(self, condition: Column) -> "Assignments":
        """Filter the assignments by a ``condition`` on the post's company and id."""
        return replace(
            self,
            post_locations=self.post_locations.where(condition),
            post_topics=self.post_topics.where(condition),
        )


def join_latest_rows(
    posts: DataFrame, *tables: DataFrame, keys: Sequence[str] = POST_KEY
) -> DataFrame:
    """Left join each post to its latest row in each of ``tables``, such as sentiments or topics.

    Pass ``keys`` in the order used to deduplicate ``posts`` to avoid an extra shuffle.
    """
    return (
        posts.join(merge_latest_rows(tables, keys), [*keys], "left")
        if tables
        else posts
    )


def without_partner(posts: DataFrame, others: DataFrame) -> DataFrame:
    """Return the rows of deduplicated ``posts`` whose key has no match in ``others``."""
    # The optimizer would push an anti join below the deduplication, where duplicates can skew it.
    other_keys = (
        drop_null_keys(others, POST_KEY)
        .groupBy(*POST_KEY)
        .agg(lit(True).alias("_found"))
    )
    return (
        posts.join(other_keys, [*POST_KEY], "left")
        .where(isnull("_found"))
        .select(*posts.columns)
    )


def fetch_columns(
    selected_rows: DataFrame, stored_rows: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``stored_rows`` by joining on ``row_no``, then drop ``row_no``.

    Selecting on narrow rows and fetching text columns afterwards keeps the text out of shuffles.
    """
    wide_rows = stored_rows.select("row_no", *columns)
    joined = join_dimension(
        wide_rows, truncate_lineage(selected_rows), "row_no", "inner"
    )
    return joined.select(*selected_rows.columns, *columns).drop("row_no")


def attach_location(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Join the ``locations`` dimension on ``location_id``. Unmatched rows get nulls."""
    return join_dimension(rows, locations, "location_id")


def attach_topic(rows: DataFrame, topics: DataFrame) -> DataFrame:
    """Look up the ``topic`` name by ``id_tema_conversacion``. Unmatched rows get null."""
    return join_dimension(rows, topics, "id_tema_conversacion")


def enrich_posts(posts: DataFrame, assignments: Assignments) -> DataFrame:
    """Add the id and name of each stored row's latest location and topic, without fan-out."""
    # Join the two narrow tables first so that the wide rows are shuffled only once.
    latest_locations = get_latest_rows(assignments.post_locations).drop("row_no")
    lookup = latest_locations.join(
        get_latest_rows(assignments.post_topics).drop("row_no"), [*POST_KEY], "full"
    )
    salt_columns = ["row_no"] if "row_no" in posts.columns else POST_KEY
    return (
        salted_join(posts, lookup, POST_KEY, "left", salt_columns)
        .transform(attach_location, assignments.locations)
        .transform(attach_topic, assignments.topics)
        .select(
            *posts.columns,
            "location_id",
            "location_name",
            "id_tema_conversacion",
            "topic"
        )
    )


def keep_scored(posts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Keep stored rows whose post has a sentiment. Multiple sentiments don't duplicate a row."""
    scored_keys = sentiments.select(*POST_KEY).distinct()
    return salted_join(
        drop_null_keys(posts, POST_KEY),
        scored_keys,
        POST_KEY,
        "inner",
        spread_by=["row_no"],
    )


def attach_sentiment(posts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Left join each stored row to every sentiment of its post. Unmatched rows get nulls.

    The sentiment's ``row_no`` is renamed to ``output_row_no``.
    """
    return join_sentiments(posts, sentiments, "left")


def join_sentiments(posts: DataFrame, sentiments: DataFrame, how: str) -> DataFrame:
    """Run the ``attach_sentiment`` join as left or inner, handling hot keys on either side."""
    keyed_sentiments = drop_null_keys(sentiments, POST_KEY).withColumnRenamed(
        "row_no", "output_row_no"
    )
    hot_keys = HotKeys.of(posts, POST_KEY), HotKeys.of(keyed_sentiments, POST_KEY)
    joined = many_to_many_join(
        posts, keyed_sentiments, how, hot_keys, spread_by=("row_no", "output_row_no")
    )
    return joined.select("id", *(name for name in joined.columns if name != "id"))


def merge_sentiments(processed: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Return one serving row per scored post, even if the post is missing from ``processed``.

    Both sides are deduplicated to the latest row per post first, so the join never fans out.
    """
    latest_sentiments = get_latest_rows(sentiments).select(
        *POST_KEY, "Sentimiento", "Polaridad"
    )
    return (
        get_latest_rows(processed)
        .drop("row_no")
        .join(latest_sentiments, [*POST_KEY], "right")
    )


def sentiments_per_post(posts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Return each post's sorted sentiments, their count, and whether the labels conflict."""
    # Shuffle identical sentiments as one row with a count, and expand them only in the result.
    sentiment = struct("Sentimiento", "Polaridad").alias("sentiment")
    sentiment_counts = (
        sentiments.groupBy(*POST_KEY, "Sentimiento", "Polaridad")
        .agg(count("*").cast("int").alias("times"))
        .groupBy(*POST_KEY)
        .agg(sort_array(collect_list(struct(sentiment, "times"))).alias("tallies"))
    )
    expanded = transform("tallies", lambda x: array_repeat(x["sentiment"], x["times"]))
    post_sentiments = (
        drop_null_keys(posts, POST_KEY)
        .select(*POST_KEY)
        .distinct()
        .join(sentiment_counts, [*POST_KEY], "left")
        .select(*POST_KEY, coalesce(flatten(expanded), array()).alias("sentiments"))
    )
    return post_sentiments.withColumns(
        {
            "sentiment_count": size("sentiments"),
            "conflicting": size(array_distinct("sentiments.Sentimiento")) > 1,
        }
    )
