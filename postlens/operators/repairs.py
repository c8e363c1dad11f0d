"""Fill in missing post locations and repair parent ids corrupted by floating-point rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    size,
    when,
)

from postlens.functions.text import words
from postlens.operators.enrichment import attach_location, join_latest_rows
from postlens.operators.ranking import top_n_per_group
from postlens.operators.skew import join_dimension, salted_join
from postlens.schema import MISSING_VALUE, POST_KEY

RESOLVED = "resolved"
UNREPAIRED_STATUSES = ("ambiguous", "unmatched", "unreadable")

_ROUNDED_ID_PATTERN = r"^[0-9]+(\.[0-9]+(e\+[0-9]+)?|e\+[0-9]+)\z"


def resolve_post_locations(
    posts: DataFrame, post_locations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each post's ``location_id`` and a ``status`` describing how it was determined.

    An assignment to a known location takes precedence (``assigned``). Otherwise the author's
    normalized free-text ``location`` must match exactly one location name, with or without its
    country (``resolved``). Other statuses are ``ambiguous``, ``unknown`` and ``missing`` (no words).
    """

    def normalize(*columns: str) -> Column:
        return array_join(words(concat_ws(" ", *columns)), " ")

    name_variants = array(
        normalize("location_name"), normalize("location_name", "country")
    )
    location_lookup = (
        locations.withColumn("spelling", explode(array_distinct(name_variants)))
        .groupBy("spelling")
        .agg(count("*").alias("places"), F.min("location_id").alias("place"))
    )
    profiles = posts.select(
        *POST_KEY, "location", normalize("location").alias("spelling")
    )
    assigned = attach_location(join_latest_rows(profiles, post_locations), locations)
    matched = join_dimension(assigned, location_lookup, "spelling")
    status = (
        when(isnotnull("location_name"), "assigned")
        .when(col("spelling") == "", "missing")
        .when(col("places") == 1, RESOLVED)
        .when(col("places") > 1, "ambiguous")
        .otherwise("unknown")
    )
    resolved_id = when(status == RESOLVED, col("place"))
    location_id = when(status == "assigned", col("location_id")).otherwise(resolved_id)
    return matched.select(
        *POST_KEY, "location", location_id.alias("location_id"), status.alias("status")
    )


def repair_parents(posts: DataFrame, known_posts: DataFrame) -> DataFrame:
    """Restore ``in_reply_to`` where its raw text, ``parent_field``, lost precision as a float.

    The parent is the only other post of the same company, in ``posts`` or ``known_posts``, whose id
    rounds to the same double. Adds ``parent_status``: intact, none, repaired, or one of
    ``UNREPAIRED_STATUSES``.
    """
    raw_parent = col("parent_field")
    join_keys = ["company", "rounded"]
    df = posts.withColumn(
        "rounded",
        when(raw_parent.rlike(_ROUNDED_ID_PATTERN), raw_parent.cast("double")),
    )
    corrupted = df.where(isnotnull("rounded"))

    ids = (
        posts.select(*POST_KEY).union(known_posts.select(*POST_KEY)).dropna().distinct()
    )
    # Three ids are enough to distinguish zero, one and many matches after excluding the post's own.
    top_ids = top_n_per_group(
        ids.withColumn("rounded", col("id").cast("double")), join_keys, ["id"], 3
    )
    candidates = top_ids.groupBy(*join_keys).agg(collect_list("id").alias("candidates"))
    matched = salted_join(
        corrupted, candidates, join_keys, "left", ["id", "user_id", "text"]
    )
    df = df.where(isnull("rounded")).unionByName(matched, allowMissingColumns=True)

    candidate_ids = array_except("candidates", array("id"))
    status = (
        when(isnotnull("in_reply_to"), "intact")
        .when(raw_parent.isNull() | (raw_parent == MISSING_VALUE), "none")
        .when(isnull("rounded"), "unreadable")
        .when(size(candidate_ids) == 1, "repaired")
        .when(size(candidate_ids) > 1, "ambiguous")
        .otherwise("unmatched")
    )
    parent_id = when(status == "repaired", candidate_ids[0]).otherwise(
        col("in_reply_to")
    )
    repaired = df.withColumns({"in_reply_to": parent_id, "parent_status": status})
    return repaired.select(*posts.columns, "parent_status")
