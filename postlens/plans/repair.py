"""Jobs that derive values missing from raw posts, without modifying the raw files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postlens.operators import repairs
from postlens.operators.enrichment import Assignments
from postlens.operators.ranking import deduplicate_by_id, next_row_no
from postlens.schema import POST_KEY, POST_LOCATIONS_SCHEMA
from postlens.sources.layout import StorageLayout
from postlens.sources.raw_csv import RawZone, decode_posts
from postlens.sources.tables import CompanyTable, write_by_company
from postlens.sources.workspace import scratch_tables


def resolved_locations(spark: SparkSession, layout: StorageLayout) -> CompanyTable:
    """Return the ``resolved_locations`` table of assignments numbered after the supplied ones."""
    return CompanyTable(
        spark, layout.table("resolved_locations"), POST_LOCATIONS_SCHEMA
    )


def locate_collected_posts(
    assignments: Assignments, layout: StorageLayout, companies: Sequence[str]
) -> DataFrame:
    """Resolve profile locations for the given companies' raw posts that have no assigned location.

    Returns the ``located`` table, with the resolution status of every post.
    """
    spark = assignments.locations.sparkSession
    supplied_locations = assignments.post_locations
    posts = deduplicate_by_id(RawZone(spark, layout.raw).read(companies))
    resolution_results = repairs.resolve_post_locations(
        posts, supplied_locations, assignments.locations
    )
    located = write_by_company(resolution_results, layout.table("located"), companies)
    resolved = located.where(col("status") == repairs.RESOLVED)
    new_assignments = resolved.withColumn(
        "row_no", lit(next_row_no(supplied_locations)).cast("bigint")
    )
    resolved_locations(spark, layout).replace(new_assignments, companies)
    return located


def repair_parent_ids(
    known_posts: DataFrame, layout: StorageLayout, companies: Sequence[str]
) -> DataFrame:
    """Restore rounded parent ids in the given companies' raw posts and write ``repaired_posts``.

    Parents are looked up in both the raw posts and ``known_posts``. Posts whose parent id cannot be
    repaired are also reported in the rejects.
    """
    raw_records = RawZone(known_posts.sparkSession, layout.raw).fields(companies)
    raw_records = raw_records.withColumn("parent_field", col("in_reply_to"))
    with scratch_tables(known_posts.sparkSession) as save:
        posts = save(decode_posts(raw_records, ["company", "parent_field"]))
        repaired = repairs.repair_parents(posts, known_posts)
        repaired = write_by_company(repaired, layout.table("repaired_posts"), companies)
    unrepaired = repaired.where(col("parent_status").isin(*repairs.UNREPAIRED_STATUSES))
    rejects = unrepaired.select(*POST_KEY, "parent_field", "parent_status")
    write_by_company(rejects, layout.rejects("repaired_posts"), companies)
    return repaired.drop("parent_field")
