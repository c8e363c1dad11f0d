"""Estimate audience sizes for any period from precomputed daily sketches."""

from pyspark.sql import DataFrame, SparkSession

from postlens.reports import estimates
from postlens.sources.layout import StorageLayout
from postlens.sources.tables import CompanyTable


def get_sketch_table(spark: SparkSession, layout: StorageLayout) -> CompanyTable:
    """Return ``author_sketches``. ``estimates.estimate_audience_sizes`` accepts any of its days."""
    schema = "company STRING, day DATE, sketch BINARY"
    return CompanyTable(spark, layout.table("author_sketches"), schema)


def estimate_audiences(posts: DataFrame, layout: StorageLayout) -> DataFrame:
    """Write an author sketch per company and day, then estimate audiences from the sketches."""
    sketch_table = get_sketch_table(posts.sparkSession, layout)
    return estimates.estimate_audience_sizes(
        sketch_table.replace(estimates.daily_author_sketches(posts))
    )
