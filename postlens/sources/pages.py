"""Read and write landed search pages: JSON Lines files at any depth under one directory."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from postlens.schema import SEARCH_PAGES_SCHEMA

# Fail on malformed lines, since skipping one would silently drop its posts.
READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed search pages, one row per page."""
    return spark.read.schema(SEARCH_PAGES_SCHEMA).options(**READ_OPTIONS).json(path)


def page_writer(pages_df: DataFrame) -> DataFrameWriter:
    """Return a JSON writer for the landing format, with microsecond-precision fetch times."""
    return pages_df.write.format("json").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
