"""Read and restore archives, which store each job input as a Parquet table ``<name>.parquet``.

Landed pages and raw CSV records are also archived as rows. They can be restored unchanged to their
source files to rebuild a storage root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, split

from postlens import schema
from postlens.functions.text import fill_missing
from postlens.sources.filesystem import escape_name
from postlens.sources.folders import (
    PartitionedDirectory,
    folder_label,
    replacing_folder,
    with_folder_labels,
)
from postlens.sources.pages import page_writer

SCHEMAS = {
    "posts": schema.STORED_POSTS_SCHEMA,
    "search_pages": schema.SEARCH_PAGES_SCHEMA,
    "csv_records": schema.CSV_RECORDS_SCHEMA,
    "model_outputs": schema.MODEL_OUTPUTS_SCHEMA,
    "post_locations": schema.POST_LOCATIONS_SCHEMA,
    "post_topics": schema.POST_TOPICS_SCHEMA,
    "hand_labels": schema.HAND_LABELS_SCHEMA,
    "known_users": schema.USERS_SCHEMA,
    "companies": schema.COMPANIES_SCHEMA,
    "locations": schema.LOCATIONS_SCHEMA,
    "topics": schema.TOPICS_SCHEMA,
    "model_terms": schema.MODEL_TERMS_SCHEMA,
}


class Archive:
    """Reader for the archived tables under ``path``, e.g. ``Archive(spark, path)["posts"]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, SCHEMAS[name])

    def read(self, name: str, read_schema: str) -> DataFrame:
        """Read a table, loading only the columns and nested fields in ``read_schema``."""
        return self.spark.read.schema(read_schema).parquet(
            f"{self.path}/{name}.parquet"
        )


def restore_pages(pages_df: DataFrame, landing_path: str) -> None:
    """Append archived search pages to the landing zone as JSON Lines."""
    page_writer(pages_df).mode("append").save(landing_path)


def restore_raw_files(records_df: DataFrame, raw_path: str) -> None:
    """Restore CSV records archived from ``raw/<dataset>/<file>`` to a raw zone.

    Each file becomes a directory of part files, so a very large one isn't written by a single task.
    """
    segments = split("path", "/", 3)
    dataset = fill_missing(get(segments, 1))
    lines_df = records_df.select(
        dataset.alias("company"), get(segments, 2).alias("file"), "record"
    )
    with PartitionedDirectory(records_df.sparkSession, raw_path).replacing(
        []
    ) as staging_path:
        with_folder_labels(lines_df).write.partitionBy("company", "file").text(
            staging_path
        )


def restore_ordered_dataset(records_df: DataFrame, raw_path: str, dataset: str) -> None:
    """Restore archived CSV records as a single raw dataset, sorted by ``record_no``."""
    path = f"{raw_path}/{escape_name(folder_label(dataset))}"
    with replacing_folder(records_df.sparkSession, path) as staging_path:
        records_df.orderBy("record_no").select("record").write.text(staging_path)
