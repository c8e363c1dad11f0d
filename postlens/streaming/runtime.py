"""Sources, sinks and configuration shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from postlens.schema import SEARCH_PAGES_SCHEMA
from postlens.session import is_local
from postlens.sources import pages
from postlens.sources.filesystem import FileSystem
from postlens.sources.folders import decode_folder_label, with_folder_labels
from postlens.sources.layout import StorageLayout
from postlens.sources.tables import create_empty_df, write_table

# Process backlogs in micro-batches of this size, so a restart repeats at most one batch of work.
MAX_BATCH_BYTES = 64 * 2**30

# Maximum number of values worth pushing down to a scan as an IN filter.
LOOKUP_VALUES = 1_000

# State is never evicted, so keep it on disk. Explicit session settings override these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Stream writers keyed by checkpoint path, plus a function that reads their current output."""

    spark: SparkSession
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Trigger a micro-batch every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = dict(_STATE_STORE_CONF)
        if is_local(self.spark):
            # Streams never coalesce small partitions, and 200 state stores overload one machine.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with _with_default_conf(self.spark, settings):
            return [
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
                for checkpoint, writer in self.writers.items()
            ]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def stream_pages(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream search pages from the JSON files arriving at ``path``."""
    return _read_file_stream(
        spark,
        path,
        SEARCH_PAGES_SCHEMA,
        batch_bytes,
        format="json",
        **pages.READ_OPTIONS,
    )


def stream_rows(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from the Parquet files arriving at ``path``."""
    return _read_file_stream(
        spark, path, schema, batch_bytes, format="parquet", recursiveFileLookup="true"
    )


def append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build an exactly-once append writer for a Parquet table partitioned by company."""
    writer = with_folder_labels(rows).writeStream.format("parquet")
    return writer.partitionBy("company").option("path", path)


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``append_writer`` or ``write_batch``, or an empty DataFrame if none."""
    empty_df = create_empty_df(spark, schema)
    if not FileSystem(spark, path).children(path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def create_append_job(rows: DataFrame, layout: StorageLayout, name: str) -> StreamJob:
    """Create a job that appends ``rows`` to the table ``name``."""
    spark = rows.sparkSession
    path = layout.table(name)

    def read_result() -> DataFrame:
        return read_appended(spark, path, rows.schema).withColumn(
            "company", decode_folder_label("company")
        )

    return StreamJob(
        spark, {layout.checkpoint(name): append_writer(rows, path)}, read_result
    )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique name for the current micro-batch that is stable across retries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if not query_id:
        raise RuntimeError(
            "Only a function that a stream calls for its batch can name a delivery"
        )
    return f"stream-{query_id}-{batch_id:09}"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own partition of a Parquet table, overwriting it on retry."""
    # Group batches by thousands so that a write never lists more than 1,000 sibling directories.
    return write_table(rows, f"{path}/thousand={batch_id // 1000}/batch={batch_id}")


@dataclass(frozen=True)
class BatchLog:
    """A log of all rows a stream has processed, used to recompute results invalidated by late data.

    Files are sorted by the ``index`` column to enable data skipping on lookups.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    index: str

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's distinct rows to the log and return them."""
        return write_batch(
            batch_df.distinct().sortWithinPartitions(self.index), self.path, batch_id
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Return the logged rows, with their ``batch``, that match the index values in ``rows``.

        Above ``LOOKUP_VALUES`` distinct values, a range filter is used and may return extra rows.
        """
        log_df = self.spark.read.schema(self.schema).parquet(self.path).drop("thousand")
        index_values = [
            row[0] for row in rows.select(self.index).distinct().take(LOOKUP_VALUES + 1)
        ]
        if len(index_values) > LOOKUP_VALUES:
            bounds = rows.agg(F.min(self.index), F.max(self.index)).first()
            return log_df.where(col(self.index).between(*bounds))
        return log_df.where(col(self.index).isin(index_values))


def _read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int,
    **options: str,
) -> DataFrame:
    FileSystem(spark, path).make_folder(path)
    # By default, Spark silently skips files more than a week older than the newest file seen.
    limits = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.load(path, schema=schema, **limits, **options)


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. Queries copy them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
