"""Replay archived tables through a streaming job to rebuild its state or test it."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from postlens.sources.filesystem import FileSystem
from postlens.sources.layout import StorageLayout
from postlens.sources.pages import page_writer
from postlens.streaming.runtime import StreamJob, stream_pages, stream_rows


class ArchiveReplay:
    """Replay each archived row exactly once, unmodified, into an empty storage root.

    Rows are hash-partitioned into ``num_waves`` waves regardless of arrival order, and the job
    restarts between waves. This simulates the late data and restarts seen in production.
    """

    def __init__(self, spark: SparkSession, layout: StorageLayout, num_waves: int = 2):
        self.layout = layout
        self._spark = spark
        self._waves = num_waves
        self._files = FileSystem(spark, layout.root)
        self._feeds: dict[str, DataFrameWriter] = {}

    def pages(self, pages: DataFrame) -> DataFrame:
        """Register search pages for replay and return their input stream."""
        self._feeds[self.layout.landing] = page_writer(
            self._in_waves(pages, "crawl_id", "page_no")
        )
        return stream_pages(self._spark, self.layout.landing)

    def rows(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df``, which must have a ``row_no``, for replay and return its input stream."""
        input_dir = self.layout.arrivals(name)
        self._feeds[input_dir] = self._in_waves(df, "row_no").write.format("parquet")
        return stream_rows(self._spark, input_dir, df.schema)

    def through(self, job: StreamJob) -> DataFrame:
        """Run ``job`` to completion after each wave and return its final output."""
        with self._files.staging(self.layout.root) as staging_dir:
            for feed_idx, writer in enumerate(self._feeds.values()):
                writer.partitionBy("wave").save(f"{staging_dir}/{feed_idx}")
            for wave in range(self._waves):
                for feed_idx, input_dir in enumerate(self._feeds):
                    wave_dir = f"{staging_dir}/{feed_idx}/wave={wave}"
                    if self._files.exists(wave_dir):
                        self._files.rename(wave_dir, f"{input_dir}/wave-{wave}")
                job.catch_up()
        return job.result()

    def _in_waves(self, df: DataFrame, *key_cols: str) -> DataFrame:
        return df.withColumn("wave", pmod(xxhash64(*key_cols), lit(self._waves)))
