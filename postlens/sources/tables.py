"""Parquet tables that let a job overwrite only the partitions it changes.

Tables use Spark's standard ``column=value`` layout, so any Parquet reader can open them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from postlens.sources.folders import (
    PartitionedDirectory,
    decode_folder_label,
    folder_label,
    replacing_folder,
    with_folder_labels,
)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(1).select(*columns).where(lit(False))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``rows`` and return the stored data."""
    with replacing_folder(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class CompanyTable:
    """A table partitioned by company. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = _to_struct_type(schema)
        self._folders = PartitionedDirectory(spark, path, "company=")

    def read(self, companies: Sequence[str] | None = None) -> DataFrame:
        """Read the rows of ``companies`` (default: all) without listing other partitions' files."""
        dirs_by_base_path: dict[str, list[str]] = {}
        for partition_dir in self._folders.current(
            _to_folder_labels(companies)
        ).values():
            dirs_by_base_path.setdefault(partition_dir.rpartition("/")[0], []).append(
                partition_dir
            )
        scans = [
            self._spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*partition_dirs)
            for base_path, partition_dirs in dirs_by_base_path.items()
        ]
        if not scans:
            return create_empty_df(self._spark, self._schema)
        df = reduce(DataFrame.unionByName, scans)
        return df.withColumn("company", decode_folder_label("company")).select(
            *self._schema.names
        )

    def replace(
        self, rows: DataFrame, companies: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite the partitions of ``companies`` (default: all) and return the stored data."""
        with self._folders.replacing(_to_folder_labels(companies)) as staging_dir:
            self._writer(rows).parquet(staging_dir)
        return self.read(companies)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self._folders.recover()
        self._writer(rows).mode("append").parquet(self._path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return with_folder_labels(rows.select(*self._schema.names)).write.partitionBy(
            "company"
        )


def _to_folder_labels(companies: Sequence[str] | None) -> list[str] | None:
    return None if companies is None else [folder_label(name) for name in companies]


def write_by_company(
    rows: DataFrame, path: str, companies: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the partitions of ``companies`` at ``path`` and return the stored data."""
    return CompanyTable(rows.sparkSession, path, rows.schema).replace(rows, companies)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
