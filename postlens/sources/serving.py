"""Serving-layer SQL tables for dashboards, registered in the Spark catalog by default."""

import hashlib
import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postlens.operators.companies import filter_companies
from postlens.sources.filesystem import FileSystem
from postlens.sources.folders import (
    PartitionedDirectory,
    decode_folder_label,
    replacing_folder,
)
from postlens.sources.keyed import KeyedTable
from postlens.sources.tables import CompanyTable, write_by_company, write_table


class ServingStore(Protocol):
    """SQL database interface required by the publishing jobs."""

    def exists(self, table: str) -> bool:
        """Return whether the table has been written."""

    def read(self, table: str) -> DataFrame:
        """Read the current contents of the table."""

    def replace(
        self, table: str, rows: DataFrame, companies: Sequence[str] | None = None
    ) -> None:
        """Overwrite the rows of ``companies`` (default: all). Existing rows survive a failure."""

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table that has a ``company`` column."""

    def merge(self, table: str, rows: DataFrame) -> None:
        """Upsert posts by company and id without rewriting other rows."""


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe as an unquoted SQL identifier, else raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


class CatalogStore:
    """A database of external Parquet tables under ``path``, partitioned by company where present.

    The files are the source of truth: a table missing from the session's catalog is registered on
    first use. Merge targets are stored as a ``KeyedTable`` and exposed as a view in the catalog.
    If ``database`` is omitted, the name is derived from the path to avoid collisions between stores.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        digest = hashlib.sha256(path.encode()).hexdigest()
        self.database = validate_identifier(database or f"serving_{digest[:12]}")
        self._spark = spark
        self._path = FileSystem(spark, path).qualified(path)
        self._folders = PartitionedDirectory(spark, self._path)

    def exists(self, table: str) -> bool:
        """Return whether the table has been written."""
        return table in self._folders.current()

    def read(self, table: str) -> DataFrame:
        """Read the current contents of the table, with ``company`` as the first column."""
        table_dir = self._folders.current().get(table, self._location(table))
        keyed_table = KeyedTable.find(self._spark, table_dir)
        if not self._spark.catalog.tableExists(self._name(table)):
            self._register(table, keyed_table or self._stored_schema(table_dir))
        if keyed_table:
            return keyed_table.read()
        df = self._spark.table(self._name(table))
        # The catalog does not track directories that were moved to a backup location during a swap.
        if not PartitionedDirectory(self._spark, table_dir).is_settled():
            df = CompanyTable(self._spark, table_dir, df.schema).read()
        else:
            df = (
                df
                if table_dir == self._location(table)
                else self._spark.read.parquet(table_dir)
            )
            df = df.withColumns(
                {
                    name: decode_folder_label(name)
                    for name in df.columns
                    if name == "company"
                }
            )
        return df.select(*sorted(df.columns, key=lambda name: name != "company"))

    def replace(
        self, table: str, rows: DataFrame, companies: Sequence[str] | None = None
    ) -> None:
        """Overwrite the rows of ``companies`` (default: all) without rewriting other files.

        Only a full overwrite may change the table's schema.
        """
        location = self._location(table)
        keyed_table = KeyedTable.find(self._spark, location)
        if companies is None and (keyed_table or not self._fits(table, rows)):
            with replacing_folder(self._spark, location) as staging_dir:
                (write_by_company if "company" in rows.columns else write_table)(
                    rows, staging_dir
                )
                self._forget(table)
        elif keyed_table:
            self._require_fit(table, rows)
            keyed_table.rewrite(filter_companies(keyed_table.read(), companies), rows)
            return
        elif "company" in rows.columns:
            self._require_fit(table, rows)
            write_by_company(rows, location, companies)
        else:
            write_table(rows, location)
        self._register(table, rows.schema)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table that has a ``company`` column."""
        if KeyedTable.find(self._spark, self._location(table)):
            self.merge(table, rows)
        else:
            self._require_fit(table, rows)
            CompanyTable(self._spark, self._location(table), rows.schema).append(rows)
            self._register(table, rows.schema)

    def merge(self, table: str, rows: DataFrame) -> None:
        """Upsert posts by company and id. Only the first merge rewrites the table's existing data."""
        self._folders.recover()
        self._require_fit(table, rows)
        location = self._location(table)
        keys = ["id", "company"]
        if not KeyedTable.find(self._spark, location):
            existing_df = self.read(table) if self.exists(table) else rows.limit(0)
            with replacing_folder(self._spark, location) as staging_dir:
                KeyedTable(self._spark, staging_dir, rows.schema, keys).replace(
                    existing_df
                )
                self._forget(table)
        keyed_table = KeyedTable(self._spark, location, rows.schema, keys)
        keyed_table.upsert(rows)
        self._register(table, keyed_table)

    def _fits(self, table: str, rows: DataFrame) -> bool:
        return not self.exists(table) or dict(self.read(table).dtypes) == dict(
            rows.dtypes
        )

    def _require_fit(self, table: str, rows: DataFrame) -> None:
        if not self._fits(table, rows):
            raise ValueError(
                f"{table} has other columns; replace all its rows to change them"
            )

    def _forget(self, table: str) -> None:
        """Drop an external table or view from the catalog, leaving its data files in place."""
        qualified_name = self._name(table)
        catalog = self._spark.catalog
        if catalog.tableExists(qualified_name):
            object_type = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
                catalog.getTable(qualified_name).tableType
            )
            if not object_type:
                raise ValueError(
                    f"{qualified_name} is a managed table, which this store didn't make"
                )
            self._spark.sql(f"DROP {object_type} {qualified_name}")

    def _stored_schema(self, table_dir: str) -> StructType:
        stored_df = self._spark.read.parquet(table_dir)
        if "company" in stored_df.columns:
            stored_df = stored_df.withColumn("company", col("company").cast("string"))
        return stored_df.schema

    def _register(self, table: str, definition: StructType | KeyedTable) -> None:
        qualified_name = self._name(table)
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self._path},
        )
        if isinstance(definition, KeyedTable):
            self._spark.sql(
                f"CREATE VIEW IF NOT EXISTS {qualified_name} AS {definition.statement()}"
            )
            return
        is_partitioned = "company" in definition.names
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({definition.toNullable().toDDL()}) USING parquet "
            f"{'PARTITIONED BY (company)' if is_partitioned else ''} LOCATION :path",
            {"path": self._location(table)},
        )
        if is_partitioned:
            self._spark.catalog.recoverPartitions(qualified_name)
        self._spark.catalog.refreshTable(qualified_name)

    def _name(self, table: str) -> str:
        return f"{self.database}.{validate_identifier(table)}"

    def _location(self, table: str) -> str:
        return f"{self._path}/{validate_identifier(table)}"
