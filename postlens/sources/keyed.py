"""Merge-on-read Parquet tables with one row per key, where merges write only their changes.

Each write commits a ``version=<number>-changes`` or ``version=<number>-snapshot`` directory with a
single rename. Readers reconstruct the table by applying later changes to the latest snapshot.
Compaction writes a new snapshot to reduce that work. Only one writer is supported at a time, but
compaction may run concurrently with it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lead, lit, struct
from pyspark.sql.types import StructType

from postlens.operators import merges
from postlens.operators.skew import join_dimension
from postlens.sources.filesystem import FileSystem
from postlens.sources.tables import create_empty_df

_VERSION_PREFIX = "version="
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_DELETED_COL = "_deleted"


class KeyedTable:
    """A merge-on-read table with a primary key. It reads as empty before the first write.

    ``keys`` must be non-null. Files are sorted by them, so list the most selective key first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._empty = create_empty_df(spark, schema)
        self._files = FileSystem(spark, path)
        for name in self._files.children(path):
            if not name.startswith(_VERSION_PREFIX):
                raise ValueError(
                    f"{path} holds {name}, so it isn't a table of merged changes"
                )

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the table at ``path``, if any, reading its keys from the schema metadata."""
        version_dirs = FileSystem(spark, path).children(path)
        if not version_dirs or not version_dirs[-1].startswith(_VERSION_PREFIX):
            return None
        latest_df = spark.read.parquet(f"{path}/{version_dirs[-1]}")
        keys = latest_df.schema[_DELETED_COL].metadata["keys"]
        return cls(spark, path, latest_df.drop(_DELETED_COL).schema, keys)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching ``keys_df`` on the key columns it contains.

        The range of those keys is pushed down to the scans.
        """
        version_dirs = self._files.children(self._path)
        snapshot_dirs = [name for name in version_dirs if name.endswith(_SNAPSHOT)][-1:]
        change_dirs = [name for name in version_dirs if [name] > snapshot_dirs]
        base_df = self._scan(snapshot_dirs)
        changes_df = self._scan(change_dirs)
        if keys_df is not None and version_dirs:
            base_df, changes_df = self._restrict([base_df, changes_df], keys_df)
        if change_dirs:
            # A key has one row per version, so map-side aggregation would gain little. A window
            # avoids it and lets Spark prune columns that aren't used downstream.
            next_version = lead("version").over(
                Window.partitionBy(*self.keys).orderBy("version")
            )
            latest_df = (
                changes_df.withColumn("_next", next_version)
                .where(isnull("_next"))
                .drop("_next")
            )
            unchanged_df = base_df.join(
                changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
            )
            base_df = unchanged_df.unionByName(latest_df.where(~col(_DELETED_COL)))
        return base_df.select(*self._empty.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        self._add(
            rows.withColumn(_DELETED_COL, lit(False)), self._version() + 1, _SNAPSHOT
        )

    def upsert(
        self,
        rows: DataFrame,
        update_condition: merges.UpdateCondition | None = None,
        current_df: DataFrame | None = None,
    ) -> None:
        """Idempotently upsert ``rows`` (one per key), subject to ``update_condition`` if given.

        ``current_df`` is a subset of this table that includes every existing row for those keys.
        If it is omitted, the rows are looked up, which evaluates ``rows`` several times.
        """
        if update_condition:
            current_df = self.read(rows) if current_df is None else current_df
            rows = merges.upsert(
                current_df, rows, self.keys, update_condition, changes_only=True
            )
        self._add(
            rows.withColumn(_DELETED_COL, lit(False)), self._version() + 1, _CHANGES
        )

    def rewrite(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        row_struct = struct(*self._empty.columns)
        joined_df = old_df.select(*self.keys, row_struct.alias("old")).join(
            new_df.select(*self.keys, row_struct.alias("new")), self.keys, "full"
        )
        changes_df = joined_df.where(~equal_null("old", "new")).select(
            coalesce("new", "old").alias("row"), isnull("new").alias(_DELETED_COL)
        )
        self._add(
            changes_df.select("row.*", _DELETED_COL), self._version() + 1, _CHANGES
        )

    def compact(self, keep_snapshots: int = 2) -> list[str]:
        """Compact pending changes into a snapshot and return the paths of expired versions.

        Versions older than the last ``keep_snapshots`` snapshots are expired; no reader needs them.
        """
        if keep_snapshots < 1:
            raise ValueError("The last snapshot is the table itself and has to be kept")
        version_dirs = self._files.children(self._path)
        if version_dirs and version_dirs[-1].endswith(_CHANGES):
            rows = (
                self.read()
                .repartitionByRange(*self.keys)
                .withColumn(_DELETED_COL, lit(False))
            )
            self._add(rows, _parse_version_number(version_dirs[-1]), _SNAPSHOT)
            version_dirs = self._files.children(self._path)
        retained = [name for name in version_dirs if name.endswith(_SNAPSHOT)][
            -keep_snapshots:
        ]
        expired = [
            name
            for name in version_dirs
            if len(retained) == keep_snapshots and name < retained[0]
        ]
        return [f"{self._path}/{name}" for name in expired]

    def statement(self) -> str:
        """Return a SQL query for the current rows that stays valid as versions are added or expire."""
        columns, keys = (
            ", ".join(f"`{c}`" for c in cols)
            for cols in (self._empty.columns, self.keys)
        )
        return f"""
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY version DESC) AS _age
                FROM parquet.`{self._path.replace("`", "``")}`
            ) WHERE _age = 1 AND NOT {_DELETED_COL}"""

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        empty_df = self._empty.withColumns(
            {_DELETED_COL: lit(False), "version": lit("")}
        )
        if not version_dirs:
            return empty_df
        reader = self._spark.read.schema(empty_df.schema).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{name}" for name in version_dirs))

    def _restrict(
        self, dfs: Sequence[DataFrame], keys_df: DataFrame
    ) -> list[DataFrame]:
        keys = [name for name in self.keys if name in keys_df.columns]
        in_range = col(keys[0]).between(
            *keys_df.agg(F.min(keys[0]), F.max(keys[0])).first()
        )
        distinct_keys_df = keys_df.select(struct(*keys).alias("_key")).distinct()
        keyed_dfs = (df.where(in_range).withColumn("_key", struct(*keys)) for df in dfs)
        return [
            join_dimension(df, distinct_keys_df, "_key", "left_semi", self.keys)
            for df in keyed_dfs
        ]

    def _version(self) -> int:
        return max(
            map(_parse_version_number, self._files.children(self._path)), default=0
        )

    def _add(self, rows: DataFrame, version: int, version_type: str) -> None:
        deleted_col = col(_DELETED_COL).alias(
            _DELETED_COL, metadata={"keys": self.keys}
        )
        sorted_df = rows.select(*self._empty.columns, deleted_col).sortWithinPartitions(
            *self.keys
        )
        with self._files.staging(self._path) as staging_path:
            sorted_df.write.parquet(staging_path)
            self._files.rename(
                staging_path,
                f"{self._path}/{_VERSION_PREFIX}{version:012}-{version_type}",
            )


def _parse_version_number(name: str) -> int:
    return int(name.removeprefix(_VERSION_PREFIX).partition("-")[0])
