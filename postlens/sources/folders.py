"""Crash-safe overwrite of selected partitions in a directory.

Spark's overwrite modes delete a partition before its replacement is in place, and they leave a
partition untouched when the new data has no rows for it. Here the new partitions are fully staged
first. Each old partition is then moved to ``_outgoing``, where it remains readable until its
replacement has been renamed into place. Old partitions end up in ``_replaced`` and are never
deleted: expire them with a lifecycle rule. Only one writer per directory is supported at a time.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from postlens.sources.filesystem import FileSystem, escape_name

# Spark reads an empty partition value as null, and skips directories that begin with "_" or ".".
# Such company names, and those that begin with the escape prefix, are prefixed in directory names.
_ESCAPE_PREFIX = "~"
_NEEDS_ESCAPE_PATTERN = r"^(?=[_.~]|(?![\s\S]))"


def folder_label(company: str) -> str:
    """Return the company's partition value, adding the escape prefix if needed."""
    return re.sub(_NEEDS_ESCAPE_PATTERN, _ESCAPE_PREFIX, company)


def with_folder_labels(df: DataFrame, partition_col: str = "company") -> DataFrame:
    """Set ``partition_col`` to each company's ``folder_label`` for partitioned writes."""
    return df.withColumn(
        partition_col, regexp_replace("company", _NEEDS_ESCAPE_PATTERN, _ESCAPE_PREFIX)
    )


def decode_folder_label(label: Column | str) -> Column:
    """Convert a ``folder_label`` back to the company name."""
    return regexp_replace(label, f"^{_ESCAPE_PREFIX}", "")


class PartitionedDirectory:
    """A directory with one subdirectory, ``<prefix><value>``, per partition value."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        self.files = FileSystem(spark, path)
        self._path = path
        self._prefix = prefix
        self._outgoing = f"{path}/_outgoing"

    def current(self, values: Iterable[str] | None = None) -> dict[str, str]:
        """Map existing partition values to their paths, optionally filtered to ``values``."""
        requested_names = (
            None if values is None else {unquote(self._name(value)) for value in values}
        )
        return {
            unquote(name).removeprefix(self._prefix): f"{parent}/{name}"
            for parent in (self._outgoing, self._path)
            for name in self.files.children(parent)
            if name.startswith(self._prefix)
            and (requested_names is None or unquote(name) in requested_names)
        }

    def is_settled(self) -> bool:
        """Return False if a partition swap is in progress or was interrupted."""
        return not self.files.exists(self._outgoing)

    @contextmanager
    def replacing(self, values: Iterable[str] | None) -> Iterator[str]:
        """Yield a staging path for new partitions and commit them if the block succeeds.

        Staged directories are named ``<value>`` or, as with ``partitionBy``, ``<column>=<value>``.
        Existing partitions with no staged replacement are emptied if they are in ``values`` (or
        ``values`` is ``None``), and left unchanged otherwise.
        """
        with self.files.staging(self._path) as staging_path:
            yield staging_path
            self.recover()
            staged_paths = {
                unquote(name.rpartition("=")[2]): f"{staging_path}/{name}"
                for name in self.files.children(staging_path)
            }
            existing_paths = self.current(
                None if values is None else [*values, *staged_paths]
            )
            # Preserve existing directory names, which another tool may have written unescaped.
            target_names = {value: self._name(value) for value in staged_paths}
            target_names |= {
                value: path.rpartition("/")[2] for value, path in existing_paths.items()
            }
            for value, name in target_names.items():
                if value not in staged_paths:
                    staged_paths[value] = f"{staging_path}/{name}"
                    self.files.make_folder(staged_paths[value])
                self._swap(name, staged_paths[value])
            self.recover()

    def recover(self) -> None:
        """Restore unreplaced partitions from ``_outgoing`` and move the rest to ``_replaced``."""
        if self.is_settled():
            return
        for name in set(self.files.children(self._outgoing)) - set(
            self.files.children(self._path)
        ):
            self.files.rename(f"{self._outgoing}/{name}", f"{self._path}/{name}")
        backup_name = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.files.make_folder(f"{self._path}/_replaced")
        self.files.rename(self._outgoing, f"{self._path}/_replaced/{backup_name}")

    def _name(self, value: str) -> str:
        name = self._prefix + escape_name(value)
        if not name or name.startswith(("_", ".")):
            raise ValueError(
                f"{value!r} can't name a folder: Spark would take it for a hidden one"
            )
        return name

    def _swap(self, name: str, staged_path: str) -> None:
        target_path = f"{self._path}/{name}"
        if self.files.exists(target_path):
            self.files.make_folder(self._outgoing)
            self.files.rename(target_path, f"{self._outgoing}/{name}")
        try:
            self.files.rename(staged_path, target_path)
        except Exception:
            self.recover()
            raise


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a single directory that replaces ``path`` if the block succeeds."""
    parent, _, name = path.rpartition("/")
    partition_col, separator, _ = name.rpartition("=")
    with PartitionedDirectory(spark, parent, partition_col + separator).replacing(
        []
    ) as staging_path:
        yield f"{staging_path}/{name}"
