"""Hadoop file system operations that DataFrame readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def escape_name(value: str) -> str:
    """Percent-encode a value for use as a file name, as Spark does for partition values."""
    return re.sub(
        r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value
    )


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)
        if is_instance_of(self._gateway, self._fs, self._hadoop.LocalFileSystem):
            # The checksummed LocalFileSystem wrapper doesn't support concat.
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme, resolved against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot rename {source} to {target}")

    def publish_file(self, source: str, target: str) -> None:
        """Move a completed file to ``target`` in a single rename, overwriting any existing file."""
        rename_enum = self._hadoop.Options.Rename
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        options = self._array(rename_enum, [rename_enum.OVERWRITE])
        context.rename(self._path(source), self._path(target), options)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. Intended for small files."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def can_concatenate(self, directory: str) -> bool:
        """Return whether concat is supported, as on HDFS and local disks but not object stores."""
        return self._fs.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate non-empty files into a new file in the same directory. HDFS moves no data."""
        self.write_bytes(target, b"")
        paths = self._array(self._path, [self._path(source) for source in sources])
        self._fs.concat(self._path(target), paths)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path(staging_path), True)

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
