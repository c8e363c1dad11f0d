"""The ``warc`` Spark data source, for any file system that PyArrow supports.

Each record maps to one row. Filters on header columns are pushed down and evaluated before the
content block is decompressed. Reader options are ``payloads`` (``false`` to read headers only) and
``partition_bytes``; writer options are ``file_bytes`` and the gzip compression ``level``.
"""

import io
import operator
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.llm.warc_records import BLANK_LINE, Headers, compress_record, read_records

# Headers with a dedicated column. The rest go into a map column, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_OPERATORS = {
    datasource.IsNull: operator.is_,
    datasource.IsNotNull: operator.is_not,
}
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 1 << 10


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options
) -> DataFrame:
    """Read records matching ``where`` from a WARC file or a directory tree of ``.warc[.gz]`` files.

    The schema has ``HEADER_COLUMNS``, ``content_length``, ``other_headers``, and the content block
    split into ``http_head`` (null unless the block is an HTTP message) and ``payload``.
    """
    _register(spark)
    records = spark.read.format("warc").options(**options).load(path).where(where)
    # Spark 4.1 reuses one reader per ``load``, so filters pushed down for one query would leak into
    # the next on the same DataFrame. This nondeterministic predicate blocks further pushdown.
    return records.where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append rows with the ``read_warc`` schema to the directory ``path``. Omits null headers."""
    _register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


class WarcSource(datasource.DataSource):
    """Data source that reads uncompressed or gzipped WARC files and writes gzipped ones."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"{name} string" for name in HEADER_COLUMNS]
        columns += ["content_length bigint", "other_headers map<string, string>"]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_head binary", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 1 << 24))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only added to; write to a new folder instead"
            )
        file_bytes = self.options.get("file_bytes", 1 << 27)
        level = self.options.get("level", 1)
        return WarcWriter(self.options["path"], int(file_bytes), int(level))


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Reader that assigns whole files to partitions, since WARC files are not splittable."""

    path: str
    columns: pa.Schema
    partition_bytes: int
    filters: tuple[datasource.Filter, ...] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        filesystem, path = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file for file in listing if file.is_file and _is_archive(file.base_name)
            ]
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.columns)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.columns)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        needs_blocks = not {"http_head", "payload"}.isdisjoint(self.columns.names)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            for headers, read_block in read_records(file):
                row = _headers_to_row(headers)
                if all(_evaluate_filter(condition, row) for condition in self.filters):
                    yield row | _split_block(row, read_block()) if needs_blocks else row


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writer that stages hidden files and renames those of successful task attempts on commit."""

    path: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, directory = _resolve_filesystem(self.path)
        filesystem.create_dir(directory)
        members, filenames = self._members(iterator), []
        for first_member in members:
            filenames.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{directory}/_{filenames[-1]}", None, 1 << 20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(filenames)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, directory = _resolve_filesystem(self.path)
        filesystem.create_dir(directory)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{directory}/_{name}", f"{directory}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, directory = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{directory}/_{name}")

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                for row in batch.slice(offset, _BATCH_ROWS).to_pylist():
                    headers = [
                        (header, row.get(name))
                        for name, header in HEADER_COLUMNS.items()
                    ]
                    headers += row.get("other_headers") or []
                    non_null_headers = (
                        header for header in headers if header[1] is not None
                    )
                    block = (row.get("http_head") or b"") + (row.get("payload") or b"")
                    yield compress_record(non_null_headers, block, self.level)


def _register(spark: SparkSession) -> None:
    # Spark rejects a source that implements filter pushdown unless this setting is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def _is_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz")) and not name.startswith(("_", "."))


def _headers_to_row(headers: Headers) -> dict:
    remaining = dict(headers)
    row = {
        name: remaining.pop(header.lower(), None)
        for name, header in HEADER_COLUMNS.items()
    }
    return row | {
        "content_length": int(remaining.pop("content-length")),
        "other_headers": remaining,
    }


def _split_block(row: dict, block: bytes) -> dict:
    if not (row["content_type"] or "").startswith("application/http"):
        return {"payload": block}
    http_head, separator, payload = block.partition(BLANK_LINE)
    return {"http_head": http_head + separator, "payload": payload}


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in _COMPARISON_OPERATORS | _NULL_OPERATORS
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with null returns ``None``."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if type(condition) in _NULL_OPERATORS:
        return _NULL_OPERATORS[type(condition)](value, None)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )
