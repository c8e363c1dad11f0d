"""Helpers for building test inputs and comparing results. All posts, names and handles are synthetic."""

import csv
import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from postlens import schema
from postlens.classifiers import model_classifier
from postlens.queries.specifications import with_shared_views
from postlens.sources.filesystem import FileSystem

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def at(**offset):
    """Return a timestamp at the given offset from 2024-05-01 12:00 UTC."""
    return NOON + timedelta(**offset)


def make_arrow_table(rows, ddl):
    """Build an Arrow table from dicts or tuples. Missing columns are filled with nulls."""
    spark_schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def with_row_numbers(rows):
    """Add a 1-based ``row_no`` to each dict row and default ``company`` to ``acme``."""
    return [
        {"row_no": n, "company": "acme", **row} for n, row in enumerate(rows, start=1)
    ]


def make_stored_posts(spark, rows):
    return make_df(spark, with_row_numbers(rows), schema.STORED_POSTS_SCHEMA)


def entry(post_id, text="hello", handle="ana", **fields):
    return {
        "id": post_id,
        "text": text,
        "user": {"id": 7, "screen_name": handle},
        **fields,
    }


def page(page_no, entries, crawl="c1", company="acme"):
    metadata = {
        "crawl_id": crawl,
        "company": company,
        "fetched_at": at(minutes=page_no),
    }
    return {**metadata, "page_no": page_no, "posts": entries}


def response(*scores):
    return [[{"label": "ignored", "score": score} for score in scores]]


def keyword_classifier(text_counter=None, batch_size=256):
    """Return a stub classifier that scores "good" as positive and "bad" as negative.

    The model raises ``ValueError`` on "reject" and ``RuntimeError`` on "crash". The optional
    accumulator ``text_counter`` counts the texts passed to the model.
    """

    def predict(texts):
        if text_counter is not None:
            text_counter.add(len(texts))
        if "crash" in texts:
            raise RuntimeError("made-up breakdown")
        if "reject" in texts:
            raise ValueError("made-up rejection")
        scores_by_text = {"good": (1.0, 0.0, 0.0), "bad": (0.0, 0.0, 1.0)}
        return [scores_by_text.get(text, (0.25, 0.5, 0.25)) for text in texts]

    return model_classifier(lambda: predict, batch_size)


def failing(table):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return table.where(assert_true(rand() > 2, "made-up failure").isNull())


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass error recovery handlers."""


@contextmanager
def killed_after(renames):
    """Allow ``renames`` file or directory renames in the block, then simulate a crash on the next."""
    original_rename = FileSystem.rename
    call_counter = count()

    def rename_or_crash(*args):
        if next(call_counter) >= renames:
            raise SimulatedCrash
        original_rename(*args)

    with patch.object(FileSystem, "rename", rename_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def assert_replay_is_idempotent(job):
    """Assert that replaying the last micro-batch leaves the result unchanged.

    Simulates a job that stopped after writing the batch but before committing it to the checkpoint.
    """
    rows_before = collect_sorted_rows(job.result())
    for checkpoint in job.writers:
        commits_dir = Path(checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    job.catch_up()
    assert collect_sorted_rows(job.result()) == rows_before


def get_file_mtimes(directory):
    """Map the relative path of each non-hidden file to its modification time."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (directory / path).stat().st_mtime_ns for path in visible_paths}


def read_csv_rows(path):
    """Read a ``*``-delimited file with the standard library CSV reader."""
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter="*"))


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame's rows as tuples, sorted by value for deterministic comparison."""
    return to_sorted_tuples((table.select(*columns) if columns else table).toArrow())


def to_sorted_tuples(table):
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=_sort_key)


def explain_plan(table):
    with redirect_stdout(io.StringIO()) as output:
        table.explain()
    return output.getvalue()


@contextmanager
def written_plans():
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans[path] = explain_plan(writer._df)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def run_sql(data_dir, sql):
    """Run a DuckDB query against an archive's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Run a query that may reference the shared views and return its rows as sorted tuples."""
    return to_sorted_tuples(run_sql(data_dir, with_shared_views(sql)))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows are equal ignoring order, with a tolerance for rounding in floating-point sums."""
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _approx_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (True, [_sort_key(item) for item in value])
    return (value is not None, value)
