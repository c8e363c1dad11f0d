"""Test WARC I/O with round trips and against gzip. All records, even corrupt ones, are synthetic."""

import gzip
import io
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from postlens.llm.queries import warc_round_trip
from postlens.llm.warc_archive import read_archived_pages, build_page_records
from postlens.llm.warc_records import compress_record, read_records
from postlens.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import (
    PAGES_SCHEMA,
    assert_matches_reference_sql,
    generate_prose,
    read_parquet_records,
    with_conflicting_columns,
)

DATE = "2024-05-01T12:00:00Z"
ARROW_SCHEMA = pa.schema({"record_type": pa.string(), "payload": pa.binary()})


def member(record_type, block, *headers):
    return compress_record([("WARC-Type", record_type), *headers], block, level=6)


def read_all(directory, *filters):
    reader = WarcReader(str(directory), ARROW_SCHEMA, partition_bytes=1)
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def test_round_trip_matches_reference_sql(spark, corpus, data_dir):
    edge_case_pages = [
        None,
        "",
        "é\U0001f600\x00",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_prose(0, 200_000),
        *["copy"] * 300,
    ]
    rows = [
        (-n, "http://a/\r\nWARC-Type: forged" if n % 2 else None, page)
        for n, page in enumerate(edge_case_pages, 1)
    ]
    corpus_dir = corpus(
        "pages", [*rows, *read_parquet_records(data_dir, "pages")], PAGES_SCHEMA
    )
    assert_matches_reference_sql(spark, warc_round_trip, corpus_dir, "pages")


def test_edge_case_rows_round_trip_and_filters_are_pushed_down(spark, tmp_path):
    rows = [
        (None, "a", "large"),
        (1, None, "large"),
        (2, "b", "large"),
        (2, "b", "large"),
    ]
    pages_df = make_df(
        spark, [*rows, (3, "c", "tiny"), (4, "d", "tiny")], PAGES_SCHEMA
    ).coalesce(1)
    records_df = build_page_records(
        with_conflicting_columns(pages_df, "page", "first", "payload"),
        DATE,
        min_revisit_bytes=5,
    )
    write_warc(records_df, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.iterdir())) == 6

    filtered_df = read_warc(
        spark, str(tmp_path), "record_type = 'response' AND target_uri > 'b'"
    )
    assert "response" not in explain_plan(filtered_df) and collect_sorted_rows(
        filtered_df, "target_uri"
    ) == [("c",), ("d",)]

    stored_df = read_warc(spark, str(tmp_path))
    responses_df = stored_df.where("record_type = 'response'")
    actual = collect_sorted_rows(responses_df, "target_uri", "payload", "record_id")
    assert [row[:2] for row in actual] == [
        ("about:blank", b"large"),
        ("c", b"tiny"),
        ("d", b"tiny"),
    ]
    assert (
        collect_sorted_rows(stored_df, "refers_to")
        == [(None,)] * 3 + [(actual[0][2],)] * 3
    )
    assert (
        responses_df.union(stored_df.where("target_uri = 'b'")).union(stored_df).count()
        == 11
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(
        build_page_records(make_df(spark, [], PAGES_SCHEMA), DATE),
        str(tmp_path / "new"),
    )
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_same_records_from_plain_gzipped_and_sized_member_files(tmp_path):
    blocks = [b"", b"\r\n\r\n", generate_prose(0, 9000).encode()]
    sized_members = b"".join(
        member("resource", block, ("Note", "long " * 500)) for block in blocks
    )
    uncompressed = gzip.decompress(sized_members)
    assert uncompressed.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    for name, content in {
        "a.warc.gz": sized_members,
        "b.warc": uncompressed,
        "c.warc.gz": gzip.compress(uncompressed),
    }.items():
        (tmp_path / name).write_bytes(content)
    assert len(WarcReader(str(tmp_path), ARROW_SCHEMA, 1).partitions()) == 3
    assert read_all(tmp_path) == sorted(("resource", block) for block in blocks * 3)
    length_filter = datasource.EqualTo(("content_length",), 4)
    assert read_all(tmp_path, length_filter) == [("resource", blocks[1])] * 3


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    corrupt_member = (
        member("request", generate_prose(0, 9000).encode())[:-100] + b"\xff" * 100
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + member("response", b"fine"))
    is_excluded_type = datasource.In(("record_type",), ("request", "metadata"))
    assert read_all(tmp_path, datasource.Not(is_excluded_type)) == [
        ("response", b"fine")
    ]
    assert read_all(tmp_path, datasource.Not(datasource.EqualTo(("date",), DATE))) == []
    with pytest.raises((ValueError, zlib.error)):
        read_all(tmp_path)


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_truncated_file_raises(unpack):
    with pytest.raises(ValueError, match="ends inside"):
        list(
            read_records(
                io.BytesIO(unpack(member("resource", generate_prose(0).encode()))[:-20])
            )
        )


def test_only_committed_attempts_are_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1000, level=1)
    batch = pa.record_batch([["resource"], [b"x"]], ARROW_SCHEMA)
    failed_attempt, retry_attempt = (writer.write(iter([batch])) for _ in range(2))
    assert read_all(tmp_path) == []
    writer.commit([retry_attempt])
    assert read_all(tmp_path) == [("resource", b"x")]
    writer.abort([failed_attempt, None])
    assert len(list(tmp_path.iterdir())) == 1
