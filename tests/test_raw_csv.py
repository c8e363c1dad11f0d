"""Test raw CSV I/O with edge-case values. All records, including malformed ones, are synthetic."""

import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlens.operators import audits
from postlens.operators.companies import list_companies
from postlens.schema import POST_COLUMNS
from postlens.sources import raw_csv
from postlens.sources.archive import Archive
from postlens.sources.filesystem import FileSystem
from postlens.sources.raw_csv import RawZone
from postlens.sources.records import read_records
from postlens.sources.single_file import export_company_files
from tests.conftest import LARGE_DATA_CONF
from tests.helpers import (
    at,
    read_csv_rows,
    failing,
    get_file_mtimes,
    make_df,
    sort_rows,
    explain_plan,
    collect_sorted_rows,
    make_stored_posts,
)

HEADER = "*".join(POST_COLUMNS)
RECORD = "7*ana*1790000000000000123*2024-05-01 12:00:00+00:00*Año*es*1*0*3*120.0*N/A*['IA']*N/A**0"

special_char_text = st.text("a*\"\n\r\t\\ #',ñ\x00\ufeff\U0001f600", min_size=1)


@given(
    st.lists(st.tuples(special_char_text, special_char_text), min_size=40, max_size=80)
)
def test_special_characters_round_trip(spark, tmp_path_factory, values):
    raw_dir = tmp_path_factory.mktemp("raw")
    posts = make_stored_posts(
        spark, [{"text": text, "location": location} for text, location in values]
    )
    raw_zone = RawZone(spark, str(raw_dir))
    raw_zone.replace(posts.coalesce(1))

    assert collect_sorted_rows(
        raw_zone.read(["acme"]), "text", "location"
    ) == sort_rows(values)
    [name] = get_file_mtimes(raw_dir)
    records = raw_csv.format_records(posts).toArrow()["record"].to_pylist()
    assert (raw_dir / name).read_bytes().decode() == "".join(
        f"{r}\n" for r in [HEADER, *records]
    )


def test_empty_values_become_null_and_long_ids_keep_precision(spark, tmp_path):
    populated_row = {
        "id": 2**63 - 1,
        "in_reply_to": 1790000000000000123,
        "hashtags": ["a", "año"],
    }
    empty_row = {"text": "", "lang": "", "location": "", "hashtags": []}
    raw_zone = RawZone(spark, str(tmp_path))
    raw_zone.replace(make_stored_posts(spark, [populated_row, empty_row]).coalesce(1))

    [name] = get_file_mtimes(tmp_path)
    assert "*".join(read_csv_rows(tmp_path / name)[2]) == "*****N/A*****N/A*N/A*N/A**"
    assert collect_sorted_rows(
        raw_zone.read(["acme"]), *populated_row, "text", "lang"
    ) == [
        (None, None, None, None, None),
        (*populated_row.values(), None, None),
    ]


def test_arbitrary_dataset_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["", "..", "_replaced", "~", "a b+c", "x/y=z", "50%41", "é*?[1]", "a.csv"]
    raw_zone = RawZone(spark, str(tmp_path / "raw zone"))
    posts = make_stored_posts(
        spark, [{"company": name, "text": f"of {name}"} for name in names]
    )
    raw_zone.replace(posts)
    raw_zone.append(posts, "later")
    assert collect_sorted_rows(raw_zone.read(names), "company", "text") == sorted(
        (n, f"of {n}") for n in names * 2
    )
    assert [path.name for path in tmp_path.iterdir()] == ["raw zone"]


def test_reads_and_overwrites_externally_named_directory(spark, tmp_path):
    (tmp_path / "it's").mkdir()
    (tmp_path / "it's" / "1.csv").write_text(RECORD, "utf-8")
    raw_zone = RawZone(spark, str(tmp_path))
    assert raw_zone.read(["it's"]).count() == 1
    raw_zone.replace(make_stored_posts(spark, [{"company": "it's", "id": 5}]))
    assert collect_sorted_rows(raw_zone.read(["it's"]), "id") == [(5,)]
    assert {name.partition("/")[0] for name in get_file_mtimes(tmp_path)} == {"it's"}


def test_missing_and_header_only_datasets_are_empty(spark, tmp_path):
    (tmp_path / "bare.csv").write_text(f"{HEADER}\n")
    for datasets in (["bare"], ["absent"], []):
        posts = RawZone(spark, str(tmp_path)).read(datasets)
        assert posts.columns == ["company", *POST_COLUMNS]
        assert posts.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n\n"])
def test_reads_single_file_dataset(spark, tmp_path, line_end):
    (tmp_path / "acme.csv").write_bytes(
        line_end.join([HEADER, RECORD, HEADER, RECORD]).encode()
    )
    posts = RawZone(spark, str(tmp_path)).read(["acme"])
    expected = (1790000000000000123, at(), 120, ["IA"], 0)
    columns = ("id", "created_at_datetime", "view_count", "hashtags", "quote_count")
    assert collect_sorted_rows(posts, *columns) == [expected, expected]


def test_large_files_are_read_in_splits_by_one_scan(
    spark, awkward_dir, tmp_path, configure
):
    posts = Archive(spark, awkward_dir)["posts"]
    companies = list_companies(posts)
    raw_zone = RawZone(spark, str(tmp_path))
    raw_zone.replace(posts.coalesce(1))

    # Some texts span hundreds of lines and exceed the input split size.
    configure({**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "4000"})
    actual_df = raw_zone.read(companies)
    assert explain_plan(actual_df).count("FileScan") == explain_plan(
        raw_zone.read(companies[:1])
    ).count("FileScan")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        raw_csv.simulate_csv_round_trip(posts)
    )


@pytest.mark.parametrize("split_bytes", ["150", "1000000"])
def test_unescaped_quotes_do_not_drop_records_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    fields = [
        "plain",
        '5" disk',
        '"a\n""b""\n*"',
        '"\n"',
        '""',
        '"*"',
        '"x"y"',
        '"\n\n\nz"',
    ]
    rng = random.Random(0)
    records = ["*".join(rng.choices(fields, k=3)) for _ in range(200)]
    (tmp_path / "acme.csv").write_text("\n".join(records))
    assert len(read_csv_rows(tmp_path / "acme.csv")) == len(records)

    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    actual = collect_sorted_rows(
        read_records(spark, str(tmp_path)), "record_no", "record"
    )
    assert actual == list(enumerate(records, start=1))


def test_append_to_single_file_dataset_preserves_existing_records(spark, tmp_path):
    (tmp_path / "acme.csv").write_text(f"{HEADER}\n{RECORD}", "utf-8")
    raw_zone = RawZone(spark, str(tmp_path))
    for _ in range(2):
        raw_zone.append(make_stored_posts(spark, [{"id": 5}]), "later")
    assert collect_sorted_rows(raw_zone.read(["acme"]), "id") == [
        (5,),
        (1790000000000000123,),
    ]


def test_quoted_carriage_return_is_not_treated_as_line_separator(spark, tmp_path):
    headerless_records = [
        RECORD.replace("Año", '"a\rb"'),
        RECORD.replace("Año", '"c\r\nd"'),
    ]
    (tmp_path / "acme.csv").write_bytes("\n".join(headerless_records).encode())
    posts = RawZone(spark, str(tmp_path)).read(["acme"])
    assert collect_sorted_rows(posts, "text") == [("a\rb",), ("c\r\nd",)]


def test_audits_locate_bad_records_in_files(spark, tmp_path):
    corrupt_record = RECORD.replace("1790000000000000123", "1.79e+18").replace(
        "*N/A**", "*1.79e+18**"
    )
    lines = [
        HEADER,
        RECORD.replace("*N/A*[", '*"a\nb"*['),
        "7*ana",
        corrupt_record,
        f"{RECORD}*more",
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines), "utf-8")
    fields_df = raw_csv.split_records(read_records(spark, str(tmp_path)))

    null_id_rows = collect_sorted_rows(
        audits.find_null_id_rows(fields_df), "path", "record_no"
    )
    assert [(Path(path).name, record_no) for path, record_no in null_id_rows] == [
        (name, record_no) for name in ("a.csv", "b.csv") for record_no in (3, 4)
    ]
    assert (
        collect_sorted_rows(audits.audit_raw_files(fields_df).drop("path"))
        == [(1, 4, 2, 1, 1)] * 2
    )


def test_flags_null_ids(spark):
    flagged_df = audits.flag_null_ids(make_df(spark, [(1,), (None,)], "id BIGINT"))
    assert collect_sorted_rows(flagged_df) == [(None, "Null"), (1, "Not Null")]


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id*text\n1790000000000000123*"a ""b""\nc"\n')
    assert collect_sorted_rows(raw_csv.read_csv(spark, str(tmp_path))) == [
        (1790000000000000123, 'a "b"\nc')
    ]
    string_df = raw_csv.read_csv(spark, str(tmp_path), "id STRING, text STRING")
    assert collect_sorted_rows(string_df, "id") == [("1790000000000000123",)]


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_export_writes_one_file_per_company(
    spark, tmp_path, monkeypatch, can_concatenate
):
    assert FileSystem(spark, str(tmp_path)).can_concatenate(str(tmp_path))
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: can_concatenate)

    def export_rows(num_rows, transform=lambda df: df):
        values = [("acme", f'{n} "a"\n*') for n in range(num_rows)]
        df = make_df(spark, values, "company STRING, text STRING").repartition(5)
        export_company_files(transform(df), str(tmp_path), ["acme", "idle"], ".csv")
        return [list(value) for value in values]

    export_rows(50)
    expected_rows = export_rows(20)
    with pytest.raises(Exception, match="made-up failure"):
        export_rows(5, failing)

    file_names = sorted(
        path.name for path in tmp_path.iterdir() if path.suffix != ".crc"
    )
    assert file_names == ["acme.csv", "idle.csv"]
    header, *records = read_csv_rows(tmp_path / "acme.csv")
    assert sorted(records) == sorted(expected_rows)
    assert read_csv_rows(tmp_path / "idle.csv") == [header] == [["company", "text"]]
    assert raw_csv.read_csv(spark, str(tmp_path)).count() == len(expected_rows)
