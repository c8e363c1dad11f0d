"""Test partition overwrites, upserts, crash recovery and scratch tables."""

from types import SimpleNamespace

import pytest

from postlens.operators import merges
from postlens.sources import workspace
from postlens.sources.filesystem import FileSystem
from postlens.sources.keyed import KeyedTable
from postlens.sources.tables import CompanyTable
from tests.helpers import (
    failing,
    get_file_mtimes,
    make_df,
    killed_after,
    collect_sorted_rows,
)

DDL = "company STRING, id BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    company_table = CompanyTable(spark, str(tmp_path), DDL)
    company_table.replace(make_df(spark, [("a", 1), ("b", 2)], DDL))
    return company_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        collect_sorted_rows(CompanyTable(spark, str(tmp_path / "none"), DDL).read())
        == []
    )


def test_replace_does_not_rewrite_other_partitions(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "company=b")
    table.replace(make_df(spark, [("a", 5)], DDL), ["a"])
    assert get_file_mtimes(tmp_path / "company=b") == mtimes_before
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "company", "id") == [
        ("a", 5),
        ("b", 2),
    ]


def test_replace_clears_partitions_without_new_rows(spark, table):
    table.replace(make_df(spark, [], DDL), ["a"])
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    table.replace(make_df(spark, [("c", 3)], DDL))
    assert collect_sorted_rows(table.read()) == [("c", 3)]


def test_handles_special_characters_in_partition_values(spark, table):
    names = [
        "007",
        "a b",
        "x/y=z",
        "50%",
        "é*?[1]{2}",
        "a+b",
        "_hidden",
        "it's",
        "",
        "~",
        "~_",
    ]
    table.replace(make_df(spark, [(name, 1) for name in names], DDL))
    assert collect_sorted_rows(table.read(names), "company") == sorted(
        (name,) for name in names
    )
    table.replace(make_df(spark, [], DDL), names[1:])
    assert collect_sorted_rows(table.read()) == [("007", 1)]


def test_failed_write_leaves_files_unchanged(spark, table, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing(make_df(spark, [("a", 5)], DDL)))
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("renames", range(5))
def test_crash_between_renames_loses_no_partitions(spark, table, renames):
    with killed_after(renames):
        table.replace(make_df(spark, [("a", 10), ("b", 20)], DDL))

    recovered_rows = collect_sorted_rows(table.read())
    assert recovered_rows == [
        ("a", 10 if renames >= 2 else 1),
        ("b", 20 if renames >= 4 else 2),
    ]
    table.append(make_df(spark, [("a", 99)], DDL))
    assert collect_sorted_rows(table.read()) == sorted([*recovered_rows, ("a", 99)])


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, seen BIGINT", ["id"])
    table.replace(spark.range(8000).selectExpr("id", "5L AS seen"))
    mtimes_before = get_file_mtimes(tmp_path)
    updates_df = spark.range(0, 8200, 200).selectExpr(
        "id", "if(id = 0, 4L, 6L) AS seen"
    )
    for _ in range(2):
        table.upsert(updates_df, merges.update_if_later("seen"))

    assert collect_sorted_rows(table.read().groupBy("seen").count()) == [
        (5, 7961),
        (6, 40),
    ]
    assert get_file_mtimes(tmp_path).items() > mtimes_before.items()
    assert spark.read.parquet(str(tmp_path)).count() == 8040


def test_compaction_preserves_rows_and_returns_expired_dirs(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DDL, ["id"])
    table.upsert(make_df(spark, [("old", 1), ("old", 2), ("old", 3)], DDL))
    assert table.compact() == []
    table.rewrite(
        table.read(spark.range(2, 4)), make_df(spark, [(None, 3), ("new", 4)], DDL)
    )
    with killed_after(0):
        table.upsert(make_df(spark, [("lost", 1)], DDL))
    expected = [(None, 3), ("new", 4), ("old", 1)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.statement()))
        == expected
    )

    reopened_table = KeyedTable.find(spark, str(tmp_path))
    assert len(reopened_table.compact(keep_snapshots=2)) == 1
    expired_dirs = reopened_table.compact(keep_snapshots=1)
    assert (
        len(expired_dirs) == 3
        and collect_sorted_rows(reopened_table.read()) == expected
    )
    assert not any(
        expired_dir in file
        for expired_dir in expired_dirs
        for file in table.read().inputFiles()
    )


def test_keyed_table_rejects_incompatible_table_format(spark, table, tmp_path):
    with pytest.raises(ValueError, match="isn't a table of merged changes"):
        KeyedTable(spark, str(tmp_path), DDL, ["id"])


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    fs = FileSystem(spark, workspace.get_checkpoint_dir(spark))
    with workspace.scratch_tables(spark) as save:
        path = fs.qualified(save(spark.range(3)).inputFiles()[0])
        assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert not fs.exists(path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
