"""Test the helpers for skew-safe aggregation, join strategy selection and text batching."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from postlens.llm import tables
from postlens.llm.batches import iter_slices
from tests.helpers import explain_plan, collect_sorted_rows


def test_group_aggregates_keep_hot_key_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 2 == 0, col("id")).otherwise(-1)
    )
    counted_df = tables.with_group_aggregates(
        skewed_df, "key", "id", col("n") > 1, n=F.count("*")
    )
    partition_counts = collect_sorted_rows(
        counted_df.groupBy(spark_partition_id(), "n").count(), "n", "count"
    )
    assert (
        {size for size, _ in partition_counts}
        == {3000}
        == {sum(count for _, count in partition_counts)}
    )
    assert max(count for _, count in partition_counts) < 1000


def test_join_broadcasts_only_within_row_threshold(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 3)
    for size, strategy in ((3, "BroadcastHashJoin"), (4, "ShuffledHashJoin")):
        joined_df = tables.join_narrow(spark.range(9), spark.range(size), "id", "inner")
        assert strategy in explain_plan(joined_df) and joined_df.count() == size


def test_slices_are_size_bounded_without_splitting_texts():
    texts = ["aaa", "", None, "b" * 20, "cccc", "dddd", "e"]
    slices = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 10)]
    assert slices == [["aaa", "", None], ["b" * 20], ["cccc", "dddd"], ["e"]]
