"""Test that skew-aware operators match plain equivalents and spread hot keys across partitions."""

import math
import random
import statistics
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lead,
    length,
    lit,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from postlens.operators import quantiles, ranking, search, sequences, skew
from postlens.operators.skew import HotKeys
from postlens.sources.archive import Archive
from tests.helpers import make_df, explain_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 12_000


def largest_partition_share(df):
    partition_counts = df.groupBy(spark_partition_id()).count()
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    n = col("id")
    key = when(n % 3 == 0, 0).when(n % 3 == 1, n % 500 + 1)
    return spark.range(ROWS).select(n.alias("n"), key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 400, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def test_detects_hot_keys(skewed):
    assert HotKeys.of(skewed, ["key"]).values == ["{0}", "{null}"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(skewed, lookup, how):
    salted_df = skew.salted_join(skewed, lookup, ["key"], how, spread_by=["n"])
    plain_df = skewed.join(lookup, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        plain_df, *salted_df.columns
    )
    assert largest_partition_share(salted_df) < 0.25 < largest_partition_share(plain_df)


def test_aqe_skew_join_splits_unsalted_keys(skewed, lookup, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    deduplicated_df = lookup.groupBy("key").agg(F.max("value").alias("value"))
    joined_df = HotKeys(["key"]).join(skewed, deduplicated_df, "left", by=["n"])
    joined_df.collect()
    assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, skewed, how):
    m = col("id")
    key = when(m < 1500, 2).when(m < 3000, -1).otherwise(m % 50)
    right_df = spark.range(3100).select(m.alias("m"), key.alias("key"))
    hot_keys = HotKeys.of(skewed, ["key"]), HotKeys.of(right_df, ["key"])
    assert hot_keys[1].values == ["{-1}", "{2}"]
    joined_df = skew.many_to_many_join(
        skewed, right_df, how, hot_keys, spread_by=("n", "m")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how), *joined_df.columns
    )


def test_dimension_over_row_limit_is_not_broadcast(skewed, lookup, monkeypatch):
    broadcast_join_df = skew.join_dimension(skewed, lookup, "key")
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    shuffle_join_df = skew.join_dimension(skewed, lookup, "key")
    assert "Broadcast" in explain_plan(
        broadcast_join_df
    ) and "Broadcast" not in explain_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


def test_dimension_over_byte_limit_is_not_broadcast(skewed, lookup, monkeypatch):
    wide_df = lookup.withColumn(
        "tags", sequence(lit(0), when(col("key") == 2, 100_000))
    )
    broadcast_join_df = skew.join_dimension(skewed, wide_df, "key").drop("tags")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 500_000)
    shuffle_join_df = skew.join_dimension(skewed, wide_df, "key").drop("tags")
    assert "Broadcast" in explain_plan(
        broadcast_join_df
    ) and "Broadcast" not in explain_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )
    assert skew.fits_broadcast(lookup) and skew.fits_broadcast(wide_df.limit(0))


def test_scans_across_blocks_match_window_functions(skewed):
    n = col("n")
    # The run of nulls is longer than an entire block.
    df = skewed.fillna(-1).withColumn(
        "rare", when((n % 7 == 0) & ~n.between(900, 11_000), n)
    )
    ordered = sequences.Sequences.of(df, ["key"], ["n"])
    scanned = ordered.scan(
        a=sequences.last_non_null_before("rare"),
        b=sequences.next_value("n"),
        c=sequences.exclusive_prefix_sum(col("rare")),
        d=sequences.sequence_total(n),
    )
    ordered_window = Window.partitionBy("key").orderBy(n)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        n,
        last("rare", ignorenulls=True).over(preceding_window),
        lead(n).over(ordered_window),
        zeroifnull(F.sum("rare").over(preceding_window)),
        F.sum(n).over(Window.partitionBy("key")),
    )
    assert collect_sorted_rows(scanned.rows, *"nabcd") == collect_sorted_rows(
        expected_df
    )
    assert largest_partition_share(scanned.rows.where("c >= 0")) < 0.2


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-5, 3 * size) for _ in range(size)]
        for size in (1, 2, 10, 3001)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [None, *values]
    ]
    histogram = (
        make_df(spark, [(0, None), *rows], "g INT, v BIGINT").groupBy("g", "v").count()
    )
    actual_df = (
        quantiles.cumulate(histogram, ["g"], "v", "count")
        .groupBy("g")
        .agg(quantiles.percentile("v", 90), quantiles.median("v"))
    )
    expected = [
        (
            size,
            sorted(values)[math.ceil(size * 90 / 100) - 1],
            statistics.median(values),
        )
        for size, values in groups.items()
    ]
    assert collect_sorted_rows(actual_df) == [(0, None, None), *expected]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_handles_hot_key(skewed, count):
    top_df = ranking.top_n_per_group(skewed, ["key"], [desc("n")], count).where(
        "key = 0"
    )
    assert collect_sorted_rows(top_df, "rank", "n") == [
        (rank, ROWS - 3 * rank) for rank in range(1, count + 1)
    ]


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = ranking.deduplicate_by_id(
        Archive(spark, awkward_dir)["posts"].drop("row_no")
    )
    assert collect_sorted_rows(
        ranking.deduplicate_by_id(deduped_df.union(deduped_df).repartition(3))
    ) == collect_sorted_rows(deduped_df)


@pytest.mark.parametrize("shortest", [0, 1, 4])
def test_keyword_search_by_join_matches_inline_search(
    spark, awkward_dir, monkeypatch, shortest
):
    archive = Archive(spark, awkward_dir)
    companies = archive["companies"].where(length("keyword") >= shortest)
    inline_rows = collect_sorted_rows(
        search.search_posts(archive["posts"], companies, date(2024, 7, 1))
    )
    monkeypatch.setattr(search, "INLINE_KEYWORDS", 0)
    joined_df = search.search_posts(archive["posts"], companies, date(2024, 7, 1))
    assert "HashJoin" in explain_plan(joined_df)
    assert inline_rows and collect_sorted_rows(joined_df) == inline_rows
