"""Deduplication and ranking within groups. Each operator reduces its input before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from postlens.schema import POST_KEY

_PRE_AGGREGATION_GROUPS = 256


def get_latest_rows(
    df: DataFrame, keys: Sequence[str] = POST_KEY, order_by: str = "row_no"
) -> DataFrame:
    """Return the most recently ingested row for each key. Rows with a null key are dropped.

    ``order_by`` must be non-null and unique. Aggregating each column separately lets Spark prune
    columns that are unused downstream.
    """
    aggregates = [
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return drop_null_keys(df, keys).groupBy(*keys).agg(*aggregates).select(*df.columns)


def merge_latest_rows(
    tables: Sequence[DataFrame], keys: Sequence[str] = POST_KEY
) -> DataFrame:
    """Combine each table's latest row into one row per key, with nulls where a table has none.

    The tables must share only ``keys`` and ``row_no``. They are merged in a single aggregation,
    where ``max_by`` ignores rows from the other tables because its ordering column is null there.
    """
    if len(tables) == 1:
        return get_latest_rows(tables[0], keys).drop("row_no")
    dfs, aggregates = [], []
    for i, table in enumerate(tables):
        order_by = f"_row_no_{i}"
        dfs.append(drop_null_keys(table, keys).withColumnRenamed("row_no", order_by))
        aggregates += [
            max_by(c, order_by).alias(c) for c in table.drop(*keys, "row_no").columns
        ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.groupBy(*keys).agg(*aggregates)


def deduplicate_by_id(df: DataFrame, keys: Sequence[str] = POST_KEY) -> DataFrame:
    """Keep one row per key when ingestion order is unknown, as in the raw files.

    View counts never decrease, so the duplicate with the most views is the most recent. The other
    columns break ties, in order. Rows with a null key are dropped.
    """
    sort_columns = dict.fromkeys(
        ["view_count", *(name for name in df.columns if name not in keys)]
    )
    latest = (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.max(struct(*sort_columns)).alias("best"))
    )
    return latest.select(*keys, "best.*").select(*df.columns)


def next_row_no(df: DataFrame) -> int:
    """Return the maximum ``row_no`` plus one, or 1 for an empty table."""
    return df.agg(zeroifnull(F.max("row_no"))).first()[0] + 1


def renumber_from(df: DataFrame, start: int) -> DataFrame:
    """Offset ``row_no`` to begin at ``start``. Gaps remain, so no sort or shuffle is needed."""
    [min_row_no] = df.agg(zeroifnull(F.min("row_no"))).first()
    return df.withColumn("row_no", col("row_no") - min_row_no + start)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this allows filter pushdown."""
    for key in keys:
        df = df.where(isnotnull(key))
    return df


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with a 1-based ``rank``. ``order_by`` is a total order."""

    def take_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("rank", rank).where(col("rank") <= n)

    value_columns = [name for name in df.columns if name not in groups]
    # Up to this threshold, Spark applies the limit in each task before the shuffle automatically.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*value_columns), lit(_PRE_AGGREGATION_GROUPS))
        df = take_top_n(df, *groups, salt)
    return take_top_n(df, *groups).select(*groups, "rank", *value_columns)


def share_of_group_total(amount: str, *groups: str) -> Column:
    """Divide ``amount`` by its group total, or return null if that is 0. Use on aggregated rows."""
    return try_divide(col(amount), F.sum(amount).over(Window.partitionBy(*groups)))
