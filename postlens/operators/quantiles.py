"""Exact quantiles that, unlike Spark's ``percentile``, never hold a group's values in one task.

Build a histogram of row counts per value, pass it to ``cumulate``, then group the result and apply
the aggregates below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from postlens.operators.sequences import Sequences, exclusive_prefix_sum, sequence_total


def cumulate(
    histogram: DataFrame, groups: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the group ``total``, excluding null values."""
    weight = when(isnotnull(value), col(count)).otherwise(0)
    ordered = Sequences.of(histogram, groups, [value])
    cumulative = ordered.scan(
        below=exclusive_prefix_sum(weight), total=sequence_total(weight)
    ).rows
    at_or_below = (col("below") + weight).alias("at_or_below")
    return cumulative.select(*histogram.columns, at_or_below, "total")


def percentile(value: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the values at or below it."""
    return F.min(when(100 * col("at_or_below") >= percent * col("total"), col(value)))


def median(value: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(2 * col("at_or_below") > col("total"), col(value)))
    return (percentile(value, 50).cast("double") + upper_median) / 2
