"""Measure expressions shared by the reports, with their standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, zeroifnull

from postlens.schema import LABELS

_ENGAGEMENT_COLUMNS = ("reply_count", "retweet_count", "favorite_count", "quote_count")


def posts() -> Column:
    """Return the post count."""
    return count("*").alias("posts")


def authors() -> Column:
    """Return the exact count of distinct authors."""
    return count_distinct("user_id").alias("authors")


def total(column: str, alias: str) -> Column:
    """Return the sum of ``column``, treating nulls as 0."""
    return F.sum(zeroifnull(column)).alias(alias)


def views() -> Column:
    """Return the total view count."""
    return total("view_count", "views")


def mean_polarity() -> Column:
    """Return the mean polarity of the scored posts, or null if there are none."""
    return avg("Polaridad").alias("mean_polarity")


def label_counts() -> list[Column]:
    """Return the post count per label, as ``positivo``, ``neutral`` and ``negativo``."""
    return [
        count_if(col("Sentimiento") == label).alias(label.lower()) for label in LABELS
    ]


def engagement() -> Column:
    """Return the row-level sum of replies, retweets, favorites and quotes. Not an aggregate."""
    return sum(zeroifnull(column) for column in _ENGAGEMENT_COLUMNS)
