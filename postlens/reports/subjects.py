"""Reports on post topics and locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, month, trunc, year

from postlens.functions.text import fill_missing
from postlens.functions.times import format_month, utc_day
from postlens.operators.ranking import (
    share_of_group_total,
    top_n_per_group,
    drop_null_keys,
)
from postlens.reports import measures
from postlens.schema import CREATED_AT


def topic_summary(posts: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return post count, scored post count, mean polarity and share of posts per topic."""
    return (
        posts.groupBy(*by, fill_missing("topic").alias("topic"))
        .agg(
            measures.posts(),
            count("Polaridad").alias("scored"),
            measures.mean_polarity(),
        )
        .withColumn("share", share_of_group_total("posts", *by))
    )


def location_summary(posts: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return total, per-label and unscored post counts for each country and location."""
    location_cols = (
        fill_missing(name).alias(name) for name in ("country", "location_name")
    )
    unscored = count_if(isnull("Sentimiento")).alias("unscored")
    return posts.groupBy(*by, *location_cols).agg(
        measures.posts(), *measures.label_counts(), unscored
    )


def rising_topics(posts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top topics per company and month by post gain over the prior calendar month."""
    topic_id_col = "id_tema_conversacion"
    monthly = (
        drop_null_keys(posts, [CREATED_AT, "topic"])
        .groupBy(
            "company",
            trunc(utc_day(CREATED_AT), "month").alias("month"),
            topic_id_col,
            "topic",
        )
        .agg(measures.posts())
    )
    month_index = year("month") * 12 + month("month")
    topic_window = Window.partitionBy("company", topic_id_col).orderBy(month_index)
    gains = (
        monthly.withColumn(
            "previous_posts", F.sum("posts").over(topic_window.rangeBetween(-1, -1))
        )
        .fillna({"previous_posts": 0})
        .withColumn("gain", col("posts") - col("previous_posts"))
        .where(col("gain") > 0)
        .withColumn("month", format_month("month"))
    )
    return top_n_per_group(
        gains, ["company", "month"], [desc("gain"), topic_id_col], top_n
    )
