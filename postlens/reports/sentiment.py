"""Sentiment reports: summaries, trends and spikes in negative posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc_nulls_last,
    explode,
    isnotnull,
    lead,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from postlens.functions.times import utc_day, utc_month
from postlens.operators import quantiles
from postlens.operators.ranking import (
    share_of_group_total,
    top_n_per_group,
    drop_null_keys,
)
from postlens.reports import measures
from postlens.schema import ALL, CREATED_AT, NEGATIVE


def sentiment_summary(posts: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return the count, share and mean polarity of scored posts per sentiment label."""
    return (
        posts.where(isnotnull("Sentimiento"))
        .groupBy(*by, "Sentimiento")
        .agg(measures.posts(), measures.mean_polarity())
        .withColumn("share", share_of_group_total("posts", *by))
        .select(*by, "Sentimiento", "posts", "share", "mean_polarity")
    )


def company_rollup(posts: DataFrame) -> DataFrame:
    """Return summary metrics per company, plus an ``ALL`` grand total.

    A post stored under two companies counts twice in the grand total.
    """
    metrics = posts.rollup("company").agg(
        measures.posts(),
        measures.authors(),
        measures.views(),
        *measures.label_counts(),
        measures.mean_polarity(),
    )
    return metrics.fillna({"company": ALL})


def sentiment_trend(posts: DataFrame, days: int = 7) -> DataFrame:
    """Return each company's daily sentiment over a rolling window of ``days`` days.

    Covers every day in the company's date range, including days without posts. Net sentiment is
    the share of positive posts minus the share of negative posts.
    """
    daily = (
        drop_null_keys(posts, [CREATED_AT, "Sentimiento"])
        .groupBy("company", utc_day(CREATED_AT).alias("day"))
        .agg(
            measures.posts(),
            F.sum("Polaridad").alias("polarity"),
            *measures.label_counts(),
        )
    )
    # Fill date gaps by generating the empty days between each day with posts and the next.
    day = col("day")
    gap_end = coalesce(date_sub(lead(day).over(_company_day_window()), 1), day)
    metrics = struct(
        "posts", "polarity", (col("positivo") - col("negativo")).alias("net")
    )
    gap_filled = (
        daily.withColumn("until", gap_end)
        .withColumn("each", explode(sequence(day, "until")))
        .select("company", "each", when(col("each") == day, metrics))
        .toDF("company", "day", "figures")
    )
    rolling_window = _company_day_window().rangeBetween(1 - days, 0)
    rolling_posts = zeroifnull(F.sum("figures.posts").over(rolling_window))
    return gap_filled.select(
        "company",
        "day",
        zeroifnull("figures.posts").alias("posts"),
        rolling_posts.alias(f"posts_{days}d"),
        *(
            try_divide(
                F.sum(f"figures.{field}").over(rolling_window), rolling_posts
            ).alias(f"{name}_{days}d")
            for field, name in (("polarity", "mean_polarity"), ("net", "net_sentiment"))
        ),
    )


def negative_spikes(
    posts: DataFrame, baseline_days: int = 28, factor: float = 3, min_posts: int = 5
) -> DataFrame:
    """Return days whose negative post count exceeds ``factor`` times the trailing daily average.

    Each row includes the most frequent topic among that day's negative posts.
    """
    topic = col("id_tema_conversacion")
    count = col("count")
    top_topic = min_by(topic, when(topic.isNotNull(), struct(-count, topic)))
    daily = (
        _filter_dated_negative_posts(posts)
        .groupBy("company", utc_day(CREATED_AT).alias("day"), topic)
        .count()
        .groupBy("company", "day")
        .agg(F.sum(count).alias("negatives"), top_topic.alias("top_topic_id"))
    )
    negatives = col("negatives")
    trailing_total = zeroifnull(
        F.sum(negatives).over(_company_day_window().rangeBetween(-baseline_days, -1))
    )
    return (
        daily.withColumn("baseline", trailing_total / baseline_days)
        .where((negatives >= min_posts) & (negatives > factor * col("baseline")))
        .select("company", "day", "negatives", "baseline", "top_topic_id")
    )


def most_viewed_negative_posts(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most viewed negative posts, ranked per company and month."""
    monthly = _filter_dated_negative_posts(posts).withColumn(
        "month", utc_month(CREATED_AT)
    )
    order_by = [desc_nulls_last("view_count"), "id"]
    return top_n_per_group(monthly, ["company", "month"], order_by, top_n)


def engagement_by_sentiment(posts: DataFrame) -> DataFrame:
    """Return mean engagement and the exact median and 90th percentile of views per label."""
    group_cols = ["company", "Sentimiento"]
    return (
        posts.where(isnotnull("Sentimiento"))
        .groupBy(*group_cols, "view_count")
        .agg(
            measures.posts(),
            F.sum(measures.engagement().cast("double")).alias("engagement"),
        )
        .transform(quantiles.cumulate, group_cols, "view_count", "posts")
        .groupBy(*group_cols)
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("engagement") / F.sum("posts")).alias("mean_engagement"),
            quantiles.percentile("view_count", 50).alias("median_views"),
            quantiles.percentile("view_count", 90).alias("p90_views"),
        )
    )


def _filter_dated_negative_posts(posts: DataFrame) -> DataFrame:
    return posts.where(isnotnull(CREATED_AT) & (col("Sentimiento") == NEGATIVE))


def _company_day_window() -> WindowSpec:
    return Window.partitionBy("company").orderBy(unix_date("day"))
