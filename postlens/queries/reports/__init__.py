"""Report queries for posts, sentiment, topics and locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.enrichment import fetch_columns, join_latest_rows
from postlens.queries.inputs import Inputs
from postlens.reports import dashboard, leaders, sentiment, subjects, volume

COMPARED_COMPANIES = ("quibrex", "tavenor", "belquora")


def post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily post counts, author counts and engagement per company."""
    return volume.post_summary(Inputs(spark, data_dir).current_posts())


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's posts by language."""
    return volume.language_summary(Inputs(spark, data_dir).current_posts())


def compare_selected_companies(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] | None = COMPARED_COMPANIES,
) -> DataFrame:
    """Return each selected company's monthly share of posts and views."""
    return volume.compare_companies(Inputs(spark, data_dir).current_posts(), companies)


def shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors and posts shared by each pair of companies."""
    return volume.shared_audience(Inputs(spark, data_dir)["posts"])


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, share and mean polarity per company and sentiment label."""
    return sentiment.sentiment_summary(Inputs(spark, data_dir).rated_posts())


def company_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per company, plus a grand total."""
    return sentiment.company_rollup(Inputs(spark, data_dir).rated_posts())


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily sentiment over a rolling seven-day window."""
    return sentiment.sentiment_trend(Inputs(spark, data_dir).rated_posts())


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which negative posts spike, with the top topic for each."""
    inputs = Inputs(spark, data_dir)
    return sentiment.negative_spikes(
        join_latest_rows(inputs.rated_posts(), inputs["post_topics"])
    )


def most_seen_negative_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed negative posts per company and month."""
    inputs = Inputs(spark, data_dir)
    ranked = sentiment.most_viewed_negative_posts(inputs.rated_posts())
    key_cols = ("company", "month", "rank", "id")
    metric_cols = ("view_count", "Polaridad")
    projected = ranked.select("row_no", *key_cols, *metric_cols)
    enriched = fetch_columns(projected, inputs["posts"], "username", "text")
    return enriched.select(*key_cols, "username", "text", *metric_cols)


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement and view statistics for positive, neutral and negative posts."""
    return sentiment.engagement_by_sentiment(Inputs(spark, data_dir).rated_posts())


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count and mean polarity per company and topic."""
    inputs = Inputs(spark, data_dir)
    return subjects.topic_summary(inputs.with_topics(inputs.rated_posts()))


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three topics with the largest increase in posts per company and month."""
    inputs = Inputs(spark, data_dir)
    return subjects.rising_topics(inputs.with_topics(inputs.current_posts()))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post and sentiment label counts per company and location."""
    inputs = Inputs(spark, data_dir)
    return subjects.location_summary(inputs.with_locations(inputs.rated_posts()))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every combination of dashboard filters."""
    inputs = Inputs(spark, data_dir)
    return dashboard.dashboard_cube(inputs.with_topics(inputs.rated_posts()))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's 20 most used hashtags with their mean polarity."""
    return leaders.top_hashtags(Inputs(spark, data_dir).rated_posts())


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mentioned accounts in each company's posts."""
    return leaders.top_mentions(Inputs(spark, data_dir)["posts"])


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top 20 authors by engagement, excluding its official account."""
    inputs = Inputs(spark, data_dir)
    return leaders.top_authors(inputs.rated_posts(), inputs["companies"])


def sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per company and sentiment label."""
    return leaders.sentiment_words(Inputs(spark, data_dir).rated_posts())
