"""Approximate reports."""

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import audience
from postlens.queries.inputs import Inputs, create_run_layout
from postlens.reports import estimates


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per company and month from stored daily sketches."""
    return audience.estimate_audiences(
        Inputs(spark, data_dir)["posts"], create_run_layout(spark)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of views, favourites and reposts for each company."""
    return estimates.engagement_quantiles(Inputs(spark, data_dir).current_posts())


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags that account for at least 1% of each company's hashtag occurrences."""
    return estimates.frequent_hashtags(Inputs(spark, data_dir).current_posts())


def sampled_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's label distribution by scoring a random sample of 2,000 posts."""
    inputs = Inputs(spark, data_dir)
    return estimates.sampled_sentiment_share(inputs["posts"], inputs.classifier())
