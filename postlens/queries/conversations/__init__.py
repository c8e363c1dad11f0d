"""Queries on replies, threads and the author reply graph."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import replies
from postlens.queries.inputs import Inputs
from postlens.reports import conversations


def link_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to its parent post."""
    return replies.link_replies(Inputs(spark, data_dir).current_posts())


def reply_sentiment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment transitions from parent posts to their replies."""
    return conversations.reply_sentiment_flow(Inputs(spark, data_dir).rated_posts())


def official_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how quickly each company's official account replies."""
    inputs = Inputs(spark, data_dir)
    return conversations.official_response_times(
        inputs.current_posts(), inputs["companies"]
    )


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's thread root, the topmost stored post in its reply chain."""
    return replies.find_thread_roots(Inputs(spark, data_dir).current_posts())


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, depth, participants and sentiment of each thread."""
    return conversations.thread_sentiment(Inputs(spark, data_dir).rated_posts())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank over the reply graph."""
    return replies.compute_author_pagerank(Inputs(spark, data_dir).current_posts())


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of authors who reply to one another."""
    return replies.find_author_communities(Inputs(spark, data_dir).current_posts())
