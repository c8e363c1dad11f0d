"""Queries on post authors."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import authors
from postlens.plans import upsert
from postlens.queries.inputs import Inputs, create_run_layout
from postlens.schema import POST_KEY


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author, with their latest handle and activity date range."""
    return authors.build_user_dimension(Inputs(spark, data_dir)["posts"])


def attach_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored post row to its author in the user table."""
    inputs = Inputs(spark, data_dir)
    post_authors = inputs["posts"].select("row_no", *POST_KEY, "user_id", "username")
    return authors.attach_author(post_authors, inputs["known_users"])


def author_handle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's handles and the period when each was in use."""
    return authors.build_handle_history(Inputs(spark, data_dir)["posts"])


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert post authors into the user table and return it with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    upsert.initial_load(upsert.get_user_table(spark, layout), inputs["known_users"])
    return upsert.upsert_users(inputs["posts"], layout)
