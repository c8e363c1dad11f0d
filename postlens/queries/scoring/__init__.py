"""Queries for scoring posts and joining them to their sentiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from postlens.operators import enrichment, scoring
from postlens.operators.companies import list_companies
from postlens.plans import score
from postlens.queries.inputs import Inputs, create_run_layout
from postlens.schema import SENTIMENT_CLASSES, CREATED_AT, POST_KEY
from postlens.sources.archive import restore_ordered_dataset, restore_raw_files
from postlens.sources.raw_csv import split_records

TRIAL_DATASET = "quibrex"


def score_posts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the successfully scored raw posts to one CSV file per company and return them."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_raw_files(inputs["csv_records"], layout.raw)
    companies = list_companies(inputs["companies"])
    return score.score_datasets(spark, layout, companies, inputs.classifier())


def score_posts_sample(
    spark: SparkSession, data_dir: str, dataset: str = TRIAL_DATASET
) -> DataFrame:
    """Score a raw dataset's first 100 posts as a trial, keeping their archive record numbers."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    records = inputs["csv_records"].where(col("path").startswith(f"raw/{dataset}/"))
    restore_ordered_dataset(records, layout.raw, dataset)
    trial = score.score_trial(spark, layout, dataset, inputs.classifier())
    archived = score.take_first_records(
        split_records(records), ["record_no"], score.TRIAL_ROWS
    )
    numbered = trial.withColumnRenamed("record_no", "place")
    return numbered.join(archived.select("place", "record_no"), "place").select(
        *trial.columns
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three class probabilities for each stored row, or its scoring error."""
    inputs = Inputs(spark, data_dir)
    scores = score.score_stored_texts(
        inputs["posts"], create_run_layout(spark), inputs.classifier()
    )
    return scores.select(
        "row_no", "id", *SENTIMENT_CLASSES, isnotnull("error").alias("failed"), "error"
    )


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external classifier's invalid responses, whose posts may need a retry."""
    return scoring.select_scoring_rejects(
        Inputs(spark, data_dir).responses(), ["row_no", *POST_KEY]
    )


def sentiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and polarity of each valid response from the external classifier."""
    return score.load_sentiments(
        Inputs(spark, data_dir)["model_outputs"], create_run_layout(spark)
    )


def score_unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the posts that have no sentiment from the external classifier."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    score.get_sentiment_table(spark, layout).replace(inputs.sentiments())
    return score.score_missing(inputs["posts"], layout, inputs.classifier()).drop(
        "row_no"
    )


def keep_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose post has a valid classifier response."""
    inputs = Inputs(spark, data_dir)
    return enrichment.keep_scored(inputs["posts"], inputs.sentiments())


def attach_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored row to every sentiment recorded for its post."""
    inputs = Inputs(spark, data_dir)
    texts = inputs["posts"].select("row_no", *POST_KEY, CREATED_AT, "text")
    return enrichment.attach_sentiment(texts, inputs.sentiments())


def sentiments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each post's sentiments into an array and flag conflicts between scoring runs."""
    inputs = Inputs(spark, data_dir)
    return enrichment.sentiments_per_post(inputs["posts"], inputs.sentiments())
