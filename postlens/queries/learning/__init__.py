"""Queries for classifier evaluation and model training."""

from pyspark.sql import DataFrame, SparkSession

from postlens.learning import evaluation, topics
from postlens.plans import train
from postlens.queries.inputs import Inputs, create_run_layout


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of classifier labels against hand labels, per language."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_confusion_matrix(
        inputs.rated_posts(), inputs["hand_labels"]
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts whose label would change under the looser thresholds."""
    return evaluation.compare_thresholds(Inputs(spark, data_dir).current_scores())


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds on the hand labels and compare them with the current ones on held-out posts."""
    inputs = Inputs(spark, data_dir)
    best_thresholds = evaluation.tune_thresholds(
        inputs.current_scores(), inputs["hand_labels"]
    )
    return best_thresholds.drop("min_positive")


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the hand labels and predict every post's sentiment."""
    inputs = Inputs(spark, data_dir)
    return train.train_sentiment(
        inputs.current_posts(), inputs["hand_labels"], create_run_layout(spark)
    )


def distill_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every post's polarity with a cheaper model distilled from the external classifier."""
    inputs = Inputs(spark, data_dir)
    return train.distill_polarity(
        inputs.current_posts(), inputs.sentiments(), create_run_layout(spark)
    )


def predict_missing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the supplied topic assignments and predict every post's topic."""
    inputs = Inputs(spark, data_dir)
    return train.predict_topics(
        inputs.current_posts(),
        inputs["post_topics"],
        inputs["topics"],
        create_run_layout(spark),
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised 20-topic model and return each post's topic with its top terms."""
    return topics.discover_topics(Inputs(spark, data_dir).current_posts())
