"""Compare and tune label thresholds, and evaluate predicted labels against hand labels.

``scores_df`` must have one row per post, with three valid class scores.
"""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from postlens.functions.sentiment import (
    LOOSER_THRESHOLDS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    score_columns,
    sentiment_label,
)
from postlens.functions.text import empty_to_null, fill_missing
from postlens.operators.ranking import share_of_group_total
from postlens.reports import measures
from postlens.schema import LABELS, POST_KEY

# Each parameter's default value is listed first so that it wins ties.
CANDIDATE_THRESHOLDS = tuple(
    Thresholds(
        min_polarity=min_polarity,
        max_neutral=max_neutral,
        negative_below=negative_below,
    )
    for min_polarity, max_neutral, negative_below in product(
        (0.75, 0.66, 0.5), (0.1, 0.2, 0.3), (-0.3, -0.1, -0.5)
    )
)


def is_test_split() -> Column:
    """Return true for posts in the 20% test split, which is deterministic across runs."""
    return pmod("id", lit(5)) == 0


def agreed_labels(hand_labels_df: DataFrame) -> DataFrame:
    """Return the ``hand_label`` of each post whose valid annotations are unanimous."""
    return (
        hand_labels_df.where(isnotnull("id") & col("label").isin(*LABELS))
        .groupBy(*POST_KEY)
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("hand_label"))
        .where(isnotnull("hand_label"))
    )


def compute_confusion_matrix(
    posts_df: DataFrame, hand_labels_df: DataFrame
) -> DataFrame:
    """Compute the per-language confusion matrix of hand labels against ``Sentimiento``."""
    return (
        posts_df.where(isnotnull("Sentimiento"))
        .join(agreed_labels(hand_labels_df), [*POST_KEY])
        .groupBy(
            fill_missing(empty_to_null("lang")).alias("lang"),
            "hand_label",
            "Sentimiento",
        )
        .agg(measures.posts())
        .withColumn("share", share_of_group_total("posts", "lang", "hand_label"))
    )


def compare_thresholds(
    scores_df: DataFrame,
    baseline: Thresholds = DEFAULT_THRESHOLDS,
    alternative: Thresholds = LOOSER_THRESHOLDS,
) -> DataFrame:
    """Count posts per company for each pair of baseline and alternative labels."""
    label_cols = _label_with_thresholds(baseline).alias(
        "Sentimiento"
    ), _label_with_thresholds(alternative).alias("alternative")
    counts_df = scores_df.groupBy("company", *label_cols).agg(measures.posts())
    return counts_df.withColumn("share", share_of_group_total("posts", "company"))


def tune_thresholds(
    scores_df: DataFrame,
    hand_labels_df: DataFrame,
    candidates: Sequence[Thresholds] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Return one row with the candidate that has the best training accuracy, and its test metrics.

    Ties go to the earlier candidate. All candidates are evaluated in a single pass.
    """
    is_test = is_test_split()

    def count_correct(thresholds: Thresholds, split_filter: Column) -> Column:
        return count_if(
            split_filter & (_label_with_thresholds(thresholds) == col("hand_label"))
        )

    candidate_metrics = (
        struct(
            count_correct(candidate, ~is_test).alias("train_correct"),
            lit(-index).alias("preference"),
            count_correct(candidate, is_test).alias("test_correct"),
            *(lit(value).alias(name) for name, value in asdict(candidate).items()),
        )
        for index, candidate in enumerate(candidates)
    )
    metrics_df = scores_df.join(agreed_labels(hand_labels_df), [*POST_KEY]).agg(
        array_max(array(*candidate_metrics)).alias("best"),
        count_correct(DEFAULT_THRESHOLDS, is_test).alias("default_test_correct"),
        count_if(is_test).alias("test_posts"),
    )
    best_cols = (
        f"best.{name}"
        for name in (*asdict(DEFAULT_THRESHOLDS), "train_correct", "test_correct")
    )
    return metrics_df.select(*best_cols, "default_test_correct", "test_posts")


def _label_with_thresholds(thresholds: Thresholds) -> Column:
    return sentiment_label(*score_columns(), thresholds)
