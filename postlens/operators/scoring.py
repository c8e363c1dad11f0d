"""Derive sentiment from text or from raw classifier responses.

Both inputs produce *scored* rows: the input columns followed by ``positive``, ``neutral``,
``negative`` and ``error``. Each row has either three finite scores or an error message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from postlens.classifiers import Classifier
from postlens.functions import sentiment
from postlens.functions.sentiment import DEFAULT_THRESHOLDS, Thresholds
from postlens.functions.text import empty_to_null, has_text
from postlens.schema import SENTIMENT_CLASSES, POST_KEY

EMPTY_TEXT_ERROR = "text is null or empty"
INVALID_SCORES_ERROR = "the classifier did not give three finite scores"


def score_text(
    df: DataFrame, classifier: Classifier, text_column: str = "text"
) -> DataFrame:
    """Score the full text of each row. Rows that can't be scored are kept with an ``error``."""
    classified = classifier(df, empty_to_null(text_column))
    error = when(has_text(text_column), col("scores.error")).otherwise(EMPTY_TEXT_ERROR)
    scores = [col("scores")[name] for name in SENTIMENT_CLASSES]
    return classified.select(*df.columns, *_validate_scores(scores, error))


def parse_responses(responses: DataFrame, column: str = "raw") -> DataFrame:
    """Parse raw responses from an external classifier into scored rows."""
    return responses.select(
        "*", *_validate_scores(sentiment.unpack_scores(column))
    ).drop(column)


def select_scoring_rejects(
    scored: DataFrame, keys: Sequence[str] = POST_KEY
) -> DataFrame:
    """Return the key and ``error`` of each row that failed scoring."""
    return scored.where(isnotnull("error")).select(*keys, "error")


def with_sentiment(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Replace the scores with ``Sentimiento`` and ``Polaridad``, which are null for failed rows."""
    return scored.withColumns(_sentiment_columns(thresholds)).drop(
        *SENTIMENT_CLASSES, "error"
    )


def score_and_label(
    df: DataFrame, classifier: Classifier, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each row and add its sentiment, keeping the score and error columns."""
    return score_text(df, classifier).withColumns(_sentiment_columns(thresholds))


def build_sentiment_table(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the successfully scored rows with their sentiment."""
    return with_sentiment(filter_scored_rows(scored), thresholds)


def filter_scored_rows(scored: DataFrame) -> DataFrame:
    """Return the successfully scored rows with their scores."""
    return scored.where(isnull("error"))


def _sentiment_columns(thresholds: Thresholds) -> dict[str, Column]:
    scores = sentiment.score_columns()
    return {
        "Sentimiento": sentiment.sentiment_label(*scores, thresholds),
        "Polaridad": sentiment.polarity(*scores),
    }


def _validate_scores(
    scores: Sequence[Column], *upstream_errors: Column
) -> list[Column]:
    error = coalesce(
        *upstream_errors, when(~sentiment.all_finite(*scores), INVALID_SCORES_ERROR)
    )
    valid_scores = [
        when(error.isNull(), score).alias(name)
        for score, name in zip(scores, SENTIMENT_CLASSES)
    ]
    return [*valid_scores, error.alias("error")]
