"""Derive polarity and sentiment labels from the three class probabilities."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from postlens.schema import SENTIMENT_CLASSES, NEGATIVE, NEUTRAL, POSITIVE


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for labeling a post positive or negative. Defaults are the production values."""

    min_polarity: float = 0.75
    max_neutral: float = 0.1
    min_positive: float = 0.7
    negative_below: float = -0.3


DEFAULT_THRESHOLDS = Thresholds()
LOOSER_THRESHOLDS = Thresholds(min_polarity=0.66, min_positive=0.6)


def score_columns() -> list[Column]:
    """Return the ``positive``, ``neutral`` and ``negative`` columns, in the order used below."""
    return [col(name) for name in SENTIMENT_CLASSES]


def unpack_scores(response: Column | str) -> list[Column]:
    """Extract the three scores by position from a raw response's first list; null if missing."""
    predictions = get(response, 0)
    return [get(predictions, index)["score"] for index in range(len(SENTIMENT_CLASSES))]


def all_finite(positive: Column, neutral: Column, negative: Column) -> Column:
    """Return true if no score is null, NaN or infinite. The result is never null."""
    is_finite = [F.abs(score) < math.inf for score in (positive, neutral, negative)]
    return coalesce(is_finite[0] & is_finite[1] & is_finite[2], lit(False))


def is_strict_max(score: Column, other_a: Column, other_b: Column) -> Column:
    """Return true if ``score`` is strictly greater than both other scores."""
    return (score > other_a) & (score > other_b)


def polarity(positive: Column, neutral: Column, negative: Column) -> Column:
    """Compute polarity in [-1, 1]. Neutral is added, so this measures the absence of negativity.

    Do not reorder the terms: labels at a threshold depend on floating-point rounding.
    """
    return positive - negative + neutral


def sentiment_label(
    positive: Column,
    neutral: Column,
    negative: Column,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return ``Positivo``, ``Negativo`` or the fallback ``Neutral``; null for invalid scores."""
    polarity_score = polarity(positive, neutral, negative)
    is_positive = (
        is_strict_max(positive, neutral, negative)
        & (polarity_score > thresholds.min_polarity)
        & (neutral <= thresholds.max_neutral)
        & (positive >= thresholds.min_positive)
    )
    is_negative = is_strict_max(negative, positive, neutral) & (
        polarity_score < thresholds.negative_below
    )
    label = when(is_positive, POSITIVE).when(is_negative, NEGATIVE).otherwise(NEUTRAL)
    return when(all_finite(positive, neutral, negative), label)
