"""Batch inference with a Python model on the executors, using an Arrow UDF."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from postlens.schema import SENTIMENT_CLASSES
from postlens.session import get_shuffle_partitions

# Returns positive, neutral and negative probabilities per text. Raises ValueError to reject a text.
Model = Callable[[list[str]], ArrayLike]

# Adds a ``scores`` column (SCORES_SCHEMA) for the given text. Scores for null text are undefined.
Classifier = Callable[[DataFrame, Column], DataFrame]

SCORES_SCHEMA = "positive DOUBLE, neutral DOUBLE, negative DOUBLE, error STRING"


def model_classifier(
    load_model: Callable[[], Model], batch_size: int = 256, spread: bool = False
) -> Classifier:
    """Build a classifier that loads the model once per task and scores texts in batches.

    If the model rejects a text, the message is stored in its ``error`` field and the other texts
    are still scored. Any other exception fails the job. Only the text column is sent to Python.

    Spark sizes tasks by bytes, which can give a slow model too few tasks or skewed ones. Set
    ``spread`` to repartition the rows across all shuffle partitions first.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for texts in batches:
            if model is None:
                model = load_model()
            yield _score_column(model, texts, batch_size)

    def classify(df: DataFrame, text: Column) -> DataFrame:
        if spread:
            df = df.repartition(get_shuffle_partitions(df.sparkSession))
        # Mark the UDF nondeterministic, or Spark would rerun it for each filter on its result.
        return df.withColumn(
            "scores", arrow_udf(score, SCORES_SCHEMA).asNondeterministic()(text)
        )

    return classify


def _score_column(model: Model, column: pa.Array, batch_size: int) -> pa.StructArray:
    texts = column.to_numpy(zero_copy_only=False)
    scores = np.full((len(texts), len(SENTIMENT_CLASSES)), np.nan)
    errors = np.full(len(texts), None, dtype=object)

    non_null_indices = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    pending_batches = deque(
        non_null_indices[i : i + batch_size]
        for i in range(0, len(non_null_indices), batch_size)
    )
    # Retry through a queue. A recursive nested function would create a reference cycle and keep
    # every batch's texts in memory until the next garbage collection.
    while pending_batches:
        indices = pending_batches.popleft()
        try:
            result = model(texts[indices].tolist())
        except ValueError as exc:
            if len(indices) == 1:
                errors[indices] = str(exc) or "rejected by the classifier"
            else:
                pending_batches.extend(indices.reshape(-1, 1))
        else:
            if np.shape(result) != (len(indices), len(SENTIMENT_CLASSES)):
                raise TypeError(
                    f"Scores of shape {np.shape(result)} for {len(indices)} texts"
                )
            scores[indices] = result

    fields = [*(pa.array(values) for values in scores.T), pa.array(errors, pa.string())]
    return pa.StructArray.from_arrays(fields, names=[*SENTIMENT_CLASSES, "error"])
