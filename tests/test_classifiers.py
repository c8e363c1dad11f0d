"""Test that scoring isolates row-level errors and is consistent across classifier backends."""

import gc
import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rpad, spark_partition_id
from tokenizers import Tokenizer, models, pre_tokenizers

from postlens.classifiers import model_classifier, onnx_classifier, term_classifier
from postlens.classifiers.pretrained import WindowedModel
from postlens.operators import scoring
from postlens.schema import SENTIMENT_CLASSES, MODEL_TERMS_SCHEMA
from tests.helpers import (
    assert_same_rows,
    make_df,
    keyword_classifier,
    explain_plan,
    collect_sorted_rows,
)
from tests.tiny_network import export_onnx_model

TERMS = {"bueno": (9, 0, 0), "malo": (0, 1, 7), "año": (0, 3, 0), "καλος": (5, 0, 0)}


def texts(spark, *values):
    return make_df(spark, enumerate(values), "id BIGINT, text STRING").coalesce(1)


@pytest.mark.parametrize("batch_size", [1, 2, 256])
def test_rejected_text_does_not_fail_other_rows(spark, batch_size):
    texts_df = texts(spark, "good", "reject", None, "", " ", "bad")
    scored_df = scoring.score_and_label(
        texts_df, keyword_classifier(batch_size=batch_size)
    )
    assert collect_sorted_rows(
        scored_df, "id", "Sentimiento", "Polaridad", "error"
    ) == [
        (0, "Positivo", 1.0, None),
        (1, None, None, "made-up rejection"),
        (2, None, None, scoring.EMPTY_TEXT_ERROR),
        (3, None, None, scoring.EMPTY_TEXT_ERROR),
        (4, "Neutral", 0.5, None),
        (5, "Negativo", -1.0, None),
    ]


def test_unexpected_error_fails_job(spark):
    with pytest.raises(Exception, match="made-up breakdown"):
        scoring.score_text(
            texts(spark, "good", "crash"), keyword_classifier()
        ).collect()


def test_wrong_score_shape_fails_job(spark):
    wrong_shape_classifier = model_classifier(lambda: lambda batch: [0.2, 0.3, 0.5])
    with pytest.raises(Exception, match="Scores of shape"):
        scoring.score_text(texts(spark, "a", "b"), wrong_shape_classifier).collect()


def test_rejects_non_finite_scores(spark):
    nan_classifier = model_classifier(
        lambda: lambda batch: [(math.nan, 0.5, 0.5)] * len(batch)
    )
    scored_df = scoring.score_text(texts(spark, "a"), nan_classifier)
    assert collect_sorted_rows(scored_df, *SENTIMENT_CLASSES, "error") == [
        (None, None, None, scoring.INVALID_SCORES_ERROR)
    ]


def test_scores_each_text_once_without_shuffle(spark):
    scored_count = spark.sparkContext.accumulator(0)
    scored_df = scoring.score_text(
        texts(spark, "good", "bad", None, ""), keyword_classifier(scored_count)
    )
    sentiment_df = scoring.build_sentiment_table(scored_df)
    assert len(sentiment_df.collect()) == scored_count.value == 2
    assert explain_plan(sentiment_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(sentiment_df)


def test_spread_option_repartitions_rows_evenly(spark):
    classifier = model_classifier(
        lambda: lambda batch: np.ones((len(batch), 3)), spread=True
    )
    single_partition_df = spark.range(80, numPartitions=1).withColumn(
        "text", lit("same")
    )
    scored_df = scoring.score_text(single_partition_df, classifier)
    assert (
        collect_sorted_rows(scored_df.groupBy(spark_partition_id()).count(), "count")
        == [(10,)] * 8
    )


@pytest.mark.parametrize("rejecting", [False, True])
def test_task_releases_memory_of_scored_batches(spark, configure, rejecting):
    batch_rows, text_bytes, num_rows = 10, 20_000, 400
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})

    def measure_memory(batch):
        """Stub model that returns the worker's memory growth in bytes as its scores."""
        if rejecting and len(batch) > 1:
            raise ValueError("made-up rejection")
        if int(batch[0]) == 0:
            # Allocating strings and arrays doesn't trigger cyclic GC, so cleanup can't rely on it.
            gc.disable()
            tracemalloc.start()
        traced_bytes, _ = tracemalloc.get_traced_memory()
        if int(batch[-1]) == num_rows - 1:
            tracemalloc.stop()
            gc.enable()
        return [(traced_bytes,) * 3] * len(batch)

    padded_id = rpad(col("id").cast("string"), text_bytes, " ")
    single_partition_df = spark.range(num_rows, numPartitions=1).withColumn(
        "text", padded_id
    )
    scored_df = scoring.score_text(
        single_partition_df, model_classifier(lambda: measure_memory)
    )
    memory_usage = [
        size
        for [size] in collect_sorted_rows(
            scoring.filter_scored_rows(scored_df), "positive"
        )
    ]
    assert len(memory_usage) == num_rows
    assert 0 < max(memory_usage) < 4 * batch_rows * text_bytes


@pytest.mark.parametrize("other_terms", [0, 600_000])
def test_term_scores_match_brute_force(spark, other_terms):
    def brute_force_scores(text):
        if not text:
            return None, None, None
        word_weights = [
            TERMS.get(word.lower(), (0, 0, 0)) for word in re.findall(r"[^\W_]+", text)
        ]
        class_weights = np.sum([(1, 1, 1), *word_weights], axis=0)
        return class_weights / class_weights.sum()

    values = [
        None,
        "",
        " ",
        "BUENO,malo_Malo",
        "AÑO\xa0ano buenos",
        "ΚΑΛΟΣ",
        "malo",
        "malo",
    ]
    values.append("x " * 50_000 + "bueno")
    terms_df = make_df(
        spark, [(term, *weights) for term, weights in TERMS.items()], MODEL_TERMS_SCHEMA
    )
    other_terms_df = spark.range(other_terms).selectExpr(
        "concat('term', id)", "1", "2", "3"
    )
    classifier = term_classifier(terms_df.union(other_terms_df))
    stream_df = spark.readStream.load(format="rate").withColumn("text", lit("bueno"))
    assert scoring.score_text(stream_df, classifier).isStreaming
    scored_df = scoring.score_text(texts(spark, *values), classifier)
    expected = [(n, *brute_force_scores(text)) for n, text in enumerate(values)]
    assert_same_rows(collect_sorted_rows(scored_df, "id", *SENTIMENT_CLASSES), expected)


def test_onnx_model_scores_on_executors(spark, tmp_path):
    export_onnx_model(TERMS, tmp_path)
    texts_df = texts(spark, "Bueno, malo", "?", None, "año " * 510 + "x " * 510)
    actual = collect_sorted_rows(
        scoring.score_text(texts_df, onnx_classifier(spark, str(tmp_path))),
        "id",
        *SENTIMENT_CLASSES,
    )
    assert actual[0][1:] == pytest.approx((0.5, 0.1, 0.4))
    assert actual[1][1:] == pytest.approx((1 / 3,) * 3) and actual[2][1:] == (
        None,
        None,
        None,
    )
    assert actual[3][2] == pytest.approx((1531 / 1533 + 1 / 3) / 2)


def make_windowed_model(labels):
    """Build a stub model that confidently predicts the most frequent token per four-token window."""
    tokenizer = Tokenizer(
        models.WordLevel({"bad": 0, "good": 1, "?": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()

    def forward(ids, mask):
        assert ids.shape[1] <= 4
        return 50 * (np.eye(3)[ids] * mask[..., None]).sum(axis=1)

    return WindowedModel(forward, tokenizer, dict(enumerate(labels)), max_tokens=4)


def test_windowed_model_scores_full_text_and_maps_classes_by_name():
    model = make_windowed_model(["NEGATIVE", "Positive", "neutral"])
    scores = model(["good", "bad bad", "hm", "hm " * 400 + "good " * 100])
    np.testing.assert_allclose(
        scores, [(1, 0, 0), (0, 0, 1), (0, 1, 0), (0.2, 0.8, 0)], atol=1e-9
    )
    with pytest.raises(ValueError, match="no tokens"):
        model([" "])


def test_windowed_model_rejects_unknown_labels():
    with pytest.raises(LookupError):
        make_windowed_model(["LABEL_0", "LABEL_1", "LABEL_2"])
