"""Test quality rule statistics against brute force, and the isolation forest against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from postlens.llm.isolation_forest import IsolationForest
from postlens.llm.quality import (
    DEFAULT_THRESHOLD,
    QualityModel,
    with_rule_statistics,
    sample_candidates,
)
from postlens.llm.queries import evaluate_quality
from postlens.llm.tables import read_table
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_brute_force(spark, corpus):
    rng, alphabet = random.Random(0), [
        *"abA#|é\x00\xa0\x1c\U0001f600",
        *"   \n\n\t\r\x0b\x0c",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    half_repeated = "a b c " * 10 + generate_prose(1, 30)
    texts += [
        None,
        "",
        " \n",
        "a b",
        "c",
        "a b c",
        "a b c",
        "x" * 10**6,
        generate_prose(0, 200_000),
    ]
    texts += [
        half_repeated,
        "c " + half_repeated,
        generate_prose(2, 49),
        generate_prose(2, 50),
    ]
    corpus("labels", [], LABELS_SCHEMA)
    actual = collect_sorted_rows(
        evaluate_quality(spark, corpus("documents", enumerate(texts), DOCUMENTS_SCHEMA))
    )
    assert [row[1:7] for row in actual] == list(map(brute_force, texts))
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(with_rule_statistics(docs.where("doc_id % 2 = 0")), labels)
    predictions = model.judge(with_rule_statistics(docs.where("doc_id % 2 = 1")))
    filtered = model.filter(docs.where("doc_id % 2 = 1"))
    assert (
        "Exchange" not in explain_plan(filtered)
        and explain_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        predictions.where("kept"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            predictions.where("NOT base_failed").join(labels, "doc_id"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]


def test_labels_calibrate_threshold_and_edge_case_rows_are_classified(spark):
    rows = (
        [(n, generate_prose(n)) for n in range(60)]
        + [(60, generate_prose(60).upper())] * 2
        + [(None, generate_prose(0))]
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(1),
        "n_words",
        "kept",
        "counts",
        "good",
    )

    def get_rejected_ids(*labels):
        model = QualityModel.fit(
            with_rule_statistics(docs), make_df(spark, labels, LABELS_SCHEMA)
        )
        predictions = collect_sorted_rows(
            model.judge(with_rule_statistics(docs)), "doc_id", "kept", "counts"
        )
        assert [extra for *_, extra in predictions] == ["extra"] * len(rows)
        return [doc_id for doc_id, kept, _ in predictions if not kept]

    assert (
        get_rejected_ids()
        == get_rejected_ids((0, 1), (60, 0), (None, 1), (1, None))
        == [60, 60]
    )
    assert get_rejected_ids((0, 1), (60, 1), (60, 0)) == []


@pytest.mark.parametrize("good", ["true", "NULL", "IF(id % 5 = 0, true, NULL)"])
@pytest.mark.parametrize("total", [300, 500_000])
def test_candidate_set_contains_sample_and_has_bounded_size(spark, good, total):
    df = spark.range(total).selectExpr(
        "id AS doc_id", f"CAST({good} AS BOOLEAN) AS good"
    )

    def take_sample(candidates):
        return candidates.orderBy(candidates.good.isNull(), "lot").take(200)

    assert take_sample(sample_candidates(df, 200, 0)) == take_sample(
        sample_candidates(df, total, 0)
    )
    assert sample_candidates(df, total, 0).count() == total
    assert sample_candidates(df, 200, 0).count() < 1000


def test_handles_empty_input(spark):
    statistics = with_rule_statistics(documents(spark, []))
    model = QualityModel.fit(statistics, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert model.threshold == DEFAULT_THRESHOLD and model.judge(statistics).isEmpty()


def test_anomaly_score_increases_with_distance_from_cluster():
    forest = IsolationForest.grow(
        np.random.default_rng(0).normal(size=(999, 2)), 100, 256, 0
    )
    center_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0], [1.5, 1.5], [6, 6]])
    )
    assert center_score < 0.45 < edge_score < 0.65 < outlier_score


def test_identical_points_get_neutral_anomaly_score():
    for size in (1, 2, 50):
        points = np.ones((size, 2))
        np.testing.assert_allclose(
            IsolationForest.grow(points, 5, 16, 0).scores(points), 0.5
        )
