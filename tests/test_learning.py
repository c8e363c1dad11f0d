"""Test that trained models beat their baselines on held-out posts and can be reloaded."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from postlens import schema
from postlens.learning import supervised
from postlens.learning.topics import discover_topics
from postlens.plans import train
from postlens.queries import learning as queries
from postlens.queries.inputs import Inputs
from tests.helpers import (
    make_df,
    collect_sorted_rows,
    fetch_sql_rows,
    make_stored_posts,
)


def validate_and_get_test_predictions(
    input_dir, predictions, label_query, label_column, unlabelled_split
):
    """Validate rows and splits against SQL; return the test split's predictions and true labels."""
    expected_rows = fetch_sql_rows(
        input_dir,
        f"""SELECT company, id,
                   if({label_column} IS NULL, '{unlabelled_split}', if(id % 5 = 0, 'test', 'train')), {label_column}
            FROM current_posts LEFT JOIN ({label_query}) USING (company, id) WHERE text <> ''""",
    )
    actual_rows = collect_sorted_rows(predictions)
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert None not in {row[3] for row in actual_rows}
    test_pairs = [
        (row[3], expected[3])
        for row, expected in zip(actual_rows, expected_rows)
        if row[2] == "test"
    ]
    return np.array(test_pairs).T


LABELS = "FROM agreed_labels", "hand_label", "unlabelled"
POLARITIES = "FROM current_sentiments", "Polaridad", "unscored"
TOPICS = (
    "FROM current_topics WHERE topic IS NOT NULL",
    "id_tema_conversacion",
    "missing",
)


def majority_class_share(labels):
    return max(Counter(labels).values()) / len(labels)


def read_metric(spark, layout, model_name, metric):
    return spark.read.parquet(layout.table(f"{model_name}_metrics")).first()[metric]


def assert_reloaded_model_agrees(layout, model_name, posts, predictions):
    reloaded_predictions = PipelineModel.load(layout.model(model_name)).transform(
        posts.where("text <> ''")
    )
    assert collect_sorted_rows(
        reloaded_predictions, "company", "id", "predicted"
    ) == collect_sorted_rows(predictions.drop("split"))


def test_sentiment_classifier_beats_majority_baseline(spark, data_dir, layout):
    inputs = Inputs(spark, data_dir)
    predictions = train.train_sentiment(
        inputs.current_posts(), inputs["hand_labels"], layout
    )
    y_pred, y_true = validate_and_get_test_predictions(data_dir, predictions, *LABELS)
    accuracy = np.mean(y_pred == y_true)
    assert accuracy >= majority_class_share(y_true) + 0.1
    assert read_metric(spark, layout, "sentiment", "accuracy") == pytest.approx(
        accuracy
    )
    assert_reloaded_model_agrees(
        layout, "sentiment", inputs.current_posts(), predictions
    )


def test_distilled_polarity_model_beats_mean_baseline(spark, data_dir, layout):
    inputs = Inputs(spark, data_dir)
    predictions = train.distill_polarity(
        inputs.current_posts(), inputs.sentiments(), layout
    )
    y_pred, y_true = validate_and_get_test_predictions(
        data_dir, predictions, *POLARITIES
    )
    rmse = np.sqrt(np.mean((y_pred - y_true) ** 2))
    assert rmse <= 0.9 * y_true.std() and np.abs(y_pred).max() <= 1
    assert read_metric(spark, layout, "polarity", "rmse") == pytest.approx(rmse)
    assert_reloaded_model_agrees(
        layout, "polarity", inputs.current_posts(), predictions
    )


def test_topic_classifier_beats_majority_baseline(spark, data_dir, layout):
    inputs = Inputs(spark, data_dir)
    post_topics = inputs["post_topics"]
    predictions = train.predict_topics(
        inputs.current_posts(), post_topics, inputs["topics"], layout
    )
    y_pred, y_true = validate_and_get_test_predictions(data_dir, predictions, *TOPICS)
    accuracy = np.mean(y_pred == y_true)
    assert accuracy >= majority_class_share(y_true) + 0.2
    assert read_metric(spark, layout, "topic", "accuracy") == pytest.approx(accuracy)

    saved_df = spark.read.parquet(layout.table("predicted_topics"))
    unlabelled_df = predictions.where("split = 'missing'").drop("split")
    assert collect_sorted_rows(
        saved_df, "company", "id", "id_tema_conversacion"
    ) == collect_sorted_rows(unlabelled_df)
    assert min(collect_sorted_rows(saved_df, "row_no")) > max(
        collect_sorted_rows(post_topics, "row_no")
    )


@pytest.mark.parametrize(
    ("query", "truth"),
    [
        (queries.train_sentiment_classifier, LABELS),
        (queries.distill_polarity, POLARITIES),
        (queries.predict_missing_topics, TOPICS),
    ],
)
def test_every_edge_case_post_gets_a_prediction(spark, awkward_dir, query, truth):
    validate_and_get_test_predictions(awkward_dir, query(spark, awkward_dir), *truth)


def test_empty_training_split_does_not_leak_test_labels(spark, layout):
    posts = make_stored_posts(spark, [{"id": 5, "text": "good"}])
    labels = make_df(spark, [(5, "acme", "Positivo")], schema.HAND_LABELS_SCHEMA)
    sentiments = make_df(
        spark, [(1, "acme", 5, "Positivo", 1.0)], schema.SENTIMENTS_SCHEMA
    )
    post_topics = make_df(spark, [(1, "acme", 5, 3)], schema.POST_TOPICS_SCHEMA)
    topics = make_df(spark, [(3, "nube")], schema.TOPICS_SCHEMA)

    assert collect_sorted_rows(train.train_sentiment(posts, labels, layout))[0][2:] == (
        "test",
        "Neutral",
    )
    assert collect_sorted_rows(train.distill_polarity(posts, sentiments, layout))[0][
        2:
    ] == ("test", 0.0)
    assert collect_sorted_rows(
        train.predict_topics(posts, post_topics, topics, layout)
    )[0][2:] == ("test", None)


def test_trains_on_single_post_without_tokens(spark, layout):
    posts = make_stored_posts(
        spark, [{"id": 1, "text": " "}, {"id": 2, "text": "unseen"}]
    )
    labels = make_df(spark, [(1, "acme", "Negativo")], schema.HAND_LABELS_SCHEMA)
    sentiments = make_df(
        spark, [(1, "acme", 1, "Negativo", -0.5)], schema.SENTIMENTS_SCHEMA
    )

    assert {
        row[3]
        for row in collect_sorted_rows(train.train_sentiment(posts, labels, layout))
    } == {"Negativo"}
    assert {
        row[3]
        for row in collect_sorted_rows(
            train.distill_polarity(posts, sentiments, layout)
        )
    } == {-0.5}


def test_classifier_uses_rare_words_in_large_vocabulary(spark):
    filler = " ".join(f"w{n}" for n in range(140_000))
    rows = [(filler, "a"), (filler, "b"), ("unique", "a"), ("singular", "b")]
    train_df = make_df(
        spark,
        [(*row, "train") for row in rows],
        "text STRING, target STRING, split STRING",
    )
    model = supervised.fit(supervised.SENTIMENT_TASK, train_df)
    predictions = model.transform(train_df.where("length(text) < 9"))
    assert collect_sorted_rows(predictions, "predicted", "text") == [
        ("a", "unique"),
        ("b", "singular"),
    ]


def test_topic_model_uses_rare_words_in_large_vocabulary(spark):
    filler = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    texts = [filler, filler, filler, "unique", ""]
    posts = make_stored_posts(
        spark, [{"id": n, "text": text} for n, text in enumerate(texts)]
    )
    result = discover_topics(
        posts.coalesce(1), topics=3, iterations=1, max_word_share=1
    )
    *_, (_, rare_word_prob), (_, empty_text_prob) = collect_sorted_rows(
        result, "id", "probability"
    )
    assert rare_word_prob != pytest.approx(empty_text_prob)


def purity(pairs):
    """Return the fraction of posts whose true topic is the most common one in their cluster."""
    counts = Counter(pairs)
    clusters = {topic for topic, _ in counts}
    return sum(
        max(n for (t, _), n in counts.items() if t == cluster) for cluster in clusters
    ) / len(pairs)


def test_discovered_topic_purity_beats_majority_baseline(spark, data_dir):
    topics_by_post = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.discover_topics(spark, data_dir))
    }
    ground_truth = fetch_sql_rows(
        data_dir,
        "SELECT company, id, topic FROM current_posts LEFT JOIN current_topics USING (company, id)",
    )
    assert sorted(topics_by_post) == [row[:2] for row in ground_truth]
    pairs = [
        (topics_by_post[company, post_id][0], topic)
        for company, post_id, topic in ground_truth
        if topic
    ]
    assert purity(pairs) >= majority_class_share([topic for _, topic in pairs]) + 0.35


@pytest.mark.parametrize("dialects", [1, 20])
def test_recovers_synthetic_topics_across_languages(spark, dialects):
    rng = random.Random(0)
    vocabulary = {
        stem: [stem + suffix for suffix in "abcdefghij"]
        for stem in ("cloud", "wage", "esp", "eng")
    }
    ground_truth = [
        (rng.choice(["cloud", "wage"]), rng.choice(["esp", "eng"])) for _ in range(400)
    ]
    rows = [
        {
            "lang": f"{lang}{n % dialects}",
            "text": " ".join(
                rng.sample(vocabulary[topic], 3) + rng.sample(vocabulary[lang], 8)
            ),
        }
        for n, (topic, lang) in enumerate(ground_truth)
    ]
    rows += [{"text": None}, {"text": " "}]
    posts = make_stored_posts(spark, [{"id": n, **row} for n, row in enumerate(rows)])
    result = discover_topics(posts, topics=2, iterations=12, max_word_share=1)

    actual_rows = collect_sorted_rows(result, "id", "topic_no", "leading_words")
    assert [row[1] for row in actual_rows[400:]] == [1, 1]
    for (_, _, top_words), (topic, _) in zip(actual_rows, ground_truth):
        assert sorted(top_words) == vocabulary[topic]
