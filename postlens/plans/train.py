"""Jobs that train and save a model, evaluate it on held-out posts and predict for all posts.

Each job expects one row per post. It saves the model to ``models/<name>`` and writes the
``<name>_predictions`` and ``<name>_metrics`` tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from postlens.learning import supervised
from postlens.learning.evaluation import agreed_labels
from postlens.operators.enrichment import attach_topic, join_latest_rows
from postlens.operators.ranking import next_row_no, renumber_from
from postlens.schema import POST_KEY, POST_TOPICS_SCHEMA
from postlens.sources.folders import replacing_folder
from postlens.sources.layout import StorageLayout
from postlens.sources.tables import CompanyTable, write_by_company, write_table
from postlens.sources.workspace import scratch_tables


def train_sentiment(
    posts: DataFrame, hand_labels: DataFrame, layout: StorageLayout
) -> DataFrame:
    """Train a ``Sentimiento`` classifier on the posts whose annotators agree on the label."""
    labelled = posts.join(agreed_labels(hand_labels), [*POST_KEY], "left")
    examples = supervised.build_examples(labelled, col("hand_label"), "unlabelled")
    predictions = _train_and_apply(
        supervised.SENTIMENT_TASK, examples, layout, "sentiment"
    )
    return predictions.select(*POST_KEY, "split", col("predicted").alias("Sentimiento"))


def distill_polarity(
    posts: DataFrame, sentiments: DataFrame, layout: StorageLayout
) -> DataFrame:
    """Train a linear model to approximate an expensive classifier's polarity."""
    examples = supervised.build_examples(
        join_latest_rows(posts, sentiments), col("Polaridad"), "unscored"
    )
    predictions = _train_and_apply(
        supervised.POLARITY_TASK, examples, layout, "polarity"
    )
    return predictions.select(
        *POST_KEY, "split", col("predicted").alias("predicted_polarity")
    )


def predict_topics(
    posts: DataFrame, post_topics: DataFrame, topics: DataFrame, layout: StorageLayout
) -> DataFrame:
    """Train a classifier for the topics in ``topics`` and assign one to each post without a topic.

    The new assignments go to the ``predicted_topics`` table, with row numbers continuing from
    ``post_topics``.
    """
    posts_with_topics = attach_topic(join_latest_rows(posts, post_topics), topics)
    known_topic_id = when(isnotnull("topic"), col("id_tema_conversacion"))
    examples = supervised.build_examples(posts_with_topics, known_topic_id, "missing")
    predictions = _train_and_apply(supervised.TOPIC_TASK, examples, layout, "topic")

    unassigned = predictions.where(col("split") == "missing")
    new_assignments = renumber_from(unassigned, next_row_no(post_topics))
    table = CompanyTable(
        posts.sparkSession, layout.table("predicted_topics"), POST_TOPICS_SCHEMA
    )
    table.replace(
        new_assignments.withColumnRenamed("predicted", "id_tema_conversacion")
    )
    return predictions.select(
        *POST_KEY, "split", col("predicted").alias("predicted_topic_id")
    )


def _train_and_apply(
    task: supervised.TaskSpec,
    examples: DataFrame,
    layout: StorageLayout,
    model_name: str,
) -> DataFrame:
    passthrough_columns = ("row_no", *POST_KEY, "split", "target")
    with scratch_tables(examples.sparkSession) as save:
        examples = save(examples.select(*passthrough_columns, "text", "hashtags"))
        model = supervised.fit(task, examples)
        with replacing_folder(
            examples.sparkSession, layout.model(model_name)
        ) as staging_dir:
            model.save(staging_dir)
        predicted = col("predicted").cast(examples.schema["target"].dataType)
        predictions = write_by_company(
            model.transform(examples).select(*passthrough_columns, predicted),
            layout.table(f"{model_name}_predictions"),
        )
    test_predictions = predictions.where(col("split") == supervised.TEST)
    write_table(task.evaluate(test_predictions), layout.table(f"{model_name}_metrics"))
    return predictions
