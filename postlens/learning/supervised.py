"""Bag-of-words models that predict a label, a topic or a polarity.

A model is a plain ``PipelineModel`` that reads ``text`` (plus ``hashtags`` for topics) and adds a
``predicted`` column. It can be saved, loaded and applied without this package.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from postlens.functions.text import WORD_CHARACTERS, has_text
from postlens.learning.evaluation import is_test_split
from postlens.schema import NEUTRAL
from postlens.sources.workspace import cached

TRAIN, TEST = "train", "test"
# Number of hash buckets. Feature hashing fixes the model size without dropping any words.
NUM_FEATURES = 2**17

# Saved pipelines store expressions as SQL. An empty token is added to every post so that no
# feature vector is empty.
_WORDS_EXPR = (
    f"array('') || regexp_extract_all(lower(text), r'[{WORD_CHARACTERS}]+', 0)"
)
_TAGS_EXPR = (
    "transform(array_compact(coalesce(hashtags, array())), tag -> '#' || lower(tag))"
)


@dataclass(frozen=True)
class TaskSpec:
    """A task's token expression, trainer, default prediction (if untrained) and evaluator."""

    tokens: str
    # Fits on examples with ``features`` and ``target``; returns the stages that add ``predicted``.
    learn: Callable[[DataFrame], list[Transformer]]
    default: str
    evaluate: Callable[[DataFrame], DataFrame]


def build_examples(posts: DataFrame, target: Column, unlabeled_split: str) -> DataFrame:
    """Keep posts with text and add ``target`` and ``split`` (train, test or ``unlabeled_split``)."""
    split = (
        when(target.isNull(), unlabeled_split)
        .when(is_test_split(), TEST)
        .otherwise(TRAIN)
    )
    return posts.where(has_text("text")).withColumns({"target": target, "split": split})


def fit(task: TaskSpec, examples: DataFrame) -> PipelineModel:
    """Fit a pipeline using only the train split of the ``build_examples`` output."""
    tokenizer = _make_column_transformer(task.tokens, "tokens")
    train = tokenizer.transform(examples.where(col("split") == TRAIN)).select(
        "tokens", "target"
    )
    with cached(train):
        if train.isEmpty():
            return PipelineModel([_make_column_transformer(task.default, "predicted")])
        vectorizer = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        )
        return PipelineModel(
            [tokenizer, vectorizer, *task.learn(vectorizer.transform(train))]
        )


def _build_classifier_stages(train: DataFrame) -> list[Transformer]:
    """Fit complement naive Bayes, which trains in one pass and is robust to class imbalance."""
    indexer = StringIndexer(inputCol="target", outputCol="label").fit(train)
    model = NaiveBayes(modelType="complement").fit(indexer.transform(train))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return [model, label_decoder]


def _build_regression_stages(train: DataFrame) -> list[Transformer]:
    """Fit an elastic net. Most words carry no polarity, so the L1 term keeps weights sparse."""
    regression = LinearRegression(
        labelCol="target",
        regParam=0.03,
        elasticNetParam=0.3,
        maxIter=15,
        solver="l-bfgs",
    )
    return [
        regression.fit(train),
        _make_column_transformer("greatest(-1D, least(1D, prediction))", "predicted"),
    ]


def _evaluate_accuracy(tested: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline."""
    num_correct = count_if(col("predicted") == col("target")).alias("right")
    per_class = tested.groupBy("target").agg(count("*").alias("posts"), num_correct)
    return per_class.agg(
        zeroifnull(F.sum("posts")).alias("test_posts"),
        (F.sum("right") / F.sum("posts")).alias("accuracy"),
        (F.max("posts") / F.sum("posts")).alias("baseline_accuracy"),
    )


def _evaluate_rmse(tested: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the mean."""
    return tested.agg(
        count("*").alias("test_posts"),
        sqrt(avg((col("predicted") - col("target")) ** 2)).alias("rmse"),
        stddev_pop("target").alias("baseline_rmse"),
    )


def _make_column_transformer(expression: str, output_col: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


SENTIMENT_TASK = TaskSpec(
    _WORDS_EXPR, _build_classifier_stages, f"'{NEUTRAL}'", _evaluate_accuracy
)
TOPIC_TASK = TaskSpec(
    f"{_WORDS_EXPR} || {_TAGS_EXPR}",
    _build_classifier_stages,
    "CAST(NULL AS STRING)",
    _evaluate_accuracy,
)
POLARITY_TASK = TaskSpec(_WORDS_EXPR, _build_regression_stages, "0D", _evaluate_rmse)
