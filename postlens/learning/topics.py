"""Unsupervised topic modelling.

Posts are short and multilingual, so LDA mostly clusters them by language. This mixture model
assigns each post a single topic. Each word is drawn either from that topic or, more often, from a
per-language background distribution, so topics capture only what language doesn't explain (after
Zhao et al., ECIR 2011). It is fitted by expectation maximisation (EM): each task computes counts
for its partition, and Spark aggregates them.

Words, languages and (language, word) pairs are each hashed into ``NUM_FEATURES`` buckets, which
bounds the model size without truncating the vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from postlens.functions.text import extract_content_words
from postlens.schema import POST_KEY
from postlens.sources.workspace import materialize

NUM_FEATURES = 2**18
BACKGROUND_WEIGHT = 0.85
NUM_TOP_WORDS = 10
_SMOOTHING = 0.01
# During random initialisation, a word gets full weight only if its count is well above this.
_LOW_COUNT_THRESHOLD = 10


@dataclass(frozen=True)
class _Tally:
    """Sorted distinct features and their occurrence counts."""

    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, feature: Column) -> "_Tally":
        feature_counts = (
            df.select(feature.alias("feature")).groupBy("feature").count().toArrow()
        )
        return cls(
            *(column.to_numpy() for column in feature_counts.sort_by("feature").columns)
        )

    def places(self, features: pa.Array) -> np.ndarray:
        return pc.index_in(features, pa.array(self.features)).to_numpy().astype(np.intp)


@dataclass(frozen=True)
class _PostBatch:
    """A batch of posts as arrays. Probabilities are computed once per (language, word) pair."""

    # Per token: its post index and its pair index.
    owners: np.ndarray
    uses: np.ndarray
    # Per pair: its word index, background probability and mask (0 if too frequent, else 1).
    words: np.ndarray
    background: np.ndarray
    weight: np.ndarray
    # Per post: a random initial topic.
    draws: np.ndarray


@dataclass(frozen=True)
class _CorpusStats:
    """Token counts by word, by (language, word) pair and by language."""

    words: _Tally
    pairs: _Tally
    languages: _Tally
    max_uses: float

    def read(self, batch: pa.RecordBatch) -> _PostBatch:
        post_indices = pc.list_parent_indices(batch["codes"]).to_numpy()
        words = batch["codes"].flatten()
        pairs = batch["pairs"].flatten()
        pair_indices = pc.dictionary_encode(
            pc.add(pc.multiply(words, NUM_FEATURES), pairs)
        ).indices.to_numpy()
        first_indices = np.unique(pair_indices, return_index=True)[1]
        words = self.words.places(words.take(first_indices))
        pair_counts = self.pairs.counts[self.pairs.places(pairs.take(first_indices))]
        languages = batch["language"].take(post_indices[first_indices])
        language_counts = self.languages.counts[self.languages.places(languages)]
        weight = self.words.counts[words] <= self.max_uses
        return _PostBatch(
            post_indices,
            pair_indices,
            words,
            pair_counts / language_counts,
            weight,
            batch["draw"].to_numpy(),
        )


@dataclass
class _TopicCounts:
    """Word counts and post counts per topic."""

    words: np.ndarray
    posts: np.ndarray


class _MixtureModel:
    """Per-topic word distributions and topic priors."""

    def __init__(self, counts: _TopicCounts):
        self.topics = _normalize_counts(counts.words)
        self.priors = _normalize_counts(counts.posts)

    def expect(
        self, batch: _PostBatch, counts: _TopicCounts | None = None
    ) -> np.ndarray:
        """Return each post's topic posteriors (E-step), adding expected counts to ``counts``."""
        topic_probs = (
            (1 - BACKGROUND_WEIGHT)
            * self.topics.take(batch.words, axis=1)
            * batch.weight
        )
        mixture_probs = topic_probs + BACKGROUND_WEIGHT * batch.background
        num_posts = len(batch.draws)
        num_pairs = len(batch.words)

        log_likelihoods = [
            np.bincount(batch.owners, row[batch.uses], num_posts)
            for row in np.log(mixture_probs)
        ]
        log_joint = np.log(self.priors)[:, None] + log_likelihoods
        unnormalized = np.exp(log_joint - log_joint.max(axis=0))
        posteriors = unnormalized / unnormalized.sum(axis=0)
        if counts:
            counts.posts += posteriors.sum(axis=1)
            for word_counts, posterior, topic_share in zip(
                counts.words, posteriors, topic_probs / mixture_probs
            ):
                expected_counts = topic_share * np.bincount(
                    batch.uses, posterior[batch.owners], num_pairs
                )
                np.add.at(word_counts, batch.words, expected_counts)
        return posteriors


def discover_topics(
    posts: DataFrame,
    topics: int = 20,
    iterations: int = 15,
    max_word_share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each post's most likely ``topic_no``, with ``probability`` and ``leading_words``.

    Topics are numbered from 1 in descending order of size. Words that occur in more than
    ``max_word_share`` of the posts, such as company names, are excluded from all topics. A post
    with no other words is assigned to the largest topic.
    """
    tokenized = posts.select(
        *POST_KEY, "lang", array_distinct(extract_content_words("text")).alias("words")
    )
    features = {
        "codes": transform("words", lambda word: _hash_feature(word)),
        "pairs": transform("words", lambda word: _hash_feature("lang", word)),
        "language": _hash_feature("lang"),
        "draw": pmod(xxhash64(*POST_KEY, lit(seed)), lit(topics)),
    }
    encoded = materialize(tokenized.withColumns(features), "words")
    tokens = encoded.select("language", inline(arrays_zip("codes", "pairs")))
    feature_counts = (
        _Tally.of(tokens, col(name)) for name in ("codes", "pairs", "language")
    )
    corpus = _CorpusStats(*feature_counts, max_word_share * encoded.count())

    def add_initial_counts(batch: _PostBatch, counts: _TopicCounts) -> None:
        indices = batch.draws[batch.owners], batch.words[batch.uses]
        np.add.at(counts.words, indices, batch.weight[batch.uses])
        np.add.at(counts.posts, batch.draws, 1)

    # Initialise topics randomly, scaled so that frequent words don't outweigh mid-frequency ones.
    topic_counts = _count(encoded.select(*features), corpus, topics, add_initial_counts)
    topic_counts.words /= topic_counts.words.sum(axis=0) + _LOW_COUNT_THRESHOLD
    for _ in range(iterations):
        topic_counts = _count(
            encoded.select(*features),
            corpus,
            topics,
            _MixtureModel(topic_counts).expect,
        )

    size_order = np.argsort(-topic_counts.posts, kind="stable")
    topic_counts = _TopicCounts(
        topic_counts.words[size_order], topic_counts.posts[size_order]
    )
    top_words = _get_top_words(encoded, corpus, topic_counts)
    return _assign_topics(
        encoded.select(*POST_KEY, *features),
        corpus,
        _MixtureModel(topic_counts),
        top_words,
    )


def _hash_feature(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_FEATURES))


def _count(
    encoded: DataFrame,
    corpus: _CorpusStats,
    topics: int,
    accumulate: Callable[[_PostBatch, _TopicCounts], object],
) -> _TopicCounts:
    """Compute per-partition counts with ``accumulate``, then sum them with a shuffle by word."""
    vocab_size = len(corpus.words.features)
    topic_cols = [f"topic_{topic}" for topic in range(topics)]

    def as_topic_counts(matrix: np.ndarray) -> _TopicCounts:
        return _TopicCounts(matrix[:, :vocab_size], matrix[:, vocab_size])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((topics, vocab_size + 1))
        for batch in batches:
            accumulate(corpus.read(batch), as_topic_counts(matrix))
        nonzero_indices = np.flatnonzero(matrix.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *matrix[:, nonzero_indices]], ["word", *topic_cols]
        )

    schema = ", ".join(["word BIGINT", *(f"{name} DOUBLE" for name in topic_cols)])
    aggregated = (
        encoded.mapInArrow(count_partition, schema)
        .groupBy("word")
        .sum(*topic_cols)
        .toArrow()
    )
    nonzero_indices, *sums = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros((topics, vocab_size + 1))
    totals[:, nonzero_indices] = sums
    return as_topic_counts(totals)


def _get_top_words(
    encoded: DataFrame, corpus: _CorpusStats, topic_counts: _TopicCounts
) -> pa.Array:
    """Return each topic's top features, mapping each hash bucket to its most frequent word."""
    top_indices = np.argsort(-topic_counts.words, kind="stable")[:, :NUM_TOP_WORDS]
    top_codes = corpus.words.features[top_indices].tolist()
    words = encoded.select(inline(arrays_zip("codes", "words")))
    word_counts = (
        words.where(col("codes").isin(sum(top_codes, [])))
        .groupBy("codes", "words")
        .count()
    )
    word_by_code = dict(
        word_counts.groupBy("codes")
        .agg(F.max(struct("count", "words")).words)
        .collect()
    )
    return pa.array(
        [[word_by_code[code] for code in codes] for codes in top_codes],
        pa.list_(pa.string()),
    )


def _assign_topics(
    encoded: DataFrame, corpus: _CorpusStats, model: _MixtureModel, top_words: pa.Array
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = model.expect(corpus.read(batch))
            best_topics = posteriors.argmax(axis=0).astype(np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in POST_KEY},
                    "topic_no": best_topics + 1,
                    "probability": posteriors.max(axis=0),
                    "leading_words": top_words.take(best_topics),
                }
            )

    return encoded.mapInArrow(
        assign_partition,
        "company STRING, id BIGINT, topic_no INT, probability DOUBLE, leading_words ARRAY<STRING>",
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return smoothed / smoothed.sum(axis=-1, keepdims=True)
