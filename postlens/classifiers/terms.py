"""Lexicon-based classifier that is cheap, multilingual and needs no model files.

Each class scores 1 plus the sum of its weights over all occurrences of lexicon terms in the text.
The three scores are then normalized to probabilities.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from postlens.classifiers.batches import Classifier, model_classifier
from postlens.functions.text import WORD_CHARACTERS
from postlens.schema import SENTIMENT_CLASSES
from postlens.sources.workspace import materialize


def term_classifier(terms_df: DataFrame) -> Classifier:
    """Build a classifier from rows with a lowercase ``term`` and one weight per class.

    The weights are written to files that each executor fetches once, as with any other model. Rows
    are then scored without a shuffle, in both batch and streaming jobs, using Arrow kernels that
    are several times faster than JVM regular expressions.
    """
    paths = materialize(
        terms_df.select("term", *SENTIMENT_CLASSES), "terms"
    ).inputFiles()
    for path in paths:
        terms_df.sparkSession.sparkContext.addFile(path)
    names = [path.rpartition("/")[2] for path in paths]
    return model_classifier(partial(_TermModel, names), batch_size=10_000)


class _TermModel:
    def __init__(self, names: Sequence[str]):
        terms = pa.concat_tables(
            pq.ParquetFile(SparkFiles.get(name)).read() for name in names
        )
        self._positions = {
            term: index for index, term in enumerate(terms["term"].to_numpy(), start=1)
        }
        self._weights = np.column_stack(
            [np.append(0.0, terms[name]) for name in SENTIMENT_CLASSES]
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        # Split on whitespace first because it is cheap. Dictionary encoding then limits the work to
        # one Unicode regex split per distinct token and one vocabulary lookup per distinct word.
        tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        encoded_tokens = tokens.flatten().dictionary_encode()
        token_words = pc.split_pattern_regex(
            encoded_tokens.dictionary, f"[^{WORD_CHARACTERS}]+"
        )
        encoded_words = token_words.flatten().dictionary_encode()
        distinct_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)

        word_weights = self._weights[
            [self._positions.get(word.lower(), 0) for word in distinct_words]
        ]
        token_weights = _sum_weights_per_list(token_words, word_weights, encoded_words)
        text_weights = 1 + _sum_weights_per_list(tokens, token_weights, encoded_tokens)
        return text_weights / text_weights.sum(axis=1, keepdims=True)


def _sum_weights_per_list(
    lists: pa.Array, weights: np.ndarray, items: pa.DictionaryArray
) -> np.ndarray:
    """Sum the per-class weights of the items in each list."""
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    codes = items.indices.to_numpy()
    return np.column_stack(
        [
            np.bincount(parent_indices, class_weights[codes], len(lists))
            for class_weights in weights.T
        ]
    )
