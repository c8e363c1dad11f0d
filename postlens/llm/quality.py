"""Quality filtering with two fixed rules, followed by an isolation forest on the rule statistics.

The forest detects anomalous documents without supervision. Labels are used to calibrate the
anomaly score threshold above which a document is rejected.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from postlens.llm.batches import (
    Words,
    get_bytes_and_offsets,
    factorize,
    map_slices,
    make_struct_array,
)
from postlens.llm.isolation_forest import IsolationForest
from postlens.llm.tables import sanitize_text, with_struct_fields
from postlens.sources.workspace import scratch_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Conventional isolation forest threshold, used when the labels cannot calibrate one.
DEFAULT_THRESHOLD = 0.6

_TYPICAL_WORD_LENGTH = 6
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_exclamations": "!",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)
# Thresholds are multiples of 1 / _SCORE_STEPS, which bounds the size of the calibration histogram.
_SCORE_STEPS = 1000
# Oversample candidates by this factor so that random variation doesn't leave the sample too small.
_OVERSAMPLE_FACTOR = 2
# Maximum slice size in bytes for which a text index and two word codes can be packed into an int64.
_FILTER_SLICE_SIZE = 1 << 21


def with_rule_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact ``STATISTIC_COLUMNS`` for each full text, and ``base_failed``, without a shuffle.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    Repeated words are those in a word trigram that occurs at least twice. A text fails if it has
    fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent of them are repeated.
    Null and empty texts have all counts 0 and therefore fail. Duplicate rows are processed
    independently.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    failed = _violates_rules(col("n_words"), col("n_repeat_words"))
    statistics = with_struct_fields(
        docs, map_slices(sanitize_text(text_col), _compute_text_statistics, schema)
    )
    return statistics.withColumn("base_failed", failed)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        sample_size: int = 16_384,
        num_trees: int = 200,
        tree_size: int = 128,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit on the ``with_rule_statistics`` output of the documents that pass the fixed rules.

        The forest is trained on at most ``sample_size`` of them, preferring labelled documents. The
        threshold minimizes classification errors on all labelled ones, and falls back to
        ``DEFAULT_THRESHOLD`` if none is labelled good. ``labels`` has ``doc_id`` and ``quality``
        (1 for good, 0 for bad). Null ids and labels are ignored, and conflicting labels resolve to
        good.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            (F.max("quality").cast("int") > 0).alias("good")
        )
        passed = statistics.where(~col("base_failed")).select(
            "doc_id", _statistics_array()
        )
        with scratch_tables(statistics.sparkSession) as save:
            training_df = save(
                passed.dropna(subset="doc_id").join(doc_labels, "doc_id", "left")
            )
            candidates = sample_candidates(training_df, sample_size, seed).orderBy(
                isnull("good"), "lot", "counts"
            )
            sample = candidates.limit(sample_size).select("counts").collect()
            features = _counts_to_rates(np.array([row.counts for row in sample]))
            forest = IsolationForest.grow(features, num_trees, tree_size, seed)
            return cls(
                forest, _calibrate_threshold(forest, training_df.dropna(subset="good"))
            )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` columns. The threshold is inclusive."""
        scored = statistics.withColumn(
            "anomaly_score", _anomaly_scores(self.forest, _statistics_array())
        )
        is_inlier = col("anomaly_score") <= self.threshold
        return scored.withColumn("kept", ~col("base_failed") & is_inlier)

    def filter(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows ``judge`` would keep, using one worker per task for statistics and scores."""

        def compute_keep_mask(texts: pa.Array) -> pa.Array:
            statistics = _compute_text_statistics(texts)
            counts = {
                name: statistics.field(name).to_numpy() for name in STATISTIC_COLUMNS
            }
            scores = self.forest.scores(
                _counts_to_rates(np.column_stack(list(counts.values())))
            )
            failed = _violates_rules(counts["n_words"], counts["n_repeat_words"])
            return pa.array(~failed & (scores <= self.threshold))

        return docs.where(
            map_slices(
                sanitize_text(text_col),
                compute_keep_mask,
                "boolean",
                _FILTER_SLICE_SIZE,
            )
        )


def sample_candidates(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Add a random key (``lot``) per ``doc_id`` and keep rows that may rank in the top ``sample_size``.

    Rows with a label in ``good`` rank first. In a top-k query every task sends its own top rows to
    be merged, so without this prefilter the number of rows sent would grow with the corpus.
    """
    labelled_count, total_count = df.agg(F.count("good"), F.count("*")).first()
    stratum_size = when(isnotnull("good"), labelled_count).otherwise(
        total_count - labelled_count
    )
    random_key = xxhash64("doc_id", lit(seed)) / float(2**64) + 0.5
    return df.withColumn("lot", random_key).where(
        col("lot") * stratum_size <= _OVERSAMPLE_FACTOR * sample_size
    )


def _violates_rules(n_words, n_repeat_words):
    """Check whether a text is too short or too repetitive. Accepts columns or arrays of counts."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _statistics_array() -> Column:
    return array(*STATISTIC_COLUMNS).alias("counts")


def _counts_to_rates(counts: np.ndarray) -> np.ndarray:
    """Normalize rows of ``STATISTIC_COLUMNS`` to rates, so that long texts are not penalized.

    An isolation forest flags any rare value, even a single repeated line, so each rate is clipped
    from below at a level normal for prose. Rates are also clipped from above so that extreme
    outliers do not mask milder ones.
    """
    columns = dict(zip(STATISTIC_COLUMNS, counts.reshape(-1, len(STATISTIC_COLUMNS)).T))

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return columns[numerator] / np.maximum(columns[denominator], 1)

    return np.column_stack(
        [
            np.abs(ratio("word_chars", "n_words") - _TYPICAL_WORD_LENGTH).clip(2, 10),
            ratio("n_symbols", "n_words").clip(0.05, 0.5),
            ratio("n_repeat_words", "n_words").clip(0.4, 1),
            ratio("n_dup_lines", "n_lines").clip(0.5, 1),
            ratio("n_capitals", "word_chars").clip(0.15, 0.5),
            ratio("n_exclamations", "n_words").clip(0.1, 0.5),
        ]
    )


def _anomaly_scores(forest: IsolationForest, counts: Column) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_counts_to_rates(batch.flatten().to_numpy())))

    return map_slices(counts, score_batch, "double")


def _calibrate_threshold(forest: IsolationForest, labelled_df: DataFrame) -> float:
    score_bin = ceil(_anomaly_scores(forest, col("counts")) * _SCORE_STEPS).alias(
        "step"
    )
    histogram = (
        labelled_df.select(score_bin, "good").groupBy("good", "step").count().collect()
    )
    if not any(row.good for row in histogram):
        return DEFAULT_THRESHOLD
    counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, score_bin, count in histogram:
        counts[int(is_good), score_bin] = count
    bad_kept, good_kept = counts.cumsum(axis=1)
    errors = bad_kept + good_kept[-1] - good_kept
    # Break ties with the median threshold, which leaves the widest margin on both sides.
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return make_struct_array(
        n_words=words.counts,
        word_chars=np.bincount(words.owners, word_lengths, len(texts)).astype(np.int64),
        **_count_lines(texts),
        n_repeat_words=np.bincount(
            words.owners[_repeated_ngram_mask(words)], minlength=len(texts)
        ),
        **_count_character_classes(texts),
    )


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    distinct_line_text_indices = np.unique(
        (text_indices * len(lines) + factorize(lines))[has_word]
    ) // len(lines)
    line_counts = np.bincount(text_indices[has_word], minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
    }


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    vocab_size = len(words.vocabulary)
    codes = words.codes
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_codes = factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigram_codes = factorize(bigram_codes * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = get_bytes_and_offsets(texts)
    lookup_table = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        lookup_table[list(chars.encode())] = class_id
    class_ids = np.frombuffer(text_bytes.tobytes().translate(lookup_table), np.uint8)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
