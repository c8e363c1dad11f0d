"""SentencePiece encoding (unigram Viterbi search) and decoding.

Text is not normalised and out-of-vocabulary characters use UTF-8 byte fallback, so encoding and
decoding round-trip losslessly.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from postlens.llm.batches import (
    get_bytes_and_offsets,
    make_list_array,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from postlens.llm.double_array import NOT_FOUND, DoubleArrayTrie
from postlens.llm.tables import sanitize_text

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0
# Bytes of text per slice. Each distinct word is segmented once per slice.
_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of piece bytes (with markers replaced by spaces) and log scores, indexed by id."""

    surfaces: list[bytes]
    scores: list[float]
    byte_ids: Sequence[int]
    fallback_score: float
    trie: DoubleArrayTrie

    @classmethod
    def of(
        cls, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ) -> "PieceModel":
        """Build a model from an id -> (piece, log score) mapping and the ids of bytes 0 to 255."""
        if len(byte_ids) != 256:
            raise ValueError("The vocabulary needs a fallback piece for each byte")
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece, _ in pieces.values()
        ):
            raise ValueError("Pieces must not span words")
        vocab_size = max([*pieces, *byte_ids]) + 1
        surfaces = [b""] * vocab_size
        scores = [0.0] * vocab_size
        for piece_id, (piece, score) in pieces.items():
            surfaces[piece_id], scores[piece_id] = (
                piece.replace(SPACE_MARKER, " ").encode(),
                score,
            )
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        trie = DoubleArrayTrie.of({surfaces[piece_id]: piece_id for piece_id in pieces})
        return cls(surfaces, scores, byte_ids, min(scores) - _FALLBACK_PENALTY, trie)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        BPE scores are negated merge ranks, which are converted to log probabilities using Zipf's
        law. The resulting best segmentation may differ from the one BPE merging would produce.
        """
        model = SentencePieceProcessor(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores % 1 == 0).all():
            zipf_weights = 1 / (1 + np.minimum(-scores, len(scores)))
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = dict(zip(ids, zip(model.id_to_piece(ids), scores.tolist())))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return cls.of(
            pieces, [piece_id for piece_id in byte_ids if model.is_byte(piece_id)]
        )

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the highest-scoring token ids for each word; ties prefer the longer last piece.

        The Viterbi search is vectorised across words and advances one byte position at a time.
        """
        data, offsets = get_bytes_and_offsets(words)
        starts, lengths, piece_ids = self._lattice(data, offsets)
        positions = (np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)))[
            starts
        ]
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max())), kind="stable"
        )
        scores = np.append(self.scores, self.fallback_score)
        # Per byte: the best score of the word prefix ending there, and that path's last edge.
        best_scores = np.full(len(data), -np.inf)
        backpointers = np.zeros(len(data), np.intp)
        for lo, hi in pairwise(np.unique(lengths_to_offsets(np.bincount(positions)))):
            edges = order[lo:hi]
            prev_ends = starts[edges] - 1
            path_scores = scores[piece_ids[edges]] + (
                best_scores[prev_ends] if lo else 0
            )
            ends = prev_ends + lengths[edges]
            improved = np.flatnonzero(path_scores > best_scores[ends])
            best_scores[ends[improved]], backpointers[ends[improved]] = (
                path_scores[improved],
                edges[improved],
            )

        # Backtrack, storing each piece id at its first byte. Uncovered bytes keep their fallback ids.
        ids = np.array(self.byte_ids, np.int32)[data]
        coverage_deltas = np.zeros(len(data) + 1, np.int8)
        ends = offsets[1:]
        while len(ends):
            edges = backpointers[ends - 1]
            vocab_edges = edges[piece_ids[edges] != NOT_FOUND]
            ids[starts[vocab_edges]] = piece_ids[vocab_edges]
            coverage_deltas[starts[vocab_edges] + 1] += 1
            coverage_deltas[starts[vocab_edges] + lengths[vocab_edges]] -= 1
            ends = starts[edges[positions[edges] > 0]]
        token_starts = np.flatnonzero(coverage_deltas[:-1].cumsum() == 0)
        return make_list_array(
            np.diff(np.searchsorted(token_starts, offsets)), ids[token_starts]
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each matching piece and out-of-vocabulary character."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unmatched_lengths = np.zeros(len(data), np.intp)
        unmatched_lengths[char_starts] = np.diff(char_starts, append=len(data))
        edges = []
        for length, starts, piece_ids in self.trie.matches(
            data, char_starts, is_boundary
        ):
            edges.append((starts, np.full(len(starts), length), piece_ids))
            unmatched_lengths[starts[unmatched_lengths[starts] == length]] = 0
        starts = np.flatnonzero(unmatched_lengths)
        edges.append(
            (starts, unmatched_lengths[starts], np.full(len(starts), NOT_FOUND))
        )
        return tuple(map(np.concatenate, zip(*edges)))


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Tokenise each text into a ``token_ids`` column, without truncation or a shuffle.

    One space marker is prepended to each text. Null and empty texts produce no tokens.
    """

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, word_counts = _split_before_spaces(texts)
        dict_encoded = pc.dictionary_encode(words)
        segmented = map(model.segment, iter_slices(dict_encoded.dictionary, 1 << 16))
        word_tokens = pa.chunked_array(segmented, pa.list_(pa.int32())).combine_chunks()
        word_tokens = word_tokens.take(dict_encoded.indices)
        lengths = pc.list_value_length(word_tokens).to_numpy()
        return make_list_array(
            np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)]),
            word_tokens.flatten(),
        )

    prefixed_text = when(
        col(text_col) != "", concat(lit(" "), sanitize_text(text_col))
    ).otherwise("")
    token_ids = map_slices(prefixed_text, encode_texts, "array<int>", _SLICE_BYTES)
    return docs.withColumn("token_ids", token_ids)


def decode(
    df: DataFrame, model: PieceModel, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column.

    Markers become spaces and one leading space is stripped. A null list decodes to an empty string.
    Null, special and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    surfaces = pa.array([*model.surfaces, b""], pa.binary())

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(NOT_FOUND).to_numpy()
        pieces = surfaces.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(make_list_array(lengths, pieces), pa.scalar(b""))
        return pc.if_else(
            pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31), joined
        )

    decoded_bytes = map_slices(col(token_ids_col), decode_ids, "binary")
    return df.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with leading spaces, and each text's word count. Pieces never span words."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(word_offsets, offsets))
