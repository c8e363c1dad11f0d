"""Test encoding against exhaustive search and SentencePiece, and decoding with round trips."""

import io
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from postlens.llm.double_array import DoubleArrayTrie
from postlens.llm.queries import tokenize_documents
from postlens.llm.sentence_pieces import SPACE_MARKER, PieceModel, decode, encode
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    documents,
    read_parquet_records,
    with_conflicting_columns,
)

PIECE_SCORES = {
    "▁": -2.1,
    "a": -3.3,
    "b": -2.9,
    "ab": -3.1,
    "ba": -4.7,
    "▁a": -2.6,
    "aba": -6.9,
    "bb": -9.5,
}


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def make_small_model():
    return PieceModel.of(dict(enumerate(PIECE_SCORES.items(), 256)), range(256))


@given(st.lists(st.binary(min_size=1, max_size=5), min_size=50, unique=True))
def test_trie_matches_exactly_the_inserted_keys(keys):
    entries = {key: index for index, key in enumerate(keys[::2])}
    content = b"".join(keys)
    offsets = np.arange(len(content) + 1)
    matches = DoubleArrayTrie.of(entries).matches(
        np.array([*content]), offsets[:-1], offsets == len(content)
    )
    actual = {
        (start, start + length): value
        for length, *hits in matches
        for start, value in zip(*hits)
    }
    spans = {
        (start, min(start + n, len(content))) for start in offsets for n in range(1, 6)
    }
    assert actual == {
        (a, b): entries[content[a:b]] for a, b in spans if content[a:b] in entries
    }


def test_selects_highest_scoring_segmentation():
    def best_score(word):
        prefixes = (piece for piece in PIECE_SCORES if word.startswith(piece))
        return max(
            (
                PIECE_SCORES[piece] + best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    model = make_small_model()
    words = list(map("".join, product("ab", repeat=7)))
    for word, ids in zip(
        words, model.segment(pa.array(f" {word}" for word in words)).to_pylist()
    ):
        assert sum(model.scores[piece_id] for piece_id in ids) == pytest.approx(
            best_score(SPACE_MARKER + word)
        )


def build_unigram_model_file(model):
    """Serialize the model's pieces as a unigram model file with normalization disabled.

    Scores are rounded to multiples of 1/64 so their sums are also exact in SentencePiece's float32.
    """

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    special_pieces = {0: ("<unk>", 2), 1: ("<s>", 3), 2: ("</s>", 3)}
    special_pieces |= {
        piece_id: (f"<0x{byte:02X}>", 6) for byte, piece_id in enumerate(model.byte_ids)
    }
    buffer = io.BytesIO()
    for piece_id, (surface, score) in enumerate(zip(model.surfaces, model.scores)):
        piece, piece_type = special_pieces.get(piece_id) or (
            surface.decode().replace(" ", SPACE_MARKER),
            1,
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, round(64 * score) / 64, 0x18, piece_type
        )
        buffer.write(encode_field(1, encode_field(1, piece.encode()) + score_and_type))
    byte_fallback_spec = b"\x18\x01\x98\x02\x01"
    preserve_whitespace_spec = encode_field(1, b"identity") + b"\x20\x00"
    return (
        buffer.getvalue()
        + encode_field(2, byte_fallback_spec)
        + encode_field(3, preserve_whitespace_spec)
    )


def test_unigram_token_ids_match_sentencepiece(spark, model, data_dir, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model_file(model))
    unigram_model = PieceModel.load(str(path))
    texts = [
        sentence
        for row in read_parquet_records(data_dir, "documents")[:40]
        for sentence in row["text"].split(".")
    ]
    texts += ["  two  spaces \t\n", "日本語 \U0001f9ec"]
    actual = [
        ids
        for _, ids in collect_sorted_rows(
            encode(documents(spark, texts), unigram_model), "doc_id", "token_ids"
        )
    ]
    assert actual == SentencePieceProcessor(str(path)).encode(texts)


def test_round_trip_is_lossless_for_arbitrary_text(spark, model):
    rng = random.Random(0)
    fragments = [*"the   \n\t\x00éﬁ日\U0001f9ec", SPACE_MARKER, "<s>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += ["", " ", " a ", "a" * 100_000, "many words " * 300_000]
    rows = [*enumerate(texts), (None, None), (None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2), "token_ids", "decoded"
    )
    decoded_df = decode(encode(docs_df, model), model)
    assert "Exchange" not in explain_plan(decoded_df)
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (None, ""),
        (None, ""),
        *enumerate(texts),
    ]


def test_encode_handles_space_markers_byte_fallback_and_missing_text(spark):
    encoded_df = encode(documents(spark, ["a é", "", None]), make_small_model())
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == [
        (0, [261, 256, 0xC3, 0xA9]),
        (1, []),
        (2, []),
    ]
    assert encode(documents(spark, []), make_small_model()).collect() == []


def test_decode_handles_invalid_token_ids(spark):
    token_ids_df = make_df(
        spark,
        enumerate([None, [None, -1, 999, 261], [0xC3]]),
        "n INT, token_ids ARRAY<INT>",
    )
    assert collect_sorted_rows(
        decode(token_ids_df, make_small_model()), "n", "decoded"
    ) == [
        (0, ""),
        (1, "a"),
        (2, "\ufffd"),
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="fallback"):
        PieceModel.of({0: ("a", -1.5)}, [])
    with pytest.raises(ValueError, match="span words"):
        PieceModel.of({256: ("of▁the", -1.5)}, range(256))


def test_all_documents_round_trip(spark, data_dir):
    expected = sorted(
        (row["doc_id"], True) for row in read_parquet_records(data_dir, "documents")
    )
    assert (
        collect_sorted_rows(tokenize_documents(spark, data_dir), "doc_id", "round_trip")
        == expected
    )
