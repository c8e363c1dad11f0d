"""End-to-end tests for the corpus pipeline stages. The credential and low-quality texts are synthetic."""

from collections import Counter

import corpus_pipeline
from postlens.llm.sentence_pieces import PieceModel, decode
from postlens.sources.workspace import materialize
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, corpus):
    texts = {n: generate_prose(n, 100) for n in range(30)}
    texts |= {
        30: texts[0],
        31: f"{texts[1]} more",
        32: f"{generate_prose(32, 99)} password=madeup",
    }
    texts |= {
        33: generate_prose(33).upper(),
        34: "too short",
        35: "",
        36: None,
        None: generate_prose(37, 100),
    }
    rows = [
        (n, text, None, None if n in (32, None) else "web", None)
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA).coalesce(2),
        "kept",
        "findings",
    )
    corpus_dir = corpus("labels", [(0, 1), (33, 0)], LABELS_SCHEMA)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            docs := materialize(
                stage(spark, with_conflicting_columns(docs, "shard"), corpus_dir), name
            )
        )
    filtered, deduplicated, masked, mixed, encoded = outputs

    assert all(
        df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes for df in outputs[:-1]
    )
    assert [n for n, in collect_sorted_rows(filtered, "doc_id")] == [
        None,
        0,
        1,
        2,
        *range(2, 33),
    ]
    assert [n for n, in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        *range(30),
        32,
    ]
    masked_text = texts[32].replace("madeup", "[SECRET]")
    assert collect_sorted_rows(
        masked.exceptAll(deduplicated), "doc_id", "text", "n_chars"
    ) == [(32, masked_text, len(masked_text))]
    # The null source is weighted to get two thirds of the 3,200 words, but is capped at 3x its own 200.
    assert Counter(collect_sorted_rows(mixed, "source")) == {(None,): 6, ("web",): 26}
    decoded = decode(encoded, PieceModel.load())
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == collect_sorted_rows(
        mixed, "doc_id", "text"
    )


def test_long_document_is_not_truncated(spark, corpus):
    text = generate_prose(0, 150_000)
    corpus("labels", [], LABELS_SCHEMA)
    encoded = corpus_pipeline.run(
        spark, corpus("documents", [(1, text)], DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(decode(encoded, PieceModel.load()), "decoded") == [
        (text,)
    ]


def test_handles_empty_corpus(spark, corpus):
    corpus("labels", [], LABELS_SCHEMA)
    assert corpus_pipeline.run(
        spark, corpus("documents", [], DOCUMENTS_SCHEMA)
    ).isEmpty()
