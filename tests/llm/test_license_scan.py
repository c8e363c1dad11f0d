"""Tests for license scanning, using a brute-force phrase search and synthetic notices."""

import random
import re

import pytest

from postlens.llm.license_scan import scan_licenses
from postlens.llm.license_templates import TEMPLATES, LicenseTemplate
from postlens.llm.queries import detect_licenses
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    documents,
    read_parquet_records,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def brute_force(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = {
        start: LICENSE_PHRASES[phrase]
        for start in range(len(words))
        for length in (2, 3)
        if (phrase := b" ".join(words[start : start + length])) in LICENSE_PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, corpus, data_dir):
    fragments = [
        "CC ",
        "by",
        " ",
        "_",
        "-\n",
        "General Public ",
        "license",
        "LİCENSE",
        "é",
        "All rights ",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "reserved.", "2"], k=40)) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "...",
        "by",
        "license",
        "cc by " * 3000,
        "x " * 300_000 + "CC-BY",
    ]
    texts += [row["text"] for row in read_parquet_records(data_dir, "documents")]
    result = detect_licenses(
        spark, corpus("documents", enumerate(texts), DOCUMENTS_SCHEMA)
    )
    plan = explain_plan(result)
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("split(") == 1

    actual = collect_sorted_rows(result)
    assert [row[1:6] for row in actual] == list(map(brute_force, texts))
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.5 <= score <= 1 if labels else score == 0


def test_each_template_matches_its_own_text(spark):
    notices = [
        f"// {template.text.upper()}".replace(" ", "\n// ") for template in TEMPLATES
    ]
    for doc_id, matches in collect_sorted_rows(
        scan_licenses(documents(spark, notices)), "doc_id", "matches"
    ):
        assert (doc_id, 1.0) in [
            (match["template"], match["score"]) for match in matches
        ]


def test_key_phrases_are_required_near_expected_positions(spark):
    template = LicenseTemplate(
        "made-up", "[Whoever copies it] owes everlasting gratitude to [the gardeners]"
    )
    expected_scores = {
        "so: whoever copies it owes everlasting gratitude to the gardeners": [1.0],
        "whoever copies it, or a part, owes everlasting gratitude to the gardeners": [
            1.0
        ],
        "whoever copies it owes some gratitude to the gardeners": [0.75],
        "whoever copies it owes everlasting gratitude to our gardeners": [],
        "whoever copies it"
        + " and so on" * 9
        + " owes everlasting gratitude to the gardeners": [],
        "the gardeners are owed everlasting gratitude by whoever copies it": [],
    }
    result = scan_licenses(documents(spark, expected_scores), [template])
    assert collect_sorted_rows(result, "doc_id", "matches.score") == list(
        enumerate(expected_scores.values())
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    docs = make_df(
        spark,
        [(None, "cc by"), (None, "x"), (1, "x cc by"), (1, "x cc by")],
        DOCUMENTS_SCHEMA,
    )
    result = scan_licenses(
        with_conflicting_columns(docs, "file", "words", "label", "matches")
    )
    expected = [(None, 1, []), (None, 2, [0]), (1, 3, [1]), (1, 3, [1])]
    assert collect_sorted_rows(result, "doc_id", "n_words", "matches.start") == expected


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [LicenseTemplate("vague", "anything goes")])
