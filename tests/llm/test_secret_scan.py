"""Test secret scanning against a regex reference implementation. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, explode

from postlens.llm.queries import find_secrets
from postlens.llm.secret_scan import (
    BASE_RULES,
    BlobLedger,
    SecretRule,
    redact,
    scan_secrets,
)
from postlens.operators import skew
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    documents,
    read_parquet_records,
    with_conflicting_columns,
)

HEX_SECRET = "0123456789abcdef01234567"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
VERSIONS_SCHEMA = "path STRING, commit INT, text STRING"


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def reference_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_rule_findings_match_brute_force(spark, corpus, data_dir):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        ":",
        " = ",
        '"',
        "abcde",
        "\U0001f600",
        " ",
        "AKIA",
        "Z" * 15,
        HEX_SECRET,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token: token: abcdefgh",
        HEX_SECRET[1:],
        "é " * 500_000 + HEX_SECRET,
        HEX_SECRET,
        HEX_SECRET,
    ]
    texts += [row["text"] for row in read_parquet_records(data_dir, "documents")]

    actual = collect_sorted_rows(
        find_secrets(spark, corpus("documents", enumerate(texts), DOCUMENTS_SCHEMA))
    )
    for (_, *counts, digest, joined_spans), text in zip(actual, texts, strict=True):
        spans = reference_spans(text)
        assert counts == [
            sum(span.startswith(rule.kind) for span in spans) for rule in BASE_RULES
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert joined_spans == ",".join(spans)


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rules, *versions):
        current_ledger = BlobLedger(spark, ledger.path, rules)
        scanned_df = scan_secrets(
            make_df(spark, versions, VERSIONS_SCHEMA),
            current_ledger,
            ["path", "commit"],
        )
        return collect_sorted_rows(scanned_df, "path", "commit", "findings.kind")

    def count_scanned_pairs():
        return ledger.entries().select(explode("rule_versions")).count()

    history = [("a", 1, HEX_SECRET), ("b", 1, HEX_SECRET), ("a", 2, "pin 1234")]
    assert scan(BASE_RULES, *history) == [
        ("a", 1, ["hex"]),
        ("a", 2, []),
        ("b", 1, ["hex"]),
    ]
    assert count_scanned_pairs() == 6
    assert scan(BASE_RULES, ("c", 3, HEX_SECRET), ("d", 3, "new")) == [
        ("c", 3, ["hex"]),
        ("d", 3, []),
    ]
    assert count_scanned_pairs() == 9

    updated_rules = [*BASE_RULES[:2], SecretRule("hex", r"\b[0-9]{4}\b")]
    assert scan(updated_rules, *history) == [
        ("a", 1, []),
        ("a", 2, ["hex"]),
        ("b", 1, []),
    ]
    assert count_scanned_pairs() == 11


def test_redacts_all_secret_kinds_and_preserves_other_text(spark, ledger):
    expected = {
        f'\U0001f600 token = "{HEX_SECRET}", then {HEX_SECRET}.': '\U0001f600 token = "#", then #.',
        "key AKIA" + "X" * 16: "key #",
        "a -----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- b": "a # b",
        "ghp_" + "x" * 36 + " xoxb-" + "x" * 10 + " AIza" + "x" * 35: "# # #",
        "sk_live_" + "x" * 16 + " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx": "# #",
        "Bearer "
        + "x" * 20
        + " https://me:madeup@example.com/": "Bearer # https://#example.com/",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    scanned_df = scan_secrets(documents(spark, expected), ledger)
    actual = collect_sorted_rows(
        scanned_df, "doc_id", redact(col("text"), col("findings"), "#")
    )
    assert actual == list(enumerate(expected.values()))


def test_handles_null_keys_duplicate_rows_and_extra_columns(
    spark, ledger, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    docs_df = make_df(
        spark, [(None, HEX_SECRET), (None, HEX_SECRET), (1, None)], DOCUMENTS_SCHEMA
    )
    scanned_df = scan_secrets(
        with_conflicting_columns(docs_df, "blob", "version", "findings"), ledger
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "blob", "findings.end") == [
        *[(None, "extra", [24])] * 2,
        (1, "extra", []),
    ]


def test_handles_empty_input(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).isEmpty()
