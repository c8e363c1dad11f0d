"""Incremental secret scanning across all file versions, backed by a ledger of completed scans.

Each text is identified by its SHA-256 hash (its *blob*), and each rule by a hash of its definition.
The ledger records the matches of each rule version in each blob. A run scans only the (blob, rule)
pairs missing from the ledger, so duplicates, unchanged files and unchanged rules only cost a hash.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    collect_set,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from postlens.llm.tables import sanitize_text, temp_column_name
from postlens.operators.skew import join_dimension
from postlens.sources.filesystem import FileSystem
from postlens.sources.workspace import truncate_lineage, scratch_tables


@dataclass(frozen=True)
class SecretRule:
    """A detection regex. It must be valid in both RE2 and Python; character classes are ASCII.

    Matches are leftmost and non-overlapping. The secret spans from the start of ``group`` to the
    end of the match; matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that editing a rule triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the (start, secret start, end) offsets of each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end() - match.start(self.group) >= self.min_length:
                yield match.start(), match.start(self.group), match.end()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=\\]+-----END [A-Z ]+-----",
    ),
    SecretRule("github", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +([\w.~+/=-]{20,})", group=1),
    SecretRule("url_login", r"://([^\s:/@]+:[^\s/@]+@)", group=1),
)

_LEDGER_SCHEMA = """blob binary, rule_versions array<string>,
    matches array<struct<rule_version: string, start: int, secret_start: int, end: int>>"""
_MATCH_ARROW_TYPE = pa.struct(
    {
        "rule_version": pa.string(),
        "start": "int32",
        "secret_start": "int32",
        "end": "int32",
    }
)


def content_hash(text_col: str) -> Column:
    """Return the binary SHA-256 hash of a text column."""
    return unhex(sha2(sanitize_text(text_col), 256))


class BlobLedger:
    """An append-only Parquet table of scan results. It stores offsets, never the secrets.

    Rows are self-contained and duplicates are harmless, so an interrupted run is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self.spark = spark
        self.path = path
        self.rules = rules

    def entries(self) -> DataFrame:
        """Return one row per scan: the ``blob``, the ``rule_versions`` run and the ``matches``."""
        FileSystem(self.spark, self.path).make_folder(self.path)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, file_versions: DataFrame, key_cols: Sequence[str], text_col: str = "text"
    ) -> None:
        """Scan one copy of each blob with the rules that have not yet been run on it.

        ``key_cols``, such as path and commit, distinguish copies of a blob; they may be null or
        non-unique. Pending scans are determined from hashes alone, before any text is shuffled.
        """
        version_key = struct(
            content_hash(text_col).alias("blob"), xxhash64(*key_cols).alias("copy")
        )
        texts = file_versions.select(
            version_key.alias("version"), sanitize_text(text_col).alias("text")
        )
        blobs = (
            texts.select("version.*").groupBy("blob").agg(F.min("copy").alias("copy"))
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(_collect_array_union("rule_versions").alias("seen"))
        )
        rule_versions = lit([rule.version for rule in self.rules])
        pending = blobs.join(scanned, "blob", "left").select(
            struct("blob", "copy").alias("version"),
            coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
                "rule_versions"
            ),
        )
        with scratch_tables(self.spark) as save:
            # Saving gives Spark size statistics, so a small pending set avoids shuffling the texts.
            to_scan = texts.join(
                save(pending.where(size("rule_versions") > 0)), "version"
            )
            scan_results = to_scan.select(
                "version.blob", "rule_versions", "text"
            ).mapInArrow(partial(_scan_batches, rules=self.rules), _LEDGER_SCHEMA)
            scan_results.write.mode("append").parquet(self.path)

    def findings(self) -> DataFrame:
        """Return each ``blob`` that matches a current rule, with its ``findings``."""
        kinds = lit([rule.kind for rule in self.rules])
        rule_versions = lit([rule.version for rule in self.rules])

        def with_sort_key(match: Column) -> Column:
            rule_index = (
                array_position(rule_versions, match.rule_version)
                .cast("int")
                .alias("rule")
            )
            return struct(match.start.alias("start"), rule_index, match.alias("match"))

        def to_finding(item: Column) -> Column:
            kind = element_at(kinds, item.rule)
            return item.match.withField("kind", kind).dropFields("rule_version")

        by_blob = self.entries().where(size("matches") > 0).groupBy("blob")
        matches = F.filter(
            transform(_collect_array_union("matches"), with_sort_key),
            lambda item: item.rule > 0,
        )
        findings = by_blob.agg(
            transform(sort_array(matches), to_finding).alias("findings")
        )
        return findings.where(size("findings") > 0)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and add a ``findings`` column to ``file_versions``.

    Each finding has a ``kind``, ``start``, ``secret_start`` and exclusive ``end``, as zero-based
    code point offsets. Findings are sorted by start, then by rule. Null and empty texts have none,
    long texts are never truncated, and duplicate rows each get their blob's findings.
    """
    ledger.update(file_versions, key_cols, text_col)
    blob_col = temp_column_name()
    findings = truncate_lineage(ledger.findings()).withColumnRenamed("blob", blob_col)
    hashed = file_versions.drop("findings").withColumn(blob_col, content_hash(text_col))
    joined = join_dimension(hashed, findings, blob_col, spread_by=key_cols).drop(
        blob_col
    )
    return joined.withColumn("findings", coalesce("findings", array()))


def redact(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret in ``text`` with ``mask``, merging overlaps. Nulls are preserved."""

    def mask_spans(original: str, spans: list[list[int]]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(spans):
            if start >= cursor:
                parts += [original[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]])

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [original and mask_spans(original, spans) for original, spans in rows],
            pa.string(),
        )

    # Only the few texts with findings are sent from the JVM to Python.
    text_to_redact = when(size(findings) > 0, make_valid_utf8(text))
    secret_spans = transform(
        findings, lambda finding: array(finding.secret_start, finding.end)
    )
    return coalesce(mask_batch(text_to_redact, secret_spans), text)


def _collect_array_union(array_col: str) -> Column:
    """Aggregate arrays into their union. Groups are small: a blob has one row per rule change."""
    return array_distinct(flatten(collect_set(array_col)))


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    """Prefilter texts with RE2, then extract match offsets from the few candidates in Python."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    for batch in batches:
        matches = [[] for _ in range(len(batch))]
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], combined_pattern)
        )
        texts = batch["text"].take(candidate_rows)
        for rule in rules:
            version = rule.version
            for row in candidate_rows.filter(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                if version in batch["rule_versions"][row].as_py():
                    spans = rule.spans(batch["text"][row].as_py())
                    matches[row] += [(version, *span) for span in spans]
        match_array = pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))
        yield batch.drop_columns("text").append_column("matches", match_array)
