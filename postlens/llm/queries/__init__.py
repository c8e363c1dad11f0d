"""Queries that run each operator on a full table with its production parameters.

Every query takes (spark, data_dir). See ``postlens.llm.tables.read_table`` for the available
tables. If a query's full result can be expressed in plain SQL, the equivalent is in this directory
as ``<name>.sql``.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from postlens.llm import mixing, sentence_pieces, vector_search
from postlens.llm.html_extraction import BlockTree, extract_main_text
from postlens.llm.html_layouts import generate_synthetic_pages
from postlens.llm.license_scan import scan_licenses
from postlens.llm.license_templates import BASE_TEMPLATES
from postlens.llm.near_duplicates import find_near_duplicate_groups
from postlens.llm.quality import QualityModel, with_rule_statistics
from postlens.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from postlens.llm.shingles import MinMaxHash
from postlens.llm.tables import read_table, sanitize_text
from postlens.llm.url_filter import (
    HostReputation,
    UrlRule,
    classify_urls,
    propagate_labels_to_pages,
)
from postlens.llm.warc_archive import read_archived_pages, build_page_records
from postlens.llm.warc_source import write_warc
from postlens.sources.workspace import new_scratch_path, materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base kinds."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    scanned = scan_secrets(read_table(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_rule_statistics(docs).drop("text"), "statistics")
    model = QualityModel.fit(statistics, read_table(spark, data_dir, "labels"))
    return model.judge(statistics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "anomaly_score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for each embedding whose id is divisible by 50."""
    vectors = vector_search.to_fixed_point(read_table(spark, data_dir, "embeddings"))
    approximation_files = vector_search.build_approximation_files(vectors)
    return vector_search.top_inner_products(
        approximation_files, vectors.where("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document in a mix with source weights 1, 2, 3, 1, ..."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes)
    )
    report = mixing.build_mix_report(sizes, targets, mixing.plan_mix(sizes, targets))
    return report.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    model = sentence_pieces.PieceModel.load()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.decode(sentence_pieces.encode(docs, model), model).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and its first and last base template match positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match.template < len(BASE_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    tree = BlockTree.fit(generate_synthetic_pages(spark))
    texts = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words=2))


def evaluate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages, docs, labels = (
        read_table(spark, data_dir, n) for n in ("pages", "documents", "labels")
    )
    reputation = HostReputation.fit(propagate_labels_to_pages(pages, docs, labels))
    classified = classify_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage and summarize the records read back."""
    path = new_scratch_path(spark, "warc")
    now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_warc(build_page_records(read_table(spark, data_dir, "pages"), now), path)
    return read_archived_pages(spark, path)
