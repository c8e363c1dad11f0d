"""Five-stage pipeline that turns raw documents into a mixed, tokenized training set.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last return exactly the ``documents`` columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from postlens.llm import mixing
from postlens.llm.near_duplicates import drop_near_duplicates
from postlens.llm.quality import QualityModel, with_rule_statistics
from postlens.llm.secret_scan import BlobLedger, redact, scan_secrets
from postlens.llm.sentence_pieces import PieceModel, encode
from postlens.llm.tables import read_table
from postlens.sources.workspace import new_scratch_path, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or isolation forest, including null/empty text.

    The forest is calibrated on the corpus's ``labels`` table. Duplicate rows get the same result.
    """
    docs = docs.select(COLUMNS)
    return QualityModel.fit(
        with_rule_statistics(docs), read_table(spark, sf_dir, "labels")
    ).filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 80% five-word shingle overlap, keeping one row with the lowest id.

    Rows with a null id or no words are not clustered and pass through unchanged.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Other rows, including null text, are unchanged."""
    scanned_df = scan_secrets(
        docs.select(COLUMNS), BlobLedger(spark, new_scratch_path(spark, "ledger"))
    )
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("findings")))
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match round-robin source weights of 1, 2, 3.

    The null source is ordered last, documents with no words are dropped, and duplicate rows are
    sampled together.
    """
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes,
        mixing.compute_source_targets(sizes, mixing.assign_round_robin_weights(sizes)),
    )
    return mixing.apply_mix(docs.select(COLUMNS), plan).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids. Null or empty text has no tokens."""
    encoded_df = encode(docs.select(COLUMNS), PieceModel.load())
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
