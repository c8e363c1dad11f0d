"""Sentiment scoring jobs.

Scoring is the expensive step, so each job materializes the scored rows once before splitting them
into results and rejects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, lit, row_number, when

from postlens.classifiers import Classifier
from postlens.functions.text import has_text
from postlens.operators import scoring
from postlens.operators.companies import filter_companies, tag_company
from postlens.operators.enrichment import without_partner
from postlens.operators.ranking import (
    deduplicate_by_id,
    get_latest_rows,
    next_row_no,
    renumber_from,
)
from postlens.schema import POST_KEY, POST_VALUE_COLUMNS, SENTIMENTS_SCHEMA
from postlens.sources import raw_csv
from postlens.sources.filesystem import escape_name
from postlens.sources.folders import folder_label, replacing_folder
from postlens.sources.layout import StorageLayout
from postlens.sources.single_file import export_company_files, export_company_parts
from postlens.sources.tables import CompanyTable, write_by_company, write_table
from postlens.sources.workspace import truncate_lineage, scratch_tables

TRIAL_ROWS = 100
EXPORT_MODES = ("file", "parts")


def get_sentiment_table(spark: SparkSession, layout: StorageLayout) -> CompanyTable:
    """Return the ``sentiments`` table, which has one row for each time a post was scored."""
    return CompanyTable(spark, layout.table("sentiments"), SENTIMENTS_SCHEMA)


def score_datasets(
    spark: SparkSession,
    layout: StorageLayout,
    companies: Sequence[str],
    classifier: Classifier,
    export: str | None = "file",
    freshest_path: str | None = None,
) -> DataFrame:
    """Score the given companies' raw datasets and store the sentiment of each post's latest version.

    Failed rows go to the rejects and rows with a null id are dropped. Each row is scored on its own
    text, so duplicate ids are preserved without join fan-out. Returns the scored rows and exports
    them according to ``export``: ``file`` writes ``sentiments/<company>_sentiments.csv``, ``parts``
    writes part files to ``sentiments/<company>`` (better for large datasets), and ``None`` skips
    the export.

    If ``freshest_path`` is set, the latest version of each post with text is written there, whether
    or not scoring succeeded, so downstream jobs need not parse and deduplicate the raw files again.
    """
    if export not in (*EXPORT_MODES, None):
        raise ValueError(f"The export must be one of {EXPORT_MODES}, not {export!r}")
    posts = (
        raw_csv.RawZone(spark, layout.raw)
        .read(companies)
        .select("id", "company", *POST_VALUE_COLUMNS)
    )
    # Null-id rows only matter as empty-text rejects, which don't need the classifier.
    posts_to_score = posts.where(isnotnull("id") | ~has_text("text"))
    scored = write_by_company(
        scoring.score_text(posts_to_score, classifier),
        layout.table("scored_datasets"),
        companies,
    )
    write_by_company(
        scoring.select_scoring_rejects(scored),
        layout.rejects("scored_datasets"),
        companies,
    )
    latest_posts = deduplicate_by_id(scored.where(has_text("text")))
    if freshest_path:
        latest_posts = write_table(latest_posts, freshest_path)
    sentiments = scoring.build_sentiment_table(latest_posts).withColumn(
        "row_no", lit(0).cast("bigint")
    )
    get_sentiment_table(spark, layout).replace(sentiments, companies)

    result = scoring.build_sentiment_table(scored)
    encoded = raw_csv.encode_posts(result)
    if export == "file":
        export_company_files(
            encoded, layout.sentiments, companies, suffix="_sentiments.csv"
        )
    elif export == "parts":
        export_company_parts(encoded, layout.sentiments, companies)
    return result


def take_first_records(
    raw_records: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` well-formed records by ``order_by``, numbered from 1 in ``place``."""
    first_records = (
        raw_csv.filter_well_formed(raw_records).orderBy(*order_by).limit(limit)
    )
    return first_records.withColumn(
        "place", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def score_trial(
    spark: SparkSession,
    layout: StorageLayout,
    dataset: str,
    classifier: Classifier,
    rows: int = TRIAL_ROWS,
) -> DataFrame:
    """Score the first ``rows`` posts of ``raw/<dataset>`` and write them to ``sentiments/<dataset>``.

    ``record_no`` numbers the posts across the dataset's files in file name order. Rows that fail or
    have a null id are kept with a null sentiment; failed rows are also written to the rejects.
    """
    raw_records = raw_csv.RawZone(spark, layout.raw).fields([dataset])
    first_posts = raw_csv.decode_posts(
        take_first_records(raw_records, ["path", "record_no"], rows), ["place"]
    )
    posts = first_posts.select(
        "id", col("place").alias("record_no"), *POST_VALUE_COLUMNS
    )
    scored = truncate_lineage(scoring.score_text(posts, classifier))

    rejects = scoring.select_scoring_rejects(tag_company(scored, dataset))
    write_by_company(rejects, layout.rejects("trial"), [dataset])
    result = scoring.with_sentiment(scored).withColumns(
        {
            name: when(isnotnull("id"), col(name))
            for name in ("Sentimiento", "Polaridad")
        }
    )
    output_dir = f"{layout.sentiments}/{escape_name(folder_label(dataset))}"
    with replacing_folder(spark, output_dir) as staging_dir:
        raw_csv.csv_writer(raw_csv.encode_posts(result)).save(staging_dir)
    return result


def score_stored_texts(
    posts: DataFrame, layout: StorageLayout, classifier: Classifier
) -> DataFrame:
    """Write each stored row's three class probabilities, or its error, to the ``scores`` table."""
    texts = posts.select("row_no", *POST_KEY, "text")
    scores = scoring.score_text(texts, classifier).drop("text")
    stored_scores = write_by_company(scores, layout.table("scores"))
    write_by_company(
        scoring.select_scoring_rejects(stored_scores), layout.rejects("scores")
    )
    return stored_scores


def load_sentiments(
    model_outputs: DataFrame,
    layout: StorageLayout,
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Load an external classifier's responses into ``sentiments``; invalid ones go to the rejects."""
    scored = scoring.parse_responses(filter_companies(model_outputs, companies))
    write_by_company(
        scoring.select_scoring_rejects(scored), layout.rejects("sentiments"), companies
    )
    sentiment_table = get_sentiment_table(model_outputs.sparkSession, layout)
    return sentiment_table.replace(scoring.build_sentiment_table(scored), companies)


def score_missing(
    posts: DataFrame, layout: StorageLayout, classifier: Classifier
) -> DataFrame:
    """Score only the posts missing from ``sentiments``, append them and return the new rows."""
    sentiment_table = get_sentiment_table(posts.sparkSession, layout)
    unscored = without_partner(
        get_latest_rows(posts.select("row_no", *POST_KEY, "text")),
        sentiment_table.read(),
    )
    start_row_no = next_row_no(sentiment_table.read())
    with scratch_tables(posts.sparkSession) as save:
        scored = save(scoring.score_text(unscored, classifier).drop("text"))
        write_by_company(
            scoring.select_scoring_rejects(scored), layout.rejects("unscored")
        )
        sentiment_table.append(
            renumber_from(scoring.build_sentiment_table(scored), start_row_no)
        )
    return sentiment_table.read().where(col("row_no") >= start_row_no)
