"""Jobs that publish stored posts and sentiments to the SQL serving tables and the dashboard."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from postlens.classifiers import Classifier
from postlens.functions.text import has_text
from postlens.operators import audits, enrichment, scoring
from postlens.operators.companies import filter_companies
from postlens.operators.enrichment import Assignments
from postlens.operators.ranking import deduplicate_by_id, get_latest_rows
from postlens.operators.relational import ServingModel, serving_model
from postlens.plans.repair import resolved_locations
from postlens.plans.score import get_sentiment_table
from postlens.reports.dashboard import dashboard_subjects
from postlens.schema import POST_KEY, PROCESSED_POSTS_SCHEMA
from postlens.sources.layout import StorageLayout
from postlens.sources.raw_csv import RawZone
from postlens.sources.serving import ServingStore
from postlens.sources.tables import CompanyTable, write_by_company
from postlens.sources.workspace import scratch_tables

SERVING_TABLE = "serving_posts"
WRITE_MODES = ("overwrite", "append", "error")


def get_processed_table(spark: SparkSession, layout: StorageLayout) -> CompanyTable:
    """Return the ``processed`` table, which holds post rows enriched with location and topic."""
    return CompanyTable(spark, layout.table("processed"), PROCESSED_POSTS_SCHEMA)


def enrich_companies(
    posts: DataFrame,
    assignments: Assignments,
    layout: StorageLayout,
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Enrich posts and overwrite the ``processed`` partitions of ``companies`` (default: all)."""
    company_posts = filter_companies(posts, companies)
    enriched = enrichment.enrich_posts(
        company_posts, assignments.of_companies(companies)
    )
    return get_processed_table(posts.sparkSession, layout).replace(enriched, companies)


def enrich_datasets(
    assignments: Assignments,
    layout: StorageLayout,
    companies: Sequence[str],
    latest_posts: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the given companies' processed posts from the latest version of each post with text.

    Posts are read from the raw files unless the caller passes a materialized ``latest_posts``.
    Locations resolved by ``repair.locate_collected_posts`` are treated as assignments.
    """
    spark = assignments.locations.sparkSession
    post_locations = assignments.post_locations.unionByName(
        resolved_locations(spark, layout).read(companies)
    )
    with scratch_tables(spark) as save:
        if latest_posts is None:
            raw_posts = RawZone(spark, layout.raw).read(companies)
            latest_posts = save(deduplicate_by_id(raw_posts.where(has_text("text"))))
        posts = latest_posts.withColumn("row_no", lit(0).cast("bigint"))
        return enrich_companies(
            posts,
            replace(assignments, post_locations=post_locations),
            layout,
            companies,
        )


def publish_posts(
    spark: SparkSession,
    layout: StorageLayout,
    store: ServingStore,
    companies: Sequence[str] | None = None,
    table: str = SERVING_TABLE,
    mode: str = "overwrite",
) -> DataFrame:
    """Join the given companies' processed posts to sentiments; write and return the serving table."""
    processed = get_processed_table(spark, layout).read(companies)
    serving_rows = enrichment.merge_sentiments(
        processed, get_sentiment_table(spark, layout).read(companies)
    )
    return write_serving_rows(serving_rows, store, companies, table, mode)


def write_serving_rows(
    df: DataFrame,
    store: ServingStore,
    companies: Sequence[str] | None = None,
    table: str = SERVING_TABLE,
    mode: str = "overwrite",
) -> DataFrame:
    """Validate that there is one row per post, write the rows and return the full table.

    ``overwrite`` replaces the rows of ``companies``, ``append`` inserts only posts not yet in the
    table, and ``error`` raises if the table already exists. No mode writes duplicate posts.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"The write mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "error" and store.exists(table):
        raise FileExistsError(f"The table {table} already exists")
    with scratch_tables(df.sparkSession) as save:
        df = save(df)
        audits.assert_no_violations(audits.find_key_violations(df, POST_KEY, table))
        if mode == "append" and store.exists(table):
            published = filter_companies(store.read(table), companies)
            store.append(table, enrichment.without_partner(df, published))
        else:
            store.replace(table, df, companies)
    return store.read(table)


def republish_company(
    posts: DataFrame,
    layout: StorageLayout,
    store: ServingStore,
    company: str,
    classifier: Classifier,
    table: str = SERVING_TABLE,
) -> DataFrame:
    """Rescore one company's posts and overwrite only that company's rows in a serving table.

    ``posts`` must provide all of the table's non-sentiment columns.
    """
    columns = store.read(table).columns
    scores = scoring.score_text(
        get_latest_rows(filter_companies(posts, [company])), classifier
    )
    with scratch_tables(posts.sparkSession) as save:
        scored = save(scores.drop(*set(posts.columns) - set(columns)))
        write_by_company(
            scoring.select_scoring_rejects(scored),
            layout.rejects("republish"),
            [company],
        )
        store.replace(
            table, scoring.build_sentiment_table(scored).select(*columns), [company]
        )
    return store.read(table)


def load_serving_model(
    posts: DataFrame,
    sentiments: DataFrame,
    assignments: Assignments,
    layout: StorageLayout,
    store: ServingStore,
) -> DataFrame:
    """Overwrite the five tables of the relational model and return its fact table.

    No table is overwritten unless all five pass validation. Rows with a null id go to the rejects.
    """
    write_by_company(posts.where(isnull("id")), layout.rejects("serving_model"))
    with scratch_tables(posts.sparkSession) as save:
        model_tables = vars(serving_model(posts, sentiments, assignments))
        staged_tables = {name: save(df) for name, df in model_tables.items()}
        ServingModel(**staged_tables).validate()
        for name, df in staged_tables.items():
            store.replace(name, df)
    return store.read("tuits")


def refresh_dashboard(
    layout: StorageLayout,
    store: ServingStore,
    companies: Sequence[str] | None = None,
    table: str = SERVING_TABLE,
    use_snapshot: bool = False,
) -> DataFrame:
    """Overwrite the ``dashboard`` SQL table with the reports for ``companies`` (default: all).

    With ``use_snapshot``, the serving rows are first copied to the ``imported`` table under the
    storage root, so further analysis can reuse them without putting load on the database.
    """
    posts = filter_companies(store.read(table), companies)
    if use_snapshot:
        posts = write_by_company(posts, layout.table("imported"), companies)
    store.replace("dashboard", dashboard_subjects(posts))
    return store.read("dashboard")
