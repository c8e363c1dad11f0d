"""End-to-end pipelines, from landed pages to a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.classifiers import Classifier
from postlens.functions.text import has_text
from postlens.operators import scoring
from postlens.operators.collection import CollectionRules, get_latest_posts
from postlens.operators.enrichment import Assignments
from postlens.plans import collect, publish, score
from postlens.reports.sentiment import sentiment_summary
from postlens.schema import COMPANY_POSTS_SCHEMA, POST_KEY, POST_VALUE_COLUMNS
from postlens.sources.filesystem import FileSystem
from postlens.sources.layout import StorageLayout
from postlens.sources.serving import ServingStore
from postlens.sources.tables import write_by_company
from postlens.sources.workspace import scratch_tables

BRAND_TABLE = "brand_posts"


def run_brand_sentiment_pipeline(
    spark: SparkSession,
    layout: StorageLayout,
    store: ServingStore,
    rules: CollectionRules,
    classifier: Classifier,
) -> DataFrame:
    """Ingest and score the landed pages; return post count and mean polarity by company and label.

    Writes the raw zone, the ``brand_sentiments`` and ``brand_report`` tables, the ``brand_posts``
    SQL table and the rejects. All outputs depend only on the landed pages, so rerunning after an
    interruption gives the same results. Posts are deduplicated first, so each is scored only once.
    """
    collected_posts = collect.collect_posts(spark, layout, rules).posts
    with scratch_tables(spark) as save:
        posts = get_latest_posts(collected_posts.where(has_text("text"))).select(
            *POST_KEY, *POST_VALUE_COLUMNS
        )
        scored = save(scoring.score_text(posts, classifier))
        empty_text_rows = collected_posts.where(~has_text("text")).select(
            *POST_KEY, "crawl_id", "page_no", "pos"
        )
        empty_text_errors = empty_text_rows.distinct().withColumn(
            "error", lit(scoring.EMPTY_TEXT_ERROR)
        )
        rejects = scoring.select_scoring_rejects(empty_text_errors).union(
            scoring.select_scoring_rejects(scored)
        )
        write_by_company(rejects, layout.rejects("brand_sentiments"))

        sentiments = scoring.build_sentiment_table(scored)
        write_by_company(
            sentiments.drop(*POST_VALUE_COLUMNS), layout.table("brand_sentiments")
        )
        store.replace(BRAND_TABLE, sentiments)
    summary = sentiment_summary(store.read(BRAND_TABLE)).drop("share")
    return write_by_company(summary, layout.table("brand_report"))


def run_dashboard_pipeline(
    assignments: Assignments,
    layout: StorageLayout,
    store: ServingStore,
    rules: CollectionRules,
    classifier: Classifier,
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Collect, score, enrich and publish the given companies' posts, then refresh the dashboard.

    Defaults to every company with landed pages. Each stage is a separate job that reads the stored
    output of upstream stages and overwrites its own, so any stage can be rerun safely.
    Scoring and enrichment share the same raw posts, which are parsed and deduplicated only once.
    """
    spark = assignments.locations.sparkSession
    collected_companies = collect.collect_posts(
        spark, layout, rules, companies
    ).companies
    with FileSystem(spark, layout.root).staging(layout.root) as staging_dir:
        path = f"{staging_dir}/freshest"
        score.score_datasets(
            spark,
            layout,
            collected_companies,
            classifier,
            export=None,
            freshest_path=path,
        )
        latest_posts = spark.read.schema(COMPANY_POSTS_SCHEMA).parquet(path)
        publish.enrich_datasets(assignments, layout, collected_companies, latest_posts)
    publish.publish_posts(spark, layout, store, collected_companies)
    return publish.refresh_dashboard(layout, store, companies)
