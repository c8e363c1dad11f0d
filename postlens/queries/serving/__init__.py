"""Queries that publish stored posts to the SQL serving tables and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import relational
from postlens.plans import end_to_end, publish, score
from postlens.queries.inputs import COLLECTION_RULES, Inputs, create_run_layout
from postlens.sources.archive import restore_pages
from postlens.sources.layout import StorageLayout
from postlens.sources.serving import CatalogStore

RESCORED_COMPANY = "tavenor"


def brand_sentiment_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post count and mean polarity per company and label, starting from landed pages."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_pages(inputs["search_pages"], layout.landing)
    store = CatalogStore(spark, layout.serving)
    return end_to_end.run_brand_sentiment_pipeline(
        spark, layout, store, COLLECTION_RULES, inputs.classifier()
    )


def dashboard_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four subject areas end to end, starting from landed pages."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_pages(inputs["search_pages"], layout.landing)
    store = CatalogStore(spark, layout.serving)
    classifier = inputs.classifier()
    return end_to_end.run_dashboard_pipeline(
        inputs.assignments(), layout, store, COLLECTION_RULES, classifier
    )


def enrich_company_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored row with its location and topic."""
    inputs = Inputs(spark, data_dir)
    return publish.enrich_companies(
        inputs["posts"], inputs.assignments(), create_run_layout(spark)
    )


def publish_serving_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SQL serving table, with one row per scored post."""
    layout = _prepare_publish_layout(Inputs(spark, data_dir))
    return publish.publish_posts(spark, layout, CatalogStore(spark, layout.serving))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four subject areas from the published serving table."""
    layout = _prepare_publish_layout(Inputs(spark, data_dir))
    store = CatalogStore(spark, layout.serving)
    publish.publish_posts(spark, layout, store)
    return publish.refresh_dashboard(layout, store)


def republish_company(
    spark: SparkSession, data_dir: str, company: str = RESCORED_COMPANY
) -> DataFrame:
    """Rescore one company with another classifier and return the published sentiments."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    store = CatalogStore(spark, layout.serving)
    store.replace(publish.SERVING_TABLE, inputs.current_sentiments())
    return publish.republish_company(
        inputs["posts"], layout, store, company, inputs.classifier()
    )


def load_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables of the relational model and return the fact table."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    store = CatalogStore(spark, layout.serving)
    return publish.load_serving_model(
        inputs["posts"], inputs.sentiments(), inputs.assignments(), layout, store
    )


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's posts that have a match in each of the model's five relationships."""
    inputs = Inputs(spark, data_dir)
    return relational.relation_audit(
        inputs["posts"], inputs.responses(), inputs.assignments(), inputs["known_users"]
    )


def _prepare_publish_layout(inputs: Inputs) -> StorageLayout:
    """Create a storage layout holding the processed posts and sentiments needed to publish."""
    layout = create_run_layout(inputs.spark)
    publish.enrich_companies(inputs["posts"], inputs.assignments(), layout)
    score.load_sentiments(inputs["model_outputs"], layout)
    return layout
