"""Queries for post collection, search and crawl monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import backfill, collection, crawls, search
from postlens.operators.enrichment import fetch_columns
from postlens.plans import collect, repair, upsert
from postlens.queries.inputs import COLLECTION_RULES, Inputs, create_run_layout
from postlens.schema import CREATED_AT, POST_KEY
from postlens.sources.archive import restore_pages, restore_raw_files

SEARCH_UNTIL = date(2024, 7, 1)


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed page entry into a row, without filtering or cleaning."""
    entries = collection.explode_pages(Inputs(spark, data_dir)["search_pages"])
    return collection.flatten_posts(entries)


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and clean the landed posts, write them to the raw zone and return them."""
    layout = create_run_layout(spark)
    restore_pages(Inputs(spark, data_dir)["search_pages"], layout.landing)
    return collect.collect_posts(spark, layout, COLLECTION_RULES).posts.drop(
        "fetched_at"
    )


def locate_collected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected post's assigned location, falling back to the author's profile."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_pages(inputs["search_pages"], layout.landing)
    companies = collect.collect_posts(spark, layout, COLLECTION_RULES).companies
    return repair.locate_collected_posts(inputs.assignments(), layout, companies)


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed posts to each company's raw dataset and return before and after stats."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_raw_files(inputs["csv_records"], layout.raw)
    return collect.resume_collection(
        inputs["search_pages"], inputs["companies"], layout, COLLECTION_RULES
    )


def upsert_collected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed posts into the post table and return it with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    upsert.initial_load(upsert.get_post_table(spark, layout), inputs.current_posts())
    return upsert.upsert_posts(inputs["search_pages"], layout, COLLECTION_RULES)


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's funnel from landed entries to posts ready for scoring."""
    return collection.compute_collection_funnel(
        Inputs(spark, data_dir)["search_pages"], COLLECTION_RULES
    )


def search_posts(
    spark: SparkSession, data_dir: str, until: date = SEARCH_UNTIL
) -> DataFrame:
    """Return the stored rows created before ``until`` that match each company's keyword search."""
    inputs = Inputs(spark, data_dir)
    texts = inputs["posts"].select("row_no", *POST_KEY, CREATED_AT, "text")
    return search.search_posts(texts, inputs["companies"], until)


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's 100 most recent posts."""
    inputs = Inputs(spark, data_dir)
    recent_posts = search.get_latest_posts(
        inputs.current_posts().select("row_no", *POST_KEY, CREATED_AT)
    )
    return fetch_columns(recent_posts, inputs["posts"], "username", "text")


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's next backfill search query and its fallback."""
    inputs = Inputs(spark, data_dir)
    return backfill.backfill_requests(inputs["posts"], inputs["companies"])


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days missing from each company's history and the searches to backfill them."""
    inputs = Inputs(spark, data_dir)
    return backfill.find_collection_gaps(inputs["posts"], inputs["companies"])


def detect_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page of every crawl, flagging the pages where the crawl stalled."""
    return crawls.detect_stalls(
        crawls.page_tails(Inputs(spark, data_dir).page_outlines(), COLLECTION_RULES)
    )


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetched, lost and net new post counts for each crawl."""
    inputs = Inputs(spark, data_dir)
    return crawls.compute_crawl_yield(inputs.page_outlines(), inputs["posts"])
