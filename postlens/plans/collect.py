"""Jobs that write to and read from the raw zone."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, xxhash64

from postlens.functions.times import build_search_query
from postlens.operators.backfill import backfill_cursor
from postlens.operators.collection import CollectionRules, ingest_posts
from postlens.operators.companies import list_companies, filter_companies
from postlens.schema import CREATED_AT
from postlens.sources.layout import StorageLayout
from postlens.sources.pages import read_search_pages
from postlens.sources.raw_csv import (
    RawZone,
    decode_posts,
    format_records,
    select_malformed_records,
)
from postlens.sources.tables import write_by_company
from postlens.sources.workspace import materialize


class CollectionResult(NamedTuple):
    """Posts with their crawl, page and position, plus all companies with pages (even empty pages)."""

    posts: DataFrame
    companies: list[str]


def collect_posts(
    spark: SparkSession,
    layout: StorageLayout,
    rules: CollectionRules,
    companies: Sequence[str] | None = None,
) -> CollectionResult:
    """Ingest the landed pages and overwrite the raw dataset of each company that has any.

    ``companies`` restricts the job to a subset of companies. The pages are parsed only once.
    """
    pages = materialize(
        filter_companies(read_search_pages(spark, layout.landing), companies), "pages"
    )
    result = CollectionResult(ingest_posts(pages, rules), list_companies(pages))
    RawZone(spark, layout.raw).replace(*result)
    return result


def load_raw_posts(
    spark: SparkSession, layout: StorageLayout, companies: Sequence[str]
) -> DataFrame:
    """Parse the given companies' raw datasets into the typed ``raw_posts`` table.

    Records with the wrong number of fields are written to the rejects with their source file path.
    """
    raw_records = RawZone(spark, layout.raw).fields(companies)
    write_by_company(
        select_malformed_records(raw_records, ["company"]),
        layout.rejects("raw_posts"),
        companies,
    )
    return write_by_company(
        decode_posts(raw_records, ["company"]), layout.table("raw_posts"), companies
    )


def export_raw_posts(posts: DataFrame, layout: StorageLayout) -> DataFrame:
    """Overwrite the raw datasets of the companies in ``posts`` and return each row's CSV record."""
    RawZone(posts.sparkSession, layout.raw).replace(posts)
    return format_records(posts, keep=["row_no", "company"])


def resume_collection(
    pages: DataFrame,
    companies: DataFrame,
    layout: StorageLayout,
    rules: CollectionRules,
) -> DataFrame:
    """Append the posts from newly landed pages to each listed company's raw dataset.

    New rows go to a single batch folder named after a hash of the page keys, so reruns are
    idempotent, even after an interruption. Malformed records are written to the rejects.
    Returns each company's before and after stats, computed from the stored files, and its next
    search query.
    """
    company_names = list_companies(companies)
    raw_zone = RawZone(pages.sparkSession, layout.raw)
    [digest] = pages.agg(
        F.sum(xxhash64("crawl_id", "page_no").cast("decimal(38, 0)"))
    ).first()
    batch_id = f"pages-{int(digest or 0) % 2**64:016x}"
    raw_zone.append(
        filter_companies(ingest_posts(pages, rules), company_names), batch_id
    )

    raw_records = raw_zone.fields(company_names).withColumn(
        "earlier", ~col("path").contains(f"/{batch_id}/")
    )
    write_by_company(
        select_malformed_records(raw_records, ["company"]),
        layout.rejects("resume"),
        company_names,
    )
    posts_by_company = decode_posts(raw_records, ["company", "earlier"]).groupBy(
        "company"
    )
    counts = posts_by_company.agg(
        count_if("earlier").alias("rows_before"),
        count("*").alias("rows_after"),
        count_distinct("id").alias("distinct_ids"),
        count_distinct("in_reply_to").alias("distinct_parents"),
        F.min(when(col("earlier"), col(CREATED_AT))).alias("oldest_before"),
        F.min(CREATED_AT).alias("oldest_after"),
    )
    company_stats = companies.join(counts, "company", "left").fillna(0)
    return company_stats.select(
        "company",
        "rows_before",
        (col("rows_after") - col("rows_before")).alias("rows_added"),
        "rows_after",
        "distinct_ids",
        "distinct_parents",
        backfill_cursor("oldest_before").alias("cursor_before"),
        backfill_cursor("oldest_after").alias("cursor_after"),
        build_search_query("keyword", backfill_cursor("oldest_after")).alias(
            "next_search"
        ),
    )
