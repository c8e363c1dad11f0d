"""Upsert jobs that maintain one current row per post and per author."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from postlens.operators import authors, collection, merges
from postlens.operators.collection import CollectionRules
from postlens.schema import (
    COMPANY_POSTS_SCHEMA,
    POST_KEY,
    POST_VALUE_COLUMNS,
    USERS_SCHEMA,
)
from postlens.sources.keyed import KeyedTable
from postlens.sources.layout import StorageLayout
from postlens.sources.tables import CompanyTable
from postlens.sources.workspace import scratch_tables

# Each stored row records which merge last wrote it and whether it was inserted or updated.
_LINEAGE_SCHEMA = "action STRING, merge_id STRING"


def get_post_table(spark: SparkSession, layout: StorageLayout) -> KeyedTable:
    """Return the ``current_posts`` table."""
    schema = f"{COMPANY_POSTS_SCHEMA}, {_LINEAGE_SCHEMA}"
    return KeyedTable(spark, layout.table("current_posts"), schema, ["id", "company"])


def get_user_table(spark: SparkSession, layout: StorageLayout) -> KeyedTable:
    """Return the ``users`` table."""
    return KeyedTable(
        spark, layout.table("users"), f"{USERS_SCHEMA}, {_LINEAGE_SCHEMA}", ["id"]
    )


def initial_load(table: KeyedTable, df: DataFrame) -> None:
    """Overwrite the post or user table with ``df``, which must have one row per key."""
    lineage = {"action": lit(merges.INSERTED), "merge_id": lit(uuid.uuid4().hex)}
    table.replace(df.withColumns(lineage))


def upsert_posts(
    pages: DataFrame, layout: StorageLayout, rules: CollectionRules
) -> DataFrame:
    """Insert new posts from the landed pages and update existing ones.

    Entries with a null id are appended to the rejects. Returns the full table, with each row's
    merge ``action``.
    """
    spark = pages.sparkSession
    collected_posts = collection.ingest_posts(pages, rules)
    null_id_rows = collected_posts.where(isnull("id"))
    rejects_table = CompanyTable(
        spark, layout.rejects("current_posts"), null_id_rows.schema
    )
    rejects_table.append(
        null_id_rows.join(
            rejects_table.read(), ["crawl_id", "page_no", "pos"], "left_anti"
        )
    )
    incoming = collection.get_latest_posts(collected_posts).select(
        *POST_KEY, *POST_VALUE_COLUMNS
    )
    return _merge(get_post_table(spark, layout), incoming, merges.always)


def upsert_users(posts: DataFrame, layout: StorageLayout) -> DataFrame:
    """Insert new authors and update existing handles; an older post never overwrites newer data.

    Returns the full table, with each row's merge ``action``.
    """
    table = get_user_table(posts.sparkSession, layout)
    incoming = authors.get_last_seen_users(posts)
    return _merge(table, incoming, merges.update_if_later("seen_at"))


def _merge(
    table: KeyedTable, incoming: DataFrame, update_condition: merges.UpdateCondition
) -> DataFrame:
    merge_id = uuid.uuid4().hex
    with scratch_tables(incoming.sparkSession) as save:
        incoming = save(incoming)
        merged = merges.upsert(
            table.read(incoming), incoming, table.keys, update_condition
        )
        changed = merged.where(col("action") != merges.KEPT)
        table.upsert(changed.withColumn("merge_id", lit(merge_id)))
    action = when(col("merge_id") == merge_id, col("action")).otherwise(merges.KEPT)
    return table.read().select(*incoming.columns, action.alias("action"))
