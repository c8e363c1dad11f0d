"""Streaming job that incrementally updates the SQL serving table from search pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postlens.classifiers import Classifier
from postlens.functions.text import has_text
from postlens.operators import enrichment, merges, scoring
from postlens.operators.collection import CollectionRules, ingest_posts
from postlens.operators.enrichment import Assignments
from postlens.operators.ranking import deduplicate_by_id
from postlens.plans.publish import SERVING_TABLE
from postlens.schema import POST_KEY, POST_VALUE_COLUMNS, SERVING_POSTS_SCHEMA
from postlens.sources.layout import StorageLayout
from postlens.sources.raw_csv import RawZone, simulate_csv_round_trip
from postlens.sources.serving import ServingStore
from postlens.sources.tables import create_empty_df
from postlens.sources.workspace import scratch_tables
from postlens.streaming import runtime
from postlens.streaming.runtime import StreamJob


def serve_posts(
    pages: DataFrame,
    assignments: Assignments,
    layout: StorageLayout,
    store: ServingStore,
    rules: CollectionRules,
    classifier: Classifier,
    table: str = SERVING_TABLE,
) -> StreamJob:
    """Append each micro-batch to the raw zone, then score, enrich and upsert its posts into ``table``.

    A post is scored and written only if it is new or has a higher view count than the published
    row, so the job is idempotent and independent of arrival order. Rows that can't be scored are
    written to the rejects path.
    """
    spark = pages.sparkSession
    merge_keys = [*POST_KEY]
    update_if_newer = merges.update_if_greater("view_count", *POST_VALUE_COLUMNS)

    def read_serving_table() -> DataFrame:
        return (
            store.read(table)
            if store.exists(table)
            else create_empty_df(spark, SERVING_POSTS_SCHEMA)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            posts = materialize(simulate_csv_round_trip(batch_df))
            RawZone(spark, layout.raw).append(
                posts, runtime.get_batch_name(batch_df, batch_id)
            )
            empty_text_posts = posts.where(~has_text("text")).withColumn(
                "error", lit(scoring.EMPTY_TEXT_ERROR)
            )
            incoming = materialize(deduplicate_by_id(posts.where(has_text("text"))))

            in_id_range = col("id").between(
                *incoming.agg(F.min("id"), F.max("id")).first()
            )
            existing = (
                read_serving_table()
                .where(in_id_range)
                .join(incoming, merge_keys, "left_semi")
            )
            merged = merges.upsert(existing, incoming, merge_keys, update_if_newer)
            changed = merged.where(col("action") != merges.KEPT).drop("action")
            scored = materialize(scoring.score_text(changed, classifier))

            rejects = scoring.select_scoring_rejects(empty_text_posts).union(
                scoring.select_scoring_rejects(scored)
            )
            runtime.write_batch(rejects, layout.rejects(table), batch_id)
            enriched = enrichment.enrich_posts(
                scoring.filter_scored_rows(scored), assignments.where(in_id_range)
            )
            store.merge(table, scoring.with_sentiment(enriched))

    writer = ingest_posts(pages, rules).writeStream.foreachBatch(process_batch)
    return StreamJob(spark, {layout.checkpoint(table): writer}, read_serving_table)
