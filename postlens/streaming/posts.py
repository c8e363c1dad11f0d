"""Streaming jobs that consume stored post rows, such as those from ``runtime.stream_rows``."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnotnull,
    isnull,
    sha2,
    struct,
    unhex,
)

from postlens.classifiers import Classifier
from postlens.functions.text import has_text
from postlens.functions.times import utc_day
from postlens.operators import merges, scoring
from postlens.operators.enrichment import join_sentiments, join_latest_rows
from postlens.operators.ranking import get_latest_rows
from postlens.operators.skew import BROADCAST_ROWS, deduplicate_stream
from postlens.schema import (
    CREATED_AT,
    ENRICHED_POSTS_SCHEMA,
    POST_KEY,
    SENTIMENT_FIELDS,
)
from postlens.sources.keyed import KeyedTable
from postlens.sources.layout import StorageLayout
from postlens.sources.workspace import scratch_tables
from postlens.streaming import runtime
from postlens.streaming.runtime import BatchLog, StreamJob

_DAILY_COUNTS_SCHEMA = "company STRING, day DATE, Sentimiento STRING, posts BIGINT"
DAILY_SENTIMENT_SCHEMA = f"{_DAILY_COUNTS_SCHEMA}, mean_polarity DOUBLE"
MATCHED_SCORES_SCHEMA = (
    "row_no BIGINT, output_row_no BIGINT, company STRING, id BIGINT, "
    f"{CREATED_AT} TIMESTAMP, {SENTIMENT_FIELDS}"
)


def daily_sentiment(
    posts: DataFrame, layout: StorageLayout, classifier: Classifier
) -> StreamJob:
    """Maintain post count and mean polarity per company, day and label in ``daily_sentiment``.

    Rows are deduplicated on company, id, timestamp and text before scoring. Rows missing an id,
    timestamp or text go to the ``daily_sentiment`` rejects table, and texts that fail scoring go to
    the ``daily_scores`` rejects table.
    """
    spark = posts.sparkSession
    keys = ["day", "company", "Sentimiento"]
    table = KeyedTable(
        spark, layout.table("daily_sentiment"), DAILY_SENTIMENT_SCHEMA, keys
    )
    sums_log = BatchLog(
        spark,
        layout.table("daily_sums"),
        f"{_DAILY_COUNTS_SCHEMA}, polarity DOUBLE",
        "day",
    )
    is_valid = isnotnull("id") & isnotnull(CREATED_AT) & has_text("text")

    # Deduplicate on a hash so the state store does not hold the full text.
    text_hash = unhex(sha2("text", 256)).alias("digest")
    valid_df = posts.where(is_valid).select(*POST_KEY, CREATED_AT, "text", text_hash)

    def update_aggregates(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as save:
            scored_df = save(
                scoring.score_text(batch_df, classifier).drop("text", "digest")
            )
            rejects_df = scoring.select_scoring_rejects(scored_df)
            runtime.write_batch(rejects_df, layout.rejects("daily_scores"), batch_id)
            sentiment_df = scoring.build_sentiment_table(scored_df).withColumn(
                "day", utc_day(CREATED_AT)
            )
            partial_aggs = count("*").alias("posts"), F.sum("Polaridad").alias(
                "polarity"
            )
            new_sums_df = sums_log.add(
                sentiment_df.groupBy(*keys).agg(*partial_aggs), batch_id
            )
        mean_polarity = (F.sum("polarity") / F.sum("posts")).alias("mean_polarity")
        affected_sums_df = sums_log.near(new_sums_df).join(
            new_sums_df.select(*keys), keys, "left_semi"
        )
        table.upsert(
            affected_sums_df.groupBy(*keys).agg(
                F.sum("posts").alias("posts"), mean_polarity
            )
        )

    deduplicated_df = deduplicate_stream(valid_df, [*POST_KEY, CREATED_AT, "digest"])
    aggregates_writer = deduplicated_df.writeStream.foreachBatch(update_aggregates)
    rejects_writer = runtime.append_writer(
        posts.where(~is_valid), layout.rejects("daily_sentiment")
    )
    writers = {
        layout.checkpoint("daily_sentiment"): aggregates_writer,
        layout.checkpoint("daily_sentiment_rejects"): rejects_writer,
    }
    return StreamJob(spark, writers, table.read)


def upsert_posts(
    posts: DataFrame,
    post_locations: DataFrame,
    post_topics: DataFrame,
    layout: StorageLayout,
) -> StreamJob:
    """Upsert each post's latest row, with its location and topic id, into ``enriched_posts``.

    A stored row is only replaced by one with a greater ``row_no``, so the upsert is idempotent and
    independent of arrival order. Rows with a null id go to the rejects table.
    """
    spark = posts.sparkSession
    keys = ["id", "company"]
    table = KeyedTable(
        spark, layout.table("enriched_posts"), ENRICHED_POSTS_SCHEMA, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every action scans the whole batch, so collect id statistics while writing the rejects.
        id_stats = Observation()
        observed_df = batch_df.observe(
            id_stats,
            F.min("id").alias("least"),
            F.max("id").alias("greatest"),
            approx_count_distinct("id").alias("count"),
        )
        rejects_df = observed_df.where(isnull("id"))
        runtime.write_batch(rejects_df, layout.rejects("enriched_posts"), batch_id)
        # Ids increase over time, so filtering on the batch's id range prunes most assignments.
        in_id_range = col("id").between(id_stats.get["least"], id_stats.get["greatest"])
        assignment_dfs = (df.where(in_id_range) for df in (post_locations, post_topics))
        enriched_df = join_latest_rows(
            get_latest_rows(batch_df, keys), *assignment_dfs, keys=keys
        )
        with scratch_tables(spark) as save:
            # With too many keys to broadcast, a key lookup would only repeat the upsert's join.
            lookup_keys_df = (
                save(batch_df.select(*keys))
                if id_stats.get["count"] <= BROADCAST_ROWS
                else None
            )
            table.upsert(
                enriched_df,
                merges.update_if_later("row_no"),
                table.read(lookup_keys_df).where(in_id_range),
            )

    writer = posts.writeStream.foreachBatch(upsert_batch)
    return StreamJob(spark, {layout.checkpoint("enriched_posts"): writer}, table.read)


def match_scores(
    posts: DataFrame, model_outputs: DataFrame, layout: StorageLayout
) -> StreamJob:
    """Join post rows to their valid model responses and append the pairs to ``matched_scores``.

    Either side can arrive first with unbounded delay, so a few columns of every row are logged.
    Each batch is joined to the other side's log and detects its own hot keys. A stateful
    stream-stream join cannot handle skew this way, because it pins each post to one partition.
    """
    spark = posts.sparkSession
    path = layout.table("matched_scores")
    streams = {
        "waiting_posts": posts.select("row_no", *POST_KEY, CREATED_AT),
        "waiting_scores": scoring.build_sentiment_table(
            scoring.parse_responses(model_outputs)
        ),
    }
    post_log, score_log = (
        BatchLog(spark, layout.table(name), streams[name].schema, "id")
        for name in streams
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        def select_stream_rows(stream_name: str) -> DataFrame:
            return batch_df.select(f"{stream_name}.*").where(isnotnull("id"))

        new_posts_df = post_log.add(select_stream_rows("waiting_posts"), batch_id)
        new_scores_df = score_log.add(select_stream_rows("waiting_scores"), batch_id)
        all_scores_df = score_log.near(new_posts_df).drop("batch")
        old_posts_df = (
            post_log.near(new_scores_df).where(col("batch") < batch_id).drop("batch")
        )
        matched_df = join_sentiments(new_posts_df, all_scores_df, "inner").unionByName(
            join_sentiments(old_posts_df, new_scores_df, "inner")
        )
        runtime.write_batch(matched_df, path, batch_id)

    left_df, right_df = (
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )
    writer = left_df.unionByName(
        right_df, allowMissingColumns=True
    ).writeStream.foreachBatch(join_batch)
    writers = {layout.checkpoint("matched_scores"): writer}
    return StreamJob(
        spark,
        writers,
        lambda: runtime.read_appended(spark, path, MATCHED_SCORES_SCHEMA),
    )
