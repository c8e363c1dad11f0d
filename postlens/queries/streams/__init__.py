"""Queries that replay the archive through each streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from postlens.queries.inputs import COLLECTION_RULES, Inputs, create_run_layout
from postlens.sources.serving import CatalogStore
from postlens.streaming import bursts, pages, posts, serving
from postlens.streaming.replay import ArchiveReplay


def stream_collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, clean and store posts incrementally as pages arrive."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    page_stream = replay.pages(inputs["search_pages"])
    return replay.through(
        pages.collect_posts(page_stream, replay.layout, COLLECTION_RULES)
    )


def stream_serving_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SQL serving table incrementally as pages arrive."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    page_stream = replay.pages(inputs["search_pages"])
    store = CatalogStore(spark, replay.layout.serving)
    assignments = inputs.assignments()
    classifier = inputs.classifier()
    job = serving.serve_posts(
        page_stream, assignments, replay.layout, store, COLLECTION_RULES, classifier
    )
    return replay.through(job)


def stream_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate collected posts, keeping each from the first batch in which it appeared."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    page_stream = replay.pages(inputs["search_pages"])
    return replay.through(
        pages.append_unique_posts(page_stream, replay.layout, COLLECTION_RULES)
    )


def stream_backfill_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's earliest collected date and next search query."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    page_stream = replay.pages(inputs["search_pages"])
    return replay.through(
        pages.track_backfill_cursors(
            page_stream, inputs["companies"], replay.layout, COLLECTION_RULES
        )
    )


def stream_detect_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall alerts that remain after all pages have been processed."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    page_stream = replay.pages(inputs["search_pages"])
    return replay.through(
        pages.stall_alerts(page_stream, replay.layout, COLLECTION_RULES)
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts on arrival and compute daily counts and mean polarity per company and label."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    post_stream = replay.rows("posts", inputs["posts"])
    return replay.through(
        posts.daily_sentiment(post_stream, replay.layout, inputs.classifier())
    )


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest row, with its location and topic id, in every micro-batch."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    post_stream = replay.rows("posts", inputs["posts"])
    return replay.through(
        posts.upsert_posts(
            post_stream, inputs["post_locations"], inputs["post_topics"], replay.layout
        )
    )


def stream_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join post rows to valid classifier responses, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    post_stream = replay.rows("posts", inputs["posts"])
    response_stream = replay.rows("model_outputs", inputs["model_outputs"])
    return replay.through(
        posts.match_scores(post_stream, response_stream, replay.layout)
    )


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which an author published a burst of posts about a company."""
    inputs = Inputs(spark, data_dir)
    replay = ArchiveReplay(spark, create_run_layout(spark))
    post_stream = replay.rows("posts", inputs["posts"])
    return replay.through(bursts.track_author_bursts(post_stream, replay.layout))
