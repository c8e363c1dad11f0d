"""Reports on replies and conversation threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, when

from postlens.functions.times import seconds_between, utc_month
from postlens.operators import quantiles
from postlens.operators.replies import (
    select_replies,
    find_thread_roots,
    join_parent_posts,
)
from postlens.operators.skew import join_dimension
from postlens.reports import measures
from postlens.schema import CREATED_AT, POST_KEY


def reply_sentiment_flow(posts: DataFrame) -> DataFrame:
    """Return reply count and mean polarity shift per company, parent label and reply label."""
    scored = posts.where(isnotnull("Sentimiento"))
    # Pre-aggregate to avoid join skew: even a viral post's replies reduce to at most three rows.
    reply_totals = (
        scored.where(col("in_reply_to") != col("id"))
        .groupBy("company", "in_reply_to", "Sentimiento")
        .agg(count("*"), F.sum("Polaridad"))
        .toDF(*POST_KEY, "reply_sentiment", "answers", "answer_polarity")
    )
    shift = col("answer_polarity") - col("answers") * col("Polaridad")
    return (
        scored.join(reply_totals, [*POST_KEY])
        .groupBy(
            "company", col("Sentimiento").alias("parent_sentiment"), "reply_sentiment"
        )
        .agg(
            F.sum("answers").alias("replies"),
            (F.sum(shift) / F.sum("answers")).alias("mean_shift"),
        )
    )


def official_response_times(posts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return monthly response metrics for each company's official account.

    Reports the number of posts by other authors, how many of them the account answered, and the
    exact median time to first response.
    """
    joined = join_dimension(
        posts.where(isnotnull(CREATED_AT)), companies, "company", "inner"
    )
    is_official = col("user_id") == col("official_user_id")
    external_posts = joined.where(~is_official).withColumn(
        "month", utc_month(CREATED_AT)
    )

    parent_created_at = col(f"parent_{CREATED_AT}")
    group_cols = ["company", "month"]
    response_times = (
        join_parent_posts(
            select_replies(joined.where(is_official), CREATED_AT),
            external_posts,
            CREATED_AT,
            how="inner",
        )
        .where(col(CREATED_AT) >= parent_created_at)
        .groupBy("company", utc_month(parent_created_at).alias("month"), "parent_id")
        .agg(F.min(seconds_between(parent_created_at, CREATED_AT)).alias("wait"))
    )
    # Each month gets an extra histogram row, with a null ``wait``, that holds its post count.
    histogram = (
        response_times.groupBy(*group_cols, "wait")
        .count()
        .unionByName(
            external_posts.groupBy(*group_cols).count(), allowMissingColumns=True
        )
    )
    return (
        quantiles.cumulate(histogram, group_cols, "wait", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum(when(isnull("wait"), col("count"))).alias("posts"),
            F.max("total").alias("answered"),
            quantiles.median("wait").alias("median_wait_seconds"),
        )
    )


def thread_sentiment(posts: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return size, depth, root polarity and mean reply polarity per thread of two or more posts.

    Pass ``roots`` to reuse a precomputed result of ``find_thread_roots``.
    """
    roots = find_thread_roots(posts) if roots is None else roots
    is_root = col("depth") == 0
    polarity = col("Polaridad")
    return (
        posts.join(roots.where(isnotnull("root_id")), [*POST_KEY])
        .groupBy("company", "root_id")
        .agg(
            measures.posts(),
            measures.authors(),
            F.max("depth").alias("max_depth"),
            F.max(when(is_root, polarity)).alias("root_polarity"),
            avg(when(~is_root, polarity)).alias("reply_polarity"),
        )
        .where(col("posts") > 1)
    )
