"""Approximate reports that trade a small, bounded error for much lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from postlens.classifiers import Classifier
from postlens.functions.text import distinct_hashtags, has_text
from postlens.functions.times import format_month, utc_day
from postlens.operators.ranking import get_latest_rows, top_n_per_group, drop_null_keys
from postlens.operators.scoring import score_text, with_sentiment
from postlens.operators.skew import join_dimension
from postlens.reports import measures
from postlens.schema import ALL, CREATED_AT, LABELS, POST_KEY
from postlens.sources.workspace import truncate_lineage

# 2**14 registers: about 8 KB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14


def daily_author_sketches(stored_posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors per company and day.

    Takes stored rows, which may contain duplicates.
    """
    return (
        drop_null_keys(stored_posts, ["user_id", CREATED_AT])
        .groupBy("company", utc_day(CREATED_AT).alias("day"))
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate authors per company and month, with ``ALL`` subtotals."""
    return (
        sketches.withColumn("month", format_month("day"))
        .cube("company", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
        .fillna(ALL, ["company", "month"])
    )


def engagement_quantiles(
    posts: DataFrame,
    metrics: Sequence[str] = ("view_count", "favorite_count", "retweet_count"),
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate each metric's percentiles with a relative rank error of at most ``1 / accuracy``."""
    values = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        posts.unpivot("company", [*metrics], "metric", "value")
        .where(isnotnull("value"))
        .groupBy("company", "metric")
        .agg(
            measures.posts(),
            map_from_arrays(lit([*percentiles]), values).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "value"))
        .select("company", "metric", "percentile", "posts", "value")
    )


def frequent_hashtags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all hashtags with at least ``min_share`` of a company's hashtag uses.

    The result is approximate, but never includes a hashtag with less than half that share. Each
    task shuffles one sketch per company, regardless of hashtag cardinality. The sketch size keeps
    the error in ``uses`` under a quarter of ``min_share``, so the threshold is three quarters.
    """
    num_candidates = int(2 / min_share)
    max_tracked = int(20 / min_share)
    top_k = call_function(
        "approx_top_k", col("hashtag"), lit(num_candidates), lit(max_tracked)
    )
    return (
        posts.select("company", explode(distinct_hashtags("hashtags")).alias("hashtag"))
        .groupBy("company")
        .agg(top_k.alias("leading"), count("*").alias("total_uses"))
        .select("company", inline("leading").alias("hashtag", "uses"), "total_uses")
        .where(col("uses") >= 0.75 * min_share * col("total_uses"))
    )


def sample_posts(stored_posts: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` posts with text per company and attach the ``population`` count.

    Takes stored rows, which may contain duplicates. Each post's key is hashed to a uniform value,
    and the posts with the lowest values are selected. This makes the sample deterministic and
    lets non-candidate rows be filtered out by key before any text is shuffled.
    """
    populations = truncate_lineage(
        get_latest_rows(
            stored_posts.select(*POST_KEY, "row_no", has_text("text").alias("has_text"))
        )
        .where("has_text")
        .groupBy("company")
        .agg(count("*").alias("population"))
    )
    uniform_hash = shiftrightunsigned(xxhash64(*POST_KEY, lit(seed)), 11) / 2.0**53
    # The probability that fewer than ``size`` hashes fall under this threshold is below 1e-40.
    candidates = join_dimension(stored_posts, populations, "company", "inner").where(
        uniform_hash < (2 * size + 100) / col("population")
    )
    latest = get_latest_rows(candidates).where(has_text("text"))
    return top_n_per_group(latest, ["company"], [uniform_hash, "id"], size).drop("rank")


def sampled_sentiment_share(
    stored_posts: DataFrame, classifier: Classifier, size: int = 2000
) -> DataFrame:
    """Estimate each label's share of a company's posts by scoring only a random sample."""
    sample_count = count("*")
    shares = (
        (count_if(col("Sentimiento") == label) / sample_count).alias(label)
        for label in LABELS
    )
    return (
        with_sentiment(score_text(sample_posts(stored_posts, size), classifier))
        .groupBy("company", "population")
        .agg(sample_count.alias("sampled"), *shares)
        .unpivot(
            ["company", "population", "sampled"], [*LABELS], "Sentimiento", "share"
        )
        .select("company", "Sentimiento", "population", "sampled", "share")
    )
