"""Test that each estimate is within its documented error bound of the exact value."""

from collections import Counter

import pytest

from postlens.queries import estimates as queries
from postlens.reports import estimates
from tests.helpers import (
    make_df,
    keyword_classifier,
    collect_sorted_rows,
    fetch_sql_rows,
    make_stored_posts,
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    """Return the path of the largest archive or the edge-case archive.

    Only the largest archive has enough posts for the estimates to be inexact.
    """
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_distinct_authors_within_tolerance(spark, folder):
    expected = fetch_sql_rows(
        folder,
        """SELECT coalesce(company, 'ALL'), coalesce(month, 'ALL'), count(DISTINCT user_id)
           FROM (SELECT *, strftime(created_at_datetime, '%Y-%m') AS month FROM posts)
           WHERE user_id IS NOT NULL AND month IS NOT NULL
           GROUP BY CUBE (company, month)""",
    )
    actual = collect_sorted_rows(queries.approx_distinct_authors(spark, folder))
    assert actual == [
        (*group, pytest.approx(num_authors, rel=0.05, abs=2))
        for *group, num_authors in expected
    ]


def test_engagement_quantiles_within_tolerance(spark, folder):
    metric_rows = fetch_sql_rows(
        folder,
        """SELECT company, name, list(value)
           FROM (UNPIVOT current_posts ON view_count, favorite_count, retweet_count)
           GROUP BY ALL""",
    )
    values_by_key = {
        (company, metric): values for company, metric, values in metric_rows
    }
    actual = collect_sorted_rows(queries.approx_engagement_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, p) for key in values_by_key for p in (50, 90, 99)
    ]
    for company, metric, percentile, num_posts, estimate in actual:
        values = values_by_key[company, metric]
        assert num_posts == len(values) and estimate in values
        assert 100 * sum(x < estimate for x in values) / num_posts <= percentile + 0.5
        assert 100 * sum(x <= estimate for x in values) / num_posts >= percentile - 0.5


def assert_frequent_tags_within_tolerance(actual, exact_counts):
    total = exact_counts.total()
    assert {tag for tag, count in exact_counts.items() if count >= total / 100} <= {
        row[0] for row in actual
    }
    for tag, estimated_count, reported_total in actual:
        assert reported_total == total
        assert (
            exact_counts[tag] >= total / 200 >= abs(estimated_count - exact_counts[tag])
        )


def test_frequent_hashtags_within_tolerance(spark, folder):
    hashtag_rows = fetch_sql_rows(
        folder,
        "SELECT DISTINCT company, id, lower(unnest(hashtags)) FROM current_posts",
    )
    actual = collect_sorted_rows(queries.approx_frequent_hashtags(spark, folder))
    for company in {row[0] for row in hashtag_rows}:
        exact_counts = Counter(
            tag for name, _, tag in hashtag_rows if name == company and tag
        )
        assert_frequent_tags_within_tolerance(
            [row[1:] for row in actual if row[0] == company], exact_counts
        )


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = Counter(map(str, range(40_000)), just=500, short=249, big=9_251)
    rows = [("acme", [tag]) for tag in exact_counts.elements()]
    posts_df = make_df(
        spark, rows, "company STRING, hashtags ARRAY<STRING>"
    ).repartition(7)
    assert_frequent_tags_within_tolerance(
        collect_sorted_rows(estimates.frequent_hashtags(posts_df).drop("company")),
        exact_counts,
    )


def test_sampled_sentiment_share_within_tolerance(spark, folder):
    expected = fetch_sql_rows(
        folder,
        """SELECT company, label, count(*), least(count(*), 2000), avg((Sentimiento = label)::INT)
           FROM current_posts JOIN text_sentiments USING (text),
                unnest(['Positivo', 'Neutral', 'Negativo']) AS labels (label)
           GROUP BY ALL""",
    )
    actual = collect_sorted_rows(queries.sampled_sentiment_share(spark, folder))
    assert actual == [
        (*fields, pytest.approx(share, abs=0.05)) for *fields, share in expected
    ]


def test_sample_is_independent_of_partitioning_and_only_sampled_rows_are_scored(spark):
    posts_df = make_stored_posts(
        spark, [{"id": n // 2, "text": "good"} for n in range(4000)]
    )
    samples = (
        estimates.sample_posts(posts_df.repartition(num_partitions), 50)
        for num_partitions in (1, 5)
    )
    first_ids, second_ids = (
        collect_sorted_rows(sample_df, "id") for sample_df in samples
    )
    assert first_ids == second_ids and len(set(first_ids)) == 50

    scored_count = spark.sparkContext.accumulator(0)
    estimates.sampled_sentiment_share(
        posts_df, keyword_classifier(scored_count), size=50
    ).collect()
    assert scored_count.value == 50
