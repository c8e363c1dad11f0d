"""Test that the dashboard cube counts authors exactly without storing each post per grouping set."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, pmod

from postlens.functions.times import utc_month
from postlens.reports import measures
from postlens.reports.dashboard import dashboard_cube
from postlens.schema import ALL, CREATED_AT, LABELS, MISSING_VALUE
from tests.helpers import assert_same_rows, at, collect_sorted_rows

NUM_POSTS = 2_000


def generate_posts(spark, authors):
    """Generate posts with uniformly distributed values, including nulls in every column."""
    values_by_column = {
        "user_id": range(authors),
        "company": ["acme", "globex"],
        CREATED_AT: [at(), at(days=31), at(days=62)],
        "topic": ["tech", "acme", MISSING_VALUE],
        "Sentimiento": LABELS,
        "Polaridad": [-1.0, 0.25, 0.5],
    }
    sampled_columns = (
        get(lit(list(values)), pmod(F.hash(lit(name), "id"), len(values) + 1)).alias(
            name
        )
        for name, values in values_by_column.items()
    )
    return spark.range(NUM_POSTS, numPartitions=4).select(*sampled_columns)


def get_output_row_counts(plan):
    """Yield (operator name, numOutputRows) for each executed plan node that reports the metric."""
    if plan.metrics().contains("numOutputRows"):
        yield plan.nodeName(), plan.metrics().apply("numOutputRows").value()
    for child_index in range(plan.children().size()):
        yield from get_output_row_counts(plan.children().apply(child_index))


@pytest.mark.parametrize("authors", [2, 300])
def test_cube_matches_builtin_cube_with_distinct_counts(spark, authors):
    dimensions = ["company", "month", "topic", "Sentimiento"]
    posts_df = generate_posts(spark, authors)
    expected_df = (
        posts_df.withColumn("month", utc_month(CREATED_AT))
        .fillna(MISSING_VALUE, dimensions)
        .cube(*dimensions)
        .agg(measures.posts(), measures.authors(), measures.mean_polarity())
        .fillna(ALL, dimensions)
    )
    assert_same_rows(
        collect_sorted_rows(dashboard_cube(posts_df)), collect_sorted_rows(expected_df)
    )


def test_cube_scans_posts_once_and_group_count_does_not_exceed_post_count(
    spark, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    cube_df = dashboard_cube(generate_posts(spark, authors=300))
    cube_df.collect()
    row_counts = list(
        get_output_row_counts(cube_df._jdf.queryExecution().executedPlan())
    )
    assert [num_rows for name, num_rows in row_counts if name == "Range"] == [NUM_POSTS]
    assert (
        0
        < max(num_rows for name, num_rows in row_counts if name.endswith("Aggregate"))
        <= NUM_POSTS
    )
