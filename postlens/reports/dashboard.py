"""Pre-aggregated metrics for every dashboard filter, so the dashboard never scans the posts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from postlens.functions.text import fill_missing
from postlens.functions.times import utc_month
from postlens.reports import measures
from postlens.schema import ALL, CREATED_AT

_DIMENSIONS = ("company", "month", "topic", "Sentimiento")

# Maps each sort order to the prefix lengths to group by. Every grouping set occurs exactly once.
_ROLLUPS = {
    ("company", "month", "topic", "Sentimiento"): (0, 1, 2, 3, 4),
    ("month", "topic", "Sentimiento", "company"): (1, 2, 3),
    ("topic", "Sentimiento", "company", "month"): (1, 2, 3),
    ("Sentimiento", "company", "month", "topic"): (1, 2, 3),
    ("company", "topic", "month", "Sentimiento"): (2,),
    ("month", "Sentimiento", "company", "topic"): (2,),
}


def dashboard_subjects(posts: DataFrame) -> DataFrame:
    """Aggregate posts by each of month, topic, sentiment and location, per company and ``ALL``."""
    subjects = {
        "posts": utc_month(CREATED_AT),
        "topics": "topic",
        "sentiments": "Sentimiento",
        "locations": "location_name",
    }
    items = (
        struct(lit(subject).alias("subject"), fill_missing(item).alias("item"))
        for subject, item in subjects.items()
    )
    dimensions = ("company", "subject", "item")
    return (
        posts.select("*", inline(array(*items)))
        .groupingSets([dimensions, dimensions[1:]], *dimensions)
        .agg(
            measures.posts(),
            measures.authors(),
            measures.views(),
            measures.mean_polarity(),
        )
        .fillna({"company": ALL})
    )


def dashboard_cube(posts: DataFrame) -> DataFrame:
    """Build a cube over company, month, topic and label, where ``ALL`` means "not filtered".

    For an exact distinct author count, ``cube`` would hold and shuffle 16 copies of each row.
    Instead, the pre-aggregated cells are repartitioned by author once, and six sorts, each in
    separate tasks, reuse that shuffle. By then, even the most active author has only one row
    per cell.
    """
    author_cells = (
        posts.withColumn("month", utc_month(CREATED_AT))
        .groupBy("user_id", *(fill_missing(name).alias(name) for name in _DIMENSIONS))
        .agg(
            measures.posts(),
            count("Polaridad").alias("scored"),
            F.sum("Polaridad").alias("polarity"),
        )
        .repartition("user_id")
    )
    rollups = (
        _expand_rollup_levels(author_cells, sort_cols, depths)
        for sort_cols, depths in _ROLLUPS.items()
    )
    return (
        reduce(DataFrame.unionByName, rollups)
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum("posts").alias("posts"),
            count_if("new_author").alias("authors"),
            try_divide(F.sum("polarity"), F.sum("scored")).alias("mean_polarity"),
        )
    )


def _expand_rollup_levels(
    author_cells: DataFrame, sort_cols: Sequence[str], depths: Sequence[int]
) -> DataFrame:
    """Emit each cell once per depth, setting the ``sort_cols`` beyond that depth to ``ALL``.

    ``new_author`` flags an author's first row in each group. It is derived from the previous row
    in sort order, so the expanded rows can be aggregated on the fly without being materialized.
    """
    author_window = Window.partitionBy("user_id").orderBy(*sort_cols)
    change_positions = (
        when(~lag(name).over(author_window).eqNullSafe(col(name)), position)
        for position, name in enumerate(["user_id", *sort_cols])
    )
    depth = col("depth")
    return (
        author_cells.withColumn("first_change", coalesce(*change_positions))
        .withColumn("depth", explode(lit(list(depths))))
        .select(
            *(
                when(depth >= position, col(name)).otherwise(ALL).alias(name)
                for position, name in enumerate(sort_cols, start=1)
            ),
            (isnotnull("user_id") & (depth >= col("first_change"))).alias("new_author"),
            "posts",
            "scored",
            "polarity",
        )
    )
