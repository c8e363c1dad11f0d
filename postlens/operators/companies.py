"""Tag, filter and union the datasets of the monitored companies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def tag_company(df: DataFrame, company: str) -> DataFrame:
    """Add a ``company`` column identifying the source dataset."""
    return df.withColumn("company", lit(company))


def filter_companies(
    df: DataFrame, companies: Sequence[str] | None = None
) -> DataFrame:
    """Filter to the given companies by exact match. ``None`` keeps all rows."""
    return df if companies is None else df.where(col("company").isin(*companies))


def union_companies(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union datasets keyed by company name. Duplicates are kept and missing columns are null."""
    tagged_dfs = (tag_company(df, company) for company, df in datasets.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def list_companies(df: DataFrame) -> list[str]:
    """Return the sorted distinct companies in ``df``. Each company has its own directories."""
    return sorted(row.company for row in df.select("company").distinct().collect())
