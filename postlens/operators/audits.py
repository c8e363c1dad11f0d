"""Data quality checks for raw files, primary keys and referential integrity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from postlens.functions.csv_fields import parse_id
from postlens.schema import MISSING_VALUE


class IntegrityError(Exception):
    """Raised when a table fails an integrity check and must not be published."""


def flag_null_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Add an ``idNull`` column with the value ``Null`` or ``Not Null``."""
    return df.withColumn("idNull", when(isnull(column), "Null").otherwise("Not Null"))


def find_null_id_rows(raw_records: DataFrame) -> DataFrame:
    """Locate raw records, including malformed ones, whose id is missing or unparseable."""
    ids = raw_records.where(~col("is_header")).select(
        "record_no", "path", parse_id("id").alias("id")
    )
    return flag_null_ids(ids.where(isnull("id")))


def audit_raw_files(raw_records: DataFrame) -> DataFrame:
    """Count headers, records, malformed and multi-line records, and invalid parent ids per file."""
    is_record = ~col("is_header")
    has_invalid_parent = (col("in_reply_to") != MISSING_VALUE) & parse_id(
        "in_reply_to"
    ).isNull()
    return raw_records.groupBy("path").agg(
        count_if("is_header").alias("headers"),
        count_if(is_record).alias("records"),
        count_if(is_record & col("malformed")).alias("malformed"),
        count_if(is_record & col("multi_line")).alias("multi_line"),
        count_if(is_record & ~col("malformed") & has_invalid_parent).alias(
            "damaged_parents"
        ),
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from a ``column`` of the posts table to the referenced ``targets``.

    ``targets`` has one id column, preceded by ``company`` if the key is scoped to a company.
    """

    column: str
    targets: DataFrame

    @property
    def scope(self) -> Column:
        """The additional join key: ``company`` for company-scoped keys, otherwise a constant."""
        return (col("company") if "company" in self.targets.columns else lit("")).alias(
            "scope"
        )


def audit_foreign_keys(
    posts: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count posts with a ``linked``, ``missing`` or ``broken`` key per company and relation.

    Posts are pre-aggregated by target before the single join, so hot keys don't cause skew.
    """
    references = (
        struct(lit(name).alias("relation"), fk.scope, col(fk.column).alias("target"))
        for name, fk in foreign_keys.items()
    )
    targets = (
        fk.targets.select(lit(name), fk.scope, fk.targets.columns[-1], lit(True))
        for name, fk in foreign_keys.items()
    )
    join_keys = ["relation", "scope", "target"]
    counts = (
        posts.select("company", inline(array(*references)))
        .groupBy("company", *join_keys)
        .count()
    )
    valid_targets = (
        reduce(DataFrame.union, targets).toDF(*join_keys, "found").distinct()
    )
    statuses = {
        "linked": isnotnull("found"),
        "missing": isnull("target"),
        "broken": isnotnull("target") & isnull("found"),
    }
    return (
        counts.join(valid_targets, join_keys, "left")
        .groupBy("company", "relation")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in statuses.items()
            )
        )
    )


def find_key_violations(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Return one ``problem`` row per value of ``keys`` that is duplicated or contains a null."""
    is_invalid = reduce(lambda acc, key: acc | isnull(key), keys, col("count") > 1)
    message = concat(
        lit(f"{table}: null or repeated key "), struct(*keys).cast("string")
    )
    return df.groupBy(*keys).count().where(is_invalid).select(message.alias("problem"))


def find_foreign_key_violations(
    posts: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return one ``problem`` row per company and relation that has orphaned foreign keys."""
    message = format_string(
        "%s: %d posts with an unknown %s", "company", "broken", "relation"
    )
    violations = audit_foreign_keys(posts, foreign_keys).where(col("broken") > 0)
    return violations.select(message.alias("problem"))


def assert_no_violations(*violations: DataFrame) -> None:
    """Run the checks as one job and raise ``IntegrityError`` if there are any violations."""
    all_violations = reduce(DataFrame.union, violations)
    count, example = all_violations.agg(F.count("*"), F.min("problem")).first()
    if count:
        raise IntegrityError(f"{count} problem(s), such as {example}")
