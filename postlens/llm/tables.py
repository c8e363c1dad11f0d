"""Corpus input tables and DataFrame helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from postlens.operators.skew import BROADCAST_ROWS, has_at_most_rows

# Salts are tracked in a 64-bit bitmask, one bit per salt.
_NUM_SALTS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
    quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, computing the struct once."""
    struct_col = temp_column_name()
    with_struct = rows.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Join wide text rows to a materialized narrow table. The join key must not be skewed.

    Broadcasts ``narrow_df`` if it is small enough, which avoids shuffling the texts. Otherwise uses
    a shuffle hash join, which shuffles them once but never sorts them.
    """
    strategy = (
        "broadcast" if has_at_most_rows(narrow_df, BROADCAST_ROWS) else "shuffle_hash"
    )
    return wide_df.join(narrow_df.hint(strategy), on, how)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window, without one task holding a whole group.

    Rows are salted by ``spread_by``. Each group's aggregate keeps a bitmask of the salts in use and
    is replicated only to those. Rows with a null key and groups that fail ``having`` are dropped.
    """
    salt = col("_salt")
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)).cast("int")
    )
    groups = salted.groupBy(key).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), salt)).alias("_salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if having is not None:
        groups = groups.where(having)
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda bit: getbit(salt, bit) == 1
    )
    return salted.join(
        groups.withColumn("_salt", explode(used_salts)), [key, "_salt"]
    ).drop("_salt")
