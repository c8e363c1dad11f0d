"""Skew-resistant joins and deduplication, for keys that hold a large share of the rows.

A bot account, a viral post or a null id would otherwise send all its rows to one task.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Minimum share of rows for a hot key, so a table has at most 1 / HOT_KEY_MIN_SHARE hot keys.
HOT_KEY_MIN_SHARE = 0.005
HOT_KEY_MIN_ROWS = 1_000
NUM_SALTS = 128
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 1 << 25

# A single task couldn't merge the sketches from every task of a very large scan.
_NUM_SKETCHES = 64
_SALT_COL = "_slot"


@dataclass(frozen=True)
class HotKeys:
    """The values of the key columns ``on`` that have too many rows for one task.

    Salt one side of a join with ``spread``, replicate the other with ``replicated``, then join on
    ``join_columns``. Rows with other keys are neither split nor replicated.
    """

    on: Sequence[str]
    values: Sequence[str] = ()
    # Row count of the source table, computed as a by-product of hot key detection.
    rows: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one pass over the key columns, with a fixed number of top-k sketches."""
        max_hot_keys = int(1 / HOT_KEY_MIN_SHARE)
        sketch_id = pmod(spark_partition_id(), lit(_NUM_SKETCHES))
        sketch = call_function(
            "approx_top_k", col("key"), lit(max_hot_keys), lit(10 * max_hot_keys)
        )
        keys = rows.select(
            sketch_id.alias("group"), _join_key_as_string(on).alias("key")
        )
        counts, total_rows = Counter(), 0
        for _, top_keys, row_count in (
            keys.groupBy("group").agg(sketch, F.count("*")).collect()
        ):
            counts.update(dict(top_keys))
            total_rows += row_count
        threshold = max(HOT_KEY_MIN_ROWS, HOT_KEY_MIN_SHARE * total_rows)
        return cls(
            on,
            sorted(key for key, count in counts.items() if count >= threshold),
            total_rows,
        )

    @property
    def join_columns(self) -> list[str]:
        """The key columns and their salted hash.

        The hash is included for non-hot keys too. It forces a dedicated shuffle on each side, which
        adaptive query execution needs in order to split any partition that is still skewed.
        """
        return [*self.on, _SALT_COL]

    def contain_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return (
            _join_key_as_string(self.on).isin(*self.values)
            if self.values
            else lit(False)
        )

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt the rows of each hot key. Hashing ``by`` keeps task retries deterministic."""
        salt = when(self.contain_row(), pmod(xxhash64(*by), lit(NUM_SALTS))).otherwise(
            0
        )
        return rows.withColumn(_SALT_COL, xxhash64(*self.on).bitwiseXOR(salt))

    def replicated(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once for every salt that ``spread`` can assign."""
        salts = sequence(lit(0), when(self.contain_row(), NUM_SALTS - 1).otherwise(0))
        exploded = rows.withColumn(_SALT_COL, explode(salts) if self.values else lit(0))
        return exploded.withColumn(
            _SALT_COL, xxhash64(*self.on).bitwiseXOR(col(_SALT_COL))
        )

    def join(
        self, left: DataFrame, right: DataFrame, how: str, by: Sequence[str]
    ) -> DataFrame:
        """Join salted ``left`` to replicated ``right``, preserving the left column order."""
        joined = self.spread(left, by).join(
            self.replicated(right), self.join_columns, how
        )
        right_columns = [
            name for name in joined.columns if name not in (*left.columns, _SALT_COL)
        ]
        return joined.select(_quoted([*left.columns, *right_columns]))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner, left, semi or anti join a skewed ``left`` to a ``right`` with few rows per key.

    The salt is derived from ``spread_by``, which should distinguish left rows that share a key.
    """
    return HotKeys.of(left, on).join(left, right, how, spread_by)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    how: str,
    hot: tuple[HotKeys, HotKeys],
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner or left join two tables or streams when either side may have hot keys.

    ``hot`` and ``spread_by`` are (left, right) pairs. ``right`` must have no null keys.
    """
    (hot_left, hot_right), (left_by, right_by) = hot, spread_by
    if not hot_right.values:
        return hot_left.join(left, right, how, [left_by])
    is_hot_right = hot_right.contain_row()
    left_salted = hot_left.join(
        left.where(~is_hot_right), right.where(~is_hot_right), how, [left_by]
    )
    # A key that is hot on the right always has matches there, so an inner join drops no left rows.
    right_salted = hot_right.join(
        right.where(is_hot_right), left.where(is_hot_right), "inner", [right_by]
    )
    return left_salted.unionByName(right_salted)


def has_at_most_rows(rows: DataFrame, count: int) -> bool:
    """Return whether there are at most ``count`` rows, stopping early if there are more."""
    return len(rows.select(lit(1)).take(count + 1)) <= count


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within ``BROADCAST_ROWS`` and, as text, ``BROADCAST_BYTES``.

    Row count alone doesn't bound the size of rows that contain strings or arrays.
    """
    sizes = rows.select(octet_length(struct("*").cast("string"))).take(
        BROADCAST_ROWS + 1
    )
    return (
        len(sizes) <= BROADCAST_ROWS
        and sum(size for [size] in sizes) <= BROADCAST_BYTES
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a dimension table, using a broadcast join if it is small and a salted join if not.

    The salt is derived from ``spread_by``, or from all columns by default.
    """
    if not fits_broadcast(dimension):
        return salted_join(
            rows, dimension, [on], how, spread_by or _quoted(rows.columns)
        )
    joined = rows.join(broadcast(dimension), on, how)
    return joined.select(_quoted(dict.fromkeys([*rows.columns, *joined.columns])))


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key over the lifetime of the stream.

    Streaming deduplication shuffles every row, with no map-side combine. Deduplicating each Arrow
    batch first stops a hot key's duplicates from overloading a single task. Only the key columns
    are transferred from the JVM to Python for this.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(key: pa.Array) -> pa.Array:
        indices = np.arange(len(key))
        indexed = pa.Table.from_struct_array(key).append_column("_at", [indices])
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_at", "min")]
        )
        return pa.array(np.isin(indices, first_indices["_at_min"]))

    batch_deduplicated = rows.where(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    )
    return batch_deduplicated.dropDuplicates(list(keys))


def _join_key_as_string(on: Sequence[str]) -> Column:
    return struct(*on).cast("string")


def _quoted(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks so that dots aren't parsed as struct field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
