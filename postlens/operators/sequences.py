"""Window functions over sequences that are too large for one task.

A regular window sorts all rows of a key in a single partition. Here the table is range-partitioned
by ``(keys, order)`` into blocks of roughly equal size. Each block is scanned independently, and the
same window function over one summary row per block computes the carry from the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from postlens.session import get_shuffle_partitions
from postlens.sources.workspace import truncate_lineage

_BLOCK_COL = "_block"


@dataclass(frozen=True)
class BlockScan:
    """A window function over ``value`` that can be computed per block and then combined."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a block to one summary value, given the value column and each row's sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the result within a row's block with the carry from other blocks.
    combine: Callable[[Column, Column], Column] = coalesce


def last_non_null_before(value: str) -> BlockScan:
    """Build a scan for the last non-null value before each row, or null if there is none."""
    return BlockScan(
        col(value),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
    )


def next_value(value: str) -> BlockScan:
    """Build a scan for the next row's value, or null for the last row. The column is non-null."""
    return BlockScan(
        col(value), lambda column, window: lead(column).over(window), min_by
    )


def exclusive_prefix_sum(value: Column) -> BlockScan:
    """Build a scan for the sum of all preceding rows, which is 0 for the first row."""
    return BlockScan(
        value,
        lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        lambda column, sort_key: F.sum(column),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def sequence_total(value: Column) -> BlockScan:
    """Build a scan for the sum of the whole sequence."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockScan(
        value,
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, sort_key: F.sum(column),
        lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows totally ordered within each key and split into blocks. Keys must be non-null."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Whether Spark knows the rows are partitioned by block. Checkpointing loses this information.
    placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Range-partition ``df`` into blocks, checkpointing to pin Spark's sampled boundaries."""
        blocks = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COL, spark_partition_id()
        )
        return cls(truncate_lineage(blocks), keys, order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Apply ``func`` to filter rows or add columns between scans."""
        return replace(self, rows=func(self.rows))

    def saved(self) -> "Sequences":
        """Checkpoint the rows so that the next scan doesn't recompute earlier ones."""
        return replace(self, rows=truncate_lineage(self.rows), placed=False)

    def scan(self, **scans: BlockScan) -> "Sequences":
        """Add one column for each scan."""
        block_keys = [*self.keys, _BLOCK_COL]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        # Only keys that span a block boundary have a carry: at most two rows per shuffle partition.
        df = self._by_block().join(broadcast(self._carries(scans)), block_keys, "left")
        results = {
            name: scan.combine(scan.over(scan.value, block_window), col(name))
            for name, scan in scans.items()
        }
        return replace(self, rows=df.withColumns(results), placed=True)

    def _by_block(self) -> DataFrame:
        """Put each block in its own partition; hashing could colocate blocks of a hot key."""
        if self.placed:
            return self.rows
        return self.rows.repartitionById(
            get_shuffle_partitions(self.rows.sparkSession), col(_BLOCK_COL)
        )

    def _carries(self, scans: dict[str, BlockScan]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = self.rows.groupBy(*self.keys, _BLOCK_COL).agg(
            *(
                scan.summary(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        key_window = Window.partitionBy(*self.keys)
        carry_columns = {
            name: s.over(col(name), key_window.orderBy(_BLOCK_COL))
            for name, s in scans.items()
        }
        carries = summaries.withColumns(
            {**carry_columns, "_blocks": count("*").over(key_window)}
        )
        return carries.where(col("_blocks") > 1).drop("_blocks")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
