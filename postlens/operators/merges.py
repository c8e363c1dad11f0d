"""Upsert incoming rows into stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Takes the stored and incoming rows as structs and returns whether to update the stored row.
UpdateCondition = Callable[[Column, Column], Column]


def always(stored: Column, incoming: Column) -> Column:
    """Update the stored row unconditionally."""
    return lit(True)


def update_if_later(column: str) -> UpdateCondition:
    """Update if the stored ``column`` is null or strictly less than the incoming value."""
    return lambda stored, incoming: stored[column].isNull() | (
        stored[column] < incoming[column]
    )


def update_if_greater(*columns: str) -> UpdateCondition:
    """Update if the incoming row is lexicographically greater on ``columns``. Nulls sort first."""

    def sort_key(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in dict.fromkeys(columns)))

    return lambda stored, incoming: sort_key(stored) < sort_key(incoming)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateCondition = always,
    changes_only: bool = False,
) -> DataFrame:
    """Return the merged rows, each with its ``action``. Both inputs must have one row per key.

    Updates overwrite the whole row, including with nulls, and no rows are deleted. ``changes_only``
    omits unchanged rows, so Spark reads only the stored columns that ``update_condition`` uses.
    """
    values = struct(*(name for name in incoming.columns if name not in keys))
    old, new = col("old"), col("new")
    joined = stored.select(*keys, values.alias("old"), lit(True).alias("_stored")).join(
        incoming.select(*keys, values.alias("new")),
        [*keys],
        "right" if changes_only else "full",
    )
    action = (
        when(isnull("_stored"), INSERTED)
        .when(new.isNotNull() & update_condition(old, new), UPDATED)
        .otherwise(KEPT)
    )
    if changes_only:
        return joined.where(action != KEPT).select(
            *keys, "new.*", action.alias("action")
        )
    result_columns = {
        "winner": when(action == KEPT, old).otherwise(new),
        "action": action,
    }
    return joined.withColumns(result_columns).select(*keys, "winner.*", "action")
