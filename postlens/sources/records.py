"""Split CSV files into records in parallel, regardless of file size.

Spark's CSV reader assigns a whole file to one task when fields may contain line breaks, because a
task cannot tell whether its split starts inside quotes. Here each task parses its lines under both
possible starting states, and one summary row per split then determines the correct one. Only lines
that belong to multiline records are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    lit,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlens.functions.csv_fields import ends_inside_quotes
from postlens.operators.skew import join_dimension
from postlens.sources.workspace import materialize

# Whether a line starts and ends inside quotes, and how many records in its split end before it.
_PARSE_STATE_SCHEMA = "STRUCT<continues: BOOLEAN, open: BOOLEAN, earlier: BIGINT>"


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each ``record`` from the files at ``paths``, with its ``path`` and ``record_no``.

    Records are numbered from 1 within each file, regardless of split size. Empty records count
    toward the numbering but are not returned.
    """
    text = col("value")
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    quote_state_udf = arrow_udf(
        _track_quote_state,
        f"line BIGINT, outside {_PARSE_STATE_SCHEMA}, inside {_PARSE_STATE_SCHEMA}",
    )
    end_states = (
        ends_inside_quotes(text, begins_inside) for begins_inside in (False, True)
    )
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = lines_df.select(
        split.alias("split"),
        text,
        quote_state_udf(xxhash64(split), *end_states).alias("if"),
    )
    lines_df = materialize(lines_df.select("split", text, "if.*"), "lines")

    resolved_df = join_dimension(
        lines_df,
        materialize(_resolve_split_states(lines_df), "splits"),
        "split",
        "inner",
        ["line"],
    )
    parse_state = when(col("begins_inside"), col("inside")).otherwise(col("outside"))
    numbered_df = resolved_df.select(
        (col("records_before") + parse_state.earlier + 1).alias("record_no"),
        col("split.file_path").alias("path"),
        struct("split.file_block_start", "line", text).alias("part"),
        (parse_state.continues | parse_state.open).alias("partial"),
    )
    single_line_df = numbered_df.where("NOT partial").select(
        "record_no", "path", "part.value"
    )
    multiline_text = array_join(sort_array(collect_list("part")).value, "\n")
    records_df = single_line_df.union(
        numbered_df.where("partial").groupBy("record_no", "path").agg(multiline_text)
    )
    # Strip the trailing carriage return left by Windows (CRLF) line endings.
    record = rtrim(text, lit("\r")).alias("record")
    return records_df.select("record_no", "path", record).where(col("record") != "")


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each ``split`` starts inside quotes and how many records end before it."""

    def summarize_split(start_state: str) -> Column:
        ends_open = max_by(col(start_state).open, "line")
        record_count = F.max(col(start_state).earlier) + (~ends_open).cast("int")
        return struct(ends_open.alias("open"), record_count.alias("records")).alias(
            start_state
        )

    def build_state(begins_inside: Column, records_before: Column) -> Column:
        return struct(
            begins_inside.alias("begins_inside"),
            records_before.cast("bigint").alias("records_before"),
        )

    def append_next_state(acc: Column, split: Column) -> Column:
        previous = element_at(acc, -1)
        summary = when(previous.begins_inside, split.inside).otherwise(split.outside)
        return array_append(
            acc, build_state(summary.open, previous.records_before + summary.records)
        )

    splits_df = lines_df.groupBy("split").agg(
        summarize_split("outside"), summarize_split("inside")
    )
    sorted_splits = sort_array(collect_list(struct(*splits_df.columns))).alias("splits")
    states = aggregate(
        "splits", array(build_state(lit(False), lit(0))), append_next_state
    )
    files_df = (
        splits_df.groupBy("split.file_path")
        .agg(sorted_splits)
        .withColumn("states", states)
    )
    split_states_df = files_df.select(inline(arrays_zip("splits", "states")))
    return split_states_df.where(isnotnull("splits")).select("splits.split", "states.*")


def _track_quote_state(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Number each split's lines and parse them under both starting quote states.

    Relies on the file scan delivering lines in order.
    """
    current_split = None
    for batch in batches:
        split_ids, opens_quote, stays_quoted = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, line_count, trackers = (
                    split_ids[start],
                    0,
                    (_QuoteState(False), _QuoteState(True)),
                )
            parse_states = [
                tracker.read(opens_quote[start:stop], stays_quoted[start:stop])
                for tracker in trackers
            ]
            line_numbers = line_count + np.arange(stop - start)
            line_count += stop - start
            yield pa.StructArray.from_arrays(
                [line_numbers, *parse_states], ["line", "outside", "inside"]
            )


class _QuoteState:
    """Track a split's quote state and completed record count for one assumed starting state."""

    def __init__(self, inside: bool):
        self.inside, self.records = inside, 0

    def read(self, opens_quote: np.ndarray, stays_quoted: np.ndarray) -> pa.StructArray:
        """Advance through consecutive lines and return the parse state of each.

        ``opens_quote`` and ``stays_quoted`` indicate whether each line ends inside quotes when it
        starts outside or inside quotes, respectively.
        """
        # Each line either resets the state to a fixed value, preserves it, or toggles it.
        opens_quote = np.append(self.inside, opens_quote)
        stays_quoted = np.append(self.inside, stays_quoted)
        toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
        last_reset_idx = np.maximum.accumulate(
            np.arange(len(opens_quote)) * (opens_quote == stays_quoted)
        )
        inside = (
            opens_quote[last_reset_idx] ^ toggle_parity[last_reset_idx] ^ toggle_parity
        )
        record_counts = self.records + np.append(0, np.cumsum(~inside[1:]))
        self.inside, self.records = inside[-1], record_counts[-1]
        fields = {
            "continues": inside[:-1],
            "open": inside[1:],
            "earlier": record_counts[:-1],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
