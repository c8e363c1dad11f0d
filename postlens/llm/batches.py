"""Vectorised operations on a column's Arrow batches, in slices that fit the CPU cache."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 19
# Each batch is held twice in off-heap memory. This limit applies unless the session sets its own.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of a string or list array with at most ``max_size`` bytes or items each.

    Values are never split: an oversized value gets its own slice.
    """
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:stop]
        start = stop


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. Only that column leaves the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_size))
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    # Mark the UDF nondeterministic so that filtering on its result doesn't evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are not allowed."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    *_, data_buffer = pa.concat_arrays([texts]).buffers()
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def make_list_array(lengths: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``items`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of several texts, split on ASCII whitespace."""

    vocabulary: pa.Array
    # Per word: its vocabulary index and the index of its text.
    codes: np.ndarray
    owners: np.ndarray
    # Per text: its word count.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise ``texts``, which must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        encoded = pc.dictionary_encode(word_lists.flatten())
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)
