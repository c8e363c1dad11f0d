"""Exact top-k inner product search using vector-approximation files.

A VA-file (Weber, Schek and Blott, 1998) stores each vector together with its grid cell. The cells
give a lower and an upper bound on every score. Exact vectors are then read in descending order of
upper bound, stopping once no remaining vector can reach the kth result. Taking the negated score as
the distance, this is the same as ascending order of lower bound.

Files are hash-partitioned into shards and queries into blocks. Each task searches one shard for one
block, so its memory use is bounded regardless of the size of either table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from postlens.llm.batches import iter_slices
from postlens.sources.workspace import materialize

# Sizes, in vector components.
FILE_SIZE = 1 << 17
SHARD_SIZE = 1 << 21
BLOCK_SIZE = 1 << 20

_FILE_SCHEMA = (
    "ids array<bigint>, origin binary, width binary, cells binary, exact binary"
)
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_INFO = np.iinfo(np.int64)
# Queries per vectorized batch, and vectors read per query between early-termination checks.
_QUERY_BATCH_SIZE = 256
_READ_BATCH_SIZE = 16


def to_fixed_point(
    vectors: DataFrame, scale: int = 256, vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, with each component multiplied by ``scale`` and floored.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Out-of-range
    components are clamped to the int64 range.
    """
    components = col(vector_col).cast("array<double>")
    all_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    scaled = transform(components, lambda x: floor(x * scale))
    valid_vectors = vectors.where(col("vec_id").isNotNull() & all_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), scaled.alias("vector"))


def build_approximation_files(
    vectors: DataFrame, bits: int = 6, file_size: int = FILE_SIZE
) -> DataFrame:
    """Index the output of ``to_fixed_point`` without a shuffle, returning one row per VA-file.

    Each file has its own grid, with ``2 ** bits`` cells (at most 256) per dimension.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for chunk in iter_slices(batch["vector"], file_size):
                file = ApproximationFile.of(ids[: len(chunk)], _to_matrix(chunk), bits)
                yield pa.RecordBatch.from_pylist([file.to_row()])
                ids = ids[len(chunk) :]

    return materialize(
        vectors.select("vec_id", "vector").mapInArrow(build_files, _FILE_SCHEMA),
        "vector-files",
    )


def top_inner_products(
    files: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` top matches per query: query_id, rank (1-based), vec_id and score.

    ``queries`` come from ``to_fixed_point`` and never match their own id. Ties go to the smaller id.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Duplicate indexed
    rows count as separate matches; queries that share an id are ranked together.
    """
    queries = materialize(
        queries.select("vec_id", "vector").distinct(), "vector-queries"
    )
    [total_query_size] = queries.agg(zeroifnull(F.sum(size("vector") + 1))).first()
    [index_size] = files.agg(zeroifnull(F.sum(length("cells")))).first()
    num_blocks = total_query_size // block_size + 1
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_shards = max(index_size // shard_size + 1, parallelism // num_blocks)

    def hash_bucket(num_buckets: int, key_col: str) -> Column:
        return pmod(xxhash64(key_col), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    files = files.withColumn("shard", hash_bucket(num_shards, "ids")).withColumn(
        "block", explode_buckets(num_blocks)
    )
    queries = queries.withColumn("block", hash_bucket(num_blocks, "vec_id"))
    cogrouped = files.groupBy("shard", "block").cogroup(
        queries.withColumn("shard", explode_buckets(num_shards)).groupBy(
            "shard", "block"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    matches = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k), _MATCHES_SCHEMA
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors and their cells in a grid defined by its ``origin`` and cell ``width``.

    Files are replicated to every query block, so ``exact`` uses the smallest integer dtype that fits.
    """

    ids: np.ndarray
    origin: np.ndarray
    width: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "ApproximationFile":
        """Build a file by quantizing the rows of ``vectors`` to a uniform grid."""
        points = vectors.astype(float)
        origin = points.min(axis=0)
        width = np.maximum(np.ptp(points, axis=0), 1) / 2**bits
        cells = np.minimum((points - origin) / width, 2**bits - 1).astype(np.uint8)
        return cls(ids, origin, width, cells, _downcast_ints(vectors))

    @classmethod
    def from_row(cls, row: dict) -> "ApproximationFile":
        """Deserialize a stored row, viewing its binary fields as arrays."""
        ids = np.array(row["ids"])
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
        dtype = f"i{len(row['exact']) // cells.size}"
        exact = np.frombuffer(row["exact"], dtype).reshape(cells.shape)
        return cls(
            ids, np.frombuffer(row["origin"]), np.frombuffer(row["width"]), cells, exact
        )

    def to_row(self) -> dict:
        """Serialize the file to a row matching ``_FILE_SCHEMA``."""
        return {name: array.tobytes() for name, array in vars(self).items()} | {
            "ids": self.ids
        }

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query against each vector's cell."""
        queries = queries.astype(float)
        centre_scores = (queries * self.width) @ self.cells.T.astype(float)
        centre_scores += (queries @ (self.origin + self.width / 2))[:, None]
        tolerance = 1e-9 * (np.abs(self.origin) + 256 * self.width)
        margin = (np.abs(queries) @ (self.width / 2 + tolerance))[:, None]
        return np.minimum(centre_scores - margin, _INT64_INFO.max), np.maximum(
            centre_scores + margin, _INT64_INFO.min
        )


class TopKSearch:
    """Accumulates the top-k matches for a batch of queries across files."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.found = np.zeros((len(queries), k), bool)
        self.scores = np.full(self.found.shape, _INT64_INFO.min)
        self.ids = np.zeros(self.found.shape, np.int64)
        self.vectors_read = 0

    def scan(self, file: ApproximationFile) -> None:
        """Prune a file's vectors by their bounds, then score candidates until the top k cannot change."""
        dimensions = len(file.origin)
        queries = np.pad(self.queries, [(0, 0), (0, dimensions)])[:, :dimensions]
        lower, upper = file.bounds(queries)
        is_self_match = self.query_ids[:, None] == file.ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        thresholds = np.partition(np.hstack([lower, self.scores]), -self.k, axis=1)[
            :, -self.k
        ]
        num_candidates = (upper >= thresholds[:, None]).sum(axis=1).max()
        order = np.argpartition(-upper, max(num_candidates - 1, 0), axis=1)[
            :, :num_candidates
        ]
        order = np.take_along_axis(
            order, np.argsort(-np.take_along_axis(upper, order, 1)), 1
        )
        active = np.arange(len(queries))
        for start in range(0, num_candidates, _READ_BATCH_SIZE):
            active = active[
                upper[active, order[active, start]] >= self.scores[active, -1]
            ]
            if not len(active):
                break
            rows = order[active, start : start + _READ_BATCH_SIZE]
            self._offer(
                active,
                file.ids[rows],
                _inner_products(queries[active], file.exact[rows]),
            )
            self.vectors_read += rows.size

    def matches(self) -> pa.Table:
        """Return the current matches, at most k rows per query."""
        query_ids = np.repeat(self.query_ids, self.found.sum(axis=1))
        columns = [query_ids, self.ids[self.found], self.scores[self.found]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible = ids != self.query_ids[query_indices, None]
        found = np.hstack([self.found[query_indices], eligible])
        scores = np.hstack(
            [self.scores[query_indices], np.where(eligible, scores, _INT64_INFO.min)]
        )
        ids = np.hstack([self.ids[query_indices], ids])
        top_k = np.lexsort((ids, ~scores, ~found))[:, : self.k]
        for state, merged in (
            (self.found, found),
            (self.scores, scores),
            (self.ids, ids),
        ):
            state[query_indices] = np.take_along_axis(merged, top_k, 1)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    files = [ApproximationFile.from_row(row) for row in shard.to_pylist()]
    results = [TopKSearch(np.empty(0, np.int64), np.empty((0, 1)), k).matches()]
    for batch in filter(len, block.to_batches(_QUERY_BATCH_SIZE)):
        search = TopKSearch(batch["vec_id"].to_numpy(), _to_matrix(batch["vector"]), k)
        for file in files:
            search.scan(file)
        results.append(search.matches())
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    # A signed dtype can represent x if and only if it can represent ~x.
    return values.astype(np.min_scalar_type(min(values.min(), ~values.max())))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Score each query against its own row of vectors, using Python ints if int64 could overflow."""
    max_magnitudes = (
        max(int(operand.max()), -int(operand.min())) for operand in (queries, vectors)
    )
    if math.prod(max_magnitudes) * queries.shape[1] <= _INT64_INFO.max:
        return np.einsum("qd,qvd->qv", queries, vectors)
    exact_scores = (queries[:, None].astype(object) * vectors.astype(object)).sum(
        axis=2
    )
    return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
