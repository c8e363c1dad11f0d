"""Test top-k vector search against a brute-force reference implementation."""

import math

import numpy as np
import pytest

from postlens.llm import vector_search
from postlens.llm.queries import nearest_vectors
from postlens.llm.vector_search import ApproximationFile, TopKSearch
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import assert_matches_reference_sql, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def clamp_to_int64(value):
    return max(-(2**63), min(2**63 - 1, value))


def brute_force_top_k(rows, k):
    valid_rows = [
        (vec_id, tuple(clamp_to_int64(math.floor(256 * x)) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in sorted(set(valid_rows)):
        scores = [
            (clamp_to_int64(sum(map(int.__mul__, query, vector))), vec_id)
            for vec_id, vector in valid_rows
        ]
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(spark, nearest_vectors, data_dir, "embeddings")


RANDOM_VECTORS = np.random.default_rng(0).normal(size=(120, 6)).tolist()
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan],
    [-math.inf],
    [0.0] * 6,
    [1e30, 2.0],
    [-1e30],
    [0.5] * 700,
]
TABLES = {
    "ties and odd rows": [
        *enumerate([*RANDOM_VECTORS, *[RANDOM_VECTORS[0]] * 60, *EDGE_CASE_VECTORS]),
        (None, [1.0]),
        (3, RANDOM_VECTORS[3]),
    ],
    "fewer than k": [(1, [1.0]), (2, [-1.0])],
    "alone": [(1, [1.0])],
    "empty": [],
}


@pytest.mark.parametrize("rows", TABLES.values(), ids=TABLES)
def test_matches_brute_force_with_small_files_shards_and_blocks(spark, rows):
    input_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA).coalesce(2), "vector", "shard", "rank"
    )
    vectors_df = vector_search.to_fixed_point(input_df)
    files_df = vector_search.build_approximation_files(
        vectors_df, bits=3, file_size=200
    )
    top_k_df = vector_search.top_inner_products(
        files_df, vectors_df, 5, shard_size=600, block_size=900
    )
    assert collect_sorted_rows(top_k_df) == list(brute_force_top_k(rows, 5))


def test_score_bounds_hold_and_prune_most_exact_vector_reads():
    vectors = np.random.default_rng(0).integers(-99, 99, (4000, 32))
    ids = np.arange(4000)
    approx_file = ApproximationFile.of(ids, vectors, bits=6)
    scores = vectors[:50] @ vectors.T
    lower, upper = approx_file.bounds(vectors[:50])
    assert (lower <= scores).all() and (scores <= upper).all()

    search = TopKSearch(ids[:50], vectors[:50], k=5)
    search.scan(approx_file)
    np.fill_diagonal(scores, -(10**9))
    assert (search.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.vectors_read < 0.02 * scores.size


@pytest.mark.parametrize(
    ("value", "width"),
    [
        (0, 1),
        (127, 1),
        (-128, 1),
        (128, 2),
        (-129, 2),
        (2**15, 4),
        (2**31, 8),
        (-(2**63), 8),
    ],
)
def test_stores_vectors_in_smallest_dtype_and_keeps_scores_exact(value, width):
    vectors = np.full((2, 40), value)
    ids = np.arange(2)
    row = ApproximationFile.of(ids, vectors, bits=6).to_row()
    assert len(row["exact"]) == width * vectors.size

    search = TopKSearch(ids, vectors, k=1)
    search.scan(ApproximationFile.from_row(row))
    assert search.scores.ravel().tolist() == [clamp_to_int64(40 * value**2)] * 2
