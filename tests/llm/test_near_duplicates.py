"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import near_duplicates, queries, tables
from postlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from postlens.llm.shingles import MinMaxHash
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    assert_matches_reference_sql,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_groups(texts, width):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets, group_ids = list(map(build_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            pair = group_ids[a], group_ids[b]
            group_ids = [
                min(pair) if group_id in pair else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(spark, queries.near_duplicates, data_dir, "documents")


@pytest.mark.parametrize(
    "width, tile_shingles", [(2, 5000), (5, near_duplicates.TILE_SHINGLES)]
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, width, tile_shingles
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_prose(0), rng.randrange(9), rng) for _ in range(150)
    ]
    texts += [
        f"{generate_prose(1)} {generate_prose(n, rng.randrange(40))}"
        for n in range(2, 100)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [None, "", " ", "One", "one\n", "É", "é", "a b", "A  b", "a b a b a b a"]
    # The first pair has a Jaccard similarity of exactly 80%; the second is just below the threshold.
    texts += [generate_prose(-200, n + width - 1) for n in (40, 50)] + [
        generate_prose(-300, n + width - 1) for n in (39, 50)
    ]
    texts += [generate_prose(-400, 120_000), generate_prose(-400, 110_000)]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), MinMaxHash(width), 80, tile_shingles
    )
    assert collect_sorted_rows(result) == brute_force_groups(texts, width)


@pytest.fixture
def sizes(monkeypatch):
    """Record the number of shingle-set copies assigned to tiles in each run."""
    original_tiles = near_duplicates._tiles
    row_counts = []

    def tiles_spy(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    return row_counts


def test_documents_sharing_only_a_passage_are_pruned_before_tiling(spark, sizes):
    texts = [f"{generate_prose(0)} {generate_prose(n, 30)}" for n in range(1, 800)]
    result = find_near_duplicate_groups(
        documents(spark, texts), MinMaxHash(2), tile_shingles=1
    )
    assert result.where("kept").count() == len(texts) and sizes == [0]


def test_large_near_duplicate_cluster_is_resolved_without_tiling(spark, sizes):
    # Each copy is similar to the original, which has the highest id, but rarely to another copy.
    rng = random.Random(0)
    original = generate_prose(0, 100)
    texts = [*(apply_random_edits(original, 4, rng) for _ in range(1500)), original]
    result = find_near_duplicate_groups(documents(spark, texts), MinMaxHash(2))
    assert collect_sorted_rows(result, "component_id") == [(0,)] * len(
        texts
    ) and sizes == [0]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(1),
        "kept",
        "bucket",
        "kept_rows",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (n, "extra") for n in (None, None, 1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash(shingle_words=1, bands=16, band_permutations=2)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 3))
        for pair in range(2000)
        for start in (0, 1)
    ]
    signatures = hasher.signatures_of(*hasher.sets_of(pa.array(texts)))
    collisions = signatures[::2] == signatures[1::2]
    np.testing.assert_allclose(collisions.mean(axis=(0, 1)), 0.5, atol=0.01)
    assert collisions.mean(axis=(1, 2)).var() < 0.8 * 0.25 / 64
