"""Test source mixing against reference water-filling, and quota splits against their expected distribution."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from postlens.llm import mixing
from postlens.llm.mixing import ShardingConfig
from postlens.llm.queries import source_mix
from tests.helpers import make_df, explain_plan, collect_sorted_rows
from tests.llm.helpers import DOCUMENTS_SCHEMA, with_conflicting_columns, split_words


def water_filling_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if level * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_reach_water_filling_targets(spark, corpus):
    rng = random.Random(0)
    doc_counts = {
        "hot": 900,
        "B": 3,
        "a": 60,
        "": 25,
        "\uffee": 200,
        "\U0001f600": 90,
        None: 70,
    }
    rows = [
        ("w\t" * rng.randrange(200), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [
        (None, "wordless"),
        (" ", "wordless"),
        ("long " * 20_000, "hot"),
        ("a\xa0b", "a"),
    ]
    corpus_dir = corpus(
        "documents",
        [(n, t, None, s) for n, (t, s) in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )
    actual = source_mix(spark, corpus_dir).orderBy("doc_id").collect()

    assert [row.size for row in actual] == [len(split_words(text)) for text, _ in rows]
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in water_filling_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epoch_counts = {row.taken / row.size for row in source_rows if row.size}
        assert (
            epoch_counts <= {0, 1, 2, 3}
            and max(epoch_counts, default=0) - min(epoch_counts, default=0) <= 1
        )


def test_mix_follows_plan_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POOLS", 2)
    rows = [(n, "one two", None, "abcd"[n % 4]) for n in range(400)] + [
        (None, "one", None, None)
    ] * 2
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "size", "shard", "epoch"
    )
    sizes = mixing.compute_document_sizes(docs)
    weights = make_df(
        spark, [("a", 4), ("b", 3), ("c", 1), (None, 9)], "source STRING, weight INT"
    )
    targets = mixing.compute_source_targets(sizes, weights, share=806 / 802)
    sharding = ShardingConfig(block_words=4, shard_words=120, min_shards=1)
    plan = mixing.plan_mix(sizes, targets, sharding)
    assert collect_sorted_rows(
        mixing.plan_mix(sizes.repartition(3), targets, sharding)
    ) == collect_sorted_rows(plan)

    mixed = mixing.apply_mix(docs, plan)
    assert not re.search("Python|Arrow|Pandas", explain_plan(mixed))
    mixed = mixed.collect()
    assert Counter(row.source for row in mixed) == {
        "a": 200,
        "b": 150,
        "c": 50,
        None: 6,
    }
    assert {row.size for row in mixed} == {"extra"}
    for shard in range(7):
        positions = [row.position for row in mixed if row.shard == shard]
        assert positions == sorted(positions) and set(positions) == set(
            range(positions[-1] + 1)
        )
        assert 50 <= len(positions) <= 64


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = [70_001, 20_000, 9_998, 1]
    pools = make_df(spark, enumerate(quotas), "pool BIGINT, quota BIGINT")
    allocations = (
        mixing.split_quotas(pools, ShardingConfig(min_shards=300))
        .orderBy("shard")
        .collect()
    )
    counts = np.zeros((300, len(quotas)), int)
    for allocation in allocations:
        assert allocation["first"] == counts[:, allocation.pool].sum()
        counts[allocation.shard, allocation.pool] = allocation["count"]
    assert counts.sum(axis=0).tolist() == quotas and set(counts.sum(axis=1)) == {
        333,
        334,
    }
    assert counts[:, :3].var(axis=0) == pytest.approx([70, 53, 30], rel=0.25)


@pytest.mark.parametrize(
    "total, marked, draws", [(20, 7, 9), (10, 9, 8), (10**9, 3, 10**9 // 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    params = (lit(value).cast("bigint") for value in (total, marked, draws))
    samples = spark.range(20_000).select(
        mixing.sample_hypergeometric(*params, col("id")).alias("k")
    )
    for k, frequency in samples.groupBy("k").count().collect():
        probability = (
            math.comb(draws, k)
            * math.comb(total - draws, marked - k)
            / math.comb(total, marked)
        )
        assert probability > 0 and frequency / 20_000 == pytest.approx(
            probability, abs=0.012
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, corpus, rows):
    actual = collect_sorted_rows(
        source_mix(spark, corpus("documents", rows, DOCUMENTS_SCHEMA)),
        "size",
        "target",
        "taken",
    )
    assert actual == [(0, 0.0, 0)] * len(rows)
