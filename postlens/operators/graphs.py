"""Iterative graph algorithms for reply graphs.

Each iteration is checkpointed to shared storage, so query plans stay small and an executor failure
recomputes at most one iteration. Pointer-following joins are salted because pointers converge on a
few nodes, which skews the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from postlens.operators.skew import HotKeys, salted_join
from postlens.sources.workspace import cached, truncate_lineage, scratch_tables

COMPLETE, CUT, CYCLE = "complete", "cut", "cycle"

_EDGES_PER_TASK = 2_000_000


def trace_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find each node's root by following ``parent`` pointers. ``id`` is unique within ``scope``.

    Returns ``root_id``, ``depth`` and ``status``: ``complete`` if the root has no parent, ``cut``
    if its parent is missing, and ``cycle``, with null root and depth, if the path never ends.

    Uses pointer jumping: each iteration extends a path by the path of its next node, doubling its
    length. A chain of depth d takes about log2(d) iterations over a shrinking set of rows.
    """
    node_key = [*scope, "id"]
    paths = nodes.select(
        *node_key,
        col("id").alias("root_id"),
        lit(0).cast("bigint").alias("depth"),
        col("parent").alias("next"),
        when(isnull("parent"), COMPLETE).alias("status"),
    )
    is_active = isnull("status")
    join_keys = [*scope, "next"]
    with scratch_tables(nodes.sparkSession) as checkpoint:
        paths = checkpoint(paths)
        resolved = lookup = paths.where(~is_active)
        active = paths.where(is_active)
        hot_keys = HotKeys.of(active, join_keys)
        count_at_last_prune = hot_keys.rows
        while active_count := hot_keys.rows:
            if active_count <= count_at_last_prune / 8:
                # Prune nodes that no active path points to; they will never be looked up again.
                referenced = active.select(*join_keys).toDF(*node_key).distinct()
                lookup, count_at_last_prune = (
                    checkpoint(lookup.join(referenced, node_key)),
                    active_count,
                )
            paths = checkpoint(
                _extend_walks(active, lookup.unionByName(active), hot_keys)
            )
            newly_resolved, active = paths.where(~is_active), paths.where(is_active)
            resolved, lookup = resolved.unionByName(newly_resolved), lookup.unionByName(
                newly_resolved
            )
            hot_keys = HotKeys.of(active, join_keys)
            if hot_keys.rows == active_count:
                # A finite chain resolves at least one path per iteration, so only cycles remain.
                break
        cycles = active.select(*node_key, lit(CYCLE).alias("status"))
        result = resolved.unionByName(cycles, allowMissingColumns=True)
        return truncate_lineage(
            result.select(*node_key, "root_id", col("depth").cast("int"), "status")
        )


def _extend_walks(active: DataFrame, lookup: DataFrame, hot_keys: HotKeys) -> DataFrame:
    scope = hot_keys.on[:-1]
    next_paths = lookup.select(
        *scope, "id", struct("root_id", "depth", "next", "status")
    )
    return hot_keys.join(
        active, next_paths.toDF(*hot_keys.on, "onward"), "left", by=["id"]
    ).select(
        *scope,
        "id",
        coalesce("onward.root_id", "root_id").alias("root_id"),
        (col("depth") + zeroifnull(col("onward.depth") + 1)).alias("depth"),
        "onward.next",
        when(isnull("onward"), CUT).otherwise(col("onward.status")).alias("status"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``high``, ``low``) with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star around its minimum node. The number
    of edges never grows, and the number of iterations is logarithmic even for long paths.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")

    def with_min_neighbour(
        graph: DataFrame, join_key: str, spread_by: str
    ) -> DataFrame:
        min_neighbours = (
            graph.groupBy("high").agg(F.min(low).alias("least")).toDF(join_key, "least")
        )
        return salted_join(
            graph.select(high, low), min_neighbours, [join_key], "left", [spread_by]
        )

    with scratch_tables(edges.sparkSession) as checkpoint:
        graph = checkpoint(edges)
        while True:
            # Large-star: connect each node's larger neighbours to its minimum neighbour.
            large_star = with_min_neighbour(graph, "low", "high").select(
                high,
                coalesce(min_neighbour, low).alias("low"),
                min_neighbour.isNotNull().alias("moved"),
            )
            large_star = checkpoint(
                large_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
            )
            node_states = large_star.groupBy(high).agg(
                (F.max("moved") | (count("*") > 1)).alias("busy")
            )
            if node_states.where("busy").isEmpty():
                break
            # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
            relinked_node = when(low == min_neighbour, high).otherwise(low)
            small_star = with_min_neighbour(large_star, "high", "low").select(
                relinked_node, min_neighbour
            )
            graph = checkpoint(small_star.toDF("high", "low").distinct())
        roots = large_star.select(low.alias("high"), low).distinct()
        return truncate_lineage(
            large_star.select(high, low).union(roots).toDF("node", "component")
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct edges (``source``, ``target``, ``weight``).

    Returns each ``node`` with its ``rank`` and ``incoming`` weight. Ranks start uniform and always
    sum to 1. Rank mass from dangling nodes and damping is redistributed to all nodes as a single
    ``base_rank``, so only the ``inflow`` received along edges is stored.
    """
    edges = truncate_lineage(edges)
    endpoints = edges.select("target", "weight").union(edges.select("source", lit(0)))
    nodes = (
        endpoints.toDF("node", "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("incoming"))
    )
    num_nodes = max(nodes.count(), 1)

    hot_keys = HotKeys.of(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = hot_keys.join(edges, out_weights, "inner", by=["target"]).select(
        "source", "target", (col("weight") / col("outgoing")).alias("share")
    )

    def compute_rank(base_rank: float) -> Column:
        return base_rank + damping * zeroifnull("inflow")

    base_rank, inflows = 1 / num_nodes, transitions.select(
        "source", lit(0.0).alias("inflow")
    ).limit(0)
    # Cache the edges partitioned by the join key and use a shuffle hash join, so they are shuffled
    # only once and never sorted.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        hot_keys.rows // _EDGES_PER_TASK,
    )
    with cached(
        hot_keys.spread(transitions, ["target"]).repartition(
            num_partitions, *hot_keys.join_columns
        )
    ) as partitioned:
        for _ in range(iterations):
            inflows = truncate_lineage(
                partitioned.join(
                    hot_keys.replicated(inflows).hint("shuffle_hash"),
                    hot_keys.join_columns,
                    "left",
                )
                .groupBy("target")
                .agg(F.sum(col("share") * compute_rank(base_rank)))
                .toDF("source", "inflow")
            )
            [total_inflow] = inflows.agg(zeroifnull(F.sum("inflow"))).first()
            base_rank = (1 - damping * total_inflow) / num_nodes
    ranked = nodes.join(inflows.withColumnRenamed("source", "node"), "node", "left")
    return ranked.select("node", compute_rank(base_rank).alias("rank"), "incoming")
