"""Group near-duplicate documents using banded min-max hash LSH, verified on full shingle sets.

A single bucket may hold a third of the corpus, so its candidate pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each set that shares a bucket is compared with one *leader*, the most central set in its buckets.
   If they are similar, it joins the leader's cluster (the ``clan`` column). This resolves most
   near-duplicates in linear time.
3. Only buckets that still span multiple clusters can contain a missing edge. Shingle counts prune
   the sets that only share a passage with the others, also in linear time.
4. The remaining sets are compared across clusters in tiles of bounded size. Each tile emits a
   spanning forest of its matches.
5. The groups are the connected components of all the resulting edges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from postlens.llm.batches import factorize, lengths_to_offsets
from postlens.llm.shingles import MinMaxHash
from postlens.llm.tables import join_narrow, sanitize_text, with_group_aggregates
from postlens.operators.graphs import connected_components
from postlens.operators.skew import salted_join
from postlens.sources.workspace import SaveFn, truncate_lineage, scratch_tables

# Approximate number of shingles per tile side. Each set counts as at least _MIN_WEIGHT shingles.
TILE_SHINGLES = 1 << 19
_MIN_WEIGHT = 256
_SET_KEYS = ["doc_id", "variant"]


def find_near_duplicate_groups(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    min_percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are connected if the shingle sets of their full ``text`` have a Jaccard similarity
    of at least ``min_percent`` (inclusive). ``component_id`` is the smallest id in the connected
    component, and that document is kept. Texts that are null or have no words match nothing. Rows
    with a null id also match nothing, and are kept with a null component. Rows that share an id are
    treated as one document: all of them are returned, in the same component.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch_tables(docs.sparkSession) as save:
        sketched = texts.select("doc_id", hasher.sketch(col("text")).alias("sketch"))
        sketches = save(sketched.select("doc_id", "sketch.*"))
        with_original_id = with_group_aggregates(
            sketches.where(is_matchable),
            "fingerprint",
            "doc_id",
            original=F.min("doc_id"),
        )
        is_duplicate = col("doc_id") != col("original")
        bucket_members = save(
            _find_candidate_buckets(with_original_id.where(~is_duplicate))
        )

        candidates = join_narrow(
            texts.dropna(), save(_select_leaders(bucket_members)), "doc_id", "inner"
        )
        # ``variant`` distinguishes different texts that share an id.
        shingle_cols = {
            "variant": xxhash64("text"),
            "shingles": hasher.shingles(col("text")),
        }
        sets = save(candidates.withColumns(shingle_cols).drop("text"))
        edges = _find_verified_edges(
            bucket_members, sets, min_percent, tile_shingles, save
        )
        edges = edges.union(
            with_original_id.where(is_duplicate).select("doc_id", "original")
        )

        oriented_edges = edges.select(
            greatest("one", "other"), least("one", "other")
        ).toDF("high", "low")
        components = connected_components(oriented_edges.where("high > low")).toDF(
            "doc_id", "least"
        )
        component_id = coalesce("least", "doc_id")
        groups = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return truncate_lineage(groups)


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash(), min_percent: int = 80
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated by non-null id and text."""
    groups = find_near_duplicate_groups(docs, hasher, min_percent).dropna(
        subset="doc_id"
    )
    kept_counts = groups.groupBy("doc_id").agg(count_if("kept").alias("kept_rows"))
    affected_ids = truncate_lineage(kept_counts.where("kept_rows != 1"))
    has_id = col("doc_id").isNotNull()
    unaffected_docs = join_narrow(
        docs.where(has_id), affected_ids, "doc_id", "left_anti"
    )
    repeated_ids = affected_ids.where("kept_rows > 1")
    repeated_docs = join_narrow(docs.where(has_id), repeated_ids, "doc_id", "left_semi")
    deduplicated_docs = repeated_docs.dropDuplicates(["doc_id", "text"])
    return (
        docs.where(~has_id).unionByName(unaffected_docs).unionByName(deduplicated_docs)
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one member, with their ``centrality``.

    Centrality is the total size of those of the document's buckets. It is highest for the text that
    the others were copied from.
    """
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_members = with_group_aggregates(
        members, "bucket", "doc_id", col("size") > 1, size=count("*")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return bucket_members.select("bucket", "doc_id", centrality.alias("centrality"))


def _select_leaders(bucket_members: DataFrame) -> DataFrame:
    rank_key = struct("centrality", "doc_id")
    with_bucket_leader = with_group_aggregates(
        bucket_members, "bucket", "doc_id", best=F.max(rank_key)
    )
    return with_bucket_leader.groupBy("doc_id").agg(
        F.max("best").doc_id.alias("leader")
    )


def _find_verified_edges(
    bucket_members: DataFrame,
    sets: DataFrame,
    min_percent: int,
    tile_shingles: int,
    save: SaveFn,
) -> DataFrame:
    """Return enough edges (``one``, ``other``) to connect all similar sets that share a bucket."""

    def link_tile_clusters(tile: pa.Table) -> pa.Table:
        return _link_clusters(tile, min_percent)

    clusters = save(_assign_clusters(sets, min_percent))
    members = save(
        _with_block_counts(
            _build_neighbourhoods(bucket_members, clusters, save), tile_shingles
        )
    )
    # If all sets outside the home cluster fit in one block, pruning is left to each tile.
    if not (multi_block := members.where("guests > 1")).isEmpty():
        members = members.join(
            _find_isolated_members(multi_block, sets, min_percent),
            ["home", *_SET_KEYS],
            "left_anti",
        )
        members = _with_block_counts(
            save(members.drop("guests", "hosts")), tile_shingles
        )
    tiles = _tiles(members, sets).groupBy("home", "tile")
    cross_cluster_edges = tiles.applyInArrow(
        link_tile_clusters, "one bigint, other bigint"
    )
    return cross_cluster_edges.union(clusters.select("doc_id", "clan"))


def _assign_clusters(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set a cluster id (``clan``): its leader's id if they are similar, else its own."""
    leader_sets = sets.select(
        col("doc_id").alias("leader"), col("shingles").alias("theirs")
    )
    total_size = size("shingles").cast("bigint") + size("theirs")
    overlap = size(array_intersect("shingles", "theirs")).cast("bigint")
    cluster_id = when(
        _meets_jaccard_threshold(overlap, total_size, min_percent), col("leader")
    ).otherwise(col("doc_id"))
    weight = greatest(size("shingles"), lit(_MIN_WEIGHT))
    leader_pairs = salted_join(sets, leader_sets, ["leader"], "inner", ["doc_id"])
    return leader_pairs.select(
        *_SET_KEYS, cluster_id.cast("bigint").alias("clan"), weight.alias("weight")
    )


def _build_neighbourhoods(
    bucket_members: DataFrame, clusters: DataFrame, save: SaveFn
) -> DataFrame:
    """Return the members of multi-cluster buckets, keyed by ``home``.

    A bucket's home cluster is the cluster of its most central member. Similar sets collide in many
    buckets, so merging buckets with the same home cluster avoids repeated comparisons.
    """
    multi_cluster_members = with_group_aggregates(
        save(bucket_members.join(clusters, "doc_id")),
        "bucket",
        "doc_id",
        col("mixed"),
        mixed=F.min("clan") < F.max("clan"),
        home=F.max(struct("centrality", "clan")).clan,
    )
    return multi_cluster_members.select("home", *_SET_KEYS, "clan", "weight").distinct()


def _with_block_counts(neighbourhoods: DataFrame, tile_shingles: int) -> DataFrame:
    """Add the block counts for the home cluster (``hosts``) and the other clusters (``guests``)."""
    is_external = col("clan") != col("home")

    def count_blocks(members: Column) -> Column:
        return ceil(F.sum(when(members, col("weight")).otherwise(0)) / tile_shingles)

    block_counts = {
        "guests": count_blocks(is_external),
        "hosts": count_blocks(~is_external),
    }
    return with_group_aggregates(
        neighbourhoods, "home", "doc_id", col("guests") > 0, **block_counts
    )


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members with too many unique shingles to reach the similarity threshold."""
    set_cols = [*_SET_KEYS, "size"]
    occurrences = members.join(sets, _SET_KEYS).select(
        "home",
        *_SET_KEYS,
        size("shingles").cast("bigint").alias("size"),
        explode("shingles"),
    )
    shingle_counts = occurrences.groupBy("home", "col").agg(
        count("*").alias("uses"), *(F.min(name).alias(name) for name in set_cols)
    )
    unique_counts = shingle_counts.where("uses = 1").groupBy("home", *set_cols).count()
    return unique_counts.where(100 * col("count") > (100 - min_percent) * col("size"))


def _tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition sets into blocks and replicate each block to its tiles (``row``, ``column``).

    Blocks outside the home cluster are numbered first and are the only ones used as rows, so the
    home cluster is never compared with itself, however large it is.
    """
    is_external = col("clan") != col("home")
    external_blocks = col("guests")
    home_blocks = col("hosts")
    doc_hash = xxhash64("doc_id")
    block = when(is_external, pmod(doc_hash, external_blocks)).otherwise(
        external_blocks + pmod(doc_hash, home_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_external, external_blocks + home_blocks).otherwise(external_blocks) - 1,
    )
    replicated = members.join(sets, _SET_KEYS).select(
        "home",
        "clan",
        "shingles",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    row = least("block", "partner")
    column = greatest("block", "partner")
    tile = struct(row.alias("row"), column.alias("column")).alias("tile")
    return replicated.select(
        "home", tile, "clan", "shingles", (col("block") == row).alias("probes")
    )


def _link_clusters(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe set with the rest of its tile and return the edges that merge clusters."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    codes = factorize(pc.list_flatten(tile["shingles"]).to_numpy())
    # Shingles that occur once cannot be in an intersection, so prune sets with too many of them.
    is_shared = np.bincount(codes)[codes] > 1
    shared_sizes = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    is_candidate = 100 * shared_sizes >= min_percent * sizes
    in_probe = np.zeros(len(codes), bool)
    codes = codes[is_shared & np.repeat(is_candidate, sizes)]
    offsets = lengths_to_offsets(shared_sizes[is_candidate])
    sizes = sizes[is_candidate]
    cluster_ids = tile["clan"].to_numpy()[is_candidate]
    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()[is_candidate]):
        probe_codes, probe_cluster = (
            codes[offsets[probe] : offsets[probe + 1]],
            cluster_ids[probe],
        )
        if (cluster_ids == probe_cluster).all():
            break
        in_probe[probe_codes] = True
        overlaps = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64)
        in_probe[probe_codes] = False
        matched_clusters = np.setdiff1d(
            cluster_ids[
                _meets_jaccard_threshold(overlaps, sizes + sizes[probe], min_percent)
            ],
            probe_cluster,
        )
        edges += [(probe_cluster, other) for other in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = probe_cluster
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _meets_jaccard_threshold(overlap, total_size, min_percent: int):
    """Check Jaccard similarity >= ``min_percent`` with integer math. Accepts columns or arrays."""
    return (100 + min_percent) * overlap >= min_percent * total_size
