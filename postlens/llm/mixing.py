"""Mix sources according to target weights, using only DataFrame functions.

Each source is randomly ordered, repeated until it reaches its target, and split into blocks.
The exact block quotas are then propagated down a binary tree over the output shards: each node
splits its quotas between its children with a multivariate hypergeometric draw. This gives the same
distribution as a global shuffle of all blocks, while only counts need to be processed together.
Finally, each shard takes its own range of every source's permuted blocks and shuffles them locally.

All randomness comes from hashing the seed and the data, so reruns and task retries are
deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postlens.llm.tables import sanitize_text, temp_column_name
from postlens.operators.sequences import Sequences, exclusive_prefix_sum
from postlens.operators.skew import join_dimension
from postlens.session import get_shuffle_partitions
from postlens.sources.workspace import truncate_lineage, scratch_tables, materialize

# Sources are hashed into pools, and each tree node stores one quota per pool, which bounds the
# node size. Sources that share a pool are mixed by the permutation of that pool's blocks.
POOLS = 4096
_LEVELS_PER_STAGE = 6
_WIDE_DECIMAL = "decimal(38, 0)"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``: the full text's word count, 0 if null or empty."""
    size = regexp_count(sanitize_text("text"), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sizes = docs.select("doc_id", col("source").cast("string"), size.alias("size"))
    return materialize(sizes, "sizes")


def assign_round_robin_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources = sizes.select(
        "source", isnull("source").alias("last"), lit(0).alias("all")
    )
    ordered = Sequences.of(sources.distinct(), ["all"], ["last", "source"])
    weight = get(lit(list(cycle)), (col("rank") % len(cycle)).cast("int"))
    return ordered.scan(rank=exclusive_prefix_sum(lit(1))).rows.select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return the ``source_size`` and ``target`` of each ``source``, in words.

    The fraction ``share`` of all words is allocated in proportion to the weights. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Null
    is treated as a regular source. Sources without a positive weight get a target of 0, and
    multiple weights for the same source are summed.
    """
    weight = col("weight")
    max_target = max_epochs * col("source_size")
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", weight.cast("double")), allowMissingColumns=True
    )
    sources = truncate_lineage(
        sizes_and_weights.groupBy("source").agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.sum(weight), lit(0.0)).alias("weight"),
        )
    )
    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= words_per_weight * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        [next_words_per_weight] = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(max_target.cast("double"), words_per_weight * weight)
    return sources.select("source", "source_size", target.alias("target"))


@dataclass(frozen=True)
class ShardingConfig:
    """Approximate block and shard sizes in words, the minimum shard count and the random seed."""

    block_words: int = 1 << 12
    shard_words: int = 1 << 21
    min_shards: int = 64
    seed: int = 0


def plan_mix(
    sizes: DataFrame, targets: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return one row per document occurrence: doc_id, source, epoch, shard and position in shard.

    Documents are never split, so a source misses its target by at most half a document, and the
    occurrence counts of its documents differ by at most one. Documents without words are never
    sampled. Rows with the same id and source (compared null-safely) are treated as one document
    with their combined size.
    """
    quota = ceil(col("target") / sharding.block_words)
    pool_window = Window.partitionBy("pool").orderBy("source")
    pool = pmod(xxhash64("source"), lit(POOLS))
    pooled_targets = targets.withColumns({"pool": pool, "quota": quota}).where(
        "quota > 0"
    )
    quotas = truncate_lineage(
        pooled_targets.withColumn("first_block", F.sum(quota).over(pool_window) - quota)
    )
    with scratch_tables(sizes.sparkSession) as save:
        pools = quotas.groupBy("pool").agg(F.sum("quota").alias("quota"))
        shard_blocks = _map_draws_to_blocks(
            split_quotas(pools, sharding), sharding.seed
        )
        occurrences = _assign_blocks(sizes, quotas, sharding).join(
            save(shard_blocks), ["pool", "block"]
        )
        sort_key = xxhash64("doc_id", "epoch", "shard", lit(sharding.seed))
        shard_window = Window.partitionBy("shard").orderBy(
            sort_key, "doc_id", "source", "epoch"
        )
        position = (row_number().over(shard_window) - 1).alias("position")
        return truncate_lineage(
            occurrences.select("doc_id", "source", "epoch", "shard", position)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: ``docs`` with epoch, shard and position, sorted within each shard."""
    key_col = temp_column_name()
    plan_cols = ["epoch", "shard", "position"]
    occurrences = plan.groupBy(_document_key().alias(key_col)).agg(
        collect_list(struct(*plan_cols)).alias("epoch")
    )
    keyed_docs = docs.drop(*plan_cols).withColumn(key_col, _document_key())
    mixed = keyed_docs.join(occurrences.hint("shuffle_hash"), key_col).withColumn(
        key_col, explode("epoch")
    )
    mixed = mixed.withColumns({name: col(key_col)[name] for name in plan_cols}).drop(
        key_col
    )
    partitioned = mixed.repartitionById(
        get_shuffle_partitions(docs.sparkSession), col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "position")


def build_mix_report(
    sizes: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return ``sizes`` with each row's source size and target, words ``taken`` and ``shards``."""
    doc_shards = plan.groupBy(_document_key().alias("document")).agg(
        collect_list("shard").alias("shards")
    )
    sizes_with_shards = sizes.withColumn("document", _document_key()).join(
        doc_shards, "document", "left"
    )
    shards = sort_array(coalesce("shards", array()))
    sampled_words = (col("size") * F.size(shards)).alias("taken")
    return _join_source(sizes_with_shards, targets).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        shards.alias("shards"),
    )


def split_quotas(pools: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Split each pool's ``quota`` across shards, as ranges of ``count`` draws starting at ``first``.

    Shard totals differ by at most one block.
    """
    [num_blocks] = pools.agg(zeroifnull(F.sum("quota"))).first()
    num_shards = max(
        sharding.min_shards,
        -(-num_blocks * sharding.block_words // sharding.shard_words),
    )
    low = col("low")
    high = col("high")
    shares = col("shares")
    mid = shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        return shard * (num_blocks // num_shards) + least(
            shard, lit(num_blocks % num_shards)
        )

    def allocate_share(acc: Column, share: Column) -> Column:
        seed = xxhash64(low, high, share.pool, lit(sharding.seed))
        num_drawn = sample_hypergeometric(
            acc.blocks, share["count"], element_at(acc.room, -1), seed
        )
        capacities = array_append(acc.room, element_at(acc.room, -1) - num_drawn)
        return _make_struct(blocks=acc.blocks - share["count"], room=capacities)

    def left_count(pool_index: Column) -> Column:
        return col("room")[pool_index] - col("room")[pool_index + 1]

    def left_share(share: Column, pool_index: Column) -> Column:
        return share.withField("count", left_count(pool_index))

    def right_share(share: Column, pool_index: Column) -> Column:
        shifted = share.withField("first", share["first"] + left_count(pool_index))
        return shifted.withField("count", share["count"] - left_count(pool_index))

    # ``room`` holds the left child's remaining capacity before each pool and after the last one.
    initial_state = _make_struct(
        blocks=block_offset(high) - block_offset(low),
        room=array(block_offset(mid) - block_offset(low)),
    )
    capacities = aggregate(shares, initial_state, allocate_share).room
    children = array(
        _make_struct(low=low, high=mid, shares=transform(shares, left_share)),
        _make_struct(low=mid, high=high, shares=transform(shares, right_share)),
    )
    root_share = _make_struct(
        pool=col("pool"), quota=col("quota"), first=_to_bigint(0), count=col("quota")
    )
    nodes = pools.agg(sort_array(collect_list(root_share)).alias("shares"))
    nodes = nodes.withColumns({"low": _to_bigint(0), "high": _to_bigint(num_shards)})
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("room", capacities)
            .select(inline(children))
            .where(low < high)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                pools.sparkSession.sparkContext.defaultParallelism, low
            )
    return nodes.select(low.alias("shard"), inline(shares)).where(col("count") > 0)


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, of which ``successes`` count as a success. Iterates over the
    possible counts, derives each probability from the previous one, and selects a count by weighted
    reservoir sampling. Tails below the resolution of a 53-bit random number are truncated.
    """
    success_rate = successes / greatest(total, lit(1))
    mean = draws * success_rate
    max_deviation = 12 + 9 * sqrt(
        mean * (1 - success_rate) * (total - draws) / greatest(total - 1, lit(1))
    )
    min_count = greatest(
        _to_bigint(0), draws + successes - total, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(acc: Column, count: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(seed, count), 11) / float(2**53)
        cumulative_weight = acc.seen + acc.weight
        remaining_failures = total - successes - draws + count
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (remaining_failures + 1)
        )
        selected = when(uniform * cumulative_weight < acc.weight, count).otherwise(
            acc.pick
        )
        return _make_struct(
            weight=acc.weight * pmf_ratio, seen=cumulative_weight, pick=selected
        )

    initial_state = _make_struct(weight=lit(1.0), seen=lit(0.0), pick=min_count)
    return aggregate(
        sequence(min_count, max_count), initial_state, update_reservoir
    ).pick


def _map_draws_to_blocks(shares: DataFrame, seed: int) -> DataFrame:
    """Map draws to blocks with an affine permutation whose stride is a prime above any quota."""
    draw = explode(sequence("first", col("first") + col("count") - 1))
    affine_value = col("draw").cast(_WIDE_DECIMAL) * (2**61 - 1) + xxhash64(
        "pool", lit(seed)
    )
    block = pmod(affine_value, col("quota")).cast("bigint")
    return shares.withColumn("draw", draw).select("shard", "pool", block.alias("block"))


def _assign_blocks(
    sizes: DataFrame, quotas: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Assign document occurrences to blocks by midpoint, keeping midpoints below the target."""
    docs = (
        sizes.where("size > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    sort_key = xxhash64("doc_id", lit(sharding.seed))
    docs = docs.withColumns({"stream": struct("source"), "lot": sort_key})
    with_offsets = Sequences.of(docs, ["stream"], ["lot", "doc_id"]).scan(
        at=exclusive_prefix_sum(col("size"))
    )
    epochs = sequence(lit(0), floor(col("target") / col("source_size")).cast("int"))
    midpoint = col("epoch") * col("source_size") + col("at") + col("size") / 2
    block = col("first_block") + floor(midpoint / sharding.block_words)
    occurrences = _join_source(with_offsets.rows, quotas).withColumn(
        "epoch", explode(epochs)
    )
    sampled = occurrences.where(midpoint < col("target"))
    return sampled.select("doc_id", "source", "epoch", "pool", block.alias("block"))


def _join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    join_key = struct("source")
    keyed_sources = sources.withColumn("stream", join_key).drop("source")
    return join_dimension(
        rows.withColumn("stream", join_key),
        keyed_sources,
        "stream",
        "inner",
        ["doc_id"],
    )


def _document_key() -> Column:
    """Build a null-safe join key: structs compare equal even when their fields are null."""
    return _make_struct(doc_id=col("doc_id"), source=col("source").cast("string"))


def _make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _to_bigint(value: int) -> Column:
    return lit(value).cast("bigint")
