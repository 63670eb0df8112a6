"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source gets a quota of words, cut into blocks. The blocks of all sources are
dealt to output shards by halving: at each node of a binary tree a random half of
the node's blocks goes left, which fixes exactly how many blocks of each source a
shard receives. A source's documents are put in a random order once; its shards
then take consecutive, disjoint blocks of that order, and each shard is shuffled
on its own. Only DataFrame functions are used, and every draw is a hash of the
seed, so a rerun gives the same mix on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 16
BLOCKS_PER_SHARD = 64
WORD = r"[^\x20\x09-\x0D]+"

# A source's random order is summed up in this many slices, so that no task has to
# walk through a whole source.
_SLICE_BITS = 10
# The plan has one row per source; with more sources than this it is joined, not broadcast.
_BROADCAST_SOURCES = 1000


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``, the words to take from each source, to (source, source_size).

    The sources, in code-point order with NULL last, have the weights in turn and
    share the sum of all sizes. A target stops at ``max_repeats`` times its source's
    size, and what is left over is shared by weight among the others. With the
    sources sorted by how soon they fill up, the level at which the others stand
    follows from running sums.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return level.withColumn("target", F.least("cap", F.max(fits).over(everything) * F.col("weight"))).select(
        "source", "source_size", "target")


def split_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, source, blocks) from (source, blocks): how many blocks of each source every shard gets.

    ``shards`` must be a power of two. The number of blocks is set by the caller
    and does not grow with the data.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError(f"the number of shards must be a power of two, not {shards}")
    quotas = blocks.select(F.lit(0).alias("shard"), "source", "blocks")
    for level in range(shards.bit_length() - 1):
        drawn = quotas.filter("blocks > 0").select(
            "shard", "source", F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("block"))
        lot = F.xxhash64(F.lit(seed), F.lit(level), "shard", "source", "block")
        node = Window.partitionBy("shard")
        left = F.row_number().over(node.orderBy(lot, "source", "block")) * 2 <= F.count(F.lit(1)).over(node)
        quotas = drawn.withColumn("shard", F.col("shard") * 2 + F.when(left, 0).otherwise(1)).groupBy(
            "shard", "source").agg(F.count(F.lit(1)).cast("int").alias("blocks"))
    return quotas


def _mixing_plan(slices: DataFrame, weights: Sequence[float], max_repeats: int, shards: int,
                 blocks_per_shard: int, seed: int) -> DataFrame:
    """One row per source: its target, where each slice of its order begins, and each block's shard."""
    offsets = slices.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.map_from_entries(F.collect_list(F.struct("slice", "words"))).alias("_w"))
    upto = F.transform(F.sequence(F.lit(0), F.lit((1 << _SLICE_BITS) - 1)),
                       lambda i: F.coalesce(F.element_at("_w", i), F.lit(0).cast("long")))
    # Running sums: each slice begins where the one before it ends.
    begins = F.aggregate(upto, F.array(F.lit(0).cast("long")),
                         lambda sums, words: F.concat(sums, F.array(F.element_at(sums, -1) + words)))
    targets = source_targets(offsets.select("source", "source_size"), weights, max_repeats)
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.col("target") / F.greatest(F.sum("target").over(total), F.lit(1.0))
    targets = reliable_checkpoint(targets.withColumn(
        "blocks", F.greatest(F.round(share * shards * blocks_per_shard), F.lit(1)).cast("int")))
    dealt = split_blocks(targets.select("source", "blocks"), shards, seed).groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("shard", "blocks"))).alias("_dealt"))
    shard_of = F.flatten(F.transform("_dealt", lambda d: F.array_repeat(d["shard"], d["blocks"])))
    begun = offsets.select(F.col("source").alias("_s1"), begins.alias("slice_begins"))
    dealt = dealt.select(F.col("source").alias("_s2"), shard_of.alias("block_shards"))
    return targets.join(begun, F.col("source").eqNullSafe(F.col("_s1"))).join(
        dealt, F.col("source").eqNullSafe(F.col("_s2"))).drop("_s1", "_s2")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS,
                blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = 17, out: str = "mix") -> DataFrame:
    """Adds the struct column ``out`` that says what the mix takes from each document.

    Its fields: ``size``, the document's words; ``source_size``; ``target``, the
    words wanted from its source; ``taken``, the words the mix takes from it,
    repeats counted; and ``placements``, one entry per repeat with its ``shard``,
    the sort key ``place`` that shuffles the shard, and its ``words``. A source's
    taken words equal its target, rounded: the document at the end of a quota may
    be taken in part.

    Documents without words (NULL or empty text) are never placed. NULL is a source
    of its own. Repeated rows are drawn one by one. Other columns are kept, apart
    from an earlier column named ``out``.
    """
    order = F.xxhash64(F.lit(seed), id_col, text_col)
    sized = docs.withColumn(out, F.struct(
        word_count(text_col).alias("size"), F.col(source_col).alias("source"), order.alias("order"),
        F.shiftrightunsigned(order, 64 - _SLICE_BITS).cast("int").alias("slice")))
    slices = reliable_checkpoint(sized.groupBy(
        F.col(f"{out}.source").alias("source"), F.col(f"{out}.slice").alias("slice")).agg(
        F.sum(f"{out}.size").alias("words")))
    plan = reliable_checkpoint(_mixing_plan(slices, weights, max_repeats, shards, blocks_per_shard, seed))
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    if plan.count() <= _BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    earlier = Window.partitionBy(f"{out}.source", f"{out}.slice").orderBy(f"{out}.order").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("_before", F.coalesce(F.sum(f"{out}.size").over(earlier), F.lit(0))).join(
        plan, F.col(f"{out}.source").eqNullSafe(F.col("_plan.source")))
    size, quota = F.col(f"{out}.size"), F.round("_plan.target").cast("long")
    begin = F.element_at("_plan.slice_begins", F.col(f"{out}.slice") + 1) + F.col("_before")

    def repeat(number: Column) -> Column:
        at = number * F.col("_plan.source_size") + begin
        # A source without words has the target 0, so it has no blocks and takes nothing.
        block = F.least(F.floor(F.try_divide(at * F.col("_plan.blocks"), F.col("_plan.target"))).cast("int") + 1,
                        F.size("_plan.block_shards"))
        return F.struct(F.get("_plan.block_shards", block - 1).alias("shard"),
                        F.xxhash64(F.col(f"{out}.order"), number).alias("place"),
                        F.least(size, quota - at).alias("words"))

    repeats = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), repeat), lambda r: r["words"] > 0)
    mixed = placed.withColumn("_placements", repeats)
    taken = F.aggregate("_placements", F.lit(0).cast("long"), lambda words, r: words + r["words"])
    return mixed.withColumn(out, F.struct(
        size.alias("size"), F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
        taken.alias("taken"), F.col("_placements").alias("placements"))).drop("_before", "_plan", "_placements")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents, repeated as often as the mix takes them, shard by shard
    in shuffled order. A document taken in part is left out if less than half of it was taken.
    Takes the options of ``mix_sources`` and returns the columns of ``docs``."""
    mixed = mix_sources(docs, out="_mix", **options)
    drawn = mixed.withColumn("_draw", F.explode(F.filter(
        "_mix.placements", lambda r: r["words"] * 2 >= F.col("_mix.size"))))
    return drawn.repartition("_draw.shard", F.shiftrightunsigned("_draw.place", 58)).sortWithinPartitions(
        "_draw.shard", "_draw.place").select(*docs.columns)
