"""Connected components of a link table, for record linking and duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    near = _both_ways(links)
    least = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return near.join(least, F.col("a") == F.col("node")).filter(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    others = links.join(least, F.col("a") == F.col("node")).filter(F.col("b") != F.col("least")).select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return own.unionByName(others).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    Large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond") alternate until every node points at the smallest node
    of its component. The number of rounds grows with the logarithm of the longest
    chain, and no step gathers a node's neighbours in one place. Links from a node
    to itself or to NULL are ignored. Each round is checkpointed; the driver sees
    one row per round.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"),
                         F.col(b).alias("_b")).filter("_a != _b").select("a", "b").distinct()
    links = reliable_checkpoint(links)
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = reliable_checkpoint(_small_star(_large_star(links)))
