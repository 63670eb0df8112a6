"""A Merkle manifest of a table: one digest vouches for every row.

The rows of a group, for example a source, are the leaves of a tree in which every 16
neighbours become the digest of their digests; the groups' top digests form one more
tree. The trees are worked out by time-forward processing. Nodes are visited in the
order of their labels, children first, and a priority queue hands every digest to the
parent it is addressed to. A second sweep in reverse order hands each node's proof down
to its children. A task holds the subtree above 4,096 nodes at most; what leaves it
goes through Spark's shuffle, which is the part of the queue that lies on disk.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.operators.sequence import with_dense_ids
from wardlake.sources.scratch import reliable_checkpoint

FANOUT = 16
_BLOCK_LEVELS = 3
_BLOCK = FANOUT ** _BLOCK_LEVELS

_NODES = ("tree", "position", "size", "digest")


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of some columns of a row, in lower-case hex.

    Each value goes in as its number of UTF-8 bytes, a colon and the value as text, and
    NULL as a hyphen, so that no two rows with different values look alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest leads to when it is put in its place among a proof's siblings."""
    steps = F.col(proof) if isinstance(proof, str) else proof
    start = F.col(leaf) if isinstance(leaf, str) else leaf

    def parent(digest: Column, step: Column) -> Column:
        before = step["place"] * 64
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), digest,
                               F.substring(step["siblings"], before + 1, F.length(step["siblings"]))), 256)
    return F.aggregate(steps, start, parent)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["siblings"]), ""), 256)


def _level_starts(leaves: int, size: int) -> list[int]:
    """Labels at which the levels of a block begin, and the number of its nodes.

    A tree of ``size`` nodes is complete once one is left, so low trees have fewer levels.
    """
    starts = [0, leaves]
    while size > 1 and len(starts) < _BLOCK_LEVELS + 2:
        leaves, size = -(-leaves // FANOUT), -(-size // FANOUT)
        starts.append(starts[-1] + leaves)
    return starts


def sweep_up(digests: list[str], size: int) -> tuple[list[str], list[int]]:
    """The digests of all nodes of a block in label order, with each node's parent (-1 for the top)."""
    starts = _level_starts(len(digests), size)
    nodes, parents, queue = list(digests), [], []
    for level, (first, after) in enumerate(zip(starts, starts[1:])):
        for label in range(first, after):
            if level:
                children = []
                while queue and queue[0][0] == label:
                    children.append(heapq.heappop(queue)[2])
                nodes.append(hashlib.sha256("".join(children).encode()).hexdigest())
            parents.append(after + (label - first) // FANOUT if level + 2 < len(starts) else -1)
            if parents[label] >= 0:
                heapq.heappush(queue, (parents[label], label, nodes[label]))
    return nodes, parents


def sweep_down(nodes: list[str], parents: list[int], leaves: int, above: list[tuple[int, str]]) -> list[list]:
    """The proof of each of a block's leaves, given the proof of the block's top node."""
    runs: dict[int, list[int]] = {}
    for label, parent in enumerate(parents):
        runs.setdefault(parent, []).append(label)
    queue = [(-(len(nodes) - 1), above)]
    proofs: list[list] = [[]] * leaves
    while queue:
        label, proof = heapq.heappop(queue)
        if -label < leaves:
            proofs[-label] = proof
            continue
        run = runs[-label]
        joined = "".join(nodes[child] for child in run)
        for place, child in enumerate(run):
            siblings = joined[:64 * place] + joined[64 * (place + 1):]
            heapq.heappush(queue, (-child, [(place, siblings), *proof]))
    return proofs


def _climb(nodes: DataFrame) -> DataFrame:
    """The top nodes of all blocks of ``nodes``: the nodes of the next round."""
    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        digests, _ = sweep_up(block["digest"].to_pylist(), size)
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [-(-size // _BLOCK)],
                         "digest": [digests[-1]]})
    return nodes.select(*_NODES, F.floor(F.col("position") / _BLOCK).alias("block")).groupBy("tree", "block").applyInArrow(
        top, "tree long, position long, size long, digest string")


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds ``subroot`` and ``proof`` to ``nodes``, given both for the nodes one round above.

    What a block's top node receives travels as one more row of the block, not with every node.
    """
    messages = above.select("tree", F.col("position").alias("block"), "subroot", "proof")
    rows = nodes.withColumn("block", F.floor(F.col("position") / _BLOCK)).unionByName(messages, allowMissingColumns=True)
    kept = nodes.columns
    schema = T.StructType([*nodes.schema.fields, messages.schema["subroot"], messages.schema["proof"]])

    def deliver(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")  # the message has no position and comes last
        message, leaves = block.slice(len(block) - 1).to_pylist()[0], block.slice(0, len(block) - 1)
        digests, parents = sweep_up(leaves["digest"].to_pylist(), leaves["size"][0].as_py())
        proofs = sweep_down(digests, parents, len(leaves), [(s["place"], s["siblings"]) for s in message["proof"]])
        places = pa.array([place for proof in proofs for place, _ in proof], pa.int32())
        siblings = pa.array([others for proof in proofs for _, others in proof], pa.string())
        steps = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32()),
            pa.StructArray.from_arrays([places, siblings], names=["place", "siblings"]))
        columns = [*(leaves[c] for c in kept), pa.array([message["subroot"]] * len(leaves), pa.string()), steps]
        return pa.table(columns, names=schema.names)
    return rows.groupBy("tree", "block").applyInArrow(deliver, schema)


def _rounds(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round after round, until each tree has a single node."""
    rounds = [nodes]
    while len(rounds) == 1 or largest > 1:
        rounds.append(reliable_checkpoint(_climb(rounds[-1])))
        largest = -(-largest // _BLOCK)
    return rounds


def merkle_manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id",
                    leaf_col: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to a table that has a digest of each row in ``leaf_col``.

    A group's leaves are in the order of ``id_col`` (NULL first, equal ids by digest). Every
    16 neighbours, the last ones fewer, become the SHA-256 of their joined hex digests, until
    one is left: the group's ``subroot``. The subroots, in byte order of their groups with NULL
    first, lead to ``root`` in the same way. ``proof`` lists, from the leaf upwards, the digests
    beside the leaf's own path and its place among them; ``fold_proof`` checks it.

    All columns are kept, apart from earlier ones with the names added here. An empty table
    stays empty. Every row is a leaf, repeated ones too.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = reliable_checkpoint(leaves.select(
        F.struct(*kept).alias("row"), F.col(group_col).alias("group"), F.col(id_col).alias("id"),
        F.col(leaf_col).alias("digest")))
    numbered = with_dense_ids(rows, "number", ["group", "id", "digest"])
    trees = reliable_checkpoint(numbered.groupBy(F.col("group").alias("_group")).agg(
        F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")))
    nodes = numbered.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("position"), "size", "digest", "row")
    count, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    rounds = _rounds(nodes, largest or 0)
    # The groups' tops, in the order of the groups, are the leaves of the last tree.
    tops = with_dense_ids(rounds[-1].select(F.col("tree").alias("group_tree"), "digest"), "number", ["group_tree"]).select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("position"), F.lit(count).alias("size"),
        "digest", "group_tree")
    top_rounds = _rounds(tops, count)
    root = top_rounds[-1].select("digest").first()
    above = top_rounds[-1].withColumn("subroot", F.lit(None).cast("string")).withColumn(
        "proof", F.array().cast("array<struct<place: int, siblings: string>>"))
    for level in reversed(top_rounds[:-1]):
        above = _descend(level, above)
    above = above.select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("position"),
                         F.col("digest").alias("subroot"), "proof")
    for level in reversed(rounds[:-1]):
        above = _descend(level, above)
    return above.select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "proof")
