"""SimHash near-duplicates: a binary-trie self-join over 64-bit fingerprints.

Texts with equal fingerprints are one class, so copies cost nothing beyond the
first. Two fingerprints that differ in at most 3 bits agree in at least one of
their four 16-bit blocks; they meet in the task that holds that block's value.
There the sorted fingerprints are a binary trie, and pairs of its nodes are
followed down together while the bits they differ in stay within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.llm.text import per_text
from wardlake.operators.components import connected_components
from wardlake.sources.scratch import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_BITS = 64
_SHINGLES_AT_ONCE = 1 << 16
# Node pairs followed at once; the rest wait, which bounds memory.
_PAIRS_AT_ONCE = 1 << 16
_FINGERPRINTS_PER_GROUP = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """Bits set in over half of the text's shingle hashes, as a signed 64-bit number.

    Words are split on ASCII white space after lower-casing A-Z. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(words) - shingle_words + 1, 1)
    first, last = starts[:count].tolist(), ends[-count:].tolist()
    votes = np.zeros(_BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], seed) for s, e in
                           zip(first[at:at + _SHINGLES_AT_ONCE], last[at:at + _SHINGLES_AT_ONCE])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > count).view("<i8")[0])


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """Long column with the fingerprint of a text; NULL counts as a text without words."""
    return per_text(lambda value: fingerprint(value, shingle_words, seed), T.LongType())(text)


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its smallest position."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := root[root], root):
            root = further
        labels = root[labels]


def trie_groups(codes: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """Labels of the groups that links among sorted distinct ``codes`` form.

    Two codes link when their first ``shared_bits`` bits agree and at most
    ``max_bits`` of the others differ. A trie node is a range of ``codes``; a node
    pair whose codes are all in one group already is not followed further, so a
    dense cluster does not cost its square.
    """
    labels = np.arange(len(codes))
    breaks = np.concatenate([[0], np.flatnonzero(np.diff(codes >> np.uint64(_BITS - shared_bits))) + 1, [len(codes)]])
    lo, hi = breaks[:-1], breaks[1:]
    many = hi - lo > 1
    start = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(int(many.sum()), dtype=np.int64)])
    waiting = [(shared_bits, start)]
    changes = np.arange(len(codes))  # grows by one wherever the next code has another label
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            waiting.append((depth, pairs[:, _PAIRS_AT_ONCE:]))
            pairs = pairs[:, :_PAIRS_AT_ONCE]
        a_lo, a_hi, b_lo, b_hi, spent = pairs
        settled = ((changes[a_lo] == changes[a_hi - 1]) & (changes[b_lo] == changes[b_hi - 1])
                   & (labels[a_lo] == labels[b_lo]))
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        check = single & ~settled
        a, b = a_lo[check], b_lo[check]
        close = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
        if close.any():
            labels = unite(labels, a[close], b[close])
            changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a_lo, a_hi, b_lo, b_hi, spent = pairs[:, ~settled & ~single]
        if not len(a_lo):
            continue
        bit = np.uint64(1 << (_BITS - 1 - depth))
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
        a_mid = np.clip(np.searchsorted(codes, (codes[a_lo] & above) | bit), a_lo, a_hi)
        b_mid = np.clip(np.searchsorted(codes, (codes[b_lo] & above) | bit), b_lo, b_hi)
        other = a_lo != b_lo  # a node paired with itself has one mixed pair of children, not two
        below = np.concatenate([
            np.stack([a_lo, a_mid, b_lo, b_mid, spent]), np.stack([a_mid, a_hi, b_mid, b_hi, spent]),
            np.stack([a_lo, a_mid, b_mid, b_hi, spent + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, spent + 1])[:, other]], axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        if alive.any():
            waiting.append((depth + 1, below[:, alive]))
    return labels


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect every two distinct fingerprints within ``max_bits``, directly
    or through others."""
    blocks = max_bits + 1
    width = _BITS // blocks
    count = prints.count()
    groups = int(min(max(16, count // _FINGERPRINTS_PER_GROUP), 1 << min(width, 16)))
    turned = prints.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "fingerprint").select(
        "block", "fingerprint", F.expr(f"shiftleft(fingerprint, block * {width}) | "
                                       f"shiftrightunsigned(fingerprint, {_BITS} - block * {width})").alias("_turned"))
    turned = turned.withColumn("code", F.when(F.col("block") == 0, F.col("fingerprint")).otherwise(F.col("_turned")))
    grouped = turned.select("block", "code", F.pmod(F.hash(F.shiftrightunsigned("code", _BITS - width)),
                                                    F.lit(groups)).alias("part"))

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        codes = np.sort(table["code"].to_numpy().view(np.uint64))
        labels = trie_groups(codes, width, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(codes)))
        turn = np.uint64(key[0].as_py() * width)

        def back(values: np.ndarray) -> np.ndarray:
            if not turn:
                return values.view(np.int64)
            return ((values >> turn) | (values << (np.uint64(_BITS) - turn))).view(np.int64)
        return pa.table({"a": back(codes[linked]), "b": back(codes[labels[linked]])})

    return grouped.groupBy("block", "part").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, seed: int = HASH_SEED) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id), one row per row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits link their documents;
    ``component`` is the same fingerprint for all documents of a group and no others.
    ``component_id`` is the smallest id that a document reaches through links, its
    own included (NULL where no document of the group has an id). ``text_hash``
    tells apart rows that share an id. Texts without words have fingerprint 0 and
    link like any other. Other columns of ``docs`` are left out.
    """
    prints = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        simhash(text_col, shingle_words, seed).alias("fingerprint")))
    classes = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(_links(classes.select("fingerprint"), max_bits))
    joined = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy(F.col("component").alias("_group")).agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, F.col("component") == F.col("_group")).select(
        F.col("fingerprint").alias("_print"), "component", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns are kept. Of repeated rows one stays; of a group in which no
    document has an id, the one with the smallest hash of its text stays.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    texts = docs.withColumn("_text_hash", F.xxhash64(text_col))
    # Of rows that share the smallest id, the one with the smallest text hash stands for the group.
    chosen = groups.filter("doc_id <=> component_id").groupBy("component", "component_id").agg(
        F.min("text_hash").alias("_hash"))
    return texts.join(chosen, texts[id_col].eqNullSafe(chosen["component_id"]) & (texts["_text_hash"] == chosen["_hash"]),
                      "left_semi").dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
