"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, and each segment's value names a cell that holds all codes
with that value. A query first visits its own cell of every segment, then those one bit
away, and so on. Once all cells within r bits were visited, a code not seen yet differs in
at least r + 1 bits of each segment, so a query is done as soon as its k-th best distance
is below that sum. Segments have about as many bits as the table needs for cells of equal
size: the larger the table, the smaller the share of it that a query has to visit. Cells
are groups of a shuffle, one per radius.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint

_WORD = 64
CODES_PER_CELL = 1 << 12
# Cells with more codes than this are split, so that one common value does not end in one task.
_LARGEST_CELL = 1 << 15
_DISTANCES_AT_ONCE = 1 << 22


def sign_code(vector: str | Column) -> Column:
    """Code whose bit i says that component i is positive, as an array of 64-bit words.

    Vectors may have any length. NULL vectors have no code (NULL); NULL components count as
    not positive."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bits = F.transform(vector, lambda x: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))

    def word(start: Column) -> Column:
        return F.aggregate(F.reverse(F.slice(bits, start, _WORD)), F.expr("0L"),
                           lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    starts = F.when(F.size(vector) > 0, F.sequence(F.lit(1), F.size(vector), F.lit(_WORD)))
    return F.when(vector.isNotNull(), F.coalesce(F.transform(starts, word), F.array(F.expr("0L"))))


def _segments(codes: DataFrame, rows: int) -> tuple[int, list[tuple[int, int]]]:
    """Bits per segment, and the word and first bit of each, over bits in which the codes differ."""
    width = max(0, (rows // CODES_PER_CELL).bit_length())
    words = codes.select(F.posexplode("code").alias("word", "bits")).groupBy("word").agg(
        F.bit_or("bits").alias("some"), F.bit_and("bits").alias("all")).collect()
    if not width:
        return 0, [(0, 0)]
    found = [(r.word, start) for r in sorted(words)
             for start in range(0, ((r.some ^ r.all) % (1 << _WORD)).bit_length() - width + 1, width)]
    return (width, found) if found else (0, [(0, 0)])


def _cells(code: str, width: int, segments: list[tuple[int, int]], masks: list[int]) -> Column:
    """(segment, value) of the cells whose value differs from the code's by one of ``masks``."""
    def cells(segment: int, word: int, start: int) -> Column:
        bits = F.shiftrightunsigned(F.coalesce(F.get(code, F.lit(word)), F.expr("0L")), start)
        value = bits.bitwiseAND(F.lit((1 << width) - 1))
        return F.transform(F.array(*map(F.lit, masks)).cast("array<long>"), lambda mask: F.struct(
            F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value")))
    return F.flatten(F.array(*(cells(number, *place) for number, place in enumerate(segments))))


def _matrix(column: pa.ChunkedArray, words: int) -> np.ndarray:
    """Codes as rows of a matrix; shorter ones end in zeros."""
    matrix = np.zeros((len(column), words), dtype=np.int64)
    for row, code in zip(matrix, column.to_pylist()):
        row[:len(code)] = code
    return matrix.view(np.uint64)


def nearest_in_cell(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k codes nearest to each query, ties by the smaller id; one row per query."""
    order = np.argsort(ids, kind="stable")
    codes, ids = codes[order], ids[order]
    k = min(k, len(ids))
    near = np.empty((len(queries), k), dtype=np.int64)
    step = max(1, _DISTANCES_AT_ONCE // max(codes.size, 1))
    for first in range(0, len(queries), step):
        apart = np.bitwise_count(codes[None] ^ queries[first:first + step, None]).sum(axis=2, dtype=np.int64)
        keys = apart * len(ids) + np.arange(len(ids))  # the place among sorted ids settles ties
        near[first:first + step] = np.sort(np.partition(keys, k - 1, axis=1)[:, :k], axis=1)
    return ids[near % max(len(ids), 1)], near // max(len(ids), 1)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id",
                  code_col: str = "code") -> DataFrame:
    """(query_id, rank, neighbor_id, distance): the ``k`` rows nearest to each query.

    Codes are arrays of 64-bit words, as ``sign_code`` makes them; a shorter one counts as
    ending in zeros. Distances are Hamming distances, exact; ties go to the smaller id. A
    query that is itself among ``rows`` finds itself. Rows and queries without a code or id
    take no part, and with fewer than ``k`` rows all are returned. Rows with equal codes are
    indexed up to ``k`` times and equal query codes are searched once, so neither
    multiplies the work. Ids are whole numbers; other columns are left out.
    """
    coded = rows.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
    asked = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(code_col).alias("query")).dropna()
    same = Window.partitionBy("code").orderBy("id")
    indexed = reliable_checkpoint(
        coded.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k).drop("_n"))
    count = indexed.count()
    words = max(1, *(df.agg(F.max(F.size(c))).first()[0] or 0 for df, c in ((indexed, "code"), (asked, "query"))))
    width, segments = _segments(indexed, count)
    cells = indexed.withColumn("cell", F.explode(_cells("code", width, segments, [0])))
    large = reliable_checkpoint(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > _LARGEST_CELL).select(F.col("cell").alias("_cell"), F.ceil(F.col("n") / _LARGEST_CELL).alias("splits")))

    def split(df: DataFrame, share: Column) -> DataFrame:
        splits = F.coalesce("splits", F.lit(1).cast("long"))
        return df.join(large, F.col("cell") == F.col("_cell"), "left").withColumn("splits", splits).withColumn(
            "split", share).drop("_cell", "splits")
    index = split(cells, F.pmod(F.xxhash64("code"), F.col("splits")))

    def search(codes: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, distances = np.empty((0, 0), dtype=np.int64), np.empty((0, 0), dtype=np.int64)
        if len(codes) and len(wanted):
            ids, distances = nearest_in_cell(_matrix(codes["code"], words), codes["id"].to_numpy(),
                                             _matrix(wanted["query"], words), k)
        # What is farther than the k-th best of the earlier radii can't be among the nearest.
        near = distances <= wanted["bound"].to_numpy()[:len(ids), None]
        return pa.table({"query": wanted["query"].take(pa.array(np.nonzero(near)[0])), "neighbor_id": ids[near],
                         "distance": distances[near]})

    waiting = reliable_checkpoint(asked.select("query", F.lit(words * _WORD).cast("long").alias("bound")).distinct())
    ranked = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    best = None
    for radius in range(width + 1):
        masks = [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(width), radius)]
        visits = split(waiting.withColumn("cell", F.explode(_cells("query", width, segments, masks))),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)))
        found = index.groupBy("cell", "split").cogroup(visits.groupBy("cell", "split")).applyInArrow(
            search, "query array<long>, neighbor_id long, distance long")
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = reliable_checkpoint(found.distinct().withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k))
        if radius == width:
            break
        covered = len(segments) * (radius + 1) - 1
        last = best.filter(F.col("rank") == min(k, count)).select("query", F.col("distance").alias("_last"))
        waiting = reliable_checkpoint(waiting.join(last, "query", "left").select(
            "query", F.coalesce("_last", "bound").alias("bound"), "_last").filter(
            F.col("_last").isNull() | (F.col("_last") > covered)).drop("_last"))
        if waiting.isEmpty():
            break
    return asked.join(best, "query").select("query_id", "rank", "neighbor_id", "distance")
