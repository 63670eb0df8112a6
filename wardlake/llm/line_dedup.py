"""Line deduplication by an exact set-similarity join.

Two lines match when they have the same tokens but for a few: when the sets of their
tokens have a Jaccard similarity of at least 0.8. Of matching lines the earliest stays.
The tokens of a line of 5 to 60 words are its words. Long texts share most words by
chance, so the tokens of a line of 49 words or more are its five-word shingles. Lines of
49 to 60 words have a set of each kind and match by either, so that a changed, added or
lost word never hides a match. Lines of one to four words match when their words are
equal.

Equal lines are matched by hash first. For the others, every line lists its tokens from
rare to common: lines that match must share one of the first few. Where a word stands in
many lines, they must share the next one too, and lines are grouped by both. Most of these
keys belong to one line only, so they are shuffled in a short form, and only lines that share
one are looked up again. The sizes of the sets, the place of the shared token and a short
signature of each set rule out most pairs before the whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.text import mix, word_hashes
from wardlake.sources.scratch import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Numbers of words at which lines are compared by words, and from which by shingles.
MIN_WORDS, MAX_WORDS = 5, 60
MIN_SHINGLED_WORDS = 49

# Tokens are counted in this many hash buckets, half of them for words; a token ranks as its bucket does.
RARITY_BUCKETS = 1 << 17
_RARITY_SHIFT = np.uint64(47)
_BELOW_BUCKET = np.uint64((1 << 47) - 1)
_WORD = np.uint64(1 << 63)
# Lines are grouped by one more shared word where more than this many are expected to share those so far.
CROWDED = 64
MAX_SHARED_WORDS = 3
# Turns the hash of a line into that of its set of words.
_WORD_SET = 0x2545F4914F6CDD1D
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SLICE_BYTES = 1 << 20
# Line hashes, with their documents' ids, that are sent to every task rather than shuffling the texts to them.
MAX_SENT_HASHES = 1 << 22
_SIGNATURE_WORDS = 4
# A key in short form has 40 bits of its hash, 16 of its set's size and 8 of its place in the set.
_HASH_SHIFT, _SIZE_SHIFT = 24, 8
_LARGEST_SIZE, _LAST_PLACE = (1 << 16) - 1, (1 << 8) - 1
_HASH_SEED = 42
_LONG_LINE = r"^\s*(?:\S+\s+){4}\S"


def _word_hashes(words: pa.Array) -> np.ndarray:
    _, offsets, data = words.buffers()
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    ends = np.frombuffer(offsets, dtype=np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    return word_hashes(np.frombuffer(data, dtype=np.uint8), ends[:-1], ends[1:])


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts, and for each the position of its text."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


class LineTokens:
    """The tokens of some lines, in flat arrays.

    Line i has two sets, either of which can be empty: 2i of shingles and 2i + 1 of words.
    """

    def __init__(self, lines: pa.Array):
        self.lines = lines
        words = pc.ascii_split_whitespace(self.lines)
        flat = words.flatten()
        full = pc.not_equal(flat, "")
        line_of = pc.list_parent_indices(words).filter(full).to_numpy()
        coded = flat.filter(full).dictionary_encode()
        distinct = mix(_word_hashes(coded.dictionary))
        hashes = distinct[coded.indices.to_numpy()] if len(coded) else distinct
        length = np.bincount(line_of, minlength=len(self.lines))[line_of]
        count = max(len(hashes) - SHINGLE_WORDS + 1, 0)
        rolled = np.zeros(count, dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled = rolled * _STEP + hashes[k:k + count]
        inside = (line_of[:count] == line_of[SHINGLE_WORDS - 1:]) & (length[:count] >= MIN_SHINGLED_WORDS)
        by_word = (length >= MIN_WORDS) & (length <= MAX_WORDS)
        self.set_of = np.concatenate([2 * line_of[:count][inside], 2 * line_of[by_word] + 1])
        self.tokens = np.concatenate([mix(rolled[inside]) & ~_WORD, hashes[by_word] | _WORD])

    def ranked(self, counts: np.ndarray) -> None:
        """Drops repeats within a set and orders each set's tokens from rare to common."""
        by_count = np.argsort(counts, kind="stable")
        rank = np.empty(RARITY_BUCKETS, dtype=np.uint64)
        rank[by_count] = np.arange(RARITY_BUCKETS, dtype=np.uint64)
        # A bucket is a token's top bits, so putting its rank in their place keeps tokens apart.
        keys = rank[self.tokens >> _RARITY_SHIFT] << _RARITY_SHIFT | self.tokens & _BELOW_BUCKET
        order = np.argsort(keys)
        sets = self.set_of[order]
        small = sets.astype(np.uint16) if 2 * len(self.lines) < 1 << 16 else sets  # sorted much faster
        order = order[np.argsort(small, kind="stable")]
        self.set_of, self.tokens = self.set_of[order], keys[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (self.set_of[1:] != self.set_of[:-1]) | (self.tokens[1:] != self.tokens[:-1])
        self.set_of, self.tokens = self.set_of[fresh], self.tokens[fresh]
        self.counts = counts[by_count][self.tokens >> _RARITY_SHIFT]
        self.sizes = np.bincount(self.set_of, minlength=2 * len(self.lines))
        self.place = np.arange(len(self.set_of)) - (np.cumsum(self.sizes) - self.sizes)[self.set_of]

    def set_hashes(self, sets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """What identifies each of ``sets`` in the whole table; ``hashes`` are those of the lines."""
        return hashes[sets >> 1] ^ np.where(sets & 1, _WORD_SET, 0)

    def shared_keys(self, commonest: int, crowded: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """(position of a set's token, key): sets that match have a key in common.

        A key is a rare token, or a common word with the next one or two that two sets
        share. The commonest word is taken to stand in every line, and words to occur
        independently; that decides only how sets are grouped, never which ones match.
        """
        prefix = self.sizes - np.ceil(similarity * self.sizes - 1e-9).astype(np.int64) + 1
        first = last = np.flatnonzero(self.place < prefix[self.set_of])
        keys, expected = self.tokens[first], self.counts[first].astype(float)
        places, found = [], []
        for shared in range(1, MAX_SHARED_WORDS + 1):
            sets = self.set_of[first]
            # Sets of up to three words match only sets of their own size, which share all words.
            done = (sets & 1 == 0) | (expected <= crowded) | (shared >= np.minimum(self.sizes[sets], MAX_SHARED_WORDS))
            places.append(first[done])
            found.append(keys[done])
            first, last, keys, expected, sets = (a[~done] for a in (first, last, keys, expected, sets))
            following = np.maximum(prefix[sets] + shared - 1 - self.place[last], 0)
            step = np.arange(following.sum()) - np.repeat(np.cumsum(following) - following, following) + 1
            first, last = np.repeat(first, following), np.repeat(last, following) + step
            keys = mix(np.repeat(keys, following) * _STEP + self.tokens[last])
            expected = np.repeat(expected, following) * self.counts[last] / max(commonest, 1)
        return np.concatenate(places), np.concatenate(found)

    def signatures(self) -> np.ndarray:
        """256 bits per set, each the parity of the number of tokens that fall to it.

        Tokens that two sets share cancel out, so their signatures differ in no more
        bits than there are tokens in only one of them.
        """
        signatures = np.zeros((len(self.sizes), _SIGNATURE_WORDS), dtype=np.uint64)
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            starts = (np.cumsum(self.sizes) - self.sizes)[filled]
            bits = np.uint64(1) << (self.tokens & np.uint64(63))
            word = self.tokens >> np.uint64(6) & np.uint64(_SIGNATURE_WORDS - 1)
            for k in range(_SIGNATURE_WORDS):
                signatures[filled, k] = np.bitwise_xor.reduceat(np.where(word == k, bits, np.uint64(0)), starts)
        return signatures.view(np.int64)


def line_hashes(lines: pa.Array) -> np.ndarray:
    """The same hash that Spark's xxhash64 gives a string."""
    return np.array([xxhash.xxh64_intdigest(line, _HASH_SEED) for line in lines.cast(pa.binary()).to_pylist()],
                    dtype=np.uint64).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Rows in slices of about ``_SLICE_BYTES`` of text; a longer text has a slice to itself."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(sizes):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks


def token_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many tokens of all texts fall into each of ``RARITY_BUCKETS`` hash buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in _slices(batches, "text"):
            tokens = LineTokens(_split_lines(batch["text"])[0]).tokens
            counts += np.bincount((tokens >> _RARITY_SHIFT).astype(np.int64), minlength=RARITY_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    table = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def _line_hash(line: Column) -> Column:
    """What equal lines have in common; NULL for a line without words.

    A line under five words matches only lines of the same words, so the white space
    around them is left out of its hash.
    """
    words = F.trim(F.regexp_replace(line, r"\s+", " "))
    return F.when(line.rlike(_LONG_LINE), F.xxhash64(line)).when(line.rlike(r"\S"), F.xxhash64(words))


def _repeats(docs: DataFrame) -> DataFrame:
    """(_key, repeats): the hashes of a document's lines that an earlier document has too."""
    hashes = F.array_distinct(F.transform(F.split("_text", "\n"), _line_hash))
    lines = docs.select("_key", F.explode(F.array_compact(hashes)).alias("line"))
    first = lines.groupBy("line").agg(F.min("_key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return lines.join(first, "line").filter("_key > first").groupBy("_key").agg(
        F.collect_set("line").alias("repeats"))


def _sent_if_few(hashes: DataFrame, column: str) -> DataFrame:
    """``hashes``, broadcast in joins when all its arrays and rows together are at most ``MAX_SENT_HASHES``."""
    number = hashes.agg(F.sum(F.size(column) + 1)).first()[0] or 0
    return F.broadcast(hashes) if number <= MAX_SENT_HASHES else hashes


def _first_time(seen: set[int], line: int) -> bool:
    """True when ``line`` is not in ``seen`` yet, and puts it there."""
    if line in seen:
        return False
    seen.add(line)
    return True


def _spots(at: np.ndarray, kind: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    """Where sets stand in their texts: the line's place, the kind of set, and 16 bits of the line's hash.

    The hash tells apart the lines of rows that share an id.
    """
    return (2 * at + kind) << 16 | hashes & 0xFFFF


def _places(text_of: np.ndarray) -> np.ndarray:
    """The place of each line in its text."""
    return np.arange(len(text_of)) - np.searchsorted(text_of, text_of)


def _keys(docs: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(short, key, spot): the keys by which each token set of a new line can be found, if another set may match it.

    Sizes and places that do not fit the short form are cut so that they rule out fewer matches, never more.
    """
    commonest, crowded = int(rarity[RARITY_BUCKETS // 2:].max()), CROWDED

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "_text"):
            lines, text_of = _split_lines(batch["_text"])
            hashes = line_hashes(lines)
            known = [set(r or ()) for r in batch["repeats"].to_pylist()]
            new = np.flatnonzero([_first_time(known[t], h) for h, t in zip(hashes.tolist(), text_of.tolist())])
            found = LineTokens(lines.take(pa.array(new)))
            found.ranked(rarity)
            used, tokens = found.shared_keys(commonest, crowded, similarity)
            sets = found.set_of[used]
            line = new[sets >> 1]
            size = np.minimum(found.sizes[sets], _LARGEST_SIZE)
            place = np.where(size < _LARGEST_SIZE, np.minimum(found.place[used], _LAST_PLACE), 0)
            short = (mix(tokens) >> np.uint64(_HASH_SHIFT) << np.uint64(_HASH_SHIFT)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "short": short | size << _SIZE_SHIFT | place, "key": batch["_key"].to_numpy()[text_of[line]],
                "spot": _spots(_places(text_of)[line], sets & 1, hashes[line])})

    schema = "short long, key long, spot long"
    return docs.mapInArrow(emit, schema).repartition(F.shiftright("short", _HASH_SHIFT)).sortWithinPartitions(
        "short").mapInArrow(lambda batches: _with_partners(batches, similarity), schema)


def _with_partners(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of ``short``, those with another of the same hash that the length and position filters let pass."""
    last, reach = None, 0  # the row before the batch, and the largest size that those of its hash before it can match
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        short = rows["short"].to_numpy()
        size = short >> _SIZE_SHIFT & _LARGEST_SIZE
        largest = np.floor(_largest_match(size, short & _LAST_PLACE, similarity)).astype(np.int64)
        same = np.diff(short >> _HASH_SHIFT) == 0  # whether a row's hash is that of the next
        group = np.concatenate([[0], np.cumsum(~same)]) << 32
        highest = np.maximum.accumulate(np.maximum(largest, 0) + group)
        highest = np.maximum(highest - group, np.where(group == 0, reach, 0))
        before = np.concatenate([[reach], np.where(same, highest[:-1], 0)])
        paired = before >= size
        paired[:-1] |= same & (size[1:] <= largest[:-1])
        yield rows.slice(0, len(rows) - 1).filter(pa.array(paired[:-1]))
        last, reach = rows.slice(len(rows) - 1), int(before[-1])
    if last is not None and reach >= last["short"][0].as_py() >> _SIZE_SHIFT & _LARGEST_SIZE:
        yield last


def _token_sets(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(line, tokens, signature, spots) of the sets listed in each document's ``wanted``.

    ``line`` identifies the set in the whole table, ``spots`` are the documents and places where it was listed.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "_text"):
            lines, text_of = _split_lines(batch["_text"])
            hashes, at = line_hashes(lines), _places(text_of)
            wanted = [set(w) for w in batch["wanted"].to_pylist()]
            of_line = np.array([[spot in wanted[t] for spot, t in zip(_spots(at, kind, hashes).tolist(), text_of.tolist())]
                                for kind in (0, 1)], dtype=bool)
            listed = np.flatnonzero(of_line.any(axis=0))
            found = LineTokens(lines.take(pa.array(listed)))
            found.ranked(rarity)
            sets = np.flatnonzero((found.sizes > 0) & of_line[:, listed].T.ravel())
            line = listed[sets >> 1]
            ends = np.cumsum(found.sizes)
            tokens = [found.tokens[ends[i] - found.sizes[i]:ends[i]].view(np.int64) for i in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.set_hashes(sets, hashes[listed])), pa.array(tokens, pa.list_(pa.int64())),
                 pa.array(list(found.signatures()[sets]), pa.list_(pa.int64())),
                 pa.array(batch["_key"].to_numpy()[text_of[line]]), pa.array(_spots(at[line], sets & 1, hashes[line]))],
                names=["line", "tokens", "signature", "key", "spot"])
    sets = docs.mapInArrow(emit, "line long, tokens array<long>, signature array<long>, key long, spot long")
    return sets.groupBy("line").agg(F.first("tokens").alias("tokens"), F.first("signature").alias("signature"),
                                    F.collect_set(F.struct("key", "spot")).alias("spots"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(line, key) of each pair whose whole sets are similar enough."""
    a = sets.select(F.col("line").alias("_a"), F.col("tokens").alias("_sa"))
    b = sets.select(F.col("line").alias("_b"), F.col("tokens").alias("_sb"))
    both = pairs.join(a, F.col("line") == F.col("_a")).join(b, F.col("earlier") == F.col("_b"))
    shared = F.size(F.array_intersect("_sa", "_sb"))
    return both.filter(shared >= F.lit(similarity) * (F.size("_sa") + F.size("_sb") - shared) - 1e-9).select(
        "line", "key").distinct()


def _can_match(size: Column, place: Column, other_size: Column, other_place: Column, similarity: float) -> Column:
    """Length and position filters for two sets whose first shared token stands at these places."""
    return (other_size <= _largest_match(size, place, similarity)) & (
        size <= _largest_match(other_size, other_place, similarity))


def _largest_match(size: Column | np.ndarray, place: Column | np.ndarray, similarity: float) -> Column | np.ndarray:
    """The size up to which another set can match one that shares nothing before ``place``."""
    return (1 + 1 / similarity) * (size - place) - size + 1e-6


def _few_differ(signature: Column, other: Column, sizes: Column, similarity: float) -> Column:
    """False when the signatures prove that too many tokens are in only one of two sets."""
    differing = sum((F.bit_count(signature[k].bitwiseXOR(other[k])) for k in range(_SIGNATURE_WORDS)), F.lit(0))
    return differing <= F.lit((1 - similarity) / (1 + similarity)) * sizes + 1e-9


def _near_matches(docs: DataFrame, keys: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(line, key): the token sets that are similar to one of an earlier, different line, and their documents."""
    wanted = _sent_if_few(reliable_checkpoint(
        keys.groupBy(F.col("key").alias("_at")).agg(F.collect_set("spot").alias("wanted"))), "wanted")
    sets = reliable_checkpoint(_token_sets(docs.join(wanted, F.col("_key") == F.col("_at")), rarity))
    named = sets.select("line", F.size("tokens").alias("size"), F.inline("spots"))
    token = Window.partitionBy("token")
    # The line's own hash settles the order of lines at one place of rows that share an id.
    ordered = token.orderBy("key", "at", "line")
    shared = reliable_checkpoint(keys.join(named, ["key", "spot"]).select(
        F.shiftright("short", _HASH_SHIFT).alias("token"), "line", "key", F.shiftright("spot", 17).alias("at"), "size",
        F.col("short").bitwiseAND(_LAST_PLACE).alias("place")).withColumn("n", F.count(F.lit(1)).over(token)).withColumn(
        "first", F.first(F.struct("line", "size", "place")).over(ordered)).filter("n > 1"))
    # Most later lines match the first line that shares a token with them. Only those that
    # don't are compared with the lines in between.
    later = shared.filter("line != first.line")
    with_first = later.filter(_can_match(
        F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place"), similarity)).select(
        "line", "key", F.col("first.line").alias("earlier")).distinct()
    matched = reliable_checkpoint(_verified(with_first, sets, similarity))
    signed = later.filter("n > 2").select("token", "line", "key", "at", "size", "place").join(
        sets.select("line", "signature"), "line")
    rest = signed.join(matched.select("line"), "line", "left_anti")
    others = signed.select(
        "token", F.col("line").alias("earlier"), F.col("key").alias("_key"), F.col("at").alias("_at"),
        F.col("size").alias("_size"), F.col("place").alias("_place"), F.col("signature").alias("_signature"))
    pairs = rest.join(others, "token").filter(
        (F.struct("_key", "_at", "earlier") < F.struct("key", "at", "line")) & (F.col("line") != F.col("earlier"))
        & _can_match(F.col("size"), F.col("place"), F.col("_size"), F.col("_place"), similarity)
        & _few_differ(F.col("signature"), F.col("_signature"), F.col("size") + F.col("_size"), similarity)).select(
        "line", "key", "earlier").distinct()
    return matched.unionByName(_verified(pairs, sets, similarity))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY, removed_col: str | None = None) -> DataFrame:
    """``docs`` with every line removed that matches an earlier one, anywhere in the table.

    Lines are in the order of their documents' ids and of their place in the text.
    Lines without words always stay. Texts keep their other lines as they are; a text may
    end up empty. A NULL text stays NULL. ``similarity`` is above 0.75. Documents
    without an id stand at a place set by a hash of their text, and rows that share
    an id count as one document, whose common lines each of them keeps. With
    ``removed_col`` the number of removed lines is added under that name; all columns
    of ``docs`` are kept.
    """
    if similarity <= 0.75:
        raise ValueError("similarity must be above 0.75, so that very short lines only match lines of their length")
    # The other columns travel in one struct, where no name can clash with those used here.
    others = [c for c in docs.columns if c != text_col]
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("_key"),
                       F.col(text_col).alias("_text"), F.struct(*others).alias("_row"))
    plain = base.select("_key", "_text")
    rarity = token_rarity(docs, text_col)
    repeats = reliable_checkpoint(_repeats(plain))
    named = _sent_if_few(repeats.select(F.col("_key").alias("_at"), "repeats"), "repeats")
    keys = reliable_checkpoint(_keys(plain.join(named, F.col("_key") == F.col("_at"), "left").drop("_at"), rarity, similarity))
    near = reliable_checkpoint(_near_matches(plain, keys, rarity, similarity))
    kept = _without_lines(base, named, near)
    removed = [(F.size("_lines") - F.size("_kept")).alias(removed_col)] if removed_col else []
    return kept.select(*(F.array_join("_kept", "\n").alias(c) if c == text_col else F.col("_row")[c].alias(c)
                         for c in docs.columns), *removed)


def _first_places(hashes: Column, gone: Column) -> Column:
    """For each line of a text, whether it stays: its hash is NULL, or new in the text and not in ``gone``."""
    def mark(hashes: pa.Array, gone: pa.Array) -> pa.Array:
        marks = []
        for lines, known in zip(hashes.to_pylist(), gone.to_pylist()):
            seen = set(known or ())
            marks.append(lines and [line is None or _first_time(seen, line) for line in lines])
        return pa.array(marks, pa.list_(pa.bool_()))
    mark.__annotations__ = {"hashes": pa.Array, "gone": pa.Array, "return": pa.Array}
    return F.arrow_udf(mark, "array<boolean>")(hashes, gone)


def _without_lines(base: DataFrame, repeats: DataFrame, near: DataFrame) -> DataFrame:
    """Adds ``_lines``, the lines of each text, and ``_kept``, those neither repeated nor in ``near``."""
    # Only a line's first document is listed in ``near``; in all others the line is a repeat.
    similar = near.groupBy(F.col("key").alias("_near_key")).agg(F.collect_set("line").alias("sets"))
    # The hash of a set of words is turned back into that of its line; those of other sets turn into no line's.
    turned = F.transform("sets", lambda s: s.bitwiseXOR(F.lit(_WORD_SET)))
    similar = _sent_if_few(similar, "sets").withColumn("similar", F.concat("sets", turned))
    joined = base.join(repeats, F.col("_key") == F.col("_at"), "left").join(
        similar, F.col("_key") == F.col("_near_key"), "left")
    gone = F.array_union(F.coalesce("repeats", F.array().cast("array<long>")),
                         F.coalesce("similar", F.array().cast("array<long>")))
    lines = F.split("_text", "\n")
    marked = joined.withColumn("_lines", lines).withColumn("_new", _first_places(F.transform(lines, _line_hash), gone))
    return marked.withColumn("_kept", F.filter("_lines", lambda line, i: F.get("_new", i)))
