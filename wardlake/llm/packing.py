"""Packing by power-of-two decomposition: no sequence crosses two documents.

A document of n tokens is cut into pieces whose lengths are the powers of two in
n (with as many full-length pieces as fit), so every piece is a sequence of its
own that needs no padding. Sequences of one length share a bucket; a trainer
draws each batch from one bucket.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.llm.text import runs

SEQUENCE_LENGTH = 4096
# Distinct words whose token ids a worker remembers; it starts afresh beyond that.
_REMEMBERED_WORDS = 600_000
_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 64
# New words whose encodings, far larger than their ids, are held at once.
_WORDS_LEARNT_AT_ONCE = 10_000


def binary_lengths(tokens: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Lengths of the pieces of a document, longest first; each is a power of two."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The tokenizer must treat white space as a boundary that yields no token, which
    holds for vocabularies of word pieces. Letters that it splits from a full stop or
    comma are split here, so that a word is the same in the middle and at the end of a
    sentence. Each distinct word is then encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.sentence_mark = f"([{self._closing_letters()}])([.,])|\n"
        self._forget()

    def _closing_letters(self) -> str:
        """A character class of the letters that the tokenizer splits from a following full stop.

        Some letters are not among them: normalising takes them apart, and they then end in a mark.
        """
        letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
        text = self.tokenizer.normalizer.normalize_str(" ".join(f"{letter}." for letter in letters))
        stops = {span[0] for piece, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if piece == "."}
        ends = np.cumsum([len(item) + 1 for item in text.split(" ")]) - 2
        split = [ord(letter) for letter, end in zip(letters, ends.tolist()) if end in stops]
        first, last = runs(np.bincount(split, minlength=sys.maxunicode + 1) > 0)
        return "".join(f"\\x{{{a:X}}}-\\x{{{b - 1:X}}}" for a, b in zip(first.tolist(), last.tolist()))

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)  # where each known word's ids begin and end

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Words of letters only are encoded many to a call and told
        apart by their closing tokens; where those don't add up, one by one."""
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        groups = [plain[i:i + _WORDS_PER_CALL] for i in range(0, len(plain), _WORDS_PER_CALL)]
        result: list[np.ndarray | None] = [None] * len(words)
        joined = self.tokenizer.encode_batch_fast([" ".join(words[i] for i in group) for group in groups],
                                                  add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            ids = np.array(encoding.ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                for i, piece in zip(group, np.split(ids, ends[:-1])):
                    result[i] = piece
        rest = [i for i, ids in enumerate(result) if ids is None]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest],
                                                                      add_special_tokens=False)):
            result[i] = np.array(encoding.ids, dtype=np.uint32)
        return result

    def _learn(self, words: list[str]) -> None:
        encoded = self._encode_words(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in encoded])])
        self.ids = np.concatenate([self.ids, *encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many belong to each text."""
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        spaced = pc.replace_substring_regex(texts, pattern=self.sentence_mark, replacement=r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        for first in range(0, len(new), _WORDS_LEARNT_AT_ONCE):
            self._learn(new[first:first + _WORDS_LEARNT_AT_ONCE])
        at = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        at = at[words.indices.to_numpy(zero_copy_only=False)]
        first, lengths = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        after = np.cumsum(lengths)
        positions = np.repeat(first - (after - lengths), lengths)
        positions += np.arange(len(positions))
        ids = self.ids[positions]
        ends = np.concatenate([[0], after])[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find its words known."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return WordTokenizer(path)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``_BATCH_BYTES``; a longer text has a slice to itself."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + _BATCH_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


PIECE = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", longest: int = SEQUENCE_LENGTH, with_ids: bool = True) -> DataFrame:
    """Cuts every document into power-of-two sequences.

    Returns one row per piece: ``doc_id``; ``start``, the document's ids before
    it; ``length``; ``ids_crc32`` over the ids as little-endian 32-bit numbers;
    ``doc_tokens``, ids of the document with its closing ``end_id``;
    ``sequence_id`` and ``offset`` in it (always 0, since a piece is a sequence);
    ``bucket``, the base-2 logarithm of the length; and ``ids`` unless
    ``with_ids`` is off.

    A NULL or empty text is one piece that holds only ``end_id``. Rows are packed
    one by one, so a NULL id and repeated rows are kept as they are. Other columns
    of ``docs`` are left out, whatever their names. ``tokenizer_path`` must be
    readable on every executor.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *PIECE.fields])
    if not with_ids:
        schema = T.StructType(schema.fields[:-1])
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(tokenizer_path)
        for batch in batches:
            done = 0
            for texts in _slices(pc.fill_null(batch.column(1), "")):
                ids, counts = tokenizer.encode(texts)
                # A document's ids end at the closing id that is put after them.
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                rows, starts, lengths, sums = [], [], [], []
                first = 0
                for row, count in enumerate((counts + 1).tolist()):
                    start = 0
                    for length in binary_lengths(count, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        sums.append(zlib.crc32(ids[first + start:first + start + length]))
                        start += length
                    first += count
                columns = [batch.column(0).take(pa.array(np.array(rows) + done)), pa.array(starts), pa.array(lengths), pa.array(sums),
                    pa.array((counts + 1)[rows])]
                if with_ids:
                    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [column.cast(field.type) for column, field in zip(columns, arrow_schema)], schema=arrow_schema)
                pa.default_memory_pool().release_unused()  # or each worker keeps the room of its largest slice

    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"), *(["ids"] if with_ids else []))
