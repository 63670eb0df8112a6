"""Personal data in texts: contact details by their form, and terms that give them away.

E-mail and IP addresses, card and phone numbers are found by their form. They are the
protected entities. Words beside an entity can identify it as well, such as the name that
always stands before an address. How much a term tells about an entity follows from how
often both occur together in the corpus: pointwise mutual information, as a share of all
the information there is about the entity (Sánchez and Batet, "C-sanitized: A privacy
model for document redaction and sanitization", 2016). A share of 1 means that the term
occurs only with the entity. Terms above one threshold are replaced by a general word,
and above another one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wardlake.llm.text import as_array, mix, runs, text_bytes, word_hashes
from wardlake.sources.scratch import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")

# Terms on each side of an entity that are looked at.
WINDOW = 8
# A term must stand beside an entity in this many different surroundings to count as evidence.
MIN_CONTEXTS = 3
GENERALISE = 0.8
REMOVE = 0.95

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Within a run of digits only its first digit can begin an address, so the others are skipped.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Terms are looked up in a bitmap of this many slots before exact joins; it has one size for any corpus.
_SLOT_BITS = 23
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)

# The terms found in texts are joined, not broadcast, where there are more of them.
_BROADCAST_TERMS = 500_000

SPANS = T.StructType([
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())]))),
    T.StructField("clean", T.StringType())])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next, so that long texts without one cost no backtracking."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = domain.end() if domain else at + 1


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def contact_details(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every entity in code points, by kind as in ``KINDS`` and then by place.

    Matches of one kind never overlap; those of different kinds may.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


class Terms:
    """The terms of a text: runs of letters and digits, with their places in code points."""

    def __init__(self, data: bytes):
        self.data = _LOWER[as_array(data)]
        self.first, self.last = runs(_IN_TERM[self.data])
        self.hashes = word_hashes(self.data, self.first, self.last)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        begins = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return begins[self.first], begins[self.last]


def _entity_key(kind: str, value: str) -> np.uint64:
    plain = value.lower() if kind == "email" else _NOT_DIGITS.sub("." if kind == "ip" else "", value)
    data = as_array(f"{kind}:{plain}".encode())
    return word_hashes(data, np.array([0]), np.array([len(data)]))[0]


def _neighbours(docs: DataFrame, window: int) -> DataFrame:
    """(entity, term, context), once for each text, entity and term beside it.

    Each entity also comes with itself as a term, which counts its texts.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[np.ndarray] = []
            for data in text_bytes(batch.column(0)):
                text = data.decode()
                spans = contact_details(text)
                if not spans:
                    continue
                terms = Terms(data)
                begins, ends = terms.places()
                free = np.ones(len(begins), dtype=bool)
                around = [(np.searchsorted(ends, start, side="right"), np.searchsorted(begins, end)) for _, start, end in spans]
                for before, after in around:
                    free[before:after] = False
                beside = []
                for (kind, start, end), (before, after) in zip(spans, around):
                    near = np.r_[max(before - window, 0):before, after:min(after + window, len(begins))]
                    near = terms.hashes[near[free[near]]]
                    entity = _entity_key(kind, text[start:end])
                    context = np.full(len(near) + 1, mix(near).sum(dtype=np.uint64))
                    context[-1] = 0
                    beside.append(np.stack([np.full(len(near) + 1, entity), np.append(near, entity), context]))
                pairs = np.concatenate(beside, axis=1)
                rows.append(pairs[:, np.unique(pairs[:2], axis=1, return_index=True)[1]])
            if rows:
                found = np.concatenate(rows, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["entity", "term", "context"])
    return docs.mapInArrow(look, "entity long, term long, context long")


def _bitmap(terms: DataFrame) -> np.ndarray:
    """Marks the slots of the given terms, 64 to a word, so that the driver sees a bounded number of rows."""
    slot = F.shiftrightunsigned("term", 64 - _SLOT_BITS)
    words = terms.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(term, {64 - _SLOT_BITS}) & 63 as int))")).alias("bits")).toArrow()
    marks = np.zeros(1 << (_SLOT_BITS - 6), dtype="<i8")
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint8)


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slots = hashes >> _SLOT_SHIFT
    return marks[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0


def _texts_with_term(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """(term, n): in how many texts of a batch each marked term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = []
            for data in text_bytes(batch.column(0)):
                hashes = Terms(data).hashes
                used.append(np.unique(hashes[_marked(hashes, marks)]))
            terms, n = np.unique(np.concatenate(used), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": n})
    return docs.mapInArrow(count, "term long, n long")


def revealing_terms(docs: DataFrame, text_col: str = "text", window: int = WINDOW,
                    min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(term, disclosure): how much each term tells about the entity it tells most about.

    With N texts, n(t) and n(e) of them with a term and an entity and n(t, e) with the two
    side by side, the disclosure is log(N n(t, e) / (n(t) n(e))) / log(N / n(e)), from
    below 0 to 1. Terms seen beside an entity in fewer than ``min_contexts`` different
    surroundings are left out, since exact copies of one text are no evidence.
    """
    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    total = texts.count()
    # Copies fold together before the contexts are counted.
    seen = reliable_checkpoint(_neighbours(texts, window).groupBy("entity", "term", "context").agg(
        F.count(F.lit(1)).alias("n")))
    pairs = reliable_checkpoint(seen.groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts")).filter(F.col("contexts") >= min_contexts))
    with_entity = seen.filter("term = entity").select(F.col("entity").alias("_entity"), F.col("n").alias("entity_texts"))
    with_term = _texts_with_term(texts, _bitmap(pairs)).groupBy(F.col("term").alias("_term")).agg(
        F.sum("n").alias("term_texts"))
    known = pairs.join(with_entity, F.col("entity") == F.col("_entity")).join(with_term, F.col("term") == F.col("_term"))
    information = F.log(F.lit(float(total)) / F.col("entity_texts"))
    disclosure = 1 - F.try_divide(F.log(F.col("term_texts") / F.col("together")), information)
    return known.groupBy("term").agg(F.max(disclosure).alias("disclosure")).filter("disclosure is not null")


def _revealing_in_texts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_hash, revealing): the given terms that each text holds, with their disclosure."""
    marks = _bitmap(terms)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            found = [np.unique(h[_marked(h, marks)]) for h in (Terms(data).hashes for data in text_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_pydict({"text_hash": np.repeat(keys, [len(f) for f in found]),
                                              "_term": np.concatenate(found).view(np.int64)})
    held = docs.select("text_hash", "text").mapInArrow(locate, "text_hash long, _term long").distinct()
    return held.join(terms, F.col("_term") == F.col("term")).groupBy("text_hash").agg(
        F.collect_list(F.struct("term", "disclosure")).alias("revealing"))


def spans_with_terms(data: bytes, revealing: dict[int, float]) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, disclosure) of all personal data: entities first, then terms outside them."""
    spans = [(*span, 1.0) for span in contact_details(data.decode())]
    if revealing:
        terms = Terms(data)
        begins, ends = terms.places()
        hashes = terms.hashes.view(np.int64)
        for at in np.flatnonzero(np.isin(hashes, list(revealing))).tolist():
            start, end = int(begins[at]), int(ends[at])
            if not any(a < end and start < b for kind, a, b, _ in spans if kind != "term"):
                spans.append(("term", start, end, revealing[int(hashes[at])]))
    return spans


def sanitised(text: str, spans: list[tuple[str, int, int, float]], remove: float) -> str:
    """``text`` with entities replaced by their kind, and terms by ``[word]``, ``[number]`` or nothing."""
    parts, done = [], 0
    for kind, start, end, disclosure in sorted(spans, key=lambda span: span[1:3]):
        if start >= done:
            general = "number" if text[start:end].isdigit() else "word"
            parts += [text[done:start], f"[{kind}]" if kind != "term" else f"[{general}]" if disclosure < remove else ""]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, text_col: str = "text", generalise: float = GENERALISE, remove: float = REMOVE,
                       with_text: bool = True, out: str = "personal_data") -> DataFrame:
    """Adds the struct ``out`` with ``spans`` and, unless ``with_text`` is off, the ``clean`` text.

    ``spans`` lists (kind, start, end) in code points, the end exclusive: contact details by
    kind as in ``KINDS``, then terms whose disclosure is at least ``generalise``. A term is
    marked wherever it occurs, since it points to the entity from any text. In the clean
    text a contact detail gives way to its kind, and a term to a general word or, from
    ``remove`` on, to nothing.

    A NULL text has no spans and stays NULL; so does an empty one. All other columns are
    kept, apart from an earlier one named ``out``. Repeated rows get equal results.
    """
    terms = reliable_checkpoint(revealing_terms(docs, text_col).filter(F.col("disclosure") >= generalise))
    hashed = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    held = reliable_checkpoint(_revealing_in_texts(hashed, terms))
    # Without this, Spark shuffles all texts before it knows that most hold no such term.
    if held.count() + (held.agg(F.sum(F.size("revealing"))).first()[0] or 0) <= _BROADCAST_TERMS:
        held = F.broadcast(held)
    fields = SPANS.fields if with_text else SPANS.fields[:1]
    result = T.StructType(fields)

    def judge(texts: pa.Array, revealing: pa.Array) -> pa.Array:
        rows = []
        for data, known, terms_held in zip(text_bytes(texts), texts.is_valid().to_pylist(), revealing.to_pylist()):
            spans = spans_with_terms(data, {t["term"]: t["disclosure"] for t in terms_held or ()})
            row = {"spans": [{"kind": kind, "start": start, "end": end} for kind, start, end, _ in spans]}
            if with_text:
                row["clean"] = sanitised(data.decode(), spans, remove) if known else None
            rows.append(row)
        return pa.array(rows, to_arrow_type(result))
    judge.__annotations__ = {"texts": pa.Array, "revealing": pa.Array, "return": pa.Array}

    # The other columns travel in one struct, where no name can clash with those used here.
    kept = [c for c in docs.columns if c != out]
    rows = docs.select(F.struct(*kept).alias("_row"), F.xxhash64(text_col).alias("_hash"))
    joined = rows.join(held, F.col("_hash") == F.col("text_hash"), "left")
    return joined.select("_row.*", F.arrow_udf(judge, result)(F.col("_row")[text_col], "revealing").alias(out))
