"""License scan: ordered signature rules find license names, notices and texts.

A rule's regular expression runs only over texts that hold its keyword. Where
detections overlap, one that lies inside a detection of an earlier rule is
suppressed, so "Apache License, Version 2.0" is not also reported as a looser
match of its own words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import types as T

from wardlake.llm.license_rules import Rule, default_rules
from wardlake.llm.text import as_array, per_text, runs

_WORD_BYTES = rb"0-9a-z\x80-\xff"
_GAP = rb"[^" + _WORD_BYTES + rb"]+"

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SCAN = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("detections", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()), T.StructField("weight", T.DoubleType()),
        T.StructField("pinned", T.BooleanType())]))),
])


def compile_signature(signature: str) -> re.Pattern[bytes]:
    """The signature as a pattern over lower-cased UTF-8, bound to whole words."""
    # A blank before "?" is an optional gap; every other blank is a required one.
    body = signature.encode().replace(b" ?", b"(?:" + _GAP + b")?").replace(b" ", _GAP)
    body = body.replace(rb"\w", b"[" + _WORD_BYTES + b"]")
    return re.compile(b"(?<![" + _WORD_BYTES + b"])(?:" + body + b")(?![" + _WORD_BYTES + b"])")


class Scanner:
    """Applies a list of rules, in order of priority, to one text at a time."""

    def __init__(self, rules: Iterable[Rule]):
        self.by_keyword: dict[bytes, list[tuple[int, Rule, re.Pattern[bytes]]]] = {}
        for rank, rule in enumerate(rules):
            # Words of a keyword may be apart in the text: the longest one is looked for.
            word = max(rule.keyword.split(), key=len).encode()
            self.by_keyword.setdefault(word, []).append((rank, rule, compile_signature(rule.signature)))

    def spans(self, text: bytes) -> list[tuple[int, int, Rule]]:
        """Byte ranges of the detections that no earlier rule's detection contains, in text order."""
        found = []
        for keyword, rules in self.by_keyword.items():
            if keyword in text:
                found += [(rank, *match.span(), rule) for rank, rule, pattern in rules
                          for match in pattern.finditer(text)]
        kept: list[tuple[int, int, Rule]] = []
        furthest: list[tuple[int, int]] = []  # ranges of kept detections, none inside another
        for _, start, end, rule in sorted(found, key=lambda item: item[:3]):
            inside = any(a <= start and end <= b for a, b in _near(furthest, start))
            if rule.pinned or not inside:
                kept.append((start, end, rule))
            if not inside:
                _insert(furthest, start, end)
        return sorted(kept, key=lambda item: (item[0], -item[1], item[2].label))

    def __call__(self, text: bytes) -> dict:
        lowered = text.lower()  # bytes: A-Z only
        starts, _ = runs(_IS_WORD[as_array(lowered)])
        detections = [{"label": rule.label, "first_word": int(np.searchsorted(starts, start)),
                       "last_word": int(np.searchsorted(starts, end)) - 1, "weight": rule.weight,
                       "pinned": rule.pinned} for start, end, rule in self.spans(lowered)]
        return {"n_words": len(starts), "detections": detections}


def _near(ranges: list[tuple[int, int]], start: int) -> list[tuple[int, int]]:
    """The last range that begins at or before ``start``: as none contains another, only it
    can reach furthest right."""
    at = _position(ranges, start)
    return ranges[at - 1:at] if at else []


def _position(ranges: list[tuple[int, int]], start: int) -> int:
    return bisect_right(ranges, start, key=lambda item: item[0])


def _insert(ranges: list[tuple[int, int]], start: int, end: int) -> None:
    """Adds a range and drops those that it contains."""
    at = _position(ranges, start)
    first = at
    while first and ranges[first - 1][0] == start:
        first -= 1
    last = at
    while last < len(ranges) and ranges[last][1] <= end:
        last += 1
    ranges[first:last] = [(start, end)]


def license_scan(text: str | Column, rules: Iterable[Rule] | None = None) -> Column:
    """Struct column with ``n_words`` and the license ``detections`` of a text, in text order.

    A detection has its label, its first and last word (counted from 0), the
    weight of its rule and whether it is a pinned family phrase. Words are runs of
    ASCII letters and digits and of any characters beyond ASCII. A NULL or empty
    text has no words and no detections. Each row is scanned alone and whole.
    """
    return per_text(Scanner(default_rules() if rules is None else rules), SCAN)(text)
