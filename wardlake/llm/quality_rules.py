"""Quality rules: how much of a text repeats itself, and how much of it is symbols.

Rolling hashes of several n-gram lengths find the word windows that occur again
in the same text. The share of a text's letters inside such windows, and inside
repeated lines, is its repetition coverage; each length has its own limit,
stricter for longer windows because they repeat by chance less often.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import types as T

from wardlake.llm.text import (WHITE_SPACE, as_array, covered, ngram_hashes, per_text, repeated, word_hashes,
                               word_spans)

# Largest share of letters that may lie in a repeated window of that many words.
COVERAGE_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
# Largest share of letters in lines that repeat an earlier line, and of symbols per word.
LINE_LIMIT = 0.20
SYMBOL_LIMIT = 0.10

# The base rule: at least so many words, and at most this share (in percent) of
# them in windows of eight words that occur twice or more.
MIN_WORDS = 20
BASE_WINDOW = 8
BASE_PERCENT = 30

SIGNALS = T.StructType(
    [T.StructField(name, T.LongType()) for name in
     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("line_coverage", T.DoubleType()),
       T.StructField("ngram_coverage", T.ArrayType(T.DoubleType())),
       T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _letters(data: np.ndarray) -> np.ndarray:
    """1 at the first byte of each code point, 0 at its continuation bytes."""
    return (data & 0xC0) != 0x80


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the code points of their words."""
    seen: set[bytes] = set()
    count = chars = 0
    for line in text.split(b"\n"):
        if not line.strip(WHITE_SPACE):
            continue
        if line in seen:
            count += 1
            chars += len(line.translate(None, WHITE_SPACE).decode("utf-8", "replace"))
        else:
            seen.add(line)
    return count, chars


def judge(text: bytes, limits: Mapping[int, float] = COVERAGE_LIMITS, line_limit: float = LINE_LIMIT,
          symbol_limit: float = SYMBOL_LIMIT) -> dict:
    """The signals and the verdict for one text."""
    data = as_array(text)
    starts, ends = word_spans(data)
    n_words = len(starts)
    letters_before = np.concatenate([[0], np.cumsum(_letters(data))])
    lengths = letters_before[ends] - letters_before[starts]
    word_chars = int(lengths.sum())
    words = word_hashes(data, starts, ends)

    def coverage(size: int) -> float:
        again = repeated(ngram_hashes(words, size), first_too=False)
        return float(lengths[covered(again, size, n_words)].sum() / word_chars) if again.any() else 0.0

    base = repeated(ngram_hashes(words, BASE_WINDOW), first_too=True)
    n_repeat = int(covered(base, BASE_WINDOW, n_words).sum()) if base.any() else 0
    n_dup_lines, dup_chars = _repeated_lines(text)
    # Without a repeated window of the shortest length there is none of a longer one.
    shares = []
    for size in sorted(limits):
        shares.append(coverage(size) if not shares or shares[-1] else 0.0)
    line_share = dup_chars / word_chars if word_chars else 0.0
    n_symbols = int(_SYMBOL[data].sum())
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > BASE_PERCENT * n_words
    within = (line_share <= line_limit and n_symbols <= symbol_limit * n_words
              and all(share <= limits[size] for share, size in zip(shares, sorted(limits))))
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "line_coverage": line_share, "ngram_coverage": shares,
            "base_failed": base_failed, "kept": not base_failed and within}


def quality_signals(text: str | Column) -> Column:
    """Struct column with the repetition and symbol signals of a text and ``kept``.

    ``ngram_coverage`` lists the share of letters inside repeated windows, one
    entry per length of ``COVERAGE_LIMITS`` in ascending order. A NULL text counts
    as empty; a text under ``MIN_WORDS`` words is never kept. Each row is judged
    alone, so repeated rows get equal results and other columns play no part.
    """
    return per_text(judge, SIGNALS)(text)
