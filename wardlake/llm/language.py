"""Language identification of web pages by Bayesian evidence fusion.

Four kinds of evidence are weighed: how likely the page's text is under each
language's letter statistics, the language that its markup declares, the suffix
of its address, and what the other pages of its host are written in. How far to
trust a declaration, a suffix or a host is learned from the pages themselves:
the text likelihoods of all pages are summed by grouped aggregation, and the
counts of a host lean on those of its domain, and these on all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.llm.text import as_array, mix, per_text
from wardlake.llm.url_filter import url_host
from wardlake.sources.scratch import reliable_checkpoint

BUCKETS = 1 << 14
NGRAM = 3
# Neighbouring n-grams repeat each other's evidence, so the text counts for less than their sum.
TEXT_WEIGHT = 0.2
# Pages that a wider group is worth beside a narrower group's own pages.
PARENT_PAGES = 5.0

_SLICE_BYTES = 1 << 20
_SHIFT = np.uint64(64 - (BUCKETS.bit_length() - 1))
_HIDDEN = re.compile(rb"(?is)<(script|style|nav|footer|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_DECLARED = r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b"


def ngram_counts(text: bytes) -> np.ndarray:
    """Occurrences of each hashed letter n-gram; A-Z count as a-z."""
    data = as_array(text.lower())
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data) - NGRAM + 1, _SLICE_BYTES):
        letters = data[at:at + _SLICE_BYTES + NGRAM - 1].astype(np.uint64)
        keys = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]
        counts += np.bincount((mix(keys + np.uint64(1)) >> _SHIFT).astype(np.int64), minlength=BUCKETS)
    return counts


class LanguageProfiles(NamedTuple):
    languages: tuple[str, ...]
    log_chance: np.ndarray  # of each bucket, one row per language


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Letter statistics of each language, counted over all texts with a known language.

    A task sums up its texts first, so at most ``BUCKETS`` numbers per language and
    task are shuffled, and as many per language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                totals[lang] += ngram_counts(text.as_py())
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    table = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(table["lang"].to_pylist())))
    counts = np.ones((len(languages), BUCKETS))
    row = np.array([languages.index(lang) for lang in table["lang"].to_pylist()], dtype=np.int64)
    np.add.at(counts, (row, table["bucket"].to_numpy()), table["n"].to_numpy())
    return LanguageProfiles(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def page_text(markup: bytes) -> bytes:
    """What a reader sees of a page, without its menus and footers."""
    return html.unescape(_HIDDEN.sub(b" ", markup).decode("utf-8", "replace")).encode("utf-8", "replace")


def _normalised(logs: Column) -> Column:
    """Chances from logarithms, safe against overflow."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda x: x / total)


def _group_sums(pages: DataFrame, key: str, name: str, size: int) -> DataFrame:
    """For each value of ``key``, the summed text chances of its pages, per language."""
    sums = F.array(*(F.sum(F.get("chances", F.lit(i))) for i in range(size)))
    return pages.groupBy(F.col(key).alias(f"_{key}")).agg(sums.alias(name))


def identify_languages(pages: DataFrame, profiles: LanguageProfiles, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html") -> DataFrame:
    """(page_id, host, declared, text_lang, lang, confidence), one row per page.

    ``declared`` is the language in the page's markup, or empty; ``text_lang`` the
    likeliest one by its text alone (NULL for a page without text); ``lang`` the
    likeliest by all evidence and ``confidence`` its chance. A NULL page or address
    is empty and is judged by the evidence that is left. Ties go to the language
    that comes first in the alphabet. Without any profile ``lang`` is NULL. Repeated
    rows are all judged; other columns are left out.
    """
    languages: Sequence[str] = profiles.languages
    size = len(languages)
    host = url_host(url_col)
    parts = F.split(host, r"\.")
    declared = F.coalesce(F.lower(F.regexp_extract(html_col, _DECLARED, 1)), F.lit(""))
    base = pages.select(
        F.col(id_col).alias("page_id"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
        F.element_at(parts, -1).alias("suffix"), declared.alias("declared"), F.col(html_col).alias("_html"))
    if not size:
        nothing = F.lit(None).cast("string")
        return base.select("page_id", "host", "declared", nothing.alias("text_lang"), nothing.alias("lang"),
                           F.lit(0.0).alias("confidence"))

    def text_logs(markup: bytes) -> list[float]:
        counts = ngram_counts(page_text(markup))
        return (TEXT_WEIGHT * (profiles.log_chance @ counts)).tolist()

    read = base.withColumn("logs", per_text(text_logs, T.ArrayType(T.DoubleType()))("_html")).drop("_html")
    read = reliable_checkpoint(read.withColumn("chances", _normalised(F.col("logs"))))

    everything = F.array(*(F.lit(float(x)) for x in read.agg(
        *(F.coalesce(F.sum(F.get("chances", F.lit(i))), F.lit(0.0)) for i in range(size))).first()))
    overall = F.transform(everything, lambda n: (n + 1) / (F.aggregate(everything, F.lit(0.0), lambda a, b: a + b)
                                                           + size))

    def smoothed(own: Column, parent: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, parent, lambda n, p: (n + PARENT_PAGES * p) / (total + PARENT_PAGES))

    def likelihood(counts: Column) -> Column:
        """Chance of a mark given each language, up to a factor common to all languages."""
        return F.zip_with(smoothed(counts, overall), overall, lambda given, chance: given / chance)

    joined = read
    for key, name in (("host", "by_host"), ("domain", "by_domain"), ("declared", "by_mark"), ("suffix", "by_suffix")):
        joined = joined.join(_group_sums(read, key, name, size), F.col(key) == F.col(f"_{key}")).drop(f"_{key}")
    # A page doesn't vouch for itself: its own text is taken out of its host's counts.
    others = F.zip_with("by_host", "chances", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    prior = smoothed(others, smoothed(F.col("by_domain"), overall))
    evidence = F.transform("logs", lambda log, i: log + F.ln(F.get(prior, i)) + F.ln(
        F.get(likelihood(F.col("by_mark")), i)) + F.ln(F.get(likelihood(F.col("by_suffix")), i)))
    fused = joined.withColumn("_fused", _normalised(evidence))
    names = F.array(*(F.lit(name) for name in languages))

    def likeliest(chances: str) -> Column:
        return F.element_at(names, F.array_position(chances, F.array_max(chances)).cast("int"))
    has_text = F.exists("logs", lambda x: x != 0)
    return fused.select("page_id", "host", "declared", F.when(has_text, likeliest("chances")).alias("text_lang"),
                        likeliest("_fused").alias("lang"), F.array_max("_fused").alias("confidence"))
