"""Operators that judge one text at a time, against plain Python."""

import itertools
import re
from re import _constants, _parser

import pytest
import xxhash
from pyspark.sql import functions as F

from wardlake.llm.language import LanguageProfiles, identify_languages, language_profiles
from wardlake.llm.license_rules import default_rules
from wardlake.llm.licenses import license_scan
from wardlake.llm.quality_model import quality_score, train_quality_model
from wardlake.llm.quality_rules import judge, quality_signals
from wardlake.llm.simhash import fingerprint

WORD = r"[^\x20\x09-\x0D]+"
# Made-up texts, with the odd cases that every operator must take.
TEXTS = ["", " \n\t", "one", "a b c d e f g h " * 3, "x\ny z\nx\n\n \nx", "é È\x85 naïve 中文 word\x0bword",
         "# * $ % & | < >", "word " * 50_000, "This This This This", "a b c d e f g h i j k l m n o p q r s t u v w"]


@pytest.mark.parametrize("text", TEXTS)
def test_quality_counts(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    found = judge(text.encode())
    assert found["n_words"] == len(words)
    assert found["word_chars"] == sum(map(len, words))
    assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert found["n_dup_lines"] == len(lines) - len(set(lines))
    assert found["n_repeat_words"] == len(repeated)
    assert found["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not (found["kept"] and found["base_failed"])


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    words = re.findall(WORD, text.translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == expected


def test_license_phrases_and_suppression(spark):
    rows = [(1, "Licensed under the Apache\n * License, Version 2.0. MIT-License"), (2, None), (3, ""),
            (4, "submit licenses; accc by"), (4, "CC BY, cc-by-sa 4.0")]
    found = {(r.doc_id, r.scan.n_words): [(d.label, d.first_word) for d in r.scan.detections] for r in
             spark.createDataFrame(rows, "doc_id long, text string").select(
                 "doc_id", license_scan("text").alias("scan")).collect()}
    assert found == {(1, 10): [("apache-2.0", 0), ("apache", 3), ("mit", 8)], (2, 0): [], (3, 0): [], (4, 4): [],
                     (4, 7): [("cc-by", 0), ("cc-by-sa-4.0", 2), ("cc-by", 2)]}


def _texts(signature):
    """Texts for every alternative of a parsed signature, with and without its optional parts."""
    parts = []
    for kind, value in signature:
        if kind is _constants.LITERAL:
            parts.append([chr(value)])
        elif kind is _constants.IN:
            parts.append([chr(v) if k is _constants.LITERAL else "x" for k, v in value])
        elif kind is _constants.BRANCH:
            parts.append([text for branch in value[1] for text in _texts(branch)])
        elif kind is _constants.SUBPATTERN:
            parts.append(_texts(value[3]))
        else:
            assert kind is _constants.MAX_REPEAT
            parts.append([text * n for n in (value[0], value[0] + 1) for text in _texts(value[2])])
    return ["".join(p) for p in itertools.product(*parts)]


def test_every_text_of_a_license_signature_holds_its_keyword():
    for rule in default_rules():
        for text in _texts(_parser.parse(rule.signature)):
            assert all(word in text for word in rule.keyword.split()), (rule.label, text)


def test_license_names_without_their_familiar_word(spark):
    rows = [("Released under the Expat license",), ("PSF license",), ("Academic Free License version 3.0, software",)]
    found = spark.createDataFrame(rows, "text string").select(license_scan("text").alias("s")).collect()
    assert [[d.label for d in r.s.detections] for r in found] == [["mit"], ["python-2.0"], ["afl-3.0"]]


def test_quality_rules_on_null_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "kept")], "doc_id long, text string, kept string")
    assert [r.s.n_words for r in docs.select(quality_signals("text").alias("s")).collect()] == [0]
    assert docs.limit(0).select(quality_signals("text").alias("s")).collect() == []


def test_quality_model_on_texts_it_has_not_seen(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train_quality_model(docs, labels.filter(~held_out), sample_per_label=150)
    judged = docs.join(labels.filter(held_out), "doc_id").select("quality", quality_score("text", model).alias("s"))
    right = [(r.s >= 0.7) == bool(r.quality) for r in judged.collect()]
    assert len(right) > 50 and sum(right) / len(right) >= 0.9


def test_quality_model_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.s <= 1 for r in docs.select(quality_score("text", model).alias("s")).collect())


def test_languages_follow_text_and_markup(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    profiles = language_profiles(spark.read.parquet(f"{root}/documents.parquet"))
    german = spark.read.parquet(f"{root}/documents.parquet").filter("lang = 'de'").first().text[:400]
    # Made-up pages: one without any mark but its text, one that is only declared, and odd ones.
    pages = [(1, "http://a.example/x", f"<p>{german}</p>"), (2, "http://b.example/", '<html lang="fr">'),
             (3, None, None), (3, None, None), (4, "no address", "<html lang=de></html>")]
    found = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), profiles)
    rows = {r.page_id: r for r in found.collect()}
    assert found.count() == 5 and rows[1].lang == "de" and rows[2].declared == "fr" and rows[3].text_lang is None
    empty = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                               LanguageProfiles((), profiles.log_chance[:0]))
    assert {r.lang for r in empty.collect()} == {None}
