"""Operators that compare rows of a table, against brute force over small made-up rows."""

import os
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wardlake.llm import code_search, line_dedup
from wardlake.llm.code_search import nearest_codes, sign_code
from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.mixing import mix_sources, mixed_documents
from wardlake.llm.packing import WordTokenizer, binary_lengths, pack_documents
from wardlake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, trie_groups, unite
from wardlake.llm.url_filter import ListRule, filter_urls

DOCS = "doc_id long, text string, source string, size int, _key string"


def _documents(spark, count=120):
    """Random words with copies, near copies, NULLs, repeated rows and clashing column names."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(count):
        lines = [" ".join(rng.choice(words, rng.integers(3, 40))) for _ in range(rng.integers(1, 5))]
        rows.append((i, "\n".join(lines), f"s{i % 5}" if i % 7 else None, i, "x"))
    rows += [(1000 + i, text + " end", source, 0, None) for i, text, source, _, _ in rows[:20]]
    rows += [(2000, None, None, None, None), (2001, "", "s1", 1, "y"), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS), rows


def test_trie_groups_equal_brute_force():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 2 ** 63, 30, dtype=np.uint64).repeat(20)
                      ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
                      ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64)))
    expected = np.arange(len(codes))
    for i, code in enumerate(codes):
        apart = codes ^ code
        near = np.flatnonzero((np.bitwise_count(apart) <= 3) & (apart >> np.uint64(48) == 0))
        expected = unite(expected, np.full(len(near), i), near)
    assert np.array_equal(trie_groups(codes, 16, 3), expected)


def test_near_duplicate_groups_equal_brute_force(spark):
    docs, rows = _documents(spark)
    prints = {(i, text): fingerprint((text or "").encode()) for i, text, *_ in rows}
    keys = list(prints)
    labels = np.arange(len(keys))
    for a, x in enumerate(keys):
        near = [b for b, y in enumerate(keys) if ((prints[x] ^ prints[y]) % (1 << 64)).bit_count() <= 3]
        labels = unite(labels, np.full(len(near), a), np.array(near))
    expected = {key[0]: min(k[0] for k, other in zip(keys, labels) if other == label)
                for key, label in zip(keys, labels)}
    groups = near_duplicates(docs).collect()
    assert len(groups) == len(rows) and {r.doc_id: r.component_id for r in groups} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_one_document_of_each_group_stays_when_ids_are_shared_or_missing(spark):
    # Made-up texts; a word added to a long one changes few bits of its fingerprint.
    a, b, c = (" ".join(f"{name}{i}" for i in range(3000)) for name in "abc")
    assert 0 < ((fingerprint(c.encode()) ^ fingerprint(f"{c} end".encode())) % (1 << 64)).bit_count() <= 3
    rows = [(1, a), (1, b), (2, a), (3, b), (None, c), (None, f"{c} end"), (None, c)]
    kept = [(r.doc_id, r.text[0]) for r in drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == [(1, "a"), (1, "b"), (None, "c")]


def _token_sets(line):
    """The sets by which a line matches others: its words, its five-word shingles, both or all it has."""
    words = line.split()
    if len(words) < 5:
        return [{tuple(words)}] if words else []
    shingles = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    return [set(words)] * (len(words) <= 60) + [shingles] * (len(words) >= 49)


def _without_repeated_lines(rows):
    """The text of each document after comparing every line with all earlier ones."""
    kept, earlier = {}, []
    for i, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        lines = []
        for line in (text or "").split("\n"):
            sets = _token_sets(line)
            if not any(len(s & e) >= 0.8 * len(s | e) for s in sets for e in earlier):
                lines.append(line)
            earlier += sets
        kept[i] = None if text is None else "\n".join(lines)
    return kept


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_short_edited_lines_equal_brute_force(spark, monkeypatch, crowded):
    # Made-up lines of 5 to 48 words, each copied with up to four words changed, and lines of few different words.
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    rng = np.random.default_rng(11)
    bases = [[f"w{k}" for k in rng.zipf(1.3, n) % 300] for n in rng.integers(5, 49, 60)]
    rows = []
    for i in range(400):
        words = list(bases[i % 60])
        for k in rng.integers(0, len(words), rng.integers(0, 5)):
            words[k] = f"w{rng.integers(0, 300)}"
        rows.append((i, " ".join(words)))
    rows += [(500 + i, " ".join(rng.choice(["x", "y", "z", "u"], rng.integers(5, 8)))) for i in range(40)]
    kept = _without_repeated_lines(rows)
    assert 60 < sum(map(bool, kept.values())) < len(rows) - 60
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == kept


def test_one_changed_word_never_hides_a_match(spark):
    rows = []
    for n in (10, 30, 48, 49, 60, 61, 80):  # made-up lines, each followed by copies with a changed and an added word
        words = [f"{n}-{k}" for k in range(n)]
        changed, longer = [*words], [*words]
        changed[n // 2] = "other"
        longer.insert(n // 2, "more")
        rows += [(n * 10 + at, " ".join(copy)) for at, copy in enumerate((words, changed, longer))]
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in result.filter("text != ''").collect()} == {n * 10 for n in (10, 30, 48, 49, 60, 61, 80)}


def test_lines_of_edited_copies_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):  # made-up copies of one of four lines, each with up to six words changed
        words = [f"{i % 4}-{k}" for k in range((60, 61, 150, 400)[i % 4])]
        for k in rng.integers(0, len(words), rng.integers(0, 7)):
            words[k] = f"new{rng.integers(0, 3)}"
        rows.append((i, " ".join(words)))
    kept = _without_repeated_lines(rows)
    assert 4 < sum(map(bool, kept.values())) < len(rows)
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == kept


def test_short_lines_that_repeat_are_removed(spark):
    # Made-up lines of one to four words, some with other white space, and lines without words.
    rows = [(1, "All rights reserved.\n\nMenu\na b c d"), (2, "all rights reserved.\n \n\n Menu\t\nHome"),
            (3, "All  rights reserved.\na b c d e\na b c\nHome\nHome"), (4, "\n\nMenu Home")]
    kept = _without_repeated_lines(rows)
    assert kept == {1: rows[0][1], 2: "all rights reserved.\n \n\nHome", 3: "a b c d e\na b c", 4: rows[3][1]}
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == kept


def test_one_of_two_matching_lines_stays_when_their_rows_share_an_id(spark):
    words = [f"w{i}" for i in range(80)]
    edited = words[:40] + ["other"] + words[41:]
    rows = [(1, " ".join(words)), (1, " ".join(edited))]
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(bool(r.text) for r in result.collect()) == [False, True]


def test_only_keys_of_lines_that_may_match_are_kept(spark):
    # Sizes and places in short form, as rows in their order, cut into batches at every place.
    rng = np.random.default_rng(5)
    rows = [(int(t), int(s), int(rng.integers(0, s // 5 + 1))) for t, s in zip(rng.integers(-9, 9, 60), rng.integers(5, 90, 60))]
    rows = sorted([*rows, (20, 30, 0), (21, 30, 0), (22, 30, 0), (22, 31, 1)])

    def fits(a, b):
        return b[1] <= 2.25 * (a[1] - a[2]) - a[1] + 1e-6

    expected = {i for i, a in enumerate(rows) for j, b in enumerate(rows)
                if a[0] == b[0] and (i < j and fits(a, b) or j < i and fits(b, a))}
    short = [t << 24 | size << 8 | place for t, size, place in rows]
    batch = pa.RecordBatch.from_pydict({"short": short, "row": list(range(len(rows)))})
    assert 0 < len(expected) < len(rows)
    for step in (1, 2, 7, len(rows)):
        cut = [batch.slice(i, step) for i in range(0, len(rows), step)]
        found = [i for part in line_dedup._with_partners(iter(cut), 0.8) for i in part["row"].to_pylist()]
        assert found == sorted(expected)


def test_edited_copies_of_a_line_of_very_many_words_match(spark):
    words = [f"w{i}" for i in range(70_000)]
    edited = words[:300] + ["other"] + words[301:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "five words of another line")],
                                 "doc_id long, text string")
    kept = {r.doc_id: len(r.text) > 0 for r in drop_repeated_lines(docs).collect()}
    assert kept == {1: True, 2: False, 3: True}


def test_a_text_of_very_many_lines(spark):
    lines = [f"line {i % 150_000}" for i in range(200_000)]  # made up; the last 50,000 repeat the first ones
    result = drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"))
    assert result.first().text == "\n".join(lines[:150_000])


def test_repeated_lines_equal_brute_force(spark):
    docs, rows = _documents(spark)
    kept = _without_repeated_lines(rows)
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns and result.count() == len(rows)
    assert {r.doc_id: r.text for r in result.collect()} == kept
    assert sorted(map(str, result.drop("text").collect())) == sorted(map(str, docs.drop("text").collect()))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    docs, rows = _documents(spark)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    # Share by weight, over and over, until no source is above three times its size.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left = {}, set(order)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        over = {s for s in left if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        left -= over
    targets |= {s: level * weights[s] for s in left}
    taken = {}
    for r in mixed:
        assert r.mix.size == len((r.text or "").split()) and r.mix.taken <= 3 * r.mix.size
        assert r.mix.target == pytest.approx(targets[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.mix.taken
    assert taken == {s: pytest.approx(target, abs=1 + 2 * 160) for s, target in targets.items()}
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(docs.limit(0)).count() == 0


def test_mix_takes_nothing_from_sources_without_words(spark):
    rows = [(1, None, "a"), (2, " \n", "a"), (3, "", None), (4, "some words here", "b"), (5, "more words", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r.mix for r in mix_sources(docs).collect()}
    assert [mixed[i].taken for i in (1, 2, 3)] == [0, 0, 0] and mixed[1].target == mixed[3].target == 0
    assert mixed[4].taken + mixed[5].taken == 5
    assert {r.doc_id for r in mixed_documents(docs).collect()} == {4, 5}
    assert {r.mix.taken for r in mix_sources(docs.filter("doc_id < 4")).collect()} == {0}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "It's 3.5, isn't it?\nYes.", "É́ \x85a\tb 中文。", "word " * 9000, "It's 3.5, isn't it?\nYes."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, path, 2).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [x for p in own for x in p.ids]
        assert ids == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.length for p in own] == binary_lengths(len(ids)) and {p.doc_tokens for p in own} == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) for p in own)


def test_few_new_words_are_encoded_at_once(monkeypatch):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, sizes = tokenizer._encode_words, []
    monkeypatch.setattr(tokenizer, "_encode_words", lambda words: sizes.append(len(words)) or encode(words))
    text = " ".join(f"word{i}" for i in range(25_000))
    ids, counts = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000


def test_every_letter_before_a_full_stop_or_comma_keeps_its_token_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    texts = [" ".join(f"a{x}. {x}, {x}." for x in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for piece in pack_documents(docs, path, 2).orderBy("doc_id", "start").collect():
        found[piece.doc_id] += piece.ids
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert found == {i: encoding.ids + [2] for i, encoding in enumerate(expected)}


@pytest.mark.parametrize("components", [1, 20, 64, 384])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, components):
    # Small cells, so that the search takes several radii and splits the cell of the copies.
    monkeypatch.setattr(code_search, "CODES_PER_CELL", 20)
    monkeypatch.setattr(code_search, "_LARGEST_CELL", 40)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(30, components)), 10, axis=0)
    vectors[rng.random(vectors.shape) < 0.03] *= -1
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 40, axis=0)])
    table = [*enumerate(vectors.tolist()), (None, [1.0]), (999, None)]
    rows = spark.createDataFrame(table, "id long, v array<double>").withColumn("code", sign_code("v"))
    found = nearest_codes(rows, rows.filter("id % 20 = 0"), k=5).collect()
    bits = vectors > 0
    expected = {(q, rank + 1, i, d) for q in range(0, len(bits), 20) for rank, (d, i) in enumerate(sorted(
        (int((bits[q] ^ code).sum()), i) for i, code in enumerate(bits))[:5])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_codes_of_few_rows(spark):
    rows = spark.createDataFrame([(1, [1.0] + [-1.0] * 62 + [1.0] * 2), (2, []), (3, None)], "id long, v array<double>")
    coded = rows.withColumn("code", sign_code("v"))
    assert [r.code for r in coded.orderBy("id").collect()] == [[1 - 2 ** 63, 1], [0], None]
    assert sorted(map(tuple, nearest_codes(coded, coded).collect())) == [(1, 1, 1, 0), (1, 2, 2, 3), (2, 1, 2, 0), (2, 2, 1, 3)]
    assert nearest_codes(coded.limit(0), coded).collect() == nearest_codes(coded, coded.limit(0)).collect() == []


def test_url_rules_and_purity(spark):
    rules = (ListRule("block", "bad.example", "/"), ListRule("allow", "bad.example", "/ok/"))
    # Made-up addresses; the host with an unwanted word is blocked by its own pages.
    urls = ["http://x.BAD.example/a", "http://bad.example/ok/1", "http://notbad.example/a", None, "mailto:x", "http://h"]
    urls += [f"http://casino.example/p/{i}" for i in range(40)]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, ["casino"])
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in rows.collect()}
    assert found[0] == ("x.bad.example", "bad.example/", "block") and found[1][1:] == ("bad.example/ok/", "allow")
    assert found[2][1:] == (None, "allow") and found[3] == found[4] == ("", None, "allow") and found[5][0] == "h"
    assert all(found[i][2] == "block" for i in range(6, 46)) and re.match("casino", found[6][0])


# Made-up pages: one of prose, one of key words in a row, one of links with a long script.
PROSE = "<title>t</title><a href='/'>Home</a><p>" + "Some words of prose. " * 30
LISTED = "<p>" + "<b>word</b> | offer | " * 90
LINKS = "<script>" + "var x = 1; " * 90 + "</script>" + "<li><a href='/x'>Another offer to look at</a></li>" * 30


def test_pages_without_content_are_blocked_on_any_host(spark):
    rows = [(i, f"http://plain.example/{kind}/{i}", html) for i, (kind, html) in enumerate(
        [("text", PROSE), ("links", LINKS), ("listed", LISTED), ("short", "<p>Soon.</p>")] * 20 + [("unknown", None)])]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), (), html_col="html")
    verdicts = {(r.path.split("/")[1], r.verdict) for r in found.collect()}
    assert verdicts == {("text", "allow"), ("links", "block"), ("listed", "block"), ("short", "block"), ("unknown", "allow")}


def test_one_unwanted_page_blocks_its_branch(spark):
    urls = ["http://casino.example/a", "http://plain.example/a"]  # made up
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), (), ["casino"])
    assert {r.page_id: r.verdict for r in found.collect()} == {0: "block", 1: "allow"}


def test_deep_branches_are_judged_apart(spark):
    rows = [(i, f"http://plain.example/a/b/c/d/e/{'links' if i % 2 else 'text'}/{i}", LINKS if i % 2 else PROSE)
            for i in range(40)]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), (), html_col="html")
    assert {(r.page_id % 2, r.verdict) for r in found.collect()} == {(0, "allow"), (1, "block")}
