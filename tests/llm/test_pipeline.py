"""The corpus pipeline on a few made-up documents."""

import corpus_pipeline

LINES = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")]


def test_stages_keep_one_copy_of_each_text(spark, scratch):
    # The only text of source "b" repeats one of "a", so nothing of that source is left to mix.
    rows = [(1, LINES[0], "en", "a", 0), (2, LINES[0], "en", "b", 0), (3, f"{LINES[1]}\n{LINES[2]}", "en", "c", 0),
            (4, None, "en", "d", 0), (5, "too short", "en", "d", 0), (6, LINES[3], None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert {1, 3, 6} >= set(tokens) and 3 in tokens
    assert all(sum(p.length for p in pieces if p.doc_id == i) % n == 0 for i, n in tokens.items())


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
