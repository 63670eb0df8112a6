"""The queries over whole tables, against plain Python over the same rows."""

import hashlib

import pytest

from tests.llm.test_personal_data import PATTERNS, _plain
from wardlake.llm import queries


@pytest.mark.parametrize("zone", ["sf0.001", "odd"])
def test_personal_data_of_all_documents(spark, data_dir, zone):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{zone}/documents.parquet").collect()}
    found = queries.personal_data(spark, f"{data_dir}/{zone}")
    assert found.dtypes == [("doc_id", "bigint"), *((f"n_{kind}", "bigint") for kind in PATTERNS),
                            ("base_sha256", "string"), ("spans", "string")]
    rows = found.collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_card for r in rows) > 0
    for r in rows:
        plain = _plain(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in plain) for kind in PATTERNS]
