"""Approximate reports stay inside their error bounds; patient linking equals a
brute-force union-find over all pairs of a small table."""

from collections import defaultdict

from wardlake.plans import reports
from wardlake.testing import duckdb_rows


def test_approx_distinct_patients(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r.icd10_code: (r.rows, r.approx_patients) for r in
           reports.approx_distinct_patients_by_code(spark, root).collect()}
    _, exact = duckdb_rows(root, """
        WITH s AS (SELECT DISTINCT ON (encounter_id) encounter_id, patient_id FROM encounters)
        SELECT d.icd10_code, count(*), count(DISTINCT s.patient_id)
        FROM diagnoses d JOIN s USING (encounter_id) GROUP BY 1""")
    assert len(got) == len(exact)
    for code, rows, patients in exact:
        assert got[code][0] == rows
        assert abs(got[code][1] - patients) <= max(1, 0.05 * patients), code


def test_approx_los_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    los = reports.completed_stays(spark, root)
    values = defaultdict(list)
    for r in los.select("admission_type", "length_of_stay_days").collect():
        values[r[0]].append(r[1])
    for r in reports.approx_los_quantiles(spark, root).collect():
        vs = values[r.admission_type]
        n = len(vs)
        assert r.stays == n
        for q, v in ((0.5, r.los_p50), (0.9, r.los_p90)):
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def _norm(s):
    return (s or "").strip().lower()


def test_master_patient_index_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pats = spark.read.parquet(f"{root}/patients.parquet").collect()
    ids = sorted({p.patient_id for p in pats})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def eligible(p):
        return _norm(p.last_name) not in ("", "unknown") and (p.date_of_birth or "").strip() != ""

    groups = defaultdict(list)
    for p in pats:
        if eligible(p):
            groups[(_norm(p.last_name), p.date_of_birth.strip())].append(p)
    for members in groups.values():
        # all pairs inside one (last name, birth date) block: small here, and only in the test
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                same_first = _norm(a.first_name) != "" and _norm(a.first_name) == _norm(b.first_name)
                za, zb = (a.zip_code or "").strip()[:5], (b.zip_code or "").strip()[:5]
                if same_first or (za != "" and za == zb):
                    ra, rb = find(a.patient_id), find(b.patient_id)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(set)
    for i in ids:
        comp[find(i)].add(i)
    expected = {i: (min(comp[find(i)]), len(comp[find(i)])) for i in ids}
    got = {r.patient_id: (r.master_patient_id, r.cluster_size) for r in
           reports.master_patient_index(spark, root).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_stratified_claim_sample(spark, data_dir):
    import math
    root = f"{data_dir}/sf0.1"
    claims = spark.read.parquet(f"{root}/claims.parquet")
    sample = reports.stratified_claim_sample(spark, root, seed=11, fraction=0.01)
    n = dict(claims.groupBy("insurance_provider").count().collect())
    k = dict(sample.groupBy("insurance_provider").count().collect())
    for insurer, total in n.items():
        assert abs(k.get(insurer, 0) - total * 0.01) <= 4 * math.sqrt(total * 0.01) + 1, insurer
    assert sorted(map(tuple, sample.collect())) == sorted(
        map(tuple, reports.stratified_claim_sample(spark, root, seed=11, fraction=0.01).collect()))
    assert sample.exceptAll(claims).count() == 0
