"""Synthetic generators: laws hold on every row, rates within tolerance, and
the output does not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from wardlake.operators import synthetic as syn
from wardlake.plans import synthesis
from wardlake.plans.zones import raw, staged_encounters


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gen_encounters_rates_and_ids(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    enc = synthesis.gen_encounters(spark, root).cache()
    n = enc.count()
    ids = enc.agg(F.min("encounter_id"), F.max("encounter_id"), F.count_distinct("encounter_id")).first()
    assert tuple(ids) == (1, n, n)
    per = enc.groupBy("patient_id").count()
    patients = raw(spark, root, "patients").select("patient_id").distinct().count()
    assert patients >= 10_000
    assert abs(n / patients - 2.175) < 0.1
    heavy = per.filter("count >= 4").count() / patients
    assert abs(heavy - 0.15) < 0.02
    los = enc.select(F.datediff(F.to_date("discharge_date"), F.to_date("admission_date")).alias("d"))
    assert los.agg(F.min("d"), F.max("d")).first() == (0, 14)


def test_gen_encounters_partition_independent(spark, data_dir):
    ids = raw(spark, f"{data_dir}/sf0.01", "patients").select("patient_id").distinct()
    a = syn.generate_encounters(ids.repartition(1), seed=7)
    b = syn.generate_encounters(ids.repartition(13), seed=7)
    assert _rows(a) == _rows(b)


def test_gen_claims_laws(spark, data_dir):
    claims = synthesis.gen_claims(spark, f"{data_dir}/sf0.01").cache()
    rows = raw(spark, f"{data_dir}/sf0.01", "encounters").count()
    n = claims.count()
    assert abs(n / rows - 0.95) < 0.01
    bad = claims.filter(
        (F.col("billed_amount") < 500) | (F.col("billed_amount") > 45000)
        | ((F.col("claim_status") == "Denied") & ((F.col("allowed_amount") != 0) | (F.col("paid_amount") != 0)))
        | ((F.col("claim_status") == "Pending") & (F.col("allowed_amount").isNotNull() | F.col("paid_amount").isNotNull()))
        | (F.col("paid_amount") > F.col("allowed_amount")) | (F.col("allowed_amount") > F.col("billed_amount")))
    assert bad.count() == 0
    for status, share in claims.groupBy("claim_status").count().collect():
        assert abs(share / n - 0.25) < 0.015, status
    assert claims.agg(F.max("claim_id")).first()[0] == n


def test_gen_diagnoses_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dx = synthesis.gen_diagnoses(spark, root).cache()
    m = dx.count()
    assert dx.agg(F.max("diagnosis_id"), F.count_distinct("diagnosis_id")).first() == (m, m)
    rows = raw(spark, root, "encounters").count()
    batches = dx.filter("is_primary = 'true'").count()
    assert abs(1 - batches / rows - 0.04) < 0.01
    assert abs(m / batches - 2) < 0.05
    for code, c in dx.groupBy("icd10_code").count().collect():
        assert abs(c / m - 0.1) < 0.01, code


def test_injections(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    staged = staged_encounters(spark, root)
    n = staged.count()
    drift = synthesis.inject_date_drift(spark, root).cache()
    share = drift.filter(F.col("admission_date_text").contains("/")).count() / n
    assert abs(share - 0.10) < 0.01
    back = drift.filter(F.col("admission_date").isNotNull()).select(
        (F.coalesce(F.try_to_date("admission_date_text", "yyyy-MM-dd"),
                    F.try_to_date("admission_date_text", "MM/dd/yyyy")) == F.col("admission_date")).alias("ok"))
    assert back.filter(~F.col("ok")).count() == 0
    dup = synthesis.inject_duplicates(spark, root)
    assert dup.count() == n + int(n * 0.02)
    twice = dup.groupBy("encounter_id").count().filter("count > 1")
    assert twice.count() == int(n * 0.02) and twice.filter("count > 2").count() == 0


def test_shuffle_rows_positions(spark, data_dir):
    root = f"{data_dir}/odd"
    enc = raw(spark, root, "encounters")
    out = synthesis.shuffle_rows(spark, root, seed=3).cache()
    n = enc.count()
    assert sorted(r.position for r in out.select("position").collect()) == list(range(1, n + 1))
    assert _rows(out.drop("position")) == _rows(enc)
    again = syn.shuffle_rows(enc.repartition(5), seed=3)
    assert _rows(again) == _rows(out)


def test_drop_at_random_is_sub_multiset(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    enc = raw(spark, root, "encounters")
    kept = synthesis.drop_at_random(spark, root, rate=0.05)
    n, k = enc.count(), kept.count()
    assert abs((n - k) / n - 0.05) < 0.01
    assert kept.exceptAll(enc).count() == 0


@pytest.mark.parametrize("rate", [0.03])
def test_open_stays(spark, data_dir, rate):
    out = synthesis.inject_open_stays(spark, f"{data_dir}/sf0.01", rate=rate)
    staged = staged_encounters(spark, f"{data_dir}/sf0.01").filter(F.col("discharge_date").isNotNull())
    blanked = out.join(staged.select("encounter_id"), "encounter_id").filter(F.col("discharge_date").isNull())
    assert abs(blanked.count() / staged.count() - rate) < 0.005
    assert out.filter(F.col("discharge_date").isNull() != F.col("discharge_disposition").isNull()).filter(
        F.col("discharge_date").isNull()).count() == 0


def test_empty_inputs_give_empty_tables(spark):
    from wardlake.schemas import ENCOUNTERS
    empty = spark.createDataFrame([], ENCOUNTERS)
    assert syn.generate_claims(empty).count() == 0
    assert syn.generate_diagnoses(empty).columns == ["diagnosis_id", "encounter_id", "icd10_code", "description",
                                                    "is_primary"]
    assert syn.shuffle_rows(empty).count() == 0
    assert syn.generate_patients(spark, 0).count() == 0
    pats = syn.generate_patients(spark, 25, seed=5)
    assert pats.count() == 25 and pats.filter(F.length("zip_code") != 5).count() == 0


def test_gen_patients_one_row_per_id(spark, data_dir):
    root = f"{data_dir}/odd"
    pats = synthesis.gen_patients(spark, root).cache()
    ids = raw(spark, root, "patients").select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    assert pats.count() == ids.count() == pats.select("patient_id").distinct().count()
    assert pats.join(ids, "patient_id", "left_anti").count() == 0
    age = F.datediff(F.lit("2026-01-01").cast("date"), F.to_date("date_of_birth"))
    assert pats.filter((age < 0) | (age >= 96 * 365)).count() == 0
    assert {r[0] for r in pats.select("gender").distinct().collect()} <= {"M", "F"}
    assert _rows(pats) == _rows(synthesis.gen_patients(spark, root).repartition(5))


def test_gen_providers_covers_every_referenced_id(spark, data_dir):
    root = f"{data_dir}/odd"
    roster = synthesis.gen_providers(spark, root).cache()
    attending = raw(spark, root, "encounters").select(F.col("attending_provider_id").alias("provider_id")).filter(
        F.col("provider_id").isNotNull())
    listed = raw(spark, root, "providers").select("provider_id").filter(F.col("provider_id").isNotNull())
    assert attending.unionByName(listed).join(roster, "provider_id", "left_anti").count() == 0
    assert roster.count() == roster.select("provider_id").distinct().count()
    assert roster.filter(~F.col("npi_number").rlike("^[0-9]{10}$")).count() == 0
    counted = syn.generate_providers(spark, 40, seed=7)
    assert counted.count() == 40 and counted.filter(F.col("provider_id") == "PROV040").count() == 1
