"""Tables kept up to date by batches equal those built from all rows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlake.operators.staging import stage_encounters
from wardlake.operators.stays import readmission_risk
from wardlake.plans import incremental
from wardlake.sources.keyed import KeyedTable


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stored(spark, location):
    return KeyedTable(spark, f"{location}/readmission_risk", "patient_id").read()


def test_upserts_equal_staging_everything(spark, data_dir, scratch):
    enc = spark.read.parquet(f"{data_dir}/odd/encounters.parquet")
    m = F.pmod("encounter_id", F.lit(3))
    incremental.upsert_encounters(spark, enc.filter(m.isin(0, 1)), scratch)
    once = _rows(incremental.upsert_encounters(spark, enc.filter(m.isin(1, 2)), scratch))
    again = _rows(incremental.upsert_encounters(spark, enc.filter(m.isin(1, 2)), scratch))
    assert once == again == _rows(stage_encounters(enc))


@pytest.mark.parametrize("batches", [2, 3])
@pytest.mark.parametrize("reverse", [False, True])
def test_readmissions_equal_a_whole_build_for_any_batches(spark, data_dir, scratch, batches, reverse):
    enc = spark.read.parquet(f"{data_dir}/odd/encounters.parquet")
    order = range(batches)[::-1] if reverse else range(batches)
    for k in order:
        incremental.refresh_readmission_risk(spark, enc.filter(F.pmod(F.xxhash64("*"), F.lit(batches)) == k), scratch)
    assert _rows(_stored(spark, scratch)) == _rows(readmission_risk(stage_encounters(enc)))
    assert incremental.refresh_readmission_risk(spark, enc, scratch).collect() == []


ENCOUNTERS = ("encounter_id long, patient_id long, admission_date string, discharge_date string, admission_type string, "
              "discharge_disposition string, attending_provider_id string")


def _stay(encounter, patient, admitted, discharged):
    return encounter, patient, admitted, discharged, "Urgent", "Home", "PROV00001"


def test_changes_name_late_stays_and_those_after_them(spark, scratch):
    def refresh(*rows):
        found = incremental.refresh_readmission_risk(spark, spark.createDataFrame(rows, ENCOUNTERS), scratch)
        return {r.encounter_id: tuple(r)[1:] for r in found.collect()}
    day = dt.date
    refresh(_stay(1, 7, "2024-01-01", "2024-01-05"), _stay(2, 7, "2024-03-01", "2024-03-04"),
            _stay(3, 7, "2024-09-01", None), _stay(4, 8, "2024-01-01", "2024-01-02"))
    # A late stay makes the one after it a readmission; the others are not touched.
    assert refresh(_stay(9, 7, "2024-02-10", "2024-02-20")) == {
        9: (7, "new", None, day(2024, 1, 5), None, False), 2: (7, "updated", day(2024, 1, 5), day(2024, 2, 20), False, True)}
    # The open stay is closed; a stay turns out to be another patient's, which changes both chains.
    assert set(refresh(_stay(3, 7, "2024-09-01", "2024-09-03"))) == {3}
    assert refresh(_stay(9, 8, "2024-02-10", "2024-02-20")) == {
        9: (8, "updated", day(2024, 1, 5), day(2024, 1, 2), False, False),
        2: (7, "updated", day(2024, 2, 20), day(2024, 1, 5), True, False)}
    stored = spark.read.parquet(f"{scratch}/readmission_risk_changes")
    assert stored.groupBy("batch").count().orderBy("batch").collect() == [(1, 4), (2, 2), (3, 1), (4, 2)]


def test_a_stop_while_the_mart_is_written(spark, scratch, monkeypatch):
    rows = [_stay(i, i % 3, f"2024-01-{i + 1:02}", f"2024-01-{i + 2:02}") for i in range(20)]
    first, late = (spark.createDataFrame(rows[k::2], ENCOUNTERS) for k in (0, 1))
    incremental.refresh_readmission_risk(spark, first, scratch)
    before = _rows(_stored(spark, scratch))

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_add", stop)
        with pytest.raises(InterruptedError):
            incremental.refresh_readmission_risk(spark, late, scratch)
    assert _rows(_stored(spark, scratch)) == before
    assert incremental.refresh_readmission_risk(spark, late, scratch).filter("change = 'new'").count() == 10
    assert _rows(_stored(spark, scratch)) == _rows(readmission_risk(stage_encounters(spark.createDataFrame(rows, ENCOUNTERS))))
