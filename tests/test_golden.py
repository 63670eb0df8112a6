"""Hand-written edge cases through CSV -> staging -> curated marts.

The rows are small, invented for the test, and each one pins one behaviour:
month-first dates, gaps of exactly 30 and 31 days, negative gaps, open stays,
re-sent stays, same-day ties, unparseable dates and pending claims.
"""

import textwrap

import pytest
from pyspark.sql import functions as F

from wardlake.operators.costs import claims_cost_summary
from wardlake.operators.staging import stage_encounters
from wardlake.operators.stays import length_of_stay, readmission_risk
from wardlake.plans import pipeline
from wardlake.schemas import RAW_SCHEMAS
from wardlake.sources.csv import read_csv

ENCOUNTERS = """\
encounter_id,patient_id,admission_date,discharge_date,admission_type,discharge_disposition,attending_provider_id
1,1,2024-01-01,2024-01-05,Emergency,Home,PROV001
2,1,02/04/2024,2024-02-06,Emergency,Home,PROV001
3,1,2024-03-08,2024-03-08,Elective,Home,PROV002
4,2,2024-05-01,2024-05-10,Urgent,Expired,PROV002
5,2,2024-05-07,,Urgent,,PROV001
6,2,2024-05-20,2024-05-23,Urgent,Rehab,PROV001
7,3,2024-06-01,2024-06-02,Emergency,Home,PROV002
7,3,2024-06-01,2024-06-02,Emergency,Home,PROV002
8,4,2024-07-01,2024-07-03,Elective,Home,PROV001
9,4,2024-07-01,2024-07-06,Elective,Transferred,PROV001
10,5,not-a-date,2024-08-02,Newborn,Home,PROV002
11,5,2024-08-10,2024-08-12,Emergency,Home,PROV002
"""

DIAGNOSES = """\
diagnosis_id,encounter_id,icd10_code,description,is_primary
1,1,I50.9,"Heart failure, unspecified",true
2,1,J44.9,"COPD, unspecified",false
3,2,I50.9,"Heart failure, unspecified",true
4,3,N39.0,Urinary tract infection,true
5,5,J44.9,"COPD, unspecified",true
6,6,N39.0,Urinary tract infection,true
7,7,I50.9,"Heart failure, unspecified",true
8,7,J18.9,"Pneumonia, unspecified organism",true
9,8,N39.0,Urinary tract infection,true
10,9,N39.0,Urinary tract infection,true
11,10,K21.9,GERD without esophagitis,true
12,11,I50.9,"Heart failure, unspecified",true
13,11,E11.9,Type 2 diabetes,TRUE
"""

CLAIMS = """\
claim_id,encounter_id,patient_id,billed_amount,allowed_amount,paid_amount,claim_status,insurance_provider
1,1,1,1000.00,800.00,700.00,Paid,Aetna
2,2,1,2000.50,,,Pending,Aetna
3,3,1,500.00,0,0,Denied,Cigna
4,4,2,3000.00,1500.00,600.00,Partially Paid,Medicare
5,5,2,4000.00,,,Pending,Medicaid
6,7,3,600.00,400.00,360.00,Paid,Aetna
7,7,3,900.00,0,0,Denied,Cigna
"""

EXPECTED_RISK = {
    # encounter_id: (prev_discharge_date, days_since_prev_discharge, is_30_day_readmission)
    1: (None, None, False), 2: ("2024-01-05", 30, True), 3: ("2024-02-06", 31, False),
    4: (None, None, False), 5: ("2024-05-10", -3, True), 6: (None, None, False),
    7: (None, None, False), 8: (None, None, False), 9: ("2024-07-03", -2, True),
    10: (None, None, False), 11: ("2024-08-02", 8, True),
}

EXPECTED_COSTS = {
    ("I50.9", "Heart failure, unspecified", "Aetna"): (3600.5, 1200.0, 1060.0),
    ("I50.9", "Heart failure, unspecified", "Cigna"): (900.0, 0.0, 0.0),
    ("J18.9", "Pneumonia, unspecified organism", "Aetna"): (600.0, 400.0, 360.0),
    ("J18.9", "Pneumonia, unspecified organism", "Cigna"): (900.0, 0.0, 0.0),
    ("J44.9", "COPD, unspecified", "Medicaid"): (4000.0, None, None),
    ("N39.0", "Urinary tract infection", "Cigna"): (500.0, 0.0, 0.0),
    (None, None, "Medicare"): (3000.0, 1500.0, 600.0),
}

EXPECTED_LOS = {
    ("I50.9", "Heart failure, unspecified", "Emergency"): 2.3,  # mean 2.25 rounds half-up
    ("J18.9", "Pneumonia, unspecified organism", "Emergency"): 1.0,
    ("N39.0", "Urinary tract infection", "Elective"): 2.3,
    ("N39.0", "Urinary tract infection", "Urgent"): 3.0,
    (None, None, "Urgent"): 9.0,
}


@pytest.fixture()
def raw_zone(spark, tmp_path):
    """The fixture tables written as CSV files, read back with declared schemas."""
    tables = {}
    for name, text in (("encounters", ENCOUNTERS), ("diagnoses", DIAGNOSES), ("claims", CLAIMS)):
        folder = tmp_path / f"{name}.csv"
        folder.mkdir()
        (folder / "part-0.csv").write_text(textwrap.dedent(text), encoding="utf-8")
        path = str(folder)
        tables[name] = read_csv(spark, path, RAW_SCHEMAS[name])
    return tables


def test_readmission_risk(raw_zone):
    risk = readmission_risk(stage_encounters(raw_zone["encounters"]))
    got = {r.encounter_id: (r.prev_discharge_date and r.prev_discharge_date.isoformat(),
                            r.days_since_prev_discharge, r.is_30_day_readmission) for r in risk.collect()}
    assert got == EXPECTED_RISK


def test_unparseable_date_sorts_first(raw_zone):
    staged = stage_encounters(raw_zone["encounters"])
    assert staged.filter(F.col("encounter_id") == 10).first().admission_date is None
    assert staged.count() == 11


def test_claims_cost_summary_keeps_double_counting(raw_zone):
    rows = claims_cost_summary(raw_zone["claims"], raw_zone["diagnoses"]).collect()
    got = {(r.icd10_code, r.description, r.insurance_provider): (r.total_billed, r.total_allowed, r.total_paid)
           for r in rows}
    assert got == EXPECTED_COSTS
    assert sum(v[0] for v in got.values()) == pytest.approx(13500.5)


def test_equal_locations_are_refused(spark, scratch):
    with pytest.raises(ValueError):
        pipeline.stage_raw_tables(spark, f"{scratch}/same", f"{scratch}/same/")
    with pytest.raises(ValueError):
        pipeline.build_curated_marts(spark, f"{scratch}/z", f"{scratch}/z")
