"""Declared schemas of the raw hospital tables and the fixed value domains.

Raw tables are always read with these schemas; types are never inferred, so
digit-only identifiers such as ZIP codes and NPI numbers keep their leading
zeros and amounts and dates stay text until a job parses them on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENTS = _schema(
    ("patient_id", _L), ("first_name", _S), ("last_name", _S), ("date_of_birth", _S),
    ("gender", _S), ("address", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ("insurance_provider", _S),
)
PROVIDERS = _schema(
    ("provider_id", _S), ("first_name", _S), ("last_name", _S), ("specialty", _S),
    ("department", _S), ("npi_number", _S),
)
ENCOUNTERS = _schema(
    ("encounter_id", _L), ("patient_id", _L), ("admission_date", _S), ("discharge_date", _S),
    ("admission_type", _S), ("discharge_disposition", _S), ("attending_provider_id", _S),
)
DIAGNOSES = _schema(
    ("diagnosis_id", _L), ("encounter_id", _L), ("icd10_code", _S), ("description", _S),
    ("is_primary", _S),
)
CLAIMS = _schema(
    ("claim_id", _L), ("encounter_id", _L), ("patient_id", _L), ("billed_amount", _S),
    ("allowed_amount", _S), ("paid_amount", _S), ("claim_status", _S), ("insurance_provider", _S),
)
CLAIM_UPDATES = _schema(
    ("update_id", _L), ("claim_id", _L), ("claim_status", _S), ("allowed_amount", _S),
    ("paid_amount", _S), ("updated_at", T.TimestampType()), ("received_at", T.TimestampType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "encounters": ENCOUNTERS,
    "diagnoses": DIAGNOSES,
    "claims": CLAIMS,
    "claim_updates": CLAIM_UPDATES,
}

# The five tables the staging job reads (adjudication messages are merged separately).
STAGED_TABLES = ("patients", "providers", "encounters", "diagnoses", "claims")

# Staged encounters: the parsed admission date moves to the last position.
STAGED_ENCOUNTER_COLUMNS = (
    "encounter_id", "patient_id", "discharge_date", "admission_type",
    "discharge_disposition", "attending_provider_id", "admission_date",
)

# Value domains used by the synthetic generators, in the order the draws index them.
INSURERS = ("Aetna", "UnitedHealth", "Cigna", "Blue Cross", "Medicare", "Medicaid")
CLAIM_STATUSES = ("Paid", "Denied", "Pending", "Partially Paid")
SETTLED_STATUSES = ("Paid", "Denied", "Partially Paid")
ADMISSION_TYPES = ("Emergency", "Elective", "Urgent", "Newborn")
DISCHARGE_DISPOSITIONS = ("Home", "Skilled Nursing Facility", "Rehab", "Transferred", "Expired")
SPECIALTIES = (
    "Cardiology", "Internal Medicine", "Emergency Medicine", "Orthopedics", "Pediatrics",
    "Obstetrics", "Oncology", "Neurology", "General Surgery", "Psychiatry",
)
DEPARTMENTS = ("ICU", "ER", "Med-Surg", "Cardiology Unit", "Oncology Unit", "Maternity", "Outpatient")
# ICD-10 codes the generator draws from, each with its description text.
ICD10_CODES = (
    ("I50.9", "Heart failure, unspecified"),
    ("E11.9", "Type 2 diabetes mellitus without complications"),
    ("J18.9", "Pneumonia, unspecified organism"),
    ("N39.0", "Urinary tract infection"),
    ("I21.9", "Acute myocardial infarction, unspecified"),
    ("J44.9", "COPD, unspecified"),
    ("K21.9", "GERD without esophagitis"),
    ("M17.9", "Osteoarthritis of knee, unspecified"),
    ("F32.9", "Major depressive disorder, single episode"),
    ("O80", "Encounter for full-term uncomplicated delivery"),
)
