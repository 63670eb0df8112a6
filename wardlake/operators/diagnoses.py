"""Primary diagnoses and the joins that attach them to claims and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import amount


def primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnoses whose is_primary is exactly ``true`` (case-sensitive, untrimmed).

    An encounter may have several primaries (each re-sent copy of a stay got its
    own batch) or none.
    """
    return diagnoses.filter(F.col("is_primary") == F.lit("true"))


def typed_claims(claims: DataFrame) -> DataFrame:
    """Claims with the three amounts read as DECIMAL(12,2) (bad text -> NULL)."""
    return claims.withColumns({c: amount(c) for c in ("billed_amount", "allowed_amount", "paid_amount")})


def claims_with_diagnosis(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each claim paired with every primary diagnosis of its encounter.

    A left equi-join: uncoded claims keep one row with NULL diagnosis columns, and
    several primaries repeat the claim. Spark chooses broadcast or sort-merge by
    the measured size; nothing is forced, since diagnoses grow with stays.
    """
    primary = primary_diagnoses(diagnoses).select("encounter_id", "diagnosis_id", "icd10_code", "description")
    return typed_claims(claims).select(
        "claim_id", "encounter_id", "insurance_provider", "claim_status",
        "billed_amount", "allowed_amount", "paid_amount",
    ).join(primary, "encounter_id", "left").select(
        "claim_id", "encounter_id", "insurance_provider", "claim_status", "billed_amount",
        "allowed_amount", "paid_amount", "diagnosis_id", "icd10_code", "description",
    )


def stays_with_diagnosis(los: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each staged stay (with its length of stay) paired with its primaries;
    undiagnosed stays are kept once with NULL diagnosis columns."""
    primary = primary_diagnoses(diagnoses).select("encounter_id", "diagnosis_id", "icd10_code", "description")
    return los.select("encounter_id", "admission_type", "length_of_stay_days").join(
        primary, "encounter_id", "left").select(
        "encounter_id", "admission_type", "length_of_stay_days", "diagnosis_id", "icd10_code", "description")


def first_primary(diagnoses: DataFrame) -> DataFrame:
    """One primary diagnosis per encounter: the one with the smallest diagnosis_id.

    A two-phase ``min_by`` aggregate, so an encounter with very many rows is
    reduced map-side before the shuffle.
    """
    return primary_diagnoses(diagnoses).groupBy("encounter_id").agg(
        F.min_by(F.struct("diagnosis_id", "icd10_code", "description"), F.col("diagnosis_id")).alias("_d")
    ).select("encounter_id", "_d.diagnosis_id", "_d.icd10_code", "_d.description")


def description_variants(diagnoses: DataFrame) -> DataFrame:
    """Codes written with two or more description texts (exact comparison)."""
    per_text = diagnoses.groupBy("icd10_code", "description").agg(F.count(F.lit(1)).alias("_rows"))
    return per_text.groupBy("icd10_code").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").alias("diagnosis_rows"),
        # most rows first, then the smallest text
        F.min_by("description", F.struct((-F.col("_rows")).alias("r"), F.col("description").alias("d"))).alias(
            "main_description"),
    ).filter(F.col("variants") >= 2)


def diagnosis_cooccurrence(diagnoses: DataFrame) -> DataFrame:
    """Encounters carrying each pair of codes together.

    Rows are first reduced to distinct (encounter, code), which bounds the pairs
    of one encounter by the size of the code list however many rows it has.
    """
    codes = diagnoses.select("encounter_id", "icd10_code").distinct()
    a = codes.select("encounter_id", F.col("icd10_code").alias("code_a"))
    b = codes.select("encounter_id", F.col("icd10_code").alias("code_b"))
    pairs = a.join(b, "encounter_id").filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("encounters"))


def diagnoses_per_stay_distribution(staged: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """How many staged stays carry 0, 1, 2, ... distinct codes."""
    per_enc = diagnoses.groupBy("encounter_id").agg(F.count_distinct("icd10_code").alias("_k"))
    stays = staged.select("encounter_id").join(per_enc, "encounter_id", "left")
    return stays.groupBy(F.coalesce(F.col("_k"), F.lit(0)).cast("int").alias("n_codes")).agg(
        F.count(F.lit(1)).alias("stays"))


def approx_distinct_patients_by_code(staged: DataFrame, diagnoses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct-patient estimate per code.

    HLL sketches merge map-side, so a code holding a large share of rows costs no
    more than any other; rsd 0.01 keeps the error well inside 5%.
    """
    patients = staged.select("encounter_id", "patient_id")
    rows = diagnoses.select("encounter_id", "icd10_code").join(patients, "encounter_id")
    return rows.groupBy("icd10_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
