"""Data-quality views of the raw feed: rule counts, orphans, duplicates, quarantine.

Every membership test ("not in patients") is an anti-join against the distinct
keys of the parent table, so the parent side is reduced before the shuffle and
Spark may broadcast it when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import iso_date, parse_admission_date
from wardlake.functions.numbers import amount


def _keys(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(col).alias(alias or col)).distinct()


def _bad_amount(c: str):
    text = F.col(c)  # any size counts as a number, also beyond the range of a stored amount
    return text.isNotNull() & (text != "") & text.try_cast("decimal(38,2)").isNull()


def validate_raw_tables(patients: DataFrame, providers: DataFrame, encounters: DataFrame,
                        diagnoses: DataFrame, claims: DataFrame) -> DataFrame:
    """Violations per (table, rule), reporting every rule with zero where nothing fails."""
    known_patients = _keys(patients, "patient_id", "_pid").withColumn("_known_patient", F.lit(True))
    known_providers = _keys(providers, "provider_id", "_prov").withColumn("_known_provider", F.lit(True))
    enc_ids = _keys(encounters, "encounter_id", "_eid").withColumn("_known_encounter", F.lit(True))

    enc = (encounters
           .join(known_patients, F.col("patient_id") == F.col("_pid"), "left")
           .join(known_providers, F.col("attending_provider_id") == F.col("_prov"), "left"))
    enc_counts = enc.agg(
        (F.count(F.lit(1)) - F.count_distinct("encounter_id")).alias("repeated_key"),
        F.count_if(parse_admission_date("admission_date").isNull()).alias("bad_admission_date"),
        F.count_if(F.col("discharge_date").isNull() | (F.col("discharge_date") == "")).alias("open_stay"),
        F.count_if(F.col("_known_patient").isNull()).alias("unknown_patient"),
        F.count_if(F.col("_known_provider").isNull()).alias("unknown_provider"),
    )
    pat_counts = patients.agg((F.count(F.lit(1)) - F.count_distinct("patient_id")).alias("repeated_key"))
    dx = diagnoses.join(enc_ids, F.col("encounter_id") == F.col("_eid"), "left")
    dx_counts = dx.agg(
        F.count_if(F.col("_known_encounter").isNull()).alias("unknown_encounter"),
        F.count_if(~F.coalesce(F.col("is_primary").isin("true", "false"), F.lit(False))).alias("bad_is_primary"),
    )
    cl = claims.join(enc_ids, F.col("encounter_id") == F.col("_eid"), "left")
    billed, allowed, paid = amount("billed_amount"), amount("allowed_amount"), amount("paid_amount")
    cl_counts = cl.agg(
        F.count_if(F.col("_known_encounter").isNull()).alias("unknown_encounter"),
        F.count_if(_bad_amount("billed_amount") | _bad_amount("allowed_amount") | _bad_amount("paid_amount"))
        .alias("bad_amount"),
        F.count_if(F.coalesce((paid > allowed) | (allowed > billed), F.lit(False))).alias("amount_order"),
    )
    npi = providers.groupBy("npi_number").agg(F.count(F.lit(1)).alias("_n"))
    prov_counts = npi.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_npi"))

    def melt(table: str, df: DataFrame, rules: list[str]) -> DataFrame:
        stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        return df.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule, violations)")

    parts = [
        melt("patients", pat_counts, ["repeated_key"]),
        melt("encounters", enc_counts, ["repeated_key", "bad_admission_date", "open_stay",
                                        "unknown_patient", "unknown_provider"]),
        melt("diagnoses", dx_counts, ["unknown_encounter", "bad_is_primary"]),
        melt("claims", cl_counts, ["unknown_encounter", "bad_amount", "amount_order"]),
        melt("providers", prov_counts, ["repeated_npi"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_reference_report(patients: DataFrame, providers: DataFrame, encounters: DataFrame,
                            diagnoses: DataFrame, claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows pointing at a patient, provider, encounter or claim that does not exist."""
    def orphans(relation: str, child: DataFrame, child_id: str, ref: str,
                parent: DataFrame, parent_key: str) -> DataFrame:
        rows = child.select(F.col(child_id).alias("child_id"), F.col(ref).alias("_ref")).filter(
            F.col("_ref").isNotNull())
        missing = rows.join(_keys(parent, parent_key, "_ref"), "_ref", "left_anti")
        return missing.select(F.lit(relation).alias("relation"), "child_id",
                              F.col("_ref").cast("string").alias("missing_value")).distinct()

    parts = [
        orphans("encounter_patient", encounters, "encounter_id", "patient_id", patients, "patient_id"),
        orphans("encounter_provider", encounters, "encounter_id", "attending_provider_id", providers, "provider_id"),
        orphans("diagnosis_encounter", diagnoses, "diagnosis_id", "encounter_id", encounters, "encounter_id"),
        orphans("claim_encounter", claims, "claim_id", "encounter_id", encounters, "encounter_id"),
        orphans("update_claim", updates, "update_id", "claim_id", claims, "claim_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_encounter_report(encounters: DataFrame) -> DataFrame:
    """Encounter ids sent more than once, and whether all copies are identical.

    Copies are compared by counting distinct whole rows per id (NULL equals NULL,
    empty text differs from NULL); both counts are two-phase aggregates.
    """
    per_row = encounters.groupBy(*encounters.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("encounter_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.filter(F.col("copies") > 1).select(
        "encounter_id", "copies", (F.col("_variants") == 1).alias("identical"))


QUARANTINE_REASONS = ("bad_admission_date", "unknown_patient", "discharge_before_admission")


def classify_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Raw encounters with ``reason``: the first rule a row fails, or NULL if clean."""
    known = _keys(patients, "patient_id", "_pid").withColumn("_known", F.lit(True))
    rows = encounters.join(known, F.col("patient_id") == F.col("_pid"), "left")
    admitted = parse_admission_date("admission_date")
    discharged = iso_date("discharge_date")
    reason = (F.when(admitted.isNull(), "bad_admission_date")
              .when(F.col("_known").isNull(), "unknown_patient")
              .when(discharged < admitted, "discharge_before_admission"))
    return rows.select(*encounters.columns, reason.alias("reason"))


def quarantine_bad_encounters(encounters: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw encounters into (clean rows, quarantined rows with a reason)."""
    classified = classify_encounters(encounters, patients)
    clean = classified.filter(F.col("reason").isNull()).drop("reason")
    return clean, classified.filter(F.col("reason").isNotNull())
