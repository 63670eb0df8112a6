"""Readmission breakdowns by diagnosis and provider, and provider scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import round_half_up_mean
from wardlake.operators.diagnoses import primary_diagnoses


def readmission_rate_by_diagnosis(risk: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Share of flagged stays per primary code; a stay counts once per distinct
    code among its primaries, stays with no primary form the NULL group."""
    codes = primary_diagnoses(diagnoses).select("encounter_id", "icd10_code").distinct()
    rows = risk.select("encounter_id", "is_30_day_readmission").join(codes, "encounter_id", "left")
    agg = rows.groupBy("icd10_code").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("is_30_day_readmission")).alias("readmissions"))
    return agg.withColumn("readmission_rate", F.col("readmissions") / F.col("encounters"))


def readmission_rate_by_provider(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Readmission counts and rate per attending provider of the returning stay,
    from the per-stay facts (``stays.stay_facts``)."""
    agg = facts.groupBy("attending_provider_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("is_30_day_readmission")).alias("readmissions"))
    roster = providers.select(F.col("provider_id").alias("attending_provider_id"), "specialty", "department")
    return agg.join(roster, "attending_provider_id", "left").select(
        "attending_provider_id", "specialty", "department", "encounters", "readmissions",
        (F.col("readmissions") / F.col("encounters")).alias("readmission_rate"))


def readmission_same_diagnosis(facts: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Flagged stays sharing a primary code with the stay just before them.

    The previous stay's id comes from the same ordered pass as the flag
    (``stays.stay_facts``); the shared codes are an equi-join on (previous stay,
    code), never a product.
    """
    chain = facts.filter(F.col("is_30_day_readmission") & F.col("prev_encounter_id").isNotNull())
    codes = primary_diagnoses(diagnoses).select("encounter_id", "icd10_code").distinct()
    mine = chain.select("encounter_id", "patient_id", "prev_encounter_id").join(codes, "encounter_id")
    theirs = codes.select(F.col("encounter_id").alias("prev_encounter_id"), "icd10_code")
    shared = mine.join(theirs, ["prev_encounter_id", "icd10_code"])
    return shared.groupBy("encounter_id", "patient_id", "prev_encounter_id").agg(
        F.min("icd10_code").alias("shared_code"), F.count(F.lit(1)).alias("shared_codes"))


def provider_scorecard(providers: DataFrame, facts: DataFrame, claims: DataFrame) -> DataFrame:
    """Per roster provider: stays, readmissions, mean length of stay, claims and
    denials. Stays (``stays.stay_facts``) and claims are aggregated per provider
    before meeting the roster, which is a dimension table."""
    per_stay = facts.groupBy("attending_provider_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("is_30_day_readmission")).alias("readmissions"),
        round_half_up_mean(F.sum("length_of_stay_days"), F.count("length_of_stay_days"), 1).alias("avg_los_days"),
    )
    billed = claims.select("encounter_id", "claim_status").join(
        facts.select("encounter_id", "attending_provider_id"), "encounter_id")
    per_claim = billed.groupBy("attending_provider_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("claim_status") == "Denied").alias("denied_claims"))
    roster = providers.select("provider_id", "specialty", "department")
    out = roster.join(per_stay, F.col("provider_id") == F.col("attending_provider_id"), "left").drop(
        "attending_provider_id").join(
        per_claim, F.col("provider_id") == F.col("attending_provider_id"), "left")
    return out.select(
        "provider_id", "specialty", "department",
        F.coalesce("stays", F.lit(0)).alias("stays"),
        F.coalesce("readmissions", F.lit(0)).alias("readmissions"),
        "avg_los_days",
        F.coalesce("claims", F.lit(0)).alias("claims"),
        F.coalesce("denied_claims", F.lit(0)).alias("denied_claims"),
    )
