"""Synthetic-data jobs. They take real tables as their scale and keys (patient
ids, raw or staged encounters) and add or alter rows with keyed draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.draws import keyed_uniform
from wardlake.operators import synthetic as syn
from wardlake.plans.zones import raw, staged_encounters
from wardlake.schemas import STAGED_ENCOUNTER_COLUMNS
from wardlake.sources.scratch import work_location
from wardlake.sources.tables import distinct_locations, table_path, write_parquet


def gen_patients(spark: SparkSession, root: str, seed: int = 42, as_of: str = "2026-01-01") -> DataFrame:
    """One invented patient row per distinct raw patient id."""
    ids = raw(spark, root, "patients").select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    return syn.generate_patients(spark, ids, seed=seed, as_of=as_of)


def gen_providers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """An invented roster row for every provider id on the raw roster or named
    as attending provider of a raw encounter, so no stay points outside it."""
    listed = raw(spark, root, "providers").select("provider_id")
    attending = raw(spark, root, "encounters").select(F.col("attending_provider_id").alias("provider_id"))
    ids = listed.unionByName(attending).filter(F.col("provider_id").isNotNull()).distinct()
    return syn.generate_providers(spark, ids, seed=seed)


def gen_encounters(spark: SparkSession, root: str, seed: int = 42, as_of: str = "2026-01-01",
                   providers: int = 40) -> DataFrame:
    patients = raw(spark, root, "patients").select("patient_id").filter(F.col("patient_id").isNotNull())
    return syn.generate_encounters(patients, seed=seed, as_of=as_of, providers=providers)


def gen_diagnoses(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return syn.generate_diagnoses(raw(spark, root, "encounters"), seed=seed)


def gen_claims(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return syn.generate_claims(raw(spark, root, "encounters"), seed=seed)


def inject_date_drift(spark: SparkSession, root: str, seed: int = 42, rate: float = 0.10) -> DataFrame:
    return syn.inject_date_drift(staged_encounters(spark, root), seed=seed, rate=rate)


def inject_open_stays(spark: SparkSession, root: str, seed: int = 42, rate: float = 0.03) -> DataFrame:
    return syn.inject_open_stays(staged_encounters(spark, root), seed=seed, rate=rate).select(
        *STAGED_ENCOUNTER_COLUMNS)


def inject_duplicates(spark: SparkSession, root: str, seed: int = 42, rate: float = 0.02) -> DataFrame:
    return syn.inject_duplicates(staged_encounters(spark, root), seed=seed, rate=rate)


def shuffle_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return syn.shuffle_rows(raw(spark, root, "encounters"), seed=seed)


def drop_at_random(spark: SparkSession, root: str, seed: int = 42, rate: float = 0.04) -> DataFrame:
    return syn.drop_at_random(raw(spark, root, "encounters"), seed=seed, rate=rate)


def dense_ids(spark: SparkSession, root: str) -> DataFrame:
    return syn.dense_ids(staged_encounters(spark, root))


def generate_hospital_dataset(spark: SparkSession, root: str, location: str | None = None, seed: int = 42,
                              as_of: str = "2026-01-01", providers: int = 40) -> DataFrame:
    """Generate the five raw tables with planted defects and write them as a raw
    zone at ``location``; one synthetic patient per raw patient id of ``root``.

    Defects follow the source feed: 10% month-first admission dates, 3% open stays,
    2% re-sent stays (exact copies), and diagnoses and claims drawn per raw row, so
    re-sent stays get their own batches. Returns (zone, table_name, row_count).
    """
    location = location or work_location(spark, "generated_raw")
    distinct_locations(spark, raw=root, generated=location)
    ids = raw(spark, root, "patients").select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    patients = syn.generate_patients(spark, ids, seed=seed, as_of=as_of)
    roster = syn.generate_providers(spark, providers, seed=seed)
    stays = syn.generate_encounters(ids, seed=seed, as_of=as_of, providers=providers)
    drift = keyed_uniform(seed, "date_drift", "encounter_id") < 0.10
    stays = stays.withColumn("admission_date", F.when(
        drift, F.date_format(F.to_date("admission_date"), "MM/dd/yyyy")).otherwise(F.col("admission_date")))
    stays = syn.inject_open_stays(stays, seed=seed, rate=0.03)
    stays = syn.inject_duplicates(stays, seed=seed, rate=0.02)
    write_parquet(patients, table_path(location, "patients"))
    write_parquet(roster, table_path(location, "providers"))
    write_parquet(stays, table_path(location, "encounters"))
    encounters = spark.read.parquet(table_path(location, "encounters"))
    write_parquet(syn.generate_diagnoses(encounters, seed=seed), table_path(location, "diagnoses"))
    claims = syn.generate_claims(encounters, seed=seed)
    write_parquet(claims.withColumns({c: F.col(c).cast("string") for c in
                                      ("billed_amount", "allowed_amount", "paid_amount")}),
                  table_path(location, "claims"))
    counts = [("raw", t, spark.read.parquet(table_path(location, t)).count())
              for t in ("patients", "providers", "encounters", "diagnoses", "claims")]
    return spark.createDataFrame(counts, "zone string, table_name string, row_count bigint")
