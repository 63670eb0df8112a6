"""The batch pipeline: raw -> staging -> curated, with row-count audits.

Each job replaces its output tables (overwrite), so a job stopped part way is
repaired by running it again, and a second run stores the same tables. Row
counts of written tables are taken while writing, with ``DataFrame.observe``,
instead of scanning each table a second time; raw inputs are counted from
Parquet footers. Independent tables of one phase are written concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.costs import claims_cost_summary
from wardlake.operators.los import los_by_diagnosis
from wardlake.operators.staging import stage_encounters, stage_passthrough, stage_patients
from wardlake.operators.stays import length_of_stay, readmission_risk
from wardlake.plans.exchange import land_csv_zone
from wardlake.schemas import STAGED_TABLES
from wardlake.sources.scratch import reliable_checkpoint, remove_work, work_location
from wardlake.sources.tables import distinct_locations, read_raw, read_table, write_table

AUDIT_SCHEMA = "zone string, table_name string, row_count bigint"
CURATED_MARTS = ("readmission_risk", "claims_cost_summary", "los_by_diagnosis")

_STAGERS = {
    "patients": stage_patients,
    "providers": stage_passthrough,
    "encounters": stage_encounters,
    "diagnoses": stage_passthrough,
    "claims": stage_passthrough,
}


def _together(tasks: dict) -> dict:
    """Run independent Spark jobs at the same time (one driver thread each) and
    return their results by name; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


# Staged tables joined on encounter_id by the curated marts; in a catalog zone they
# are bucketed on it so those joins need no shuffle.
ENCOUNTER_KEYED = ("encounters", "diagnoses", "claims")


def _counted_write(df: DataFrame, zone: str, table: str, bucket_by: str | None = None,
                   buckets: int | None = None, **extra) -> dict:
    """Write ``df`` as ``table`` of ``zone`` and return its row count (plus
    ``extra`` metrics) measured during the write.

    The metrics are observed on the written rows, which sit in the write's result
    stage, so a retried task or stage never adds its rows twice.
    """
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in extra.items()]]
    write_table(df.observe(obs, *metrics), zone, table, bucket_by, buckets)
    return obs.get


def stage_raw_tables(spark: SparkSession, raw_root: str, staging_root: str | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Clean the five raw tables into staged Parquet tables.

    Patients keep zip_code as text; encounters get one row per encounter_id and a
    parsed admission date placed last; providers, diagnoses and claims are copied
    unchanged. When the staging zone is a catalog database, encounters, diagnoses
    and claims are bucketed on encounter_id (``buckets`` buckets, default the
    shuffle partition count). Returns (zone, table_name, row_count) for the raw
    inputs and the staged outputs.
    """
    staging_root = staging_root or work_location(spark, "staging")
    distinct_locations(spark, raw=raw_root, staging=staging_root)

    def stage(table: str):
        def run():
            src = read_raw(spark, raw_root, table)
            key = "encounter_id" if table in ENCOUNTER_KEYED else None
            written = _counted_write(_STAGERS[table](src), staging_root, table, key, buckets)
            return [("raw", table, src.count()), ("staging", table, written["row_count"])]
        return run

    done = _together({table: stage(table) for table in STAGED_TABLES})
    return spark.createDataFrame([row for table in STAGED_TABLES for row in done[table]], AUDIT_SCHEMA)


def _diagnosis_marts(encounters: DataFrame, claims: DataFrame, diagnoses: DataFrame) -> dict[str, DataFrame]:
    """The marts by diagnosis, computed in one job so that both use one shuffle of the diagnoses."""
    marts = {"claims_cost_summary": claims_cost_summary(claims, diagnoses),
             "los_by_diagnosis": los_by_diagnosis(length_of_stay(encounters), diagnoses)}
    cost, los = (rows.withColumn("mart", F.lit(mart)) for mart, rows in marts.items())
    both = reliable_checkpoint(cost.unionByName(los, allowMissingColumns=True))
    return {mart: both.filter(F.col("mart") == mart).select(*rows.columns) for mart, rows in marts.items()}


def build_curated_marts(spark: SparkSession, staging_root: str, curated_root: str | None = None) -> DataFrame:
    """Build and publish the three curated marts from the staged tables.

    Returns the staged input counts, the mart counts and the number of flagged
    readmissions (zone ``curated``, table ``readmission_risk_flagged``).
    """
    curated_root = curated_root or work_location(spark, "curated")
    distinct_locations(spark, staging=staging_root, curated=curated_root)
    encounters = read_table(spark, staging_root, "encounters")
    claims = read_table(spark, staging_root, "claims")
    diagnoses = read_table(spark, staging_root, "diagnoses")

    def by_diagnosis() -> dict[str, int]:
        return {mart: _counted_write(rows, curated_root, mart)["row_count"]
                for mart, rows in _diagnosis_marts(encounters, claims, diagnoses).items()}
    done = _together({
        "encounters": encounters.count,
        "claims": claims.count,
        "diagnoses": diagnoses.count,
        "risk": lambda: _counted_write(readmission_risk(encounters), curated_root, "readmission_risk",
                                       flagged=F.count_if(F.col("is_30_day_readmission"))),
        "by_diagnosis": by_diagnosis,
    })
    risk, marts = done["risk"], done["by_diagnosis"]
    rows = [("staging", name, done[name]) for name in ("encounters", "claims", "diagnoses")]
    rows += [
        ("curated", "readmission_risk", risk["row_count"]),
        ("curated", "claims_cost_summary", marts["claims_cost_summary"]),
        ("curated", "los_by_diagnosis", marts["los_by_diagnosis"]),
        ("curated", "readmission_risk_flagged", risk["flagged"]),
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def refresh_raw_to_curated(spark: SparkSession, raw_root: str, staging_root: str | None = None,
                           curated_root: str | None = None) -> DataFrame:
    """Run staging, then curation on the staged tables it wrote.

    Returns one row per table written (five staged, three curated) with the rows
    now stored there. Every table is replaced whole, so rerunning after a stop
    gives the tables of one clean run.
    """
    staging_root = staging_root or work_location(spark, "staging")
    curated_root = curated_root or work_location(spark, "curated")
    distinct_locations(spark, raw=raw_root, staging=staging_root, curated=curated_root)
    staged = stage_raw_tables(spark, raw_root, staging_root).filter(F.col("zone") == "staging")
    staged_rows = [tuple(r) for r in staged.collect()]  # five audit rows
    curated = build_curated_marts(spark, staging_root, curated_root)
    curated_rows = [tuple(r) for r in curated.filter(
        (F.col("zone") == "curated") & F.col("table_name").isin(*CURATED_MARTS)).collect()]  # three audit rows
    return spark.createDataFrame(staged_rows + curated_rows, AUDIT_SCHEMA)


def refresh_csv_to_curated(spark: SparkSession, csv_root: str, staging_root: str | None = None,
                           curated_root: str | None = None) -> DataFrame:
    """Stage and curate from a raw zone of CSV folders (``<csv_root>/<table>.csv``).

    All five tables are first landed as Parquet in a work folder, so faulty input
    stops the job before any stored table changes; the folder is removed at the end.
    Returns the stored claims_cost_summary.
    """
    staging_root = staging_root or work_location(spark, "staging")
    curated_root = curated_root or work_location(spark, "curated")
    distinct_locations(spark, raw=csv_root, staging=staging_root, curated=curated_root)
    landing = work_location(spark, "landing")
    try:
        land_csv_zone(spark, csv_root, landing)
        refresh_raw_to_curated(spark, landing, staging_root, curated_root)
    finally:
        remove_work(spark, landing)
    return read_table(spark, curated_root, "claims_cost_summary")
