"""Erasure of persons from every zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.patients import master_patient_index
from wardlake.plans.pipeline import ENCOUNTER_KEYED, build_curated_marts
from wardlake.sources.scratch import path_exists
from wardlake.sources.tables import (
    can_move_files, distinct_locations, move_files, read_parquet, read_table, write_parquet, write_table,
)

REPORT_SCHEMA = "zone string, table_name string, rows_before bigint, rows_erased bigint"

# The columns by which each table's rows belong to a person.
OWNERS = {
    "patients": ("patient_id",),
    "encounters": ("patient_id",),
    "claims": ("patient_id", "encounter_id"),
    "diagnoses": ("encounter_id",),
    "claim_updates": ("claim_id",),
}
STAGED = ("patients", "encounters", "claims", "diagnoses")
# Ids that are sent to every task rather than shuffling the tables to them.
MAX_SENT_IDS = 1 << 22


def _once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written now unless an earlier run has completed it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_parquet(make(), path)
    return read_parquet(spark, path)


def _noted_ids(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The ids noted at ``path``, broadcast in joins when they are at most ``MAX_SENT_IDS``."""
    ids = _once(spark, path, make)
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids


def _without(rows: DataFrame, erased: dict[str, DataFrame], columns: tuple[str, ...]) -> DataFrame:
    for column in columns:
        rows = rows.join(erased[column], column, "left_anti")
    return rows


def _erased_ids(spark: SparkSession, zone: str, patients: DataFrame, journal: str) -> dict[str, DataFrame]:
    """Ids of the persons, their stays and their claims in one zone, noted before any table changes."""
    stays = _noted_ids(spark, f"{journal}/encounter_ids", lambda: read_table(spark, zone, "encounters").join(
        patients, "patient_id", "left_semi").select("encounter_id").distinct())

    def claim_ids() -> DataFrame:
        claims = read_table(spark, zone, "claims").select("claim_id", "patient_id", "encounter_id")
        return claims.join(patients, "patient_id", "left_semi").unionByName(
            claims.join(stays, "encounter_id", "left_semi")).select("claim_id").distinct()
    return {"patient_id": patients, "encounter_id": stays,
            "claim_id": _noted_ids(spark, f"{journal}/claim_ids", claim_ids)}


def _erase_from(spark: SparkSession, zone: str, table: str, erased: dict[str, DataFrame], journal: str) -> tuple[int, int]:
    """Replaces a table by its other rows; returns its rows before and the number erased.

    The other rows are first written to the journal, whole. Then the table is emptied and their
    files are moved into it; where files can't be moved, the rows are written once more. A run
    that stopped in between is completed from the journal, which keeps no copy at the end.
    """
    before = _once(spark, f"{journal}/rows_before", lambda: read_table(spark, zone, table).agg(
        F.count(F.lit(1)).alias("rows"))).first().rows
    done, copy = f"{journal}/rows_after", f"{journal}/others"
    if path_exists(spark, f"{done}/_SUCCESS"):
        return before, before - read_parquet(spark, done).first().rows
    moved = can_move_files(spark, journal, zone)

    def others() -> DataFrame:
        source = read_table(spark, zone, table)
        return _without(source, erased, OWNERS[table]).select(*source.columns)

    def replaced() -> DataFrame:
        rows = _once(spark, copy, others)
        after = rows.count()
        if after < before:
            write_table(rows.limit(0) if moved else rows, zone, table, "encounter_id" if table in ENCOUNTER_KEYED else None)
        return spark.createDataFrame([(after,)], "rows long")

    # Once this is noted the table is ready for the files, and is not emptied again.
    after = _once(spark, f"{journal}/rows_left", replaced).first().rows
    if moved and after < before:
        move_files(spark, copy, zone, table)
    else:
        write_parquet(spark.createDataFrame([], "rows long"), copy)
    _once(spark, done, lambda: spark.createDataFrame([(after,)], "rows long"))
    return before, before - after


def erase_patients(spark: SparkSession, requested: DataFrame, raw_root: str, staging_root: str, curated_root: str,
                   journal: str) -> DataFrame:
    """Remove the requested ``patient_id`` values and everything that belongs to them.

    An id covers all ids that the master patient index links to it. Their patients,
    encounters, claims, diagnoses and claim messages go from the raw and staging zones,
    whose tables are replaced whole so that no older file keeps a row, and the curated marts are
    built again from what is left. All other rows stay as they are, repeated ones too.

    ``journal`` is a folder of its own for each request. It keeps the ids and row counts.
    After a stop, a run with the same journal completes the erasure, and a completed one is
    not repeated. Returns (zone, table_name, rows_before, rows_erased).
    """
    distinct_locations(spark, raw=raw_root, staging=staging_root, curated=curated_root, journal=journal)
    journal = journal.rstrip("/")

    def covered() -> DataFrame:
        ids = requested.select("patient_id").filter("patient_id is not null").distinct()
        persons = master_patient_index(read_table(spark, raw_root, "patients")).select("patient_id", "master_patient_id")
        masters = persons.join(ids, "patient_id", "left_semi").select("master_patient_id")
        return persons.join(masters, "master_patient_id", "left_semi").select("patient_id").unionByName(ids).distinct()

    patients = _noted_ids(spark, f"{journal}/patient_ids", covered)
    zones = {"raw": (raw_root, tuple(OWNERS)), "staging": (staging_root, STAGED)}
    erased = {zone: _erased_ids(spark, root, patients, f"{journal}/{zone}") for zone, (root, _) in zones.items()}
    stays = _once(spark, f"{journal}/curated_rows_before", lambda: read_table(spark, curated_root, "readmission_risk").agg(
        F.count(F.lit(1)).alias("rows"))).first().rows
    report = [(zone, table, *_erase_from(spark, root, table, erased[zone], f"{journal}/{zone}/{table}"))
              for zone, (root, tables) in zones.items() for table in tables]
    left = _once(spark, f"{journal}/curated_rows_after", lambda: build_curated_marts(spark, staging_root, curated_root).filter(
        "table_name = 'readmission_risk'").select(F.col("row_count").alias("rows"))).first().rows
    return spark.createDataFrame([*report, ("curated", "readmission_risk", stays, stays - left)], REPORT_SCHEMA)
