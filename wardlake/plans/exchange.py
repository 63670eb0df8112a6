"""File exchange jobs: CSV round trips, Parquet replacement, catalog scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import RAW_SCHEMAS, STAGED_TABLES
from wardlake.sources.csv import read_csv, write_csv
from wardlake.sources.scratch import work_location
from wardlake.sources.tables import distinct_locations, read_parquet, read_raw, table_path, write_parquet


def csv_roundtrip(spark: SparkSession, raw_root: str, location: str | None = None,
                  table: str = "diagnoses") -> DataFrame:
    """Write a raw table as one CSV folder (header, minimal quoting, empty field
    for NULL), replacing earlier output, and read it back with the declared schema."""
    location = location or work_location(spark, "csv_roundtrip")
    write_csv(read_raw(spark, raw_root, table), location)
    return read_csv(spark, location, RAW_SCHEMAS[table])


def read_raw_csv_zone(spark: SparkSession, csv_root: str) -> dict[str, DataFrame]:
    """Read every raw table from ``<csv_root>/<table>.csv`` with its declared schema."""
    return {t: read_csv(spark, f"{csv_root.rstrip('/')}/{t}.csv", RAW_SCHEMAS[t])
            for t in STAGED_TABLES}


def land_csv_zone(spark: SparkSession, csv_root: str, landing_root: str) -> None:
    """Store every raw table of a CSV zone as Parquet in ``landing_root``.

    Every field of every file is parsed once here, so a missing folder, a wrong header
    or a broken line stops the job before anything is built on the tables."""
    distinct_locations(spark, csv=csv_root, landing=landing_root)
    for table, rows in read_raw_csv_zone(spark, csv_root).items():
        write_parquet(rows, table_path(landing_root, table))


def ingest_raw_csv(spark: SparkSession, csv_root: str, landing_root: str | None = None) -> DataFrame:
    """Land all five raw tables from CSV and return the landed encounters."""
    landing_root = landing_root or work_location(spark, "landing")
    land_csv_zone(spark, csv_root, landing_root)
    return read_raw(spark, landing_root, "encounters")


def replace_parquet(df: DataFrame, location: str) -> DataFrame:
    """Replace the Parquet table at ``location`` with ``df`` and read it back."""
    write_parquet(df, location)
    return read_parquet(df.sparkSession, location)


def stage_passthrough(spark: SparkSession, raw_root: str, staging_root: str | None = None) -> DataFrame:
    """Copy raw diagnoses, claims and providers into staging unchanged; returns the
    staged claims read back."""
    staging_root = staging_root or work_location(spark, "staging")
    distinct_locations(spark, raw=raw_root, staging=staging_root)
    for table in ("diagnoses", "claims", "providers"):
        write_parquet(read_raw(spark, raw_root, table), table_path(staging_root, table))
    return read_parquet(spark, table_path(staging_root, "claims"), RAW_SCHEMAS["claims"])
