"""Reading the raw zone and the tables every job derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.staging import stage_encounters
from wardlake.operators.stays import length_of_stay, readmission_risk
from wardlake.sources.tables import read_parquet, read_raw, write_parquet


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table of the zone at ``root``, read with its declared schema."""
    return read_raw(spark, root, table)


def staged_encounters(spark: SparkSession, root: str) -> DataFrame:
    return stage_encounters(raw(spark, root, "encounters"))


def stays(spark: SparkSession, root: str) -> DataFrame:
    """Length-of-stay rows of the staged encounters."""
    return length_of_stay(staged_encounters(spark, root))


def risk(spark: SparkSession, root: str) -> DataFrame:
    return readmission_risk(staged_encounters(spark, root))


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` (replacing it) and return the
    stored rows, so callers see exactly what readers of the table will see."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path)
