"""Raw -> staging cleaning: type fixes, date normalisation, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import parse_admission_date
from wardlake.schemas import STAGED_ENCOUNTER_COLUMNS


def cast_to_string(df: DataFrame, column: str) -> DataFrame:
    """Hold ``column`` as text in place. Text input is unchanged (leading zeros and
    ZIP+4 forms kept); numeric input is written in plain digits."""
    return df.withColumn(column, F.col(column).cast("string"))


def stage_patients(patients: DataFrame) -> DataFrame:
    """Staged patients: zip_code held as text, every other column unchanged."""
    return cast_to_string(patients, "zip_code")


def normalize_dates(encounters: DataFrame) -> DataFrame:
    """Each raw encounter row with its admission text and the date it names.

    ``yyyy-MM-dd`` wins over ``MM/dd/yyyy``; anything else is NULL and the row stays.
    """
    return encounters.select(
        "encounter_id",
        F.col("admission_date").alias("admission_date_text"),
        parse_admission_date("admission_date").alias("admission_date"),
    )


def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key. A two-phase aggregate keeps one row per key on the
    map side first, so a key repeated very many times never lands whole on one
    task; NULL keys collapse to one row."""
    return df.dropDuplicates(keys)


def dedup_encounters(encounters: DataFrame) -> DataFrame:
    """One raw encounters row per encounter_id (re-sent records removed)."""
    return deduplicate(encounters, ["encounter_id"])


def stage_encounters(encounters: DataFrame) -> DataFrame:
    """Staged encounters: one row per encounter_id, admission date parsed and last."""
    deduped = dedup_encounters(encounters)
    return deduped.withColumn("admission_date", parse_admission_date("admission_date")).select(
        *STAGED_ENCOUNTER_COLUMNS)


def stage_passthrough(df: DataFrame) -> DataFrame:
    """Tables carried to staging unchanged (diagnoses, claims, providers)."""
    return df
