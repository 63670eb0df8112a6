"""Per-stay facts on staged encounters: length of stay and the readmission chain.

The patient timeline orders a patient's stays by admission date (NULL first)
and then encounter_id, which pins same-day ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import iso_date
from wardlake.operators.sequence import previous_in_sequence

LOS_COLUMNS = ("encounter_id", "patient_id", "admission_type", "admission_date", "discharge_date",
               "length_of_stay_days")
RISK_COLUMNS = ("encounter_id", "patient_id", "admission_date", "discharge_date", "prev_discharge_date",
                "days_since_prev_discharge", "is_30_day_readmission")


def stay_lengths(staged: DataFrame) -> DataFrame:
    """Every staged column, with the discharge text parsed as a date and whole
    days in hospital added. Same-day stays are 0, discharge before admission is
    negative and an open or undated stay is NULL."""
    discharge = iso_date("discharge_date")
    return staged.withColumn("discharge_date", discharge).withColumn(
        "length_of_stay_days", F.datediff(F.col("discharge_date"), F.col("admission_date")))


def length_of_stay(staged: DataFrame) -> DataFrame:
    """Length of stay per staged encounter (the length-of-stay columns only)."""
    return stay_lengths(staged).select(*LOS_COLUMNS)


def completed_stays(los: DataFrame) -> DataFrame:
    """Stays that have a length of stay (open and undated stays dropped)."""
    return los.filter(F.col("length_of_stay_days").isNotNull())


def previous_discharge(staged: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Discharge date of the same patient's previous admission (NULL for the first
    and after an open stay; no skipping back)."""
    los = length_of_stay(staged).select(
        "encounter_id", "patient_id", "admission_date", "discharge_date")
    return previous_in_sequence(
        los, key="patient_id", order=["admission_date", "encounter_id"],
        carry={"discharge_date": "prev_discharge_date"}, hot_key_rows=hot_key_rows,
    )


def readmission_gap(prev: DataFrame) -> DataFrame:
    """Adds signed days from the previous discharge to this admission."""
    return prev.withColumn(
        "days_since_prev_discharge", F.datediff("admission_date", "prev_discharge_date"))


def readmission_flag(gap: str = "days_since_prev_discharge", max_days: int = 30):
    """True when the gap is known and at most ``max_days`` (overlaps included)."""
    return F.coalesce(F.col(gap) <= F.lit(max_days), F.lit(False))


def stay_facts(staged: DataFrame, max_days: int = 30, hot_key_rows: int | None = None) -> DataFrame:
    """Every staged stay with its length of stay and readmission chain in one pass.

    Carries all staged columns (provider, type, disposition) next to the parsed
    discharge date, length of stay, previous stay's id and discharge, gap and
    30-day flag, so
    reports needing several of them read one frame: one de-duplication, one
    patient-ordered pass, and no joins between frames derived from the same stays.
    """
    lengths = stay_lengths(staged)
    prev = previous_in_sequence(
        lengths, key="patient_id", order=["admission_date", "encounter_id"],
        carry={"discharge_date": "prev_discharge_date", "encounter_id": "prev_encounter_id"},
        hot_key_rows=hot_key_rows,
    )
    return readmission_gap(prev).withColumn(
        "is_30_day_readmission", readmission_flag(max_days=max_days))


def readmission_chain(stays: DataFrame, max_days: int = 30, hot_key_rows: int | None = None) -> DataFrame:
    """Adds the previous discharge, the gap and the 30-day flag to stays with parsed dates."""
    prev = previous_in_sequence(stays, key="patient_id", order=["admission_date", "encounter_id"],
                                carry={"discharge_date": "prev_discharge_date"}, hot_key_rows=hot_key_rows)
    return readmission_gap(prev).withColumn("is_30_day_readmission", readmission_flag(max_days=max_days))


def readmission_risk(staged: DataFrame, max_days: int = 30,
                     hot_key_rows: int | None = None) -> DataFrame:
    """Per staged encounter: previous discharge, gap and the 30-day flag.

    A rule, not a risk model: the flag marks the returning stay and nothing
    (admission type, disposition, overlap) is excluded.
    """
    return stay_facts(staged, max_days, hot_key_rows).select(*RISK_COLUMNS)


def readmissions_only(risk: DataFrame) -> DataFrame:
    return risk.filter(F.col("is_30_day_readmission"))


def readmission_counts(risk: DataFrame) -> DataFrame:
    """One row: all stays and the flagged ones, in a single pass."""
    return risk.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(F.col("is_30_day_readmission")).alias("flagged_readmissions"),
    )
