"""One record per person, where patients were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_patients(patients: DataFrame, index: DataFrame) -> DataFrame:
    """One row per person of the master patient index, under the master id.

    Every other column takes the value of the latest registration (greatest patient_id)
    that has one, NULL and blanks not counting. ``registrations`` is the number of ids merged.
    """
    def latest(column: str):
        filled = F.trim(column) != ""
        return F.max_by(column, F.when(filled, F.col("patient_id"))).alias(column)
    columns = [c for c in patients.columns if c != "patient_id"]
    return patients.join(index, "patient_id").groupBy("master_patient_id").agg(
        *map(latest, columns), F.max("cluster_size").alias("registrations")).withColumnRenamed("master_patient_id", "patient_id")


def under_master_ids(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with each patient_id replaced by its master id; unknown ids stay.

    Only ids that change take part in the join. They are few, and a placeholder patient, who
    may hold a large share of all rows, is never one of them.
    """
    moved = index.filter("patient_id <> master_patient_id").select(F.col("patient_id").alias("_old"), "master_patient_id")
    return rows.join(moved, F.col("patient_id") == F.col("_old"), "left").withColumn(
        "patient_id", F.coalesce("master_patient_id", "patient_id")).select(*rows.columns)
