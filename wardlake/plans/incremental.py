"""Jobs that bring stored tables up to date batch by batch instead of building them anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import iso_date, parse_admission_date
from wardlake.operators.staging import stage_encounters
from wardlake.operators.stays import RISK_COLUMNS, readmission_chain
from wardlake.sources.keyed import DEFAULT_PARTS, KeyedTable, parts_in
from wardlake.sources.scratch import reliable_checkpoint
from wardlake.sources.tables import read_parquet, write_parquet

CHANGE_COLUMNS = ("encounter_id", "patient_id", "change", "old_prev_discharge_date", "prev_discharge_date",
                  "old_is_30_day_readmission", "is_30_day_readmission")


def upsert_encounters(spark: SparkSession, batch: DataFrame, location: str, parts: int = DEFAULT_PARTS) -> DataFrame:
    """Stage a batch of raw encounters into the one staged table at ``location``.

    A stored encounter_id takes the batch's row, a new one is added. Only the parts that
    the batch's ids fall into are rewritten. Returns the whole table as stored.
    """
    table = KeyedTable(spark, location, "encounter_id", parts)
    table.upsert(stage_encounters(batch))
    return table.read()


def _one_row_per_stay(stays: DataFrame) -> DataFrame:
    """Of rows that share an encounter_id, the one with the latest discharge, then admission.

    A stay that was sent again with its discharge replaces the open one, whichever came first,
    so the order of batches does not matter.
    """
    best = F.max(F.struct("discharge_date", "admission_date", "patient_id")).alias("stay")
    return stays.groupBy("encounter_id").agg(best).select("encounter_id", "stay.*")


def _patients_concerned(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The patients of a batch, and those under whom its stays were stored before."""
    resent = stored.select("encounter_id", "patient_id").join(
        incoming.select(F.col("encounter_id").alias("_id")), F.col("encounter_id").eqNullSafe(F.col("_id")), "left_semi")
    return reliable_checkpoint(incoming.select("patient_id").unionByName(resent.select("patient_id")).distinct())


def refresh_readmission_risk(spark: SparkSession, batch: DataFrame, location: str, parts: int = DEFAULT_PARTS,
                             max_days: int = 30) -> DataFrame:
    """Add a batch of raw encounters to the stored readmission mart and return what changed.

    The mart below ``location`` lies in parts by patient. A late stay changes its own row and
    perhaps the row of the stay after it, so only the chains of patients in the batch are
    computed again, and only parts with a changed row are written. The table is then the
    same as ``readmission_risk`` over all encounters so far, in whatever order and number of
    batches they came.

    The changes are also stored, as one folder per batch beside the mart: ``new`` stays
    and ``updated`` ones, with the values before and after. A batch that changes nothing
    stores nothing.
    """
    table = KeyedTable(spark, f"{location.rstrip('/')}/readmission_risk", "patient_id", parts)
    incoming = reliable_checkpoint(_one_row_per_stay(batch.select(
        "encounter_id", "patient_id", parse_admission_date("admission_date").alias("admission_date"),
        iso_date("discharge_date").alias("discharge_date"))))
    part, stored = table.part_of(), table.read()
    if stored is None:
        stays, others = incoming, None
        before = readmission_chain(incoming.limit(0))
    else:
        patients = _patients_concerned(stored, incoming)
        known = table.read(parts_in(patients, part))
        same = known["patient_id"].eqNullSafe(patients["patient_id"])
        before, others = known.join(patients, same, "left_semi"), known.join(patients, same, "left_anti")
        stays = _one_row_per_stay(before.select(*incoming.columns).unionByName(incoming))
    after = readmission_chain(stays, max_days).select(*RISK_COLUMNS)
    old = before.select(F.struct(*RISK_COLUMNS).alias("old"))
    compared = reliable_checkpoint(after.join(old, F.col("encounter_id").eqNullSafe(F.col("old.encounter_id")), "left"))
    changed = compared.filter(~F.struct(*RISK_COLUMNS).eqNullSafe(F.col("old")))
    changes = changed.select(
        "encounter_id", "patient_id", F.when(F.col("old").isNull(), "new").otherwise("updated").alias("change"),
        F.col("old.prev_discharge_date").alias("old_prev_discharge_date"), "prev_discharge_date",
        F.col("old.is_30_day_readmission").alias("old_is_30_day_readmission"), "is_30_day_readmission")

    # Where a stay moved to another patient, the part that it left changes as well.
    left = F.when(F.col("old").isNotNull(), table.part_of("old.patient_id"))
    stale = parts_in(changed.select(F.explode(F.array_compact(F.array(part, left))).alias("part")), F.col("part"))
    if not stale:
        return changes
    feed = f"{location.rstrip('/')}/readmission_risk_changes/batch={table.version() + 1}"
    write_parquet(changes, feed)
    rows = compared.select(*RISK_COLUMNS)
    if others is not None:
        rows = rows.unionByName(others).filter(part.isin(stale))
    filled = parts_in(rows, part)
    table.replace_parts(rows, filled, emptied=set(stale) - set(filled))
    return read_parquet(spark, feed)
