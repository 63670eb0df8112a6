"""Report and cleaning jobs over a raw zone root (``<root>/<table>.parquet``).

Each function takes the session and the raw zone root and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import (
    adjudication, costs, diagnoses as dx, los as los_ops, quality, readmissions, returns, sampling, staging,
    stays as st, timeline,
)
from wardlake.operators.patients import master_patient_index as _mpi
from wardlake.plans.zones import raw, risk, staged_encounters, stays


# -- staging ---------------------------------------------------------------------------------

def catalog_scan(spark: SparkSession, root: str, table: str = "encounters") -> DataFrame:
    """Every stored row of a zone table, unchanged."""
    from wardlake.sources.tables import read_table
    return read_table(spark, root, table)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return staging.normalize_dates(raw(spark, root, "encounters"))


def dedup_encounters(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedup_encounters(raw(spark, root, "encounters"))


def stage_encounters(spark: SparkSession, root: str) -> DataFrame:
    return staged_encounters(spark, root)


def stage_patients(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_patients(raw(spark, root, "patients"))


# -- stays and readmissions --------------------------------------------------------------------

def length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return stays(spark, root)


def completed_stays(spark: SparkSession, root: str) -> DataFrame:
    return st.completed_stays(stays(spark, root))


def previous_discharge(spark: SparkSession, root: str) -> DataFrame:
    return st.previous_discharge(staged_encounters(spark, root))


def readmission_gap(spark: SparkSession, root: str) -> DataFrame:
    return st.readmission_gap(st.previous_discharge(staged_encounters(spark, root)))


def readmission_risk(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    return st.readmission_risk(staged_encounters(spark, root), max_days=max_days)


def readmissions_only(spark: SparkSession, root: str) -> DataFrame:
    return st.readmissions_only(risk(spark, root))


def readmission_counts(spark: SparkSession, root: str) -> DataFrame:
    return st.readmission_counts(risk(spark, root))


def readmission_episodes(spark: SparkSession, root: str) -> DataFrame:
    return timeline.readmission_episodes(risk(spark, root))


def continuous_inpatient_spells(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    return timeline.continuous_inpatient_spells(stays(spark, root), as_of=as_of)


def prior_stays_last_year(spark: SparkSession, root: str) -> DataFrame:
    return timeline.prior_stays_last_year(staged_encounters(spark, root))


def daily_inpatient_census(spark: SparkSession, root: str, start: str = "2024-01-01",
                           end: str = "2025-12-31") -> DataFrame:
    return timeline.daily_inpatient_census(stays(spark, root), start, end)


def open_stays_report(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    return timeline.open_stays_report(st.stay_lengths(staged_encounters(spark, root)), as_of)


def patient_utilization_summary(spark: SparkSession, root: str) -> DataFrame:
    return timeline.patient_utilization_summary(stays(spark, root), raw(spark, root, "claims"))


def top_patients_by_stays(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    return timeline.top_patients_by_stays(staged_encounters(spark, root), top)


def readmission_rate_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return readmissions.readmission_rate_by_diagnosis(risk(spark, root), raw(spark, root, "diagnoses"))


def readmission_rate_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return readmissions.readmission_rate_by_provider(
        st.stay_facts(staged_encounters(spark, root)), raw(spark, root, "providers"))


def readmission_same_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return readmissions.readmission_same_diagnosis(
        st.stay_facts(staged_encounters(spark, root)), raw(spark, root, "diagnoses"))


def provider_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return readmissions.provider_scorecard(
        raw(spark, root, "providers"), st.stay_facts(staged_encounters(spark, root)), raw(spark, root, "claims"))


# -- diagnoses ------------------------------------------------------------------------------------

def primary_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return dx.primary_diagnoses(raw(spark, root, "diagnoses"))


def claims_with_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return dx.claims_with_diagnosis(raw(spark, root, "claims"), raw(spark, root, "diagnoses"))


def stays_with_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return dx.stays_with_diagnosis(stays(spark, root), raw(spark, root, "diagnoses"))


def description_variants(spark: SparkSession, root: str) -> DataFrame:
    return dx.description_variants(raw(spark, root, "diagnoses"))


def diagnosis_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return dx.diagnosis_cooccurrence(raw(spark, root, "diagnoses"))


def diagnoses_per_stay_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dx.diagnoses_per_stay_distribution(staged_encounters(spark, root), raw(spark, root, "diagnoses"))


def approx_distinct_patients_by_code(spark: SparkSession, root: str) -> DataFrame:
    return dx.approx_distinct_patients_by_code(staged_encounters(spark, root), raw(spark, root, "diagnoses"))


# -- length of stay ---------------------------------------------------------------------------------

def los_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return los_ops.los_by_diagnosis(stays(spark, root), raw(spark, root, "diagnoses"))


def los_percentiles_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return los_ops.los_percentiles_by_diagnosis(stays(spark, root), raw(spark, root, "diagnoses"))


def approx_los_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return los_ops.approx_los_quantiles(stays(spark, root))


def los_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return los_ops.los_by_age_band(stays(spark, root), raw(spark, root, "patients"))


def provider_los_outliers(spark: SparkSession, root: str, min_stays: int = 5,
                          z_threshold: float = 3.0) -> DataFrame:
    return los_ops.provider_los_outliers(staged_encounters(spark, root), raw(spark, root, "diagnoses"),
                                         min_stays, z_threshold)


# -- claims and costs -------------------------------------------------------------------------------

def claims_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return costs.claims_cost_summary(raw(spark, root, "claims"), raw(spark, root, "diagnoses"))


def reconciled_claims_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return costs.reconciled_claims_cost_summary(raw(spark, root, "claims"), raw(spark, root, "diagnoses"))


def cost_rollup_by_code_insurer(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_rollup_by_code_insurer(raw(spark, root, "claims"), raw(spark, root, "diagnoses"))


def top_diagnoses_by_cost(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    return costs.top_diagnoses_by_cost(raw(spark, root, "claims"), raw(spark, root, "diagnoses"), top)


def claims_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return costs.claims_status_summary(raw(spark, root, "claims"))


def denial_rate_by_insurer(spark: SparkSession, root: str) -> DataFrame:
    return costs.denial_rate_by_insurer(raw(spark, root, "claims"))


def monthly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    return costs.monthly_cost_trend(raw(spark, root, "claims"), staged_encounters(spark, root))


def pending_claims_aging(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    return costs.pending_claims_aging(raw(spark, root, "claims"), stays(spark, root), as_of)


def claim_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return costs.claim_amount_anomalies(raw(spark, root, "claims"))


def payer_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    return costs.payer_mix_by_department(
        raw(spark, root, "claims"), staged_encounters(spark, root), raw(spark, root, "providers"))


def claim_latest_status_as_of(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    return adjudication.claim_latest_status_as_of(
        raw(spark, root, "claims"), raw(spark, root, "claim_updates"), as_of)


def claim_status_history(spark: SparkSession, root: str) -> DataFrame:
    return adjudication.claim_status_history(raw(spark, root, "claims"), raw(spark, root, "claim_updates"))


def claim_settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    return adjudication.claim_settlement_lag(
        raw(spark, root, "claims"), raw(spark, root, "claim_updates"), stays(spark, root))


# -- returns after a discharge -----------------------------------------------------------------------

def risk_adjusted_readmissions(spark: SparkSession, root: str) -> DataFrame:
    return returns.risk_adjusted_readmissions(
        staged_encounters(spark, root), raw(spark, root, "diagnoses"), raw(spark, root, "patients"))


def episode_cost_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return returns.episode_cost_by_diagnosis(risk(spark, root), raw(spark, root, "diagnoses"), raw(spark, root, "claims"))


def time_to_readmission_curve(spark: SparkSession, root: str) -> DataFrame:
    return returns.time_to_readmission_curve(staged_encounters(spark, root), raw(spark, root, "patients"))


# -- data quality ----------------------------------------------------------------------------------

def validate_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_raw_tables(*[raw(spark, root, t) for t in
                                         ("patients", "providers", "encounters", "diagnoses", "claims")])


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reference_report(*[raw(spark, root, t) for t in (
        "patients", "providers", "encounters", "diagnoses", "claims", "claim_updates")])


def duplicate_encounter_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_encounter_report(raw(spark, root, "encounters"))


def master_patient_index(spark: SparkSession, root: str) -> DataFrame:
    return _mpi(raw(spark, root, "patients"))


def stratified_claim_sample(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    return sampling.stratified_claim_sample(raw(spark, root, "claims"), seed, fraction)
