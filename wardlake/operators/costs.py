"""Claim cost reports: totals by diagnosis and insurer, status and denial views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import money_total, round_half_up_mean
from wardlake.operators.diagnoses import claims_with_diagnosis, first_primary, typed_claims
from wardlake.schemas import SETTLED_STATUSES

COST_KEYS = ["icd10_code", "description", "insurance_provider"]


def cost_totals(df: DataFrame, by: list[str]) -> DataFrame:
    """Billed, allowed and paid totals per group: exact decimal sums, rounded
    half-up to cents, as doubles (all-NULL groups give NULL)."""
    return df.groupBy(*by).agg(
        money_total("billed_amount").alias("total_billed"),
        money_total("allowed_amount").alias("total_allowed"),
        money_total("paid_amount").alias("total_paid"),
    )


def average_stay(df: DataFrame, by: list[str], out: str = "avg_length_of_stay_days") -> DataFrame:
    """Mean length of stay per group, rounded half-up to one place, as a double."""
    return df.groupBy(*by).agg(
        round_half_up_mean(F.sum("length_of_stay_days"), F.count("length_of_stay_days"), 1).alias(out))


def claims_cost_summary(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Totals by primary code, description and claim insurer.

    A claim whose encounter has several primaries counts once per primary (a
    re-sent stay has two batches), so totals can exceed the claims' own sum;
    ``reconciled_claims_cost_summary`` counts each claim once.
    """
    return cost_totals(claims_with_diagnosis(claims, diagnoses), COST_KEYS)


def reconciled_claims_cost_summary(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Totals where each claim takes only its encounter's first primary diagnosis,
    so the grand total equals the claims' own sum."""
    one = first_primary(diagnoses).select("encounter_id", "icd10_code", "description")
    rows = typed_claims(claims).select(
        "encounter_id", "insurance_provider", "billed_amount", "allowed_amount", "paid_amount",
    ).join(one, "encounter_id", "left")
    return cost_totals(rows, COST_KEYS)


def cost_rollup_by_code_insurer(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Billed and paid totals per (code, insurer), per code, and overall, in one
    aggregation with grouping sets."""
    rows = claims_with_diagnosis(claims, diagnoses)
    agg = rows.rollup("icd10_code", "insurance_provider").agg(
        money_total("billed_amount").alias("total_billed"),
        money_total("paid_amount").alias("total_paid"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "code_insurer").when(F.col("_gid") == 1, "code").otherwise("all"))
    return agg.select(level.alias("level"), "icd10_code", "insurance_provider", "total_billed", "total_paid")


def top_diagnoses_by_cost(claims: DataFrame, diagnoses: DataFrame, top: int = 5) -> DataFrame:
    """Per insurer, the ``top`` primary codes by billed total (ties by code).

    The ranking window runs over the already aggregated (insurer, code) totals,
    one row per pair, not over claims.
    """
    rows = claims_with_diagnosis(claims, diagnoses).filter(F.col("icd10_code").isNotNull())
    totals = rows.groupBy("insurance_provider", "icd10_code").agg(F.sum("billed_amount").alias("_total"))
    w = Window.partitionBy("insurance_provider").orderBy(F.col("_total").desc_nulls_last(), F.col("icd10_code"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("insurance_provider", F.col("rank").cast("int"), "icd10_code",
                         F.col("_total").cast("double").alias("total_billed"))


def claims_status_summary(claims: DataFrame) -> DataFrame:
    """Claim counts and exact amount totals per insurer and status."""
    return typed_claims(claims).groupBy("insurance_provider", "claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("allowed_amount").alias("total_allowed"),
        F.sum("paid_amount").alias("total_paid"),
    )


def denial_rate_by_insurer(claims: DataFrame) -> DataFrame:
    """Denied share of settled claims per insurer, with pending counts."""
    status = F.col("claim_status")
    agg = claims.groupBy("insurance_provider").agg(
        F.count_if(status.isin(*SETTLED_STATUSES)).alias("settled"),
        F.count_if(status == "Denied").alias("denied"),
        F.count_if(status == "Pending").alias("pending"),
    )
    return agg.withColumn("denial_rate", F.when(F.col("settled") > 0, F.col("denied") / F.col("settled")))


def monthly_cost_trend(claims: DataFrame, staged: DataFrame) -> DataFrame:
    """Billed totals per admission month and insurer with a running total per
    insurer (the window runs over monthly totals, not claims)."""
    months = staged.select("encounter_id", F.trunc("admission_date", "month").alias("month")).filter(
        F.col("month").isNotNull())
    rows = typed_claims(claims).select("encounter_id", "insurance_provider", "billed_amount").join(
        months, "encounter_id")
    totals = rows.groupBy("month", "insurance_provider").agg(F.sum("billed_amount").alias("total_billed"))
    w = Window.partitionBy("insurance_provider").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return totals.withColumn("cumulative_billed", F.sum("total_billed").over(w).cast("decimal(22,2)"))


def pending_claims_aging(claims: DataFrame, los: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Pending claims by insurer and days since discharge at ``as_of``."""
    pending = typed_claims(claims).filter(F.col("claim_status") == "Pending").select(
        "encounter_id", "insurance_provider", "billed_amount")
    stays = los.select("encounter_id", "discharge_date")
    rows = pending.join(stays, "encounter_id", "left")
    age = F.datediff(F.lit(as_of).cast("date"), F.col("discharge_date"))
    bucket = (F.when(F.col("discharge_date").isNull(), "open").when(age <= 30, "0-30")
              .when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("91+"))
    return rows.groupBy("insurance_provider", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("total_billed"))


def _not_zero(x):
    """NULL counts as "not 0" for the denied-claim rule."""
    return x.isNull() | (x != 0)


def claim_amount_anomalies(claims: DataFrame) -> DataFrame:
    """One row per claim and payer rule it breaks."""
    c = typed_claims(claims)
    billed, allowed, paid = F.col("billed_amount"), F.col("allowed_amount"), F.col("paid_amount")
    status = F.col("claim_status")
    rules = [
        ("billed_missing", billed.isNull() | (billed <= 0)),
        ("paid_over_allowed", paid > allowed),
        ("allowed_over_billed", allowed > billed),
        ("denied_with_amount", (status == "Denied") & (_not_zero(allowed) | _not_zero(paid))),
        ("pending_with_amount", (status == "Pending") & (allowed.isNotNull() | paid.isNotNull())),
        ("settled_without_amount", status.isin("Paid", "Partially Paid") & (allowed.isNull() | paid.isNull())),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull())
    return c.select("claim_id", "claim_status", F.explode(broken).alias("rule")).select(
        "claim_id", "rule", "claim_status")


def payer_mix_by_department(claims: DataFrame, staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Share of claims per insurer inside each department of the attending provider.

    The provider roster is a dimension; its join is left to Spark's size-based
    choice. The share window runs over the small (department, insurer) totals.
    """
    stay_dept = staged.select("encounter_id", "attending_provider_id").join(
        providers.select(F.col("provider_id").alias("attending_provider_id"), "department"),
        "attending_provider_id", "left")
    rows = claims.select("encounter_id", "insurance_provider").join(
        stay_dept.select("encounter_id", "department"), "encounter_id", "left")
    counts = rows.groupBy("department", "insurance_provider").agg(F.count(F.lit(1)).alias("claims"))
    w = Window.partitionBy("department")
    return counts.withColumn("share", F.col("claims") / F.sum("claims").over(w))
