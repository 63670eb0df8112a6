"""Claim adjudication messages: latest state per claim, merges and lags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import utc_date
from wardlake.functions.numbers import amount
from wardlake.operators.diagnoses import typed_claims
from wardlake.operators.sequence import previous_in_sequence


def utc_timestamp(text: str) -> Column:
    """A literal UTC timestamp, independent of the session time zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def distinct_messages(updates: DataFrame) -> DataFrame:
    """Exact re-deliveries count once (copies share update_id and every value)."""
    return updates.dropDuplicates()


def latest_message(updates: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per claim, the message with the greatest updated_at, ties by greatest
    update_id, however late it arrived.

    ``max_by`` over a struct is a two-phase aggregate: each task keeps one
    candidate per claim, so a claim with very many messages stays cheap.
    """
    order = F.struct("updated_at", "update_id")
    payload = F.struct("update_id", "updated_at", *value_cols)
    return updates.groupBy("claim_id").agg(F.max_by(payload, order).alias("_m")).select(
        "claim_id", *[F.col(f"_m.{c}").alias(c) for c in ["update_id", "updated_at", *value_cols]])


def merge_claim_updates(claims: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert adjudication messages into claims.

    Returns (merged claims, quarantined messages). A claim with messages takes
    status and both amounts from its latest one, even when they are NULL; other
    claims keep their own values. Messages naming no known claim change nothing
    and are returned as the quarantine. Merging the same messages again gives the
    same claims because the latest message is chosen by content, not arrival.
    """
    msgs = distinct_messages(updates)
    latest = latest_message(msgs, ["claim_status", "allowed_amount", "paid_amount"])
    latest = latest.select(
        "claim_id",
        F.col("update_id").alias("last_update_id"),
        F.col("updated_at").alias("last_updated_at"),
        F.col("claim_status").alias("_status"),
        amount("allowed_amount").alias("_allowed"),
        amount("paid_amount").alias("_paid"),
    )
    base = typed_claims(claims)
    joined = base.join(latest, "claim_id", "left")
    has = F.col("last_update_id").isNotNull()
    merged = joined.select(
        "claim_id", "encounter_id", "patient_id", "billed_amount",
        F.when(has, F.col("_allowed")).otherwise(F.col("allowed_amount")).alias("allowed_amount"),
        F.when(has, F.col("_paid")).otherwise(F.col("paid_amount")).alias("paid_amount"),
        F.when(has, F.col("_status")).otherwise(F.col("claim_status")).alias("claim_status"),
        "insurance_provider", "last_update_id", "last_updated_at",
    )
    quarantine = msgs.join(claims.select("claim_id"), "claim_id", "left_anti")
    return merged, quarantine


def claim_latest_status_as_of(claims: DataFrame, updates: DataFrame,
                              as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Each claim's status as known at ``as_of`` (UTC): from the latest message
    received by then, else the claim's own status."""
    known = distinct_messages(updates).filter(F.col("received_at") <= utc_timestamp(as_of))
    latest = latest_message(known, ["claim_status"]).select(
        "claim_id", "update_id", F.col("claim_status").alias("_status"))
    joined = claims.select("claim_id", "claim_status").join(latest, "claim_id", "left")
    has = F.col("update_id").isNotNull()
    return joined.select(
        "claim_id",
        F.when(has, F.col("_status")).otherwise(F.col("claim_status")).alias("claim_status"),
        F.when(has, F.lit("update")).otherwise(F.lit("claim")).alias("source"),
        "update_id",
    )


def claim_settlement_lag(claims: DataFrame, updates: DataFrame, los: DataFrame) -> DataFrame:
    """Days from discharge to the first settling (non-Pending) message per claim."""
    settling = updates.filter(F.col("claim_status") != "Pending").groupBy("claim_id").agg(
        F.min("updated_at").alias("first_settled_at"))
    rows = claims.select("claim_id", "encounter_id", "insurance_provider").join(settling, "claim_id")
    rows = rows.join(los.select("encounter_id", "discharge_date"), "encounter_id", "left")
    return rows.select(
        "claim_id", "insurance_provider", "first_settled_at", "discharge_date",
        F.datediff(utc_date("first_settled_at"), F.col("discharge_date")).alias("lag_days"),
    )


def claim_status_history(claims: DataFrame, updates: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Validity intervals of each known claim's adjudication states.

    One row per distinct message of a known claim, in (updated_at, update_id)
    order: the state holds from its updated_at until the next message's
    updated_at (``valid_to`` NULL and ``is_current`` true for the latest). The
    next message comes from the hot-key safe ordered lookup run in reverse order,
    so a claim with very many messages is still spread over tasks.
    """
    msgs = distinct_messages(updates).join(claims.select("claim_id"), "claim_id", "left_semi").select(
        "claim_id", "update_id", "claim_status", amount("allowed_amount").alias("allowed_amount"),
        amount("paid_amount").alias("paid_amount"), "updated_at")
    nxt = previous_in_sequence(
        msgs, key="claim_id", order=[F.col("updated_at").desc(), F.col("update_id").desc()],
        carry={"updated_at": "valid_to"}, hot_key_rows=hot_key_rows)
    return nxt.select("claim_id", "update_id", "claim_status", "allowed_amount", "paid_amount",
                      F.col("updated_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
