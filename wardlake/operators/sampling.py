"""Repeatable audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.draws import keyed_uniform


def stratified_claim_sample(claims: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each claim is in with probability ``fraction``, decided by (seed, claim_id)
    alone, so every insurer is sampled at the same rate and a rerun returns the
    same rows. A pure filter: no shuffle, and it pushes through to the scan."""
    return claims.filter(keyed_uniform(seed, "audit_sample", F.col("claim_id")) < F.lit(fraction))
