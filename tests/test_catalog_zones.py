"""Zones held in the session catalog: staged tables keyed by encounter_id are
bucketed on it, so the curated joins read co-located buckets."""

import uuid

from wardlake.operators.costs import claims_cost_summary
from wardlake.plans import pipeline
from wardlake.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_catalog_pipeline_matches_path_pipeline(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.01"
    suffix = uuid.uuid4().hex[:8]
    staging, curated = f"staging_{suffix}", f"curated_{suffix}"
    for db in (staging, curated):
        spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    audit_catalog = pipeline.refresh_raw_to_curated(spark, raw, staging, curated)
    audit_paths = pipeline.refresh_raw_to_curated(spark, raw, f"{scratch}/stg", f"{scratch}/cur")
    assert _rows(audit_catalog) == _rows(audit_paths)
    for mart in pipeline.CURATED_MARTS:
        assert _rows(read_table(spark, curated, mart)) == _rows(spark.read.parquet(f"{scratch}/cur/{mart}.parquet"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = claims_cost_summary(read_table(spark, staging, "claims"), read_table(spark, staging, "diagnoses"))
        summary.collect()
        plan = summary._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(encounter_id" not in plan
