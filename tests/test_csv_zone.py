"""Staging from a raw zone of CSV files: the same tables as from Parquet, and no
stored table touched when the files are faulty."""

import pytest
from pyspark.sql import functions as F

from wardlake.plans import pipeline
from wardlake.schemas import STAGED_TABLES
from wardlake.sources.csv import write_csv
from wardlake.sources.tables import read_raw, table_path, write_parquet


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _zones(spark, data_dir, scratch, **changed):
    """The small raw tables as CSV files and as Parquet with NULL for empty text."""
    for table in STAGED_TABLES:
        raw = read_raw(spark, f"{data_dir}/sf0.001", table)
        empty_is_null = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes]
        write_parquet(raw.select(*empty_is_null), table_path(f"{scratch}/raw", table))
        write_csv(changed.get(table, raw), f"{scratch}/csv/{table}.csv", rows_per_file=1000)


@pytest.mark.parametrize("fault", ["column", "value"])
def test_faulty_claims_file_stops_before_any_write(spark, data_dir, scratch, fault):
    claims = read_raw(spark, f"{data_dir}/sf0.001", "claims")
    # Deliberately corrupted for the test: a column is missing, or an id is no number.
    broken = claims.drop("paid_amount") if fault == "column" else claims.withColumn("claim_id", F.lit("x1"))
    _zones(spark, data_dir, scratch, claims=broken)
    kept = spark.createDataFrame([(1,)], "stored int")
    write_parquet(kept, table_path(f"{scratch}/staging", "patients"))
    with pytest.raises(Exception, match="(?i)csv|malformed|header"):
        pipeline.refresh_csv_to_curated(spark, f"{scratch}/csv", f"{scratch}/staging", f"{scratch}/curated")
    assert _rows(spark.read.parquet(table_path(f"{scratch}/staging", "patients"))) == [(1,)]
