"""Jobs never overwrite their own input, and replaced tables keep nothing old."""

import glob

import pytest

from wardlake.plans import pipeline
from wardlake.sources.tables import distinct_locations, read_table, write_parquet, write_table


@pytest.mark.parametrize("other", ["/data/raw", "/data/raw/", "file:/data/raw", "file:///data//raw", "/data/./raw",
                                   "/data/x/../raw", "/data/raw/staging", "/data"])
def test_overlapping_locations_are_refused(spark, other):
    with pytest.raises(ValueError, match="overlaps"):
        distinct_locations(spark, raw="/data/raw", staging=other)


def test_neighbouring_locations_are_accepted(spark):
    distinct_locations(spark, raw="/data/raw", staging="/data/raw2", curated="/data/curated")


def test_refused_job_leaves_raw_tables_untouched(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/encounters.parquet")
    write_parquet(rows, f"{scratch}/encounters.parquet")
    with pytest.raises(ValueError):
        pipeline.stage_raw_tables(spark, scratch, scratch.replace("file:", "") + "/.")
    assert spark.read.parquet(f"{scratch}/encounters.parquet").count() == rows.count()


def test_mistyped_database_is_an_error(spark):
    with pytest.raises(ValueError, match="stagng"):
        read_table(spark, "stagng", "claims")


def test_replacing_partitions_removes_old_ones_in_dynamic_mode(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for month in (1, 2):
            write_parquet(spark.range(3).selectExpr("id", f"{month} AS month"), scratch, ["month"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.month for r in spark.read.parquet(scratch).select("month").distinct().collect()] == [2]


def test_bucketed_table_has_one_file_per_bucket(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    write_table(spark.range(1000).repartition(7), "bucketed", "ids", "id", 4)
    folder = spark.catalog.getDatabase("bucketed").locationUri.replace("file:", "")
    assert len(glob.glob(f"{folder}/ids/*.parquet")) == 4
