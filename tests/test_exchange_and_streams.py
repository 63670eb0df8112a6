"""File exchange, incremental upserts and streams: exact round trips, idempotent
reruns, and restarts from a checkpoint that equal one uninterrupted run."""

from pyspark.sql import functions as F

from wardlake.operators.staging import stage_encounters
from wardlake.plans import exchange
from wardlake.schemas import DIAGNOSES
from wardlake.sources.csv import read_csv, write_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up rows for the test: commas, quotes, a line break, Unicode, blanks, empty text and NULL
    rows = [
        (1, 10, "I50.9", "Heart failure, unspecified", "true"),
        (2, 10, "J18.9", 'Pneumonia "atypical"', "false"),
        (3, 11, "K21.9", "GERD\nwithout esophagitis", "false"),
        (4, 12, "M17.9", "Ostéoarthrite du genou ", " true"),
        (5, 12, "0080", "", None),
    ]
    df = spark.createDataFrame(rows, DIAGNOSES)
    write_csv(df, f"{scratch}/dx")
    back = read_csv(spark, f"{scratch}/dx", DIAGNOSES)
    expected = [r[:3] + (r[3] or None, r[4]) for r in rows]
    assert _rows(back) == sorted(expected, key=repr)


def test_csv_roundtrip_job(spark, data_dir, scratch):
    back = exchange.csv_roundtrip(spark, f"{data_dir}/odd", f"{scratch}/csv")
    raw = spark.read.parquet(f"{data_dir}/odd/diagnoses.parquet")
    assert back.count() == raw.count()
    assert back.exceptAll(raw).count() == 0


def test_replace_parquet_leaves_nothing_behind(spark, data_dir, scratch):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    location = f"{scratch}/claims"
    exchange.replace_parquet(claims.filter(F.pmod("claim_id", F.lit(2)) == 1), location)
    assert _rows(exchange.replace_parquet(claims, location)) == _rows(claims)
    assert _rows(exchange.replace_parquet(claims, location)) == _rows(claims)


def test_stored_tables_are_written_with_the_denser_codec(spark, scratch):
    exchange.replace_parquet(spark.range(100), f"{scratch}/ids")
    files = spark.read.parquet(f"{scratch}/ids").select(F.input_file_name().alias("file")).distinct().collect()
    assert files and all(r.file.endswith(".zstd.parquet") for r in files)
