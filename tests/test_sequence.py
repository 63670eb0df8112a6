"""The hot-key path of ordered operations gives the same rows as plain windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardlake.operators.sequence import previous_in_sequence, running_in_sequence, with_dense_ids
from wardlake.operators.stays import readmission_risk
from wardlake.operators.stays import length_of_stay
from wardlake.plans.zones import staged_encounters


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dense_ids_are_gap_free(spark, data_dir):
    staged = staged_encounters(spark, f"{data_dir}/odd")
    ids = with_dense_ids(staged.select("encounter_id", "admission_date"), "rid",
                         ["admission_date", "encounter_id"])
    got = ids.orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, len(got) + 1))
    expected = staged.select("encounter_id", "admission_date").withColumn(
        "rid", F.row_number().over(Window.orderBy(F.col("admission_date").asc_nulls_first(), "encounter_id")))
    assert _rows(ids) == _rows(expected)


def test_previous_row_hot_path(spark, data_dir):
    staged = staged_encounters(spark, f"{data_dir}/odd")
    plain = readmission_risk(staged)
    # threshold 3: every patient with more than three stays takes the balanced path
    balanced = readmission_risk(staged, hot_key_rows=3)
    assert _rows(plain) == _rows(balanced)


def test_running_hot_path(spark, data_dir):
    staged = staged_encounters(spark, f"{data_dir}/odd")
    df = staged.select("patient_id", "encounter_id", "admission_date", F.lit(1).alias("one"))
    for func, exclusive in (("sum", False), ("max", True)):
        value = "one" if func == "sum" else "encounter_id"
        a = running_in_sequence(df, "patient_id", ["admission_date", "encounter_id"], value, "r", func, exclusive)
        b = running_in_sequence(df, "patient_id", ["admission_date", "encounter_id"], value, "r", func, exclusive,
                                hot_key_rows=2)
        assert _rows(a) == _rows(b)


def test_previous_in_sequence_first_row_is_null(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 1, 30), (None, 1, 40)], "k long, o long, v long")
    for hot in (None, 1):
        rows = {(r.k, r.o): r.pv for r in previous_in_sequence(df, "k", ["o"], {"v": "pv"}, hot).collect()}
        assert rows == {(1, 1): None, (1, 2): 10, (2, 1): None, (None, 1): None}


def test_claim_status_history_hot_path(spark, data_dir):
    from wardlake.operators.adjudication import claim_status_history
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    updates = spark.read.parquet(f"{data_dir}/odd/claim_updates.parquet")
    assert _rows(claim_status_history(claims, updates)) == _rows(claim_status_history(claims, updates, hot_key_rows=1))


def test_session_threshold(spark, data_dir):
    from wardlake.operators.sequence import HOT_KEY_ROWS_CONF, hot_key_threshold
    staged = staged_encounters(spark, f"{data_dir}/odd")
    spark.conf.set(HOT_KEY_ROWS_CONF, "4")
    try:
        assert hot_key_threshold(staged, None) == 4
        balanced = readmission_risk(staged)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert hot_key_threshold(staged, None) > 4
    assert _rows(balanced) == _rows(readmission_risk(staged))


def test_null_key_is_a_group_on_both_paths(spark):
    df = spark.createDataFrame([(None, 1, 10), (None, 2, 20), (None, 3, 30), (5, 1, 40), (5, 2, 50)],
                               "k long, o long, v long")
    for hot in (None, 1):
        prev = {(r.k, r.o): r.pv for r in previous_in_sequence(df, "k", ["o"], {"v": "pv"}, hot).collect()}
        assert prev == {(None, 1): None, (None, 2): 10, (None, 3): 20, (5, 1): None, (5, 2): 40}
        run = {(r.k, r.o): r.s for r in running_in_sequence(df, "k", ["o"], "v", "s", hot_key_rows=hot).collect()}
        assert run == {(None, 1): 10, (None, 2): 30, (None, 3): 60, (5, 1): 40, (5, 2): 90}
