"""Erasing persons leaves every other row as it was, also after a stop."""

from pathlib import Path

import pytest
from wardlake.plans import erasure, pipeline
from wardlake.schemas import RAW_SCHEMAS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def zones(spark, data_dir, scratch):
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/raw/{name}.parquet")
    roots = [f"{scratch}/{zone}" for zone in ("raw", "staging", "curated")]
    pipeline.refresh_raw_to_curated(spark, *roots)
    return roots


def _data_files(folder):
    return sorted(Path(folder.removeprefix("file:")).glob("part-*"))


def test_an_erasure_stopped_while_files_are_moved_is_completed(spark, zones, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "MAX_SENT_IDS", 0)
    raw = zones[0]
    stays = spark.read.parquet(f"{raw}/encounters.parquet")
    stays.repartition(4).write.parquet(f"{scratch}/dealt")
    spark.read.parquet(f"{scratch}/dealt").write.mode("overwrite").parquet(f"{raw}/encounters.parquet")
    rows = _rows(spark.read.parquet(f"{raw}/encounters.parquet"))
    request = spark.createDataFrame([(rows[0][1],)], "patient_id long")
    write, move = erasure.write_table, erasure.move_files

    def without_files(df, zone, table, *more):
        # The table's older files are gone and the new ones are not there yet.
        write(df, zone, table, *more)
        for file in _data_files(f"{zone}/{table}.parquet"):
            file.unlink()
        raise InterruptedError

    def first_file_only(spark, source, zone, table):
        if table != "encounters":
            return move(spark, source, zone, table)
        file = _data_files(source)[0]
        file.rename(Path(f"{zone}/{table}.parquet".removeprefix("file:"), file.name))
        raise InterruptedError
    for name, stop in (("write_table", without_files), ("move_files", first_file_only)):
        with monkeypatch.context() as stopped:
            stopped.setattr(erasure, name, stop)
            with pytest.raises(InterruptedError):
                erasure.erase_patients(spark, request, *zones, f"{scratch}/journal")
    report = {r[:2]: r[2:] for r in map(tuple, erasure.erase_patients(
        spark, request, *zones, f"{scratch}/journal").collect())}
    left = _rows(spark.read.parquet(f"{raw}/encounters.parquet"))
    assert set(left) < set(rows) and report["raw", "encounters"] == (len(rows), len(rows) - len(left))
    assert rows[0][1] not in {r[1] for r in left}
    assert not _data_files(f"{scratch}/journal/raw/encounters/others")


def test_the_rows_that_stay_are_written_once(spark, zones, scratch, monkeypatch):
    written = []
    for module, name in ((erasure, "write_table"), (erasure, "write_parquet")):
        def counted(df, *more, write=getattr(module, name)):
            written.append(df.count())
            write(df, *more)
        monkeypatch.setattr(module, name, counted)
    request = spark.read.parquet(f"{zones[0]}/encounters.parquet").select("patient_id").limit(1)
    report = erasure.erase_patients(spark, request, *zones, f"{scratch}/journal").filter("zone != 'curated'").collect()
    most = sum(r.rows_before for r in report)
    assert 0.9 * most < sum(written) < 1.1 * most
