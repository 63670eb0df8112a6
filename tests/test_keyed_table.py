"""Tables kept by key: batches replace rows, touch few parts and survive stops."""

import pytest

from wardlake.sources.keyed import KeyedTable

SCHEMA = "id long, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_replace_rows_by_key(spark, scratch):
    table = KeyedTable(spark, scratch, "id", parts=4)
    assert table.read() is None and table.version() == 0
    expected = {}
    for batch in ([(i, "a") for i in range(50)] + [(None, "a")], [(i, "b") for i in range(40, 60)], [(None, "c")], [(3, None)]):
        table.upsert(spark.createDataFrame(batch, SCHEMA))
        expected |= dict(batch)
        assert _rows(table.read()) == sorted(expected.items(), key=repr)
    version = table.version()
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert version == table.version() == 4
    assert _rows(table.copy_to(f"{scratch}-more", 7).read()) == sorted(expected.items(), key=repr)


def test_a_small_batch_writes_only_its_part(spark, scratch):
    table = KeyedTable(spark, scratch, "id", parts=8)
    table.upsert(spark.createDataFrame([(i, "a") for i in range(200)], SCHEMA))
    before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(5, "b")], SCHEMA))
    after = set(table.read().inputFiles())
    folders = {f.rsplit("/", 1)[0] for f in after - before}
    assert len(folders) == 1 and len({f.rsplit("/", 1)[0] for f in after}) == 8


def test_a_stop_before_the_manifest_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = KeyedTable(spark, scratch, "id", parts=2)
    table.upsert(spark.createDataFrame([(i, "a") for i in range(9)], SCHEMA))
    batch = spark.createDataFrame([(i, "b") for i in range(5, 12)], SCHEMA)

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_add", stop)
        with pytest.raises(InterruptedError):
            table.upsert(batch)
    assert _rows(table.read()) == [(i, "a") for i in range(9)]
    table.upsert(batch)
    assert dict(_rows(table.read())) == {i: "a" if i < 5 else "b" for i in range(12)}
