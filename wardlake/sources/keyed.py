"""Tables that are kept up to date by key, a few parts at a time.

The rows lie in hash parts of their key. Each part has two slots, and a small manifest
says which one holds the current rows. A batch reads only the parts that its keys fall
into, writes their new rows to the free slots and then adds a manifest. A job stopped
before that leaves the table as it was, and running it again writes the same slots.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.sources.scratch import reliable_checkpoint, session_settings

DEFAULT_PARTS = 16


@dataclass(frozen=True)
class _Manifest:
    """``slots`` maps each part that has rows to its current slot."""
    version: int
    parts: int
    slots: dict[int, int]
    schema: StructType


class KeyedTable:
    """The table at ``location`` with its rows dealt to parts by ``key``.

    One job at a time may write; readers see the rows of the manifest that was newest when
    they opened the table, and stay safe while one more batch is written. ``parts`` counts
    when the table is first written: choose it so that a part fits well into one task's
    work, and use ``copy_to`` once the table has outgrown it.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, parts: int = DEFAULT_PARTS):
        self.spark, self.location, self.key = spark, location.rstrip("/"), key
        self._first_parts = parts
        self._manifests = f"{self.location}/_manifests"

    # -- reading -----------------------------------------------------------------------------

    def version(self) -> int:
        """Number of batches that have changed the table; 0 before the first one."""
        current = self._current()
        return current.version if current else 0

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The current rows, of all parts or of some; None before the first batch."""
        current = self._current()
        if current is None:
            return None
        wanted = current.slots if parts is None else [p for p in parts if p in current.slots]
        if not wanted:
            return self.spark.createDataFrame([], current.schema)
        return self.spark.read.schema(current.schema).parquet(
            *(f"{self.location}/slot={current.slots[p]}/part={p}" for p in wanted))

    def part_of(self, key: str | Column | None = None) -> Column:
        """The part in which a key's rows lie."""
        current = self._current()
        column = F.col(self.key) if key is None else F.col(key) if isinstance(key, str) else key
        return F.pmod(F.xxhash64(column), F.lit(current.parts if current else self._first_parts)).cast("int")

    # -- writing -----------------------------------------------------------------------------

    def upsert(self, rows: DataFrame) -> None:
        """Replaces the rows whose key is in ``rows`` and adds the others.

        ``rows`` has one row per key. The same batch again leaves the table with the same rows.
        """
        rows = reliable_checkpoint(rows)
        # A stream turns this off for its batches; without it, every task writes a file into every part.
        with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            touched = parts_in(rows, self.part_of())
            if not touched and self._current():
                return
            stored = self.read(touched)
            if stored is not None:
                same = stored[self.key].eqNullSafe(rows[self.key])
                rows = stored.join(rows, same, "left_anti").unionByName(rows)
            self.replace_parts(rows, touched)

    def replace_parts(self, rows: DataFrame, filled: list[int], emptied: Iterable[int] = ()) -> None:
        """Makes ``rows`` the whole content of the parts in ``filled``, and drops those in ``emptied``."""
        current = self._current() or _Manifest(0, self._first_parts, {}, rows.schema)
        slots = {p: 1 - current.slots.get(p, 1) for p in filled}
        second = [p for p, slot in slots.items() if slot]
        placed = rows.withColumn("part", self.part_of())
        placed = placed.withColumn("slot", F.when(F.col("part").isin(second), 1).otherwise(0) if second else F.lit(0))
        # Balanced by size: a part with a very common key is written by several tasks.
        (placed.hint("rebalance", "slot", "part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("slot", "part").parquet(self.location))
        kept = {p: slot for p, slot in current.slots.items() if p not in set(emptied)}
        self._add(_Manifest(current.version + 1, current.parts, kept | slots, rows.schema))

    def copy_to(self, location: str, parts: int) -> KeyedTable:
        """The same rows as a new table with another number of parts."""
        table = KeyedTable(self.spark, location, self.key, parts)
        rows = self.read()
        if rows is not None:
            table.upsert(rows)
        return table

    # -- manifests ---------------------------------------------------------------------------

    def _file_system(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._manifests)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def _current(self) -> _Manifest | None:
        files, folder = self._file_system()
        if not files.exists(folder):
            return None
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return None
        stream = files.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, newest))
        try:
            found = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return _Manifest(found["version"], found["parts"], {int(p): s for p, s in found["slots"].items()},
                         StructType.fromJson(found["schema"]))

    def _add(self, manifest: _Manifest) -> None:
        """Written under another name first, so that no reader ever opens half a manifest."""
        files, folder = self._file_system()
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        draft, final = path(folder, f"{manifest.version:012d}.draft"), path(folder, f"{manifest.version:012d}.json")
        content = {"version": manifest.version, "parts": manifest.parts, "slots": manifest.slots,
                   "schema": manifest.schema.jsonValue()}
        stream = files.create(draft, True)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another job has written version {manifest.version} of {self.location}")


def parts_in(rows: DataFrame, part: Column) -> list[int]:
    """The distinct parts that ``rows`` fall into: at most as many as the table has."""
    return sorted(r[0] for r in rows.select(part.alias("part")).distinct().collect())
