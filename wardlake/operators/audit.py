"""Row-count audits: one (zone, table_name, row_count) table for a whole job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Counts rows of each (zone, table_name, DataFrame) into one table.

    Each count is a partial/final aggregate over its own scan; Catalyst prunes
    every scan to no columns, so only row-group metadata and row counts are read.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "row_count")
        for zone, name, df in tables]
    return reduce(DataFrame.unionByName, parts)
