"""Ordered operations that stay balanced when one key holds a large share of rows.

A window partitioned by patient puts every stay of a patient into one task. A
placeholder patient (for example an "unknown" registration) can hold a large
share of all stays, so such hot keys are routed differently: their rows get a
global, gap-free row number in timeline order, and "the row before" becomes an
equi-join on ``row_id - 1`` that splits across all tasks. Keys below the
threshold keep the cheap single-shuffle window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint

# A key with more rows than this is processed on the balanced path; a session can
# set its own bound with the ``spark.wardlake.hotKeyRows`` configuration.
DEFAULT_HOT_KEY_ROWS = 2_000_000
HOT_KEY_ROWS_CONF = "spark.wardlake.hotKeyRows"
# Hot keys are sent to executors as a literal list; past this many, a semi-join is used.
_MAX_LITERAL_KEYS = 10_000
_POSITION_BITS = 33  # monotonically_increasing_id: partition index above, position below


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def with_dense_ids(df: DataFrame, name: str, order: list[str | Column]) -> DataFrame:
    """Adds ``name`` = 1..N without gaps or repeats, following ``order``.

    The rows are range-partitioned and sorted (balanced when the order is
    unique), numbered inside each partition, and shifted by the row counts of
    the partitions before it. Those counts are one row per partition, a bound
    fixed by the partition count, so they are broadcast. The numbered table is
    checkpointed to the shared checkpoint directory, so a lost executor cannot
    renumber rows between the two passes.
    """
    ordered = df.orderBy(*_order_cols(order)).withColumn("_mid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright("_mid", _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_offset") + pos + 1).drop("_mid", "_part", "_offset")


def hot_key_threshold(df: DataFrame, hot_key_rows: int | None) -> int:
    """The explicit bound, else the session's configured bound, else the default."""
    if hot_key_rows is not None:
        return hot_key_rows
    configured = df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None)
    return int(configured) if configured else DEFAULT_HOT_KEY_ROWS


def hot_keys(df: DataFrame, key: str, threshold: int) -> list:
    """Keys holding more than ``threshold`` rows (at most rows/threshold of them).

    The count is a two-phase aggregate, so the check itself is balanced.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.filter(F.col("_n") > threshold).select(key).limit(_MAX_LITERAL_KEYS + 1).collect()
    return [r[0] for r in rows]


def _split_hot(df: DataFrame, key: str, hot: list, threshold: int) -> tuple[DataFrame, DataFrame]:
    if len(hot) <= _MAX_LITERAL_KEYS:
        known = [k for k in hot if k is not None]
        is_hot = F.col(key).isin(known) if known else F.lit(False)
        if len(known) < len(hot):  # the NULL key is itself hot
            is_hot = is_hot | F.col(key).isNull()
        is_hot = F.coalesce(is_hot, F.lit(False))
        return df.filter(~is_hot), df.filter(is_hot)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot_df = counts.filter(F.col("_n") > threshold).select(key)
    on = df[key].eqNullSafe(hot_df[key])
    return df.join(hot_df, on, "left_anti"), df.join(hot_df, on, "left_semi")


def _previous_by_window(df: DataFrame, key: str, order: list, carry: dict[str, str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*_order_cols(order))
    return df.select("*", *[F.lag(src).over(w).alias(dst) for src, dst in carry.items()])


def _previous_by_row_ids(df: DataFrame, key: str, order: list, carry: dict[str, str]) -> DataFrame:
    ids = with_dense_ids(df, "_rid", [key, *order])
    prev = ids.select(
        (F.col("_rid") + 1).alias("_rid"), F.col("_rid").alias("_prev_rid"), F.col(key).alias("_prev_key"),
        *[F.col(src).alias(f"_prev_{dst}") for src, dst in carry.items()],
    )
    joined = ids.join(prev, "_rid", "left")
    same = F.col("_prev_key").eqNullSafe(F.col(key)) & F.col("_prev_rid").isNotNull()
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"_prev_{dst}")).alias(dst) for dst in carry.values()],
    )


def previous_in_sequence(df: DataFrame, key: str, order: list[str], carry: dict[str, str],
                         hot_key_rows: int | None = None) -> DataFrame:
    """For each row, copies columns of the row just before it among rows with the
    same ``key``, ordered by ``order`` ascending with NULLs first.

    ``carry`` maps source column -> output column. The first row of a key gets
    NULLs. Keys with more than ``hot_key_rows`` rows take the balanced path.
    """
    threshold = hot_key_threshold(df, hot_key_rows)
    hot = hot_keys(df, key, threshold)
    if not hot:
        return _previous_by_window(df, key, order, carry)
    cold, heavy = _split_hot(df, key, hot, threshold)
    return _previous_by_window(cold, key, order, carry).unionByName(
        _previous_by_row_ids(heavy, key, order, carry))


_RUNNING = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(func: str, before: Column, within: Column) -> Column:
    if func == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    pick = F.greatest if func == "max" else F.least
    return pick(before, within)  # NULL-skipping


def _running_by_window(df: DataFrame, key: str, order: list, value: str, out: str,
                       func: str, exclusive: bool) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0)
    return df.withColumn(out, _RUNNING[func](value).over(w))


def _running_by_chunks(df: DataFrame, key: str, order: list, value: str, out: str,
                       func: str, exclusive: bool, chunk_rows: int) -> DataFrame:
    ids = with_dense_ids(df, "_rid", [key, *order]).withColumn(
        "_chunk", F.floor((F.col("_rid") - 1) / chunk_rows))
    w_in = Window.partitionBy(key, "_chunk").orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0)
    inner = ids.withColumn("_within", _RUNNING[func](value).over(w_in))
    totals = ids.groupBy(key, "_chunk").agg(_RUNNING[func](value).alias("_total"))
    w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(key, "_chunk", _RUNNING[func]("_total").over(w).alias("_before"))
    prefix = prefix.withColumnRenamed(key, "_pkey").withColumnRenamed("_chunk", "_pchunk")
    on = inner[key].eqNullSafe(prefix["_pkey"]) & (inner["_chunk"] == prefix["_pchunk"])
    joined = inner.join(prefix, on, "left")
    return joined.select(*df.columns, _combine(func, F.col("_before"), F.col("_within")).alias(out))


def running_in_sequence(df: DataFrame, key: str, order: list[str], value: str, out: str,
                        func: str = "sum", exclusive: bool = False,
                        hot_key_rows: int | None = None, hot: list | None = None) -> DataFrame:
    """Running ``func`` (sum, max or min) of ``value`` per ``key`` in ``order``
    (ascending, NULLs first), including the current row unless ``exclusive``.

    Hot keys are numbered globally and cut into chunks of ``hot_key_rows`` rows:
    each chunk runs its own window, and the per-chunk totals (rows/chunk size of
    them) supply the carry from earlier chunks, so no task sees more than one
    chunk of a key. A caller that can count the keys on a lighter frame passes them as ``hot``.
    """
    threshold = hot_key_threshold(df, hot_key_rows)
    if hot is None:
        hot = hot_keys(df, key, threshold)
    if not hot:
        return _running_by_window(df, key, order, value, out, func, exclusive)
    cold, heavy = _split_hot(df, key, hot, threshold)
    return _running_by_window(cold, key, order, value, out, func, exclusive).unionByName(
        _running_by_chunks(heavy, key, order, value, out, func, exclusive, max(1, threshold)))
