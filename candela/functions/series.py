"""Ordered-series layout that never puts a whole series in one task.

Indicators, trades and equity all read series in time order. A plain
``Window.partitionBy(series)`` would send a long (or hot) series to a single
task, so the jobs here lay a series out in three steps instead:

* ``number_rows`` gives every row its 1-based position. Rows are ranked inside
  bounded buckets (keyed by series and bucket, so a hot series spreads over
  many tasks) and shifted by the row counts of earlier buckets, which come
  from a small per-bucket table.
* ``with_context`` cuts the numbered series into chunks of ``chunk_rows`` rows
  and copies the last ``lookback`` rows of each chunk into the next one, so
  trailing-window functions over a chunk see the rows they need.
* ``running`` folds a column over the whole series (sum, product, max or last
  non-null): a window inside each chunk
  plus a carry from the per-chunk totals of the earlier chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.config import INTERVAL_MS

PART = "_part"
CTX = "_ctx"

# Rows per chunk of a series, and rows per time bucket when numbering bars.
DEFAULT_CHUNK_ROWS = 8192


def interval_ms(interval: Column) -> Column:
    """Length in milliseconds of a bar interval label (null for unknown labels)."""
    pairs = []
    for label, ms in INTERVAL_MS.items():
        pairs += [F.lit(label), F.lit(ms)]
    return F.element_at(F.create_map(*pairs), interval)


def time_bucket(ts: Column, interval: Column, rows: int) -> Column:
    """A bucket of ``rows`` consecutive interval slots: at most ``rows`` bars of a series share it."""
    slot = F.floor(F.unix_millis(ts) / F.coalesce(interval_ms(interval), F.lit(1)))
    return F.floor(slot / rows).cast("bigint")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "bar_no",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key. Ranking runs
    per (keys, bucket); offsets come from a running sum over the per-bucket
    counts, a table far smaller than ``df``.
    """
    keys = list(keys)
    b = df.withColumn("_bkt", bucket)
    local = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(*order))
    )
    counts = local.groupBy(*keys, "_bkt").agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        local.join(offsets, [*keys, "_bkt"])
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_bkt", "_rn", "_off")
    )


def number_bars(bars: DataFrame, keys: Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number the bars of every series by open_time, bucketing by interval slots."""
    return number_rows(
        bars, keys, ["open_time"], time_bucket(F.col("open_time"), F.col("interval"), chunk_rows)
    )


def chunk_of(pos: Column, chunk_rows: int) -> Column:
    return F.floor((pos - 1) / chunk_rows).cast("bigint")


def with_context(df: DataFrame, lookback: int, chunk_rows: int, pos: str = "bar_no") -> DataFrame:
    """Rows of chunk ``_part``, plus the last ``lookback`` rows of the chunk before, flagged ``_ctx``."""
    if lookback > chunk_rows:
        raise ValueError(f"lookback {lookback} exceeds chunk_rows {chunk_rows}")
    p = F.col(pos)
    chunk = chunk_of(p, chunk_rows)
    within = (p - 1) % chunk_rows
    parts = F.when(within >= chunk_rows - lookback, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    return (
        df.withColumn(PART, F.explode(parts))
        .withColumn(CTX, F.col(PART) != chunk)
    )


def native(df: DataFrame) -> DataFrame:
    """Drop context copies; ``_part`` is then the row's own chunk."""
    return df.where(~F.col(CTX)).drop(CTX)


def chunk_window(keys: Sequence[str], pos: str = "bar_no") -> Window:
    return Window.partitionBy(*keys, PART).orderBy(pos)


def trailing(keys: Sequence[str], n: int, pos: str = "bar_no") -> Window:
    """The ``n`` rows ending at the current one, inside a chunk with context."""
    return chunk_window(keys, pos).rowsBetween(-(n - 1), 0)


_LOCAL = {
    "sum": lambda c: F.sum(c),
    "product": lambda c: F.product(c),
    "max": lambda c: F.max(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def running(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    pos: str = "bar_no",
    part: str = PART,
    exclusive: bool = False,
) -> DataFrame:
    """Fold ``value`` along each series into ``out`` without a whole-series window.

    ``df`` holds one row per position with ``part`` = its chunk. ``how`` is
    ``sum``, ``product``, ``max`` or ``last`` (last non-null so far). The result
    is null where nothing has been seen yet (``sum`` of nothing is 0). With
    ``exclusive`` the current row is left out of its own fold.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, part).orderBy(pos)
    w = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    local = df.withColumn("_loc", _LOCAL[how](F.col(value)).over(w))
    if how == "last":
        total = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos)))
    else:
        total = _LOCAL[how](F.col(value))
    totals = local.groupBy(*keys, part).agg(total.alias("_tot"))
    wc = Window.partitionBy(*keys).orderBy(part)
    wc = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, part, _LOCAL[how](F.col("_tot")).over(wc).alias("_carry"))
    joined = local.join(carry, [*keys, part], "left")
    loc, car = F.col("_loc"), F.col("_carry")
    if how == "sum":
        res = F.coalesce(car, F.lit(0.0)) + F.coalesce(loc, F.lit(0.0))
    elif how == "product":
        res = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(car * loc)
    elif how == "max":
        res = F.greatest(car, loc)
    else:
        res = F.coalesce(loc, car)
    return joined.withColumn(out, res).drop("_loc", "_carry")
