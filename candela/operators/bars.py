"""Bar-table operators: select, resample, keep the latest, find gaps and contradictions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.config import INTERVAL_MS, SERIES
from candela.functions.series import DEFAULT_CHUNK_ROWS, chunk_window, interval_ms, native, number_bars, with_context



def utc_midnight(day: str | dt.date | None) -> Column | None:
    """A ``YYYY-MM-DD`` date as the UTC midnight timestamp, independent of the session zone."""
    if day is None:
        return None
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    seconds = (d - dt.date(1970, 1, 1)).days * 86400
    return F.timestamp_seconds(F.lit(seconds))


def select_range(
    bars: DataFrame,
    symbols: Sequence[str] | None = None,
    interval: str | None = "1h",
    start: str | dt.date | None = "2025-06-01",
    end: str | dt.date | None = "2026-01-01",
) -> DataFrame:
    """Bars of ``symbols`` (all when None) at ``interval`` with ``start <= open_time < end``.

    Plain column predicates, so the filters reach the scan and partition pruning.
    """
    cond = F.lit(True)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if interval is not None:
        cond = cond & (F.col("interval") == interval)
    lo, hi = utc_midnight(start), utc_midnight(end)
    if lo is not None:
        cond = cond & (F.col("open_time") >= lo)
    if hi is not None:
        cond = cond & (F.col("open_time") < hi)
    return bars.where(cond)


def resample(bars: DataFrame, source: str = "1m", target: str = "1h", sums: Sequence[str] = ("volume",)) -> DataFrame:
    """Roll ``source`` bars up to ``target`` buckets per symbol, counting the source bars in each and adding up ``sums``.

    A grouped aggregate on (symbol, bucket): partial aggregation runs before
    the shuffle and a busy symbol spreads over its many buckets.
    """
    s, d = INTERVAL_MS[source], INTERVAL_MS[target]
    if d % s or d <= s:
        raise ValueError(f"{target} is not a coarser multiple of {source}")
    t = F.col("open_time")
    bucket = F.timestamp_millis(F.floor(F.unix_millis(t) / d).cast("bigint") * d)
    return (
        bars.where(F.col("interval") == source)
        .groupBy("symbol", bucket.alias("open_time"))
        .agg(
            F.min_by("open", t).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", t).alias("close"),
            *[F.sum(c).alias(c) for c in sums],
            F.count(F.lit(1)).cast("int").alias("bar_count"),
        )
        .select("symbol", F.lit(target).alias("interval"), "open_time", "open", "high", "low", "close", *sums, "bar_count")
    )


def latest(bars: DataFrame, n: int = 100, keys: Sequence[str] = SERIES) -> DataFrame:
    """The ``n`` newest bars of every series with ``rank`` 1 for the newest.

    ``row_number() <= n`` plans as a group limit, so every map task forwards
    at most ``n`` rows per series before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("open_time").desc())
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def gaps(bars: DataFrame, keys: Sequence[str] = SERIES, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of missing bar times between consecutive bars of each series."""
    keys = list(keys)
    numbered = number_bars(bars.select(*keys, "open_time"), keys, chunk_rows)
    ctx = with_context(numbered, 1, chunk_rows)
    prev = ctx.withColumn("_prev", F.lag("open_time").over(chunk_window(keys)))
    step = interval_ms(F.col("interval"))
    diff = F.unix_millis("open_time") - F.unix_millis("_prev")
    return (
        native(prev)
        .where(F.col("_prev").isNotNull() & (diff > step))
        .select(
            *keys,
            F.timestamp_millis(F.unix_millis("_prev") + step).alias("gap_start"),
            F.col("open_time").alias("next_open_time"),
            (F.floor(diff / step) - 1).cast("bigint").alias("missing_bars"),
        )
    )


ANOMALY_RULES = (
    ("high_below_body", lambda: (F.col("high") < F.col("open")) | (F.col("high") < F.col("close"))),
    ("low_above_body", lambda: (F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))),
    ("high_below_low", lambda: F.col("high") < F.col("low")),
    ("negative_volume", lambda: F.col("volume") < 0),
    (
        "non_positive_price",
        lambda: (F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0),
    ),
)


def anomalies(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Bars breaking at least one consistency rule, with the broken rule names in order."""
    flags = [F.when(rule(), F.lit(name)) for name, rule in ANOMALY_RULES]
    problems = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        bars.select(*keys, "open_time", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )
