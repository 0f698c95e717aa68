"""Breakout signals, the trend filter and band crossings over enriched bars.

All rules compare a bar with the previous bar of its own series; the
previous-bar columns come from the indicator pass (``prev_close``,
``prev_donchian_*``, ``prev_bb_*``), so no extra window or shuffle is needed.
A comparison with null is false, so warm-up bars never signal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.config import ADX_THRESHOLD


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def trending(threshold: float = ADX_THRESHOLD) -> Column:
    """True when ADX is at least ``threshold``; false during warm-up."""
    return _true(F.col("adx") >= threshold)


def breakout(trend: Column | None = None) -> Column:
    """+1 when the close breaks above the previous bar's channel, -1 below it, else 0."""
    c, pc = F.col("close"), F.col("prev_close")
    pdh, pdl = F.col("prev_donchian_high"), F.col("prev_donchian_low")
    ok = F.lit(True) if trend is None else trend
    buy = _true((c > pdh) & (pc <= pdh)) & ok
    sell = _true((c < pdl) & (pc >= pdl)) & ok
    return F.when(buy, F.lit(1)).when(sell, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def band_cross(upper: str, lower: str, trend: Column | None = None) -> Column:
    """+1 when the close crosses this bar's upper band from inside, -1 for the lower band."""
    c, pc = F.col("close"), F.col("prev_close")
    up, lo = F.col(upper), F.col(lower)
    pu, pl = F.col(f"prev_{upper}"), F.col(f"prev_{lower}")
    ok = F.lit(True) if trend is None else trend
    buy = _true((c > up) & (pc <= pu)) & ok
    sell = _true((c < lo) & (pc >= pl)) & ok
    return F.when(buy, F.lit(1)).when(sell, F.lit(-1)).otherwise(F.lit(0)).cast("int")


BANDS = {"donchian": ("donchian_high", "donchian_low"), "bollinger": ("bb_upper", "bb_lower")}


def with_signal(enriched: DataFrame, threshold: float | None = ADX_THRESHOLD) -> DataFrame:
    """Add ``signal``: the channel breakout, trend-filtered unless ``threshold`` is None."""
    trend = None if threshold is None else trending(threshold)
    return enriched.withColumn("signal", breakout(trend))
