"""Technical indicators over bar series, computed for every series at once.

``enrich`` numbers the bars of each series, evaluates every trailing-window
indicator in one pass over chunks with look-back context, then runs the
recursive indicators (ATR, directional movement, RSI, exponential averages)
as block-scan recurrences. Windows count bars, not time: a missing bar is
skipped, never filled. Warm-up rows are null, never NaN, and a series too
short for a window simply keeps nulls there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.config import INDICATOR_COLUMNS, SERIES, IndicatorPeriods
from candela.functions.series import (
    DEFAULT_CHUNK_ROWS,
    PART,
    chunk_window,
    native,
    number_bars,
    running,
    trailing,
    with_context,
)
from candela.functions.smoothing import DEFAULT_BLOCK_ROWS, Recurrence, smooth
from candela.session import checkpoint

BAR_COLS = ("open", "high", "low", "close", "volume")
FAMILIES = ("donchian", "sma", "bollinger", "stochastic", "obv", "atr", "adx", "rsi", "macd")


@dataclass(frozen=True)
class Layout:
    """Rows per chunk (the unit of parallel work within a series) and per recurrence block."""

    chunk_rows: int = DEFAULT_CHUNK_ROWS
    block_rows: int = DEFAULT_BLOCK_ROWS


def lookback(p: IndicatorPeriods) -> int:
    """Rows before a bar that any trailing window or lag of the context pass reads."""
    return max(
        p.donchian,  # the previous bar's channel
        p.bollinger,
        max(p.sma),
        p.stoch + p.stoch_smooth,
        p.atr,
        p.adx + 1,
    )


def _pass_columns(families: set[str], p: IndicatorPeriods) -> list[str]:
    """What the given families take from the context pass."""
    of = {
        "donchian": ["donchian_high", "donchian_low", "donchian_middle", "prev_donchian_high", "prev_donchian_low"],
        "sma": [f"sma{k}" for k in sorted(set(p.sma))],
        "bollinger": ["bb_upper", "bb_middle", "bb_lower", "prev_bb_upper", "prev_bb_lower"],
        "stochastic": ["stoch_k", "stoch_d"],
        "obv": ["_sv"],
        "atr": ["_tr", "_atr_seed"],
        "adx": ["_pdm", "_mdm", "_p_seed", "_m_seed"],
        "rsi": ["_gain", "_loss"],
        "macd": [],
    }
    return ["prev_close", *(c for name in FAMILIES if name in families for c in of[name])]


def _check(p: IndicatorPeriods, layout: Layout) -> None:
    need = max(lookback(p), 2 * p.adx, p.atr, p.macd_slow + p.macd_signal)
    if layout.chunk_rows < need:
        raise ValueError(f"chunk_rows must be at least {need} for these periods")


def _context_pass(bars: DataFrame, keys: Sequence[str], p: IndicatorPeriods, layout: Layout) -> DataFrame:
    """All trailing-window columns, lags and recurrence seeds, on chunks with context."""
    ctx = with_context(bars, lookback(p), layout.chunk_rows)
    w = chunk_window(keys)
    n = F.col("bar_no")
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")

    def full(k: int, expr):
        return F.when(n >= k, expr)

    df = ctx.select(
        "*",
        F.lag("close").over(w).alias("prev_close"),
        F.lag("high").over(w).alias("_ph"),
        F.lag("low").over(w).alias("_pl"),
        full(p.donchian, F.max(h).over(trailing(keys, p.donchian))).alias("donchian_high"),
        full(p.donchian, F.min(lo).over(trailing(keys, p.donchian))).alias("donchian_low"),
        full(p.bollinger, F.avg(c).over(trailing(keys, p.bollinger))).alias("bb_middle"),
        full(p.bollinger, F.stddev_pop(c).over(trailing(keys, p.bollinger))).alias("_bsd"),
        *[full(k, F.avg(c).over(trailing(keys, k))).alias(f"sma{k}") for k in sorted(set(p.sma))],
        full(p.stoch, F.max(h).over(trailing(keys, p.stoch))).alias("_sh"),
        full(p.stoch, F.min(lo).over(trailing(keys, p.stoch))).alias("_sl"),
    )
    pc = F.col("prev_close")
    up = h - F.col("_ph")
    down = F.col("_pl") - lo
    df = df.select(
        "*",
        ((F.col("donchian_high") + F.col("donchian_low")) / 2).alias("donchian_middle"),
        (F.col("bb_middle") + p.bollinger_width * F.col("_bsd")).alias("bb_upper"),
        (F.col("bb_middle") - p.bollinger_width * F.col("_bsd")).alias("bb_lower"),
        F.try_divide(100 * (c - F.col("_sl")), F.col("_sh") - F.col("_sl")).alias("stoch_k"),
        F.when(c < pc, -v).otherwise(v).alias("_sv"),
        F.when(n == 1, h - lo).otherwise(F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))).alias("_tr"),
        F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0)).alias("_pdm"),
        F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0)).alias("_mdm"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.greatest(c - pc, F.lit(0.0))).alias("_gain"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.greatest(pc - c, F.lit(0.0))).alias("_loss"),
    )
    k3 = trailing(keys, p.stoch_smooth)
    df = df.select(
        "*",
        F.when(F.count("stoch_k").over(k3) == p.stoch_smooth, F.avg("stoch_k").over(k3)).alias("stoch_d"),
        F.lag("donchian_high").over(w).alias("prev_donchian_high"),
        F.lag("donchian_low").over(w).alias("prev_donchian_low"),
        F.lag("bb_upper").over(w).alias("prev_bb_upper"),
        F.lag("bb_lower").over(w).alias("prev_bb_lower"),
        F.when(n == p.atr, F.avg("_tr").over(trailing(keys, p.atr))).alias("_atr_seed"),
        F.when(n == p.adx + 1, F.avg("_pdm").over(trailing(keys, p.adx))).alias("_p_seed"),
        F.when(n == p.adx + 1, F.avg("_mdm").over(trailing(keys, p.adx))).alias("_m_seed"),
    )
    return native(df)


def _wilder(out: str, x: str, seed: str, seed_bar: int, n: int) -> Recurrence:
    bar = F.col("bar_no")
    drive = F.when(bar == seed_bar, F.col(seed)).when(bar > seed_bar, F.col(x) / n)
    return Recurrence(out, 1.0 - 1.0 / n, drive)


def _ema(out: str, x: str, seed_bar: int, n: int) -> Recurrence:
    a = 2.0 / (n + 1)
    bar = F.col("bar_no")
    drive = F.when(bar == seed_bar, F.col(x)).when(bar > seed_bar, F.col(x) * a)
    return Recurrence(out, 1.0 - a, drive)


def enrich(
    bars: DataFrame,
    keys: Sequence[str] = SERIES,
    periods: IndicatorPeriods = IndicatorPeriods(),
    layout: Layout = Layout(),
    families: Iterable[str] = FAMILIES,
    materialize: bool = True,
) -> DataFrame:
    """Bars with ``bar_no``, the requested indicator families and the previous bar's bands.

    ``bars`` holds ``keys``, ``open_time`` and the five bar values, one row per
    series and open time. The result keeps every input row and adds the
    columns of ``families`` (all 18 by default) plus ``prev_close`` and, with
    their families, ``prev_donchian_high``/``low`` and ``prev_bb_upper``/``lower``
    for signals. Nothing is computed or written for other families.
    With ``materialize`` the bars are written to the shared checkpoint folder
    once before they are numbered, and so is the trailing-window pass when
    recurrences or running sums follow it.
    """
    p = periods
    fam = set(families)
    _check(p, layout)
    keys = list(keys)
    cr = layout.chunk_rows
    if "bar_no" not in bars.columns:
        # Numbering reads the bars twice, once to count them; a written copy keeps their source from being read again.
        bars = number_bars(checkpoint(bars) if materialize else bars, keys, cr)
    df = _context_pass(bars, keys, p, layout).select(*bars.columns, PART, *_pass_columns(fam, p))
    n = F.col("bar_no")
    materialize = materialize and bool(fam & {"obv", "atr", "adx", "rsi", "macd"})

    if materialize:
        # Later passes branch (block ends, carries); reading one written copy
        # keeps each branch from re-running the window pass above.
        df = checkpoint(df)

    need1 = fam & {"atr", "adx", "rsi", "macd"}
    if need1:
        recs = []
        if "atr" in fam:
            recs.append(_wilder("_atr", "_tr", "_atr_seed", p.atr, p.atr))
        if "adx" in fam:
            recs.append(_wilder("_P", "_pdm", "_p_seed", p.adx + 1, p.adx))
            recs.append(_wilder("_M", "_mdm", "_m_seed", p.adx + 1, p.adx))
        if "rsi" in fam:
            g = Recurrence("_G", 1.0 - 1.0 / p.rsi, F.when(n == 1, F.col("_gain")).otherwise(F.col("_gain") / p.rsi))
            l = Recurrence("_L", 1.0 - 1.0 / p.rsi, F.when(n == 1, F.col("_loss")).otherwise(F.col("_loss") / p.rsi))
            recs += [g, l]
        if "macd" in fam:
            recs.append(_ema("_ef", "close", 1, p.macd_fast))
            recs.append(_ema("_es", "close", 1, p.macd_slow))
        df = smooth(df, keys, recs, cr, layout.block_rows)
        if "atr" in fam:
            df = df.withColumn("atr", F.when(n >= p.atr, F.col("_atr")))
        if "rsi" in fam:
            G, L = F.col("_G"), F.col("_L")
            rsi = F.when(L == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + G / L))
            df = df.withColumn("rsi", F.when(n >= p.rsi, rsi))
        if "macd" in fam:
            df = df.withColumn("macd", F.when(n >= p.macd_slow, F.col("_ef") - F.col("_es")))
        recs2 = []
        if "adx" in fam:
            P, M = F.col("_P"), F.col("_M")
            dx = F.when(P + M == 0, F.lit(0.0)).otherwise(100 * F.abs(P - M) / (P + M))
            wdx = Window.partitionBy(*keys, PART).orderBy("bar_no").rowsBetween(-(p.adx - 1), 0)
            df = df.withColumn("_dx", F.when(n >= p.adx + 1, dx))
            df = df.withColumn("_dx_seed", F.when(n == 2 * p.adx, F.avg("_dx").over(wdx)))
            recs2.append(_wilder("_adx", "_dx", "_dx_seed", 2 * p.adx, p.adx))
        if "macd" in fam:
            recs2.append(_ema("_sig", "macd", p.macd_slow, p.macd_signal))
        if recs2:
            df = smooth(df, keys, recs2, cr, layout.block_rows)
        if "adx" in fam:
            df = df.withColumn("adx", F.when(n >= 2 * p.adx, F.col("_adx")))
        if "macd" in fam:
            sig = F.when(n >= p.macd_slow + p.macd_signal - 1, F.col("_sig"))
            df = df.withColumn("macd_signal", sig).withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    if "obv" in fam:
        df = running(df, keys, "_sv", "obv", "sum")
    return df


def indicator_columns(periods: IndicatorPeriods = IndicatorPeriods()) -> list[str]:
    """The 18 indicator names in published order (SMA names follow the periods)."""
    cols = list(INDICATOR_COLUMNS)
    i = cols.index("sma20")
    cols[i : i + 3] = [f"sma{k}" for k in dict.fromkeys(periods.sma)]
    return cols


def indicators_all(
    bars: DataFrame,
    keys: Sequence[str] = SERIES,
    periods: IndicatorPeriods = IndicatorPeriods(),
    layout: Layout = Layout(),
) -> DataFrame:
    """Every bar with its five values and all 18 indicator columns."""
    return enrich(bars, keys, periods, layout).select(*keys, "open_time", *BAR_COLS, *indicator_columns(periods))


def family(
    bars: DataFrame,
    name: str,
    keys: Sequence[str] = SERIES,
    periods: IndicatorPeriods = IndicatorPeriods(),
    layout: Layout = Layout(),
) -> DataFrame:
    """One indicator family's columns for every bar."""
    cols = {
        "donchian": ["donchian_high", "donchian_low", "donchian_middle"],
        "sma": [f"sma{k}" for k in dict.fromkeys(periods.sma)],
        "bollinger": ["bb_upper", "bb_middle", "bb_lower"],
        "stochastic": ["stoch_k", "stoch_d"],
        "obv": ["obv"],
        "atr": ["atr"],
        "adx": ["adx"],
        "rsi": ["rsi"],
        "macd": ["macd", "macd_signal", "macd_hist"],
    }[name]
    return enrich(bars, keys, periods, layout, families=[name]).select(*keys, "open_time", *cols)
