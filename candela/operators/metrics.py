"""Performance metrics of backtest runs, as grouped aggregates over the trade ledger.

Realised equity only moves on exit bars, so per-run metrics need no bar-level
rows: with ``m`` the number of bar-to-bar returns (bars - 1), the returns are
each closed trade's ``pnl / balance_before`` plus ``m - k`` zeros. Mean and
sample deviation follow from the trades' count, sum and second central
moment (merged with the zeros exactly), and drawdown from a running peak
over the trades that starts at the initial balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.config import PERIODS_PER_YEAR, SCORE_WEIGHTS
from candela.functions.series import DEFAULT_CHUNK_ROWS, PART, chunk_of, running

METRICS = ("total_trades", "win_rate", "profit_factor", "total_return", "max_drawdown", "sharpe_ratio")


def trade_aggregates(
    sized: DataFrame, run_keys: Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Per-run sums over closed trades: counts, gross profit and loss, final balance, return moments, drawdown."""
    run_keys = list(run_keys)
    closed = sized.where(F.col("_x").isNotNull()).withColumn(PART, chunk_of(F.col("seq"), chunk_rows))
    closed = running(closed, run_keys, "balance_after", "_pk", "max", pos="seq")
    peak = F.greatest(F.col("_pk"), F.col("initial_balance"))
    ret = F.try_divide(F.col("pnl"), F.col("balance_before"))
    closed = closed.withColumn("_dd", (F.col("balance_after") - peak) / peak).withColumn("_r", ret)
    pnl = F.col("pnl")
    return closed.groupBy(*run_keys).agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(pnl > 0).alias("winning_trades"),
        F.sum(F.when(pnl > 0, pnl).otherwise(F.lit(0.0))).alias("gross_profit"),
        (-F.sum(F.when(pnl < 0, pnl).otherwise(F.lit(0.0)))).alias("gross_loss"),
        F.max_by("balance_after", "seq").alias("final_balance"),
        F.count("_r").alias("_k"),
        F.sum("_r").alias("_s"),
        F.var_pop("_r").alias("_v"),
        F.min("_dd").alias("_mindd"),
        F.min_by("exit_time", F.struct("_dd", "seq")).alias("_trough"),
    )


def sharpe(bars: Column, k: Column, s: Column, v: Column, periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualised Sharpe ratio of ``bars - 1`` returns: ``k`` trade returns (sum ``s``, population variance ``v``) and zeros."""
    m = (bars - 1).cast("double")
    mean = s / m
    mu1 = s / k
    m2 = v * k + mu1 * mu1 * k * (m - k) / m
    std = F.sqrt(m2 / (m - 1))
    return F.when((m >= 2) & (std > 0), F.lit(float(periods) ** 0.5) * mean / std)


def performance(
    runs: DataFrame,
    aggs: DataFrame,
    run_keys: Sequence[str],
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Six metrics per run; ``runs`` has the run columns and ``bars`` (bars in the run's series).

    A run without a closed trade gets six zeros.
    """
    run_keys = list(run_keys)
    j = runs.join(aggs, run_keys, "left")
    n = F.col("total_trades")
    none = n.isNull() | (n == 0)
    init = F.col("initial_balance")
    pf = F.when(F.col("gross_loss") > 0, F.col("gross_profit") / F.col("gross_loss")).otherwise(F.lit(float("inf")))
    sr = sharpe(F.col("bars"), F.col("_k"), F.col("_s"), F.col("_v"), periods)
    zero = F.lit(0.0)
    return j.select(
        "*",
        F.when(none, F.lit(0)).otherwise(n).cast("bigint").alias("_tt"),
        F.when(none, zero).otherwise(F.col("winning_trades") / n).alias("win_rate"),
        F.when(none, zero).otherwise(pf).alias("profit_factor"),
        F.when(none, zero).otherwise((F.col("final_balance") - init) / init).alias("total_return"),
        F.when(none, zero).otherwise(F.abs(F.least(F.col("_mindd"), zero))).alias("max_drawdown"),
        F.when(none, zero).otherwise(sr).alias("sharpe_ratio"),
    ).drop("total_trades").withColumnRenamed("_tt", "total_trades")


def score() -> Column:
    """Weighted blend of return, Sharpe ratio, win rate and (1 - drawdown); null when Sharpe is null."""
    a, b, c, d = SCORE_WEIGHTS
    return (
        a * F.col("total_return")
        + b * F.col("sharpe_ratio")
        + c * F.col("win_rate")
        + d * (1 - F.col("max_drawdown"))
    )


def pnl_histogram(ledger: DataFrame, keys: Sequence[str], bins: int = 50) -> DataFrame:
    """Closed-trade pnl counted in ``bins`` equal-width bins per series, empty bins included.

    Bounds come from a grouped min/max; the bin grid is generated per series
    with ``sequence`` and the counts joined on (series, bin), so no series
    is collected anywhere.
    """
    keys = list(keys)
    ledger = ledger.select(*keys, "pnl")
    bounds = ledger.groupBy(*keys).agg(F.min("pnl").alias("_plo"), F.max("pnl").alias("_phi"))
    lo, hi = F.col("_plo"), F.col("_phi")
    width = (hi - lo) / bins
    nb = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    grid = bounds.select(*keys, "_plo", "_phi", F.explode(F.sequence(F.lit(1), nb)).alias("bin")).select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        F.when(hi > lo, lo + (F.col("bin") - 1) * width).otherwise(lo).alias("bin_low"),
        F.when(hi > lo, F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width)).otherwise(lo).alias("bin_high"),
    )
    b = F.when(hi > lo, F.least(F.floor((F.col("pnl") - lo) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = (
        ledger.join(bounds, keys)
        .groupBy(*keys, b.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "bin_low", "bin_high", F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades")
    )
