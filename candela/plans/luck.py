"""How far a strategy's return and drawdown could have ranged by luck, by redrawing its trades."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import DEFAULT_RISK, SERIES
from candela.plans.backtests import default_backtest

# With 6,400 redraws an estimated percentile is off by 0.6 points of probability or so, and by 3 points practically never.
BATCHES, REDRAWS = 50, 128
DRAWS_AT_ONCE = 1 << 20


def redraw(returns: np.ndarray, redraws: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The return and the deepest drawdown of ``redraws`` accounts that each take as many trades, drawn with replacement."""
    step, ends, falls = max(1, DRAWS_AT_ONCE // len(returns)), [], []
    for lo in range(0, redraws, step):
        drawn = returns[rng.integers(0, len(returns), (min(step, redraws - lo), len(returns)))]
        equity = np.cumprod(1 + drawn, axis=1)
        peak = np.maximum(np.maximum.accumulate(equity, axis=1), 1.0)
        ends.append(equity[:, -1] - 1)
        falls.append(((peak - equity) / peak).max(axis=1).clip(0))
    return np.concatenate(ends), np.concatenate(falls)


def redrawn_ranges(trades: DataFrame, keys: Sequence[str] = SERIES, seed: int = 1, batches: int = BATCHES, redraws: int = REDRAWS) -> DataFrame:
    """Percentiles of return and drawdown over redraws of each series' trade returns ``r``, ordered by ``seq``.

    A series' redraws are dealt out in ``batches``, each with random numbers of
    its own, so long series use many tasks and results repeat exactly.
    """
    keys = list(keys)
    series = trades.where("r is not null").groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "r"))), lambda t: t["r"]).alias("_r")
    )
    work = series.select("*", F.xxhash64(*keys).alias("_name"), F.explode(F.sequence(F.lit(1), F.lit(batches))).alias("_batch"))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in series.select(*keys).schema)

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                *key, returns, name, batch = row
                ends, falls = redraw(np.asarray(returns), redraws, np.random.default_rng([seed, name % (1 << 64), batch]))
                yield pd.DataFrame(dict(zip(keys, key)) | {"trades": len(returns), "_end": ends, "_fall": falls})

    drawn = work.repartition("_name", "_batch").mapInPandas(draw, f"{names}, trades long, _end double, _fall double")
    at = lambda p, c: F.expr(f"percentile_disc({p}) within group (order by {c})")
    return drawn.groupBy(*keys).agg(
        F.first("trades").alias("trades"), at(0.05, "_end").alias("return_p05"), at(0.5, "_end").alias("return_p50"),
        at(0.95, "_end").alias("return_p95"), at(0.5, "_fall").alias("drawdown_p50"), at(0.95, "_fall").alias("drawdown_p95"),
    )


def drawdown_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The default strategy's closed trades, redrawn for every series."""
    risk = F.abs(F.col("entry_price") - F.col("stop_loss"))
    r = DEFAULT_RISK.position_size_percent * F.col("_dir") * (F.col("exit_price") - F.col("entry_price")) / risk
    return redrawn_ranges(default_backtest(spark, folder).taken.where("_x is not null").select(*SERIES, "seq", r.alias("r")))
