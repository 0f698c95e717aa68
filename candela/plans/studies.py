"""Studies of price moves: what follows signals, and which symbols move alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES
from candela.functions.series import DEFAULT_CHUNK_ROWS, chunk_window, native, number_bars, with_context
from candela.plans import market
from candela.plans.engine import signals
from candela.session import checkpoint

HOUR_MS = 3_600_000


def signal_moves(sig: DataFrame, longest: int = 50, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(interval, direction, h, signals, mean_move, profit_share, base_move)`` for moves over 1 to ``longest`` bars.

    ``sig`` holds numbered bars with their ``signal``. Every bar looks back at
    the bars before it, so that a move is seen where it ends. Moves after SELL
    signals, and the moves of all bars beside them, count downwards.
    """
    window = chunk_window(SERIES).rowsBetween(-longest, -1)
    earlier = F.reverse(F.collect_list(F.struct(F.col("close").alias("start"), "signal")).over(window))
    ends = native(with_context(sig.select(*SERIES, "bar_no", "close", "signal"), longest, chunk_rows).withColumn("_before", earlier))
    moves = ends.select("interval", "close", F.posexplode("_before").alias("_h", "_b")).where("_b.start > 0").select(
        "interval", (F.col("_h") + 1).alias("h"), F.col("_b.signal").alias("signal"), (F.col("close") / F.col("_b.start") - 1).alias("move")
    )
    sides = [("BUY", 1), ("SELL", -1)]

    def side(name: str, sign: int):
        move = F.when(F.col("signal") == sign, sign * F.col("move"))
        return F.struct(
            F.lit(name).alias("direction"), F.count(move).alias("signals"), F.avg(move).alias("mean_move"),
            F.avg((move > 0).cast("double")).alias("profit_share"), (sign * F.avg("move")).alias("base_move"),
        )

    found = moves.groupBy("interval", "h").agg(F.array(*(side(*s) for s in sides)).alias("_s")).select("interval", "h", F.inline("_s"))
    return found.where("signals > 0").select("interval", "direction", "h", "signals", "mean_move", "profit_share", "base_move")


def hourly_returns(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(symbol, open_time, r)``: the logarithm of an hourly bar's close over that of the hour before, where there is one."""
    w = chunk_window(SERIES)
    near = with_context(number_bars(bars.select(*SERIES, "open_time", "close"), SERIES, chunk_rows), 1, chunk_rows)
    near = native(near.withColumns({"_t": F.lag("open_time").over(w), "_c": F.lag("close").over(w)}))
    follows = F.unix_millis("open_time") - F.unix_millis("_t") == HOUR_MS
    return near.where(follows & (F.col("close") > 0) & (F.col("_c") > 0)).select("symbol", "open_time", F.log(F.col("close") / F.col("_c")).alias("r"))


def correlations(returns: DataFrame) -> DataFrame:
    """``(symbol_a, symbol_b, hours, correlation)`` of all pairs of symbols with two hours or more in common.

    Pairs meet hour by hour and are summed up before they are shuffled; there
    are as many as the listed symbols allow. Without any movement of one of
    the two the correlation is null.
    """
    a, b = (returns.select("open_time", F.col("symbol").alias(f"symbol_{x}"), F.col("r").alias(x)) for x in "ab")
    moved = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    alike = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = a.join(b, "open_time").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.when(moved, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), alike))).alias("correlation")
    )
    return pairs.where("hours >= 2")


def moves_after_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Moves over the 50 bars after breakout signals of all series, beside those after any bar."""
    return signal_moves(signals(market.typed_bars(spark, folder)))


def symbol_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the hourly returns of every two symbols are."""
    return correlations(checkpoint(hourly_returns(market.typed_bars(spark, folder).where("interval = '1h'"))))
