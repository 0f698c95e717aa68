"""Walk-forward tests: parameters chosen on past weeks, judged on the week that follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES
from candela.operators.metrics import performance, score, trade_aggregates
from candela.operators.positions import one_at_a_time
from candela.operators.trades import BRACKET, SIZING, bracket_levels, candidates, first_exit, size_trades
from candela.plans import market
from candela.plans.engine import signals
from candela.plans.sweep import PARAM_COLS, best_run, grid_runs
from candela.session import checkpoint
from candela.sources.tables import read_table

TRAINING_WEEKS = 4
WEEK_SECONDS = 7 * 86_400
FIRST_MONDAY = 4 * 86_400  # 1970-01-05, in seconds since the epoch
WINDOW = ("_week", "_training")


def week_of(ts: Column) -> Column:
    """The number of the week, from Monday 00:00 UTC, that holds ``ts``."""
    return F.floor((F.unix_seconds(ts) - FIRST_MONDAY) / WEEK_SECONDS).cast("bigint")


def _week_start(week: Column) -> Column:
    return F.timestamp_seconds(week * WEEK_SECONDS + FIRST_MONDAY)


def _windows_of(week: Column, training_weeks: int) -> Column:
    """All windows that a week's bars are part of: the test of that week, and the training for later ones."""
    later = F.transform(F.sequence(F.lit(1), F.lit(training_weeks)), lambda k: F.struct((week + k).alias("_week"), F.lit(True).alias("_training")))
    return F.explode(F.concat(F.array(F.struct(week.alias("_week"), F.lit(False).alias("_training"))), later)).alias("_w")


def folds(sig: DataFrame, training_weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Both windows of every fold, with their number of ``bars`` and the ``last_bar`` of each.

    A fold needs a bar in its test week, one in its training window, and a
    series that starts no later than that window.
    """
    weeks = sig.groupBy(*SERIES, week_of(F.col("open_time")).alias("_of")).agg(
        F.count("*").alias("bars"), F.max("bar_no").alias("last_bar"), F.min("open_time").alias("_first")
    )
    windows = weeks.select(*SERIES, "bars", "last_bar", _windows_of(F.col("_of"), training_weeks)).groupBy(*SERIES, "_w").agg(
        F.sum("bars").alias("bars"), F.max("last_bar").alias("last_bar")
    ).select(*SERIES, "_w.*", "bars", "last_bar")
    begun = weeks.groupBy(*SERIES).agg(F.min("_first").alias("_begun"))
    whole = windows.groupBy(*SERIES, "_week").agg(F.count("*").alias("_n")).where("_n = 2").join(begun, list(SERIES)).where(
        F.col("_begun") <= _week_start(F.col("_week") - training_weeks)
    )
    return windows.join(whole.select(*SERIES, "_week"), [*SERIES, "_week"])


def walk_forward_tests(bars: DataFrame, runs: DataFrame, training_weeks: int = TRAINING_WEEKS) -> DataFrame:
    """For every series and week, the best run of the weeks before and its results in that week.

    ``runs`` holds ``combo_id`` and the four run parameters. Signals come from
    the whole history, and each entry's exit is searched once for all windows
    that it is part of; an exit after a window's last bar leaves the trade
    open there. Trades are then picked and sized for every window on its own.
    """
    sig = checkpoint(signals(bars).select(*SERIES, "bar_no", "open_time", "close", "atr", "signal"))
    windows = checkpoint(folds(sig, training_weeks))
    entries = bracket_levels(candidates(sig, SERIES).crossJoin(runs.select(*BRACKET).distinct()))
    exits = first_exit(entries, sig.select(*SERIES, "bar_no", "open_time", "close"), SERIES, [*SERIES, *BRACKET])
    dealt = exits.select("*", _windows_of(week_of(F.col("entry_time")), training_weeks)).select("*", "_w.*").drop("_w")
    within = dealt.join(windows.drop("bars"), [*SERIES, *WINDOW]).withColumn("_x", F.when(F.col("_x") <= F.col("last_bar"), F.col("_x")))
    taken = one_at_a_time(within, [*SERIES, *WINDOW, *BRACKET])
    run_keys = [*SERIES, *WINDOW, "combo_id", *BRACKET, *SIZING]
    sized = size_trades(taken.join(runs, list(BRACKET)), run_keys)
    every = windows.drop("last_bar").crossJoin(runs)
    results = checkpoint(performance(every, trade_aggregates(sized, run_keys), run_keys).withColumn("score", score()))
    trained = results.where("_training").withColumn("train_score", F.col("score")).withColumn("score", F.round("score", 9))
    best = best_run(trained.select(*SERIES, "_week", "combo_id", *PARAM_COLS, "score", "train_score"), [*SERIES, "_week"])
    tested = results.where("not _training").select(
        *SERIES, "_week", "combo_id", F.col("total_trades").alias("test_trades"), F.col("total_return").alias("test_return"),
        F.col("max_drawdown").alias("test_max_drawdown"), F.col("sharpe_ratio").alias("test_sharpe_ratio"),
    )
    return best.join(tested, [*SERIES, "_week", "combo_id"]).withColumn("test_start", _week_start(F.col("_week")))


def walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """The default grid, trained on four weeks of each hourly series and tested on the next, week by week."""
    bars = market.typed_bars(spark, folder).where("interval = '1h'")
    return walk_forward_tests(bars, grid_runs(read_table(spark, folder, "param_grids"))).select(
        "symbol", "test_start", "combo_id", *PARAM_COLS, "train_score", "test_trades", "test_return", "test_max_drawdown", "test_sharpe_ratio"
    )
