"""Jobs on chosen symbols and dates whose results are kept: backtests, sweeps and enriched bars.

Results lie under ``results``, by default a folder of the shared work folder,
apart by symbol, interval and the time stamp of the run. Later runs add
folders of their own and leave earlier ones in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candela.config import DEFAULT_RISK, DEFAULT_SYMBOL, GRID_FALLBACK, SERIES
from candela.operators.bars import select_range
from candela.operators.indicators import BAR_COLS, indicator_columns, indicators_all
from candela.operators.metrics import METRICS, pnl_histogram
from candela.plans import market
from candela.plans.engine import DEFAULT_PARAMS, Backtest, backtest, equity
from candela.plans.sweep import GRID_LISTS, best_run, sweep_columns
from candela.session import checkpoint, run_folder, work_root
from candela.sources import klines
from candela.sources.sinks import write_parquet

START, END = "2026-04-01", "2026-06-28"
DEFAULT_GRID = {
    "position_size_percent": (0.01, 0.02, 0.03, 0.04, 0.05),
    "sl_multiplier": (1.5, 2.0, 2.5, 3.0),
    "tp_multiplier": (2.0, 3.0, 4.0, 5.0),
}
RUN = "run_ts"


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def save_run(df: DataFrame, path: str, stamp: str, kind: str) -> DataFrame:
    """Write ``df`` under ``path`` as ``kind`` (json, csv or parquet), one file per series; return it as read back."""
    keys = [*SERIES, RUN]
    df.withColumn(RUN, F.lit(stamp)).repartition(*SERIES).write.mode("append").option("header", True).partitionBy(*keys).format(kind).save(path)
    return read_saved(df.sparkSession, path, df.schema, kind).where(F.col(RUN) == stamp).select(*df.columns)


def read_saved(spark: SparkSession, path: str, schema: StructType, kind: str) -> DataFrame:
    """All runs' rows under ``path`` with their time stamps."""
    return spark.read.schema(StructType([*schema.fields, StructField(RUN, StringType())])).option("header", True).format(kind).load(path)


def saved_equity(bt: Backtest, params: Mapping[str, float]) -> DataFrame:
    """Equity and drawdown on every bar of a run with one parameter set."""
    return equity(bt, params).select(*SERIES, "open_time", "equity", "drawdown")


def backtest_and_save(
    spark: SparkSession, folder: str, symbols: Sequence[str] | None = None, interval: str = "1h",
    start: str | None = START, end: str | None = END, params: Mapping[str, float] = DEFAULT_PARAMS,
    save: bool = True, results: str | None = None,
) -> DataFrame:
    """Metrics of every chosen series on its bars in the range, as they read back from the saved results.

    ``metrics`` are JSON. The charts' data are Parquet: ``equity`` and drawdown
    on every bar, and the closed trades' profits in 50 bins, ``profits``. With
    ``save`` off the same rows are returned and nothing is written.
    """
    params = {**DEFAULT_PARAMS, **params}
    bt = backtest(select_range(market.typed_bars(spark, folder), symbols, interval, start, end), runs=params)
    metrics = bt.metrics.select(*SERIES, *METRICS)
    if not save:
        return metrics
    results, stamp = results or f"{work_root(spark)}/backtests", _stamp()
    save_run(saved_equity(bt, params), f"{results}/equity", stamp, "parquet")
    save_run(pnl_histogram(bt.sized.where("_x is not null"), SERIES, 50), f"{results}/profits", stamp, "parquet")
    return save_run(metrics, f"{results}/metrics", stamp, "json")


def own_grid(spark: SparkSession, grid: Mapping[str, Sequence[float]] | None, initial_balance: float) -> DataFrame:
    """The combinations of a grid, numbered from 1 with the last list varying fastest; a list left out stands for one value."""
    lists = [DEFAULT_GRID[c] if grid is None else grid.get(c, (GRID_FALLBACK[c],)) for c in GRID_LISTS]
    rows = [(k, *map(float, values), float(initial_balance)) for k, values in enumerate(product(*lists), 1)]
    return spark.createDataFrame(rows, "combo_id bigint, " + ", ".join(f"{c} double" for c in (*GRID_LISTS, "initial_balance")))


def sweep_and_save(
    spark: SparkSession, folder: str, grid: Mapping[str, Sequence[float]] | None = None, symbols: Sequence[str] | None = None,
    interval: str = "1h", start: str | None = START, end: str | None = END, initial_balance: float = DEFAULT_RISK.initial_balance,
    save: bool = True, results: str | None = None,
) -> DataFrame:
    """Every run of a grid on every chosen series; ``best`` marks each series' winner.

    Saved are the whole ``sweeps`` as CSV and the ``winners`` as JSON.
    """
    bars = select_range(market.typed_bars(spark, folder), symbols, interval, start, end)
    columns = sweep_columns()
    runs = checkpoint(backtest(bars, runs=own_grid(spark, grid, initial_balance)).metrics.select(*columns))
    winners = best_run(runs, SERIES).select(*columns)
    marked = runs.join(winners.select(*SERIES, "combo_id", F.lit(True).alias("best")), [*SERIES, "combo_id"], "left")
    if save:
        results, stamp = results or f"{work_root(spark)}/sweeps", _stamp()
        save_run(runs, f"{results}/sweeps", stamp, "csv")
        save_run(winners, f"{results}/winners", stamp, "json")
    return marked.select(*columns, F.coalesce("best", F.lit(False)).alias("best"))


def fetch_symbol_range(
    spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL, interval: str = "1h",
    start: str | None = "2026-06-16", end: str | None = "2026-06-28", results: str | None = None,
) -> DataFrame:
    """One series' bars in a date range with all indicators computed on them alone, saved as its CSV.

    Only that symbol's pages are read. Other series' files stay as they are,
    and so does this one's if the range has no bars. :func:`saved_series` reads
    the file that a series was last saved as.
    """
    pages = market.pages(spark, folder).where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    bars = select_range(klines.bars_from_pages(pages), None, None, start, end)
    enriched = indicators_all(bars).select(*SERIES, "open_time", *BAR_COLS, *indicator_columns())
    return save_run(enriched, results or f"{work_root(spark)}/series", _stamp(), "csv")


def fetch_enrich_save(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """All pages to typed bars to enriched bars, one CSV per series; rejects and bad rows set aside.

    The files lie beside those of :func:`fetch_symbol_range`, and of each series the newest counts.
    """
    pages, aside = market.pages(spark, folder), run_folder(spark, "fetch_enrich_save")
    write_parquet(klines.rejects(pages), f"{aside}/rejects")
    write_parquet(klines.bad_rows(klines.page_rows(pages)), f"{aside}/bad_rows")
    enriched = indicators_all(klines.bars_from_pages(pages)).select(*SERIES, "open_time", *BAR_COLS, *indicator_columns())
    return save_run(enriched, results or f"{work_root(spark)}/series", _stamp(), "csv")


def saved_series(spark: SparkSession, schema: StructType, results: str) -> DataFrame:
    """The rows of every series' newest saved file."""
    every = read_saved(spark, results, schema, "csv")
    newest = every.groupBy(*SERIES).agg(F.max(RUN).alias(RUN))
    return every.join(newest, [*SERIES, RUN]).select(*schema.names)
