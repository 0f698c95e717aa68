"""Jobs over landed kline pages and trade ticks: typed bars, quality reports, indicators, signals.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. Jobs that must leave tables behind (rejects,
quarantine, bar tables) write them under a fresh folder of the shared work
root before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES, IndicatorPeriods
from candela.operators import bars as B
from candela.operators.indicators import BAR_COLS, Layout, enrich, family, indicator_columns, indicators_all
from candela.operators.signals import BANDS, band_cross, breakout, trending
from candela.session import run_folder
from candela.sources import klines, ticks as T
from candela.sources.loads import append_newer, held_bars
from candela.sources.sinks import write_parquet
from candela.sources.tables import read_table

P = IndicatorPeriods()
INCREMENT_CUT = "2026-06-20"


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kline_pages")


def typed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table built from every landed page."""
    return klines.bars_from_pages(pages(spark, folder))


def tick_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


# --- landed pages -------------------------------------------------------------

def kline_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every usable page, fields kept as text."""
    return klines.page_rows(pages(spark, folder))


def kline_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without bar data, written to a rejects table and returned."""
    path = write_parquet(klines.rejects(pages(spark, folder)), run_folder(spark, "kline_rejects"))
    return spark.read.parquet(path)


def kline_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Elements that cannot become a bar, written to a quarantine table and returned."""
    bad = klines.bad_rows(klines.page_rows(pages(spark, folder)))
    return spark.read.parquet(write_parquet(bad, run_folder(spark, "kline_bad_rows")))


def bars_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The typed bar table, written partitioned by series with rejects and bad rows set aside."""
    pg = pages(spark, folder)
    root = run_folder(spark, "bars_from_pages")
    write_parquet(klines.rejects(pg), f"{root}/rejects")
    write_parquet(klines.bad_rows(klines.page_rows(pg)), f"{root}/bad_rows")
    path = write_parquet(klines.bars_from_pages(pg), f"{root}/bars", SERIES)
    schema = "symbol string, interval string, open_time timestamp, open double, high double, low double, close double, volume double"
    return spark.read.schema(schema).parquet(path).select(*SERIES, "open_time", *BAR_COLS)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars landed more than once with differing values."""
    return klines.revisions(pages(spark, folder))


def bar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose values contradict each other."""
    return B.anomalies(typed_bars(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing bar times inside each series."""
    return B.gaps(typed_bars(spark, folder))


def bars_range(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars of every symbol from 2025-06-01 up to 2026-01-01."""
    return B.select_range(typed_bars(spark, folder))


def bars_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 100 bars of every series."""
    return B.latest(typed_bars(spark, folder), 100).select(*SERIES, "open_time", "rank", *BAR_COLS)


def bars_resample(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars rolled up to hourly bars."""
    return B.resample(typed_bars(spark, folder), "1m", "1h")


def bars_increment(spark: SparkSession, folder: str, cut: str = INCREMENT_CUT) -> DataFrame:
    """Hold the bars of pages landed before ``cut``, then load the newer bars of later pages; return the table."""
    pg, t, table = pages(spark, folder), B.utc_midnight(cut), run_folder(spark, "bars_increment")
    append_newer(klines.bars_from_pages(pg.where(F.col("landed_at") < t)), table)
    append_newer(klines.bars_from_pages(pg.where(F.col("landed_at") >= t)), table)
    return held_bars(spark, table).select(*SERIES, "open_time", *BAR_COLS)


# --- ticks --------------------------------------------------------------------

def tick_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per trade."""
    return T.dedup(tick_table(spark, folder))


def bars_from_ticks(spark: SparkSession, folder: str, interval: str = "1h") -> DataFrame:
    """Tick bars of ``interval`` per symbol, each trade once."""
    return T.bars_from_ticks(tick_table(spark, folder), interval)


def tick_bars_resample(spark: SparkSession, folder: str, interval: str = "1h") -> DataFrame:
    """One-minute tick bars rolled up to ``interval``."""
    minutes = T.bars_from_ticks(tick_table(spark, folder), "1m")
    return B.resample(minutes, "1m", interval, sums=("volume", "trade_count"))


def tick_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, repeats and late trades per symbol and day."""
    return T.quality(tick_table(spark, folder))


# --- indicators -----------------------------------------------------------------

def _family(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return family(typed_bars(spark, folder), name)

    job.__name__ = name
    job.__doc__ = f"The {name} indicator columns on every bar of every series."
    return job


donchian = _family("donchian")
sma = _family("sma")
bollinger = _family("bollinger")
stochastic = _family("stochastic")
obv = _family("obv")
atr = _family("atr")
adx = _family("adx")
rsi = _family("rsi")
macd = _family("macd")


def indicators(spark: SparkSession, folder: str) -> DataFrame:
    """All 18 indicators on every bar of every series."""
    return indicators_all(typed_bars(spark, folder))


def tick_indicators_1h(spark: SparkSession, folder: str) -> DataFrame:
    """All 18 indicators on hourly bars built from ticks."""
    return indicators_all(T.bars_from_ticks(tick_table(spark, folder), "1h"))


def latest_enriched_bars(bars: DataFrame, n: int = 100) -> DataFrame:
    """Indicators over each series' latest ``n`` bars alone (the quick latest-data view)."""
    kept = B.latest(bars, n).drop("rank")
    e = enrich(kept, SERIES, P, Layout())
    return e.select(*SERIES, "open_time", "close", *indicator_columns(P))


def latest_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 100 bars of each series, enriched as if they were the whole series."""
    return latest_enriched_bars(typed_bars(spark, folder))


# --- signals --------------------------------------------------------------------

def _signal_frame(spark: SparkSession, folder: str, families=None) -> DataFrame:
    bars = typed_bars(spark, folder)
    if families is None:
        return enrich(bars)
    return enrich(bars, families=families)


def breakout_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Bars closing outside the previous bar's 20-bar channel, no trend filter."""
    e = _signal_frame(spark, folder, ["donchian"]).withColumn("signal", breakout(None))
    return e.where(F.col("signal") != 0).select(
        *SERIES,
        "open_time",
        "close",
        "prev_donchian_high",
        "prev_donchian_low",
        "signal",
    )


def signal_breakout(spark: SparkSession, folder: str) -> DataFrame:
    """The trend-filtered breakout signal on every bar."""
    e = _signal_frame(spark, folder, ["donchian", "adx"]).withColumn("signal", breakout(trending()))
    return e.select(*SERIES, "open_time", "close", "adx", "signal")


def signal_band_cross(spark: SparkSession, folder: str, bands: str = "donchian") -> DataFrame:
    """Crossings of each bar's own bands (Donchian by default), trend-filtered."""
    up, lo = BANDS[bands]
    fam = ["donchian", "adx"] if bands == "donchian" else ["bollinger", "adx"]
    e = _signal_frame(spark, folder, fam).withColumn("signal", band_cross(up, lo, trending()))
    return e.select(*SERIES, "open_time", "signal")


def trend_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each bar's ADX reaches 25."""
    e = _signal_frame(spark, folder, ["adx"])
    return e.select(*SERIES, "open_time", "adx", trending().alias("trending"))


def signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bars, buys, sells and the first signal time per series."""
    e = _signal_frame(spark, folder, ["donchian", "adx"]).withColumn("signal", breakout(trending()))
    s = F.col("signal")
    return e.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(s == 1).alias("buys"),
        F.count_if(s == -1).alias("sells"),
        F.min(F.when(s != 0, F.col("open_time"))).alias("first_signal_time"),
    )


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bar of every series with key indicator values and its signal."""
    e = _signal_frame(spark, folder, ["donchian", "adx", "atr"]).withColumn("signal", breakout(trending()))
    last = e.groupBy(*SERIES).agg(
        F.max_by(
            F.struct("open_time", "close", "donchian_high", "donchian_low", "adx", "atr", "signal"),
            F.col("open_time"),
        ).alias("_l")
    )
    return last.select(*SERIES, "_l.*")


# Equivalent SQL (DuckDB, over ``kline_pages``) for window jobs: each wraps the bar table in a CTE.
def _over_bars(select: str) -> str:
    body = klines.BARS_FROM_PAGES_SQL.strip()
    return f"SELECT * FROM ({select}) AS q".replace("FROM bars", f"FROM ({body}) AS bars")


BARS_LATEST_SQL = _over_bars(
    """SELECT symbol, "interval", open_time, CAST(rank AS INTEGER) AS rank, open, high, low, close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS rank FROM bars) AS r
    WHERE rank <= 100"""
)

DONCHIAN_SQL = _over_bars(
    """SELECT symbol, "interval", open_time,
      CASE WHEN n >= 20 THEN hh END AS donchian_high, CASE WHEN n >= 20 THEN ll END AS donchian_low,
      CASE WHEN n >= 20 THEN (hh + ll) / 2 END AS donchian_middle
    FROM (SELECT *, row_number() OVER w AS n,
            max(high) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS hh,
            min(low) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ll
          FROM bars WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS x"""
)

SMA_SQL = _over_bars(
    """SELECT symbol, "interval", open_time,
      CASE WHEN n >= 20 THEN a20 END AS sma20, CASE WHEN n >= 50 THEN a50 END AS sma50,
      CASE WHEN n >= 200 THEN a200 END AS sma200
    FROM (SELECT *, row_number() OVER w AS n,
            avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
            avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
            avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a200
          FROM bars WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS x"""
)

OBV_SQL = _over_bars(
    """SELECT symbol, "interval", open_time,
      sum(CASE WHEN close < pc THEN -volume ELSE volume END)
        OVER (PARTITION BY symbol, "interval" ORDER BY open_time ROWS UNBOUNDED PRECEDING) AS obv
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS pc FROM bars) AS x"""
)

BAR_ANOMALIES_SQL = _over_bars(
    """SELECT symbol, "interval", open_time, problems FROM (
      SELECT symbol, "interval", open_time, list_filter([
        CASE WHEN high < open OR high < close THEN 'high_below_body' END,
        CASE WHEN low > open OR low > close THEN 'low_above_body' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END
      ], lambda x: x IS NOT NULL) AS problems FROM bars) AS p
    WHERE len(problems) > 0"""
)

BARS_RANGE_SQL = _over_bars(
    """SELECT * FROM bars WHERE "interval" = '1h'
      AND open_time >= TIMESTAMP '2025-06-01' AND open_time < TIMESTAMP '2026-01-01'"""
)

BAR_GAPS_SQL = _over_bars(
    """SELECT symbol, "interval", prev + to_milliseconds(step) AS gap_start, open_time AS next_open_time,
      CAST(floor((epoch_ms(open_time) - epoch_ms(prev)) / step) - 1 AS BIGINT) AS missing_bars
    FROM (SELECT *, lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev,
            CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
              WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END AS step
          FROM bars) AS x
    WHERE prev IS NOT NULL AND epoch_ms(open_time) - epoch_ms(prev) > step"""
)

BOLLINGER_SQL = _over_bars(
    """SELECT symbol, "interval", open_time,
      CASE WHEN n >= 20 THEN m + 2 * sd END AS bb_upper, CASE WHEN n >= 20 THEN m END AS bb_middle,
      CASE WHEN n >= 20 THEN m - 2 * sd END AS bb_lower
    FROM (SELECT *, row_number() OVER w AS n,
            avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
            stddev_pop(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
          FROM bars WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS x"""
)

STOCHASTIC_SQL = _over_bars(
    """SELECT symbol, "interval", open_time, k AS stoch_k,
      CASE WHEN count(k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
           THEN avg(k) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d
    FROM (SELECT *, CASE WHEN n >= 14 AND hh > ll THEN 100 * (close - ll) / (hh - ll) END AS k
          FROM (SELECT *, row_number() OVER w AS n,
                  max(high) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hh,
                  min(low) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ll
                FROM bars WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS a) AS b
    WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)"""
)

BREAKOUT_UNFILTERED_SQL = _over_bars(
    """SELECT symbol, "interval", open_time, close, pdh AS prev_donchian_high, pdl AS prev_donchian_low,
      CAST(CASE WHEN close > pdh AND pc <= pdh THEN 1 WHEN close < pdl AND pc >= pdl THEN -1 ELSE 0 END AS INTEGER) AS signal
    FROM (SELECT *, lag(dh) OVER w AS pdh, lag(dl) OVER w AS pdl, lag(close) OVER w AS pc
          FROM (SELECT *, CASE WHEN row_number() OVER w >= 20 THEN max(high) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS dh,
                  CASE WHEN row_number() OVER w >= 20 THEN min(low) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS dl
                FROM bars WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS a
          WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY open_time)) AS b
    WHERE (close > pdh AND pc <= pdh) OR (close < pdl AND pc >= pdl)"""
)
