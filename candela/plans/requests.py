"""Which candle requests would fill the gaps of held series and bring them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES
from candela.functions.series import interval_ms
from candela.operators.bars import gaps, utc_midnight
from candela.plans import market
from candela.session import checkpoint
from candela.sources.tables import read_table

PAGE_LIMIT = 1000
AS_OF = "2026-07-15"


def missing_runs(bars: DataFrame, as_of: str) -> DataFrame:
    """``(symbol, interval, first_ms, missing)``: runs of bar times without a bar, up to the last that has ended by ``as_of``."""
    step = interval_ms(F.col("interval"))
    inside = gaps(bars).where("missing_bars > 0").select(*SERIES, F.unix_millis("gap_start").alias("first_ms"), F.col("missing_bars").alias("missing"))
    latest = bars.groupBy(*SERIES).agg(F.unix_millis(F.max("open_time")).alias("_last"))
    ended = F.floor((F.unix_millis(utc_midnight(as_of)) - F.col("_last")) / step) - 1
    after = latest.select(*SERIES, (F.col("_last") + step).alias("first_ms"), ended.alias("missing")).where("missing > 0")
    return inside.unionByName(after)


def fetch_plan(bars: DataFrame, as_of: str = AS_OF, limit: int = PAGE_LIMIT) -> DataFrame:
    """One request per page of at most ``limit`` missing bars.

    A request starts 1 ms after the bar time before its first missing bar, as
    one does that pages on from the last bar held. Limits add up to the number
    of missing bars.
    """
    pages = missing_runs(bars, as_of).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("missing") / limit) - 1)).alias("_page")
    )
    skipped = F.col("_page") * limit
    step = interval_ms(F.col("interval"))
    return pages.select(
        *SERIES, (F.col("first_ms") + (skipped - 1) * step + 1).cast("bigint").alias("request_start_ms"),
        F.least(F.lit(limit), F.col("missing") - skipped).cast("int").alias("request_limit"),
    )


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for every series of a symbol that trades now."""
    trading = read_table(spark, folder, "symbols").where("status = 'TRADING'").select("symbol")
    return fetch_plan(checkpoint(market.typed_bars(spark, folder).join(trading, "symbol", "left_semi").select(*SERIES, "open_time")))
