"""A bar table that grows load by load, with a log that says which loads are whole.

Every load writes its bars to a folder of its own and then adds its marks to
the log in one file: the latest bar of each series that it brought. Readers
take the bars of logged loads only. A load that stops halfway has no marks, so
nobody sees its bars, and the next run does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES
from candela.sources.tables import start_table

BARS = "symbol string, interval string, open_time timestamp, open double, high double, low double, close double, volume double"
MARKS = "load string, symbol string, interval string, last_open_time timestamp"


def marks(spark: SparkSession, table: str) -> DataFrame:
    """The log: one row per load and series."""
    start_table(spark, f"{table}/log", MARKS)
    return spark.read.schema(MARKS).parquet(f"{table}/log")


def held_bars(spark: SparkSession, table: str) -> DataFrame:
    """All bars of whole loads."""
    names = [r.load for r in marks(spark, table).select("load").distinct().collect()]
    if not names:
        return spark.createDataFrame([], BARS)
    return spark.read.schema(BARS).parquet(*[f"{table}/loads/{name}" for name in sorted(names)])


def append_newer(bars: DataFrame, table: str) -> None:
    """Add the bars that are later than the last one held of their series; all of a series not held yet.

    What is held comes from the log alone, so the table itself is not read.
    Running a load again adds nothing. Files are sorted by series and time, so
    readers of one series skip most of them. One load may run at a time.
    """
    spark, name = bars.sparkSession, uuid.uuid4().hex
    last = marks(spark, table).groupBy(*SERIES).agg(F.max("last_open_time").alias("_last"))
    newer = bars.join(last, list(SERIES), "left").where("_last is null or open_time > _last").drop("_last")
    newer.sort(*SERIES, "open_time").write.parquet(f"{table}/loads/{name}")
    commit_load(spark, table, name)


def commit_load(spark: SparkSession, table: str, name: str) -> None:
    """Log a written load; from then on its bars count."""
    brought = spark.read.schema(BARS).parquet(f"{table}/loads/{name}").groupBy(*SERIES).agg(F.max("open_time").alias("last_open_time"))
    brought.select(F.lit(name).alias("load"), *SERIES, "last_open_time").coalesce(1).write.mode("append").parquet(f"{table}/log")
