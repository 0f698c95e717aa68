"""Written work tables in the shared folder, used to cut lineage between steps, and joins that stand hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import run_folder, shuffles_dropped


def written(df: DataFrame, job: str, parts: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Later steps then start from files every executor reaches, so a lost
    executor costs only its running tasks. ``parts`` are partition columns.
    """
    return _written_to(run_folder(df.sparkSession, job), df, parts)


def _written_to(path: str, df: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    writer = df.write
    if parts:
        writer = writer.partitionBy(*parts)
    with shuffles_dropped(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`written`, whose tables are removed at the end of the block.

    Nothing that is still to be computed after the block may read them.
    """
    made = []

    def passing(df: DataFrame, job: str) -> DataFrame:
        made.append(run_folder(spark, job))
        return _written_to(made[-1], df)

    try:
        yield passing
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """The total UTF-8 length of a text column, for choosing partition counts."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def join_classes(rows: DataFrame, classes: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """``rows`` joined to ``classes``, which has one row for each ``key`` and counts its rows in ``rows_of_key``.

    Keys that hold over one in ``share`` of all rows would each fill a task.
    There can be at most ``share`` of them, so these classes are broadcast,
    and only the other keys' rows are shuffled.
    """
    limit = (classes.agg(F.sum("rows_of_key")).first()[0] or 0) / share
    hot = F.broadcast(classes.where(F.col("rows_of_key") > limit))
    rare = rows.join(hot.select(key), key, "left_anti").join(classes.where(F.col("rows_of_key") <= limit), key)
    return rows.join(hot, key).unionByName(rare).drop("rows_of_key")
