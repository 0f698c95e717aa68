"""Loading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bytes of new files that a stream takes in at once.
BATCH_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_glob(folder: str, name: str | None) -> str:
    """A path for file streams that takes table ``name``, be it one file or a folder of part files.

    Streams accept a single file only through a glob, so one letter is put in
    brackets. Without a name it is the folder itself.
    """
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}" if name else folder


def read_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` as a stream, in batches of ``BATCH_BYTES`` unless a number of files is given.

    Each batch has a fixed cost, so many small files go into one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def start_table(spark: SparkSession, path: str, schema: str) -> None:
    """An empty table at ``path`` unless something is there already, so that it can be read before any batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
