import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from candela.llm.tables import written
from candela.session import DROP_SHUFFLES, checkpoint


def shuffle_files(spark):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    return {str(f) for top in Path(root).glob("blockmgr-*") for f in top.rglob("shuffle_*.data")}


def test_written_steps_leave_no_shuffle_files(spark):
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffle_files(spark)
    assert counted.collect() and shuffle_files(spark) - before
    before = shuffle_files(spark)
    steps = [written(counted, "test"), checkpoint(counted)]
    for _ in range(100):  # Spark removes them in the background.
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert [step.count() for step in steps] == [7, 7]
    assert spark.conf.get(DROP_SHUFFLES, None) is None
