import datetime as dt
import os
import tempfile

import pytest

from candela.session import build_session

BAR_SCHEMA = (
    "symbol string, interval string, open_time timestamp, open double, high double, "
    "low double, close double, volume double"
)
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="session")
def spark():
    cp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", 4, app="candela-tests", checkpoint_dir=cp, driver_memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def make_bars(spark, rows, symbol="S", interval="1h", start=T0):
    """Bars from (open, high, low, close, volume) tuples, one per hour."""
    step = dt.timedelta(hours=1)
    data = [(symbol, interval, start + i * step, *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)
