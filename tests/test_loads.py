"""Loads that stop halfway, requests for missing bars, and what the page stream sets aside."""

import datetime as dt
import os

import pytest

from candela.plans.requests import fetch_plan
from candela.sources import loads
from tests.conftest import BAR_SCHEMA

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def bars(spark, symbol, hours, close):
    return spark.createDataFrame([(symbol, "1h", T0 + h * HOUR, 1.0, 2.0, 0.5, close, 1.0) for h in hours], BAR_SCHEMA)


def held(spark, table):
    return sorted((r.symbol, (r.open_time - T0) // HOUR, r.close) for r in loads.held_bars(spark, table).collect())


def test_stopped_load_resumes(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "bars")
    assert held(spark, table) == []
    loads.append_newer(bars(spark, "A", range(3), 1.0), table)
    new = bars(spark, "A", range(1, 5), 2.0).unionByName(bars(spark, "B", range(2), 2.0))
    before = [("A", 0, 1.0), ("A", 1, 1.0), ("A", 2, 1.0)]
    after = [*before, ("A", 3, 2.0), ("A", 4, 2.0), ("B", 0, 2.0), ("B", 1, 2.0)]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the bars are written, the log is not
        m.setattr(loads, "commit_load", stop)
        with pytest.raises(RuntimeError):
            loads.append_newer(new, table)
    assert held(spark, table) == before
    for _ in range(2):  # the second run has nothing left to add
        loads.append_newer(new, table)
        assert held(spark, table) == after


def test_requests_cover_every_missing_bar(spark):
    held_hours = [0, 1, 2, 10, 11, 2600]
    table = bars(spark, "A", held_hours, 1.0)
    plan = fetch_plan(table, as_of="2024-04-20", limit=1000).orderBy("request_start_ms").collect()
    end = (dt.datetime(2024, 4, 20) - T0) // HOUR
    covered = []
    for r in plan:
        start = dt.datetime.fromtimestamp(r.request_start_ms / 1000, dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(milliseconds=1)
        first = (start - T0) // HOUR + 1
        assert start == T0 + (first - 1) * HOUR and 0 < r.request_limit <= 1000
        covered += range(first, first + r.request_limit)
    assert covered == [h for h in range(end) if h not in held_hours]
    assert fetch_plan(bars(spark, "A", range(3), 1.0), as_of="2024-01-01").count() == 0
