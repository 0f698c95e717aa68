"""The whole default backtest against a plain sequential reading of its rules, on real bar tables."""

import math
import os

import pytest

from candela.plans.engine import backtest
from candela.sources import klines
from tests.plain import sequential_backtest


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_engine_matches_sequential_rules(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    bars = klines.bars_from_pages(spark.read.parquet(f"{folder}/kline_pages.parquet"))
    got = {(r["symbol"], r["interval"]): r for r in backtest(bars).metrics.collect()}
    pdf = bars.toPandas().sort_values(["symbol", "interval", "open_time"])
    assert got
    for key, g in pdf.groupby(["symbol", "interval"]):
        want = sequential_backtest(g.reset_index(drop=True))
        row = got[key]
        for m, w in want.items():
            v = row[m]
            if w is None or v is None:
                assert w is None and v is None, (key, m, v, w)
            elif math.isinf(w):
                assert math.isinf(v), (key, m, v, w)
            else:
                assert v == pytest.approx(w, rel=1e-7, abs=1e-9), (key, m, v, w)
