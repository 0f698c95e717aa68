"""Smoothed ratios stay put through long flat stretches, where both of their parts fade."""

from candela.plans.engine import enrich
from tests.conftest import make_bars


def test_rsi_and_adx_hold_over_flat_bars(spark):
    price, rows = 100.0, []
    for k in range(200):
        step = 1.5 if k % 3 else -1.0
        rows.append((price, price + max(step, 0) + 0.3, price + min(step, 0) - 0.2, price + step, 10))
        price += step
    rows += [(price,) * 4 + (10,)] * 4000
    found = {r.bar_no: r for r in enrich(make_bars(spark, rows), families=["adx", "rsi"]).where("bar_no in (201, 1500, 4200)").collect()}
    assert abs(found[4200].rsi - found[201].rsi) < 1e-6 and 50 < found[201].rsi < 90
    assert abs(found[4200].adx - found[1500].adx) < 1e-6 and found[1500].adx > 10
