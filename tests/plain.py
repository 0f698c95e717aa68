"""Signals and backtests read bar by bar, to compare the Spark jobs with."""

import math

import numpy as np
import pandas as pd


def _wilder(x, seed_idx, seed, n):
    out = np.full(len(x), np.nan)
    if seed_idx >= len(x):
        return out
    out[seed_idx] = seed
    for i in range(seed_idx + 1, len(x)):
        out[i] = ((n - 1) * out[i - 1] + x[i]) / n
    return out


def plain_signals(bars: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every bar's breakout signal and ATR."""
    h, lo, c = bars["high"].to_numpy(), bars["low"].to_numpy(), bars["close"].to_numpy()
    n, N = 14, len(bars)
    dh = pd.Series(h).rolling(20).max().to_numpy()
    dl = pd.Series(lo).rolling(20).min().to_numpy()
    pc = np.r_[np.nan, c[:-1]]
    tr = np.where(np.isnan(pc), h - lo, np.fmax(h - lo, np.fmax(np.abs(h - pc), np.abs(lo - pc))))
    atr = _wilder(tr, n - 1, tr[:n].mean() if N >= n else np.nan, n)
    up = h - np.r_[np.nan, h[:-1]]
    down = np.r_[np.nan, lo[:-1]] - lo
    pdm = np.where((up > down) & (up > 0), up, 0.0)
    mdm = np.where((down > up) & (down > 0), down, 0.0)
    P = _wilder(pdm, n, pdm[1 : n + 1].mean() if N > n else np.nan, n)
    M = _wilder(mdm, n, mdm[1 : n + 1].mean() if N > n else np.nan, n)
    with np.errstate(invalid="ignore", divide="ignore"):
        dx = np.where(P + M == 0, 0.0, 100 * np.abs(P - M) / (P + M))
    adx = _wilder(dx, 2 * n - 1, dx[n : 2 * n].mean() if N >= 2 * n else np.nan, n)
    signal = np.zeros(N, int)
    for i in range(1, N):
        if not np.isnan(adx[i]) and adx[i] >= 25:
            if c[i] > dh[i - 1] and pc[i] <= dh[i - 1]:
                signal[i] = 1
            elif c[i] < dl[i - 1] and pc[i] >= dl[i - 1]:
                signal[i] = -1
    return signal, atr


def sequential_backtest(bars: pd.DataFrame, initial=10000.0, f=0.02, sl=2.0, tp=3.0, signals=None):
    """The six metrics of a series, by walking through the bars once; ``signals`` default to those of these bars alone."""
    signal, atr = signals or plain_signals(bars)
    c = bars["close"].to_numpy()
    balance, pos, trades, equity = initial, None, [], []
    for i in range(len(c)):
        if pos is not None:
            d, entry, stop, target, size, before = pos
            stop_hit = c[i] <= stop if d == 1 else c[i] >= stop
            target_hit = c[i] >= target if d == 1 else c[i] <= target
            if stop_hit or target_hit:
                pnl = d * (c[i] - entry) * size
                balance = before + pnl
                trades.append(pnl)
                pos = None
            equity.append(balance)
            continue
        if (d := signal[i]) and atr[i] > 0:
            stop, target = c[i] - d * sl * atr[i], c[i] + d * tp * atr[i]
            pos = (d, c[i], stop, target, balance * f / abs(c[i] - stop), balance)
        equity.append(balance)
    if not trades:
        return dict(total_trades=0, win_rate=0.0, profit_factor=0.0, total_return=0.0, max_drawdown=0.0, sharpe_ratio=0.0)
    eq = pd.Series(equity)
    ret = eq.pct_change().dropna()
    sd = ret.std(ddof=1)
    gp = sum(p for p in trades if p > 0)
    gl = -sum(p for p in trades if p < 0)
    return dict(
        total_trades=len(trades),
        win_rate=sum(p > 0 for p in trades) / len(trades),
        profit_factor=gp / gl if gl > 0 else math.inf,
        total_return=(balance - initial) / initial,
        max_drawdown=abs(((eq - eq.cummax()) / eq.cummax()).min()),
        sharpe_ratio=None if not sd or np.isnan(sd) else math.sqrt(252) * ret.mean() / sd,
    )


def plain_trades(bars: pd.DataFrame, balance=10000.0, f=0.02, sl=2.0, tp=3.0):
    """A series' trades with position sizes, one at a time; an open one ends in nulls."""
    signal, atr = plain_signals(bars)
    c, t, i, seq = bars["close"].to_numpy(), bars["open_time"], 0, 0
    while i < len(c):
        if (d := signal[i]) and atr[i] > 0:
            stop, target, seq = c[i] - d * sl * atr[i], c[i] + d * tp * atr[i], seq + 1
            size = balance * f / abs(c[i] - stop)
            row = (seq, t[i], "BUY" if d == 1 else "SELL", c[i], stop, target, size)
            x = next((k for k in range(i + 1, len(c)) if (c[k] - stop) * d <= 0 or (c[k] - target) * d >= 0), None)
            if x is None:
                yield (*row, None, None, None, None, None)
                return
            pnl = d * (c[x] - c[i]) * size
            balance += pnl
            yield (*row, t[x], c[x], "stop_loss" if (c[x] - stop) * d <= 0 else "take_profit", pnl, balance)
            i = x
        i += 1
