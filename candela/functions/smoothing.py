"""First-order linear recurrences ``y[t] = d * y[t-1] + u[t]`` as Spark window jobs.

Wilder smoothing (ATR, ADX, RSI) and exponential averages (MACD) are such
recurrences: with ``a`` the smoothing factor and ``d = 1 - a``, put the seed
on the seed row, ``a * x`` after it and 0 before it, and the recurrence with
``y = 0`` before the seed gives the smoothed series exactly.

No built-in window function runs a recurrence, so the series is cut into
blocks of ``block_rows`` rows:

1. Inside a block, ``local[k] = d**k * running_sum(u[i] / d**i)`` is a plain
   running sum (``k`` counts 1..B inside the block, so ``d**-k`` stays small).
2. A block's end value ``E[b] = sum(u[i] * d**(B - k_i))`` is a grouped sum.
3. The value carried into block ``b`` is ``sum_j E[b-j] * D**(j-1)`` with
   ``D = d**B``; terms stop only where ``D**j`` is 0 as a double. Ratios of two
   smoothed series (RSI, ADX) thus stay right through long flat stretches,
   where both parts are tiny. The sum is folded over a trailing window of the
   block ends, a table of one row per block.
4. ``y = local + d**k * carry``.

Blocks nest inside the chunks of :mod:`candela.functions.series`, so steps 1
and 2 reuse the chunk partitioning and only the small carry table moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.series import PART

DEFAULT_BLOCK_ROWS = 128
# The smallest double above 0.
_TAIL = 5e-324


@dataclass(frozen=True)
class Recurrence:
    """``out[t] = decay * out[t-1] + drive[t]``, with ``out`` = 0 before the first drive."""

    out: str
    decay: float
    drive: Column


def carry_terms(decay: float, block_rows: int) -> int:
    """How many earlier block ends reach a block before their weight is 0 as a double."""
    if decay <= 0.0:
        return 0
    big = decay ** block_rows
    if big <= 0.0:
        return 1
    if big >= 1.0:
        raise ValueError("decay must be below 1")
    return max(1, math.ceil(math.log(_TAIL) / math.log(big)) + 1)


def smooth(
    df: DataFrame,
    keys: Sequence[str],
    recs: Sequence[Recurrence],
    chunk_rows: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    pos: str = "bar_no",
) -> DataFrame:
    """Add one column per recurrence; ``df`` has one row per ``pos`` with ``_part`` its chunk."""
    if chunk_rows % block_rows:
        raise ValueError("chunk_rows must be a multiple of block_rows")
    keys = list(keys)
    per_chunk = chunk_rows // block_rows
    p = F.col(pos)
    k = ((p - 1) % block_rows + 1).cast("int")
    base = df.withColumn("_sb", F.floor((p - 1) / block_rows).cast("bigint")).withColumn("_k", k)
    for i, r in enumerate(recs):
        base = base.withColumn(f"_u{i}", F.coalesce(r.drive.cast("double"), F.lit(0.0)))

    w = Window.partitionBy(*keys, PART, "_sb").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    kk = F.col("_k").cast("double")
    local = base
    for i, r in enumerate(recs):
        u = F.col(f"_u{i}")
        if r.decay <= 0.0:
            local = local.withColumn(f"_l{i}", u)
        else:
            d = F.lit(r.decay)
            local = local.withColumn(f"_l{i}", F.pow(d, kk) * F.sum(u * F.pow(d, -kk)).over(w))

    chained = [i for i, r in enumerate(recs) if r.decay > 0.0]
    if not chained:
        out = local
        for i, r in enumerate(recs):
            out = out.withColumn(r.out, F.col(f"_l{i}"))
        return out.drop("_sb", "_k", *[f"_u{i}" for i in range(len(recs))], *[f"_l{i}" for i in range(len(recs))])

    ends = local.groupBy(*keys, PART, "_sb").agg(
        *[
            F.sum(F.col(f"_u{i}") * F.pow(F.lit(recs[i].decay), F.lit(float(block_rows)) - kk)).alias(f"_e{i}")
            for i in chained
        ]
    )
    # Positions have no gaps, so the blocks before one are the rows before it.
    terms = max(carry_terms(recs[i].decay, block_rows) for i in chained)
    before = Window.partitionBy(*keys).orderBy("_sb").rowsBetween(-terms, -1)
    earlier = ends.select(*keys, PART, "_sb", F.collect_list(F.struct(*[f"_e{i}" for i in chained])).over(before).alias("_ends"))

    def carried(i: int) -> Column:
        step = F.lit(recs[i].decay ** block_rows)
        return F.aggregate("_ends", F.lit(0.0), lambda acc, end: acc * step + end[f"_e{i}"]).alias(f"_c{i}")

    carries = earlier.groupBy(*keys, PART).agg(
        F.map_from_entries(F.collect_list(F.struct("_sb", F.struct(*[carried(i) for i in chained])))).alias("_cm")
    )
    joined = local.join(carries, [*keys, PART], "left")
    out = joined
    for i, r in enumerate(recs):
        if r.decay <= 0.0:
            out = out.withColumn(r.out, F.col(f"_l{i}"))
        else:
            c = F.coalesce(F.element_at(F.col("_cm"), F.col("_sb"))[f"_c{i}"], F.lit(0.0))
            out = out.withColumn(r.out, F.col(f"_l{i}") + F.pow(F.lit(r.decay), kk) * c)
    drop = ["_sb", "_k", "_cm"]
    drop += [f"_u{i}" for i in range(len(recs))] + [f"_l{i}" for i in range(len(recs))]
    return out.drop(*drop)
