"""Signals to trades, as joins and folds instead of a bar-by-bar account loop.

Entry and exit timing never depends on the balance, so the trade table
follows from set operations:

* ``bracket_levels``: each signal bar with a positive ATR becomes an entry
  candidate with fixed stop and target levels.
* ``first_exit``: the first later bar whose close reaches either level. The
  search descends a tree of per-block close minima and maxima (fan-out 64),
  so each candidate meets at most a few hundred rows whatever the holding
  time, and a hot series is spread over many join keys.
* :func:`candela.operators.positions.one_at_a_time` then picks the entries
  taken when only one position may be open.
* ``size_trades``: the balance compounds as ``initial * prod(1 + f * R)``,
  a running product over the taken trades.

Run columns (``sl_multiplier``, ``tp_multiplier``, ``position_size_percent``,
``initial_balance``) travel with the rows, so one plan serves any number of
parameter sets at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.series import DEFAULT_CHUNK_ROWS, PART, chunk_of, running

FANOUT_BITS = 6
LEVELS = 4
TOP_SALTS = 64
# Bars that meet the runs of their series together.
EQUITY_BLOCK = 1024
BRACKET = ("sl_multiplier", "tp_multiplier")
SIZING = ("position_size_percent", "initial_balance")


def candidates(sig: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Signal bars whose ATR is known and positive: the possible entries of a series."""
    return sig.where((F.col("signal") != 0) & (F.col("atr") > 0)).select(
        *keys,
        F.col("bar_no").alias("_e"),
        F.col("open_time").alias("entry_time"),
        F.col("signal").alias("_dir"),
        F.col("close").alias("entry_price"),
        "atr",
        *[c for c in (*BRACKET, *SIZING, "combo_id") if c in sig.columns],
    )


def bracket_levels(cands: DataFrame) -> DataFrame:
    """Stop and target at fixed ATR multiples from the entry close, and the exit band ``[_lo, _hi]``."""
    d = F.col("_dir")
    e = F.col("entry_price")
    stop = e - d * F.col("sl_multiplier") * F.col("atr")
    target = e + d * F.col("tp_multiplier") * F.col("atr")
    return (
        cands.withColumn("direction", F.when(d == 1, F.lit("BUY")).otherwise(F.lit("SELL")))
        .withColumn("stop_loss", stop)
        .withColumn("take_profit", target)
        .withColumn("_lo", F.when(d == 1, F.col("stop_loss")).otherwise(F.col("take_profit")))
        .withColumn("_hi", F.when(d == 1, F.col("take_profit")).otherwise(F.col("stop_loss")))
    )


def _level_tables(bars: DataFrame, keys: Sequence[str], levels: int, bits: int) -> DataFrame:
    """Close minima and maxima per block at every level; level 0 is the bars themselves."""
    t = bars.select(
        *keys,
        (F.col("bar_no") - 1).alias("_id"),
        F.col("close").alias("_mn"),
        F.col("close").alias("_mx"),
    )
    tables = [t.withColumn("_lvl", F.lit(0))]
    for lvl in range(1, levels):
        t = t.groupBy(*keys, F.shiftright("_id", bits).alias("_id")).agg(
            F.min("_mn").alias("_mn"), F.max("_mx").alias("_mx")
        )
        tables.append(t.withColumn("_lvl", F.lit(lvl)))
    top = levels - 1
    u = reduce(lambda a, b: a.unionByName(b), tables)
    # Top-level blocks have no parent, so every candidate of a series meets
    # them under one key; copying these few blocks once per salt spreads
    # that key over TOP_SALTS tasks.
    u = u.withColumn("_salt", F.explode(F.when(F.col("_lvl") == top, F.sequence(F.lit(0), F.lit(TOP_SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return u.withColumn("_par", F.when(F.col("_lvl") < top, F.shiftright("_id", bits)).otherwise(F.lit(-1)))


def _crossing() -> Column:
    return (F.col("_mn") <= F.col("_lo")) | (F.col("_mx") >= F.col("_hi"))


def first_exit(
    cands: DataFrame,
    bars: DataFrame,
    keys: Sequence[str],
    run_keys: Sequence[str],
    levels: int = LEVELS,
    bits: int = FANOUT_BITS,
) -> DataFrame:
    """Add the first later bar whose close leaves ``[_lo, _hi]`` (exclusive), or nulls.

    ``bars`` holds ``keys``, ``bar_no``, ``open_time`` and ``close``. The
    ascent looks, at every level at once, at the later siblings of the block
    holding the entry and keeps the lowest level with a crossing; the
    descent then walks down one level per step to the first crossing bar.
    The top level has no parent, so series of any length are searched
    exactly; up to ``64**levels`` bars each candidate meets at most 64 rows
    per level.
    """
    keys, run_keys = list(keys), list(run_keys)
    top = levels - 1
    tree = _level_tables(bars, keys, levels, bits)
    q = cands.select(*run_keys, "_e", "_lo", "_hi").withColumn("_i", F.col("_e") - 1)
    asc = (
        q.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .withColumn("_cur", F.expr(f"_i >> ({bits} * _lvl)"))
        .withColumn("_par", F.when(F.col("_lvl") < top, F.shiftright("_cur", bits)).otherwise(F.lit(-1)))
        .withColumn("_salt", F.when(F.col("_lvl") == top, F.col("_e") % TOP_SALTS).otherwise(F.lit(0)))
    )
    cand_cols = [*run_keys, "_e", "_lo", "_hi"]
    hits = (
        asc.join(tree, [*keys, "_lvl", "_par", "_salt"])
        .where((F.col("_id") > F.col("_cur")) & _crossing())
        .groupBy(*cand_cols)
        .agg(F.min(F.struct("_lvl", "_id")).alias("_h"))
        .select(*cand_cols, F.col("_h._lvl").alias("_lvl"), F.col("_h._id").alias("_id"))
    )
    # Descend one level per step: rows at this level move to their first child
    # with a crossing, the others stay. Each step reads one level of the tree.
    cur = hits
    for lvl in range(top, 0, -1):
        child = tree.where((F.col("_lvl") == lvl - 1) & (F.col("_salt") == 0)).select(
            *keys, F.lit(lvl).alias("_lvl"), F.col("_par").alias("_id"), F.col("_id").alias("_cid"), "_mn", "_mx"
        )
        j = cur.join(child, [*keys, "_lvl", "_id"], "left")
        here = F.col("_lvl") == lvl
        cur = (
            j.groupBy(*cand_cols, "_lvl", "_id")
            .agg(F.min(F.when(_crossing(), F.col("_cid"))).alias("_cid"))
            .select(
                *cand_cols,
                F.when(here, F.lit(lvl - 1)).otherwise(F.col("_lvl")).alias("_lvl"),
                F.when(here, F.col("_cid")).otherwise(F.col("_id")).alias("_id"),
            )
        )
    exit_bars = bars.select(
        *keys,
        F.col("bar_no").alias("_x"),
        F.col("open_time").alias("exit_time"),
        F.col("close").alias("exit_price"),
    )
    found = cur.select(*run_keys, "_e", (F.col("_id") + 1).alias("_x")).join(exit_bars, [*keys, "_x"])
    out = cands.join(found, [*run_keys, "_e"], "left")
    if "_dir" not in out.columns:
        return out
    d = F.col("_dir")
    stop_hit = F.when(d == 1, F.col("exit_price") <= F.col("stop_loss")).otherwise(
        F.col("exit_price") >= F.col("stop_loss")
    )
    exit_type = F.when(F.col("_x").isNull(), F.lit(None).cast("string")).when(
        stop_hit, F.lit("stop_loss")
    ).otherwise(F.lit("take_profit"))
    return out.withColumn("exit_type", exit_type)


def size_trades(taken: DataFrame, run_keys: Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Balance before, position size, pnl and balance after for every taken trade.

    An open trade (no exit) is sized from the balance it would start with and
    has null pnl and balance_after.
    """
    run_keys = list(run_keys)
    f = F.col("position_size_percent")
    risk = F.abs(F.col("entry_price") - F.col("stop_loss"))
    r = F.col("_dir") * (F.col("exit_price") - F.col("entry_price")) / risk
    t = taken.withColumn("_f", F.when(F.col("_x").isNotNull(), 1 + f * r)).withColumn(
        PART, chunk_of(F.col("seq"), chunk_rows)
    )
    t = running(t, run_keys, "_f", "_cum", "product", pos="seq", exclusive=True)
    before = F.col("initial_balance") * F.coalesce(F.col("_cum"), F.lit(1.0))
    return (
        t.withColumn("balance_before", before)
        .withColumn("position_size", F.col("balance_before") * f / risk)
        .withColumn("pnl", F.col("_dir") * (F.col("exit_price") - F.col("entry_price")) * F.col("position_size"))
        .withColumn("balance_after", F.col("balance_before") * F.col("_f"))
        .drop("_cum", "_f", PART)
    )


def equity_by_bar(bars: DataFrame, runs: DataFrame, sized: DataFrame, keys: Sequence[str], run_keys: Sequence[str]) -> DataFrame:
    """Realised equity, running peak and drawdown on every bar of every run.

    ``bars`` holds ``keys``, ``bar_no`` and ``open_time``, and ``runs`` one row of run columns
    for each run that every series has. Equity is the balance after the latest exit at or
    before the bar, or the initial balance; the peak starts at the initial balance.

    Both change on exit bars alone. Runs therefore meet blocks of ``EQUITY_BLOCK`` bars, and
    only the joined blocks unfold into bars, so that no bar is shuffled once for each run.
    """
    keys, run_keys = list(keys), list(run_keys)
    block = lambda pos: chunk_of(F.col(pos), EQUITY_BLOCK).alias("_blk")
    times = bars.groupBy(*keys, block("bar_no")).agg(F.array_sort(F.collect_list(F.struct("bar_no", "open_time"))).alias("_bars"))
    exits = sized.where(F.col("_x").isNotNull() & F.col("balance_after").isNotNull()).withColumn(PART, chunk_of(F.col("seq"), DEFAULT_CHUNK_ROWS))
    exits = running(exits, run_keys, "balance_after", "_pk", "max", pos="seq")
    state = F.struct(F.col("_x").alias("_at"), F.col("balance_after").alias("_eq"), F.greatest("_pk", "initial_balance").alias("_pk"))
    changes = exits.groupBy(*run_keys, block("_x")).agg(F.array_sort(F.collect_list(state)).alias("_new"))
    grid = bars.select(*keys, block("bar_no")).distinct().crossJoin(F.broadcast(runs)).join(changes, [*run_keys, "_blk"], "left")
    # A block starts as the last one with an exit ended.
    earlier = Window.partitionBy(*run_keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    held = F.last(F.element_at("_new", -1), ignorenulls=True).over(earlier)
    grid = grid.withColumn("_held", held).withColumn("_states", F.concat(
        F.array(F.struct(
            (F.col("_blk") * EQUITY_BLOCK + 1).alias("_at"), F.coalesce("_held._eq", "initial_balance").alias("_eq"),
            F.coalesce("_held._pk", "initial_balance").alias("_pk"),
        )),
        F.coalesce("_new", F.array().cast(changes.schema["_new"].dataType)),
    ))
    # Series without a name keep their bars.
    same = reduce(lambda a, b: a & b, (F.col(f"g.{k}").eqNullSafe(F.col(f"t.{k}")) for k in [*keys, "_blk"]))
    joined = grid.alias("g").join(times.alias("t"), same).select(*(F.col(f"g.{c}") for c in [*run_keys, "_blk", "_states"]), "_bars")

    def lasting(s: Column, k: Column) -> Column:
        """A state with the bars from its start to that of the next one."""
        until = F.coalesce(F.get("_states", k + 1)["_at"], (F.col("_blk") + 1) * EQUITY_BLOCK + 1)
        first = s["_at"] - F.col("_blk") * EQUITY_BLOCK
        some = F.slice("_bars", first.cast("int"), (until - s["_at"]).cast("int"))
        return F.struct(s["_eq"].alias("equity"), s["_pk"].alias("running_peak"), some.alias("_some"))

    return (
        joined.select(*run_keys, F.inline(F.transform("_states", lasting)))
        .select(*run_keys, "equity", "running_peak", F.inline("_some"))
        .withColumn("drawdown", (F.col("equity") - F.col("running_peak")) / F.col("running_peak"))
    )
