"""One position at a time: which of many possible entries are really taken.

The first entry of a run is taken. Each next one is the earliest that starts
after the exit of the one before, so the choice is a chain through the whole
run. Entries are gathered in blocks of nearby positions, and the chain is put
together from them:

1. For every block, a short table says where the last trade taken in it exits,
   given the exit of the last trade before it. Chains that start apart soon
   merge, so few lines are left even of a full block.
2. Following the tables from block to block gives the exit that each block
   starts from.
3. Every block then picks its own entries.

Steps 1 and 3 work on all blocks at once; only the short tables of a run come
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import checkpoint

# Positions in a block.
BLOCK = 1024
NEVER = (1 << 63) - 1
START = -(1 << 63)


def _after(table: Column, exit_: Column) -> Column:
    """The last exit in a block for a chain whose last exit was ``exit_``; null if the block has no later entry."""
    return F.get(F.filter(table, lambda t: t["_e"] > exit_), F.lit(0))["_out"]


def _block_table(entries: Column) -> Column:
    """Entries after which the outcome changes, with the block's last exit for chains that enter it there."""

    def add(table: Column, c: Column) -> Column:
        out = F.coalesce(_after(table, c["_x"]), c["_x"])
        same = F.coalesce(F.get(table, F.lit(0))["_out"] == out, F.lit(False))
        return F.when(same, table).otherwise(F.concat(F.array(F.struct(c["_e"].alias("_e"), out.alias("_out"))), table))

    return F.aggregate(F.reverse(entries), F.array().cast("array<struct<_e: bigint, _out: bigint>>"), add)


def _block_starts(blocks: Column) -> Column:
    """The exit that each block of a run starts from, following the blocks' tables in order."""

    def follow(state: Column, b: Column) -> Column:
        start = F.struct(b["_blk"].alias("_blk"), state["at"].alias("_at"))
        return F.struct(
            F.coalesce(_after(b["_t"], state["at"]), state["at"]).alias("at"), F.concat(state["starts"], F.array(start)).alias("starts")
        )

    first = F.struct(F.lit(START).alias("at"), F.array().cast("array<struct<_blk: bigint, _at: bigint>>").alias("starts"))
    return F.aggregate(blocks, first, follow, lambda s: s["starts"])


def _picked(entries: Column, at: Column) -> Column:
    def pick(state: Column, c: Column) -> Column:
        taken = F.struct(c["_x"].alias("at"), F.concat(state["taken"], F.array(c["_e"])).alias("taken"))
        return F.when(c["_e"] > state["at"], taken).otherwise(state)

    first = F.struct(at.alias("at"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(entries, first, pick, lambda s: s["taken"])


def one_at_a_time(entries: DataFrame, run_keys: Sequence[str], block: int = BLOCK) -> DataFrame:
    """The taken rows of ``entries`` per run, numbered ``seq`` from 1 in order.

    ``_e`` is an entry's position and ``_x`` that of its exit, both on one scale
    of bigints such as bar numbers or times. An entry is taken if it lies after
    the exit of the last one taken. One that never exits (null) blocks all
    later ones. A run holds at most one entry per position. ``block`` is how
    many positions are worked through together.
    """
    run_keys = list(run_keys)
    entries = checkpoint(entries)
    slot = F.floor(F.col("_e") / block).cast("bigint").alias("_blk")
    pair = F.struct("_e", F.coalesce("_x", F.lit(NEVER)).alias("_x"))
    blocks = entries.groupBy(*run_keys, slot).agg(F.array_sort(F.collect_list(pair)).alias("_c"))
    tables = blocks.select(*run_keys, F.struct("_blk", _block_table(F.col("_c")).alias("_t")).alias("_b"))
    starts = tables.groupBy(*run_keys).agg(F.explode(_block_starts(F.array_sort(F.collect_list("_b")))).alias("_s"))
    picked = blocks.join(starts.select(*run_keys, "_s.*"), [*run_keys, "_blk"]).select(
        *run_keys, "_blk", _picked(F.col("_c"), F.col("_at")).alias("_p")
    )
    earlier = Window.partitionBy(*run_keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    numbered = picked.where(F.size("_p") > 0).withColumn("_n", F.coalesce(F.sum(F.size("_p")).over(earlier), F.lit(0)))
    taken = numbered.select(*run_keys, "_n", F.posexplode("_p").alias("_i", "_e"))
    return entries.join(taken.select(*run_keys, "_e", (F.col("_n") + F.col("_i") + 1).cast("int").alias("seq")), [*run_keys, "_e"])
