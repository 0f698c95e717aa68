"""Connected components of a link table, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id in ``links``; ``component`` is the smallest id it reaches.

    Alternating large-star and small-star steps: each hangs an id's neighbours
    on its smallest neighbour, until the links no longer change. Minima are
    aggregated before the shuffle and joined back, so an id with very many
    links is not gathered in one task. Null ids and self-links are ignored; an
    empty table gives an empty result.
    """
    hi, lo = F.greatest(a, b), F.least(a, b)
    links = written(
        links.where(F.col(a) != F.col(b)).select(hi.alias("u"), lo.alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        links = written(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
        roots.select("id", F.col("id").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of ``u`` moves to the smallest of ``u`` and its neighbours."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``u`` and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()
