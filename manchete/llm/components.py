"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.storage import store


def _point_to_least(pairs: DataFrame) -> DataFrame:
    """Per ``node``, join each of its ``other`` nodes to the least node among them and itself."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    starred = _point_to_least(both).where(F.col("other") > F.col("node"))
    return starred.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").where(F.col("other") != F.col("least"))
    return moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionAll(
        least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    )


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node``, ``component``: the least node that each linked node reaches.

    Nodes are integers; nodes without a link to another node are absent.  Each step shrinks
    the table to at most one row per link and is written to the shared folder, so the number
    of steps grows with the logarithm of a component's size and a lost executor costs one step.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    links = links.where(F.col(left) != F.col(right)).select(high.alias("high"), low.alias("low")).distinct()
    links, before = store(links, "links"), None
    while (now := _mark(links)) != before:
        before = now
        links = store(_small_star(_large_star(links).distinct()).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
