"""Keep-first deduplication of bronze into silver, and the key audit.

Silver holds, per key (titulo, data_publicacao), the whole bronze row with the
smallest id.  ``row_number`` over the key with ``rn = 1`` lets Catalyst add a
partial ``WindowGroupLimit`` before the shuffle, so a hot key sends at most one
row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.schemas import ARTICLE_COLUMNS, ARTICLE_KEY


def row_number_by_key(
    rows: DataFrame, keys: Sequence[str] = tuple(ARTICLE_KEY), order: str | Sequence[str] = "id"
) -> DataFrame:
    """Number the copies of each key by ascending ``order``; NULL keys group together."""
    cols = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in cols])
    return rows.withColumn("rn", F.row_number().over(w))


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str] = tuple(ARTICLE_KEY), order: str | Sequence[str] = "id"
) -> DataFrame:
    """The whole earliest row per key; exact, case-sensitive match, NULL equal to NULL."""
    return row_number_by_key(rows, keys, order).where(F.col("rn") == 1).drop("rn")


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver as a view of bronze: the smallest-id row per article key."""
    return dedup_keep_first(bronze.select("id", *ARTICLE_COLUMNS))


def unique_key_violations(rows: DataFrame, keys: Sequence[str] = tuple(ARTICLE_KEY)) -> DataFrame:
    """Non-NULL keys that occur more than once, with their count ``n``.

    Counting is a two-phase hash aggregate, so a hot key costs one partial
    count per map task.  On silver the result must be empty.
    """
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
