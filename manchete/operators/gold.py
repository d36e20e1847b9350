"""Gold counts: articles per publisher and per keyword label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.operators.terms import TermRules, classify_first_match


def count_by_source(silver: DataFrame) -> DataFrame:
    """``COUNT(fonte)`` per publisher: the NULL publisher is a row with qtd 0.

    A two-phase hash aggregate: each map task sends one partial count per
    publisher, so a publisher holding a large share of rows does not skew the
    shuffle.
    """
    return silver.groupBy("fonte").agg(F.count("fonte").alias("qtd"))


def rank_sources(counts: DataFrame) -> DataFrame:
    """Rank publishers by count, largest first, ties by name (code point), NULL last.

    The input is one row per publisher, so the global ordering runs over an
    aggregate whose size is the number of publishers, not the number of
    articles.
    """
    w = Window.orderBy(F.desc("qtd"), F.asc_nulls_last("fonte"))
    return counts.withColumn("rank", F.row_number().over(w))


def count_by_term(silver: DataFrame, rules: TermRules) -> DataFrame:
    """Rows per first-matching label; unmatched and NULL titles drop out."""
    labelled = classify_first_match(silver.select("id", "titulo"), rules)
    return (
        labelled.where(F.col("termo").isNotNull())
        .groupBy("termo")
        .agg(F.count(F.lit(1)).alias("qtd"))
    )
