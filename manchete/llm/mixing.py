"""Mix sources to target weights by Pareto order sampling.

A source's target is met with whole copies of each document first.  The rest is a sample of
fixed size: documents are ranked by random odds over inclusion odds, and the lowest ranks are
taken until the source's words are spent.  A document that no longer fits is passed over, and the
later ones fill the gap.  Where this happens is found from sums over narrow ranges of the rank, so
no source is ever sorted as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.llm.storage import store

MAX_COPIES = 3
_RANGES = 1 << 14


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))


def source_targets(sources: DataFrame) -> DataFrame:
    """Share the words of all sources by weight, with no target above MAX_COPIES times its source.

    ``sources`` has one row per source: ``source``, ``source_size``, ``weight``.  What a full
    source can't take is reshared by weight: every other target is ``level * weight`` with one
    level for all, which follows from running sums over the sources in the order they fill up.
    """
    full = F.col("source_size") * F.lit(float(MAX_COPIES))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    levels = sources.withColumn("level", spread / F.sum("weight").over(rest))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= full, F.struct(full / F.col("weight"), "level"))).over(everything)
    target = F.least(full, F.coalesce(open_level["level"], F.lit(0.0)) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def _rank(copies: Column, random: Column) -> Column:
    """Random odds over the inclusion odds of the share of a copy beyond whole ones, mapped to 0..1."""
    share = copies - F.floor(copies)
    return (random * (1 - share)) / (random * (1 - share) + (1 - random) * share)


def _random(seed: int) -> Column:
    return (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _expected(preference: str | None) -> Column:
    """Copies expected of a document: its source's target over size, in proportion to its preference."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return ratio if preference is None else F.least(F.lit(float(MAX_COPIES)), ratio * F.col(preference) * F.col("scale"))


def _fill(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take each source's documents by rank from ``over`` on, up to the first that would overshoot its ``gap``.

    Documents larger than the gap are left out.  Returns, for sources where any fits, ``its_source``,
    ``over``, ``until`` (the rank of the first that overshoots; 2 if none does), ``largest`` (the gap so
    far) and ``gap`` (what remains).
    """
    own, place = Window.partitionBy("source"), F.floor(F.col("rank") * _RANGES)
    fitting = ranked.join(gaps, F.expr("source <=> its_source")).where("rank > over AND size <= gap").drop("its_source")
    ranges = fitting.groupBy("source", place.alias("range")).agg(F.sum("size").alias("words"), F.max("gap").alias("gap"))
    before = F.sum("words").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    last = ranges.withColumn("before", before).where("before <= gap").groupBy(F.col("source").alias("its_source"))
    last = last.agg(F.max(F.struct("range", "before")).alias("last")).select("its_source", "last.*")
    edge = fitting.join(last, F.expr("source <=> its_source") & (place == F.col("range")))
    edge = edge.withColumn("after", F.col("before") + F.sum("size").over(own.orderBy("rank")))
    fits = F.col("after") <= F.col("gap")
    spent = F.coalesce(F.max(F.when(fits, F.col("after"))), F.max("before"))
    return edge.groupBy(F.col("source").alias("its_source")).agg(
        F.max("over").alias("over"), F.coalesce(F.min(F.when(~fits, F.col("rank"))), F.lit(2.0)).alias("until"),
        F.max("gap").alias("largest"), (F.max("gap") - spent).alias("gap"),
    )


def _sampled(rank: Column) -> Column:
    """Whether a document lies in one of its source's ``spans`` of ranks and is small enough for it."""
    inside = lambda span: (rank > span["over"]) & (rank < span["until"]) & (F.col("size") <= span["largest"])
    return F.coalesce(F.exists("spans", inside), F.lit(False))


def plan_mix(sizes: DataFrame, weigh=repeating_weights, preference: str | None = None, seed: int = 0) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``spans`` (the ranks that the sample takes, and the
    largest size in each) and ``closing`` (the rank of one more document that brings it nearer to its target).

    ``sizes`` has ``doc_id``, ``source``, ``size`` and the ``preference`` column, if one is named
    (positive; its documents are taken in proportion to it, up to MAX_COPIES).  ``weigh`` adds the
    column ``weight`` to the table of sources.
    """
    liked = F.sum(F.col("size") * (F.col(preference) if preference else F.lit(1.0)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), liked.alias("liked"))
    sources = store(source_targets(weigh(sources)).withColumn("scale", F.col("source_size") / F.col("liked")).drop("liked"), "sources")
    chosen = F.expr("source <=> its_source")
    keyed = sources.withColumnRenamed("source", "its_source")
    ranked = sizes.join(keyed, chosen).withColumn("copies", _expected(preference))
    ranked = ranked.select("source", "target", "size", F.floor("copies").alias("whole"), _rank(F.col("copies"), _random(seed)).alias("rank"))
    budget = F.max("target") - F.sum(F.col("size") * F.col("whole"))
    budgets = store(ranked.groupBy(F.col("source").alias("its_source")).agg(budget.alias("gap")), "budgets")
    # A rank of 1 has no share of a copy left to draw.
    ranked = ranked.where("rank < 1").select("source", "size", "rank")
    gaps, filled = budgets.withColumn("over", F.lit(-1.0)), []
    while not filled or not gaps.isEmpty():
        filled.append(store(_fill(ranked, gaps), "filled"))
        gaps = filled[-1].where("until < 2 AND gap >= 1").select("its_source", F.col("until").alias("over"), "gap")
    spans = reduce(DataFrame.unionAll, filled).groupBy(F.col("its_source").alias("source")).agg(
        F.collect_list(F.struct("over", "until", "largest")).alias("spans"), F.min("gap").alias("left")
    )
    cuts = budgets.join(spans, chosen, "left").select("its_source", "spans", F.coalesce("left", "gap").alias("gap"))
    # Every document left is larger than the gap; the one that overshoots least may still come nearer.
    misfit = F.abs(F.col("size") - F.col("gap"))
    closing = ranked.join(cuts, chosen).where(~_sampled(F.col("rank")) & (misfit < F.col("gap"))).groupBy("its_source")
    closing = closing.agg(F.min(F.struct(misfit, "rank")).getField("rank").alias("closing")).withColumnRenamed("its_source", "source")
    cuts = cuts.join(closing, chosen, "left").select("its_source", "spans", "closing")
    return store(sources.join(cuts, chosen, "left").drop("its_source"), "mix")


def add_copies(docs: DataFrame, plan: DataFrame, preference: str | None = None, seed: int = 0) -> DataFrame:
    """Add ``copies`` (0 to MAX_COPIES), ``source_size`` and ``target`` to each document of a planned mix."""
    plan = plan.withColumnRenamed("source", "its_source")
    copies = _expected(preference)
    rank = _rank(copies, _random(seed))
    chosen = (_sampled(rank) | F.coalesce(rank == F.col("closing"), F.lit(False))) & (copies > F.floor(copies))
    joined = docs.join(plan, F.expr("source <=> its_source"))
    return joined.withColumn("copies", F.floor(copies) + F.coalesce(chosen, F.lit(False)).cast("long")).drop(
        "its_source", "weight", "scale", "spans", "closing"
    )


def mix_sources(docs: DataFrame, weigh=repeating_weights) -> DataFrame:
    """How many words a mix takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns one row per input row: ``doc_id``,
    ``size`` (words of the text; 0 for null), ``source_size``, ``target`` (both of its source) and
    ``taken`` (``size`` times its copies).  Null is a source of its own, the last in order.  The
    draw depends on doc_id alone, so reruns agree and repeated rows share one fate.
    """
    sizes = store(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    mixed = add_copies(sizes, plan_mix(sizes, weigh))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
