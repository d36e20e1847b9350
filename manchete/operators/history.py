"""What the per-run jobs leave behind after every run, computed in one pass over bronze.

The recurring jobs insert into silver run by run: at run ``r`` each article key
offers its smallest-id bronze row among runs ``<= r``, and the row is inserted
unless silver holds an equal key.  With ``nulls_equal=False`` (the behaviour of a
unique index) a key with a NULL part never matches, so it is inserted again at
every later run.  Replaying that loop run by run would rescan silver once per
run.  Instead each key is reduced to its sightings, one row per ``(key, run)``,
and every per-run table is derived from them with running sums over runs:

* a key with no NULL part is inserted once, at its first run;
* a key with a NULL part is inserted at every run from its first on, as the
  running-minimum row of its sightings so far, so its contribution to a count
  grows linearly between sightings.  A count after run ``t`` is then
  ``slope(t) * t + const(t)``, where ``slope`` and ``const`` are running sums
  of small per-run deltas.

Runs are numbered 0, 1, 2, … in ascending ``run_id``.  The run list is the one
input that is ordered as a whole; it holds one row per run, never articles.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from manchete.schemas import ARTICLE_KEY

# Runs per block of the running top-k; bounds the rows one task folds.
RUN_BLOCK = 1024


def run_index(bronze: DataFrame) -> DataFrame:
    """``(run_id, t)``: every run of bronze numbered from 0 in ascending order."""
    runs = bronze.select("run_id").distinct()
    return runs.withColumn("t", (F.row_number().over(Window.orderBy("run_id")) - 1).cast("long"))


def _null_part(keys: Sequence[str] = ARTICLE_KEY) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def sightings(bronze: DataFrame, runs: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per (key, run where the key occurs), with the current candidate row.

    ``rows`` counts the key's bronze rows in that run; ``cand`` is the
    smallest-id row over the key's runs so far (a struct of ``id`` and the
    ``columns`` asked for); ``t0`` is the key's first run, ``t_next`` the next
    run where it occurs (NULL after the last).  The window runs over at most
    one row per run per key, whatever the number of repeats.
    """
    cols = ["id", *columns]
    per_run = bronze.groupBy(*ARTICLE_KEY, "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(*cols)).alias("first"),
    )
    w = Window.partitionBy(*ARTICLE_KEY).orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_run.join(runs, "run_id")
        .withColumn("cand", F.min("first").over(upto))
        .withColumn("t0", F.min("t").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("t_next", F.lead("t").over(w))
        .withColumn("null_key", _null_part())
    )


def inserted_first(sight: DataFrame) -> DataFrame:
    """Keys at their first run: ``(t, null_key, cand)``."""
    return sight.where(F.col("t") == F.col("t0")).select("t", "null_key", "cand")


def growth(sight: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: keys inserted for the first time, NULL-key rows inserted, silver size after it."""
    firsts = inserted_first(sight).groupBy("t").agg(
        F.count_if(~F.col("null_key")).alias("new_keys"),
        F.count_if(F.col("null_key")).alias("new_null_keys"),
    )
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_run = (
        runs.join(firsts, "t", "left")
        .fillna(0, ["new_keys", "new_null_keys"])
        .withColumn("null_key_rows", F.sum("new_null_keys").over(w))
        .withColumn("inserted", F.col("new_keys") + F.col("null_key_rows"))
        .withColumn("silver_rows", F.sum("inserted").over(w))
    )
    return per_run.select("run_id", "t", "new_keys", "null_key_rows", "silver_rows")


def count_deltas(sight: DataFrame, group: Column) -> DataFrame:
    """Per-run changes ``(g, t, dslope, dconst)`` of the silver row count of each group value.

    ``group`` is evaluated on the candidate row ``cand``.  A key with no NULL
    part adds 1 at its first run.  A key with a NULL part adds one row per run
    while a candidate is current: from sighting ``t_i`` until ``t_next - 1`` the
    count of the candidate's group grows by ``t - t_i + 1``.
    """
    nonnull = sight.where((F.col("t") == F.col("t0")) & ~F.col("null_key")).select(
        group.alias("g"), "t", F.lit(0).cast("long").alias("dslope"), F.lit(1).cast("long").alias("dconst")
    )
    nulls = sight.where(F.col("null_key")).select(group.alias("g"), "t", "t_next")
    start = nulls.select("g", "t", F.lit(1).cast("long").alias("dslope"), (1 - F.col("t")).alias("dconst"))
    stop = nulls.where(F.col("t_next").isNotNull()).select(
        "g", F.col("t_next").alias("t"), F.lit(-1).cast("long").alias("dslope"), (F.col("t_next") - 1).alias("dconst")
    )
    return (
        nonnull.unionByName(start)
        .unionByName(stop)
        .groupBy("g", "t")
        .agg(F.sum("dslope").alias("dslope"), F.sum("dconst").alias("dconst"), F.count(F.lit(1)).alias("events"))
    )


def count_snapshots(deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, g, qtd)`` after every run, for each group value present in silver by then.

    The running sums are taken over the changes alone.  Each change then gives the rows of
    all runs up to the next one, so the many snapshot rows are neither sorted nor moved.
    """
    order = Window.partitionBy("g").orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = deltas.select(
        "g", "t", F.sum("dslope").over(so_far).alias("slope"), F.sum("dconst").over(so_far).alias("const"),
        (F.lead("t").over(order) - 1).alias("until"), F.lit(1).alias("__k"),
    )
    # last_t is one row; joined on a constant key it is broadcast, not shuffled.
    last_t = runs.agg(F.max("t").alias("last_t")).withColumn("__k", F.lit(1))
    filled = spans.join(F.broadcast(last_t), "__k").select(
        "g", "slope", "const", F.explode(F.sequence("t", F.coalesce("until", "last_t"))).alias("t")
    )
    # One narrow row per run.
    return filled.join(F.broadcast(runs), "t").select("run_id", "g", (F.col("slope") * F.col("t") + F.col("const")).alias("qtd"))


# Times are microseconds here: pandas has no dates beyond 2262.
TOPK_ITEM = StructType(
    [
        StructField("t", LongType()),
        StructField("id", LongType()),
        StructField("titulo", StringType()),
        StructField("url", StringType()),
        StructField("data_publicacao", LongType()),
    ]
)

TOPK_OUT = StructType(
    [
        StructField("t", LongType()),
        StructField("pos", IntegerType()),
        StructField("id", LongType()),
        StructField("titulo", StringType()),
        StructField("url", StringType()),
        StructField("data_publicacao", LongType()),
    ]
)


def dated_inserts(sight: DataFrame, k: int) -> DataFrame:
    """Dated silver inserts that can reach a top ``k``, as ``(t, id, titulo, url, data_publicacao)``.

    A key with no NULL part: its row at its first run.  A dated key with a
    NULL title is inserted again every run; within one candidate's span only
    its first ``k`` copies can matter (later copies tie with them), so at most
    ``k`` copies per span are emitted.
    """
    c = F.col("cand")
    payload = [c["id"].alias("id"), c["titulo"].alias("titulo"), c["url"].alias("url"),
               c["data_publicacao"].alias("data_publicacao")]
    dated = sight.where(c["data_publicacao"].isNotNull())
    once = dated.where((F.col("t") == F.col("t0")) & ~F.col("null_key")).select("t", *payload)
    span_end = F.coalesce(F.col("t_next") - 1, F.col("t") + (k - 1))
    copies = dated.where(F.col("null_key")).select(
        F.explode(F.sequence("t", F.least(span_end, F.col("t") + (k - 1)))).alias("t"), *payload
    )
    return once.unionByName(copies)


def _blank(field: StructField) -> Column:
    """Filler for rows that are not articles; a NULL would turn pandas integers into inexact floats."""
    empty = F.lit(0) if field.dataType == LongType() else F.lit(None)
    return empty.cast(field.dataType).alias(field.name)


def _fold(k: int):
    def fold(key, pdf: pd.DataFrame) -> pd.DataFrame:
        runs = pdf[pdf["kind"] == 0]["t"].sort_values().tolist()
        seed = pdf[pdf["kind"] == 1]
        items = pdf[pdf["kind"] == 2].sort_values("t")
        top = list(seed[["data_publicacao", "id", "titulo", "url"]].itertuples(index=False, name=None))
        by_t = {t: list(g[["data_publicacao", "id", "titulo", "url"]].itertuples(index=False, name=None))
                for t, g in items.groupby("t")}
        out = []
        for t in runs:
            if t in by_t:
                top = sorted(top + by_t[t], key=lambda r: (-r[0], r[1]))[:k]
            out.extend((t, i + 1, r[1], r[2], r[3], r[0]) for i, r in enumerate(top))
        return pd.DataFrame(out, columns=["t", "pos", "id", "titulo", "url", "data_publicacao"])

    return fold


def running_top_k(items: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """After every run, the ``k`` newest items inserted so far (time desc, id asc), with ``pos``.

    Only a run's own top ``k`` inserts can ever enter the running top ``k``, so
    each run is first cut to ``k`` items (a partial ``WindowGroupLimit``).
    Runs are then cut into blocks of ``RUN_BLOCK``: the top ``k`` of every block
    is folded in one small task to give each block the top ``k`` of all earlier
    blocks, and each block is then folded in its own task, seeded with that.
    No task holds more than ``k`` rows per run of one block.
    """
    order = [F.desc("data_publicacao"), F.asc("id")]
    items = items.withColumn("data_publicacao", F.unix_micros(F.col("data_publicacao").cast("timestamp")))
    per_run = items.withColumn("rn", F.row_number().over(Window.partitionBy("t").orderBy(*order))).where(
        F.col("rn") <= k
    ).drop("rn").withColumn("block", F.floor(F.col("t") / RUN_BLOCK))
    block_top = per_run.withColumn(
        "rn", F.row_number().over(Window.partitionBy("block").orderBy(*order))
    ).where(F.col("rn") <= k).drop("rn")

    fields = ["kind", "t", "id", "titulo", "url", "data_publicacao"]
    schema = "kind int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPK_ITEM.fields)
    blocks = runs.select(F.floor(F.col("t") / RUN_BLOCK).alias("block")).distinct()
    # Fold over blocks: the state after block b seeds block b + 1.
    block_runs = blocks.select(F.lit(0).alias("kind"), F.col("block").alias("t"), *[
        _blank(f) for f in TOPK_ITEM.fields[1:]
    ])
    block_items = block_top.select(F.lit(2).alias("kind"), F.col("block").alias("t"), "id", "titulo", "url",
                                   "data_publicacao")
    after_block = block_runs.unionByName(block_items).select(*fields).withColumn("__g", F.lit(0)).groupBy(
        "__g").applyInPandas(lambda key, pdf: _fold(k)(key, pdf.drop(columns="__g")), TOPK_OUT)
    seeds = after_block.select(
        F.lit(1).alias("kind"), (F.col("t") + 1).alias("block"), F.lit(-1).cast("long").alias("t"),
        "id", "titulo", "url", "data_publicacao",
    )
    run_rows = runs.select(
        F.lit(0).alias("kind"), F.floor(F.col("t") / RUN_BLOCK).alias("block"), "t",
        *[_blank(f) for f in TOPK_ITEM.fields[1:]],
    )
    item_rows = per_run.select(F.lit(2).alias("kind"), "block", "t", "id", "titulo", "url", "data_publicacao")
    unioned = run_rows.unionByName(item_rows).unionByName(seeds)
    top = unioned.groupBy("block").applyInPandas(lambda key, pdf: _fold(k)(key, pdf.drop(columns="block")), TOPK_OUT)
    return top.withColumn("data_publicacao", F.timestamp_micros("data_publicacao").cast("timestamp_ntz"))
