"""Questions about bronze and silver: repeats, syndication, edits, daily and per-label counts.

Silver here is the keep-first view of bronze (smallest id per exact
``(titulo, data_publicacao)``, NULL equal to NULL).  Every job is a chain of
two-phase aggregates and key-partitioned windows; where a hot key could hold a
large share of rows, rows are first reduced per ``(key, run_id)`` or per
``(key, value)`` so a window or a distinct never holds more than one row per
run or per value of that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manchete.functions.text import fold_name
from manchete.operators import terms
from manchete.plans.layers import bronze, silver, term_rules
from manchete.schemas import ARTICLE_KEY, DEFAULT_CONTENT
from manchete.session import configure, read_table

# A body the feed cut short ends like "… [+1234 chars]".
TRUNCATED_BODY = r"\[\+[0-9]+ chars\]\z"

# log2 of the register count of the distinct-count sketches (HLL): about 0.8% error.
SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A publisher is heavy when it carries at least this share of bronze rows.
HEAVY_SHARE = 0.01


def _labelled_silver(spark: SparkSession, folder: str) -> DataFrame:
    s = silver(spark, folder).select("id", "titulo", "fonte", "data_publicacao")
    labelled = terms.classify_first_match(s, term_rules(spark, folder))
    return labelled.where(F.col("termo").isNotNull())


def _both_set() -> F.Column:
    return F.col("titulo").isNotNull() & F.col("data_publicacao").isNotNull()


def duplicate_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher: bronze rows, distinct article keys among them, and the repeated share."""
    per_key = bronze(spark, folder).groupBy("fonte", *ARTICLE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.groupBy("fonte").agg(
        F.sum("rows").alias("bronze_rows"), F.count(F.lit(1)).alias("distinct_keys")
    ).withColumn("repeat_share", 1 - F.col("distinct_keys") / F.col("bronze_rows"))


def syndicated_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by two or more publishers, with the first row's id and publisher.

    Rows are first reduced to one per ``(key, fonte)`` so a key repeated many
    times by one publisher adds one row per publisher to the final aggregate.
    """
    b = bronze(spark, folder).where(_both_set())
    per_source = b.groupBy(*ARTICLE_KEY, "fonte").agg(F.min_by(F.struct("id", "fonte"), "id").alias("first"))
    return (
        per_source.groupBy(*ARTICLE_KEY)
        .agg(F.count("fonte").alias("n_sources"), F.min("first").alias("first"))
        .where(F.col("n_sources") >= 2)
        .select(*ARTICLE_KEY, "n_sources", F.col("first.id").alias("first_id"), F.col("first.fonte").alias("first_fonte"))
    )


def edited_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose rows carry two or more distinct bodies (NULL is one value)."""
    b = bronze(spark, folder).where(_both_set())
    # Bodies run to ~100 kB: versions are told apart by SHA-256 digest, so only
    # 32 bytes per version cross the shuffle.  NULL stays one value of its own.
    per_body = b.groupBy(*ARTICLE_KEY, F.sha2("conteudo_completo", 256).alias("h")).agg(
        F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    return (
        per_body.groupBy(*ARTICLE_KEY)
        .agg(F.count(F.lit(1)).alias("n_versions"), F.min("lo").alias("first_id"), F.max("hi").alias("last_id"))
        .where(F.col("n_versions") >= 2)
    )


def title_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose titles fold to the same text at the same time."""
    s = silver(spark, folder).where(_both_set()).select("id", "titulo", "data_publicacao")
    return (
        s.withColumn("norm_title", fold_name(F.col("titulo")))
        .groupBy("norm_title", "data_publicacao")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"))
        .where(F.col("n_rows") >= 2)
    )


def article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each article's body in the order seen: a stretch of sightings with the same body."""
    rows = bronze(spark, folder).dropna(subset=ARTICLE_KEY).select(*ARTICLE_KEY, "id", "conteudo_completo")
    by_id, by_version = (Window.partitionBy(*ARTICLE_KEY).orderBy(c) for c in ("id", "version"))
    # A struct tells a missing body from no earlier sighting.
    before = F.lag(F.struct("conteudo_completo")).over(by_id)
    changed = before.isNull() | ~before["conteudo_completo"].eqNullSafe(F.col("conteudo_completo"))
    versions = rows.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(by_id))
    found = versions.groupBy(*ARTICLE_KEY, "version").agg(
        F.min_by("conteudo_completo", "id").alias("conteudo_completo"), F.min("id").alias("first_id"), F.count(F.lit(1)).alias("sightings")
    )
    return found.select(
        *ARTICLE_KEY, F.col("version").cast("int"), "conteudo_completo", "first_id", "sightings",
        F.lead("first_id").over(by_version).alias("replaced_by_id"),
    )


def daily_articles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles per publication day and publisher."""
    s = silver(spark, folder).where(F.col("data_publicacao").isNotNull())
    return s.groupBy(F.to_date("data_publicacao").alias("day"), "fonte").agg(F.count(F.lit(1)).alias("n"))


def term_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles per publication day and first-matching label."""
    s = _labelled_silver(spark, folder).where(F.col("data_publicacao").isNotNull())
    return s.groupBy(F.to_date("data_publicacao").alias("day"), "termo").agg(F.count(F.lit(1)).alias("n"))


def source_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles per publisher and label."""
    return _labelled_silver(spark, folder).groupBy("fonte", "termo").agg(F.count(F.lit(1)).alias("n"))


def top_sources_per_term(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per label, the ``k`` publishers with most distinct articles (ties by name).

    The window runs over one row per (label, publisher), and Catalyst puts a
    partial ``WindowGroupLimit`` before its shuffle.
    """
    counts = (
        _labelled_silver(spark, folder)
        .where(F.col("fonte").isNotNull())
        .groupBy("termo", "fonte")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("termo").orderBy(F.desc("n"), F.asc("fonte"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("termo", F.col("rank").cast("int"), "fonte", "n")
    )


def content_availability_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher of silver: articles, default-text bodies, missing bodies and cut-off bodies."""
    body = F.col("conteudo_completo")
    return silver(spark, folder).groupBy("fonte").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(body == F.lit(DEFAULT_CONTENT)).alias("n_default"),
        F.count_if(body.isNull()).alias("n_null"),
        F.count_if(body.rlike(TRUNCATED_BODY)).alias("n_truncated"),
    )


def source_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher: first and last run, number of runs and bronze rows."""
    per_run = bronze(spark, folder).groupBy("fonte", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_run.groupBy("fonte").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows").alias("bronze_rows"),
    )


def publisher_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Folded publisher names written in two or more raw ways, with their rows.

    Raw names are counted first, so the Unicode folding runs once per distinct
    name rather than once per row.
    """
    raw = bronze(spark, folder).where(F.col("fonte").isNotNull()).groupBy("fonte").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        raw.withColumn("norm", fold_name(F.col("fonte")))
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def distinct_estimate(c: F.Column) -> F.Column:
    """Aggregate: estimated distinct non-null values of ``c`` from one HLL sketch per group.

    The sketch keeps small sets as exact coupon lists, so counts up to a few
    hundred are exact; beyond that the relative error is about 0.8%.  Each
    task sends one sketch per group; no value is shuffled.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("long")


def approx_distinct_articles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher: estimated distinct dated, titled articles; exact row count."""
    key = F.when(_both_set(), F.xxhash64(*ARTICLE_KEY))
    return bronze(spark, folder).groupBy("fonte").agg(
        distinct_estimate(key).alias("approx_articles"),
        F.count(F.lit(1)).alias("bronze_rows"),
    )


def approx_daily_unique_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per publication day: estimated distinct titles."""
    b = bronze(spark, folder).where(F.col("data_publicacao").isNotNull())
    return b.groupBy(F.to_date("data_publicacao").alias("day")).agg(
        distinct_estimate(F.col("titulo")).alias("approx_titles")
    )


def approx_body_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus language: body count and approximate 50th, 90th and 99th length percentiles."""
    corpus = read_table(configure(spark), folder, "search_corpus").where(F.col("conteudo_completo").isNotNull())
    q = F.percentile_approx(F.char_length("conteudo_completo"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return corpus.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "lang", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_publishers(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Publishers with at least ``share`` of bronze rows, and their row counts, from one scan.

    A partial count per publisher per task and one merge: memory is one counter per distinct publisher,
    and the counts are exact, so no publisher below the share can slip in.
    """
    counts = bronze(spark, folder).groupBy("fonte").agg(F.count(F.lit(1)).alias("est_rows"))
    # One narrow row per publisher.
    total = F.sum("est_rows").over(Window.partitionBy(F.lit(0)))
    heavy = counts.withColumn("total", total).where(F.col("fonte").isNotNull() & (F.col("est_rows") >= F.col("total") * share))
    return heavy.select("fonte", "est_rows")
