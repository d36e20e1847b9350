"""Bronze -> silver -> gold -> digest jobs over the stored bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.operators import dedup, digest, gold, terms
from manchete.schemas import ARTICLE_COLUMNS
from manchete.session import configure, new_work_dir, read_table
from manchete.sources import catalog
from manchete.sources.tables import LayerStore


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "news_bronze")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as a view: the smallest-id bronze row per (titulo, data_publicacao)."""
    return dedup.silver_from_bronze(bronze(spark, folder))


def term_rules(spark: SparkSession, folder: str) -> terms.TermRules:
    return terms.load_rules(read_table(spark, folder, "term_rules"))


def refine_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver for the latest bronze run, audit its key, return it."""
    b = bronze(spark, folder)
    run_id = b.agg(F.max("run_id")).first()[0]
    store = LayerStore(spark, new_work_dir(spark, "silver"))
    store.publish(silver=dedup.silver_from_bronze(b).withColumn("run_id", F.lit(run_id)))
    stored = store.read("silver")
    if dedup.unique_key_violations(stored).limit(1).count():
        raise AssertionError("silver holds a repeated non-null key")
    return stored.select("id", *ARTICLE_COLUMNS)


def gold_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher counts over silver, ranked, appended as a gold snapshot."""
    b = bronze(spark, folder)
    run_id = b.agg(F.max("run_id")).first()[0]
    counts = gold.count_by_source(dedup.silver_from_bronze(b))
    store = LayerStore(spark, new_work_dir(spark, "gold"))
    store.publish(gold_sources=counts.withColumn("run_id", F.lit(run_id)))
    snapshot = store.read("gold_sources").where(F.col("run_id") == run_id)
    return gold.rank_sources(snapshot.select("fonte", "qtd")).select(
        "fonte", "qtd", F.col("rank").cast("int")
    )


def gold_counts_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts over silver, appended as a gold snapshot."""
    b = bronze(spark, folder)
    run_id = b.agg(F.max("run_id")).first()[0]
    counts = gold.count_by_term(dedup.silver_from_bronze(b), term_rules(spark, folder))
    store = LayerStore(spark, new_work_dir(spark, "gold"))
    store.publish(gold_terms=counts.withColumn("run_id", F.lit(run_id)))
    return store.read("gold_terms").where(F.col("run_id") == run_id).select("termo", "qtd")


def gold_counts_by_term_whole_word(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts where the keyword must be a whole token of the title."""
    s = silver(spark, folder).select("id", "titulo").where(F.col("titulo").isNotNull())
    labelled = terms.classify_whole_word(s, term_rules(spark, folder))
    return labelled.where(F.col("termo").isNotNull()).groupBy("termo").agg(F.count(F.lit(1)).alias("qtd"))


def classify_titles_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver row with its first matching label (NULL if none)."""
    s = silver(spark, folder).select("id", "titulo")
    return terms.classify_first_match(s, term_rules(spark, folder)).select("id", "termo")


def bronze_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-null (titulo, data_publicacao) keys in bronze."""
    return dedup.unique_key_violations(bronze(spark, folder))


def latest_articles_nulls_first(spark: SparkSession, folder: str) -> DataFrame:
    """Newest five silver rows, undated rows first."""
    top = digest.latest_n(silver(spark, folder), 5, nulls_first=True, dated_only=False)
    return top.select(F.col("pos").cast("int"), "id", "titulo", "url", "data_publicacao")


def digest_items(spark: SparkSession, folder: str) -> DataFrame:
    """The newest five dated silver rows with the text each adds to the digest."""
    items = digest.digest_items(digest.latest_n(silver(spark, folder)))
    return items.select(F.col("pos").cast("int"), "id", "data_text", "item")


def latest_news_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown digest of the newest five dated silver rows; one row."""
    return digest.digest_text(silver(spark, folder))


def latest_news_digest_escaped(spark: SparkSession, folder: str) -> DataFrame:
    """The digest with Markdown characters in titles and links escaped; one row."""
    return digest.digest_text(silver(spark, folder), escape=True)


def sql_layer_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the layers as named tables for SQL users, load them where they are empty, and profile their columns.

    The tables' files lie under ``root``, by default a fresh folder.
    """
    b = bronze(spark, folder)
    catalog.create_tables(spark, root or new_work_dir(spark, "tables"))
    catalog.load_once(spark, "bronze.noticias_ai", b)
    catalog.load_once(spark, "silver.noticias_ai", dedup.silver_from_bronze(spark.table("bronze.noticias_ai")))
    stored = spark.table("silver.noticias_ai")
    catalog.load_once(spark, "gold.metricas", gold.count_by_source(stored))
    catalog.load_once(spark, "gold.termos", gold.count_by_term(stored, term_rules(spark, folder)))
    return catalog.profile(spark)
