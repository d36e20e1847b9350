"""Ingest jobs over landed search responses: bronze, rejects and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.text import fold_name
from manchete.operators import ingest
from manchete.session import configure, new_work_dir, read_table, stored
from manchete.sources.tables import LayerStore

# An article is late when published more than this many days before its fetch.
LATE_AFTER_DAYS = 30


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "feed_responses")


def explode_feed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per element of every usable articles list, before validation."""
    return ingest.raw_elements(responses(spark, folder))


def ingest_feed_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed article, write bronze and rejects, read bronze back."""
    rows = stored(ingest.elements(responses(spark, folder)), "elements")
    store = LayerStore(spark, new_work_dir(spark, "ingest"))
    store.publish(bronze=ingest.bronze_rows(ingest.number(rows)), rejects=ingest.rejects(rows))
    return store.read("bronze")


def strict_ingest_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load only runs without any bad response or article; per run, what was written or the first fault.

    Runs that fail still use up their ids, so bronze ids are those of the lenient ingest.
    """
    landed = responses(spark, folder)
    rows = stored(ingest.elements(landed), "elements")
    faults = ingest.first_faults(rows)
    store = LayerStore(spark, new_work_dir(spark, "strict"))
    sound = ingest.bronze_rows(ingest.number(rows)).join(faults.select("run_id"), "run_id", "left_anti")
    store.publish(bronze=sound)
    written = store.read("bronze").groupBy("run_id").agg(F.count(F.lit(1)).alias("articles"))
    runs = landed.select("run_id").distinct()
    return runs.join(faults, "run_id", "left").join(written, "run_id", "left").select(
        "run_id",
        F.col("reason").isNull().alias("loaded"),
        F.coalesce("articles", F.lit(0)).alias("articles"),
        "response_id",
        "pos",
        "reason",
    )


def quarantine_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejects table (bad responses and rejected articles) and read it back."""
    store = LayerStore(configure(spark), new_work_dir(spark, "rejects"))
    store.publish(rejects=ingest.rejects(ingest.elements(responses(spark, folder))))
    return store.read("rejects").select("response_id", "pos", "reason", "raw")


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per reason, and how many responses they come from."""
    return ingest.count_rejects(ingest.rejects(ingest.elements(responses(spark, folder))), "reason")


def response_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed response: parses, service status, list length and rejected elements."""
    return ingest.response_audit(responses(spark, folder)).select(
        "response_id", "http_status", "usable", "api_status", "n_articles", "n_rejected"
    )


def feed_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: responses, usable ones, articles offered, accepted and rejected."""
    audit = ingest.response_audit(responses(spark, folder))
    per_run = audit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("usable")).alias("usable"),
        F.coalesce(F.sum("n_articles"), F.lit(0)).cast("long").alias("articles"),
        F.coalesce(F.sum("n_rejected"), F.lit(0)).cast("long").alias("rejected"),
    )
    return per_run.select(
        "run_id",
        "responses",
        "usable",
        (F.col("responses") - F.col("usable")).alias("bad_responses"),
        "articles",
        (F.col("articles") - F.col("rejected")).alias("accepted"),
        "rejected",
    )


def late_articles_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accepted articles, those published over thirty days before their fetch, the oldest."""
    acc = ingest.elements(responses(spark, folder)).where(F.col("reason").isNull())
    fetched = F.col("fetched_at").cast("timestamp_ntz")
    late = F.col("data_publicacao") < fetched - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return acc.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.min("data_publicacao").alias("oldest"),
    )


def norm_query(q):
    """Search phrases compare in NFC, lowercased, trimmed, inner white space collapsed."""
    return fold_name(q)


def query_volume_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct runs per normalized search phrase."""
    req = read_table(configure(spark), folder, "search_requests")
    return (
        req.select(norm_query(F.col("q")).alias("norm_q"), "run_id")
        .groupBy("norm_q")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("run_id").alias("n_runs"))
    )


def response_yield_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalized phrase: requests, responses, usable responses and articles delivered.

    Responses are reduced to one narrow row per request before the join, so the
    bodies never cross the shuffle.
    """
    req = read_table(configure(spark), folder, "search_requests").select(
        "request_id", norm_query(F.col("q")).alias("norm_q")
    )
    per_request = (
        ingest.parse_responses(responses(spark, folder))
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count_if(F.col("usable")).alias("n_usable"),
            F.coalesce(F.sum("n_articles"), F.lit(0)).cast("long").alias("n_articles"),
        )
    )
    return (
        req.join(per_request, "request_id", "left")
        .groupBy("norm_q")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.coalesce(F.sum("n_responses"), F.lit(0)).cast("long").alias("n_responses"),
            F.coalesce(F.sum("n_usable"), F.lit(0)).cast("long").alias("n_usable"),
            F.coalesce(F.sum("n_articles"), F.lit(0)).cast("long").alias("n_articles"),
        )
    )
