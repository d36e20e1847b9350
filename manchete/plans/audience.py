"""Recipient and delivery jobs: who gets the digest, and what happened to each send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.operators import delivery, digest, recipients
from manchete.operators.dedup import silver_from_bronze
from manchete.plans.layers import bronze, silver
from manchete.plans.runs import null_safe_silver
from manchete.schemas import PARSE_MODE
from manchete.session import configure, new_work_dir, read_table
from manchete.sources.tables import LayerStore


def _recipients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "recipients")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "delivery_log")


def active_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Active chats after folding repeated and padded registrations."""
    return recipients.active_recipients(_recipients(spark, folder)).select(
        "chat_id", "registrations", "subscribed_at"
    )


def latest_run(rows: DataFrame) -> int:
    """The newest run in ``rows``; 0 before the first run, so that an empty table still gets its digest."""
    return rows.agg(F.max("run_id")).first()[0] or 0


def keyword_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active chats per normalized keyword."""
    return recipients.keyword_subscribers(_recipients(spark, folder))


def digest_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The current digest addressed to every active chat, written to the outbox of the latest run."""
    b = bronze(spark, folder)
    run_id = latest_run(b)
    text = digest.digest_text(silver_from_bronze(b))
    active = recipients.active_recipients(_recipients(spark, folder))
    out = digest.address(text, active, PARSE_MODE).withColumn("run_id", F.lit(run_id))
    store = LayerStore(spark, new_work_dir(spark, "outbox"))
    store.publish(outbox=out)
    return store.read("outbox").where(F.col("run_id") == run_id).select("chat_id", "text", "parse_mode")


def personalized_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per active chat, the digest of the newest five dated articles matching its keywords."""
    active = recipients.active_recipients(_recipients(spark, folder))
    return _written(spark, digest.personalized(silver(spark, folder), active), latest_run(bronze(spark, folder)))


def unseen_news_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per active chat, the digest of the newest five dated articles that no delivered digest showed it."""
    b = bronze(spark, folder)
    active = recipients.active_recipients(_recipients(spark, folder))
    delivered = _log(spark, folder).where(F.col("status_code") == delivery.STATUS_OK)
    return _written(spark, digest.unseen(null_safe_silver(b), active, delivered), latest_run(b))


def _written(spark: SparkSession, texts: DataFrame, run_id: int) -> DataFrame:
    """Texts per chat, written to the outbox of a run and read back."""
    out = texts.select("chat_id", "text", F.lit(PARSE_MODE).alias("parse_mode"), F.lit(run_id).alias("run_id"))
    store = LayerStore(spark, new_work_dir(spark, "outbox"))
    store.publish(outbox=out)
    return store.read("outbox").where(F.col("run_id") == run_id).select("chat_id", "text")


def delivery_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per sent message: attempts, latest status, delivered."""
    return delivery.latest_status(_log(spark, folder))


def undelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages no attempt delivered, with the latest error."""
    return delivery.undelivered(_log(spark, folder))


def delivery_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, chats and messages per status code."""
    return delivery.status_summary(_log(spark, folder))


def blocked_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Chats whose latest attempt was refused as forbidden."""
    return delivery.blocked_chats(_log(spark, folder))


def delivery_retry_stats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: first-try deliveries, deliveries after retries, failures."""
    return delivery.retry_stats_by_run(_log(spark, folder))


def duplicate_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once."""
    return delivery.duplicate_sends(_log(spark, folder))
