"""Chat recipients: folding repeated registrations into one state per chat.

A recipient is a chat_id trimmed of white space; its state is its latest
registration (several rows on ties).  Both steps are plain aggregations: first
per (chat, subscribed_at), then per chat picking the latest with ``max_by``,
so a chat with many registrations costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.text import strip_space
from manchete.operators.substrings import substring_matches


def normalize_keyword(c):
    """Keywords compare trimmed and lowercased."""
    return strip_space(F.lower(c))


def recipient_states(recipients: DataFrame) -> DataFrame:
    """One row per recipient: registrations, latest subscribed_at, active, keywords.

    ``active`` is true when any latest row has active true (NULL is false);
    ``keywords`` is the distinct normalized keywords of the latest rows, empty
    and NULL ones dropped.
    """
    per_time = (
        recipients.withColumn("chat_id", strip_space(F.col("chat_id")))
        .withColumn(
            "kw",
            F.filter(
                F.transform(F.coalesce(F.col("keywords"), F.array().cast("array<string>")), normalize_keyword),
                lambda k: k.isNotNull() & (k != ""),
            ),
        )
        .groupBy("chat_id", "subscribed_at")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bool_or(F.coalesce(F.col("active"), F.lit(False))).alias("active"),
            F.array_distinct(F.flatten(F.collect_list("kw"))).alias("keywords"),
        )
    )
    return per_time.groupBy("chat_id").agg(
        F.sum("n").alias("registrations"),
        F.max("subscribed_at").alias("subscribed_at"),
        F.max_by(F.struct("active", "keywords"), "subscribed_at").alias("state"),
    ).select("chat_id", "registrations", "subscribed_at", "state.active", "state.keywords")


def active_recipients(recipients: DataFrame) -> DataFrame:
    """Recipients whose state is active."""
    return recipient_states(recipients).where(F.col("active"))


def keyword_subscribers(recipients: DataFrame) -> DataFrame:
    """Active recipients per followed keyword."""
    return (
        active_recipients(recipients)
        .select("chat_id", F.explode("keywords").alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("n_recipients"))
    )


def keyword_matches(
    articles: DataFrame, keywords: DataFrame, column: str = "titulo", keep: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Rows (``keep`` columns, keyword) where lower(``column``) holds the keyword as a substring.

    ``keywords`` is one row per distinct normalized, non-empty keyword.  Up to
    ``MAX_INLINE_KEYWORDS`` of them are matched inside codegen as a literal
    array; a larger set is matched exactly by an automaton, for which ``keep[0]`` must identify the article rows.
    """
    head = [r.keyword for r in keywords.limit(MAX_INLINE_KEYWORDS + 1).collect()]
    low = F.lower(F.col(column))
    if len(head) <= MAX_INLINE_KEYWORDS:
        if not head:
            found = F.array().cast("array<string>")
        else:
            found = F.filter(F.array(*[F.lit(k) for k in head]), lambda k: low.contains(k))
        return articles.select(*keep, F.explode(found).alias("keyword"))
    key = keep[0]
    pairs = substring_matches(articles.select(key, low.alias("__low")), key, "__low", keywords, "keyword")
    return articles.select(*keep).join(pairs, key)


# Recipient keyword sets up to this size are matched as a literal array.
MAX_INLINE_KEYWORDS = 1024
