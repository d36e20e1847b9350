"""Keyword search and BM25 ranking over an article corpus.

A document's text is ``titulo``, ``descricao`` and ``conteudo_completo`` joined
by a space; tokens are the maximal runs of Unicode letters or digits of the
lowercased text.  A hit holds every distinct query token.  Scores are BM25
(Robertson and Zaragoza, 2009) with ``k1 = 1.2``, ``b = 0.75`` and the
``ln(1 + …)`` form of the inverse document frequency, rounded to six decimals.

Two plans:

* one phrase: each document is tested in place (``array_except`` / per-token
  ``filter`` counts), corpus statistics come from one aggregate, and the top
  ``k`` is a ``TakeOrderedAndProject``; nothing but the top rows is shuffled;
* many phrases (a log of requests): an inverted index.  Document tokens are
  exploded, cut to the tokens some request asks for (a semi join), counted per
  (document, token), and joined to the request tokens on ``(scope, token)``.
  A token common to a large share of documents is a skewed join key; adaptive
  execution splits it.  Per request, the top ``k`` uses a partial
  ``WindowGroupLimit`` before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manchete.functions.text import document_text, tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
# Scope key of a request with no language: the whole corpus.
ALL_LANGUAGES = "*"


def doc_tokens() -> Column:
    return tokens(document_text("titulo", "descricao", "conteudo_completo"))


def query_tokens(spark: SparkSession, q: str) -> list[str]:
    """Distinct tokens of one phrase, in first-seen order; a phrase with none is an error."""
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(q))).alias("t")).first()
    found = list(row.t or [])
    if not found:
        raise ValueError(f"search phrase {q!r} has no tokens")
    return found


def holds_all(doc: Column, wanted: list[str]) -> Column:
    return F.size(F.array_except(F.array(*[F.lit(t) for t in wanted]), doc)) == 0


def in_language(corpus: DataFrame, language: str | None) -> DataFrame:
    """Rows whose ``lang`` equals ``language`` exactly; all rows when it is None."""
    return corpus if language is None else corpus.where(F.col("lang") == F.lit(language))


def search(corpus: DataFrame, q: str) -> DataFrame:
    """Rows whose tokens include every token of ``q``."""
    wanted = query_tokens(corpus.sparkSession, q)
    return corpus.where(holds_all(doc_tokens(), wanted))


def _term_score(idf: Column, tf: Column, length: Column, avglen: Column) -> Column:
    norm = tf + K1 * (1 - B + B * length / avglen)
    return idf * tf * (K1 + 1) / norm


def _idf(n: Column, df: Column) -> Column:
    return F.log(1 + (n - df + 0.5) / (df + 0.5))


def relevance_top_k(corpus: DataFrame, q: str, k: int) -> DataFrame:
    """``(rank, id, score)`` of the ``k`` best hits of ``q`` in ``corpus``."""
    wanted = query_tokens(corpus.sparkSession, q)
    toks = doc_tokens()
    tf_cols = [_count_of(toks, t).alias(f"tf{i}") for i, t in enumerate(wanted)]
    docs = corpus.select("id", F.size(toks).alias("len"), *tf_cols)
    stats = docs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("len").alias("avglen"),
        *[F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(len(wanted))],
    ).withColumn("__k", F.lit(1))
    hits = docs.where(_all_positive([f"tf{i}" for i in range(len(wanted))]))
    # stats is exactly one row: joined on a constant key it is broadcast.
    scored = hits.withColumn("__k", F.lit(1)).join(F.broadcast(stats), "__k")
    score = sum(
        (_term_score(_idf(F.col("n"), F.col(f"df{i}")), F.col(f"tf{i}"), F.col("len"), F.col("avglen"))
         for i in range(len(wanted))),
        F.lit(0.0),
    )
    ranked = scored.select("id", F.round(score, SCORE_DECIMALS).alias("score"))
    order = [F.desc("score"), F.asc("id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "score")


def _count_of(toks: Column, token: str) -> Column:
    """Occurrences of ``token`` in a token array."""
    return F.size(F.filter(toks, lambda x: x == F.lit(token)))


def _all_positive(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return cond


def request_queries(requests: DataFrame) -> DataFrame:
    """Per request: ``scope`` (``=lang`` or all), distinct query tokens and a query key ``qkey``.

    Requests with the same tokens and scope share a key, so each distinct
    query is evaluated once.
    """
    qt = F.array_sort(F.array_distinct(tokens(F.col("q"))))
    scope = F.when(F.col("language").isNull(), F.lit(ALL_LANGUAGES)).otherwise(F.concat(F.lit("="), "language"))
    return requests.select("request_id", scope.alias("scope"), qt.alias("qtokens")).withColumn(
        "qkey", F.concat_ws("\u0001", "scope", F.array_join("qtokens", "\u0001"))
    )


def scored_hits(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """``(qkey, id, score)`` for every hit of every distinct query with at least one token."""
    distinct_q = queries.where(F.size("qtokens") > 0).select("qkey", "scope", "qtokens").distinct()
    q_terms = distinct_q.select(
        "qkey", "scope", F.size("qtokens").alias("nq"), F.explode("qtokens").alias("token")
    )
    wanted = q_terms.select("scope", "token").distinct()

    docs = corpus.select("id", "lang", doc_tokens().alias("toks")).select(
        "id", "lang", F.size("toks").alias("len"), "toks"
    )
    doc_scopes = F.when(F.col("lang").isNull(), F.array(F.lit(ALL_LANGUAGES))).otherwise(
        F.array(F.concat(F.lit("="), "lang"), F.lit(ALL_LANGUAGES))
    )
    # Corpus size and mean length per scope, from one aggregate per language.
    per_lang = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum("len").alias("total_len"))
    stats = (
        per_lang.select(F.explode(doc_scopes).alias("scope"), "n", "total_len")
        .groupBy("scope")
        .agg(F.sum("n").alias("n"), (F.sum("total_len") / F.sum("n")).alias("avglen"))
    )
    postings = (
        docs.select("id", "len", F.explode(doc_scopes).alias("scope"), F.explode("toks").alias("token"))
        .join(wanted, ["scope", "token"], "left_semi")
        .groupBy("scope", "token", "id", "len")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    df = postings.groupBy("scope", "token").agg(F.count(F.lit(1)).alias("df"))
    term = (
        q_terms.join(df, ["scope", "token"])
        .join(stats, "scope")
        .join(postings, ["scope", "token"])
        .select(
            "qkey", "nq", "id",
            _term_score(_idf(F.col("n"), F.col("df")), F.col("tf"), F.col("len"), F.col("avglen")).alias("s"),
        )
    )
    per_doc = term.groupBy("qkey", "nq", "id").agg(F.count(F.lit(1)).alias("matched"), F.sum("s").alias("score"))
    return per_doc.where(F.col("matched") == F.col("nq")).select(
        "qkey", "id", F.round("score", SCORE_DECIMALS).alias("score")
    )


def hits_per_request(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, n_hits)``; NULL when the phrase has no tokens."""
    queries = request_queries(requests)
    counts = scored_hits(corpus, queries).groupBy("qkey").agg(F.count(F.lit(1)).alias("n_hits"))
    return queries.join(counts, "qkey", "left").select(
        "request_id",
        F.when(F.size("qtokens") > 0, F.coalesce(F.col("n_hits"), F.lit(0))).cast("long").alias("n_hits"),
    )


def top_hits_per_request(corpus: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    """``(request_id, rank, id, score)``: the ``k`` best hits of every request."""
    queries = request_queries(requests)
    w = Window.partitionBy("qkey").orderBy(F.desc("score"), F.asc("id"))
    top = (
        scored_hits(corpus, queries)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return queries.select("request_id", "qkey").join(top, "qkey").select(
        "request_id", F.col("rank").cast("int"), "id", "score"
    )
