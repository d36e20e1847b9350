"""Search jobs: the feed's keyword search and ranking, rebuilt over the stored corpus and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manchete.operators import search
from manchete.plans.layers import silver
from manchete.schemas import DEFAULT_LANGUAGE, DEFAULT_QUERY
from manchete.session import configure, read_table

# How many ranked hits a search returns.
DEFAULT_TOP_K = 10


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "search_corpus")


def search_articles(
    spark: SparkSession, folder: str, q: str = DEFAULT_QUERY, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Ids of the corpus rows in ``language`` holding every token of ``q``."""
    return search.search(search.in_language(corpus(spark, folder), language), q).select("id")


def relevance_top_k(
    spark: SparkSession, folder: str, q: str = DEFAULT_QUERY, language: str = DEFAULT_LANGUAGE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """The ``k`` best BM25 hits of ``q`` in ``language``: ``(rank, id, score)``."""
    return search.relevance_top_k(search.in_language(corpus(spark, folder), language), q, k)


def search_silver_articles(spark: SparkSession, folder: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Ids of the silver articles holding every token of ``q``."""
    return search.search(silver(spark, folder), q).select("id")


def search_hits_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged search request: how many corpus rows its phrase and language return."""
    req = read_table(configure(spark), folder, "search_requests")
    return search.hits_per_request(corpus(spark, folder), req)


def top_hits_per_request(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per logged search request: its ``k`` best BM25 hits."""
    req = read_table(configure(spark), folder, "search_requests")
    return search.top_hits_per_request(corpus(spark, folder), req, k)
