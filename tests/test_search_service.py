"""The search service as a data source, with recorded answers and with made-up ones that note every call."""

import datetime as dt
import json
import os
import time
import uuid

import pytest
from manchete.operators import terms
from manchete.session import read_table
from manchete.sources import search_service


def _noting(calls, get):
    """``get``, which also leaves a file with each request."""

    def noted(request):
        (calls / uuid.uuid4().hex).write_text(json.dumps(request))
        return get(request)

    return noted


def _noted(calls):
    return [json.loads((calls / name).read_text()) for name in os.listdir(calls)]


def test_reads_recorded_answers(spark, small, tmp_path):
    answers = read_table(spark, small, "search_service_answers").select("request_id", "http_status", "body")
    requests = read_table(spark, small, "search_requests").where("language IS NOT NULL").join(answers, "request_id")
    recorded = {(r.q, r.language, r.page): (r.http_status, r.body) for r in requests.orderBy("request_id").collect()}
    phrases = sorted({q for q, language, _ in recorded if language == "pt"})[:3]
    search_service.register(spark, _noting(tmp_path, lambda r: recorded[r["q"], r["language"], r["page"]]), "recorded_search")
    news = spark.read.format("recorded_search").option("pages", 2).load()
    found = news.where(news.q.isin(phrases) & (news.language == "pt"))
    assert found.rdd.getNumPartitions() == 2 * len(phrases)
    got = {(r.q, r.page): (r.http_status, r.body) for r in found.collect()}
    # A request without a recorded answer raises, and gives a response without status and body.
    assert got == {(q, page): recorded.get((q, "pt", page), (None, None)) for q in phrases for page in (1, 2)}
    assert any(status == 200 for status, _ in got.values())
    asked = sorted((r["q"], r["language"], r["page"]) for r in _noted(tmp_path))
    assert asked == [(q, "pt", page) for q in phrases for page in (1, 2)]


def test_filters_become_requests(spark, tmp_path):
    search_service.register(spark, _noting(tmp_path, lambda r: (200, r["q"])), "noting_search")
    news = spark.read.format("noting_search").load()
    rows = news.where("q IN ('a', 'b', 'c') AND q IN ('b', 'c', 'd') AND body <> 'c'").collect()
    assert [(r.q, r.language, r.body) for r in rows] == [("b", None, "b")]
    assert sorted(r["q"] for r in _noted(tmp_path)) == ["b", "c"]
    assert news.where("q = 'a' AND q = 'b'").collect() == []
    with pytest.raises(Exception, match="name the phrases"):
        news.where("language = 'pt'").collect()
