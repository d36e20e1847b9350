"""Delivery and fetching through caller-supplied transports.

The transports here are written for the test: they answer like a chat service
or a search service would, without any network.
"""

import datetime as dt
import json
import tempfile

import pandas as pd

from manchete.operators import ingest
from manchete.plans import pipeline
from manchete.session import new_work_dir
from manchete.sources.tables import LayerStore


def test_run_outbox_is_delivered_and_logged(spark, small):
    store = LayerStore(spark, new_work_dir(spark, "deliver-test"))
    responses = spark.read.parquet(f"{small}/feed_responses.parquet")
    people = spark.read.parquet(f"{small}/recipients.parquet")
    rules = pipeline.term_rules(spark, small)
    pipeline.run_pipeline(store, responses, people, rules)
    first = lambda chat, text, mode: (200, None) if chat < "5" else (500, "busy")
    pipeline.deliver_outbox(store, first)
    tried, chats = store.delivery_log().collect(), {r.chat_id for r in store.read("outbox").collect()}
    assert sorted(r.chat_id for r in tried) == sorted(chats) and {r.ok for r in tried} == {True, False}
    # Only what failed is sent again.
    for _ in range(2):
        pipeline.deliver_outbox(store, lambda chat, text, mode: (200, None))
        log = store.delivery_log().collect()
        assert len(log) == len(tried) + sum(not r.ok for r in tried) and {r.chat_id for r in log if r.ok} == chats


def test_fetched_responses_land_and_ingest(spark):
    def _get(request):
        """Made-up search service: one good article per request, plus a malformed body for request 2."""
        if request["request_id"] == 2:
            return 500, "<html>error</html>"
        article = {
            "title": f"Notícia {request['q']}",
            "description": None,
            "url": f"https://example.test/{request['request_id']}",
            "source": {"name": "Fonte Teste"},
            "publishedAt": "2025-01-02T03:04:05Z",
        }
        return 200, json.dumps({"status": "ok", "articles": [article]})

    when = dt.datetime(2025, 1, 2)
    requests = spark.createDataFrame(
        [(1, 7, "ia", "pt", "publishedAt", 1, when), (2, 7, "chip", "pt", "publishedAt", 1, when), (3, 8, "nuvem", None, "publishedAt", 1, when)],
        "request_id bigint, run_id bigint, q string, language string, sort_by string, page int, requested_at timestamp",
    )
    landing = tempfile.mkdtemp(prefix="fetch-test-") + "/responses"
    landed = pipeline.fetch_requests(spark, requests, _get, landing, parallelism=2)
    assert sorted((r.response_id, r.run_id, r.http_status) for r in landed.collect()) == [(1, 7, 200), (2, 7, 500), (3, 8, 200)]
    bronze = ingest.bronze_rows(ingest.number(ingest.elements(landed))).collect()
    assert sorted(r.titulo for r in bronze) == ["Notícia ia", "Notícia nuvem"]
    assert sorted(r.id for r in bronze) == [1, 2]
