"""Jobs that finish or refuse work: strict ingest, repeated fetches, resumed and unseen digests, reject counts."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from manchete import schemas
from manchete.operators import terms
from manchete.plans import feed, pipeline
from manchete.schemas import DIGEST_HEADER
from manchete.session import new_work_dir
from manchete.sources.tables import LayerStore
from test_ingest import brute_force


@pytest.mark.parametrize("name", ["odd", "small"])
def test_strict_ingest_names_the_first_fault(spark, request, name):
    folder = request.getfixturevalue(name)
    bronze, rejects, _ = brute_force(folder)
    run_of = {r["response_id"]: r["run_id"] for r in pq.read_table(os.path.join(folder, "feed_responses.parquet")).to_pylist()}
    faults = {}
    for fault in sorted(rejects, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        faults.setdefault(run_of[fault[0]], fault)
    want = {
        (run, run not in faults, 0 if run in faults else sum(r[-1] == run for r in bronze), *faults.get(run, (None,) * 3))
        for run in set(run_of.values())
    }
    assert {tuple(r) for r in feed.strict_ingest_by_run(spark, folder).collect()} == want


def test_only_unanswered_requests_are_fetched_again(spark):
    when = dt.datetime(2025, 1, 2)
    article = {"title": "T", "description": None, "url": "u", "source": {"name": "N"}, "publishedAt": None}
    good = json.dumps({"articles": [article, {"title": "no more keys"}, article]})
    responses = spark.createDataFrame(
        [(1, 5, 1, when, 200, good), (2, 5, 2, when, 500, "<html>"), (3, 5, 3, when, 200, "{}")],
        "response_id long, run_id long, request_id long, fetched_at timestamp, http_status int, body string",
    )
    requests = spark.createDataFrame([(i, 5) for i in (1, 2, 3, 4)], "request_id long, run_id long")

    def get(request):
        """Made-up service: answers request 2 and 4, fails on 3, and must not be asked for 1."""
        if request["request_id"] in (1, 3):
            raise ConnectionError
        return 200, good

    store, layers = LayerStore(spark, new_work_dir(spark, "recover-test")), pipeline.Layers(terms.default_rules())
    pipeline.take_responses(store, responses, layers)
    added = pipeline.recover_failed_fetches(store, requests, responses, get, layers)
    assert sorted((r.id, r.request_id, r.titulo) for r in added.collect()) == [(4, 2, "T"), (6, 2, "T"), (7, 4, "T"), (9, 4, "T")]
    assert store.read("bronze").count() == 6
    assert sorted((r.response_id, r.reason) for r in store.read("rejects").collect()) == [
        (1, "missing:description"), (2, "bad_response"), (2, "missing:description"), (3, "bad_response"), (3, "bad_response"), (4, "missing:description")
    ]
    # All recovered articles have a key that silver holds.
    assert [r.id for r in store.read("silver").collect()] == [1]
    again = pipeline.recover_failed_fetches(store, requests.where("request_id <> 3"), responses, get, layers)
    assert again.count() == 0 and store.read("bronze").count() == 6


def test_recovered_articles_reach_silver_and_keep_their_ids(spark):
    """Made-up responses: run 5 is recovered after run 6, then run 6 is taken again and run 7 follows."""
    when = dt.datetime(2025, 1, 2)
    body = lambda *titles: json.dumps({"articles": [
        {"title": t, "description": None, "url": "u", "source": {"name": "N"}, "publishedAt": "2025-01-01T00:00:00Z"} for t in titles
    ]})
    responses = spark.createDataFrame(
        [(1, 5, 1, when, 500, "<html>"), (2, 6, 2, when, 200, body("A", "B")), (3, 7, 3, when, 200, body("C", "D"))], schemas.FEED_RESPONSES
    )
    requests = spark.createDataFrame([(1, 5)], "request_id long, run_id long")
    store, layers = LayerStore(spark, new_work_dir(spark, "recover-test")), pipeline.Layers(terms.default_rules())
    pipeline.take_responses(store, responses.where("run_id < 7"), layers)
    pipeline.recover_failed_fetches(store, requests, responses.where("run_id < 7"), lambda request: (200, body("B", "C")), layers)
    silver = lambda: sorted((r.id, r.titulo, r.run_id) for r in store.read("silver").collect())
    assert silver() == [(1, "A", 6), (2, "B", 6), (4, "C", 5)]
    assert sum(r.qtd for r in store.latest("gold_sources").collect()) == 3
    for _ in range(2):
        pipeline.take_responses(store, responses.where("run_id = 6"), layers)
        assert silver() == [(1, "A", 6), (2, "B", 6), (4, "C", 5)]
    pipeline.take_responses(store, responses.where("run_id = 7"), layers)
    assert silver() == [(1, "A", 6), (2, "B", 6), (4, "C", 5), (6, "D", 7)]
    assert sorted(r.id for r in store.read("bronze").collect()) == [1, 2, 3, 4, 5, 6]


def _log(spark, rows):
    return spark.createDataFrame(rows, "run_id long, chat_id string, status_code int")


def test_resumed_delivery_sends_only_what_is_missing(spark, small):
    silver = spark.read.parquet(f"{small}/news_bronze.parquet").drop("run_id")
    when = dt.datetime(2025, 1, 2)
    people = spark.createDataFrame(
        [(c, None, None, True, when) for c in ("a", "b", " c ", "d")],
        "chat_id string, language string, keywords array<string>, active boolean, subscribed_at timestamp",
    )
    log = _log(spark, [(8, "c", 200), (9, "a", 500), (9, "a", 200), (9, "b", 500), (9, "b", None), (9, "x", 500)])
    store = LayerStore(spark, new_work_dir(spark, "resume-test"))
    refuse_d = lambda chat, text, mode: (500, "busy") if chat == "d" else (200, None)
    sent = pipeline.resume_delivery(store, silver, people, log, refuse_d)
    assert sorted((r.run_id, r.chat_id, r.attempts) for r in sent.collect()) == [(9, "b", 2), (9, "c", 0), (9, "d", 0)]
    assert [(r.chat_id, r.attempts) for r in pipeline.resume_delivery(store, silver, people, log, refuse_d).collect()] == [("d", 1)]
    empty = LayerStore(spark, new_work_dir(spark, "resume-test"))
    assert pipeline.resume_delivery(empty, silver, people, log.limit(0), refuse_d).count() == 0
