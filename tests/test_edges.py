"""Inputs at the edge of what the jobs accept, all made up for these tests."""

import datetime as dt
import json

import pytest

from manchete import schemas
from manchete.operators import ingest
from manchete.plans import audience, pipeline
from manchete.sources.tables import LayerStore


def _responses(spark, bodies):
    now = dt.datetime(2025, 8, 1, 12)
    return spark.createDataFrame([(i, 1, i, now, 200, body) for i, body in enumerate(bodies)], schemas.FEED_RESPONSES)


def _article(published):
    return {"title": "t", "description": "d", "url": "u", "source": {"name": "n"}, "publishedAt": published}


def test_text_after_the_object_is_not_json(spark):
    bodies = ['{"articles":[]}', ' {"articles":[]} \n', '{"articles":[]} trailing', '{"articles":[]}{}', '{"articles":[]},{}', "[]", "", '{"articles":[']
    found = ingest.parse_responses(_responses(spark, bodies)).orderBy("response_id").collect()
    assert [r.usable for r in found] == [True, True, *[False] * 6]


def test_time_with_a_line_feed_is_rejected(spark):
    body = json.dumps({"articles": [_article("2025-07-01T10:00:00Z"), _article("2025-07-01T10:00:00Z\n"), _article("2025-07-01 10:00:00\n")]})
    found = ingest.number(ingest.elements(_responses(spark, [body]))).orderBy("pos").collect()
    assert [r.reason for r in found] == [None, "bad_timestamp", "bad_timestamp"]


def _bronze(spark, rows):
    data = [(i, title, "d", f"https://news.example/{i}", "f", dt.datetime(2025, 1, 1 + i % 20), "c", run) for i, title, run in rows]
    return spark.createDataFrame(data, schemas.BRONZE)


def test_empty_bronze_still_sends_the_header(spark, tmp_path):
    _bronze(spark, []).write.parquet(f"{tmp_path}/news_bronze.parquet")
    chats = [("7", None, None, True, dt.datetime(2025, 1, 1))]
    spark.createDataFrame(chats, schemas.RECIPIENTS).write.parquet(f"{tmp_path}/recipients.parquet")
    assert [tuple(r)[:2] for r in audience.digest_outbox(spark, str(tmp_path)).collect()] == [("7", schemas.DIGEST_HEADER)]


def test_second_delivery_sends_only_what_failed(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    messages = spark.createDataFrame([(c, "text", "Markdown", 5) for c in ("a", "b", "c")], "chat_id string, text string, parse_mode string, run_id long")
    store.publish(outbox=messages)
    pipeline.deliver_outbox(store, lambda chat, text, mode: (500, "busy") if chat == "b" else (200, None))
    pipeline.deliver_outbox(store, lambda chat, text, mode: (200, None))
    assert dict(store.delivery_log().groupBy("chat_id").count().collect()) == {"a": 1, "b": 2, "c": 1}
