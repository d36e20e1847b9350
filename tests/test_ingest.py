"""Ingest against a plain-Python reading of the same landed responses."""

import json
import os
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from manchete.operators import ingest
from manchete.plans import feed

PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
KEYS = ["title", "description", "url", "source", "publishedAt"]
ABSENT = object()


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _time(text):
    if not PATTERN.fullmatch(text) or text.endswith("\n"):
        return None
    local = re.sub(r"(Z|[+-]\d{2}:\d{2})$", "", text).replace(" ", "T")
    try:
        return datetime.fromisoformat(local)
    except ValueError:
        return None


def _reason(el):
    if not isinstance(el, dict):
        return "missing:title"
    for k in KEYS:
        if k not in el:
            return f"missing:{k}"
    src = el["source"]
    if not isinstance(src, dict) or "name" not in src:
        return "missing:source.name"
    pub = _text(el["publishedAt"])
    if pub is not None and _time(pub) is None:
        return "bad_timestamp"
    return None


def brute_force(folder):
    rows = pq.read_table(os.path.join(folder, "feed_responses.parquet")).to_pylist()
    rows.sort(key=lambda r: (r["run_id"], r["response_id"]))
    bronze, rejects, audit = [], [], {}
    number = 0
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = None
        arts = doc.get("articles") if isinstance(doc, dict) else None
        if not isinstance(arts, list):
            rejects.append((r["response_id"], None, "bad_response"))
            audit[r["response_id"]] = (False, None, None)
            continue
        bad = 0
        for pos, el in enumerate(arts):
            number += 1
            reason = _reason(el)
            if reason:
                bad += 1
                rejects.append((r["response_id"], pos, reason))
                continue
            content = _text(el["content"]) if "content" in el else "Conteúdo não disponível"
            pub = _text(el["publishedAt"])
            bronze.append((
                number, _text(el["title"]), _text(el["description"]), _text(el["url"]),
                _text(el["source"]["name"]), _time(pub) if pub is not None else None, content, r["run_id"],
            ))
        audit[r["response_id"]] = (True, len(arts), bad)
    return bronze, rejects, audit


@pytest.mark.parametrize("name", ["odd", "small"])
def test_bronze_and_rejects_match_python(spark, request, name):
    folder = request.getfixturevalue(name)
    exp_bronze, exp_rejects, exp_audit = brute_force(folder)
    got = feed.ingest_feed_to_bronze(spark, folder)
    assert Counter(tuple(r) for r in got.collect()) == Counter(exp_bronze)
    rej = feed.quarantine_feed_rejects(spark, folder)
    assert Counter((r.response_id, r.pos, r.reason) for r in rej.collect()) == Counter(exp_rejects)
    audit = feed.response_parse_audit(spark, folder).collect()
    assert {r.response_id: (r.usable, r.n_articles, r.n_rejected) for r in audit} == exp_audit


def test_every_element_is_ingested_or_rejected(spark, odd):
    resp = feed.responses(spark, odd)
    validated = ingest.number(ingest.elements(resp)).where("pos IS NOT NULL")
    total = ingest.parse_responses(resp).agg({"n_articles": "sum"}).first()[0]
    assert validated.count() == total
    assert validated.select("id").distinct().count() == total


def test_made_up_bodies(spark):
    # Bodies made up for the test: each exercises one way a response can be malformed.
    bodies = [
        (1, '{"articles": [{"title": "T", "description": null, "url": "u", "source": {"name": "N"},'
            ' "publishedAt": "2025-07-01T14:00:00-03:00"}]}'),
        (2, '{"articles": [null, "{\\"title\\": 1}", {"title": "a"}]}'),
        (3, '{"articles": [{"title": "a", "description": "d", "url": "u", "source": {},'
            ' "publishedAt": null}]}'),
        (4, '{"articles": [{"title": "a", "description": "d", "url": "u", "source": {"name": null},'
            ' "publishedAt": "2025-02-30 10:00:00", "content": null}]}'),
        (5, '{"articles": "not a list"}'),
        (6, '[{"articles": []}]'),
        (7, '{"articles": [{"title": "a"'),
    ]
    df = spark.createDataFrame(
        [(i, 1, 1, 200, b) for i, b in bodies], "response_id long, run_id long, request_id long, http_status int, body string"
    ).withColumn("fetched_at", F.current_timestamp())
    v = ingest.number(ingest.elements(df))
    got = {(r.response_id, r.pos): (r.id, r.reason) for r in v.collect()}
    assert got == {
        (1, 0): (1, None),
        (2, 0): (2, "missing:title"),
        (2, 1): (3, "missing:title"),
        (2, 2): (4, "missing:description"),
        (3, 0): (5, "missing:source.name"),
        (4, 0): (6, "bad_timestamp"),
        **{(i, None): (None, "bad_response") for i in (5, 6, 7)},
    }
    row = ingest.bronze_rows(v).first()
    assert row.data_publicacao == datetime(2025, 7, 1, 14, 0)
    assert row.conteudo_completo == "Conteúdo não disponível"
    bad = {r.response_id for r in ingest.rejects(v).where("reason = 'bad_response'").collect()}
    assert bad == {5, 6, 7}


def _runs_brute_force(folder):
    """Per run: (responses, usable, articles, rejected) and (accepted, late, oldest), in plain Python."""
    from datetime import timedelta, timezone

    rows = pq.read_table(os.path.join(folder, "feed_responses.parquet")).to_pylist()
    summary, late = {}, {}
    for r in rows:
        s = summary.setdefault(r["run_id"], [0, 0, 0, 0])
        s[0] += 1
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = None
        arts = doc.get("articles") if isinstance(doc, dict) else None
        if not isinstance(arts, list):
            continue
        s[1] += 1
        s[2] += len(arts)
        fetched = r["fetched_at"].astimezone(timezone.utc).replace(tzinfo=None)
        for el in arts:
            if _reason(el):
                s[3] += 1
                continue
            acc = late.setdefault(r["run_id"], [0, 0, None])
            acc[0] += 1
            pub = _text(el["publishedAt"])
            when = _time(pub) if pub is not None else None
            if when is not None:
                if when < fetched - timedelta(days=30):
                    acc[1] += 1
                acc[2] = when if acc[2] is None else min(acc[2], when)
    return summary, late


@pytest.mark.parametrize("name", ["odd", "small"])
def test_run_summary_and_late_articles_match_python(spark, request, name):
    folder = request.getfixturevalue(name)
    summary, late = _runs_brute_force(folder)
    got = {r.run_id: (r.responses, r.usable, r.bad_responses, r.articles, r.accepted, r.rejected)
           for r in feed.feed_run_summary(spark, folder).collect()}
    assert got == {k: (a, b, a - b, c, c - d, d) for k, (a, b, c, d) in summary.items()}
    got_late = {r.run_id: (r.accepted, r.late, r.oldest) for r in feed.late_articles_by_run(spark, folder).collect()}
    assert got_late == {k: tuple(v) for k, v in late.items()}


@pytest.mark.parametrize("name", ["odd", "small"])
def test_rejects_by_reason_match_python(spark, request, name):
    folder = request.getfixturevalue(name)
    _, rejects, _ = brute_force(folder)
    want = {}
    for response_id, _pos, reason in rejects:
        n, ids = want.setdefault(reason, [0, set()])
        want[reason][0] += 1
        ids.add(response_id)
    got = {r.reason: (r.n, r.responses) for r in feed.rejects_by_reason(spark, folder).collect()}
    assert got == {k: (n, len(ids)) for k, (n, ids) in want.items()}


def _fold(q):
    import unicodedata

    if q is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", q).lower().strip())


@pytest.mark.parametrize("name", ["odd", "small"])
def test_response_yield_by_query_matches_python(spark, request, name):
    folder = request.getfixturevalue(name)
    reqs = pq.read_table(os.path.join(folder, "search_requests.parquet")).to_pylist()
    resps = pq.read_table(os.path.join(folder, "feed_responses.parquet")).to_pylist()
    per_request = {}
    for r in resps:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = None
        arts = doc.get("articles") if isinstance(doc, dict) else None
        acc = per_request.setdefault(r["request_id"], [0, 0, 0])
        acc[0] += 1
        if isinstance(arts, list):
            acc[1] += 1
            acc[2] += len(arts)
    want = {}
    for q in reqs:
        acc = want.setdefault(_fold(q["q"]), [0, 0, 0, 0])
        got = per_request.get(q["request_id"], [0, 0, 0])
        acc[0] += 1
        for i in range(3):
            acc[i + 1] += got[i]
    got = {r.norm_q: (r.n_requests, r.n_responses, r.n_usable, r.n_articles)
           for r in feed.response_yield_by_query(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
