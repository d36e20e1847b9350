"""Streaming layer jobs against a plain-Python replay, plus replays, restarts and refusals.

The bronze rows are made up for the test; they include NULL keys, a key
repeated within a run and across runs, a NULL publisher and undated articles.
"""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from manchete import schemas
from manchete.operators import terms
from manchete.plans import pipeline
from manchete.plans.pipeline import Layers
from manchete.sources.tables import LayerStore

HEADER = schemas.DIGEST_HEADER
RULES = [(1, "ia", "IA"), (2, "chip", "Hardware")]


def _t(day, hour=0):
    return dt.datetime(2025, 1, day, hour, 30)


# (id, titulo, fonte, data_publicacao, run_id)
ROWS = [
    (1, "IA avança", "A", _t(1), 10),
    (2, "IA avança", "B", _t(1), 10),
    (3, None, "A", _t(2), 10),
    (4, "Chip novo", None, None, 10),
    (5, "IA avança", "C", _t(1), 20),
    (6, None, "B", _t(2), 20),
    (7, "Chip novo", "A", None, 20),
    (8, "Mercado", "B", _t(3, 5), 20),
    (9, "Política", "C", _t(4), 30),
    (10, "Chip novo", "C", _t(5), 30),
    (11, "Mercado", "A", _t(3, 5), 30),
    (12, None, None, None, 30),
    (13, "Esporte", "A", _t(6), 40),
    (14, "Clima", "B", _t(6), 40),
]


def _bronze_df(spark, rows):
    data = [
        (i, t, f"desc {i}", f"https://example.test/{i}", f, d, "corpo", r) for i, t, f, d, r in rows
    ]
    return spark.createDataFrame(data, schemas.BRONZE)


def _land(spark, folder, groups):
    """Write each group of runs as its own file, oldest first."""
    for runs in groups:
        part = [r for r in ROWS if r[4] in runs]
        _bronze_df(spark, part).coalesce(1).write.mode("append").parquet(folder)


def _expected():
    best = {}
    for row in sorted(ROWS, key=lambda r: (r[4], r[0])):
        best.setdefault((row[1], row[3]), row)
    silver = sorted(best.values())
    fontes = Counter(r[2] for r in silver)
    gold = {("fonte", f, 0 if f is None else n) for f, n in fontes.items()}
    labels = Counter()
    for r in silver:
        if r[1] is None:
            continue
        for _, kw, label in RULES:
            if kw in r[1].lower():
                labels[label] += 1
                break
    gold |= {("termo", t, n) for t, n in labels.items()}
    dated = sorted((r for r in silver if r[3] is not None), key=lambda r: (-r[3].timestamp(), r[0]))[:5]
    text = HEADER + "".join(
        f"*Notícia:* {r[1]}\n*URL:* https://example.test/{r[0]}\n*Data:* {r[3]:%d/%m/%Y %H:%M}\n\n" for r in dated
    )
    return [r[0] for r in silver], gold, text


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return f"{base}/landing", f"{base}/tables", f"{base}/checkpoint"


def _layers():
    return Layers(rules=terms.TermRules(tuple(RULES)))


def _digest_after(run):
    """The digest of the articles that entered silver up to ``run``."""
    best = {}
    for row in sorted(ROWS, key=lambda r: (r[4], r[0])):
        best.setdefault((row[1], row[3]), row)
    dated = sorted((r for r in best.values() if r[3] is not None and r[4] <= run), key=lambda r: (-r[3].timestamp(), r[0]))[:5]
    return HEADER + "".join(
        f"*Notícia:* {r[1]}\n*URL:* https://example.test/{r[0]}\n*Data:* {r[3]:%d/%m/%Y %H:%M}\n\n" for r in dated
    )


def test_batch_that_committed_before_a_crash_is_passed_over(spark):
    store = LayerStore(spark, _dirs()[1])
    tables = ("bronze", "silver", "gold_sources", "gold_terms", "digests", "digest_rows")
    read = lambda: {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in tables}
    layers = Layers(terms.TermRules(tuple(RULES)), every_run=True)
    pipeline.take_bronze(store, _bronze_df(spark, ROWS[:8]), layers, "job#0")
    before = read()
    pipeline.take_bronze(store, _bronze_df(spark, ROWS[:8]), layers, "job#0")
    assert read() == before and before["silver"]
    # A batch that stopped before its commit leaves files that nobody sees.
    store.write(_bronze_df(spark, ROWS[8:]), "bronze", store.new_version())
    assert read() == before


def test_batch_without_news_writes_no_digest(spark):
    store = LayerStore(spark, _dirs()[1])
    layers = Layers(terms.TermRules(tuple(RULES)), every_run=True)
    pipeline.take_bronze(store, _bronze_df(spark, ROWS[:1]), layers, "job#0")
    pipeline.take_bronze(store, _bronze_df(spark, [(*ROWS[1][:4], 20)]), layers, "job#1")
    assert [r.run_id for r in store.read("digests").collect()] == [10] == [r.run_id for r in store.read("gold_sources").collect()]
    assert store.read("bronze").count() == 2 and store.latest("gold_terms").first().qtd == 1
