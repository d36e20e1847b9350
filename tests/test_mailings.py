"""Digests that go to many people: stored once, read and delivered as single messages."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from manchete import schemas
from manchete.operators import terms
from manchete.plans import pipeline
from manchete.session import new_work_dir
from manchete.sources.tables import LayerStore

WHEN = dt.datetime(2025, 1, 2)
RUNS, PEOPLE = range(1, 21), 600


def _store(spark):
    """Made-up articles, one new in each run, and people who all get every run's digest."""
    store = LayerStore(spark, new_work_dir(spark, "mailings-test"))
    rows = [(r, f"Notícia {r}", None, "u", "F", WHEN, "corpo", r) for r in RUNS]
    people = spark.createDataFrame([(f"c{i}", None, None, True, WHEN) for i in range(PEOPLE)], schemas.RECIPIENTS)
    layers = pipeline.Layers(terms.default_rules(), people, every_run=True)
    pipeline.take_bronze(store, spark.createDataFrame(rows, schemas.BRONZE), layers)
    return store


def test_storage_does_not_grow_with_runs_times_recipients(spark):
    store = _store(spark)
    assert store.read("outbox").distinct().count() == len(RUNS) * PEOPLE
    stored = sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{store.root}/**/*.parquet", recursive=True))
    assert stored < len(RUNS) * PEOPLE / 10


def test_the_log_of_mailings_does_not_grow_with_runs_times_recipients(spark):
    store = _store(spark)
    pipeline.deliver_outbox(store, lambda chat, text, mode: (403, "blocked") if chat == "c7" else (200, None))
    stored = sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{store.root}/*_log/*.parquet"))
    assert stored < len(RUNS) * PEOPLE / 3
    sent = {(r.run_id, r.chat_id, r.status_code, r.ok, r.error) for r in store.delivery_log().collect()}
    assert sent == {(r, f"c{i}", *((403, False, "blocked") if i == 7 else (200, True, None))) for r in RUNS for i in range(PEOPLE)}
    assert {tuple(r) for r in store.mailed_by_run().collect()} == {(r, PEOPLE - 1) for r in RUNS}


def test_files_do_not_grow_with_the_distance_between_runs(spark):
    """Made-up articles of runs whose numbers lie far apart."""
    store = LayerStore(spark, new_work_dir(spark, "far-apart-test"))
    rows = [(r, f"Notícia {r}", None, "u", "F", WHEN, "corpo", r * 5000) for r in range(1, 201)]
    pipeline.take_bronze(store, spark.createDataFrame(rows, schemas.BRONZE), pipeline.Layers(every_run=True))
    for table in ("bronze", "digests"):
        assert store.read(table).count() == len(rows)
        assert len(glob.glob(f"{store.path(table)}/**/*.parquet", recursive=True)) < 50


def test_a_long_log_with_tiny_files_is_not_broadcast(spark):
    """Made-up attempts for places beyond the address lists, so alike that Spark takes the log for a small table."""
    store = _store(spark)
    mailing = store.mailings().first()["mailing"]
    same = {"mailing": mailing, "list": 0, "first": PEOPLE, "last": PEOPLE, "status_code": 200, "ok": True, "error": None, "attempted_at": WHEN}
    log = spark.range(500_000).select((F.col("id") % len(RUNS) + 1).alias("run_id"), *[F.lit(v).alias(c) for c, v in same.items()])
    store.log_mailings(log)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        pipeline.deliver_outbox(store, lambda chat, text, mode: (200, None))
        assert {tuple(r) for r in store.mailed_by_run().collect()} == {(r, PEOPLE + 1) for r in RUNS}
        assert store.delivery_log().count() == len(RUNS) * PEOPLE
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
