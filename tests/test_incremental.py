"""Runs taken up in batches against all runs taken up at once."""

import pytest
from pyspark.sql import functions as F

from manchete.plans import feed, pipeline
from manchete.plans.layers import term_rules
from manchete.session import configure, new_work_dir, read_table
from manchete.sources.tables import LayerStore


def test_repeating_the_latest_run_changes_nothing(spark, small, tmp_path):
    store = LayerStore(configure(spark), str(tmp_path))
    responses, rules = read_table(spark, small, "feed_responses"), term_rules(spark, small)
    latest = responses.agg(F.max("run_id")).first()[0]
    read = lambda: [sorted(store.read(t).collect(), key=str) for t in ("bronze", "silver", "gold_sources", "gold_terms", "rejects")]
    pipeline.run_pipeline(store, responses.where(F.col("run_id") < latest), None, rules)
    pipeline.run_pipeline(store, responses.where(F.col("run_id") == latest), None, rules)
    before = read()
    pipeline.run_pipeline(store, responses.where(F.col("run_id") == latest), None, rules)
    assert read() == before


def test_any_run_keeps_its_ids_when_it_is_repeated(spark, small, tmp_path):
    """All runs taken up together, then each of the last three alone, then a new one."""
    store = LayerStore(configure(spark), str(tmp_path))
    responses, rules = read_table(spark, small, "feed_responses"), term_rules(spark, small)
    *first, newest = sorted(r.run_id for r in responses.select("run_id").distinct().collect())
    read = lambda: {t: sorted(store.read(t).collect(), key=str) for t in ("bronze", "silver", "rejects")}
    pipeline.run_pipeline(store, responses.where(F.col("run_id") < newest), None, rules)
    before = read()
    for run_id in first[-3:]:
        pipeline.run_pipeline(store, responses.where(F.col("run_id") == run_id), None, rules)
        assert read() == before
    pipeline.run_pipeline(store, responses.where(F.col("run_id") == newest), None, rules)
    ids = [r.id for r in store.read("bronze").collect()]
    assert len(set(ids)) == len(ids) and set(ids) > {r.id for r in before["bronze"]}


def test_repeated_run_without_articles_clears_its_rows(spark, small, tmp_path):
    store = LayerStore(configure(spark), str(tmp_path))
    responses, rules = read_table(spark, small, "feed_responses"), term_rules(spark, small)
    run_id = feed.ingest_feed_to_bronze(spark, small).groupBy("run_id").count().orderBy(F.desc("count")).first().run_id
    pipeline.run_pipeline(store, responses, None, rules)
    empty = responses.where(F.col("run_id") == run_id).withColumn("body", F.lit('{"articles": []}'))
    held = {t: store.read(t).where(F.col("run_id") == run_id).count() for t in ("bronze", "silver")}
    pipeline.run_pipeline(store, empty, None, rules)
    assert min(held.values()) > 0
    assert all(store.read(t).where(F.col("run_id") == run_id).count() == 0 for t in ("bronze", "silver", "rejects"))
    assert store.read("bronze").count() > 0
    folders = [x for x in (tmp_path / "bronze").iterdir() if x.is_dir()]
    assert len(folders) < responses.select("run_id").distinct().count()


def test_lookup_of_known_articles_leaves_silver_in_place(spark, small, tmp_path):
    """With silver too large to send around, only the articles are moved to its buckets."""
    bronze = read_table(configure(spark), small, "news_bronze")
    store, half = LayerStore(spark, str(tmp_path)), bronze.where("id % 2 = 0")
    store.publish(silver=half.dropDuplicates(["titulo", "data_publicacao"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        found = store.lacking(bronze)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    known = {(r.titulo, r.data_publicacao) for r in half.collect()}
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in bronze.collect() if (r.titulo, r.data_publicacao) not in known)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_changes_are_found_among_replaced_rows_only(spark):
    store = LayerStore(spark, new_work_dir(spark, "changes"))
    rows = lambda *found: spark.createDataFrame(list(found), "fonte string, qtd long, run_id long")
    store.publish(gold_sources=rows(("A", 1, 1), ("B", 2, 2), ("B", 2, 2)))
    before = store.last_version()
    assert not store.changed_since("gold_sources", before)
    store.publish(gold_sources=rows(("B", 2, 2), ("B", 2, 2)))
    assert not store.changed_since("gold_sources", before)
    store.publish(gold_sources=rows(("B", 2, 2)))
    assert store.changed_since("gold_sources", before) and store.read("gold_sources").count() == 2
