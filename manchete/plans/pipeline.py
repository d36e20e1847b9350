"""The news pipeline: landed responses to bronze, silver, gold counts, digests and messages.

Each batch writes every layer into a :class:`LayerStore` and reads the written table back for the
next layer, so every step starts from stored data rather than from a growing lineage: a lost
executor costs at most the step in flight.  Readers see a batch once all its layers are written.

Batches may hold one run or many, and a stream's micro-batches go through the same steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manchete.operators import digest, gold, ingest, recipients, transport
from manchete.operators.dedup import dedup_keep_first
from manchete.operators.terms import TermRules
from manchete.plans.layers import term_rules
from manchete.schemas import ARTICLE_COLUMNS, DEFAULT_DIGEST_SIZE, PARSE_MODE
from manchete.session import configure, new_work_dir, read_table, stored
from manchete.sources.tables import EVERYTHING, TAKEN, LayerStore


@dataclass
class Layers:
    """What batches write beyond bronze and silver, and what they need for that.

    With ``every_run``, each run that adds to silver gets its digest, however many a batch holds;
    otherwise the newest run of the batch gets one.
    """

    rules: TermRules | None = None
    recipients: DataFrame | None = None
    digest_size: int = DEFAULT_DIGEST_SIZE
    every_run: bool = False


def _taken_before(store: LayerStore, runs: DataFrame) -> DataFrame | None:
    """Those of ``runs`` that the store has from earlier batches, if any."""
    known = store.commits().where("NOT stays AND run_id IS NOT NULL").select("run_id").distinct()
    again = runs.select("run_id").distinct().join(known, "run_id", "left_semi")
    return None if again.isEmpty() else again


def _last_id(store: LayerStore) -> int:
    return store.commits().agg(F.max(F.col("first_id") + F.col("ids") - 1)).first()[0] or 0


def _number_runs(store: LayerStore, rows: DataFrame, runs: DataFrame, again: DataFrame | None) -> DataFrame:
    """``run_id``, ``first_id`` and ``ids`` of each run; a run taken again keeps its numbers if they suffice."""
    sizes = runs.select("run_id").distinct().join(
        rows.where("pos IS NOT NULL").groupBy("run_id").agg(F.count(F.lit(1)).alias("ids")), "run_id", "left"
    ).fillna(0, ["ids"])
    if again is not None:
        kept = store.commits().where("NOT stays AND run_id IS NOT NULL").groupBy("run_id").agg(
            F.max_by(F.struct("first_id", "ids"), "version").alias("kept")
        )
        sizes = sizes.join(kept, "run_id", "left").withColumn("kept", F.when(F.col("ids") <= F.col("kept.ids"), F.col("kept")))
        first_id, taken = F.col("kept.first_id"), F.coalesce("kept.ids", "ids")
    else:
        first_id, taken = F.lit(None).cast("long"), F.col("ids")
    sizes = sizes.select("run_id", first_id.alias("first_id"), taken.alias("ids"))
    # One narrow row per run.
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    new = F.when(F.col("first_id").isNull(), F.col("ids")).otherwise(0)
    following = F.lit(_last_id(store) + 1) + F.coalesce(F.sum(new).over(before), F.lit(0))
    return stored(sizes.withColumn("first_id", F.coalesce("first_id", following)), "runs")


def _shifts(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """How far each run's ids lie from its places in the arrival order of these rows."""
    starts = ingest.response_offsets(rows).groupBy("run_id").agg(F.min("offset").alias("start"))
    return starts.join(numbers, "run_id").select("run_id", (F.col("first_id") - 1 - F.col("start")).alias("shift"))


def _add_to_silver(store: LayerStore, version: int, rows: DataFrame, again: DataFrame | None) -> DataFrame:
    """Each key's first row, if silver lacks the key; an article enters with its first run."""
    return store.write(store.lacking(dedup_keep_first(rows, order=["run_id", "id"]), again), "silver", version)


def _write_snapshots(
    store: LayerStore, version: int, new: DataFrame, layers: Layers, again: DataFrame | None, run_id: int | None = None
) -> int | None:
    """Gold counts and digests after these ``new`` silver rows; returns the run that they belong to.

    Counts and digest follow from the latest ones and the new rows.  Only where runs are taken again
    are they made from silver as a whole.
    """
    newest = new.agg(F.max("run_id")).first()[0] if run_id is None else run_id
    if newest is None:
        return None
    latest = None if again is not None else store.snapshot()
    if latest and latest[1] > newest:
        # Late articles of an old run change what the newest run left.
        newest = latest[1]
        new = new.withColumn("run_id", F.lit(newest).cast("long"))
    tag = F.lit(newest).cast("long").alias("run_id")
    before = None if latest else store.read("silver", again).where(F.col("run_id") <= newest)
    if layers.rules is not None:
        for table, group, count in (
            ("gold_sources", "fonte", gold.count_by_source), ("gold_terms", "termo", lambda rows: gold.count_by_term(rows, layers.rules)),
        ):
            known = store.latest(table).select(group, "qtd") if latest else count(before)
            counts = known.unionByName(count(new)).groupBy(group).agg(F.sum("qtd").alias("qtd"))
            store.write(counts.select(group, "qtd", tag), table, version)
    size = layers.digest_size
    known = store.latest("digest_rows") if latest else digest.latest_n(before, size)
    if layers.every_run:
        shown, runs = digest.latest_by_run(new, known, size), new
    else:
        item = ["id", "titulo", "url", "data_publicacao"]
        shown, runs = digest.latest_n(known.select(item).unionByName(new.select(item)), size).select("*", tag), store.spark.range(1).select(tag)
    digests = store.write(digest.text_by_run(store.write(shown, "digest_rows", version), runs), "digests", version)
    if layers.recipients is not None:
        lists = max(digest.MIN_LISTS, layers.recipients.count() // digest.LIST_SIZE)
        store.write(digest.address_lists(recipients.active_recipients(layers.recipients), lists), "address_lists", version)
        store.write(digests.withColumns({"parse_mode": F.lit(PARSE_MODE), "lists": F.lit(lists)}), "mailings", version)
    return newest


def take_responses(store: LayerStore, responses: DataFrame, layers: Layers | None, label: str | None = None) -> int | None:
    """Take landed responses up into all layers; returns the run that the new gold counts and digest belong to.

    Without a ``label``, ``responses`` holds whole runs.  Runs that the store has already are taken
    again: their rows are replaced, even by none, and keep their ids.  With a label, the responses are a
    stream's micro-batch: they add to what the store has of their runs, and a label that the store
    holds already is passed over.  Without ``layers``, only bronze and rejects are written.
    """
    if label is not None and store.holds(label):
        return None
    version = store.new_version()
    rows = stored(ingest.elements(responses), "elements")
    again = _taken_before(store, responses) if label is None else None
    numbers = _number_runs(store, rows, responses, again)
    bronze = store.write(ingest.bronze_rows(ingest.number(rows, shifts=_shifts(rows, numbers))), "bronze", version)
    store.write(ingest.rejects(rows), "rejects", version)
    snapshot = None
    if layers is not None:
        new = _add_to_silver(store, version, bronze, again)
        snapshot = _write_snapshots(store, version, new, layers, again, _newest_run(responses, layers))
    store.commit(version, numbers, TAKEN if label is None else None, label is not None, snapshot, label)
    return snapshot


def take_bronze(store: LayerStore, rows: DataFrame, layers: Layers, label: str | None = None) -> int | None:
    """Take bronze rows that have their ids up into bronze, silver and the rest, as :func:`take_responses` does."""
    if label is not None and store.holds(label):
        return None
    version = store.new_version()
    again = _taken_before(store, rows) if label is None else None
    new = _add_to_silver(store, version, store.write(rows, "bronze", version), again)
    snapshot = _write_snapshots(store, version, new, layers, again, _newest_run(rows, layers))
    ids = rows.groupBy("run_id").agg(F.min("id").alias("first_id"), (F.max("id") - F.min("id") + 1).alias("ids"))
    store.commit(version, ids, TAKEN if label is None else None, label is not None, snapshot, label)
    return snapshot


def _newest_run(rows: DataFrame, layers: Layers) -> int | None:
    return None if layers.every_run else rows.agg(F.max("run_id")).first()[0]


def run_pipeline(store: LayerStore, responses: DataFrame, people: DataFrame | None, rules: TermRules) -> int | None:
    """Add the runs in ``responses`` to the tables of ``store``; returns the newest run, None without any."""
    return take_responses(store, responses, Layers(rules, people))


def withdraw_run(store: LayerStore, run_id: int, layers: Layers) -> None:
    """Take a run's rows out of every layer.

    Where other runs hold an article that silver had from this one, the first of them takes its place.
    """
    version, gone = store.new_version(), F.col("run_id") == run_id
    held = store.read("silver")
    lost = held.where(gone)
    rest = store.read("bronze").where(~gone)
    keys = lost.select(F.col("titulo").alias("lost_title"), F.col("data_publicacao").alias("lost_time"))
    same = F.col("titulo").eqNullSafe(F.col("lost_title")) & F.col("data_publicacao").eqNullSafe(F.col("lost_time"))
    found = store.write(dedup_keep_first(rest.join(keys, same, "left_semi"), order=["run_id", "id"]), "silver", version)
    silver = held.where(~gone).unionByName(found)
    newest = silver.agg(F.max("run_id")).first()[0]
    tag = F.lit(newest).cast("long").alias("run_id")
    if newest is not None:
        if layers.rules is not None:
            store.write(gold.count_by_source(silver).select("fonte", "qtd", tag), "gold_sources", version)
            store.write(gold.count_by_term(silver, layers.rules).select("termo", "qtd", tag), "gold_terms", version)
        shown = store.write(digest.latest_n(silver, layers.digest_size).select("pos", "id", "titulo", "url", "data_publicacao", tag), "digest_rows", version)
        store.write(digest.text_by_run(shown, store.spark.range(1).select(tag)), "digests", version)
    nothing = F.lit(0).cast("long")
    hidden = store.spark.range(1).select(F.lit(run_id).cast("long").alias("run_id"), nothing.alias("first_id"), nothing.alias("ids"))
    store.commit(version, hidden, EVERYTHING, True, newest)


def news_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """All landed responses through bronze, silver, both gold tables and the outbox of fresh tables."""
    configure(spark)
    store = LayerStore(spark, new_work_dir(spark, "run"))
    if store.holds_runs():
        raise RuntimeError(f"{store.root} already holds runs")
    run_pipeline(
        store,
        read_table(spark, folder, "feed_responses"),
        read_table(spark, folder, "recipients"),
        term_rules(spark, folder),
    )
    return store.read("outbox").select("chat_id", "text", "parse_mode")


def run_growth(store: LayerStore, runs: DataFrame) -> DataFrame:
    """Per run in ``runs``: articles added to bronze with their id range, keys added to silver, silver's size."""
    added = store.read("bronze").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bronze_added"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    new = store.read("silver").groupBy("run_id").agg(F.count(F.lit(1)).alias("silver_added"))
    rows = runs.select("run_id").distinct().join(added, "run_id", "left").join(new, "run_id", "left")
    rows = rows.fillna(0, ["bronze_added", "silver_added"])
    # One narrow row per run.
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("silver_rows", F.sum("silver_added").over(so_far)).select(
        "run_id", "bronze_added", "first_id", "last_id", "silver_added", "silver_rows"
    )


def service_report(store: LayerStore) -> DataFrame:
    """Per run of requests: how many were asked and usable, rows added to bronze and silver, messages and their text."""
    count = lambda table, name: store.read(table).groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    usable = F.count_if("usable").alias("usable")
    runs = ingest.parse_responses(store.read("answers")).groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"), usable)
    for found in (count("bronze", "bronze_added"), count("silver", "silver_added"), store.messages_by_run()):
        runs = runs.join(found, "run_id", "left")
    return runs.fillna(0).join(store.read("digests").select("run_id", "text"), "run_id", "left")


def incremental_batch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Take the landed runs up in three batches that add to the same tables, and tell what each run added."""
    configure(spark)
    store = LayerStore(spark, new_work_dir(spark, "runs"))
    responses, rules = read_table(spark, folder, "feed_responses"), term_rules(spark, folder)
    first, second = responses.where("run_id IS NOT NULL").agg(F.percentile_approx("run_id", [1 / 3, 2 / 3])).first()[0] or (0, 0)
    run = F.col("run_id")
    for batch in (run <= first, (run > first) & (run <= second), run > second):
        run_pipeline(store, responses.where(batch), None, rules)
    return run_growth(store, responses)


def deliver_outbox(store: LayerStore, send, runs: DataFrame | None = None, parallelism: int = 8) -> None:
    """Send the messages in the outbox (of ``runs``, if given) through ``send`` and log every attempt.

    Messages that the log records as delivered are not sent again.
    """
    single, mailings = store.single_messages(), store.mailings()
    if runs is not None:
        wanted = stored(runs.select("run_id").distinct(), "runs")
        single, mailings = (rows.join(wanted, "run_id", "left_semi") for rows in (single, mailings))
    of_single = store.delivery_log(single.select("run_id").distinct()).where("ok")
    unsent = single.join(of_single, ["run_id", "chat_id"], "left_anti")
    # Where articles of a run came in several batches, it has several mailings; who got one gets no other.
    several = mailings.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    one_by_one = store.single_attempts().where("ok").select("run_id", "chat_id").unionByName(
        store.delivery_log(several).where("ok").select("run_id", "chat_id")
    ).join(mailings.select("run_id").distinct(), "run_id", "left_semi")
    span = ["mailing", "run_id", "lists", "list", "first", "last"]
    # One narrow row per batch: attempts of other batches are left out where they lie.
    here = F.broadcast(mailings.select("mailing").distinct())
    tried = store.mailing_attempts().where("ok").join(here, "mailing", "left_semi").hint("merge")
    served = store.places(one_by_one).withColumns({"first": F.col("place"), "last": F.col("place")}).select(span).unionByName(
        tried.join(mailings.select("mailing", "run_id", "lists"), ["mailing", "run_id"]).select(span)
    )
    sent = transport.deliver_mailings(mailings, store.address_lists(), served, send, parallelism)
    store.log_deliveries(transport.deliver(unsent, send, parallelism))
    store.log_mailings(sent)


def keep_answers(store: LayerStore, answers: DataFrame, label: str) -> DataFrame:
    """``answers`` as the store keeps them; with a label that it holds already, nothing is asked again."""
    if not store.holds(label):
        version = store.new_version()
        store.write(answers, "answers", version)
        store.commit(version, stays=True, label=label)
    return store.labelled("answers", label)


def ask_service(store: LayerStore, requests: DataFrame, get, label: str, parallelism: int = 8) -> DataFrame:
    """The answers to these requests, kept under ``label``."""
    return keep_answers(store, transport.fetch(requests, get, parallelism), label)


def fetch_requests(spark: SparkSession, requests: DataFrame, get, landing: str, parallelism: int = 8) -> DataFrame:
    """Call the search service for every request and land the raw responses under ``landing``.

    The answers are written before anything reads them, so a later failure
    never calls the service again for responses already landed.
    """
    transport.fetch(requests, get, parallelism).write.mode("append").parquet(landing)
    return spark.read.schema(transport.FETCH_RESULT).parquet(landing)


def recover_failed_fetches(
    store: LayerStore, requests: DataFrame, responses: DataFrame, get, layers: Layers | None = None, parallelism: int = 8
) -> DataFrame:
    """Call the search service again for requests without a usable response, and add the articles to all layers.

    ``responses`` are those that the store's tables were made from; the answers of earlier recoveries,
    which the store keeps, count as well.  New ids continue after all others.  Silver takes up keys
    that it lacks.  Returns the rows added to bronze with their ``request_id``.
    """
    version = store.new_version()
    landed = responses.select("request_id", "body").unionByName(store.read("answers").select("request_id", "body"))
    usable = ingest.parse_responses(landed).where(F.col("usable")).select("request_id")
    unanswered = stored(requests.join(usable, "request_id", "left_anti"), "unanswered")
    answers = store.write(transport.fetch(unanswered, get, parallelism), "answers", version)
    rows = stored(ingest.elements(answers), "elements")
    numbers = _number_runs(store, rows, answers, None)
    numbered = ingest.number(rows, _last_id(store)).where(F.col("reason").isNull())
    # A fetched response has its request's id.
    added = stored(numbered.select("id", F.col("response_id").alias("request_id"), *ARTICLE_COLUMNS, "run_id"), "recovered")
    store.write(added, "bronze", version)
    store.write(ingest.rejects(rows), "rejects", version)
    snapshot = None
    if layers is not None:
        new = store.write(store.lacking(dedup_keep_first(added)), "silver", version)
        snapshot = _write_snapshots(store, version, new, layers, None)
    store.commit(version, numbers, stays=True, snapshot_run=snapshot)
    return added


def resume_delivery(
    store: LayerStore, silver: DataFrame, people: DataFrame, log: DataFrame, send, parallelism: int = 8
) -> DataFrame:
    """Send the current digest to the active recipients whom the latest run in ``log`` did not reach.

    ``log`` is the delivery log so far; attempts made here go to the log of ``store``, which counts
    as well, so a second call sends only what is still undelivered.  Returns the messages sent.
    """
    answers = log.select("run_id", "chat_id", "status_code").unionByName(
        store.delivery_log().select("run_id", "chat_id", "status_code")
    )
    run_id = answers.agg(F.max("run_id")).first()[0]
    ok = F.coalesce(F.col("status_code") == transport.STATUS_OK, F.lit(False))
    tried = answers.where(F.col("run_id") == F.lit(run_id)).groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(ok).alias("delivered")
    )
    outbox = digest.address(digest.digest_text(silver), recipients.active_recipients(people), PARSE_MODE)
    missed = outbox.join(tried, "chat_id", "left").where(
        F.lit(run_id is not None) & ~F.coalesce("delivered", F.lit(False))
    )
    # Written first: the messages stay the same while the log grows.
    messages = stored(
        missed.select(
            F.lit(run_id).cast("long").alias("run_id"), "chat_id", "text", "parse_mode",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
        ),
        "resumed",
    )
    if run_id is not None:
        store.log_deliveries(transport.deliver(messages, send, parallelism))
    return messages
