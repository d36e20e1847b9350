"""Layer tables on shared storage, published together.

A batch writes its rows to all tables under a version number of its own, which readers ignore
until the commit log names it; the log is written last, in one file.  So readers see all layers
either before or after a batch, and what an interrupted batch left behind is never read.  When a run
is taken again, or withdrawn, its commit also hides what earlier versions hold of that run, even if
the new version has no rows.

A batch's files share a folder, whatever runs it holds: their number follows from the amount of data,
not from how far apart the runs' numbers lie.  Silver is stored in buckets by article key, so that looking
up the keys of a batch does not move silver.  The delivery log is no layer: every attempt that is
written there stays and counts at once.

Messages of their own text lie in the outbox one by one.  A digest that goes to everybody is a mailing:
its text is stored once, and the batch's recipients once in address lists, since runs times recipients
soon outgrow everything else.  Readers of the outbox see both as messages.  The delivery log does the
same: neighbours in an address list who share an outcome share a row.

Such rows are so alike that their files are tiny.  Spark judges by the files what it may broadcast, so joins
of the log and of the address lists ask for a merge join, which no size of them can break.
"""

from __future__ import annotations

import time
import zlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from manchete import schemas
from manchete.schemas import ARTICLE_KEY

DELIVERY_RESULTS = StructType(
    [
        StructField("chat_id", StringType()),
        StructField("status_code", schemas.DELIVERY_LOG["status_code"].dataType),
        StructField("ok", schemas.RECIPIENTS["active"].dataType),
        StructField("error", StringType()),
        StructField("attempted_at", TimestampType()),
        StructField("run_id", LongType()),
    ]
)

#: What became of a mailing (the version it was written in) at the places ``first`` to ``last`` of one of its address lists.
MAILING_RESULTS = StructType(
    [StructField("run_id", LongType()), StructField("mailing", LongType())]
    + [StructField(name, IntegerType()) for name in ("list", "first", "last")]
    + [f for f in DELIVERY_RESULTS.fields if f.name not in ("run_id", "chat_id")]
)

#: One row per run of a commit.  ``ids`` numbers from ``first_id`` on belong to the run; ``replaces``
#: hides older rows of the run, ``stays`` keeps the commit's own rows when the run is taken again.
COMMITS = StructType(
    [StructField(name, LongType()) for name in ("version", "run_id", "first_id", "ids", "snapshot_run", "buckets")]
    + [StructField("replaces", StringType()), StructField("stays", BooleanType()), StructField("label", StringType()), StructField("finished_at", TimestampType())]
)

TABLES: dict[str, StructType] = {
    "answers": schemas.FEED_RESPONSES,
    "bronze": schemas.BRONZE,
    "rejects": schemas.REJECTS,
    "silver": StructType(schemas.SILVER.fields + [StructField("run_id", LongType())]),
    "gold_sources": schemas.GOLD_SOURCES,
    "gold_terms": schemas.GOLD_TERMS,
    "digest_rows": schemas.DIGEST_ROWS,
    "digests": schemas.DIGESTS,
    "outbox": schemas.OUTBOX,
    "mailings": schemas.MAILINGS,
    "address_lists": schemas.ADDRESS_LISTS,
}

#: Versions are numbered by the microsecond, so a folder has the files of one day.
VERSIONS_PER_FOLDER = 24 * 60 * 60 * 1_000_000
#: What a commit hides of a run: the rows of earlier takes, or whatever there is.
TAKEN, EVERYTHING = "taken", "everything"


def article_bucket_key() -> Column:
    return F.xxhash64(*ARTICLE_KEY)


def _hides(commits: DataFrame) -> DataFrame:
    """The runs whose older rows these commits hide."""
    return commits.where("run_id IS NOT NULL AND replaces IS NOT NULL").select(
        F.col("run_id").alias("hidden_run"), F.col("version").alias("since"), "replaces"
    )


def _is_hidden() -> Column:
    older = (F.col("run_id") == F.col("hidden_run")) & (F.col("version") < F.col("since"))
    return older & (~F.col("stays") | (F.col("replaces") == EVERYTHING))


@dataclass
class LayerStore:
    """The layer tables of one deployment, under ``root``; one batch at a time may write.

    ``buckets`` is how many tasks can read silver at once; the first commit fixes it.
    """

    spark: SparkSession
    root: str
    buckets: int = 16
    _silver: str | None = field(default=None, init=False, repr=False)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _files(self, table: str, schema: StructType) -> DataFrame:
        """Everything in a table's folder; empty before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._files("commits", COMMITS)

    def _silver_table(self) -> str:
        """Silver's name in the session's catalog, which knows its buckets."""
        if self._silver is None:
            self.buckets = self.commits().agg(F.max("buckets")).first()[0] or self.buckets
            self._silver = f"silver_{zlib.crc32(self.path('silver').encode()):08x}"
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES["silver"].fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._silver} ({columns}, version bigint, bucket_key bigint) USING parquet "
                f"CLUSTERED BY (bucket_key) INTO {self.buckets} BUCKETS LOCATION '{self.path('silver')}'"
            )
        return self._silver

    def _all_rows(self, table: str) -> DataFrame:
        if table == "silver":
            return self.spark.table(self._silver_table())
        return self._files(table, StructType(TABLES[table].fields + [StructField("version", LongType())]))

    def new_version(self) -> int:
        """A number above those of all commits, that no interrupted batch has used."""
        return max(self.last_version() + 1, time.time_ns() // 1000)

    def write(self, df: DataFrame, table: str, version: int) -> DataFrame:
        """Add rows to a version that is not committed yet; returns them as stored."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[table].fields], F.lit(version).cast("long").alias("version"))
        if table == "silver":
            name = self._silver_table()
            # A multiple of the buckets keeps each task within one bucket.
            tasks = -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets) * self.buckets
            out.withColumn("bucket_key", article_bucket_key()).repartition(tasks, "bucket_key").write.insertInto(name)
        else:
            spread = out.hint("rebalance", "run_id") if "run_id" in out.columns else out.hint("rebalance")
            spread = spread.withColumn("folder", F.lit(version // VERSIONS_PER_FOLDER).cast("long"))
            spread.write.mode("append").partitionBy("folder").parquet(self.path(table))
        return self.written(table, version)

    def written(self, table: str, version: int) -> DataFrame:
        """A version's rows, committed or not."""
        return self._all_rows(table).where(F.col("version") == version).select(*TABLES[table].fieldNames())

    def labelled(self, table: str, label: str) -> DataFrame:
        """The rows of the commit with that label."""
        version = self.commits().where(F.col("label") == label).agg(F.max("version")).first()[0]
        return self.written(table, version)

    def commit(
        self, version: int, runs: DataFrame | None = None, replaces: str | None = None, stays: bool = False,
        snapshot_run: int | None = None, label: str | None = None,
    ) -> None:
        """Show a version to readers; ``runs`` has ``run_id``, ``first_id`` and ``ids`` of the runs in it.

        ``snapshot_run`` is the run whose gold counts and digest the version holds, ``label`` names the
        batch for :meth:`holds`.
        """
        marker = self.spark.range(1).select(*[F.lit(None).cast("long").alias(c) for c in ("run_id", "first_id", "ids")])
        rows = marker if runs is None else marker.unionByName(runs.select("run_id", "first_id", "ids"))
        common = {
            "version": F.lit(version), "snapshot_run": F.lit(snapshot_run), "buckets": F.lit(self.buckets),
            "replaces": F.lit(replaces), "stays": F.lit(stays), "label": F.lit(label), "finished_at": F.current_timestamp(),
        }
        rows = rows.withColumns(common).select(*[F.col(f.name).cast(f.dataType) for f in COMMITS.fields])
        # A single file appears at once.
        rows.repartition(1).write.mode("append").parquet(self.path("commits"))

    def holds(self, label: str) -> bool:
        return not self.commits().where(F.col("label") == label).isEmpty()

    def holds_runs(self) -> bool:
        return not self.commits().isEmpty()

    def _committed(self, rows: DataFrame, retaking: DataFrame | None = None, until: int | None = None) -> DataFrame:
        """Those of ``rows`` that readers see, or saw after commit ``until``."""
        commits = self.commits() if until is None else self.commits().where(F.col("version") <= until)
        hides = _hides(commits)
        if retaking is not None:
            hides = hides.unionByName(retaking.select(F.col("run_id").alias("hidden_run"), F.lit(1 << 62).alias("since"), F.lit(TAKEN).alias("replaces")))
        return rows.join(commits.where("run_id IS NULL").select("version", "stays"), "version").join(hides, _is_hidden(), "left_anti")

    def last_version(self) -> int:
        return self.commits().agg(F.max("version")).first()[0] or 0

    def changed_since(self, table: str, version: int) -> bool:
        """Whether a table's rows differ from those after that commit.

        Stored rows never change, so only those that later commits hid or added are compared.
        """
        rows, columns = self._all_rows(table), TABLES[table].fieldNames()
        later = F.col("version") > version
        gone = self._committed(rows, until=version).join(_hides(self.commits().where(later)), _is_hidden(), "left_semi").select(columns)
        new = self._committed(rows.where(later)).select(columns)
        return not (new.exceptAll(gone).isEmpty() and gone.exceptAll(new).isEmpty())

    def read(self, table: str, retaking: DataFrame | None = None) -> DataFrame:
        """The committed rows of a table; those of the runs in ``retaking``, about to be taken again, are left out."""
        rows = self._committed(self._all_rows(table), retaking).select(*TABLES[table].fieldNames())
        if table != "outbox":
            return rows
        mailings = self.mailings(retaking).select("*", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list"))
        # An outer join, since repeated texts are stored in so little space that Spark would broadcast them.
        mailed = mailings.join(self.address_lists(), ["mailing", "list"], "left").select("*", F.explode("chat_ids").alias("chat_id"))
        return rows.unionByName(mailed.select(*rows.columns))

    def mailings(self, retaking: DataFrame | None = None) -> DataFrame:
        """``mailing``, ``run_id``, ``text`` and ``parse_mode`` of each mailing, and the number of its address ``lists``."""
        return self._committed(self._all_rows("mailings"), retaking).select(F.col("version").alias("mailing"), *TABLES["mailings"].fieldNames())

    def address_lists(self) -> DataFrame:
        """The ``chat_ids`` in each ``list`` of a ``mailing``."""
        return self._all_rows("address_lists").select(F.col("version").alias("mailing"), "list", "chat_ids")

    def single_messages(self) -> DataFrame:
        """The messages in the outbox that have a text of their own."""
        return self._committed(self._all_rows("outbox")).select(*TABLES["outbox"].fieldNames())

    def messages_by_run(self) -> DataFrame:
        """How many ``messages`` the outbox has for each run."""
        single = self.single_messages().select("run_id", F.lit(1).cast("long").alias("n"))
        sizes = self._all_rows("address_lists").groupBy("version").agg(F.sum(F.size("chat_ids")).alias("n"))
        mailed = self._committed(self._all_rows("mailings")).join(sizes, "version").select("run_id", "n")
        return single.unionByName(mailed).groupBy("run_id").agg(F.sum("n").alias("messages"))

    def in_outbox(self, messages: DataFrame) -> DataFrame:
        """Those of ``messages`` (``run_id``, ``chat_id`` and more) that the outbox has, without listing all that it has."""
        single = messages.join(self.single_messages().select("run_id", "chat_id"), ["run_id", "chat_id"])
        return single.unionByName(self.places(messages).select(*single.columns))

    def places(self, messages: DataFrame) -> DataFrame:
        """Those of ``messages`` that belong to a ``mailing``, with their ``list`` and the ``place`` in it."""
        people = self.address_lists().select("mailing", "list", F.posexplode("chat_ids").alias("place", "chat_id")).hint("merge")
        return messages.join(self.mailings().select("run_id", "mailing", "lists"), "run_id").join(people, ["mailing", "chat_id"])

    def lacking(self, articles: DataFrame, retaking: DataFrame | None = None) -> DataFrame:
        """The ``articles`` whose key silver does not hold; NULL equals NULL.

        Only the articles move to silver's buckets; silver is read where it lies.
        """
        held = self._committed(self._all_rows("silver"), retaking).select(
            F.col("bucket_key").alias("held_bucket"), *[F.col(k).alias(f"held_{k}") for k in ARTICLE_KEY]
        )
        same = F.col("bucket_key") == F.col("held_bucket")
        for k in ARTICLE_KEY:
            # Written as null-safe equality, this would be a join key as well, and silver would have to move.
            same = same & F.coalesce(F.col(k) == F.col(f"held_{k}"), F.col(k).isNull() & F.col(f"held_{k}").isNull())
        return articles.withColumn("bucket_key", article_bucket_key()).join(held, same, "left_anti").drop("bucket_key")

    def snapshot(self) -> tuple[int, int] | None:
        """Version and run of the newest gold counts and digest."""
        newest = self.commits().where("snapshot_run IS NOT NULL").agg(F.max(F.struct("snapshot_run", "version")).alias("s")).first()["s"]
        return newest and (newest["version"], newest["snapshot_run"])

    def latest(self, table: str) -> DataFrame:
        """The rows of ``gold_sources``, ``gold_terms``, ``digest_rows`` or ``digests`` as of the newest run."""
        version, run_id = self.snapshot() or (0, 0)
        return self.written(table, version).where(F.col("run_id") == run_id)

    def publish(self, **tables: DataFrame) -> None:
        """Write these tables' runs in one commit, in place of what the store has of the runs."""
        version = self.new_version()
        for name, df in tables.items():
            self.write(df, name, version)
        runs = None
        for name in tables:
            found = self.written(name, version).select("run_id")
            runs = found if runs is None else runs.unionByName(found)
        nothing = F.lit(None).cast("long")
        self.commit(version, runs.distinct().select("run_id", nothing.alias("first_id"), nothing.alias("ids")), TAKEN)

    def single_attempts(self) -> DataFrame:
        """The attempts that were logged message by message."""
        return self._files("delivery_log", DELIVERY_RESULTS)

    def mailing_attempts(self) -> DataFrame:
        """The attempts to deliver mailings, as ``MAILING_RESULTS``."""
        return self._files("mailing_log", MAILING_RESULTS)

    def delivery_log(self, runs: DataFrame | None = None) -> DataFrame:
        """Every attempt (for ``runs``, if given), one row per message."""
        single, mailed = self.single_attempts(), self.mailing_attempts()
        if runs is not None:
            single, mailed = (rows.join(runs, "run_id", "left_semi") for rows in (single, mailed))
        chats = F.slice("chat_ids", F.col("first") + 1, F.col("last") - F.col("first") + 1)
        mailed = mailed.hint("merge").join(self.address_lists(), ["mailing", "list"]).select("*", F.explode(chats).alias("chat_id"))
        return single.select(*DELIVERY_RESULTS.fieldNames()).unionByName(mailed.select(*DELIVERY_RESULTS.fieldNames()))

    def mailed_by_run(self) -> DataFrame:
        """How many messages ``n`` of each run were delivered by mailings alone, counted without listing them."""
        place = ["run_id", "mailing", "list"]
        single = self.places(self.single_attempts().where("ok")).select(*place, F.col("place").alias("first"), F.col("place").alias("last"))
        mailed = self.mailing_attempts().where("ok").select(*single.columns)
        before = Window.partitionBy(*place).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)

        def reached(rows: DataFrame, sign: int) -> DataFrame:
            # A place counts once, however often it was served.
            start = F.greatest("first", F.max("last").over(before) + 1)
            return rows.select("run_id", (sign * F.greatest(F.lit(0), F.col("last") - start + 1)).cast("long").alias("n"))

        return reached(mailed.unionByName(single), 1).unionByName(reached(single, -1)).groupBy("run_id").agg(F.sum("n").alias("n"))

    def log_deliveries(self, attempts: DataFrame) -> None:
        """Add attempts to the delivery log; nothing there is ever replaced.

        What a task has sent is logged when that task ends, even if others fail later.
        """
        self._log(attempts, "delivery_log", DELIVERY_RESULTS)

    def log_mailings(self, attempts: DataFrame) -> None:
        """As :meth:`log_deliveries`, for mailings."""
        self._log(attempts, "mailing_log", MAILING_RESULTS)

    def _log(self, attempts: DataFrame, table: str, schema: StructType) -> None:
        out = attempts.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.path(table))
