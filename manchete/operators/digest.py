"""The newest articles rendered as a Markdown digest message.

``latest_n`` is an ``ORDER BY … LIMIT`` that Catalyst plans as
``TakeOrderedAndProject``: each task keeps its own top ``n`` and only those
rows reach the final merge, so the cost is one scan of silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.text import escape_markdown, none_if_null
from manchete.schemas import DEFAULT_DIGEST_SIZE, DIGEST_HEADER
from manchete.session import stored


def newest_first(time_col: str = "data_publicacao", id_col: str = "id", nulls_first: bool = False):
    """Sort order: newest first, ties by ascending id."""
    t = F.desc_nulls_first(time_col) if nulls_first else F.desc_nulls_last(time_col)
    return [t, F.asc(id_col)]


def latest_n(
    silver: DataFrame, n: int = DEFAULT_DIGEST_SIZE, nulls_first: bool = False, dated_only: bool = True
) -> DataFrame:
    """The ``n`` newest rows with a ``pos`` column 1..n.

    ``dated_only`` drops rows without a publication time (the digest cannot
    print them); with ``nulls_first`` undated rows sort before every date.
    """
    rows = silver.where(F.col("data_publicacao").isNotNull()) if dated_only else silver
    top = rows.orderBy(*newest_first(nulls_first=nulls_first)).limit(n)
    # The window runs over at most n rows.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*newest_first(nulls_first=nulls_first))))


def format_published_at(c: Column) -> Column:
    """dd/mm/yyyy HH:MM, 24-hour, seconds cut (session time zone must be UTC)."""
    return F.date_format(c, "dd/MM/yyyy HH:mm")


def format_digest_item(titulo: Column, url: Column, data_text: Column, escape: bool = False) -> Column:
    """One digest entry; NULL title or url prints as None."""
    t, u = none_if_null(titulo), none_if_null(url)
    if escape:
        t, u = escape_markdown(t), escape_markdown(u)
    return F.concat(
        F.lit("*Notícia:* "), t, F.lit("\n*URL:* "), u, F.lit("\n*Data:* "), data_text, F.lit("\n\n")
    )


def digest_items(latest: DataFrame, escape: bool = False) -> DataFrame:
    """Add ``data_text`` and ``item`` to ranked rows."""
    return latest.withColumn("data_text", format_published_at(F.col("data_publicacao"))).withColumn(
        "item", format_digest_item(F.col("titulo"), F.col("url"), F.col("data_text"), escape)
    )


def concat_items(pos: str = "pos", item: str = "item") -> Column:
    """Aggregate: header, then the items in ``pos`` order; no rows gives the header alone."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(item).alias("i"))))
    return F.concat(F.lit(DIGEST_HEADER), F.array_join(F.transform(ordered, lambda x: x["i"]), ""))


def digest_text(silver: DataFrame, n: int = DEFAULT_DIGEST_SIZE, escape: bool = False) -> DataFrame:
    """Exactly one row ``text``: the digest of the newest ``n`` dated rows."""
    items = digest_items(latest_n(silver, n), escape)
    return items.agg(concat_items().alias("text"))


def _ranked(rows: DataFrame, group: list[str], n: int) -> DataFrame:
    """Top ``n`` per ``group`` newest first; Catalyst adds a partial WindowGroupLimit."""
    w = Window.partitionBy(*group).orderBy(*newest_first())
    return rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)


def render_per_group(items: DataFrame, group: str) -> DataFrame:
    """One digest text per ``group`` value from ranked rows holding ``item`` and ``pos``.

    Each group holds at most the digest size of items, so collecting them is
    bounded.
    """
    return items.groupBy(group).agg(concat_items().alias("text"))


def personalized(silver: DataFrame, recipients: DataFrame, n: int = DEFAULT_DIGEST_SIZE) -> DataFrame:
    """Per recipient ``(chat_id, keywords)``: the digest of its newest ``n`` matching dated rows.

    The newest ``n`` articles matching any of a recipient's keywords are among
    the union of the newest ``n`` per keyword, so the work is: match titles
    against the distinct keywords, keep the top ``n`` per keyword (partial
    limit before the shuffle, so a keyword matching a third of silver sends
    ``n`` rows per task), join those few rows to the recipients' keywords and
    keep the top ``n`` per chat.  Recipients without keywords get the global
    newest ``n``.  A recipient matching nothing gets the header alone.
    """
    from manchete.operators.recipients import keyword_matches

    dated = silver.where(F.col("data_publicacao").isNotNull()).select("id", "titulo", "url", "data_publicacao")
    follows = recipients.select("chat_id", F.explode("keywords").alias("keyword"))
    distinct_kw = follows.select("keyword").distinct()
    per_keyword = _ranked(
        keyword_matches(dated, distinct_kw, keep=("id", "data_publicacao")), ["keyword"], n
    ).drop("pos")
    by_keyword = follows.join(per_keyword, "keyword").select("chat_id", "id", "data_publicacao").distinct()

    everyone = latest_n(dated, n).select(F.lit(1).alias("__all"), "id", "data_publicacao")
    no_kw = recipients.where(F.size("keywords") == 0).select("chat_id", F.lit(1).alias("__all"))
    by_default = no_kw.join(F.broadcast(everyone), "__all").drop("__all")

    chosen = _ranked(by_keyword.unionByName(by_default), ["chat_id"], n)
    items = digest_items(
        chosen.join(dated.select("id", "titulo", "url"), "id").select(
            "chat_id", "pos", "titulo", "url", "data_publicacao"
        )
    )
    texts = render_per_group(items, "chat_id")
    header_only = F.lit(DIGEST_HEADER)
    return recipients.select("chat_id").join(texts, "chat_id", "left").select(
        "chat_id", F.coalesce(F.col("text"), header_only).alias("text")
    )


def unseen(silver: DataFrame, recipients: DataFrame, log: DataFrame, n: int = DEFAULT_DIGEST_SIZE) -> DataFrame:
    """Per recipient ``chat_id``: the digest of the newest ``n`` dated rows that no delivered digest showed them.

    ``silver`` has the ``run_id`` that inserted each row; the digest of a run shows the newest ``n``
    rows by then.  ``log`` has delivered messages as ``(run_id, chat_id)``.

    Articles that were shown to anyone, and the newest ``n`` others, are ranked newest first.  The
    k-th article new to a recipient then has rank k plus the number of seen ones with fewer than k
    new ones before them, so nobody's unseen articles are listed.
    """
    from manchete.operators.history import run_index, running_top_k

    dated = silver.where(F.col("data_publicacao").isNotNull()).select("id", "titulo", "url", "data_publicacao", "run_id")
    sent = log.join(recipients, "chat_id", "left_semi").select("run_id", "chat_id").distinct()
    runs = run_index(dated.select("run_id").unionByName(sent.select("run_id")))
    shown = running_top_k(dated.join(runs, "run_id").drop("run_id"), runs, n).join(runs, "t").select("run_id", "id")
    seen = stored(sent.join(shown, "run_id").select("chat_id", "id").distinct(), "seen")
    known = seen.select("id").distinct()
    others = dated.join(known, "id", "left_anti").orderBy(*newest_first()).limit(n)
    # One row per article that was ever in a digest.
    ranked = dated.join(known, "id", "left_semi").unionByName(others).withColumn(
        "rank", F.row_number().over(Window.orderBy(*newest_first()))
    )
    order = Window.partitionBy("chat_id").orderBy("rank")
    new_before = seen.join(ranked.select("id", "rank"), "id").withColumn("new_before", F.col("rank") - F.row_number().over(order))
    places = range(1, n + 1)
    skipped = new_before.groupBy("chat_id").agg(F.array(*[F.count_if(F.col("new_before") < k) for k in places]).alias("skipped"))
    wanted = recipients.select("chat_id").join(skipped, "chat_id", "left").select(
        "chat_id", F.posexplode(F.coalesce("skipped", F.array(*[F.lit(0).cast("long") for _ in places]))).alias("pos", "skip")
    )
    items = digest_items(wanted.withColumn("rank", F.col("skip") + F.col("pos") + 1).join(ranked, "rank"))
    texts = render_per_group(items, "chat_id")
    return recipients.select("chat_id").join(texts, "chat_id", "left").select(
        "chat_id", F.coalesce("text", F.lit(DIGEST_HEADER)).alias("text")
    )


def latest_by_run(new: DataFrame, earlier: DataFrame, n: int = DEFAULT_DIGEST_SIZE) -> DataFrame:
    """What the digest shows after each run that brought ``new`` silver rows: ``run_id``, ``pos`` and the article.

    ``earlier`` holds the newest ``n`` dated rows from before all these runs.  A run whose rows and
    predecessors are all undated has no row here.
    """
    from manchete.operators.history import run_index, running_top_k

    runs = run_index(new)
    item = ["id", "titulo", "url", "data_publicacao"]
    dated = new.join(runs, "run_id").where(F.col("data_publicacao").isNotNull()).select("t", *item)
    seed = earlier.select(F.lit(0).cast("long").alias("t"), *item)
    return running_top_k(dated.unionByName(seed), runs, n).join(runs, "t").drop("t")


def text_by_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id`` and ``text`` of the digest for each of ``runs``; without rows, the header alone."""
    texts = render_per_group(digest_items(rows), "run_id")
    return runs.select("run_id").distinct().join(texts, "run_id", "left").select(
        "run_id", F.coalesce("text", F.lit(DIGEST_HEADER)).alias("text")
    )


# Recipients in an address list, and the fewest lists, which can be served side by side.
LIST_SIZE = 500
MIN_LISTS = 64


def list_of(chat_id: str, lists: Column) -> Column:
    """The number of the address list that a chat belongs to."""
    return F.pmod(F.hash(chat_id), lists)


def address_lists(recipients: DataFrame, lists: int) -> DataFrame:
    """The recipients dealt into lists: ``list`` and its ``chat_ids``."""
    people = F.collect_list(F.struct("chat_id"))  # a struct, since a NULL would be left out
    return recipients.groupBy(list_of("chat_id", F.lit(lists)).alias("list")).agg(people["chat_id"].alias("chat_ids"))


def address(digest: DataFrame, recipients: DataFrame, parse_mode: str) -> DataFrame:
    """Outbox rows ``(chat_id, text, parse_mode)``: the one-row digest for every recipient.

    The digest side is exactly one row, so it is broadcast and joined on a
    constant key: a hash join with no shuffle of the recipients.
    """
    one = digest.select(F.lit(1).alias("__k"), "text")
    return (
        recipients.select("chat_id", F.lit(1).alias("__k"))
        .join(F.broadcast(one), "__k")
        .select("chat_id", "text", F.lit(parse_mode).alias("parse_mode"))
    )
