"""Landed search responses -> validated article rows -> bronze, plus rejects.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps JSON types exact: an absent key, a ``null`` value, a string that merely
looks like an object and a real object all stay distinguishable, and bad JSON
becomes NULL instead of failing the job.  Every per-article test below is a
``Column`` function of one list element, so it runs both on exploded rows and
inside higher-order functions over the whole list (``filter`` / ``aggregate``)
when only per-response counts are needed, which avoids the explode and any
shuffle.

Ids follow arrival: elements of usable lists are numbered in order of
``(run_id, response_id, pos)``.  Only one narrow row per response takes part
in the running sum; see :func:`assign_ids`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.schemas import DEFAULT_CONTENT

# Keys an article must carry, in the order their absence is reported.
REQUIRED_KEYS = ["title", "description", "url", "source", "publishedAt"]

# yyyy-mm-dd, T or space, hh:mm:ss, optional fraction, optional Z or +-hh:mm.
PUBLISHED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

# Response ids per block of the id prefix sum; bounds the rows one window task sorts.
ID_BLOCK = 4096


def parse_body(body: Column) -> Column:
    """The body as VARIANT, NULL when it is not valid JSON.

    The parser stops after the first value, so the body is read as the only
    element of a list: text after the object then breaks the list.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    ends_in_object = F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    return F.when(ends_in_object & (F.size(listed) == 1), listed[0])


def articles_of(doc: Column) -> Column:
    """``array<variant>`` of the ``articles`` list; NULL unless the body is an object holding a list."""
    return F.try_variant_get(doc, "$.articles", "array<variant>")


def api_status(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.status", "string")


def as_object(el: Column) -> Column:
    """A list element as ``map<string,variant>``; NULL for null and non-object elements."""
    return F.try_variant_get(el, "$", "map<string,variant>")


def _str(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def article_fields(el: Column, obj: Column | None = None) -> dict[str, Column]:
    """Named expressions over one element: presence flags and string values.

    ``obj`` is the element already read as an object (``as_object(el)``); a
    caller that needs many fields passes it in as a column so the element is
    converted once per row rather than once per field.
    """
    m = as_object(el) if obj is None else obj
    src = as_object(m["source"])
    pub = _str(m["publishedAt"])
    return {
        "is_object": m.isNotNull(),
        "title": _str(m["title"]),
        "description": _str(m["description"]),
        "url": _str(m["url"]),
        "source_name": _str(src["name"]),
        "published_at": pub,
        "content": _str(m["content"]),
        "has_content": _has(m, "content"),
        "has_source_name": _has(src, "name"),
        **{f"has_{k}": _has(m, k) for k in REQUIRED_KEYS},
    }


def parse_published_at(text: Column) -> Column:
    """Zoneless time of a well-formed publishedAt; any zone suffix is dropped, not applied.

    NULL when the text does not have the accepted shape or names no real date
    and time (month 13, February 30, hour 25).
    """
    local = F.regexp_replace(F.regexp_replace(text, ZONE_SUFFIX_PATTERN, ""), " ", "T")
    return F.when(text.rlike(PUBLISHED_AT_PATTERN), local.try_cast("timestamp_ntz"))


def reject_reason(el: Column, obj: Column | None = None) -> Column:
    """Why an element cannot enter bronze, or NULL when it is accepted.

    The first absent required key wins; a null or non-object element counts as
    missing its title.  Then a source that is null, not an object or has no
    ``name`` key; then a non-null publishedAt that does not parse.  Null values
    are accepted.
    """
    f = article_fields(el, obj)
    reason = F.when(~f["is_object"], F.lit("missing:title"))
    for key in REQUIRED_KEYS:
        reason = reason.when(~f[f"has_{key}"], F.lit(f"missing:{key}"))
    pub = f["published_at"]
    return reason.when(~f["has_source_name"], F.lit("missing:source.name")).when(
        pub.isNotNull() & parse_published_at(pub).isNull(), F.lit("bad_timestamp")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``usable``, ``api_status``, ``articles`` and ``n_articles`` to landed responses."""
    keep = [F.col(c) for c in responses.columns]
    doc = responses.select(*keep, parse_body(F.col("body")).alias("__doc"))
    lists = doc.select(
        *keep,
        articles_of(F.col("__doc")).alias("articles"),
        api_status(F.col("__doc")).alias("api_status"),
    )
    usable = F.col("articles").isNotNull()
    return lists.select(
        *keep,
        "articles",
        "api_status",
        usable.alias("usable"),
        F.when(usable, F.size("articles").cast("int")).alias("n_articles"),
    )


def response_audit(responses: DataFrame) -> DataFrame:
    """Per response: usable, api_status, list length and rejected elements, without exploding."""
    parsed = parse_responses(responses)
    rejected = F.size(F.filter("articles", lambda el: reject_reason(el).isNotNull())).cast("int")
    return parsed.withColumn("n_rejected", F.when(F.col("usable"), rejected))


def explode_articles(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "run_id")) -> DataFrame:
    """One row per list element of usable responses, ``pos`` from 0, element as VARIANT ``el``."""
    parsed = parse_responses(responses)
    return parsed.where(F.col("usable")).select(
        *keep, F.posexplode("articles").alias("pos", "el")
    ).withColumn("pos", F.col("pos").cast("int"))


def raw_elements(responses: DataFrame) -> DataFrame:
    """Exploded elements with their raw string fields, before validation."""
    rows = explode_articles(responses)
    f = article_fields(F.col("el"))
    return rows.select(
        "response_id",
        "pos",
        f["is_object"].alias("is_object"),
        f["title"].alias("title"),
        f["url"].alias("url"),
        f["source_name"].alias("source_name"),
        f["published_at"].alias("published_at"),
        f["has_content"].alias("has_content"),
    )


def elements(responses: DataFrame) -> DataFrame:
    """Every element of usable lists and every unusable response, from one parse of each body.

    ``reason`` is NULL for accepted articles.  An unusable response is one row
    without ``pos``.  ``raw`` holds the text of whatever is rejected.
    """
    parsed = parse_responses(responses)
    unusable = ~F.col("usable")
    # The outer explode keeps unusable responses, and keeps Spark from filtering on the parsed list,
    # which would parse every body twice.
    rows = parsed.select(
        "response_id", "run_id", "fetched_at",
        F.when(unusable, F.lit("bad_response")).alias("fault"),
        F.when(unusable, F.col("body")).alias("bad_body"),
        F.posexplode_outer("articles").alias("pos", "el"),
    ).where(F.col("pos").isNotNull() | F.col("fault").isNotNull()).withColumn("obj", as_object(F.col("el")))
    f = article_fields(F.col("el"), F.col("obj"))
    content = F.when(f["has_content"], f["content"]).otherwise(F.lit(DEFAULT_CONTENT))
    return rows.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "run_id",
        "fetched_at",
        "bad_body",
        "el",
        F.coalesce("fault", reject_reason(F.col("el"), F.col("obj"))).alias("reason"),
        f["title"].alias("titulo"),
        f["description"].alias("descricao"),
        f["url"].alias("url"),
        f["source_name"].alias("fonte"),
        parse_published_at(f["published_at"]).alias("data_publicacao"),
        content.alias("conteudo_completo"),
    ).withColumn(
        "raw", F.when(F.col("reason").isNotNull(), F.coalesce("bad_body", F.col("el").cast("string")))
    ).drop("bad_body", "el")


def response_offsets(rows: DataFrame) -> DataFrame:
    """``(run_id, response_id, offset)``: elements in usable responses before this one.

    Order is ``(run_id, response_id)``.  Responses are cut into blocks of
    ``ID_BLOCK`` consecutive response ids within a run; the block totals are
    summed by one small window over blocks, and each response's offset inside
    its block by a window partitioned by block, so no task sorts more than one
    block of responses.
    """
    narrow = rows.where(F.col("pos").isNotNull()).groupBy("run_id", "response_id").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("block", F.floor(F.col("response_id") / ID_BLOCK))
    blocks = narrow.groupBy("run_id", "block").agg(F.sum("n").alias("block_n"))
    block_order = Window.orderBy("run_id", "block").rowsBetween(Window.unboundedPreceding, -1)
    block_base = blocks.select(
        "run_id", "block", F.coalesce(F.sum("block_n").over(block_order), F.lit(0)).alias("base")
    )
    in_block = Window.partitionBy("run_id", "block").orderBy("response_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return narrow.withColumn("inner", F.coalesce(F.sum("n").over(in_block), F.lit(0))).join(
        block_base, ["run_id", "block"]
    ).select("run_id", "response_id", (F.col("base") + F.col("inner")).alias("offset"))


def number(rows: DataFrame, id_base: int = 0, shifts: DataFrame | None = None) -> DataFrame:
    """Add ``id`` to the rows of :func:`elements`: ``id_base`` plus the element's 1-based number in arrival order.

    ``shifts`` (``run_id``, ``shift``) moves the ids of whole runs.  The rows are read twice, so callers
    store them first.  Unusable responses get no id.
    """
    numbered = rows.join(response_offsets(rows), ["run_id", "response_id"], "left")
    if shifts is not None:
        numbered = numbered.join(shifts, "run_id", "left").withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0))).drop("shift")
    return numbered.withColumn("id", (F.lit(id_base) + F.col("offset") + F.col("pos") + 1).cast("long")).drop("offset")


def bronze_rows(numbered: DataFrame) -> DataFrame:
    """Accepted elements in bronze column order."""
    return numbered.where(F.col("reason").isNull()).select(
        "id", "titulo", "descricao", "url", "fonte", "data_publicacao", "conteudo_completo", "run_id"
    )


def rejects(rows: DataFrame) -> DataFrame:
    """Unusable responses (``bad_response``, pos NULL) and rejected elements, with raw text."""
    return rows.where(F.col("reason").isNotNull()).select("response_id", "pos", "reason", "raw", "run_id")


def count_rejects(rejected: DataFrame, *by: str) -> DataFrame:
    """Rejects ``n`` per group, and how many ``responses`` they come from."""
    return rejected.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("response_id").alias("responses"))


def first_faults(rows: DataFrame) -> DataFrame:
    """Per run with rejects, the first of them by response and list position: ``response_id``, ``pos``, ``reason``."""
    first = F.min(F.struct("response_id", "pos", "reason")).alias("first")
    return rejects(rows).groupBy("run_id").agg(first).select("run_id", "first.*")
