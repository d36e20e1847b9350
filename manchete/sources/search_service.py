"""The news search service as a Spark data source, for single reads and for polling.

The caller supplies ``get``, a plain function that answers one request.  A read makes one request, and
one task, for each phrase, language and page; filters on ``q`` and ``language`` become requests, so only
what is asked for is fetched::

    register(spark, get)
    spark.read.format("news_search").load().where("q IN ('chip', 'ia') AND language = 'pt'")

As a stream, the source asks for each phrase's news since the last batch.  Its offset is the time up to
which it has asked, so a job that was stopped goes on where it ended: the times asked for neither leave
gaps nor overlap, and a long stop costs one longer request instead of many.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator
from itertools import product

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from manchete.operators.transport import FETCH_RESULT, GetFn, answer

FORMAT = "news_search"
SEARCH_RESULT = "q string, language string, page int, fetched_at timestamp, http_status int, body string"
DEFAULT_POLL_SECONDS = 60
#: Phrases that one stream may ask for; request ids leave room for as many in each run.
MAX_PHRASES = 1 << 16


class SearchReader(DataSourceReader):
    """One request for each phrase, language and page that the filters name."""

    def __init__(self, get: GetFn, pages: int):
        self.get, self.pages = get, pages
        self.wanted: dict[str, list] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if column not in ("q", "language"):
                yield condition
                continue
            values = condition.value if isinstance(condition, In) else [condition.value]
            known = self.wanted.get(column, values)
            self.wanted[column] = [x for x in dict.fromkeys(values) if x is not None and x in known]

    def partitions(self) -> list[InputPartition]:
        if "q" not in self.wanted:
            raise ValueError("name the phrases to search for, as in where(\"q = 'chip'\")")
        # Without a filter, the service searches all languages.
        asked = product(self.wanted["q"], self.wanted.get("language", [None]), range(1, self.pages + 1))
        return [InputPartition(dict(zip(("q", "language", "page"), x))) for x in asked] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        request = partition.value
        if request is not None:
            yield (*request.values(), *answer(self.get, request))


class PollingReader(DataSourceStreamReader):
    """Per batch, one request for each phrase, over the time since the last batch."""

    def __init__(self, get: GetFn, phrases: list[str], language: str | None, since: int, seconds: int):
        if len(phrases) > MAX_PHRASES:
            raise ValueError(f"a stream asks for at most {MAX_PHRASES} phrases")
        self.get, self.phrases, self.language, self.seconds = get, phrases, language, seconds
        self.since = since // seconds * seconds

    def initialOffset(self) -> dict:
        return {"until": self.since}

    def latestOffset(self) -> dict:
        return {"until": max(self.since, int(time.time()) // self.seconds * self.seconds)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if start["until"] >= end["until"]:
            return []
        run_id = end["until"] // self.seconds
        times = {"published_from": start["until"], "published_to": end["until"], "language": self.language}
        ids = lambda place: {"run_id": run_id, "request_id": run_id * MAX_PHRASES + place}
        return [InputPartition({"q": q, **times, **ids(i)}) for i, q in enumerate(self.phrases)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        request = partition.value
        yield (request["request_id"], request["request_id"], request["run_id"], *answer(self.get, request))


def register(spark: SparkSession, get: GetFn, name: str = FORMAT) -> None:
    """Make the service readable as format ``name``.

    Reads take the option ``pages`` (1).  They return one row for each request, with the columns of
    ``SEARCH_RESULT``; ``get`` receives ``q``, ``language`` (None: all) and ``page``.

    Streams take ``phrases`` (a JSON list), ``since`` (seconds since 1970; where polling begins, the same
    at every start), ``language`` and ``seconds`` between polls (60), and return landed responses.  There
    ``get`` receives ``q``, ``language`` and the times ``published_from`` (included) and ``published_to``
    (excluded) in seconds since 1970.  A call that raises gives a response without status and body.
    """

    class SearchService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return FETCH_RESULT if "phrases" in self.options else SEARCH_RESULT

        def reader(self, schema: StructType) -> DataSourceReader:
            return SearchReader(get, int(self.options.get("pages", 1)))

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            seconds = int(self.options.get("seconds", DEFAULT_POLL_SECONDS))
            phrases = json.loads(self.options["phrases"])
            return PollingReader(get, phrases, self.options.get("language"), int(self.options["since"]), seconds)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SearchService)
