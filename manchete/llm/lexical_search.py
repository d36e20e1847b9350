"""Ranked search for many queries over posting lists that know their largest impacts.

The documents are indexed in shards: each term's documents with their counts.  A query is searched
in a shard from the best interval of documents on.  Range-maximum tables tell the largest impact
that each term has in an interval, and their weighted sum bounds every score in it.  An interval is
split at the document of its largest impact, which is scored, until no bound reaches the scores
found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.storage import prepare, read_in_task, store, store_for_tasks

TOP = 10
#: A shard ends with the document that fills it; a task holds so many queries or terms at once.
SHARD_WORDS, SHARD_DOCUMENTS, QUERIES_AT_ONCE, TERMS_AT_ONCE = 1 << 21, 1 << 16, 4096, 1 << 20
#: How much of a document's length counts, and the scale of impacts.
LENGTH_PERCENT, SCALE = 75, 1_000_000_000

_MOST_INTERVALS = 256
_SHARD = pa.schema(
    [("n_docs", pa.int64()), ("n_words", pa.int64())]
    + [(name, pa.binary()) for name in ("doc_ids", "lengths", "terms", "sizes", "places", "counts")]
)
_SHARD_SQL = "n_docs long, n_words long, doc_ids binary, lengths binary, terms binary, sizes binary, places binary, counts binary"


def _index(doc_ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """One shard: its documents by ascending id, and the posting list of each term by ascending hash."""
    order = np.argsort(np.array(doc_ids), kind="stable")
    texts = [texts[i] for i in order]
    lengths = np.array([len(x) for x in texts])
    terms, term = np.unique(np.concatenate(texts), return_inverse=True)
    pairs, counts = np.unique(term * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    columns = {
        "n_docs": np.count_nonzero(lengths), "n_words": lengths.sum(), "doc_ids": np.array(doc_ids, "<i8")[order],
        "lengths": lengths.astype("<u4"), "terms": terms.astype("<u8"), "sizes": np.bincount(pairs // len(texts), minlength=len(terms)).astype("<u4"),
        "places": (pairs % len(texts)).astype("<u2"), "counts": counts.astype("<u4"),
    }
    values = [x.tobytes() if isinstance(x, np.ndarray) else int(x) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, _SHARD)], schema=_SHARD)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, doc_ids, texts, held = words.WordHashes(words.split_plain_words), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), words.text_bytes(batch.column("text"))):
            doc_ids.append(doc_id)
            texts.append(hashes.of(text))
            held += len(texts[-1])
            if held >= SHARD_WORDS or len(texts) == SHARD_DOCUMENTS:
                yield _index(doc_ids, texts)
                doc_ids, texts, held = [], [], 0
    if texts:
        yield _index(doc_ids, texts)


def build_index(docs: DataFrame) -> DataFrame:
    """Index every whole text of ``docs`` (``doc_id``: integer, ``text``) once, for any number of searches.

    Rows without a doc_id can't be found and are left out; a repeated doc_id is a document each time.
    """
    prepare(docs.sparkSession)
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return store(known.mapInArrow(_build, _SHARD_SQL), "search-index")


class Shard:
    """The posting lists of the terms that are asked for, with the impact of each entry."""

    def __init__(self, row: dict, asked: np.ndarray, mean: tuple[int, int]):
        self.doc_ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        terms, sizes = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        self.terms, chosen, _ = np.intersect1d(terms, asked, assume_unique=True, return_indices=True)
        ends = np.cumsum(sizes)[chosen]
        sizes = sizes[chosen]
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        entries = np.arange(sizes.sum()) + np.repeat(ends - sizes - self.starts, sizes)
        self.places = np.frombuffer(row["places"], "<u2")[entries].astype(np.int64)
        counts = np.frombuffer(row["counts"], "<u4")[entries].astype(np.int64)
        n_docs, n_words = mean
        length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * lengths * n_docs) // max(n_words, 1)
        self.impacts = (SCALE * counts) // (1000 * counts + 8 * length[self.places])
        # Entries by list and document, to find a document in any list.
        self.keys = np.repeat(np.arange(len(sizes)), sizes) * len(self.doc_ids) + self.places
        # Per power of two, the entry of the largest impact among so many from each entry on.
        self.largest = [np.arange(len(entries))]
        while 2 << (len(self.largest) - 1) <= sizes.max(initial=0):
            last, half = self.largest[-1], 1 << (len(self.largest) - 1)
            other = last[half:]
            last = last[: len(other)]
            self.largest.append(np.where(self.impacts[last] >= self.impacts[other], last, other))
        width = len(self.largest[0])
        self.largest = np.stack([np.append(x, np.zeros(width - len(x), np.int64)) for x in self.largest]) if width else np.zeros((1, 1), np.int64)

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact from ``low`` to before ``high``, within one list, and its entry; 0 where that is empty."""
        size = high - low
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        some = size > 0
        a, b = self.largest[level, np.where(some, low, 0)], self.largest[level, np.where(some, high - (1 << level), 0)]
        entry = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return np.where(some, self.impacts[entry], 0), entry


def search(shard: Shard, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` best rows (score, doc_id), best first, among ``best`` and the shard's documents."""
    chosen = np.searchsorted(shard.terms, terms)
    found = chosen < len(shard.terms)
    found[found] = shard.terms[chosen[found]] == terms[found]
    lists, weights = chosen[found], weights[found]
    if not len(lists):
        return best
    low, high, base = shard.starts[lists][None, :], shard.ends[lists][None, :], lists * len(shard.doc_ids)

    def bounded(first: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals by first document and entries, with their bound and the document to split them at."""
        impacts, entries = shard.peaks(low, high)
        parts = impacts * weights
        widest = parts.argmax(axis=1)
        return first, low, high, parts.sum(axis=1), shard.places[entries[np.arange(len(entries)), widest]]

    waiting, width = bounded(np.zeros(1, np.int64), low, high), 1
    while True:
        first, low, high, bound, split = waiting
        live = bound > 0
        if len(best) == top:
            # An equal score counts only with a lower id, and ids rise within a shard.
            live &= (bound > best[-1, 0]) | ((bound == best[-1, 0]) & (shard.doc_ids[first] < best[-1, 1]))
        order = np.flatnonzero(live)
        if not len(order):
            return best
        if len(order) > width:
            order = order[np.argpartition(-bound[order], width - 1)]
        now, later = order[:width], order[width:]
        document = split[now]
        place = np.searchsorted(shard.keys, base[None, :] + document[:, None])
        held = shard.keys[np.minimum(place, len(shard.keys) - 1)] == base[None, :] + document[:, None]
        scores = (np.where(held, shard.impacts[np.minimum(place, len(shard.keys) - 1)], 0) * weights).sum(axis=1)
        best = np.concatenate([best, np.stack([scores, shard.doc_ids[document]], axis=1)])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))][:top]
        after = np.minimum(document + 1, len(shard.doc_ids) - 1)
        halves = bounded(np.append(first[now], after), np.concatenate([low[now], place + held]), np.concatenate([place, high[now]]))
        waiting = tuple(np.concatenate([x[later], y]) for x, y in zip(waiting, halves))
        width = min(2 * width, _MOST_INTERVALS)


def _frequencies(folder: str):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents of each shard every term of ``folder`` occurs."""
        for batch in batches:
            for terms, sizes in zip(batch.column("terms").to_pylist(), batch.column("sizes").to_pylist()):
                for asked in read_in_task(folder, TERMS_AT_ONCE):
                    found, places, _ = np.intersect1d(np.frombuffer(terms, "<u8"), asked.column("term").to_numpy().view(np.uint64), return_indices=True)
                    columns = [found.view(np.int64), np.frombuffer(sizes, "<u4")[places].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["term", "n"])

    return frequencies


_FOUND = pa.schema([("query", pa.int64()), ("score", pa.int64()), ("doc_id", pa.int64())])


def _search_shards(folder: str, mean: tuple[int, int], top: int):
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of all shards of a task for each query; each shard starts from those found before."""
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for block in read_in_task(folder, QUERIES_AT_ONCE):
                    terms = [np.array(x, np.int64).view(np.uint64) for x in block.column("terms").to_pylist()]
                    shard = Shard(row, np.unique(np.concatenate(terms)), mean)
                    for query, asked, weights in zip(block.column("query").to_pylist(), terms, block.column("weights").to_pylist()):
                        before = best.get(query, np.zeros((0, 2), np.int64))
                        best[query] = search(shard, asked, np.array(weights), before, top)
        for query, rows in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), query)), pa.array(rows[:, 0]), pa.array(rows[:, 1])], schema=_FOUND)

    return search_shards


def _terms(items: DataFrame) -> DataFrame:
    """``query`` and ``term``, once for each word of a text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = words.WordHashes(words.split_plain_words)
        for batch in batches:
            found = [hashes.of(text).view(np.int64) for text in words.text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(found, pa.list_(pa.int64()))], names=["query", "terms"])

    return items.select("query", "text").mapInArrow(split, "query long, terms array<long>").select("query", F.explode("terms").alias("term"))


def rank_documents(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of an index for each item.

    ``index`` comes from :func:`build_index`; ``items`` has ``item_id`` and ``text``, whose repeated
    words count as often.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by ascending doc_id.  An item has fewer rows where fewer documents share a word with it, and none
    if its text is null or empty.  Rows that repeat an item are one item; an id with several texts
    has a ranking for each.
    """
    queries = items.select("item_id", "text").distinct().withColumn("query", F.xxhash64("item_id", "text"))
    terms = store(_terms(queries).groupBy("query", "term").agg(F.count(F.lit(1)).alias("times")), "query-terms")
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    frequencies = index.mapInArrow(_frequencies(store_for_tasks(terms.select("term").distinct(), "asked-terms")), "term long, n long")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.sum("n") + 1)))
    weights = frequencies.groupBy("term").agg(weight.alias("weight"))
    weighted = terms.join(weights, "term").groupBy("query").agg(
        F.collect_list("term").alias("terms"), F.collect_list(F.col("weight") * F.col("times")).alias("weights")
    )
    found = index.mapInArrow(_search_shards(store_for_tasks(weighted, "queries"), (n_docs, n_words), top), "query long, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")
