"""Passages of benchmark items in training documents, found through an FM-index of each shard.

Every run of ten words of an item is a phrase.  A task takes its documents in shards and builds an
index over each: the words before the sorted suffixes, as a wavelet matrix.  Phrases are searched
from their last word back, all at once, and their occurrences located from sampled suffixes.
Overlapping occurrences merge into spans that can be cut out.

A phrase can only lie where the benchmark's words follow one another for long enough; other words
are left out of the index, which keeps it small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.storage import prepare, read_in_task, store_for_tasks
from manchete.llm.wavelet import Ranks

PHRASE_WORDS = 10
#: A shard ends with the document that fills it; a task holds the phrases of so many items at once.
SHARD_BYTES, ITEMS_AT_ONCE = 1 << 25, 4096

#: One suffix in so many keeps its place.
_SAMPLED = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the sorted suffixes start, by prefix doubling; the last number must occur only there."""
    rank, step = np.unique(text, return_inverse=True)[1], 1
    while True:
        keys = rank * (len(text) + 1) + np.append(rank[step:] + 1, np.zeros(min(step, len(text)), np.int64))
        order = np.argsort(keys)
        sorted_keys = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.append(0, np.cumsum(sorted_keys[1:] != sorted_keys[:-1]))
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class FmIndex:
    """Finds phrases in a sequence of positive numbers."""

    def __init__(self, numbers: np.ndarray):
        text = np.append(numbers, 0)
        order = suffix_order(text)
        self.size, self.before = len(text), Ranks(text[order - 1])
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        sampled = order % _SAMPLED == 0
        self.rows, self.places = np.flatnonzero(sampled), order[sampled]

    def _step_back(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[numbers] + self.before.count(numbers, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last suffix (exclusive) that begin with each phrase; zeros before a phrase are no part of it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for number in phrases.T[::-1]:
            live = np.flatnonzero((low < high) & (number > 0))
            known = number[live] < len(self.smaller) - 1
            high[live[~known]] = 0
            live = live[known]
            low[live], high[live] = (self._step_back(number[live], x[live]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start: steps back to a sampled one, added to its place."""
        found, live, rows = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows.copy()
        while len(live):
            near = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
            known = self.rows[near] == rows
            found[live[known]] += self.places[near[known]]
            live, rows = live[~known], rows[~known]
            found[live] += 1
            rows = self._step_back(self.before.at(rows), rows)
        return found


class Phrases:
    """The phrases of a block of items, over numbers for their words."""

    def __init__(self, names: list[str | None], texts: list[bytes | None]):
        #: 0 ends an index and 1 is the gap between stretches of known words.
        self.numbers: dict[bytes, int] = {}
        self.names, phrases, self.items = names, [np.zeros((0, PHRASE_WORDS), np.int64)], []
        for item, text in enumerate(map(words.split_plain_words, texts)):
            numbers = [0] * (PHRASE_WORDS - len(text)) + [self.numbers.setdefault(word, len(self.numbers) + 2) for word in text]
            if text:
                phrases.append(np.lib.stride_tricks.sliding_window_view(numbers, PHRASE_WORDS))
                self.items += repeat(item, len(phrases[-1]))
        self.phrases, self.items = np.concatenate(phrases), np.array(self.items, np.int64)
        self.lengths = (self.phrases > 0).sum(axis=1)

    def number(self, text: bytes | None) -> np.ndarray:
        """The number of each word of a text, 1 for words that no item has."""
        split = words.split_plain_words(text)
        return np.fromiter(map(self.numbers.get, split, repeat(1)), np.int32, len(split))

    def find(self, shard: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of every occurrence in a shard's numbers, none across the documents' bounds."""
        known = np.append(shard > 1, False)
        edge = np.append(True, known[1:] != known[:-1])
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        starts, lengths = edges[:-1], np.diff(edges)
        kept = known[starts] & (lengths >= self.lengths.min(initial=PHRASE_WORDS))
        starts, lengths = starts[kept], lengths[kept]
        # The stretches one after another, each with a gap after it.
        firsts = np.cumsum(lengths + 1) - lengths - 1
        within = np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)
        text = np.ones(len(within) + len(lengths), np.int64)
        text[within] = shard[within + np.repeat(starts - firsts, lengths)]
        index = FmIndex(text)
        low, high = index.search(self.phrases)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) + np.repeat(high - np.cumsum(high - low), high - low)
        found = index.locate(rows)
        found += (starts - firsts)[np.searchsorted(firsts, found, "right") - 1]
        return found, found + self.lengths[phrase], self.items[phrase]


_FOUND_SQL = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def _mark(texts: list[bytes | None], blocks: Iterable[Phrases]) -> list[pa.Array]:
    """Words, merged spans and items found, for each document of a shard."""
    change, items = None, [set() for _ in texts]
    for phrases in blocks:
        numbers = [phrases.number(text) for text in texts]
        lengths = np.array([len(x) for x in numbers])
        bounds = np.append(0, np.cumsum(lengths))
        change = np.zeros(bounds[-1] + 1, np.int64) if change is None else change
        starts, ends, item = phrases.find(np.concatenate(numbers), bounds)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        document = np.searchsorted(bounds, starts, "right") - 1
        for place, name in np.unique(np.stack([document, item], axis=1), axis=0).tolist():
            items[place].add(phrases.names[name])
    hit = np.cumsum(change) > 0
    edge = np.append(hit[0], hit[1:] != hit[:-1])
    edge[bounds] |= hit[bounds]
    cuts = np.append(np.flatnonzero(edge), len(hit))
    starts, ends = cuts[:-1][hit[cuts[:-1]]], cuts[1:][hit[cuts[:-1]]]
    document = np.searchsorted(bounds, starts, "right") - 1
    offsets = np.searchsorted(document, np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays([pa.array(x - bounds[document]) for x in (starts, ends)], names=["start", "end"])
    names = [sorted(x - {None}) for x in items]
    return [pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), pa.array(names, pa.list_(pa.string()))]


def _read_phrases(folder: str) -> Iterator[Phrases]:
    for block in read_in_task(folder, ITEMS_AT_ONCE):
        yield Phrases(block.column("name").to_pylist(), words.text_bytes(block.column("text")))


def _search(folder: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [x for _, x in zip(range(2), _read_phrases(folder))] or [Phrases([], [])]
        ids, texts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            # A single block of phrases is kept; several are read again for each shard.
            blocks = first if len(first) == 1 else _read_phrases(folder)
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *_mark(texts, blocks)], names=["doc_id", "n_words", "spans", "items"])

        for batch in batches:
            found = words.text_bytes(batch.column("text"))
            ids.append(batch.column("doc_id"))
            texts += found
            held += sum(len(x) for x in found if x)
            if held >= SHARD_BYTES:
                yield flush()
                ids, texts, held = [], [], 0
        if texts:
            yield flush()

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark's phrases in every whole text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  An item of fewer
    than ten words is one phrase; one without words is none.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``spans`` (from the number of the first word found to that after the last;
    spans neither overlap nor touch) and ``items`` (the ids of the items found, sorted as text; an item
    without an id marks words but is not listed).  A null text has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").distinct()
    folder = store_for_tasks(items, "phrases")
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_search(folder), f"doc_id {kind}, {_FOUND_SQL}")
