"""Passages of a text that repeat themselves word for word, one copy right after the other.

A run is a longest stretch of words in which every word equals the one a period further on.  Each
run holds a Lyndon word of its period, which is the longest one at its place in one of two opposite
orders of the words.  Those places are read off a suffix tree; from each, the tree of the text and
that of the reversed text tell in constant time how far the period holds in both directions.

A word in a run occurs twice in it.  So texts are first cut at words that occur once, again and
again, and only stretches that remain get trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from manchete.llm import words
from manchete.llm.storage import prepare

#: Shorter runs are left alone.
LEAST_WORDS = 12
#: How often texts are cut at most; further cuts would save work, not change results.
_CUTS = 12


def _suffix_tree(text: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's tree of a text that ends with its only 0: where each node's label starts and ends, and
    the nodes by parent and first number (parent times ``len(text)`` plus number; numbers are below that).
    """
    size = len(text)
    starts, ends, links, nodes = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for place, number in enumerate(text):
        waiting, last = waiting + 1, 0
        while waiting:
            if not length:
                edge = place
            key = node * size + text[edge]
            child = nodes.get(key)
            if child is None:
                nodes[key] = len(starts)
                links[last], last = node, 0
            else:
                start = starts[child]
                label = min(ends[child], place + 1) - start
                if length >= label:
                    node, edge, length = child, edge + label, length - label
                    continue
                if text[start + length] == number:
                    links[last] = node
                    length += 1
                    break
                # The label ends in a new node, which the rest of it and the new suffix leave.
                split = nodes[key] = len(starts)
                starts.append(start)
                ends.append(start + length)
                links.append(0)
                starts[child] = start + length
                nodes[split * size + text[start + length]] = child
                nodes[split * size + number] = len(starts)
                links[last], last = split, split
            starts.append(place)
            ends.append(size)
            links.append(0)
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = place - waiting + 1
    return starts, ends, nodes


class SuffixTree:
    """Order and common beginnings of the suffixes of a text of positive numbers.

    A tour through the tree visits the leaves in order.  Between one leaf and the next it climbs to
    their lowest common ancestor; the least depth on the way between two leaves is that of theirs.
    """

    def __init__(self, numbers: np.ndarray):
        text = [*numbers.tolist(), 0]
        size = len(text)
        starts, ends, nodes = _suffix_tree(text)
        keys, children = np.fromiter(nodes.keys(), np.int64, len(nodes)), np.fromiter(nodes.values(), np.int64, len(nodes))
        order = np.argsort(-keys)
        first = np.searchsorted(-keys[order], -(np.arange(len(starts) + 1) * size) + 1).tolist()
        children, labels = children[order].tolist(), (np.array(ends) - np.array(starts)).tolist()
        leaves, climbs, stack, climbed = [], [], [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            depth = above + labels[node]
            # Nodes lie by descending parent and number, so the least number is on top of the stack.
            below = children[first[node + 1] : first[node]]
            if climbed is None:
                climbed = above
            if below:
                stack += [(child, depth) for child in below]
            else:
                leaves.append(size - depth)
                climbs.append(climbed)
                climbed = None
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self._least = [np.array(climbs, np.int32)]
        while 2 << (len(self._least) - 1) <= size:
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``a`` and ``b`` (different places) have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            chosen = level == k
            found[chosen] = np.minimum(self._least[k][low[chosen]], self._least[k][high[chosen] - (1 << int(k))])
        return found


def _next_lower(ranks: list[int]) -> list[int]:
    """For each place the next one with a lower rank, or the end."""
    following, stack = [len(ranks)] * len(ranks), []
    for place, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            following[stack.pop()] = place
        stack.append(place)
    return following


def find_runs(numbers: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, period and length of all runs of ``least`` or more numbers, in that order."""
    text, size = np.unique(numbers, return_inverse=True)[1] + 1, len(numbers)
    tree = SuffixTree(text)
    ranks = tree.rank[:size]
    # The longest Lyndon word at a place ends before the next lower suffix, in either order.
    roots = [np.array(_next_lower(x.tolist())) - np.arange(size) for x in (ranks, -ranks)]
    start, period = np.tile(np.arange(size), 2), np.concatenate(roots)
    # The end of the text comes first in one order and last in the other, where such a word would hold it.
    inside = (np.arange(2 * size) < size) | (start + period < size)
    start, period = start[inside], period[inside]
    right = tree.common(start, start + period)
    del tree
    left = SuffixTree(text[::-1]).common(size - start, size - start - period)
    length = left + period + right
    chosen = (length >= 2 * period) & (length >= least)
    return np.unique(np.stack([start - left, period, length], axis=1)[chosen], axis=0)


def _stretches(numbers: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of a document in which every word occurs twice, as far as a few cuts tell; runs lie within them."""
    places, piece, kinds = np.arange(len(numbers)), document, int(numbers.max(initial=0)) + 1
    for _ in range(_CUTS):
        _, word, times = np.unique(piece * kinds + numbers[places], return_inverse=True, return_counts=True)
        repeated = times[word] > 1
        places, piece = places[repeated], piece[repeated]
        if len(places):
            piece = np.append(0, np.cumsum((np.diff(places) > 1) | (np.diff(piece) > 0)))
            long = np.bincount(piece)[piece] >= LEAST_WORDS
            places, piece = places[long], piece[long]
        if repeated.all() or not len(places):
            break
    edges = np.flatnonzero(np.diff(piece, prepend=-1, append=-1)).tolist() if len(piece) else []
    for a, b in zip(edges, edges[1:]):
        yield int(places[a]), int(places[b - 1]) + 1


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "period", "length")]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.split() if text else [] for text in words.text_bytes(batch.column("text"))]
        lengths, numbers = np.array([len(x) for x in texts], np.int64), defaultdict(count().__next__)
        all_words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, lengths.sum())
        document, starts = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
        runs: list[list[dict]] = [[] for _ in texts]
        for start, end in _stretches(all_words, document):
            found = find_runs(all_words[start:end])
            found[:, 0] += start - starts[document[start]]
            runs[document[start]] += [dict(zip(("start", "period", "length"), run)) for run in found.tolist()]
        for text, own in zip(texts, runs):
            dropped = {i for run in own for i in range(run["start"] + run["period"], run["start"] + run["length"])}
            if dropped:
                text[:] = [word for i, word in enumerate(text) if i not in dropped]
        collapsed = pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), pa.array(runs, _RUNS), collapsed], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of twelve or more words in whole texts, and keep one period of each.

    ``docs`` has ``doc_id`` and ``text``; words lie between spaces or ASCII line and tab characters, and
    are compared exactly.  Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``period`` and ``length`` in words, by start and period; a run has two whole periods or more, the
    shortest possible, and may overlap others) and ``collapsed`` (the words that no run contains after
    its first period, joined by spaces).  A null or blank text has no words and collapses to an empty one.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start: long, period: long, length: long>"
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {kind}, n_words long, runs array<{run}>, collapsed string")
