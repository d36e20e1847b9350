"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie whose nodes also know where matching goes on when the next byte has
no branch (the failure link) and how many tokens are complete by then.  So each byte of a word
is looked at once.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from manchete.llm import words
from manchete.llm.storage import prepare

_CACHED_WORDS = 300_000


class LongestMatch(dict):
    """Counts of tokens by word; words seen lately are remembered, the others run through the trie."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self._next: dict[tuple[int, int], int] = {}
        self._link, self._tokens = [-1], [0]
        whole = set()
        for token in vocabulary:
            node = 0
            for byte in token:
                if (node, byte) not in self._next:
                    self._next[node, byte] = len(self._link)
                    self._link.append(-1)
                    self._tokens.append(0)
                node = self._next[node, byte]
            whole.add(node)
        whole.discard(0)
        self._set_links(whole)

    def _set_links(self, whole: set[int]) -> None:
        """From the root outwards, as a node's link depends on shorter strings only."""
        branches: dict[int, list[tuple[int, int]]] = {}
        for (node, byte), after in self._next.items():
            branches.setdefault(node, []).append((byte, after))
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, after in branches.get(node, ()):
                waiting.append(after)
                if after in whole:
                    self._link[after], self._tokens[after] = 0, 1
                    continue
                count, back = self._tokens[node], self._link[node]
                while back >= 0 and (back, byte) not in self._next:
                    count, back = count + self._tokens[back], self._link[back]
                if back >= 0:
                    self._link[after], self._tokens[after] = self._next[back, byte], count

    def count(self, word: bytes) -> int:
        """Tokens of one word; 1 if the vocabulary can't spell it."""
        node = total = 0
        for byte in word:
            while (after := self._next.get((node, byte))) is None:
                total, node = total + self._tokens[node], self._link[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            total, node = total + self._tokens[node], self._link[node]
        return total if node == 0 else 1

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = self.count(b" " + word)
        return value


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=2)
def _matcher(path: str) -> LongestMatch:
    return LongestMatch(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the words and tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; ``vocabulary`` is the path of a rank file that every
    executor can read.  Each word is matched with a space before it, in its own letter case.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_tokens``; both are 0 for null,
    empty and blank texts.
    """
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(vocabulary)
        for batch in batches:
            split = [text.split() if text else [] for text in words.text_bytes(batch.column("text"))]
            tokens = [sum(map(matcher.__getitem__, x)) for x in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, split), pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
