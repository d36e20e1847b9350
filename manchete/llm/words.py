"""Words of whole texts as 64-bit hashes, for operators that compare or count words.

A word is a run of characters other than the space and the control characters from tab to
carriage return; A-Z are lower-cased, all other letters stay as they are.  A plain word holds
letters, digits and characters beyond ASCII only, so that punctuation ends it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5

_CACHED_WORDS = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Each byte of a text in lower case, and a space for those that end a plain word.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def split_words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def split_plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(_PLAIN).split() if text else []


class WordHashes(dict):
    """Hashes of the words seen lately; starts afresh when full, so its memory stays bounded."""

    def __init__(self, split: Callable[[bytes | None], list[bytes]] = split_words):
        super().__init__()
        self._split = split

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hash of each word of ``text``, in order; none for a null text."""
        words = self._split(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashed runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _STEP + words[i : len(words) - size + 1 + i]
    return np.unique(mix(runs))
