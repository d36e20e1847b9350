"""Token ids of whole texts, by tokenizer files of the ``tokenizers`` library.

A byte-level vocabulary runs on ``tiktoken``, which gives the same ids in a quarter of the time.
So does a vocabulary of words with marked ends: a space after each piece of a text stands for the
mark.  Texts with characters whose lower case or composed form may differ between the libraries, and
all texts of other tokenizers that split at white space, go through ``tokenizers``.  Their ids are
those of their parts, cut before each space that follows another character than white space; most
parts occur again and again, so each distinct part is encoded once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHED_PARTS = 1_000_000
#: How byte-level tokenizers cut a text into pieces.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = "\0"
#: Texts to cut with more care: white space before a space belongs to the same part.
_ODD = r"\x00|^ |[\s\p{Z}\x{1c}-\x{1f}\x{85}] "

#: How tokenizers with marked word ends cut a text into pieces, and the white space between them.
_ENDED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BLANKS = r"\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Whatever lies between words: these pieces, and white space other than plain spaces.
_BETWEEN_WORDS = rf"('s|'t|'re|'ve|'m|'ll|'d|\p{{N}}|[^\p{{L}}\p{{N}} {_BLANKS}]+|[{_BLANKS}]+)"
#: Characters outside the common Latin, Cyrillic, Japanese and Chinese ones, and what may begin a special token.
_RARE = (
    r"[^\x00-\x{12f}\x{131}-\x{2ff}\x{400}-\x{45f}\x{2010}-\x{2027}\x{20ac}"
    r"\x{3001}-\x{3098}\x{309b}-\x{30ff}\x{4e00}-\x{9fa5}]|<\|"
)
_WORD_END = "</w>"


def _careful_parts(text: str) -> list[str]:
    first, *rest = text.split(" ")
    parts = [first]
    for part in rest:
        if not parts[-1] or parts[-1][-1].isspace():
            parts[-1] += " " + part
        else:
            parts.append(" " + part)
    return parts


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All parts of the texts, and where each text's parts begin and end."""
    odd = pc.match_substring_regex(texts, _ODD)
    cut = pc.split_pattern(pc.replace_substring(texts, " ", _CUT + " "), _CUT)
    if pc.any(odd).as_py():
        careful = pa.array([_careful_parts(t) for t in texts.filter(odd).to_pylist()], cut.type)
        cut = _replaced(cut, odd, careful)
    return cut.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))]).astype(np.int64)


def _replaced(lists: pa.Array, where: pa.Array, values: pa.Array) -> pa.Array:
    places = np.arange(len(lists))
    mask = where.to_numpy(zero_copy_only=False)
    places[mask] = len(lists) + np.arange(mask.sum())
    return pa.concat_arrays([lists, values]).take(pa.array(places))


class TokenIds(dict):
    """Ids as 32-bit little-endian bytes, by part of a text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._words = _word_encoder(path)

    def _encoded(self, parts: list[str]) -> list[bytes]:
        if len(self) > _CACHED_PARTS:
            self.clear()
        new = [part for part in parts if part not in self]
        for part, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[part] = np.array(found.ids, "<u4").tobytes()
        return list(map(self.__getitem__, parts))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, without special tokens, and where each text's ids begin and end."""
        texts = pc.fill_null(texts, "")
        if self._words is None:
            return self._by_parts(texts)
        rare = pc.match_substring_regex(texts, _RARE)
        ids, bounds = self._by_parts(texts.filter(rare))
        slow = (ids[a:b] for a, b in zip(bounds, bounds[1:]))
        quick = map(self._words.encode_to_numpy, _ended_pieces(texts.filter(pc.invert(rare))).to_pylist())
        found = [next(slow if x else quick) for x in rare.to_pylist()]
        return np.concatenate([np.zeros(0, "<u4"), *found]), np.cumsum([0, *map(len, found)])

    def whole(self, text: str) -> np.ndarray:
        """The ids of one text, encoded in one piece."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, bounds = _parts(texts)
        distinct = parts.dictionary_encode()
        encoded = self._encoded(distinct.dictionary.to_pylist())
        known = np.frombuffer(b"".join(encoded), "<u4")
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(lengths) - lengths
        which = distinct.indices.to_numpy()
        ends = np.cumsum(lengths[which])
        total = int(ends[-1]) if len(ends) else 0
        places = np.arange(total) + np.repeat(starts[which] - (ends - lengths[which]), lengths[which])
        return known[places], np.concatenate([[0], ends])[bounds]


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ended_pieces(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a space after each piece."""
    return pc.binary_join_element_wise(pc.replace_substring_regex(pc.utf8_lower(texts), _BETWEEN_WORDS, r" \1 "), "", " ")


def _patterns(content: dict) -> list[str]:
    steps = content["pre_tokenizer"] or {}
    return [step["pattern"].get("Regex") for step in steps.get("pretokenizers", [steps]) if "pattern" in step]


def _word_encoder(path: str):
    """A ``tiktoken`` encoding for texts of ended pieces; None unless the tokenizer file is of that kind."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if content["model"].get("end_of_word_suffix") != _WORD_END or _ENDED_PIECES not in _patterns(content):
        return None
    letters, special = _byte_of_letter(), {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix(_WORD_END)
            ranks[bytes(map(letters.__getitem__, word)) + b" " * (word != token)] = rank
    return tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\s]+ ", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def byte_level_encoder(path: str):
    """A ``tiktoken`` encoding with the vocabulary and special tokens of a byte-level tokenizer file."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(map(letters.__getitem__, k)): v for k, v in content["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept by the Python process that runs the tasks."""
    return TokenIds(path)
