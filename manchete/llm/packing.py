"""Pack documents into training sequences along a space-filling curve.

Documents are hashed to vectors of their tokens and projected to three dimensions.  The Hilbert
curve through that space gives each document a key, so that neighbours by key are alike.  The
range-sorted documents form one stream per task, which is cut into sequences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.storage import prepare, store
from manchete.llm.token_ids import byte_level_encoder, token_ids

SEQUENCE_TOKENS = 1024
END_ID = 0

_BUCKETS, _AXES, _BITS = 1024, 3, 16
_PROJECTION = np.random.default_rng(7).standard_normal((_BUCKETS, _AXES))
_LONG_BLANK = 50_000
_BLANKS = re.compile(r"\s{%d}" % _LONG_BLANK)
#: Half the width of the projected space; documents beyond it lie on its border.
_REACH = 4.0


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Places along the Hilbert curve of points with integer coordinates below ``2**bits``.

    Works from the coarsest bit down: an axis that lies in the upper half of its cell flips the
    first axis, one in the lower half swaps with it, which turns the curve's next smaller copy.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as token ids."""
    vectors = np.array([np.sqrt(np.bincount(ids % _BUCKETS, minlength=_BUCKETS)) for ids in documents]).reshape(-1, _BUCKETS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    places = (vectors @ _PROJECTION / _REACH + 1) * (1 << (_BITS - 1))
    return hilbert_keys(np.clip(places, 0, (1 << _BITS) - 1).astype(np.int64))


def _encode(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        kind = np.uint16 if encoder.max_token_value < 1 << 16 else np.uint32

        def ids(text: str) -> np.ndarray:
            # The quick encoder fails on very long white space.
            long = len(text) >= _LONG_BLANK and _BLANKS.search(text)
            return token_ids(tokenizer).whole(text) if long else encoder.encode_to_numpy(text, allowed_special="all")

        for batch in batches:
            documents = [np.append(ids(text or ""), END_ID).astype(kind) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(curve_keys(documents)), pa.array([x.tobytes() for x in documents], pa.binary()),
                 pa.array([x.itemsize for x in documents], pa.int32())],
                names=["doc_id", "place", "ids", "width"],
            )

    return encode


def cut_stream(lengths: Iterator[int], room: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut documents of the given lengths into pieces that fill sequences of ``room`` tokens.

    Yields (document, start, length, sequence, offset).  What is left at the end of the stream
    fills one sequence for each power of two in its length; those need no padding.
    """
    pending: list[tuple[int, int, int]] = []
    held = sequence = 0
    for document, length in enumerate(lengths):
        start = 0
        while start < length:
            piece = min(length - start, room - held)
            pending.append((document, start, piece))
            start, held = start + piece, held + piece
            if held == room:
                offset = 0
                for part in pending:
                    yield *part, sequence, offset
                    offset += part[2]
                pending, held, sequence = [], 0, sequence + 1
    free = offset = 0
    for document, start, length in pending:
        while length:
            if not free:
                free, offset = 1 << (held.bit_length() - 1), 0
                held, sequence = held - free, sequence + 1
            piece = min(length, free)
            yield document, start, piece, sequence - 1, offset
            start, length, free, offset = start + piece, length - piece, free - piece, offset + piece


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId() << 40
    documents: dict[int, tuple] = {}

    def lengths() -> Iterator[int]:
        for batch in batches:
            for doc_id, ids, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "width"))):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                documents[len_seen[0]] = (doc_id, ids)
                len_seen[0] += 1
                yield len(ids)

    len_seen, rows = [0], []
    for document, start, length, sequence, offset in cut_stream(lengths()):
        doc_id, ids = documents[document]
        rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), task + sequence, offset))
        if start + length == len(ids):
            del documents[document]
        if len(rows) == 10_000:
            yield _rows(rows)
            rows = []
    yield _rows(rows)


_PIECE = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)], schema=_PIECE)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, next to documents like them.

    ``docs`` has ``doc_id`` (integer) and ``text``; ``tokenizer`` is the path of a byte-level
    tokenizer file that every executor can read.  A document is its token ids and an end id; a null
    text is just the end id.  Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` of the piece, ``ids_crc32`` of its ids as 32-bit values, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Rows that repeat a document are packed as
    often.  Every sequence has 1024 tokens, except for a few per task whose length is a power of two.
    """
    prepare(docs.sparkSession)
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(tokenizer), "doc_id long, place long, ids binary, width int")
    encoded = store(encoded, "packing")
    ordered = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(_pack, ", ".join(f"{c} long" for c in _PIECE.names))
