"""Fingerprints of documents: a hash tree over sections and their paragraphs.

Paragraphs and sections end where the text itself says so: after white space whose eight bytes
before it hash to a chosen value.  An edit therefore changes the paragraphs that it touches and
leaves the others as they were.  The root tells equal texts; where roots differ, the differing
branches tell which passages were edited.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.storage import prepare, shuffle_partitions

#: One word in so many ends a paragraph, one paragraph in so many a section.
_WORDS, _PARAGRAPHS = np.uint64(12), np.uint64(8)
_LONGEST = 256
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _ends(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where paragraphs end, and which of them end a section."""
    letters = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero(_BLANK[letters]) + 1
    padded = bytes(8) + text
    before = np.ndarray(len(letters) + 1, "<u8", padded, strides=(1,))[blanks - 1]
    hashes = words.mix(before)
    chosen = hashes % _WORDS == 0
    ends, last = blanks[chosen], (hashes[chosen] // _WORDS) % _PARAGRAPHS == 0
    if not len(ends) or ends[-1] != len(text):
        ends, last = np.append(ends, len(text)), np.append(last, True)
    last[-1] = True
    lengths = np.diff(ends, prepend=0)
    if lengths.max() > _LONGEST:
        # A passage without an end of its own is cut at fixed lengths.
        cuts = -(-lengths // _LONGEST)
        within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
        starts = np.repeat(ends - lengths, cuts)
        final = within == np.repeat(cuts, cuts)
        ends = np.minimum(starts + within * _LONGEST, np.repeat(ends, cuts))
        last = np.repeat(last, cuts) & final
    return ends, last


def fingerprint(text: str) -> str:
    """The root and, section by section, each paragraph's hash (8 digits) and length in bytes (the rest)."""
    content = text.encode()
    if not content:
        return blake2b(b"", digest_size=16).hexdigest() + ":"
    sections, tree, paragraphs, root, start = [], blake2b(digest_size=8), [], blake2b(digest_size=16), 0
    for end, last in zip(*(x.tolist() for x in _ends(content))):
        node = blake2b(content[start:end], digest_size=8).digest()
        tree.update(node)
        paragraphs.append(f"{node[:4].hex()}{end - start:x}")
        start = end
        if last:
            root.update(tree.digest())
            sections.append(".".join(paragraphs))
            tree, paragraphs = blake2b(digest_size=8), []
    return f"{root.hexdigest()}:{'/'.join(sections)}"


def likeness(a: str, b: str) -> float:
    """The share of the longer text, by length, whose paragraphs the other text has as well."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = (Counter(x[33:].replace("/", ".").split(".")) if len(x) > 33 else Counter() for x in (a, b))
    size = lambda nodes: sum(int(node[8:], 16) * n for node, n in nodes.items())
    return size(left & right) / max(size(left), size(right))


def edited_spans(a: str, b: str) -> list[tuple[int, int]]:
    """Byte ranges of the first text whose paragraphs the second lacks; equal sections are passed over whole."""
    if a[:32] == b[:32]:
        return []
    sections, spans, start = set(b[33:].split("/")), [], 0
    known = set(b[33:].replace("/", ".").split("."))
    for section in filter(None, a[33:].split("/")):
        for node in section.split("."):
            end = start + int(node[8:], 16)
            if section not in sections and node not in known:
                if spans and spans[-1][1] == start:
                    start = spans.pop()[0]
                spans.append((start, end))
            start = end
    return spans


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next row of its part, which borrowed rows end."""
    pending = None
    for batch in batches:
        rows = []
        for part, doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text", "borrowed"))):
            text = text or ""
            own = fingerprint(text)
            if pending and pending[0] == part:
                rows.append(_row(*pending[1:], text, own))
            pending = None if borrowed else (part, doc_id, text, own)
        yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def _row(doc_id: int | None, text: str, own: str, following: str, its: str) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(), "fingerprint": own,
        "edited_fingerprint": changed, "near_edited": likeness(own, changed), "near_next": likeness(own, its),
    }


def _in_parts(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``part``: ranges of doc_id in descending order, about as many as the session has shuffle partitions."""
    n = shuffle_partitions(docs.sparkSession)
    bounds = keys.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [-float("inf"), *sorted(set(bounds or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(docs).withColumn("part", -F.col("part").cast("long"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and hold it against an edited version and the next document.

    ``docs`` has ``doc_id`` (integer) and ``text`` (null: empty).  The next document is the one with
    the next lower doc_id; the last is followed by the first.  Null ids come last, and rows with
    equal ids are ordered by their texts.  In the edited version the first characters of the next
    document take the place of the second half.  Returns one row per input row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likenesses from 0 to 1).
    """
    prepare(docs.sparkSession)
    order: Column = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("hash"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double")).withColumn("order", order)
    docs = _in_parts(docs.select("place"), docs)
    # The first row of each part also ends the part before it; the very first one ends the last part.
    firsts = [tuple(x) for x in docs.groupBy("part").agg(F.max("order").alias("first")).select("part", "first.id", "first.hash").orderBy("part").collect()]
    if not firsts:
        return docs.sparkSession.createDataFrame([], docs.limit(0).mapInArrow(_compare, _schema()).schema)
    ends = [(firsts[i - 1][0], *first[1:]) for i, first in enumerate(firsts)]
    ends = F.broadcast(docs.sparkSession.createDataFrame(ends, "end_of long, id long, hash long"))
    first = (F.col("order.id") == F.col("id")) & (F.col("order.hash") == F.col("hash"))
    borrowed = docs.join(ends, first).select(F.col("end_of").alias("part"), "doc_id", "text", "order").dropDuplicates(["part"])
    rows = docs.select("part", "doc_id", "text", "order", F.lit(False).alias("borrowed")).unionAll(borrowed.withColumn("borrowed", F.lit(True)))
    rows = rows.repartition("part").sortWithinPartitions("part", "borrowed", F.desc("order"))
    return rows.select("part", "doc_id", "text", "borrowed").mapInArrow(_compare, _schema())


def _schema() -> str:
    names = {"int64": "long", "string": "string", "double": "double"}
    return ", ".join(f"{field.name} {names[str(field.type)]}" for field in _RESULT)
