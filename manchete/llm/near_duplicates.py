"""Near-duplicate documents by min-max hashing with exact confirmation.

Each hash function gives two signature values, the least and the greatest image of a
document's shingles; either agrees between two documents with a probability equal to their
similarity.  So half the evaluations fill a signature that is cut into bands, and documents
that share a band are candidates.  Candidates are confirmed on their full shingle sets.

Copies never multiply into pairs: documents with equal sets are merged first, then every
document is compared with one leading document of its bands, and only in bands that still hold
documents of different components are those compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.components import connected_components
from manchete.llm.groups import by_group, consecutive, spanning_links
from manchete.llm.storage import prepare, store

#: A pair as similar as the threshold shares no band with a probability below 1 in 10,000.
BANDS, BAND_VALUES = 48, 6
SIMILARITY_PERCENT = 75

_FUNCTIONS = BANDS * BAND_VALUES // 2
_FACTORS = words.mix(np.arange(1, _FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SLICE = 1024
#: Documents on each side of one comparison, and shingles counted at once.
_PART = 512
_COLUMNS = 4096


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest 32-bit image of the shingles under each hash function."""
    low = np.full(_FUNCTIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(_FUNCTIONS, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), _SLICE):
        images = _FACTORS[:, None] * values[None, i : i + _SLICE]
        np.minimum(low, images.min(axis=1), out=low)
        np.maximum(high, images.max(axis=1), out=high)
    # Shifted by one, so that a function's two values fall into different bands.
    return np.concatenate([low, np.roll(high, 1)])


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    rows = signature.reshape(BAND_VALUES, BANDS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        keys = words.mix(keys + row)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = words.WordHashes()
    for batch in batches:
        sizes, sets, keys = [], [], []
        for text in words.text_bytes(batch.column("text")):
            shingles = words.shingles(hashes.of(text))
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(bands(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def shared_counts(probes: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``probes`` shares with each set of ``others``."""
    known = np.unique(np.concatenate(probes))
    shared = np.zeros((len(probes), len(others)), np.float32)
    left, right = ([np.searchsorted(known, x[np.isin(x, known, assume_unique=True)]) for x in sets] for sets in (probes, others))
    for start in range(0, len(known), _COLUMNS):
        tables = []
        for sets in (left, right):
            cut = [x[np.searchsorted(x, start) : np.searchsorted(x, start + _COLUMNS)] - start for x in sets]
            table = np.zeros((len(sets), min(_COLUMNS, len(known) - start)), np.float32)
            table[np.repeat(np.arange(len(sets)), [len(x) for x in cut]), np.concatenate(cut)] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold the probes of each group against its other members; of the links found, enough to connect all."""
    hashes = words.WordHashes()
    for group in consecutive(batches, ["lead", "part", "block"]):
        probe = group.column("probe").to_numpy()
        if probe.all() or not probe.any():
            continue
        ids = group.column("doc_id").to_numpy()
        sets = [words.shingles(hashes.of(text)) for text in words.text_bytes(group.column("text"))]
        left, right = np.flatnonzero(probe), np.flatnonzero(~probe)
        sizes = np.array([len(x) for x in sets])
        # Whole numbers: at the threshold, the products of large sets would be rounded.
        shared = shared_counts([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        union = sizes[left][:, None] + sizes[right][None, :] - shared
        x, y = np.nonzero((100 * shared >= SIMILARITY_PERCENT * union) & (ids[left][:, None] != ids[right][None, :]))
        ids, places = np.unique(ids, return_inverse=True)
        a, b = spanning_links(places[left[x]], places[right[y]], len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])


def _confirmed(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links found within the groups (lead, part, block) of ``rows``."""
    return store(by_group(rows.join(texts, "doc_id"), ["lead", "part", "block"], _confirm, "a long, b long"), "near-links")


def _dealt(count: str, size: int, salt: int) -> Column:
    """A part for a document, so that ``count`` documents make parts of about ``size``."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.ceil(F.col(count) / size))


def _first_links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between each document and the least document of any of its buckets."""
    least = buckets.groupBy("band").agg(F.min("doc_id").alias("lead"))
    pairs = buckets.join(least, "band").where("lead < doc_id").groupBy("doc_id").agg(F.min("lead").alias("lead"))
    pairs = pairs.join(pairs.groupBy("lead").agg(F.count(F.lit(1)).alias("n")), "lead")
    pairs = pairs.select("lead", _dealt("n", _PART, 0).alias("part"), F.lit(0).alias("block"), "doc_id", F.lit(False).alias("probe"))
    leads = pairs.select("lead", "part", "block", F.col("lead").alias("doc_id"), F.lit(True).alias("probe")).distinct()
    return _confirmed(pairs.unionAll(leads), texts)


def _other_links(buckets: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between documents of one bucket that belong to different components so far.

    In each bucket, the documents outside its largest component are held against all others.
    Large buckets are dealt into parts, and each part of the one side meets each of the other.
    """
    known = labels.select(F.col("node").alias("doc_id"), "component")
    rows = buckets.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = rows.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.sum("members").alias("members"))
    # Buckets with the same documents are looked at once.
    mixed = sizes.where("top.n < n").groupBy("members", "n").agg(F.min(F.struct("band", "top")).alias("first"))
    mixed = mixed.select("first.band", "n", F.col("first.top.component").alias("largest"), (F.col("n") - F.col("first.top.n")).alias("outside"))
    rows = rows.join(mixed, "band").select("band", "doc_id", "n", "outside", (F.col("component") != F.col("largest")).alias("probe"))
    parts, blocks = F.ceil(F.col("outside") / _PART), F.ceil(F.col("n") / _PART)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    probes = rows.where("probe").select("band", _dealt("outside", _PART, 1).alias("part"), every(blocks).alias("block"), "doc_id", "probe")
    others = rows.select("band", every(parts).alias("part"), _dealt("n", _PART, 2).alias("block"), "doc_id", F.lit(False).alias("probe"))
    return _confirmed(probes.unionAll(others).withColumnRenamed("band", "lead"), texts)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by three quarters or more.

    ``docs`` has ``doc_id`` (integer) and ``text``.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the least doc_id reachable over links) and ``kept``
    (``doc_id = component_id``).  Texts that are null, empty or blank have no shingles and
    stand alone; a text below five words is one shingle.  Rows that repeat a doc_id count as
    that document again; a null doc_id stands alone, with a null component, and is kept.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = store(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # One document stands for all with an equal set.
    merged = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = store(usable.select("doc_id", "set_key").join(merged, "set_key").select("doc_id", "first_id").distinct(), "equal-sets")
    first = classes.where("doc_id = first_id").select("doc_id").distinct()
    entries = usable.join(first, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("band")
    buckets = store(entries.join(shared, "band", "left_semi").distinct(), "near-buckets")
    texts = store(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "near-texts")
    links = _first_links(buckets, texts)
    links = links.unionAll(_other_links(buckets, texts, connected_components(links, "a", "b")))
    equal = classes.where("first_id < doc_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    labels = connected_components(links.unionAll(equal), "a", "b").select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
