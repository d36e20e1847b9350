"""Exact substring matching of many texts against many patterns, in one pass over each text.

The patterns become an Aho-Corasick automaton, which finds all of them at once however many there are.
Texts are dealt into parts, and every part gets a copy of the patterns ahead of its texts, so a task
builds the automaton from the rows it receives and then streams its texts through.  Nothing is
collected or broadcast.  Pattern sets too large for one automaton are cut into slices of bounded
size, and each text meets every slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Characters of the patterns in one automaton, which takes up to about 100 bytes for each.
AUTOMATON_CHARACTERS = 1_000_000


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns in each text; rows come sorted by part and slice, patterns before texts."""
    automaton, group, ready = ahocorasick.Automaton(), None, False
    for batch in batches:
        rows, found = [], []
        columns = (batch.column(name).to_pylist() for name in ("part", "slice", "is_text", "body"))
        for row, (part, piece, is_text, body) in enumerate(zip(*columns)):
            if group != (part, piece):
                automaton, group, ready = ahocorasick.Automaton(), (part, piece), False
            if not is_text:
                automaton.add_word(body, body)
            elif len(automaton):
                if not ready:
                    automaton.make_automaton()
                    ready = True
                hits = {pattern for _, pattern in automaton.iter(body)}
                rows += [row] * len(hits)
                found += hits
        keys = batch.column("key").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.string())], names=["key", "pattern"])


def substring_matches(
    texts: DataFrame, key: str, text: str, patterns: DataFrame, pattern: str, characters: int = AUTOMATON_CHARACTERS
) -> DataFrame:
    """Distinct ``(key, pattern)`` where the text holds the non-empty pattern as a substring.

    Matching is exact and case-sensitive; lowercase both sides first for a
    case-folded match.  Null texts hold nothing.  Empty patterns are left to the
    caller (they match every text).  ``characters`` bounds the patterns in one automaton.
    """
    wanted = patterns.where(F.length(pattern) > 0).select(F.col(pattern).alias("body")).distinct()
    total = wanted.agg(F.sum(F.length("body"))).first()[0] or 0
    slices = max(1, -(-total // characters))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    key_type = texts.schema[key].dataType
    ahead = wanted.select(
        every(parts).alias("part"), F.pmod(F.xxhash64("body"), F.lit(slices)).cast("int").alias("slice"),
        F.lit(False).alias("is_text"), F.lit(None).cast(key_type).alias("key"), "body",
    )
    bodies = texts.where(F.col(text).isNotNull()).select(
        F.pmod(F.xxhash64(key, text), F.lit(parts)).cast("int").alias("part"), every(slices).alias("slice"),
        F.lit(True).alias("is_text"), F.col(key).alias("key"), F.col(text).alias("body"),
    )
    rows = ahead.unionAll(bodies).repartition(parts, "part").sortWithinPartitions("part", "slice", "is_text")
    pairs = rows.mapInArrow(_scan, StructType([StructField("key", key_type), StructField("pattern", StringType())]))
    return pairs.distinct().select(F.col("key").alias(key), F.col("pattern").alias(pattern))
