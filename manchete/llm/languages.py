"""Language of documents by compression: the language whose dictionary shortens a text most.

Each language is a raw-content dictionary for zstandard, made of sample documents.  A text is
compressed with each dictionary; the smallest result names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from manchete.llm.storage import prepare

UNKNOWN = "und"
#: What a language is learned from at most: so many documents, and a passage of so many bytes from each.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 64, 512
#: A language is rejected when the next best is less than this share larger; shorter texts can't show it.
NARROW_MARGIN, MARGIN_BYTES = 0.003, 200

_CHUNK = 4096
_NO_LETTERS = re.compile(r"[\W\d_]+")
_SETTINGS = {"window_log": 17, "hash_log": 16, "chain_log": 16, "search_log": 2, "min_match": 3, "strategy": zstandard.STRATEGY_LAZY}


def letters_only(text: str | None) -> bytes:
    """The text's lower-cased words, with one space for whatever lies between them."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode() if text else b""


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` in ``docs`` (``text``, ``lang``), the commonest language first.

    Documents are drawn by a hash of their texts, so copies count once and reruns agree.  Rows
    without a language, or without a letter, teach nothing.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = usable.select("lang", F.xxhash64("text").alias("hash")).groupBy("lang", "hash").agg(F.count(F.lit(1)).alias("copies"))
    chosen = texts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("place") <= SAMPLE_DOCUMENTS)
    # A bounded number of hashes per language.
    found = usable.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
    # A hashed place tells where the passage starts, so that common openings don't fill the dictionary.
    start = 1 + F.pmod("hash", F.greatest(F.length("text") - SAMPLE_BYTES + 1, F.lit(1)))
    samples = found.groupBy("lang", "hash").agg(F.min(F.substr("text", start.cast("int"), F.lit(SAMPLE_BYTES))).alias("text"))
    counts = {row["lang"]: row["n"] for row in texts.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    dictionaries = dict.fromkeys(sorted(counts, key=lambda lang: (-counts[lang], lang)), b"")
    for row in sorted(samples.collect()):
        dictionaries[row["lang"]] += letters_only(row["text"])[:SAMPLE_BYTES] + b" "
    return dictionaries


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **_SETTINGS)
    raw = {lang: zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for lang, content in dictionaries.items()}
    return {lang: zstandard.ZstdCompressor(dict_data=content, compression_params=settings) for lang, content in raw.items()}


def identify(text: str | None, encoders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """The language of a text, by how much the next best result is larger (0 to 1), and whether that is clear."""
    # Some numbers, such as "½", count as parts of words.
    if not encoders or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    letters = letters_only(text)
    chunks = [letters[i : i + _CHUNK] for i in range(0, len(letters), _CHUNK)]
    sizes = {lang: sum(len(encoder.compress(chunk)) for chunk in chunks) for lang, encoder in encoders.items()}
    # Of equal sizes, the first language is the commonest.
    (lang, best), *rest = sorted(sizes.items(), key=lambda item: item[1])
    margin = 1 - best / rest[0][1] if rest else 1.0
    return lang, margin, margin >= NARROW_MARGIN or len(letters) < MARGIN_BYTES


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``lang_pred``
    (``und`` for a text that is null or has no letter), ``score`` (the margin, 0 to 1) and ``clear``
    (false where the language is unknown or the margin narrow).
    """
    prepare(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = compressors(dictionaries)
        for batch in batches:
            found = [identify(text, encoders) for text in batch.column("text").to_pylist()]
            langs, scores, clear = zip(*found) if found else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(clear, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "clear"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, clear boolean")
