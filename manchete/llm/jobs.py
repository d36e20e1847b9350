"""Jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import (
    contamination, embedding_duplicates, fingerprints, language_model, languages, lexical_search, mixing, near_duplicates, packing, periodic_runs,
    quality, token_counts, token_files,
)
from manchete.session import read_table

BYTE_TOKENIZER, WORD_TOKENIZER, BYTE_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """Whether a document belongs to the part, of so many by a checksum of its id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chances that a document is good and that it is toxic; its source is its site and its language its path."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.classify_quality(docs, labels, F.col("source"), F.col("lang"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with mostly the same five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources weigh 1, 2 and 3 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(4)
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "clear")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of training sequences, with similar documents side by side."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of edited versions of them, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def find_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return embedding_duplicates.similar_embeddings(read_table(spark, folder, "embeddings"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of each document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY))


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model, learned from six sevenths of the documents, predicts each of them."""
    return language_model.score_documents(read_table(spark, folder, "documents"), ~_held_out(7))


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files written from the documents, as read back from them."""
    return token_files.token_file_index(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=2)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.rank_documents(index, read_table(spark, folder, "benchmark"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, where, and which items they are."""
    found = contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans", "items",
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the longest of them, and checksums of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    # The longest run; of equal ones the first, then that of the shortest period.
    order = lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("below"))
    found = found.withColumn("longest", F.array_max(F.transform("runs", order)))
    length, start, period = F.col("longest.length"), -F.col("longest.before"), -F.col("longest.below")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.below").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words", "runs",
    )
