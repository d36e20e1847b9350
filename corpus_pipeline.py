"""Prepare a training corpus: judge, identify, deduplicate, mix and pack the documents of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.llm import jobs, languages, mixing, near_duplicates, packing, quality
from manchete.llm.storage import store
from manchete.session import read_table


def _keep(docs: DataFrame, decisions: DataFrame, wanted: Column) -> DataFrame:
    """The documents whose ``doc_id`` has a decision that is ``wanted``; a null id counts as an id."""
    wanted_ids = decisions.where(wanted).select(F.col("doc_id").alias("wanted_id")).distinct()
    return docs.join(wanted_ids, docs["doc_id"].eqNullSafe(wanted_ids["wanted_id"]), "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely bad or toxic."""
    judged = quality.classify_quality(docs, read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return _keep(docs, judged, F.col("kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is unknown or can't be told apart."""
    return _keep(docs, languages.identify_languages(docs, languages.learn_languages(docs)), F.col("clear"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, in one row."""
    kept = _keep(docs, near_duplicates.near_duplicates(docs), F.col("kept"))
    repeated = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return repeated.unionAll(kept.where("doc_id IS NULL"))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), F.struct("*").alias("document"))
    # Written, so that the passes over the sizes don't count the words again.
    sized = store(sized, "sized-documents")
    plan = mixing.plan_mix(sized.select("doc_id", "source", "size"))
    mixed = mixing.add_copies(sized, plan).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences, with similar documents side by side."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_documents),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
