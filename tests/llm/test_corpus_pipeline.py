"""Each stage of the corpus pipeline on made-up documents, and what the operators do at their limits."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from manchete.llm import languages, near_duplicates, packing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two made-up languages; every eighth shouts, every eighth is toxic, and some are copies."""
    rng, rows, labels = np.random.default_rng(8), [], []
    syllables = ["ka", "ro", "mi", "tu", "se"], ["zel", "vor", "nim", "gat", "pul"]
    for i in range(320):
        words = ["".join(rng.choice(syllables[i % 2], 3)) for _ in range(60)]
        bad, toxic = i % 8 == 1, i % 8 == 2
        text = " ".join(words).upper() + "!!!" if bad else " ".join(words) + " nastyword" * toxic
        rows.append((i, text, "kz"[i % 2], "ab"[i // 2 % 2]))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000 + i, rows[i][1] + " again", rows[i][2], "a") for i in range(3, 40, 8)] + [(2000, "123 ... ½", "k", "a"), (2001, None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels[:200], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_drop_repeat_and_pack(spark, folder, tokenizers):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: sorted(r.doc_id for r in rows.select("doc_id").collect())
    good = stages["quality classifier"](spark, docs, folder)
    assert good.columns == docs.columns
    assert [i for i in ids(good) if i < 2000] == [i for i in ids(docs) if 1000 <= i < 2000 or i < 1000 and i % 8 not in (1, 2)]
    known = stages["language identification"](spark, good, folder)
    assert ids(known) == [i for i in ids(good) if i < 2000]
    single = stages["near-duplicate removal"](spark, known, folder)
    assert ids(single) == [i for i in ids(known) if i < 1000]
    mixed = stages["source mixing"](spark, single, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(single))
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert 1.9 < words["b"] / words["a"] < 2.1
    packed = stages["sequence packing"](spark, mixed, folder)
    assert set(ids(packed)) == set(ids(mixed))
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100


def test_stages_take_empty_tables(spark, folder, tokenizers):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_very_long_white_space_is_packed(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    text = "a" + " " * 1_000_000 + "b"
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    (found,) = packing._encode(path)(iter([batch]))
    ids = np.frombuffer(found.column("ids")[0].as_py(), f"<u{found.column('width')[0].as_py()}")
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID]


@pytest.mark.parametrize("text", ["²", "½ + ¼", "Ⅷ", "12 _ 3", " "])
def test_texts_without_letters_have_no_language(text):
    encoders = languages.compressors({"k": b"karomitu " * 50, "z": b"zelvornim " * 50})
    assert languages.identify(text, encoders) == ("und", 0.0, False)


def test_large_sets_at_the_threshold_are_linked(monkeypatch):
    """Sets of 700,001 and 933,334 shingles that share exactly three quarters."""
    sets = {b"x": np.arange(700_001, dtype=np.uint64), b"y": np.arange(933_334, dtype=np.uint64)}
    assert 100 * 700_001 >= 75 * 933_334
    monkeypatch.setattr(near_duplicates.words, "shingles", lambda words: sets[words])
    monkeypatch.setattr(near_duplicates.words.WordHashes, "of", lambda self, text: text)
    group = pa.RecordBatch.from_pydict({"lead": [1, 1], "part": [0, 0], "block": [0, 0], "doc_id": [1, 2], "probe": [True, False], "text": ["x", "y"]})
    assert sum(batch.num_rows for batch in near_duplicates._confirm(iter([group]))) == 1
