"""Small tables that the tests build, and a brute-force view of words."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: near and exact copies, repeated rows, and odd texts and columns."""
    base = " ".join(f"word{i}" for i in range(60))
    texts = [
        base, base, base.replace("word7 ", "other "), base.upper(), " ".join(f"term{i}" for i in range(60)),
        None, "", "  \n ", "one two", "One TWO", "a b c d e", "Straße, été! 12 + 3", "x" * 3000, "again " * 3000, base + " " + " ".join(f"more{i}" for i in range(90)),
    ]
    rows = [(i, text, ("en", "de", None)[i % 3], ("b", None, "a")[i % 3], 0, "kept", 5) for i, text in enumerate(texts)]
    rows += [rows[4], (None, base, None, "b", None, None, None), (-3, "minus three words here", "en", "a", 1, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, size long").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
