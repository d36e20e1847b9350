"""Runs of repeated words against a search by every period."""

import hashlib

import numpy as np

from manchete.llm import jobs, periodic_runs


def _runs(words, least):
    """Each stretch by its shortest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_a_search_by_every_period():
    rng = np.random.default_rng(0)
    for _ in range(800):
        numbers = rng.integers(0, rng.integers(1, 5), rng.integers(1, 40))
        assert [tuple(x) for x in periodic_runs.find_runs(numbers, 2).tolist()] == _runs(numbers.tolist(), 2)


def test_common_beginnings_match_a_comparison():
    text = np.random.default_rng(3).integers(1, 3, 200)
    tree = periodic_runs.SuffixTree(text)
    suffixes = [text[i:].tolist() for i in range(201)]
    assert sorted(range(201), key=suffixes.__getitem__) == np.argsort(tree.rank).tolist()
    a, b = np.random.default_rng(4).permuted(np.tile(np.arange(200), (50, 1)), axis=1)[:, :2].T
    expected = [next((k for k, (x, y) in enumerate(zip(suffixes[i], suffixes[j])) if x != y), 200 - max(i, j)) for i, j in zip(a, b)]
    assert tree.common(a, b).tolist() == expected


def test_documents_are_summarised_and_collapsed(spark, documents, nothing):
    """Made-up texts: repeated passages inside others, repeats of repeats, and case that tells words apart."""
    rng, texts = np.random.default_rng(1), []
    for i in range(120):
        filler = lambda: " ".join(f"f{k}" for k in rng.integers(0, 80, rng.integers(0, 30)))
        unit = " ".join(f"u{k}" for k in rng.integers(0, 3, rng.integers(1, 9)))
        texts.append(f"{filler()}\n{' '.join([unit] * int(rng.integers(1, 9)))}\t {filler()} {unit}")
    texts += ["A a " * 10, "a b c d e f " * 2, "a b c d e " * 2, " x" * 11, " x" * 12]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    docs = docs.unionByName(documents.selectExpr("doc_id + 1000 doc_id", "text", "kept runs", "1 n_words"))
    found = jobs.summarise_runs(docs).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == docs.count()
    for r in found:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = _runs(words, 12) if r.doc_id != 1013 else [(0, 1, 3000)]
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        start, period, length = min(runs, key=lambda run: (-run[2], run[0], run[1]), default=(None,) * 3)
        exponent = None if start is None else 1000 * length // period
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), start, length, period, exponent)
        assert r.runs_sha256 == sha("".join(f"{start},{length},{period}\n" for start, period, length in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for i, w in enumerate(words) if i not in dropped))
    assert jobs.summarise_runs(nothing).count() == 0
