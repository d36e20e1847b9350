"""Searches for benchmark items against plain versions of what they compute."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from manchete.llm import contamination, jobs, lexical_search
from manchete.llm.wavelet import Ranks


def _plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over few words, so that phrases repeat, with odd rows."""
    rng = np.random.default_rng(4)
    make = lambda n, k: " ".join(f"w{i}" for i in rng.zipf(1.4, n) % k)
    items = [(i, make(int(rng.integers(3, 40)), 60)) for i in range(30)]
    items += [(100, "one two"), (101, "Été, été! 12"), (102, None), (103, ""), (None, make(12, 60)), (3, items[5][1]), items[7], (104, "never-seen words")]
    docs = []
    for i in range(200):
        text = make(int(rng.integers(0, 120)), 60)
        if i % 3 == 0:
            text += "; " + (items[i % 30][1]).upper() + " end"
        docs.append((i, text, "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, "one--TWO", "x"), (503, "ÉTÉ été Été été 12", "x"), (504, docs[3][1], "x"), docs[3], (505, items[2][1] + " " + items[2][1], "x")]
    return docs, items


def _write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _passages(text, items):
    words, hit, names = _plain_words(text), set(), set()
    for item_id, item in items:
        phrase_words = _plain_words(item)
        size = min(10, len(phrase_words))
        for k in range(len(phrase_words) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == phrase_words[k : k + size]:
                    hit |= set(range(i, i + size))
                    names.add(item_id)
    return len(words), hit, sorted(str(x) for x in names - {None})


def _check_passages(docs, items, found):
    texts = {doc_id: text for doc_id, text, _ in docs}
    assert sorted(x[0] for x in found) == sorted(x[0] for x in docs)
    for doc_id, n_words, spans, names in found:
        length, hit, expected = _passages(texts[doc_id], items)
        places = [i for span in spans for i in range(span["start"], span["end"])]
        assert (n_words, set(places), len(places), names) == (length, hit, len(hit), expected)


def test_benchmark_passages_are_found(spark, corpus, tmp_path):
    rows = jobs.find_benchmark_passages(spark, _write(spark, tmp_path, *corpus)).collect()
    for r in rows:
        assert (r.n_items, r.n_hit, r.contaminated) == (len(r["items"]), sum(s.end - s.start for s in r.spans), bool(r.spans))
        assert r.items_sha256 == hashlib.sha256(",".join(r["items"]).encode()).hexdigest()
    _check_passages(*corpus, [(r.doc_id, r.n_words, [s.asDict() for s in r.spans], r["items"]) for r in rows])


def test_blocks_of_items_add_up(corpus):
    docs, items = corpus
    distinct = list(dict.fromkeys(items))
    encode = lambda text: None if text is None else text.encode()
    blocks = [distinct[i : i + 5] for i in range(0, len(distinct), 5)]
    blocks = [contamination.Phrases([i if i is None else str(i) for i, _ in b], [encode(text) for _, text in b]) for b in blocks]
    columns = [x.to_pylist() for x in contamination._mark([encode(text) for _, text, _ in docs], blocks)]
    _check_passages(docs, items, list(zip([x[0] for x in docs], *columns)))


def test_benchmark_searches_take_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:5], "doc_id long, text string, x string")
    items = spark.createDataFrame(corpus[1][:5], "item_id long, text string")
    assert contamination.find_contamination(docs.limit(0), items).count() == 0
    assert contamination.find_contamination(docs, items.limit(0)).where("size(spans) = 0").count() == 5
    assert lexical_search.rank_documents(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.rank_documents(lexical_search.build_index(docs), items.limit(0)).count() == 0


def test_index_finds_every_phrase():
    text = np.random.default_rng(1).integers(1, 4, 400)
    index = contamination.FmIndex(text)
    phrases = np.array([[0, 1, 2], [1, 2, 3], [3, 3, 3], [0, 0, 2], [0, 0, 9]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = phrase[phrase > 0]
        places = [i for i in range(len(text)) if text[i : i + len(wanted)].tolist() == wanted.tolist()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places


@pytest.mark.parametrize("top", [1, 2, 70, 5000])
def test_ranks_match_the_plain_sequence(top):
    numbers = np.random.default_rng(top).integers(0, top, 640)
    ranks, places = Ranks(numbers), np.arange(641)
    assert ranks.at(places[:-1]).tolist() == numbers.tolist()
    for number in {0, top - 1, int(numbers[9])}:
        expected = np.append(0, np.cumsum(numbers == number))
        assert ranks.count(np.full(641, number), places).tolist() == expected.tolist()


def _rankings(docs, items, top):
    texts = [(doc_id, Counter(_plain_words(text))) for doc_id, text, _ in docs]
    n_docs, n_words = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holders = Counter(w for _, c in texts for w in c)
    for item_id, item in set(items):
        scores = []
        for doc_id, counts in texts:
            length = 25 + (75 * counts.total() * n_docs) // n_words
            impact = lambda w: (10**9 * counts[w]) // (1000 * counts[w] + 8 * length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * impact(w) for w in _plain_words(item))
            scores += [(-score, doc_id)] if score > 0 else []
        yield from ((item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top]))


def test_ranking_matches_all_scores(spark, corpus, tmp_path):
    docs, items = corpus
    found = jobs.rank_for_benchmark(spark, _write(spark, tmp_path, docs, items)).collect()
    assert sorted((r.item_id or -1, *r[1:]) for r in found) == sorted((r[0] or -1, *r[1:]) for r in _rankings(docs, items, 10))


def test_ranking_carries_over_shards(corpus, spark):
    """Documents in many small shards, best first over all of them, with many equal texts."""
    docs = [(i, text, x) for i, (_, text, x) in enumerate(corpus[0] + corpus[0][:50] * 4)]
    table = spark.createDataFrame(docs, "doc_id long, text string, x string").repartition(17)
    items = [x for x in corpus[1] if x[0] is not None]
    found = lexical_search.rank_documents(lexical_search.build_index(table), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect())) == sorted(_rankings(docs, items, 4))
