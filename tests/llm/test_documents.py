"""Operators on documents against plain versions of what they compute."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from manchete.llm import fingerprints, language_model, languages, mixing, near_duplicates, packing, quality, token_counts, token_files, token_ids


def _words(text):
    return (text or "").encode().lower().split()


def _components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = {}
    for row in documents.where("doc_id IS NOT NULL").collect():
        w = _words(row.text)
        sets[row.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = _components(sets, pairs)
    found = near_duplicates.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), label[row.doc_id], label[row.doc_id] == row.doc_id)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_group_of_variants_stays_connected(spark):
    """A chain of variants: neighbours are similar, the ends share nothing."""
    rows = [(i, " ".join(f"w{j}" for j in range(i * 4, i * 4 + 60))) for i in range(40)] + [(i, f"alone {i} " * 3) for i in range(100, 140)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found if r.doc_id < 100} == {0}
    assert all(r.kept for r in found if r.doc_id >= 100)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 1 << 63, 1000).astype(np.uint64))
    b = np.unique(np.concatenate([a[:800], rng.integers(0, 1 << 63, 200).astype(np.uint64)]))
    share = (near_duplicates.signature(a) == near_duplicates.signature(b)).mean()
    assert abs(share - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.1


def test_short_texts_at_the_threshold_share_a_band():
    """Texts of seven and eight words that have three of four shingles in common."""
    sets = np.random.default_rng(2).integers(0, (1 << 64) - 1, (20_000, 4), np.uint64)
    keys = lambda shingles: near_duplicates.bands(near_duplicates.signature(shingles))
    assert sum(not (keys(x) == keys(x[:3])).any() for x in sets) <= 8


def test_mix_meets_targets(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", "c", None)[min(i % 10, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).join(docs, "doc_id").collect()
    total = sum(r.size for r in found)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size} and r.size == len(r.text.split())
    weights, level, full = {"a": 1, "b": 2, "c": 3, None: 1}, 0.0, set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for source, weight in weights.items():
        assert math.isclose(target[source], 3 * sizes[source] if source in full else level * weight)
        assert abs(taken[source] - target[source]) <= 7
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_goes_on_past_documents_that_do_not_fit(spark):
    """Sources with few documents of very different lengths: none that is left out would still fit."""
    rows = [(i, "w " * (1000, 400, 150, 60, 25, 10, 4, 1)[i % 8], f"s{i // 40}") for i in range(1200)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in range(30):
        own = [r for r in found if r.doc_id // 40 == source]
        gap, whole = own[0].target - sum(r.taken for r in own), own[0].target // own[0].source_size
        assert not any(r.size <= gap for r in own if r.taken == whole * r.size and r.target < 3 * r.source_size)


def test_mix_handles_odd_rows(documents):
    found = mixing.mix_sources(documents).collect()
    assert len(found) == documents.count() and all(0 <= r.taken <= 3 * r.size for r in found)


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"), (1.0 + F.col("id") % 2).alias("liking"))
    halve = lambda sources: sources.withColumn("weight", F.lit(1.0)).withColumn("source_size", F.col("source_size"))
    plan = mixing.plan_mix(docs, halve, "liking")
    copies = mixing.add_copies(docs, plan, "liking").groupBy("liking").agg(F.avg("copies")).collect()
    assert dict(copies)[2.0] > 1.6 * dict(copies)[1.0]


def test_languages(documents, nothing, spark):
    """Two made-up languages with words of their own."""
    make = lambda seed, syllables: " ".join("".join(np.random.default_rng([seed, i]).choice(syllables, 2)) for i in range(80))
    rows = [(i, make(i, ["ka", "ro", "mi", "tu"] if i % 2 else ["zel", "vor", "nim", "gat"]), "k" if i % 2 else "z") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = languages.learn_languages(docs.where("doc_id < 40"))
    found = languages.identify_languages(docs, learned).join(docs, "doc_id").where("doc_id >= 40").collect()
    assert all(r.lang_pred == r.lang and r.clear and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in languages.identify_languages(documents, learned).collect()}
    assert all(odd[i].lang_pred == "und" and not odd[i].clear for i in (5, 6, 7))
    assert odd[0].lang_pred in learned
    assert languages.identify_languages(documents, languages.learn_languages(nothing)).where("lang_pred <> 'und'").count() == 0


def test_packing_is_a_partition_of_the_tokens(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    found = packing.pack_documents(documents, path).collect()
    want = Counter()
    for row in documents.collect():
        ids = [*encoder.encode(row.text or "", add_special_tokens=False).ids, 0]
        want[row.doc_id, len(ids)] += len(ids)
    got, sequences, texts = Counter(), defaultdict(list), {r.doc_id: r.text for r in documents.collect()}
    for r in found:
        got[r.doc_id, r.doc_tokens] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = np.array([*encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
    assert got == want
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts]).tolist()
        assert [o for o, _ in parts] == [0, *ends[:-1]] and (ends[-1] & (ends[-1] - 1)) == 0 and ends[-1] <= 1024
    assert packing.pack_documents(nothing, path).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_fingerprints(documents, nothing):
    key = lambda r: -(1 << 63) if r.doc_id is None else r.doc_id
    rows = sorted((r for r in documents.dropDuplicates().collect()), key=key, reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents.dropDuplicates()).collect()}
    assert len(found) == len(rows)
    for row, following in zip(rows, [*rows[1:], rows[0]]):
        text, half = row.text or "", len(row.text or "") // 2
        edited = text[: len(text) - half] + (following.text or "")[:half]
        r = found[row.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text) and r.edited_fingerprint == fingerprints.fingerprint(edited)
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_fingerprints_locate_an_edit():
    text = "\n".join(" ".join(f"w{i * j % 997}" for j in range(40)) for i in range(1, 60))
    edited = text.replace("w500 ", "changed ", 1)
    a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    place = len(text[: text.index("w500 ")].encode())
    spans = fingerprints.edited_spans(a, b)
    assert any(start <= place < end for start, end in spans) and sum(e - s for s, e in spans) < len(text) / 10
    assert 0.9 < fingerprints.likeness(a, b) < 1 == fingerprints.likeness(a, a)


def test_token_counts(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    vocabulary = set(token_counts.read_vocabulary(path))

    def count(word):
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in vocabulary) :]
            n += 1
        return n

    found = token_counts.count_tokens(documents.dropDuplicates(["doc_id"]), path)
    for r in found.join(documents.dropDuplicates(["doc_id"]), "doc_id").collect():
        split = (r.text or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(split), sum(count(b" " + w) for w in split))
    assert token_counts.count_tokens(nothing, path).count() == 0
    assert token_counts.LongestMatch([b" a", b"b"]).count(b" ac") == 1


def test_language_model(spark, documents, nothing):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"{'xy'[i % 2]}{k}" for k in rng.zipf(1.5, 200) % 50)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == 120 and len(held_out) == 24
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    counts = Counter(w for i, t in rows if i % 5 for w in [*_words(t), "end"])
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        tokens = [*_words(rows[r.doc_id][1]), "end"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    odd = language_model.score_documents(documents, F.lit(False)).collect()
    assert len(odd) == documents.count() and all(r.score <= 0 and r.n_known == 0 for r in odd)
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0


def test_each_previous_word_is_a_context_of_its_own(spark):
    """Thousands of words, each always followed by the same one: only the first word of a text is in doubt."""
    n = 4000
    docs = spark.createDataFrame([(i, f"a{i % n} b{i % n}") for i in range(7 * n)], "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") >= n).where("held_out").agg(F.avg("score"), F.count("score")).first()
    assert found[1] == n and found[0] > -math.log10(n) - 0.4


def test_token_files_round_trip(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encoder, start = Tokenizer.from_file(path), 0
    rows = sorted(documents.dropDuplicates().collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    found = {r.doc_id: r for r in token_files.token_file_index(documents.dropDuplicates(), path, 2).collect()}
    for row in rows:
        ids = np.array([*encoder.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.token_file_index(nothing, path, 2).count() == 0


def test_word_ids_are_those_of_the_tokenizer(tokenizers):
    path, draw = os.path.join(tokenizers, "word_bpe_49k.json"), random.Random(5)
    # Made-up texts of letters, contractions, digits, signs and rare characters.
    signs = "aAbZ\u00e9\u00df\u00d1\u0416'\u2019.,!?-0129\u00b2 \t\n\u00a0\u3000\x00\x1c\x85\u4e2d\u3072stdlmrve  "
    texts = ["".join(draw.choices(signs + "\u0130\u0301\u03a3" * (i % 5 == 0), k=i % 70)) for i in range(5000)] + [None]
    ids, bounds = token_ids.TokenIds(path).of(pa.array(texts, pa.string()))
    expected = Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [x.ids for x in expected]


@pytest.mark.parametrize("top", [1, 2, 300, 70_000])
def test_wavelet_matrix_answers_like_the_plain_sequence(top):
    ids = np.random.default_rng(top).integers(0, top, 500)
    _, lengths, matrix = token_files.read_shard(token_files.write_shard([1, None], [200, 300], ids))
    assert matrix.decode().tolist() == ids.tolist() and lengths.tolist() == [200, 300]
    for value in {*ids[:20].tolist(), top + 1}:
        places = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(places) and matrix.count(value, 250) == sum(p < 250 for p in places)
        assert [matrix.find(value, k) for k in range(len(places))] == places
    assert [matrix.token(i) for i in range(100)] == ids[:100].tolist()


def test_quality(spark, documents, nothing):
    """Made-up documents: bad ones shout, toxic ones hold one telling word."""
    rng, rows, labels = np.random.default_rng(3), [], []
    for i in range(400):
        text = " ".join(f"word{k}" for k in rng.integers(0, 300, 40))
        bad, toxic = i % 8 == 1, i % 8 == 2
        rows.append((i, text.upper() + "!!!" if bad else text + " nastyword" if toxic else text, "site", "en"))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([*labels[:200], (3, None, 1)], "doc_id long, quality int, toxic int")
    judge = lambda docs, labels: quality.classify_quality(docs, labels, F.col("source"), F.col("lang")).collect()
    assert all(r.kept == (r.doc_id % 8 not in (1, 2)) for r in judge(docs, labels))
    assert len(judge(documents, labels)) == documents.count()
    assert all(r.kept for r in judge(docs, labels.limit(0))) and judge(nothing, labels) == []


def test_sparse_sites_follow_the_common_rate(spark):
    """A path with few documents stays near the overall rate, one with many has its own."""
    rows = [("big", "p", -3.0)] * 500 + [("other", "p", 3.0)] * 500 + [("small", "p", -3.0)] * 2
    evidence = spark.createDataFrame(rows, "site string, path string, quality_evidence double")
    prior = {r.site: r.quality_prior for r in quality._rates(evidence, "quality").collect()}
    assert prior["big"] < prior["small"] < 0 < prior["other"]
