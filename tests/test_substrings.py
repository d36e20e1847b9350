"""Large keyword sets: the automaton against a plain-Python scan.

Keywords and titles are made up for the test; they include overlapping
keywords, keywords within others, repeated hits, NULL titles and an empty
keyword rule.
"""

import random

from manchete.operators import recipients, substrings, terms

WORDS = ["inteligência", "artificial", "chip", "ia", "nuvem", "mercado", "de", "çã", "samsung", "google"]


def _titles():
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 6))).title()) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "IA IA IA"), (303, "inteligência artificial")]
    return rows


def _keywords(n):
    base = ["ia", "chip", "inteligência artificial", "inteligência", "nuv", "a", "ção", "çã", "mercado de"]
    return base + [f"kw{i:05d}" for i in range(n - len(base))]


def test_substring_matches_equal_python(spark):
    titles = _titles()
    kws = _keywords(2000)
    texts = spark.createDataFrame(titles, "id bigint, titulo string").selectExpr("id", "lower(titulo) AS t")
    pats = spark.createDataFrame([(k,) for k in kws], "keyword string")
    got = {(r.id, r.keyword) for r in substrings.substring_matches(texts, "id", "t", pats, "keyword").collect()}
    want = {(i, k) for i, t in titles if t is not None for k in kws if k in t.lower()}
    assert got == want


def test_patterns_beyond_one_automaton(spark):
    titles = _titles() + [(7, "Chip e nuvem"), (None, "mercado de chip")]
    kws = _keywords(60)
    texts = spark.createDataFrame(titles, "id bigint, titulo string").selectExpr("id", "lower(titulo) AS t")
    pats = spark.createDataFrame([(k,) for k in [*kws, *kws[:5], "", None]], "keyword string")
    found = substrings.substring_matches(texts, "id", "t", pats, "keyword", characters=40).collect()
    assert len(found) == len(set(found))
    assert {(r.id, r.keyword) for r in found} == {(i, k) for i, t in titles if t is not None for k in kws if k in t.lower()}


def test_no_patterns_match_nothing(spark):
    texts = spark.createDataFrame([("a", "chip")], "id string, t string")
    pats = spark.createDataFrame([("",), (None,)], "keyword string")
    assert substrings.substring_matches(texts, "id", "t", pats, "keyword").collect() == []


def test_ten_thousand_rules_first_match(spark):
    titles = _titles()
    rng = random.Random(11)
    # Made-up keywords: pieces of the titles' own words among many that never occur.
    pieces = sorted({w[a:b] for w in WORDS for a in range(len(w)) for b in range(a + 2, len(w) + 1)})
    words = pieces + [f"zz{i:05d}" for i in range(10_000 - len(pieces))]
    rng.shuffle(words)
    rules = [(i, word, f"L{i}") for i, word in enumerate(words)]
    loaded = terms.load_rules(spark.createDataFrame(rules, "rule_order int, keyword string, label string"))
    rows = spark.createDataFrame(titles, "id bigint, titulo string")
    got = {r.id: r.termo for r in terms.classify_first_match(rows, loaded).collect()}
    assert got == {i: t and next((label for _, word, label in rules if word in t.lower()), None) or None for i, t in titles}


def test_large_keyword_set_equals_inline_rule(spark):
    titles = _titles()
    articles = spark.createDataFrame(titles, "id bigint, titulo string")
    kws = _keywords(recipients.MAX_INLINE_KEYWORDS + 50)
    keywords = spark.createDataFrame([(k,) for k in kws], "keyword string")
    got = {(r.id, r.keyword) for r in recipients.keyword_matches(articles, keywords).collect()}
    want = {(i, k) for i, t in titles if t is not None for k in kws if k in t.lower()}
    assert got == want


def test_large_rule_set_first_match(spark):
    titles = _titles()
    rows = spark.createDataFrame(titles, "id bigint, titulo string")
    rules = [(i + 10, f"zz{i:04d}", f"L{i}") for i in range(terms.MAX_INLINE_RULES + 20)]
    rules += [(1, "chip", "Hardware"), (2, "ia", "IA"), (3, "inteligência", "IA longa"), (500, "", "Tudo")]
    table = spark.createDataFrame(rules, "rule_order int, keyword string, label string")
    loaded = terms.load_rules(table)
    assert not loaded.inline
    got = {r.id: r.termo for r in terms.classify_first_match(rows, loaded).collect()}
    ordered = sorted(rules)
    want = {}
    for i, t in titles:
        want[i] = None if t is None else next((lab for _, kw, lab in ordered if kw in t.lower()), None)
    assert got == want
