"""Approximate dashboards held to their error bounds against exact answers computed in pandas."""

import os

import pandas as pd
import pytest

from manchete.plans import analytics


def _bronze(folder):
    return pd.read_parquet(os.path.join(folder, "news_bronze.parquet"))


def _close(est, exact):
    return est == exact if exact < 20 else abs(est - exact) <= 0.05 * exact


def _key(v):
    return "\0null" if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_distinct_articles_by_source(spark, request, which):
    folder = request.getfixturevalue(which)
    b = _bronze(folder)
    exact = {}
    for fonte, g in b.groupby(b["fonte"].map(_key), dropna=False):
        both = g.dropna(subset=["titulo", "data_publicacao"])
        exact[fonte] = (len(both[["titulo", "data_publicacao"]].drop_duplicates()), len(g))
    got = {_key(r.fonte): (r.approx_articles, r.bronze_rows)
           for r in analytics.approx_distinct_articles_by_source(spark, folder).collect()}
    assert set(got) == set(exact)
    for fonte, (est, rows) in got.items():
        assert rows == exact[fonte][1]
        assert _close(est, exact[fonte][0]), (fonte, est, exact[fonte][0])


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_daily_unique_titles(spark, request, which):
    folder = request.getfixturevalue(which)
    b = _bronze(folder).dropna(subset=["data_publicacao"])
    b["day"] = b["data_publicacao"].dt.date
    exact = b.dropna(subset=["titulo"]).groupby("day")["titulo"].nunique().to_dict()
    got = {r.day: r.approx_titles for r in analytics.approx_daily_unique_titles(spark, folder).collect()}
    assert set(got) == set(b["day"])
    for day, est in got.items():
        assert _close(est, exact.get(day, 0)), (day, est)


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_heavy_publishers(spark, request, which):
    folder = request.getfixturevalue(which)
    b = _bronze(folder)
    counts = b["fonte"].value_counts(dropna=True)
    total = len(b)
    got = {r.fonte: r.est_rows for r in analytics.approx_heavy_publishers(spark, folder).collect()}
    for fonte, n in counts.items():
        if n >= 0.01 * total:
            assert fonte in got
        if n < 0.009 * total:
            assert fonte not in got
    for fonte, est in got.items():
        assert abs(est - counts[fonte]) <= 0.001 * total


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_body_length_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    c = pd.read_parquet(os.path.join(folder, "search_corpus.parquet")).dropna(subset=["conteudo_completo"])
    c["len"] = c["conteudo_completo"].str.len()
    got = {_key(r.lang): r for r in analytics.approx_body_length_quantiles(spark, folder).collect()}
    assert set(got) == {_key(v) for v in c["lang"].unique()}
    for lang, g in c.groupby(c["lang"].map(_key)):
        lens = sorted(g["len"])
        n = len(lens)
        row = got[lang]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(lens) if v == value]
            # Below 100 rows no whole rank may lie within 0.01 * n of q * n
            # (n = 6, q = 0.9 asks for 5.4 +- 0.06), so the bound is at least one rank.
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (lang, q, value)
