"""The closed-form per-run history against a literal run-by-run replay in plain Python."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from manchete.operators import history

HEADER = "🔔 *Últimas Notícias:*\n\n"


def _replay(folder, rules):
    rows = pq.read_table(os.path.join(folder, "news_bronze.parquet")).to_pylist()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r)
    silver, seen = [], []
    best = {}
    growth, sources, labels, digests = [], [], [], []
    for run in sorted(by_run):
        for r in by_run[run]:
            key = (r["titulo"], r["data_publicacao"])
            if key not in best or r["id"] < best[key]["id"]:
                best[key] = r
        stored = {(s["titulo"], s["data_publicacao"]) for s in silver
                  if s["titulo"] is not None and s["data_publicacao"] is not None}
        new_keys = null_rows = 0
        for key, cand in best.items():
            if key in stored:
                continue
            silver.append(cand)
            if key[0] is None or key[1] is None:
                null_rows += 1
            else:
                new_keys += 1
        growth.append((run, new_keys, null_rows, len(silver)))
        fontes = Counter(s["fonte"] for s in silver)
        sources.extend((run, f, 0 if f is None else n) for f, n in fontes.items())
        lab = Counter()
        for s in silver:
            if s["titulo"] is None:
                continue
            for _, kw, label in rules:
                if kw in s["titulo"].lower():
                    lab[label] += 1
                    break
        labels.extend((run, t, n) for t, n in lab.items())
        dated = sorted((s for s in silver if s["data_publicacao"] is not None),
                       key=lambda s: (-s["data_publicacao"].timestamp(), s["id"]))[:5]
        text = HEADER + "".join(
            f"*Notícia:* {s['titulo']}\n*URL:* {s['url']}\n*Data:* {s['data_publicacao']:%d/%m/%Y %H:%M}\n\n"
            for s in dated
        )
        digests.append((run, text))
    return growth, sources, labels, digests


@pytest.fixture(scope="module")
def expected(odd):
    rules = sorted(
        (r["rule_order"], r["keyword"], r["label"])
        for r in pq.read_table(os.path.join(odd, "term_rules.parquet")).to_pylist()
    )
    return _replay(odd, rules)


def test_snapshot_rows_are_made_after_all_windows(spark):
    """Runs times publishers soon outgrow the articles, so those rows may not be sorted; a plan lists its last step first."""
    runs = spark.createDataFrame([(10 * t, t) for t in range(5)], "run_id long, t long")
    deltas = spark.createDataFrame([("A", 1, 0, 2, 1), ("A", 3, 1, -2, 1), ("B", 4, 0, 1, 1)], "g string, t long, dslope long, dconst long, events long")
    snaps = history.count_snapshots(deltas, runs)
    plan = snaps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Window")
    assert {tuple(r) for r in snaps.collect()} == {(10, "A", 2), (20, "A", 2), (30, "A", 3), (40, "A", 4), (40, "B", 1)}
