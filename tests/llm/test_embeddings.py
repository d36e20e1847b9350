"""Similar embeddings against all pairs."""

import math

import numpy as np

from manchete.llm.embedding_duplicates import similar_embeddings


def test_links_match_all_pairs(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(400):
        base = np.random.default_rng(i % 90).standard_normal(16)
        rows.append((i, (base + rng.standard_normal(16) * rng.choice([0.0, 0.05, 0.12])).tolist(), i % 90 % 3))
    good = len(rows)
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [1.0] * 16, None), (905, [], 1), (None, rows[0][1], 0), (906, [1.0], 1)]
    vectors = np.array([r[1] for r in rows[:good]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:good]])
    linked = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(good, dtype=bool)
    component = np.arange(good)
    for _ in range(good):
        component = np.minimum(component, np.where(linked, component[None, :], good).min(axis=1))
    found = similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.vec_id is not None and r.vec_id < good:
            assert (r.n_links, r.component_id, r.kept) == (linked[r.vec_id].sum(), component[r.vec_id], component[r.vec_id] == r.vec_id)
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
