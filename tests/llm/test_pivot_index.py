"""The pivot index against all pairs of small made-up vectors."""

from __future__ import annotations

import numpy as np

from tollgate.llm.pivot_index import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_links_and_components_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 24))
    vectors = np.concatenate([random.normal(size=(150, 24)), *(c + 0.12 * random.normal(size=(12, 24)) for c in centres)])
    labels = random.integers(0, 2, len(vectors))
    rows = [(i, v.astype(np.float32).tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [None] * 24, 0), (905, [1.0, 2.0], 1), (906, [], 1)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}

    unit = np.array([v for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300
    assert sum(found[i][0] for i in range(len(rows))) >= 0.97 * linked.sum()
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
    assert np.mean([found[i][1] == component[i] for i in range(len(rows))]) > 0.97
    assert all(found[i] == (0, i, True) for i in range(900, 907))


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
