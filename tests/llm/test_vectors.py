"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from fleetlake.llm.vector_dedup import vector_duplicates

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = np.array([centres[i % 60] + rng.normal(size=32) * (0.08 if i % 60 < 20 else 1.0) for i in range(600)], np.float32)
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [(600, None, 0), (601, [0.0] * 32, 0), (602, [float("nan")] * 32, 0), (603, [None] + [1.0] * 31, 0), (604, rows[0][1], None), (605, [], 0)]
    found = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(600) % 60 % 2
    linked = (units @ units.T >= 0.93) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.9 * linked.sum() > 0
    assert all(found[i].component_id == i % 60 for i in range(600) if i % 60 < 20)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(600, 606))


def test_vectors_that_point_one_way(spark):
    same = vector_duplicates(spark.createDataFrame([(i, [1.0, 2.0, 3.0], 0) for i in range(40)], SCHEMA)).collect()
    assert {(r.n_links, r.component_id, r.kept) for r in same} == {(39, 0, True), (39, 0, False)}
    rng = np.random.default_rng(2)
    own = np.repeat(rng.normal(size=(150, 64)), 2, axis=0) + rng.normal(size=(300, 64)) * 0.3
    vectors = (own / np.linalg.norm(own, axis=1, keepdims=True) + 2 * np.eye(64)[0]).astype(np.float32)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    cosines = units @ units.T
    assert 0.75 < cosines.mean() < 0.85
    found = {r.vec_id: r.n_links for r in vector_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)).collect()}
    assert [found[i] for i in range(300)] == ((cosines >= 0.93).sum(1) - 1).tolist() and sum(found.values()) >= 300


def test_no_vectors(spark):
    assert vector_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
