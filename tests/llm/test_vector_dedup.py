"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from civicmart.llm import vector_dedup


def brute(vectors: dict[int, np.ndarray], min_cosine=0.95) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    units = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    linked = units @ units.T >= min_cosine
    root = np.arange(len(ids))
    while True:
        least = np.where(linked, root, len(ids)).min(1)
        if (least == root).all():
            return {v: (int(n) - 1, ids[r]) for v, n, r in zip(ids, linked.sum(1), root)}
        root = least


def test_links_counts_and_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    rng = np.random.default_rng(2)
    near = lambda v, size: v + rng.normal(size=v.shape) * size * np.linalg.norm(v) / np.sqrt(len(v))
    base = rng.normal(size=(400, 64))
    rows = [*base, *(near(v, 0.2) for v in base[:80]), *(near(v, 0.3) for v in base[:120]), *(near(base[0], 0.15) for _ in range(300))]
    rows += [rows[5]] * 40 + [rows[0]] * 10 + [3 * rows[7]]
    # a chain in which only neighbours are near enough
    angle = 0.25 * np.arange(30)
    rows += list(np.outer(np.cos(angle), np.eye(64)[0]) + np.outer(np.sin(angle), np.eye(64)[1]))
    rows = np.array(rows, np.float32)
    order = rng.permutation(len(rows))
    vectors = {int(i): rows[i].astype(float) for i in order}
    odd = [(5000, None), (5001, [0.0] * 64), (5002, [float("nan")] + [1.0] * 63), (5003, [None] + [1.0] * 63), (5004, []), (5005, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>")
    want = brute(vectors) | {i: (0, i) for i, _ in odd}
    groups = lambda **how: {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.duplicate_vectors(table, **how).collect()}
    assert groups(every_list=True) == want
    got = groups()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.995 * sum(n for n, _ in want.values())


@pytest.mark.parametrize("rows", [[], [(4, [1.0])], [(4, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0, 0.1]), (2, [1.0, 2.0]), (None, [1.0]), (3, [1e-300, 2e-300])]])
def test_few_and_uneven_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as node", "1 as copies")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_dedup.duplicate_vectors(table).collect())
    if len(rows) < 2:
        assert got == [(i, 0, i, True) for i, _ in rows]
    else:
        assert got == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 3, 1, False)]
