"""Links between vectors against all pairs in numpy, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from gavel.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, `key` string, family string, n_links string"


def frame(spark, rows):
    return spark.createDataFrame([(k, label, None if v is None else [None if x is None else float(x) for x in v], "x", None, "y")
                                  for k, label, v in rows], SCHEMA).repartition(4)


def all_pairs(rows, threshold: float) -> dict[int, tuple[int, int]]:
    """vec_id: number of links and smallest vec_id reached."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    x = np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= threshold) & (labels[:, None] == labels)
    least = ids.copy()
    while True:
        lower = np.where(linked, least, ids.max()).min(1)
        if (lower == least).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(1), least)}
        least = lower


@pytest.mark.parametrize("dims, noise", [(24, (0.02, 0.1, 0.25, 0.4)), (70, (0.05, 0.3))])
def test_equals_all_pairs(spark, dims, noise):
    """Families from tight to so wide that only some of their members are linked, with copies and scaled copies."""
    rng = np.random.default_rng(dims)
    vectors = [rng.normal(size=dims) for _ in range(200)]
    for spread in noise:
        center = rng.normal(size=dims)
        vectors += [center + spread * rng.normal(size=dims) for _ in range(120)]
    vectors += [vectors[-1]] * 30 + [3 * vectors[0], vectors[0]]
    rows = [(1000 - k, k % 2 if k < 200 else 1, v) for k, v in enumerate(vectors)]
    wanted = all_pairs(rows, 0.93)
    found = {r.vec_id: r for r in linked_vectors(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert all(found[k].n_links <= n for k, (n, _) in wanted.items())
    assert sum(r.n_links for r in found.values()) >= 0.999 * sum(n for n, _ in wanted.values()) > 0
    assert np.mean([found[k].component_id == c for k, (_, c) in wanted.items()]) > 0.995
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_rows_are_linked_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, 1, [1, 2]), (3, 1, [1, 2]), (3, 1, [1, 2]), (4, 1, [2, 4.1]), (6, 2, [1, 2]), (7, None, [1, 2]), (8, 1, None),
            (9, 1, [0, 0]), (10, 1, [1, None]), (11, 1, [nan, 2]), (12, 1, [inf, 2]), (13, 1, []), (14, 1, [1, 2, 3]), (None, 1, [1, 2])]
    found = sorted(((r.vec_id, r.n_links, r.component_id) for r in linked_vectors(frame(spark, rows)).collect()), key=str)
    alone = [(k, 0, k) for k in (6, 7, 8, 9, 10, 11, 12, 13, 14, None)]
    assert found == sorted([(3, 3, 3), (3, 3, 3), (4, 3, 3), (5, 3, 3), *alone], key=str)
    assert linked_vectors(frame(spark, rows).where("false")).count() == 0
    assert {r.n_links for r in linked_vectors(frame(spark, rows).where("vec_id > 7")).collect()} == {0}
