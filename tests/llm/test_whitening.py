"""Whitened vectors against numpy's eigenvectors, and defined results for odd rows."""

from __future__ import annotations

import numpy as np

from gavel.llm.whitening import components, whiten

SCHEMA = "vec_id long, vector array<long>, n string, component string"


def rows_of(spark, vectors) -> list[tuple]:
    return [(k, None if v is None else [None if x is None else int(x) for x in v], "x", None) for k, v in enumerate(vectors)]


def test_equals_numpy_and_copies_count_once(spark):
    rng = np.random.default_rng(5)
    distinct = np.unique((rng.normal(size=(300, 70)) * np.linspace(9, 1, 70) ** 2).astype(np.int64) + 10**6, axis=0)
    vectors = [*distinct, *[distinct[0]] * 200]
    found = whiten(spark.createDataFrame(rows_of(spark, vectors), SCHEMA).repartition(4), 5).toPandas()
    n, total = len(distinct), distinct.sum(0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    wanted = (np.array(vectors) - total / n) @ axes / np.sqrt(values)
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(whitened * np.sign((whitened * wanted).sum(0)) - wanted).max() < 1e-6
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    first = found[found.component == 1].set_index("vec_id").deviation
    assert all(int(first[k]) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, total)) for k, v in enumerate(vectors))


def test_odd_vectors(spark):
    vectors = [None, [], [1, None], [1, 2, 3], [5, 5], [5, 5], [7, 5], [10**12, 5]]
    found = whiten(spark.createDataFrame(rows_of(spark, vectors), SCHEMA)).collect()
    assert sorted(r.vec_id for r in found) == [4, 5, 6, 7] and {r.component for r in found} == {1}
    sums = (10**12 + 12, 15)
    assert {r.vec_id: int(r.deviation) for r in found}[7] == (3 * 10**12 - sums[0]) ** 2
    frame = spark.createDataFrame(rows_of(spark, [[3, 4], [3, 4], None]), SCHEMA)
    assert whiten(frame).count() == 0 and whiten(frame.where("false")).count() == 0


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = np.linspace(2, 1, 200)
    found, vectors = components(lambda q: axes @ (values[:, None] * (axes.T @ q)), 200, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, :8]).sum(0)), 1, atol=1e-10)
