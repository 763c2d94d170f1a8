"""Whitened embeddings against numpy on whole matrices."""

import numpy as np
import pytest

from retention.llm.whitening import deviations, fixed_point, whiten

ODD = [None, [], [1.0, 2.0], [None] + [0.5] * 11, [float("nan")] + [0.5] * 11, [float("-inf")] + [0.5] * 11]


def table(spark, rows):
    return spark.createDataFrame([(i, r, 7, "k") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, x int, key string")


@pytest.mark.parametrize("by_rows", [True, False])
def test_components_equal_numpy(spark, by_rows):
    rng = np.random.default_rng(4)
    base = (rng.standard_normal((90, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    rows = [r.tolist() for r in (*base, *[base[0]] * 40, *base[:5])]
    x = np.floor(1024 * np.array(rows, np.float64)).astype(np.int64) + 100_000
    fit = x if by_rows else np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - fit.mean(axis=0)) @ vectors[:, :8] / np.sqrt(values[:8])
    got = whiten(fixed_point(table(spark, rows + ODD).repartition(4), "vec_id", "embedding"), by_rows=by_rows).collect()
    assert len(got) == 8 * len(rows)
    found = np.zeros_like(want)
    for r in got:
        found[r["id"], r["component"] - 1] = r["whitened"]
        exact = sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r["id"]], fit.sum(axis=0), strict=True))
        assert (r["n"], r["deviation"]) == (len(fit), exact) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
    sign = np.sign((found * want).sum(axis=0))
    assert np.allclose(found * sign, want, atol=1e-8)


def test_flat_and_missing_vectors(spark):
    assert whiten(fixed_point(table(spark, [[1.0, 2.0]] * 5), "vec_id", "embedding")).count() == 0
    assert whiten(fixed_point(table(spark, ODD[:2]), "vec_id", "embedding")).count() == 0
    assert whiten(fixed_point(table(spark, [[1.0]]).limit(0), "vec_id", "embedding")).count() == 0
    line = whiten(fixed_point(table(spark, [[1.0, 5.0], [3.0, 5.0]]), "vec_id", "embedding")).orderBy("id").collect()
    assert [(r["component"], abs(round(r["whitened"], 9)), r["explained"]) for r in line] == [(1, 1.0, 1.0)] * 2


def test_deviations_beyond_a_long_are_missing():
    x = np.array([[10 ** 9, 0], [3, 4]])
    away = deviations(x, 10, np.array([0, 0]))
    assert away.tolist() == [None, 2500]
