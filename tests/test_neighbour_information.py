"""Mutual information from neighbours against a plain version over all pairs of rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.operators.neighbour_information import digamma, neighbour_information


def psi(n):
    return -0.5772156649015329 + sum(1 / i for i in range(1, n))


def plain(values, classes, k=3):
    rows = [(round(v, 6), c) for v, c in zip(values, classes, strict=True) if v is not None and not math.isnan(v)]
    rows = [r for r in rows if sum(c == r[1] for _, c in rows) > 1]
    if not rows:
        return 0, None
    total = 0.0
    for i, (v, c) in enumerate(rows):
        own = sorted(round(abs(v - w), 6) for j, (w, b) in enumerate(rows) if b == c and j != i)
        d = own[min(k, len(own)) - 1]
        near = [b for w, b in rows if round(abs(v - w), 6) < d or round(abs(v - w), 6) == d == 0]
        total += psi(near.count(c)) - psi(len(own) + 1) - psi(len(near))
    return len(rows), max(0.0, psi(len(rows)) + total / len(rows))


@pytest.mark.parametrize("piece", [7, 100_000])
def test_equals_all_pairs(spark, piece):
    rng = np.random.default_rng(2)
    y = (rng.random(150) < 0.3).astype(int).tolist()
    columns = {"near": [float(v + c) for v, c in zip(rng.normal(size=150), y, strict=True)], "few": rng.integers(0, 4, 150).astype(float).tolist(),
               "constant": [2.0] * 150, "none": [None] * 150, "alone": [1.0 if i == y.index(1) else float(i) if c == 0 else None for i, c in enumerate(y)],
               "odd": [None if i % 3 else float("nan") if i % 2 else float(v) for i, v in enumerate(rng.normal(size=150))]}
    df = spark.createDataFrame([(c, *v) for c, *v in zip(y, *columns.values(), strict=True)],
                               "y int, " + ", ".join(f"{c} double" for c in columns))
    got = {r["feature"]: (r["players"], r["mi"]) for r in neighbour_information(df.repartition(3), "y", list(columns), piece=piece).collect()}
    for name, values in columns.items():
        players, mi = plain(values, y)
        assert got[name] == (players, mi if mi is None else pytest.approx(mi, abs=1e-9)), name
    flipped = neighbour_information(df.select((1 - F.col("y")).alias("y"), (-F.col("near")).alias("near")), "y", ["near"]).first()
    assert flipped["mi"] == pytest.approx(got["near"][1], abs=1e-9)


def test_worked_example(spark):
    rows = [(0, float(v)) for v in (1, 2, 4, 7)] + [(1, float(v)) for v in (20, 22, 25, 29)]
    assert neighbour_information(spark.createDataFrame(rows, "y int, x double"), "y", ["x"]).first()["mi"] == pytest.approx(0.759524, abs=1e-6)
    none = neighbour_information(spark.createDataFrame(rows[:1], "y int, x double"), "y", ["x"]).collect()
    assert [tuple(r) for r in none] == [("x", 0, None)]
    found = spark.range(1, 40).select("id", digamma(F.col("id")).alias("psi")).collect()
    assert all(r["psi"] == pytest.approx(psi(r["id"]), abs=1e-10) for r in found)
