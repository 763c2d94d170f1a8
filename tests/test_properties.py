"""Properties of sampling, CSV reading and binning, checked against brute-force versions."""

import gzip
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.operators import sampling as S
from retention.operators import woe as W


def _players(spark, n0=97, n1=13):
    rows = [(i, 0) for i in range(n0)] + [(10_000 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "user_id long, is_churned int")


def test_split_is_exact_and_partition_free(spark):
    df = _players(spark)
    a = {r["user_id"]: r["split"] for r in S.stratified_split(df, "user_id", "is_churned", 42).collect()}
    shuffled = df.repartition(7, "user_id").orderBy(F.rand(3))
    b = {r["user_id"]: r["split"] for r in S.stratified_split(shuffled, "user_id", "is_churned", 42).collect()}
    assert a == b
    test = Counter(uid >= 10_000 for uid, s in a.items() if s == "test")
    assert test[False] == 29 and test[True] == 4   # round(0.3 * 97), round(0.3 * 13) half up
    c = {r["user_id"]: r["split"] for r in S.stratified_split(df, "user_id", "is_churned", 7).collect()}
    assert c != a


def test_folds_are_balanced(spark):
    df = _players(spark)
    folds = S.stratified_folds(df, "user_id", "is_churned", 42, 3).collect()
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in folds if r["is_churned"] == label)
        assert set(sizes) <= {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    again = S.stratified_folds(df.repartition(3), "user_id", "is_churned", 42, 3).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))


def test_hash_rank_is_a_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    ranks = sorted(r["_rank"] for r in S.hash_rank(df, "k", 1, bucket_bits=4).collect())
    assert ranks == list(range(5000))


def test_permuted_columns_keep_multisets(spark):
    rows = [(i, i % 2, i * 10, float(i) / 3) for i in range(40)] + [(99, 1, None, None)]
    df = spark.createDataFrame(rows, "user_id long, is_churned int, level int, donate_total double")
    out = S.permute_columns(df, "user_id", ["level", "donate_total"], 42).collect()
    for variant in ("level", "donate_total"):
        part = [r for r in out if r["variant"] == variant]
        assert sorted(r["user_id"] for r in part) == sorted(r[0] for r in rows)
        for c in ("level", "donate_total"):
            assert Counter(r[c] for r in part) == Counter(row[2 if c == "level" else 3] for row in rows)
        other = "donate_total" if variant == "level" else "level"
        orig = {row[0]: row[2 if other == "level" else 3] for row in rows}
        assert all(r[other] == orig[r["user_id"]] for r in part)
    shared = S.permute_columns(df, "user_id", ["level", "donate_total"], 42, pre_shuffle=True).collect()
    moved = {v: {r["user_id"]: r[v] for r in shared if r["variant"] == v} for v in ("level", "donate_total")}
    src_of = {row[2]: row[0] for row in rows if row[2] is not None}
    for uid, lv in moved["level"].items():
        if lv is not None:
            src = src_of[lv]
            assert moved["donate_total"][uid] == next(row[3] for row in rows if row[0] == src)


def _brute_bins(x, y, max_bins=20):
    """Straight pandas version of monotone equal-frequency binning."""
    d = pd.DataFrame({"x": x, "y": y}).dropna()
    for n in range(max_bins, 1, -1):
        edges = [float(np.quantile(d.x, i / n)) for i in range(n + 1)]
        if len(set(edges)) < len(edges):
            continue
        b = np.searchsorted(np.array(edges[1:-1]), d.x.to_numpy(), side="left") + 1
        g = d.assign(b=b).groupby("b").agg(n=("y", "size"), e=("y", "sum"), lo=("x", "min"), hi=("x", "max"))
        rates = (g.e / g.n).tolist()
        diffs = np.diff(rates)
        if len(rates) <= 1 or (diffs > 0).all() or (diffs < 0).all() or (diffs == 0).all():
            return sorted(zip(g.lo, g.hi, g.n, g.e))
    return None


def test_numeric_bins_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.gamma(2.0, 10.0, 600), 1)
    y = (rng.random(600) < 0.1 + 0.004 * x).astype(int)
    x = [None if i % 37 == 0 else float(v) for i, v in enumerate(x)]
    df = spark.createDataFrame(list(zip(x, y.tolist())), "x double, y int")
    got = W.numeric_bins(df, "y", ["x"]).collect()
    want = _brute_bins(x, y)
    assert want is not None
    bins = sorted((r["MIN_VALUE"], r["MAX_VALUE"], r["COUNT"], r["EVENT"]) for r in got if r["MIN_VALUE"] is not None)
    assert bins == [(a, b, int(n), int(e)) for a, b, n, e in want]
    null_bin = [r for r in got if r["MIN_VALUE"] is None]
    assert len(null_bin) == 1 and null_bin[0]["COUNT"] == sum(v is None for v in x)
    assert all(r["IV"] == pytest.approx(got[0]["IV"]) for r in got)


def test_quantiles_match_numpy(spark):
    from retention.operators.stats import quantiles
    rng = np.random.default_rng(3)
    a = [None if i % 11 == 0 else float(v) for i, v in enumerate(np.round(rng.normal(50, 20, 3000), 2))]
    a += [42.0] * 1000  # one value holding a quarter of the rows
    df = spark.createDataFrame([(v,) for v in a], "a double")
    levels = [0.0, 0.05, 0.25, 0.5, 0.9, 0.95, 1.0]
    got = quantiles(df, {str(q): ("a", q) for q in levels})
    values = np.array([v for v in a if v is not None])
    for q in levels:
        assert got[str(q)] == pytest.approx(float(np.quantile(values, q)), abs=1e-9)


@pytest.mark.parametrize("few", [0, 200_000])
def test_quantiles_of_extreme_values(spark, monkeypatch, few):
    from retention.operators import stats
    monkeypatch.setattr(stats, "ROWS_TO_TELL_APART", few)
    rng = np.random.default_rng(2)
    columns = {"tiny": -rng.exponential(size=400) * 1e-300, "huge": rng.choice([5e-324, 1e-323, 0.5, 1.7e308, -1.7e308], 400),
               "near": 1e9 + rng.integers(0, 10**6, 400), "hot": np.where(rng.random(400) < 0.4, 0.0, rng.normal(size=400))}
    df = spark.createDataFrame(list(zip(*[v.tolist() for v in columns.values()])), ", ".join(f"{c} double" for c in columns))
    levels = [0.0, 0.25, 100 / 399, 0.5, 1.0]
    got = stats.quantiles(df, {(c, q): (c, q) for c in columns for q in levels})
    for (c, q), value in got.items():
        v, h = np.sort(columns[c]), 399 * q
        low, high = v[int(h)], v[min(int(h) + 1, 399)]
        assert value == pytest.approx(low + (h - int(h)) * (high - low) if h % 1 else low, rel=1e-12, abs=0)
    missing = df.selectExpr("cast(null as double) none", "double('NaN') odd", "double('-inf') low")
    assert str(stats.medians(missing, ["none", "odd", "low"])) == "{'none': None, 'odd': nan, 'low': -inf}"


def test_numeric_bins_same_in_any_partitioning(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.exponential(5.0, 800), 1).tolist()
    y = (rng.random(800) < 0.15).astype(int).tolist()
    df = spark.createDataFrame(list(zip(x, y)), "x double, y int")
    results = [sorted(map(tuple, W.numeric_bins(df.repartition(n), "y", ["x"]).collect()), key=str) for n in (1, 7)]
    assert results[0] == results[1]


def test_identical_points_have_the_lowest_keys_as_neighbours(spark):
    from retention.operators.smote import nearest_neighbours
    for order in (1, -1):
        df = spark.createDataFrame([(i, [0.1, 0.7]) for i in range(100)][::order], "key long, features array<double>")
        found = {}
        for r in nearest_neighbours(df, 5, block_rows=30).orderBy("nn").collect():
            found.setdefault(r["qkey"], []).append(r["rkey"])
        assert found == {i: [k for k in range(6) if k != i][:5] for i in range(100)}


def test_neighbours_equal_brute_force(spark):
    from retention.operators.smote import nearest_neighbours
    x = np.round(np.random.default_rng(5).normal(size=(150, 3)), 1)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, features array<double>")
    got = sorted((r["qkey"], r["nn"], r["rkey"]) for r in nearest_neighbours(df, 4, block_rows=40).collect())
    d2 = ((x[:, None] - x[None]) ** 2).sum(2)
    want = [(i, n, j) for i in range(150) for n, j in enumerate([j for j in np.lexsort((range(150), d2[i])) if j != i][:4])]
    assert got == want


def test_clustered_points_skip_most_blocks(spark):
    from retention.operators import smote as N
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 4)) * 100
    x = np.concatenate([c + rng.normal(size=(50, 4)) for c in centres])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, features array<double>").repartition(3)
    blocks, cell, radius = N._around_pivots(df, centres, 60, 1)
    near = blocks.groupBy("block").applyInPandas(lambda pdf: N._search(pdf, pdf, 5), N._FOUND)
    assert len(cell) == 12 and N.open_blocks(blocks, near, centres[cell], radius, 5).count() == 0
    got = {}
    for r in N.nearest_neighbours(df, 5, block_rows=40).orderBy("nn").collect():
        got.setdefault(r["qkey"], []).append(r["rkey"])
    d2 = ((x[:, None] - x[None]) ** 2).sum(2)
    np.fill_diagonal(d2, np.inf)
    assert got == {i: np.argsort(d2[i])[:5].tolist() for i in range(600)}


def test_neighbours_of_chosen_points_take_few_rows_between_tasks(spark):
    from retention.operators import smote as N
    x = np.random.default_rng(8).random(size=(900, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, features array<double>").repartition(3)
    only = df.where("key % 3 = 0").select("key")
    got = {}
    for r in N.nearest_neighbours(df, 5, block_rows=20, only=only).orderBy("nn").collect():
        got.setdefault(r["qkey"], []).append(r["rkey"])
    d2 = ((x[:, None] - x[None]) ** 2).sum(2)
    np.fill_diagonal(d2, np.inf)
    assert got == {i: np.argsort(d2[i])[:5].tolist() for i in range(0, 900, 3)}
    # Nearly every block is open to every point here, yet a point is sent once per group of blocks.
    blocks, cell, radius = N._around_pivots(df, x[:45], 20, 1)
    near = blocks.groupBy("block").applyInPandas(lambda pdf: N._search(pdf, pdf, 5), N._FOUND)
    assert len(cell) > 45 and N.open_blocks(blocks, near, x[:45][cell], radius, 5).count() <= 900 * N.HELD_GROUPS


def test_constant_columns_have_no_correlation(spark):
    from retention.operators.stats import correlations_with
    rows = [(0.1, float(i % 7), i % 2) for i in range(103 * 4)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "c double, v double, y int")
    found = correlations_with(df, "y", ["c", "v"])
    assert found["c"] is None and found["v"] is not None


def test_timestamp_literals_ignore_the_machine_zone(spark, monkeypatch):
    import time
    from retention.functions.dates import ts_lit
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(ts_lit("2019-09-01").cast("string")).first()[0] == "2019-09-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_prepare_simple_leaves_no_null(spark, sf0001):
    from pyspark.sql import functions as F
    from retention.plans.cleaning import prepare_simple
    df = prepare_simple(spark, sf0001)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if c not in ("user_id", "is_churned")]).first()
    assert not any(nulls)
