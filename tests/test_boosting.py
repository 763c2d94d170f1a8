"""Second-order boosted trees against a plain recursion over all splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.operators import boosting as B
from retention.operators import models as M

P = {"max_depth": 3, "n_estimators": 4, "learning_rate": 0.4, "colsample_bytree": 1.0, "min_child_weight": 1.5}


def data(n=120, seed=1):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 4, n), rng.normal(size=n), np.ones(n)]).astype(float)
    x[::17, 2] = np.nan
    return x, (x[:, 0] + (x[:, 1] > 1) + rng.normal(size=n) > 1).astype(int)


def frame(spark, x, y, parts=1):
    rows = [(i, int(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame(rows, "user_id long, is_churned int, features array<double>").repartition(parts, "user_id")


def plain(x, y, p):
    """Log-odds of every row after all rounds; missing values go right."""
    def part(g, h):
        return max(abs(g) - p["reg_alpha"], 0) ** 2 / (h + p["reg_lambda"])

    def grow(rows, depth, g, h):
        total_g, total_h = g[rows].sum(), h[rows].sum()
        best = (part(total_g, total_h) * (1 + 1e-9) + 1e-12, None)
        for f in range(x.shape[1]) if depth else ():
            v = np.unique(x[rows, f][~np.isnan(x[rows, f])])
            for cut in v:
                left = rows[x[rows, f] <= cut]
                right = np.setdiff1d(rows, left)
                if min(h[left].sum(), h[right].sum()) >= p["min_child_weight"]:
                    score = part(g[left].sum(), h[left].sum()) + part(g[right].sum(), h[right].sum())
                    best = max(best, (score, (left, right)), key=lambda b: b[0])
        if best[1] is None:
            return {r: -p["learning_rate"] * np.sign(total_g) * max(abs(total_g) - p["reg_alpha"], 0) / (total_h + p["reg_lambda"])
                    for r in rows}
        return grow(best[1][0], depth - 1, g, h) | grow(best[1][1], depth - 1, g, h)

    margin = np.zeros(len(y))
    for _ in range(p["n_estimators"]):
        q = 1 / (1 + np.exp(-margin))
        leaves = grow(np.arange(len(y)), p["max_depth"], q - y, q * (1 - q))
        margin = margin + [leaves[i] for i in range(len(y))]
    return margin


def scores(model, df):
    return np.array([r["p"] for r in M.churn_probability(model.transform(M.to_ml(df))).orderBy("user_id").collect()])


@pytest.mark.parametrize("parts", [1, 20])
def test_trees_equal_a_plain_search(spark, monkeypatch, parts):
    monkeypatch.setattr(B, "TREES_PER_CHECKPOINT", 3)
    x, y = data()
    df = frame(spark, x, y, parts)
    grid = [{"reg_lambda": 0.0, "reg_alpha": 0.0}, {"reg_lambda": 0.5, "reg_alpha": 0.3}, {"reg_lambda": 1e12, "reg_alpha": 0.0}]
    models = B.fit_second_order(df, [P | g for g in grid])
    for g, model in zip(grid, models, strict=True):
        want = 1 / (1 + np.exp(-plain(x, y, P | g)))
        assert scores(model, df) == pytest.approx(want, abs=1e-9)
    assert scores(models[2], df) == pytest.approx(np.full(len(y), 0.5), abs=1e-9)


@pytest.mark.parametrize("parts", [1, 3])
def test_only_splits_reach_the_caller(spark, monkeypatch, parts):
    sizes, add_up = [], B.add_up

    def seen(*args):
        found = add_up(*args)
        sizes.extend(len(s) for s in found.values())
        return found

    monkeypatch.setattr(B, "add_up", seen)
    B.fit_second_order(frame(spark, *data(), parts), [{**P, "n_estimators": 1}])
    assert sizes == [6, 12, 24]  # six numbers per node of each level


def test_shared_fits_equal_single_ones(spark):
    from retention.plans.models import staged_f1
    df = frame(spark, *data(300, 2))
    held = frame(spark, *data(200, 3))
    points = [{"n_estimators": n, "learning_rate": r, "reg_lambda": 0.5} for n in (2, 5) for r in (0.1, 0.5)]
    single = []
    for p in points:
        pred = M.fit_predict("second_order", df, held, p)[1]
        hit, said, are = pred.agg(F.sum(F.col("pred") * F.col("label")), F.sum("pred"), F.sum("label")).first()
        single.append(2 * hit / (said + are))
    assert staged_f1((df, held), points) == pytest.approx(single)
    assert max(single) > 0.5


def test_many_values_are_cut_at_quantiles(spark):
    x, y = data(400, 5)
    df = frame(spark, x, y)
    edges = B.split_points(df, 4, max_bins=16)
    assert len(edges[0]) == 15 and edges[1].tolist() == [0.5, 1.5, 2.5] and len(edges[3]) == 0
    assert edges[0][7] == pytest.approx(np.median(x[:, 0]))
    model = B.fit_second_order(df, [P], max_bins=16)[0]
    assert ((scores(model, df) > 0.5) == y).mean() > 0.75
    assert model.importances(4)[3] == 0 and model.importances(4).sum() == pytest.approx(1)


def test_unknown_parameters_and_empty_tables(spark):
    df = frame(spark, *data())
    with pytest.raises(ValueError, match="subsample"):
        B.fit_second_order(df, [{"subsample": 0.5}])
    with pytest.raises(ValueError, match="no rows"):
        B.fit_second_order(df.limit(0), [{}])


def test_saved_bundle_with_second_order_trees(spark, scratch):
    from test_models_stream import planted

    from retention.plans.models import fit_churn_model, load_churn_model, score_players
    wide = planted(spark, 600)
    model, _ = fit_churn_model(spark, wide, scratch, params={"n_estimators": 5, "reg_lambda": 0.5}, model="second_order")
    again, _ = load_churn_model(spark, scratch)
    first, second = (sorted(map(tuple, score_players(m, wide).collect())) for m in (model, again))
    assert first == second and len({p for _, p, _ in first}) > 5
