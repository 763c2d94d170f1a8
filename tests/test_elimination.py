"""Feature elimination against separate fits of every round in numpy."""

import numpy as np
import pytest

from retention.operators.elimination import Logistic, elimination_path, f1_scores


def _separate_fit(x, y):
    """L2 logistic regression (C = 1) from zero weights."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return w


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: nine columns of falling weight, two of them equal and one constant.
    rng = np.random.default_rng(3)
    x = rng.random((600, 9))
    x[:, 7], x[:, 8] = x[:, 2], 0.5
    y = (x @ [4, -3, 2, 1.5, -1, 0.5, 0.2, 0, 0] + rng.normal(0, 0.7, 600) > 1.7).astype(int)
    rows = [(v.tolist(), int(label)) for v, label in zip(x, y)]
    return x, y, spark.createDataFrame(rows, "features array<double>, is_churned int").repartition(11).cache()


def test_every_round_equals_a_separate_fit(table):
    x, y, rows = table
    names = [f"f{i}" for i in range(9)]
    current, want = list(range(9)), []
    while True:
        w = _separate_fit(x[:, current], y)
        want.append((list(current), w))
        if len(current) == 1:
            break
        order = sorted(range(len(current)), key=lambda j: (round(abs(w[j]), 9), names[current[j]]))
        current = [c for j, c in enumerate(current) if j not in order[:2]]
    path = elimination_path(rows, names, step=2)
    assert [subset for subset, _ in path] == [subset for subset, _ in want]
    for (_, got), (_, w) in zip(path, want):
        assert np.allclose(got, w, atol=1e-6)
    scores = f1_scores(rows, path, 9)
    for score, (subset, w) in zip(scores, want):
        flagged = np.column_stack([x[:, subset], np.ones(600)]) @ w > 0
        assert score == pytest.approx(2 * (flagged & (y == 1)).sum() / (flagged.sum() + y.sum()))


def test_later_rounds_start_near_their_solution(table):
    _, _, rows = table
    problem = Logistic(rows)
    every = np.arange(10)
    w, hessian = problem.solve(every, np.zeros(10))
    first = problem.passes
    kept = every != 6
    moved = np.linalg.solve(hessian[np.ix_(kept, kept)], hessian[kept, 6] * w[6])
    problem.solve(every[kept], w[kept] + moved)
    assert problem.passes - first <= 2 < first


def test_one_class_and_no_rows(table):
    _, _, rows = table
    assert f1_scores(rows.where("is_churned = 0"), [([0], np.array([0.0, -1.0]))], 9) == [0.0]
    path = elimination_path(rows.limit(0), ["a", "b"], step=1)
    assert [subset for subset, _ in path] == [[0, 1], [1]] and not path[0][1].any()
