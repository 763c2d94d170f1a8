"""Recursive feature elimination by Newton's method for logistic regression.

One pass over the rows sums loss, gradient and the k x k Hessian. At a solved round the loss around the coefficients is
known from that Hessian, so the coefficients without the dropped features follow from its remaining rows and columns;
they start the next round, which needs few further passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .models import parallel_map
from .partial_sums import SCHEMA, add_up, as_batch
from .smote import smote
from ..session import checkpoint

MAX_PASSES = 100
#: A round is solved when the next step would lower the loss by less than this share of it; that step is still taken.
TOLERANCE = 1e-9


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features with a last column of ones for the intercept, and labels."""
    for batch in batches:
        if batch.num_rows:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield np.column_stack([x, np.ones(len(x))]), batch["is_churned"].cast(pa.float64()).to_numpy(zero_copy_only=False)


class Logistic:
    """The L2-penalised logistic loss ``sum(loss) + |w|^2 / (2 c)`` of ``train(features, is_churned)``; no penalty on the intercept."""

    def __init__(self, train: DataFrame, c: float = 1.0):
        self.train, self.c = train.select("features", "is_churned"), c
        self.parts = self.train.rdd.getNumPartitions()
        self.passes = 0

    def at(self, columns: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and Hessian for weights ``w`` of ``columns``, the intercept last."""
        k = len(columns)

        def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, gradient, hessian = np.zeros(1), np.zeros(k), np.zeros((k, k))
            for x, y in _rows(batches):
                x = x[:, columns]
                margin = x @ w
                p = np.exp(-np.logaddexp(0, -margin))
                loss += (np.logaddexp(0, margin) - y * margin).sum()
                gradient += x.T @ (p - y)
                hessian += (x * (p * (1 - p))[:, None]).T @ x
            yield as_batch({0: np.concatenate([loss, gradient, hessian.ravel()])})

        self.passes += 1
        sums = add_up(self.train.mapInArrow(local, SCHEMA), self.parts).get(0, np.zeros(1 + k + k * k))
        penalty = np.append(np.full(k - 1, 1 / self.c), 0.0)
        return (sums[0] + (penalty * w * w).sum() / 2, sums[1:k + 1] + penalty * w,
                sums[k + 1:].reshape(k, k) + np.diag(penalty))

    def solve(self, columns: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best weights, from a start ``w``, and the Hessian beside them. A step that raises the loss is halved."""
        best = None
        for _ in range(MAX_PASSES):
            loss, gradient, hessian = self.at(columns, w)
            if best is not None and loss > best[0] * (1 + 1e-12):
                w = (w + best[1]) / 2
                continue
            best = loss, w
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            w = w - step
            if gradient @ step <= TOLERANCE * max(loss, 1.0):
                return w, hessian
        raise RuntimeError(f"no solution after {MAX_PASSES} passes")


def elimination_path(train: DataFrame, names: list[str], step: int = 5, min_features: int = 1) -> list[tuple[list[int], np.ndarray]]:
    """Feature index sets from all features down to ``min_features``, each with its weights (the intercept last).

    Every round drops the ``step`` smallest absolute logistic coefficients, ties (to nine digits) by name.
    """
    problem = Logistic(train)
    columns = np.arange(len(names) + 1)
    w, path = np.zeros(len(columns)), []
    while True:
        w, hessian = problem.solve(columns, w)
        current = columns[:-1].tolist()
        path.append((current, w))
        if len(current) <= min_features:
            return path
        order = sorted(range(len(current)), key=lambda j: (round(abs(w[j]), 9), names[current[j]]))
        gone = np.isin(np.arange(len(columns)), order[:min(step, len(current) - min_features)])
        moved = np.linalg.lstsq(hessian[np.ix_(~gone, ~gone)], hessian[np.ix_(~gone, gone)] @ w[gone], rcond=None)[0]
        columns, w = columns[~gone], w[~gone] + moved


def f1_scores(held: DataFrame, path: list[tuple[list[int], np.ndarray]], features: int) -> list[float]:
    """F1 of class 1 on ``held`` for every feature set of a path, in one pass; 0 where it is undefined."""
    weights = np.zeros((features + 1, len(path)))
    for j, (subset, w) in enumerate(path):
        weights[[*subset, features], j] = w

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(path)))
        for x, y in _rows(batches):
            flagged = x @ weights > 0
            counts += [(flagged & (y == 1)[:, None]).sum(axis=0), flagged.sum(axis=0) + (y == 1).sum()]
        yield as_batch({0: counts})

    rows = held.select("features", "is_churned")
    sums = add_up(rows.mapInArrow(local, SCHEMA), rows.rdd.getNumPartitions())
    hits, both = sums.get(0, np.zeros(2 * len(path))).reshape(2, -1)
    return np.divide(2 * hits, both, out=np.zeros(len(path)), where=both > 0).tolist()


def recursive_elimination(train: DataFrame, names: list[str], folds: DataFrame, k: int = 2, step: int = 5,
                          seed=42) -> list[dict]:
    """Cross-validated F1 per subset size along the elimination path, SMOTE inside each fold;
    the best size (fewest features on ties) is then eliminated to on all training rows."""
    def path_of(rows: DataFrame) -> list[tuple[list[int], np.ndarray]]:
        return elimination_path(checkpoint(smote(rows, seed=seed, row_id="row_id")), names, step)

    def fold_scores(f: int | None) -> list:
        if f is None:
            return path_of(train)
        return f1_scores(folds.filter(folds["fold"] == f), path_of(folds.filter(folds["fold"] != f).drop("fold")), len(names))

    final, *scores = parallel_map(fold_scores, [None, *range(k)])
    mean = [sum(f1) / k for f1 in zip(*scores, strict=True)]
    best = max(range(len(final)), key=lambda i: (mean[i], i))
    return [{"n_features": len(subset), "f1": mean[i], "chosen": i == best, "features": [names[j] for j in subset]}
            for i, (subset, _) in enumerate(final)]
