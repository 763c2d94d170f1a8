"""Whitening of embeddings, fitted and applied once per distinct vector.

Corpora repeat their vectors. Equal ones are grouped first, and their number weights them in the covariance, a centred
and weighted matrix product per partition; each distinct vector is whitened once and joined back to its rows. Vectors
are whole numbers (see ``fixed_point``), so that equality, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.session import checkpoint

_FLAT = 1e-12


@dataclass
class Whitening:
    """``n`` fitted vectors with their exact ``sums`` per dimension, the ``projection`` to whitened components, and each
    component's share of the variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """``(id, key, x)``: each entry c as the whole number ``floor(scale * c) + offset``; key is a digest of x.

    Vectors that are null, empty, of another length than most, or hold null or non-finite entries are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"]).astype(np.float64)
            x = (np.floor(scale * x) + offset).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([sha256(row).digest() for row in x], pa.binary()), _lists(x)],
                                             ["id", "key", "x"])

    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    sound = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(
        F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~bad)
    usual = sound.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size("x") == (usual["size"] if usual else 0)).mapInArrow(
        convert, f"id {vectors.schema[id_col].dataType.simpleString()}, key binary, x array<long>")


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all partitions of the matrix that ``part`` makes of vectors and weights.

    Matrices are added up row by row in parallel, so the driver gets a single one.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(_matrix(batch["x"]), batch["weight"].to_numpy())
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), _lists(total)], ["i", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"].to_pylist(), _matrix(batch["row"]), strict=True):
                sums[i] = sums[i] + row if i in sums else row.copy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), _lists(np.stack(list(sums.values())))], ["i", "row"])

    parts = rows.select("x", "weight").mapInArrow(local, f"i long, row array<{kind}>")
    return np.array([r["row"] for r in parts.repartition("i").mapInArrow(add, f"i long, row array<{kind}>").orderBy("i").collect()])


def covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of ``rows(x, weight)`` with these ``sums``, centred before multiplying."""
    centre = sums / n

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        apart = x - centre
        return (apart * weight[:, None]).T @ apart

    return _summed(rows, product, "double") / n


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Principal components of ``distinct(x, weight)`` by falling variance; None without vectors.

    Components whose variance is nothing but rounding cannot be whitened and are left out.
    """
    sums = _summed(distinct, lambda x, weight: (x * weight[:, None]).sum(axis=0, keepdims=True), "long")
    if not sums.size:
        return None
    n = distinct.agg(F.sum("weight")).first()[0]
    values, vectors = np.linalg.eigh(covariance(distinct, n, sums[0]))
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = int((values[:components] > _FLAT * max(values[0], 0)).sum())
    return Whitening(n, sums[0], vectors[:, :keep] / np.sqrt(values[:keep]), values[:keep] / values.clip(0).sum())


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ma.MaskedArray:
    """The exact sums over dimensions of ``(n x - sums)^2``, masked where they exceed a long."""
    rough = ((n * x.astype(np.float64) - sums) ** 2).sum(axis=1)
    with np.errstate(over="ignore"):  # whole numbers wrap around, which leaves every sum that fits into a long exact
        return np.ma.masked_array(((n * x - sums) ** 2).sum(axis=1), rough > 2.0 ** 63 * (1 - 1e-9))


def whiten(vectors: DataFrame, components: int = 8, by_rows: bool = True) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for ``vectors(id, key, x)``.

    Every row counts in the fit, or with ``by_rows`` off every distinct vector once. ``n`` is the number of fitted
    vectors, ``deviation`` the vector's exact squared distance from the mean, times n squared (null beyond a long),
    ``explained`` the component's share of all variance, and ``identity_error`` how far the covariance of all whitened
    vectors is from the identity at most. Components count from 1; there are fewer where fewer dimensions vary, and no
    rows where none does.
    """
    weight = F.count("*") if by_rows else F.lit(1).cast("long")
    distinct = checkpoint(vectors.groupBy("key", "x").agg(weight.alias("weight")))
    fit = fit_whitening(distinct, components)
    kind = vectors.schema["id"].dataType.simpleString()
    if fit is None or not fit.projection.size:
        return vectors.sparkSession.createDataFrame([], f"id {kind}, component int, n long, deviation long, whitened double, "
                                                        "explained double, identity_error double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                away = deviations(x, fit.n, fit.sums)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], batch["weight"], pa.array(away.data, mask=np.ma.getmaskarray(away)),
                     _lists((x - fit.sums / fit.n) @ fit.projection)], ["key", "weight", "deviation", "x"])

    white = checkpoint(distinct.mapInArrow(apply, "key binary, weight long, deviation long, x array<double>"))
    spread = covariance(white, fit.n, np.zeros(len(fit.explained)))
    error = float(np.abs(spread - np.eye(len(spread))).max())
    shares = F.array(*[F.lit(float(e)) for e in fit.explained])
    return (vectors.select("id", "key").join(white, "key")
            .select("id", "deviation", F.posexplode("x").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
