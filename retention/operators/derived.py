"""Derived features: k-means cluster flags and principal components of weak fields.

Both are fitted on labelled (training) rows and applied to any row with the saved model alone,
so a player's flags and components never depend on the rest of a scoring batch.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import correlations_with


def _vectors(df: DataFrame, fields: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=fields, outputCol="_vec", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in fields]))


def fit_kmeans(train: DataFrame, fields: list[str], k: int = 4, seed: int = 42, restarts: int = 10,
               max_iter: int = 100) -> list[list[float]]:
    """Centres of the best of ``restarts`` seeded k-means runs (lowest within-cluster sum of
    squares), ordered ascending field by field."""
    vec = _vectors(train, fields).select("_vec").persist()
    try:
        best, best_cost = None, None
        for r in range(restarts):
            model = KMeans(k=k, seed=seed + r, maxIter=max_iter, featuresCol="_vec", tol=1e-6).fit(vec)
            cost = model.summary.trainingCost
            if best_cost is None or cost < best_cost:
                best, best_cost = model, cost
    finally:
        vec.unpersist()
    centres = [c.tolist() for c in best.clusterCenters()]
    return sorted(centres)


def nearest_centre(fields: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean; the lowest index on ties) as one
    JVM expression - no Python per row."""
    dists = []
    for c in centres:
        terms = [(F.col(f).cast("double") - F.lit(float(v))) ** 2 for f, v in zip(fields, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    every = F.array(*dists)
    return F.coalesce(F.array_position(every, F.array_min(every)) - 1, F.lit(0)).cast("int")


def cluster_flags(fields: list[str], centres: list[list[float]], prefix: str = "cluster_") -> list[Column]:
    idx = nearest_centre(fields, centres)
    return [(idx == i).cast("int").alias(f"{prefix}{i}") for i in range(len(centres))]


def weak_fields(train: DataFrame, fields: list[str], label: str = "is_churned", threshold: float = 0.05) -> list[str]:
    """Fields whose absolute correlation with the label is below the threshold (a field with no
    defined correlation, such as a constant, is not weak: it carries nothing to compress)."""
    corr = correlations_with(train, label, fields)
    return [f for f in fields if corr[f] is not None and abs(corr[f]) < threshold]


def fit_pca(train: DataFrame, fields: list[str], k: int = 3) -> tuple[list[float], list[list[float]]]:
    """(means, loadings k x fields) of a centred PCA; each component's largest loading is positive."""
    means_row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in fields]).first()
    means = [float(means_row[f] or 0.0) for f in fields]
    centred = train.select(*[(F.col(f).cast("double") - F.lit(m)).alias(f) for f, m in zip(fields, means)])
    k = min(k, len(fields))
    model = PCA(k=k, inputCol="_vec", outputCol="_pc").fit(_vectors(centred, fields))
    pc = model.pc.toArray()  # fields x k
    loadings = []
    for j in range(k):
        col = pc[:, j]
        sign = 1.0 if col[np.argmax(np.abs(col))] >= 0 else -1.0
        loadings.append((sign * col).tolist())
    return means, loadings


def pca_columns(fields: list[str], means: list[float], loadings: list[list[float]], prefix: str = "pca_") -> list[Column]:
    out = []
    for j, load in enumerate(loadings):
        terms = [(F.col(f).cast("double") - F.lit(m)) * F.lit(float(w)) for f, m, w in zip(fields, means, load)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total.alias(f"{prefix}{j}"))
    return out


class DerivedFeaturesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds cluster flags and principal components from fitted centres and loadings."""

    state = Param(Params._dummy(), "state", "fitted fields, centres, means and loadings as JSON",
                  TypeConverters.toString)

    @keyword_only
    def __init__(self, state="{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def learned(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.learned()
        cols = [F.col(c) for c in df.columns]
        if s.get("centres"):
            cols += cluster_flags(s["cluster_fields"], s["centres"])
        if s.get("loadings"):
            cols += pca_columns(s["pca_fields"], s["means"], s["loadings"])
        return df.select(*cols)


def fit_derived(train: DataFrame, fields: list[str], clusters: int = 4, components: int = 3, threshold: float = 0.05,
                seed: int = 42, label: str = "is_churned") -> DerivedFeaturesModel:
    """Fit cluster centres on ``fields`` and a PCA on the weakly label-correlated ones."""
    state = {"cluster_fields": fields, "centres": [], "pca_fields": [], "means": [], "loadings": []}
    if clusters:
        state["centres"] = fit_kmeans(train, fields, clusters, seed)
    if components:
        weak = weak_fields(train, fields, label, threshold)
        if weak:
            means, loadings = fit_pca(train, weak, components)
            state.update(pca_fields=weak, means=means, loadings=loadings)
    return DerivedFeaturesModel(state=json.dumps(state))
