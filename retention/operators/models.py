"""Classifiers of the churn class on ``pyspark.ml``, and their predictions.

Defaults: L2 logistic regression with C = 1; boosted trees of depth 3, 100 rounds, rate 0.1,
all rows and half the features per split, seed 42; second-order boosted trees with L1 and L2 weights,
see ``boosting``; a forest of 100 trees.  Caller parameters use the common boosting names (max_depth,
n_estimators, learning_rate, subsample, colsample_bytree, seed) and are merged in; a name without a
counterpart is rejected rather than silently ignored.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .boosting import fit_second_order

FEATURES = "features_vec"
LABEL = "label"

BOOSTED_DEFAULTS = {"max_depth": 3, "n_estimators": 100, "learning_rate": 0.1, "subsample": 1.0,
                    "colsample_bytree": 0.5, "seed": 42}
FOREST_DEFAULTS = {"n_estimators": 100, "seed": 42, "max_depth": 12}

# Analysis parameter name -> Spark parameter, per model.
_NAMES = {
    "boosted": {"max_depth": "maxDepth", "n_estimators": "maxIter", "learning_rate": "stepSize",
                "subsample": "subsamplingRate", "colsample_bytree": "featureSubsetStrategy", "seed": "seed"},
    "forest": {"max_depth": "maxDepth", "n_estimators": "numTrees", "seed": "seed",
               "max_features": "featureSubsetStrategy"},
    "logistic": {"C": "regParam", "max_iter": "maxIter"},
}


def spark_params(model: str, params: dict) -> dict:
    names = _NAMES[model]
    unknown = sorted(set(params) - set(names))
    if unknown:
        raise ValueError(f"parameters without a Spark counterpart for {model}: {unknown}")
    out = {}
    for k, v in params.items():
        if names[k] == "featureSubsetStrategy":
            v = str(v)
        out[names[k]] = v
    return out


def make_classifier(model: str, params: dict | None = None, n_train: int | None = None):
    """A ``pyspark.ml`` estimator reading ``features_vec`` and ``label``."""
    params = dict(params or {})
    common = {"featuresCol": FEATURES, "labelCol": LABEL}
    if model == "boosted":
        merged = {**BOOSTED_DEFAULTS, **params}
        return GBTClassifier(**common, **spark_params("boosted", merged))
    if model == "forest":
        merged = {**FOREST_DEFAULTS, **params}
        return RandomForestClassifier(**common, featureSubsetStrategy="sqrt", **spark_params("forest", merged))
    if model == "logistic":
        c = float(params.pop("C", 1.0))
        extra = spark_params("logistic", params)
        # sklearn minimises 0.5|w|^2 + C sum(loss); Spark (1/n) sum(loss) + 0.5 reg |w|^2.
        reg = 1.0 / (c * max(1, n_train or 1))
        return LogisticRegression(**common, regParam=reg, elasticNetParam=0.0, standardization=False,
                                  maxIter=extra.get("maxIter", 100), tol=1e-6)
    raise ValueError(f"unknown model {model!r}")


def to_ml(df: DataFrame, features: str = "features", label: str = "is_churned", keep=("user_id",)) -> DataFrame:
    """Vectors for ``pyspark.ml`` from an array column (JVM-side conversion)."""
    cols = [F.col(k) for k in keep if k in df.columns]
    out = cols + [array_to_vector(F.col(features)).alias(FEATURES)]
    if label in df.columns:
        out.append(F.col(label).cast("double").alias(LABEL))
    return df.select(*out)


def churn_probability(pred: DataFrame) -> DataFrame:
    """Add ``p`` (probability of class 1) and ``pred`` (1 when p > 0.5)."""
    p = vector_to_array(F.col("probability"))[1]
    return pred.withColumn("p", p).withColumn("pred", (F.col("p") > 0.5).cast("int"))


ROWS_PER_PARTITION = 20_000  # training rows per task: enough tasks for a cluster well before a million rows


def stable_order(df: DataFrame, rows: int | None = None) -> DataFrame:
    """A fixed-count hash partitioning and a sort inside each partition on a stable row id, so
    that estimators sampling per partition (bootstrap, subsampling) see the same rows in the
    same places on every run, whatever order shuffles delivered them in.  The partition count
    follows the row count alone, so no session setting changes a fitted model."""
    keys = [k for k in ("row_id", "user_id") if k in df.columns][:1]
    keys = keys + ["features"] if "features" in df.columns else keys
    n = max(1, -(-(df.count() if rows is None else rows) // ROWS_PER_PARTITION))
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def fit(model: str, train: DataFrame, params: dict | None = None):
    rows = train.count()
    if model == "second_order":
        return fit_second_order(stable_order(train, rows), [params or {}])[0]
    return without_summary(make_classifier(model, params, rows).fit(to_ml(stable_order(train, rows))))


def without_summary(model):
    """The same fitted model, saved and read back where it has a training summary.

    A summary of two classes holds the Spark session, which cannot be sent to tasks once any query of that session was
    observed; the model could then predict nothing.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = f"{work_dir(SparkSession.active(), 'models')}/{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path)


def fit_predict(model: str, train: DataFrame, test: DataFrame, params: dict | None = None):
    """Fit on ``train`` (features array + label) and return (fitted model, test predictions)."""
    fitted = fit(model, train, params)
    return fitted, churn_probability(fitted.transform(to_ml(test)))


def parallel_map(fn, items, parallelism: int = 4) -> list:
    """Run independent fits concurrently from driver threads (Spark schedules their jobs side by
    side, as ``CrossValidator(parallelism=...)`` does); results keep the order of ``items``."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))
