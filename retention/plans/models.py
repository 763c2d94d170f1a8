"""Model jobs: hold-out evaluation, cross-validation, parameter search, the saved churn model,
scoring and the end-to-end run.

Shared matrix: the prepared, min-max scaled labelled players without ``_less`` columns (those
hold activity after the anchor, which only retained players can have).  The train part is
oversampled with SMOTE; the test part and every held-out fold never are.
"""

from __future__ import annotations

import json
import random
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as R
from ..operators import models as M
from ..operators.boosting import fit_second_order
from ..operators.metrics import METRIC_COLUMNS, binary_metrics
from ..operators.sampling import stratified_folds
from ..operators.smote import smote
from ..operators.stats import correlations_with, medians
from ..session import checkpoint, job_dir, path_exists
from ..sources.csv import write_plain_csv
from .cleaning import feature_columns, fit_preparer, labelled
from .features import scoring_dataset, wide_dataset, write_feature_dataset
from .matrix import build_matrix
from .presets import SEED

METRICS_SCHEMA = "model string, precision double, recall double, f1 double, log_loss double, roc_auc double"


class Holdout:
    """One split and one oversampled train part, shared by every model compared on it.

    Models that learn from the train part as it is need no oversampling: ``oversample=False`` leaves it out.
    """

    def __init__(self, spark: SparkSession, root: str, seed=SEED, drop_less: bool = True, oversample: bool = True):
        self.spark = spark
        self.matrix = build_matrix(spark, root, drop_less=drop_less)
        split = checkpoint(self.matrix.split(seed))
        self.features = self.matrix.features
        self.train = self.matrix.vectors(split.filter(F.col("split") == "train"))
        self.test = self.matrix.vectors(split.filter(F.col("split") == "test"))
        self.balanced = checkpoint(smote(self.train, seed=seed, row_id="row_id")) if oversample else None

    def metrics(self, model: str, params: dict | None = None, train: DataFrame | None = None) -> dict:
        _, pred = M.fit_predict(model, train if train is not None else self.balanced, self.test, params)
        return binary_metrics(pred, "label", "pred", "p")

    def row(self, name: str, model: str, params: dict | None = None) -> tuple:
        m = self.metrics(model, params)
        return (name, *[m[c] for c in METRIC_COLUMNS])


def _one_model(spark: SparkSession, root: str, name: str, model: str) -> DataFrame:
    h = Holdout(spark, root)
    return spark.createDataFrame([h.row(name, model)], METRICS_SCHEMA)


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out metrics of L2 logistic regression (C = 1) trained on the oversampled train part."""
    return _one_model(spark, root, "logistic", "logistic")


def boosted_trees_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out metrics of the boosted trees (depth 3, 100 rounds, rate 0.1, half the features)."""
    return _one_model(spark, root, "boosted", "boosted")


def second_order_trees_holdout(spark: SparkSession, root: str, l2=(0.0, 0.5), l1: float = 0.0, **params) -> DataFrame:
    """Hold-out metrics of second-order boosted trees for each L2 weight, beside the row of ``boosted_trees_holdout``.

    All weights are fitted in the same passes; ``params`` are further parameters of the second-order trees.
    """
    h = Holdout(spark, root)
    grid = [{**params, "reg_lambda": float(w), "reg_alpha": float(l1)} for w in l2]
    rows = [h.row("boosted", "boosted")]
    for weight, model in zip(l2, fit_second_order(M.stable_order(h.balanced), grid), strict=True):
        metrics = binary_metrics(M.churn_probability(model.transform(M.to_ml(h.test))), "label", "pred", "p")
        rows.append((f"second_order_{weight:g}", *[metrics[c] for c in METRIC_COLUMNS]))
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def random_forest_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out metrics of a 100-tree random forest."""
    return _one_model(spark, root, "forest", "forest")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, forest and boosted trees on one split and one oversampled train part."""
    h = Holdout(spark, root)
    rows = M.parallel_map(lambda m: h.row(m[0], m[1]), [("logistic", "logistic"), ("forest", "forest"), ("boosted", "boosted")])
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def fold_parts(folds: DataFrame, k: int, seed, parallelism: int = 4) -> list[tuple[DataFrame, DataFrame]]:
    """(oversampled training folds, held-out fold) per fold, each checkpointed once; synthetic
    rows never enter a held-out fold."""
    def build(f):
        train = folds.filter(F.col("fold") != f).drop("fold")
        held = checkpoint(folds.filter(F.col("fold") == f).drop("fold"))
        return checkpoint(smote(train, seed=seed, row_id="row_id")), held
    return M.parallel_map(build, range(k), parallelism)


def _f1(part, model: str, params: dict | None) -> float:
    balanced, held = part
    _, pred = M.fit_predict(model, balanced, held, params)
    return binary_metrics(pred, "label", "pred", "p")["f1"]


def _fold_f1(parts, model: str, params: dict | None, parallelism: int = 4) -> list[float]:
    return M.parallel_map(lambda part: _f1(part, model, params), parts, parallelism)


def _labelled_folds(spark: SparkSession, root: str, k: int, seed):
    m = build_matrix(spark, root, drop_less=True)
    vec = m.vectors(m.labelled())
    return m, checkpoint(stratified_folds(vec, "user_id", "is_churned", seed, k))


def cross_validate_f1(spark: SparkSession, root: str, k: int = 3, seed=SEED) -> DataFrame:
    """F1 of the churn class per stratified fold (train folds oversampled, the held-out fold
    not), plus fold -1 with the mean."""
    _, folds = _labelled_folds(spark, root, k, seed)
    scores = _fold_f1(fold_parts(folds, k, seed), "boosted", None)
    rows = [(i, s) for i, s in enumerate(scores)] + [(-1, sum(scores) / len(scores))]
    return spark.createDataFrame(rows, "fold int, f1 double")


# The search grid of the second-order trees, in the common boosting parameter names.
SEARCH_GRID = {"max_depth": [2, 3, 5], "n_estimators": [20, 50, 100], "learning_rate": [0.3, 0.1, 0.01], "reg_lambda": [0.0, 0.5]}


def staged_f1(part, points: list[dict]) -> list[float]:
    """F1 of every grid point on one (training rows, held-out rows) pair.

    Points that differ only in their number of trees share one fit and are scored at their own length; all fits share
    their passes over the training rows.
    """
    balanced, held = part
    longest: dict[str, dict] = {}
    for p in points:
        key = json.dumps({k: v for k, v in p.items() if k != "n_estimators"}, sort_keys=True)
        if key not in longest or p["n_estimators"] > longest[key]["n_estimators"]:
            longest[key] = p
    models = dict(zip(longest, fit_second_order(M.stable_order(balanced), list(longest.values())), strict=True))
    test, out = M.to_ml(held), []
    for p in points:
        model = models[json.dumps({k: v for k, v in p.items() if k != "n_estimators"}, sort_keys=True)]
        pred = M.churn_probability(model.shortened(p["n_estimators"]).transform(test))
        out.append(binary_metrics(pred, "label", "pred", "p")["f1"])
    return out


def random_search(spark: SparkSession, root: str, grid=None, n_iter: int = 10, k: int = 2, seed=SEED) -> DataFrame:
    """Up to ``n_iter`` grid points drawn with a seeded generator, each scored by k-fold F1 of second-order trees;
    the best is flagged and saved for ``churn_model_fit(tuned=True)``."""
    grid = grid or SEARCH_GRID
    names = sorted(grid)
    points = [dict(zip(names, vals)) for vals in product(*[grid[n] for n in names])]
    if len(points) > n_iter:
        points = random.Random(seed).sample(points, n_iter)
    _, folds = _labelled_folds(spark, root, k, seed)
    f1s = M.parallel_map(lambda part: staged_f1(part, points), fold_parts(folds, k, seed))
    scored = [(i, json.dumps(p, sort_keys=True), sum(f[i] for f in f1s) / k) for i, p in enumerate(points)]
    best = max(scored, key=lambda r: (r[2], -r[0]))[0]
    rows = [(i, params, f1, i == best) for i, params, f1 in scored]
    result = spark.createDataFrame(rows, "candidate int, params string, f1 double, best boolean")
    result.filter("best").write.mode("overwrite").parquet(f"{job_dir(spark, root, 'random_search')}/best")
    return result


def searched_parameters(spark: SparkSession, root: str) -> dict:
    """The best parameters of the last search over this root; fails when there was none."""
    path = f"{job_dir(spark, root, 'random_search')}/best"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no parameter search under {path}")
    return json.loads(spark.read.parquet(path).first()["params"])


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by the boosted model's own importances (fitted on the oversampled train)."""
    h = Holdout(spark, root)
    fitted = M.fit("boosted", h.balanced)
    imp = fitted.featureImportances.toArray().tolist()
    rows = sorted(zip(h.features, [float(v) for v in imp]), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double")


# --- the saved churn model ---------------------------------------------------------------

def model_dir(spark: SparkSession, root: str) -> str:
    return job_dir(spark, root, "churn_model")


def correlation_ranking(prepared_labelled: DataFrame, threshold: float, drop_less: bool = False) -> list[tuple]:
    """(rank, feature, corr) with abs(corr) > threshold, strongest first, ties by name."""
    cols = feature_columns(prepared_labelled, drop_less=drop_less)
    corr = correlations_with(prepared_labelled, "is_churned", cols)
    kept = [(c, v) for c, v in corr.items() if v is not None and abs(v) > threshold]
    kept.sort(key=lambda r: (-abs(r[1]), r[0]))
    return [(i + 1, c, v) for i, (c, v) in enumerate(kept)]


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def fit_churn_model(spark: SparkSession, wide: DataFrame, out: str, threshold: float = 0.02, seed=SEED,
                    params: dict | None = None, model: str = "boosted") -> tuple[PipelineModel, list[str]]:
    """Fit the bundle (cleaning statistics, scaling bounds, selected features, boosted trees)
    on all labelled players, oversampled, and save it under ``out`` with their typical (median) feature values."""
    prep = fit_preparer(wide)
    prepared = prep.transform(wide)
    lab = checkpoint(labelled(prepared))
    ranking = correlation_ranking(lab, threshold, drop_less=True)
    features = [f for _, f, _ in ranking]
    if not features:
        raise ValueError(f"no feature correlates with churn above {threshold}")
    bundle = fit_bundle(prep, R.minmax_bounds(lab, feature_columns(lab)), features, lab, seed, params, model)
    spark.createDataFrame(list(medians(lab, features).items()), "feature string, typical double").write.mode("overwrite").parquet(
        f"{out}/typical")
    save_bundle(spark, bundle, features, out)
    return bundle, features


def fit_bundle(prep: R.PreparerModel, bounds: dict, features: list[str], prepared: DataFrame, seed=SEED,
               params: dict | None = None, model: str = "boosted") -> PipelineModel:
    """One model from raw wide rows to scores: cleaning, scaling, the feature list, and boosted trees fitted on the
    players of ``prepared`` (cleaned, not yet scaled), oversampled."""
    scaler = R.MinMaxScalerModel(bounds=json.dumps(bounds))
    vec = scaler.transform(prepared).select("user_id", "is_churned", F.array(*features).alias("features"))
    trees = M.fit(model, checkpoint(smote(vec, seed=seed, row_id="row_id")), params)
    assembler = VectorAssembler(inputCols=features, outputCol=M.FEATURES, handleInvalid="keep")
    return PipelineModel(stages=[prep, scaler, assembler, trees])


def save_bundle(spark: SparkSession, bundle: PipelineModel, features: list[str], out: str) -> None:
    bundle.write().overwrite().save(f"{out}/bundle")
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string") \
        .write.mode("overwrite").parquet(f"{out}/features")


def load_churn_model(spark: SparkSession, out: str) -> tuple[PipelineModel, DataFrame]:
    """The saved bundle and feature list; a clear error when nothing was fitted."""
    if not _exists(spark, f"{out}/bundle") or not _exists(spark, f"{out}/features"):
        raise FileNotFoundError(f"no fitted churn model under {out}")
    return PipelineModel.load(f"{out}/bundle"), spark.read.parquet(f"{out}/features")


def churn_model_fit(spark: SparkSession, root: str, refit: bool = False, tuned: bool = False) -> DataFrame:
    """Fit and save the churn model with its feature list, scaling and cleaning state; an
    existing saved model is reused unless ``refit``.  ``tuned`` refits second-order trees with the
    parameters that ``random_search`` found best."""
    out = model_dir(spark, root)
    if not (refit or tuned) and all(_exists(spark, f"{out}/{part}") for part in ("bundle", "features", "typical")):
        return load_churn_model(spark, out)[1]
    params = searched_parameters(spark, root) if tuned else None
    fit_churn_model(spark, checkpoint(wide_dataset(spark, root)), out, params=params,
                    model="second_order" if tuned else "boosted")
    return spark.read.parquet(f"{out}/features")


def score_players(bundle: PipelineModel, wide: DataFrame) -> DataFrame:
    """(user_id, is_churned_proba, is_churned) for the rows of ``wide``; each row is scored
    with saved statistics only, so its score does not depend on the rest of the batch."""
    rows = wide.drop("is_churned") if "is_churned" in wide.columns else wide
    pred = M.churn_probability(bundle.transform(rows))
    return pred.select("user_id", F.col("p").alias("is_churned_proba"), F.col("pred").alias("is_churned"))


def export_predictions(scores: DataFrame, out: str) -> None:
    """Two comma CSV files with a header and no index: (user_id, is_churned), (user_id, proba)."""
    write_plain_csv(scores.select("user_id", "is_churned"), f"{out}/is_churned")
    write_plain_csv(scores.select("user_id", "is_churned_proba"), f"{out}/is_churned_proba")


def churn_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every unlabelled cohort player from the saved model; fails when none was fitted."""
    out = model_dir(spark, root)
    bundle, _ = load_churn_model(spark, out)
    wide = scoring_dataset(spark, root)
    path = f"{out}/scores"
    score_players(bundle, wide).write.mode("overwrite").parquet(path)
    scores = spark.read.parquet(path)
    export_predictions(scores, f"{out}/export")
    return scores


def flagged_players(spark: SparkSession, root: str) -> DataFrame:
    """Scoring players predicted to churn, most at risk first."""
    scores = churn_scoring(spark, root)
    return scores.filter(F.col("is_churned") == 1).select("user_id", "is_churned_proba").orderBy(F.desc("is_churned_proba"), "user_id")


def churn_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to saved model and exported scores in one run; every output is overwritten,
    so a rerun after a stop never duplicates anything."""
    out = job_dir(spark, root, "churn_end_to_end")
    wide = write_feature_dataset(wide_dataset(spark, root), f"{out}/dataset")
    bundle, _ = fit_churn_model(spark, wide, f"{out}/model")
    prep = bundle.stages[0]
    prep.transform(wide).write.mode("overwrite").parquet(f"{out}/prepared")
    scoring = wide.filter(F.col("is_churned").isNull())
    score_players(bundle, scoring).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    export_predictions(scores, f"{out}/export")
    return scores
