"""Retraining from the raw warehouse: cohort, profiles, daily logs, features, model and held-out scores in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as R
from ..operators import daily
from ..operators.features import Source, dedupe_by_key, feature_dataset, first_anchor
from ..operators.sampling import stratified_split
from ..session import checkpoint, job_dir
from ..sources.tables import Tables
from ..sources.warehouse import stage_table
from .cleaning import feature_columns, fit_preparer
from .models import fit_bundle, save_bundle, score_players
from .presets import SEED, WEEKS, daily_sources
from .warehouse import cohort_frame, profiles_frame

MATCH_METRICS = ("avg_min_ping", "kd", "win_rate", "leavings_rate", "session_player")


def warehouse_sources(t: Tables) -> list[Source]:
    """The daily logs as the warehouse holds them: payments and matches are rolled up to days first."""
    logs = [s for s in daily_sources(t) if s.name != "payments"]
    return [*logs, Source("payments", daily.daily_payments(t.payment_days), ("pay_amt", "trans_amt"), unique=True),
            Source("matches", daily.daily_match_stats(t.match_results).drop("matches"), MATCH_METRICS, unique=True)]


def warehouse_churn_run(spark: SparkSession, root: str, seed=SEED, params: dict | None = None) -> DataFrame:
    """Label players, extract their features, fit the churn model on 70% of each class and score the others.

    Cohort, profiles and wide dataset are written as tables, the model with its feature list, scaling bounds and
    cleaning statistics.  All of these are learned from training players, so a held-out player changes no other score.
    """
    out = job_dir(spark, root, "warehouse_churn_run")
    cohort = stage_table(cohort_frame(spark, root), f"{out}/cohort")
    profiles = dedupe_by_key(profiles_frame(spark, root, cohort).drop("reg_country_name"))
    wide = stage_table(feature_dataset(cohort, [stage_table(profiles, f"{out}/profiles")],
                                       warehouse_sources(Tables(spark, root)), WEEKS, add_less=False), f"{out}/wide")
    split = checkpoint(stratified_split(wide, "user_id", "is_churned", seed))
    train, held = (split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    prep = fit_preparer(train)
    prepared = checkpoint(prep.transform(train))
    features = feature_columns(prepared)
    bundle = fit_bundle(prep, R.minmax_bounds(prepared, features), features, prepared, seed, params)
    save_bundle(spark, bundle, features, f"{out}/model")
    scores = score_players(bundle, held).withColumnRenamed("is_churned", "predicted")
    labels = held.select("user_id", "is_churned").join(first_anchor(cohort), "user_id")
    return stage_table(labels.join(scores, "user_id").select(
        "user_id", "login_last_dt", "is_churned", "is_churned_proba", "predicted"), f"{out}/scores")
