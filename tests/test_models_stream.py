"""Model bundle and streaming properties on data built inside the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retention.functions.hashing import seeded_uniform
from retention.operators import models as M
from retention.operators.sampling import stratified_split
from retention.plans.models import fit_churn_model, load_churn_model, score_players
from retention.streaming import newest_rows


def u(salt):
    return seeded_uniform(salt, "id")


def planted(spark, n=2000):
    """Made-up players: churners' sessions fall over their last weeks; plus a noise column, a
    constant, a rare flag, impossible ages and invalid genders."""
    base = spark.range(n).select(
        (F.col("id") + 1).alias("user_id"),
        F.when(F.col("id") >= n - 300, F.lit(None)).otherwise((u("y") < 0.12).cast("int")).alias("is_churned"),
        "id")
    churn = F.coalesce(F.col("is_churned"), (u("ys") < 0.12).cast("int"))
    return base.select(
        "user_id", "is_churned",
        (F.floor(u("lv") * 60) + 1).alias("level"),
        (u("don") * 500).alias("donate_total"),
        F.when(u("age") < 0.05, F.lit(150)).when(u("age") < 0.1, F.lit(None)).otherwise(F.floor(18 + u("a2") * 40)).cast("int").alias("age"),
        F.when(u("g") < 0.45, "M").when(u("g") < 0.9, "F").when(u("g") < 0.95, "X").otherwise(F.lit(None)).alias("gender"),
        (10 - churn * 7 + u("s1") * 4).alias("session_amt_1"),
        (10 - churn * 3 + u("s2") * 4).alias("session_amt_2"),
        u("noise").alias("noise"),
        F.lit(1.0).alias("constant"),
        (u("rare") < 0.01).cast("int").alias("rare_flag"))


@pytest.fixture(scope="module")
def bundle(spark, tmp_path_factory):
    wide = planted(spark).persist()
    out = str(tmp_path_factory.mktemp("model"))
    model, features = fit_churn_model(spark, wide, out, threshold=0.02, params={"n_estimators": 30})
    return wide, out, model, features


def test_bundle_features_and_reload(spark, bundle):
    wide, out, model, features = bundle
    assert features[0].startswith("session_amt") and "constant" not in features
    scoring = wide.filter(F.col("is_churned").isNull())
    first = {r["user_id"]: r["is_churned_proba"] for r in score_players(model, scoring).collect()}
    reloaded, saved = load_churn_model(spark, out)
    assert [r["feature"] for r in saved.orderBy("position").collect()] == features
    again = {r["user_id"]: r["is_churned_proba"] for r in score_players(reloaded, scoring).collect()}
    assert first.keys() == again.keys() and all(first[k] == pytest.approx(again[k], abs=1e-12) for k in first)
    alone = score_players(model, scoring.filter(F.col("user_id") == min(first))).collect()
    assert alone[0]["is_churned_proba"] == pytest.approx(first[min(first)], abs=1e-12)
    assert all(0 <= p <= 1 for p in first.values())


def test_scoring_without_model_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_churn_model(spark, os.path.join(scratch, "nothing"))


def test_unmapped_parameter_is_rejected():
    with pytest.raises(ValueError):
        M.make_classifier("boosted", {"reg_lambda": 0.5})


def _results(spark):
    t = dt.datetime
    rows = [
        (1, 7, t(2019, 9, 1, 10), t(2019, 9, 1, 10, 20), 1200, 3, 1, "win", False, 30.0, "eu", t(2019, 9, 1, 11)),
        (2, 7, t(2019, 9, 1, 12), None, None, 0, 2, "loss", True, float("nan"), "eu", t(2019, 9, 1, 13)),
        (3, 8, t(2019, 9, 1, 9), t(2019, 9, 1, 9, 30), 1800, 5, 0, "draw", False, -1.0, "us", t(2019, 9, 5, 9)),
        (1, 7, t(2019, 9, 1, 10), t(2019, 9, 1, 10, 20), 1200, 3, 1, "win", False, 30.0, "eu", t(2019, 9, 6, 1)),
        (4, 7, t(2019, 9, 2, 10), t(2019, 9, 2, 10, 5), 300, 1, 1, "win", False, None, "eu", t(2019, 9, 2, 11)),
    ]
    schema = ("result_id long, user_id long, started_ts timestamp_ntz, ended_ts timestamp_ntz, seconds_played int, "
              "kills int, deaths int, outcome string, left_early boolean, min_ping_ms double, server string, "
              "received_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)
