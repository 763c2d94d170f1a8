"""Reasons against scoring every changed player anew; the monthly backtest on planted examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_models_stream import planted

from retention.functions.hashing import seeded_uniform
from retention.plans.models import fit_churn_model, score_players
from retention.plans.reasons import reasons


def test_reasons_equal_single_changes(spark, scratch):
    wide = planted(spark, 1500).persist()
    bundle, features = fit_churn_model(spark, wide, scratch, params={"n_estimators": 10})
    typical = {r["feature"]: r["typical"] for r in spark.read.parquet(f"{scratch}/typical").collect()}
    assert set(typical) == set(features)
    scoring = wide.where("is_churned is null")
    players = scoring.join(score_players(bundle, scoring).where("is_churned = 1").drop("is_churned"), "user_id").persist()
    got = {}
    for r in reasons(bundle, typical, players).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["feature"], pytest.approx(r["effect"], abs=1e-9)))
    # Typical values lie within all cleaning limits, so a changed raw value is cleaned to itself.
    base = {r["user_id"]: r["is_churned_proba"] for r in players.collect()}
    effects = {user: [] for user in base}
    for name in features:
        if name != "gender":
            changed = players.drop("is_churned_proba").withColumn(name, F.lit(typical[name]).cast(wide.schema[name].dataType))
            for r in score_players(bundle, changed).collect():
                effects[r["user_id"]].append((-(base[r["user_id"]] - r["is_churned_proba"]), name))
    assert got
    for user, found in effects.items():
        mine = [x for x in got.get(user, []) if x[0] != "gender"]
        assert [(name, -effect) for effect, name in sorted(found) if effect < -1e-12][:len(mine)] == mine
        assert len(got.get(user, [])) == 3 or len(mine) == sum(effect < -1e-12 for effect, _ in found)


def _months(spark, churned="p < 0.2"):
    # Made-up examples of June to October: players who leave had few sessions.
    rows = spark.range(2000).select((F.col("id") % 400).alias("user_id"), F.expr("add_months(date '2019-06-01', cast(id div 400 as int))").alias("month"),
                                    seeded_uniform("p", "id").alias("p"), seeded_uniform("s", "id").alias("s"))
    return rows.withColumn("is_churned", F.expr(churned).cast("int")).select(
        "user_id", "month", "is_churned", (F.col("s") * 4 + 6 - 5 * F.col("is_churned")).alias("session_amt_1"),
        F.col("s").alias("disconnect_amt_1"))
