"""Retraining from the warehouse: what is learned must not depend on the players held out."""

import os

from pyspark.sql import functions as F

from retention.plans.retraining import warehouse_churn_run
from retention.plans.models import load_churn_model
from retention.session import job_dir

QUICK = {"n_estimators": 2}


def test_matches_of_a_held_out_player_change_no_other_score(spark, sf001, scratch):
    before = {r["user_id"]: r for r in warehouse_churn_run(spark, sf001, params=QUICK).collect()}
    changed = min(before)
    for name in os.listdir(sf001):
        if name != "match_results.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(scratch, name))
    mine = F.col("user_id") == changed
    results = spark.read.parquet(f"{sf001}/match_results.parquet")
    (results.withColumn("min_ping_ms", F.when(mine, 1e6).otherwise(F.col("min_ping_ms")))
     .withColumn("kills", F.when(mine, 1000).otherwise(F.col("kills"))).write.parquet(f"{scratch}/match_results.parquet"))
    after = {r["user_id"]: r for r in warehouse_churn_run(spark, scratch, params=QUICK).collect()}
    assert after.keys() == before.keys()
    assert all(abs(after[u]["is_churned_proba"] - before[u]["is_churned_proba"]) < 1e-9 for u in before if u != changed)

    out = job_dir(spark, sf001, "warehouse_churn_run")
    cohort = {r["user_id"]: r for r in spark.read.parquet(f"{out}/cohort").collect()}
    for user, row in before.items():
        assert (row["login_last_dt"], row["is_churned"]) == (cohort[user]["login_last_dt"], cohort[user]["is_churned"])
        assert 0 <= row["is_churned_proba"] <= 1 and row["predicted"] == int(row["is_churned_proba"] > 0.5)
    held = {label: sum(r["is_churned"] == label for r in before.values()) for label in (0, 1)}
    sizes = {label: sum(r["is_churned"] == label for r in cohort.values()) for label in (0, 1)}
    assert held == {label: int(0.3 * n + 0.5) for label, n in sizes.items()}
    names = [r["feature"] for r in load_churn_model(spark, f"{out}/model")[1].orderBy("position").collect()]
    assert "kd_1" in names and not [n for n in names if n.endswith("_less") or n == "reg_country_name"]
