"""Job-level behaviour over the smallest tables: resuming, quarantines, reuse of saved state."""

import os

import pytest
from pyspark.sql import functions as F

from retention.plans import features, models, warehouse
from retention.session import job_dir


def test_staged_load_resumes_without_duplicates(spark, sf0001):
    full = {r["stage"]: (r["row_count"], r["players"]) for r in warehouse.staged_warehouse_load(spark, sf0001).collect()}
    assert list(full) == ["sample", "profiles", "payments", "reports", "abusers", "logins", "shop", "sessions"]
    resumed = {r["stage"]: (r["row_count"], r["players"])
               for r in warehouse.staged_warehouse_load(spark, sf0001, start_with="logins").collect()}
    assert list(resumed) == ["logins", "shop", "sessions"]
    assert all(resumed[s] == full[s] for s in resumed)
    out = job_dir(spark, sf0001, "staged_warehouse_load")
    sample = spark.read.parquet(f"{out}/tables/sample")
    logins = spark.read.parquet(f"{out}/tables/logins")
    assert logins.join(sample, "user_id", "left_anti").count() == 0
    assert spark.read.csv(f"{out}/csv/shop", sep=";", header=True).count() == full["shop"][0]


def test_quality_report_quarantines_failing_rows(spark, sf0001):
    report = {r["table_name"]: r for r in warehouse.log_quality_report(spark, sf0001).collect()}
    q = spark.read.parquet(f"{job_dir(spark, sf0001, 'log_quality_report')}/quarantine")
    for table, r in report.items():
        reasons = {x["reason"]: x["n"] for x in
                   q.filter(F.col("table_name") == table).groupBy("reason").agg(F.sum("copies").alias("n")).collect()}
        assert reasons.get("bad_text", 0) == r["bad_text"]
        assert reasons.get("out_of_span", 0) == r["out_of_span"]
        assert reasons.get("null_metric", 0) == r["null_metric"]


def test_feature_dataset_writes_both_splits(spark, sf0001):
    wide = features.build_feature_dataset(spark, sf0001)
    out = job_dir(spark, sf0001, "feature_dataset")
    train = spark.read.parquet(f"{out}/train")
    test = spark.read.parquet(f"{out}/test")
    assert train.count() + test.count() == wide.count()
    assert test.filter(F.col("is_churned").isNotNull()).count() == 0
    assert wide.select("user_id").distinct().count() == wide.count()


def test_saved_model_is_reused(spark, sf0001):
    first = [tuple(r) for r in models.churn_model_fit(spark, sf0001).orderBy("position").collect()]
    bundle = os.path.join(models.model_dir(spark, sf0001).replace("file:", ""), "bundle")
    stamp = os.path.getmtime(bundle)
    second = [tuple(r) for r in models.churn_model_fit(spark, sf0001).orderBy("position").collect()]
    assert first == second and os.path.getmtime(bundle) == stamp
    scores = models.churn_scoring(spark, sf0001).collect()
    assert all(0 <= r["is_churned_proba"] <= 1 and r["is_churned"] == int(r["is_churned_proba"] > 0.5) for r in scores)


def test_quality_report_has_a_row_for_an_empty_log(spark, sf0001, scratch):
    for name in warehouse.QUALITY_TABLES:
        log = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (log.limit(0) if name == "daily_reports" else log).write.parquet(f"{scratch}/{name}.parquet")
    report = {r["table_name"]: r["rows"] for r in warehouse.log_quality_report(spark, scratch).collect()}
    assert set(report) == set(warehouse.QUALITY_TABLES) and report["daily_reports"] == 0


def test_scoring_fails_without_a_fitted_model(spark, scratch):
    with pytest.raises(FileNotFoundError):
        models.churn_scoring(spark, scratch)
