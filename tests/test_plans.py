"""Plan shape: each source scanned once, cleaning stays in the JVM, filters reach the scans."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from retention.operators.features import first_anchor, interval_means
from retention.plans import cleaning, features, retraining, warehouse
from retention.plans.presets import WEEKS
from retention.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_dataset_scans_each_table_once(spark, sf001):
    plan = _plan(features.wide_dataset(spark, sf001))
    scans = re.findall(r"FileScan parquet [^\[]*\[[^\]]*\].*?Location: InMemoryFileIndex\(\d+ paths\)\[([^\]]+)\]", plan)
    tables = [s.rsplit("/", 1)[-1] for s in scans]
    for t in ("daily_logins.parquet", "daily_reports.parquet", "daily_abusers.parquet", "daily_shop.parquet",
              "payment_days.parquet", "player_profiles.parquet"):
        assert tables.count(t) == 1, (t, tables)


def test_log_rows_meet_their_anchors_unsorted(spark, sf001):
    plan = _plan(features.wide_dataset(spark, sf001))
    assert plan.count("ShuffledHashJoin") == 1


def test_daily_rollups_are_not_searched_for_copies(spark, sf001):
    t = Tables(spark, sf001)
    matches = retraining.warehouse_sources(t)[-1]
    plan = _plan(interval_means([matches], first_anchor(t.churn_sample), WEEKS))
    # Results by id, by day, by source and by player; each has a partial and a final step.
    assert len(re.findall(r"(?:Hash|Sort)Aggregate\(", plan)) == 10, plan


def test_scoring_players_are_the_unlabelled_rows(spark, sf0001):
    wide, scoring = features.wide_dataset(spark, sf0001), features.scoring_dataset(spark, sf0001)
    expected = sorted(wide.filter("is_churned is null").collect(), key=lambda r: r["user_id"])
    assert expected and sorted(scoring.collect(), key=lambda r: r["user_id"]) == expected


def test_cleaning_has_no_python_evaluation(spark, sf001):
    wide = features.wide_dataset(spark, sf001)
    prepared = cleaning.fit_preparer(wide).transform(wide)
    plan = _plan(prepared)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    plan = _formatted(warehouse.period_payments(spark, sf001))
    assert "GreaterThanOrEqual(log_dt,2019-09-01)" in plan and "In(project_id, [10,20,30])" in plan
    cohort = _formatted(warehouse.cohort_candidates(spark, sf001))
    assert "EqualTo(project_id,1234)" in cohort


def test_match_rollup_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.daily_match_stats(spark, sf001).select("log_dt", F.col("matches")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "received_ts" not in scan and "server" not in scan
