"""Feature-extraction jobs: the wide per-player dataset and its relatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import daily
from ..operators.features import (Source, auto_intervals, dedupe_by_key, feature_dataset, first_anchor,
                                  interval_column_names, interval_means)
from ..session import job_dir
from ..sources.tables import Tables
from .presets import DAILY_SOURCES, PROFILE_COLUMNS, WEEKS, daily_sources


def _sql_bucket_avgs(metrics, intervals, value_sql=None, add_less=True, add_more=True) -> list[str]:
    out = []
    for m in metrics:
        v = (value_sql or {}).get(m, m)
        if add_less:
            out.append(f"avg(CASE WHEN off < {intervals[0][0]} THEN {v} END) AS {m}_less")
        for i, (lo, hi) in enumerate(intervals, start=1):
            out.append(f"avg(CASE WHEN off BETWEEN {lo} AND {hi} THEN {v} END) AS {m}_{i}")
        if add_more:
            out.append(f"avg(CASE WHEN off > {intervals[-1][1]} THEN {v} END) AS {m}_more")
    return out


def _feature_dataset_sql() -> str:
    silver = ("CASE WHEN regexp_matches(trim(silver_spent), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
              "THEN CAST(trim(silver_spent) AS DOUBLE) END")
    ctes = [
        "s AS (SELECT DISTINCT user_id, is_churned, login_last_dt, level, donate_total FROM churn_sample)",
        "p AS (SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "
        + ", ".join(f"{c} ASC NULLS FIRST" for c in PROFILE_COLUMNS) + ") = 1)",
    ]
    joins, cols = [], []
    for name, table, metrics in DAILY_SOURCES:
        vals = {"silver_spent": silver}
        ctes.append(f"{name} AS (SELECT d.user_id, date_diff('day', d.log_dt, s.login_last_dt) + 1 AS off, d.* EXCLUDE (user_id) "
                    f"FROM (SELECT DISTINCT * FROM {table}) d JOIN s USING (user_id))")
        ctes.append(f"{name}_f AS (SELECT user_id, " + ", ".join(_sql_bucket_avgs(metrics, WEEKS, vals)) + f" FROM {name} GROUP BY user_id)")
        joins.append(f"LEFT JOIN {name}_f USING (user_id)")
        cols += [c for m in metrics for c in interval_column_names(m, WEEKS)]
    return ("WITH " + ",\n".join(ctes) + "\nSELECT s.user_id, s.is_churned, s.level, s.donate_total, "
            + ", ".join(f"p.{c}" for c in PROFILE_COLUMNS) + ", " + ", ".join(cols)
            + "\nFROM s LEFT JOIN p USING (user_id) " + " ".join(joins))


# Reference SQL (DuckDB) for the wide dataset.
FEATURE_DATASET_SQL = _feature_dataset_sql()


def wide_dataset(spark: SparkSession, root: str, intervals=WEEKS) -> DataFrame:
    """The wide per-player dataset as a lazy plan (labelled and scoring players together)."""
    t = Tables(spark, root)
    return feature_dataset(t.churn_sample, [t.player_profiles], daily_sources(t), intervals)


def scoring_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the wide dataset without a label: the players to score."""
    t = Tables(spark, root)
    return feature_dataset(t.churn_sample, [t.player_profiles], daily_sources(t), WEEKS, only=F.col("is_churned").isNull())


def write_feature_dataset(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the wide dataset, then its labelled and scoring rows, replacing earlier contents.

    The wide table is written once and read back; the two splits are cut from the written copy,
    so the plan runs once.
    """
    df.write.mode("overwrite").parquet(f"{out_dir}/wide")
    wide = df.sparkSession.read.parquet(f"{out_dir}/wide")
    wide.filter(F.col("is_churned").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/train")
    wide.filter(F.col("is_churned").isNull()).write.mode("overwrite").parquet(f"{out_dir}/test")
    return wide


def build_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: the wide dataset, written under the shared folder and returned."""
    return write_feature_dataset(wide_dataset(spark, root), job_dir(spark, root, "feature_dataset"))


# --- caller-given and automatic intervals -----------------------------------------------

CUSTOM_INTERVALS = [(1, 3), (2, 10), (15, 30)]

CUSTOM_INTERVAL_FEATURES_SQL = (
    "WITH s AS (SELECT DISTINCT user_id, login_last_dt FROM churn_sample),\n"
    "l AS (SELECT d.*, date_diff('day', d.log_dt, s.login_last_dt) + 1 AS off FROM (SELECT DISTINCT * FROM daily_logins) d JOIN s USING (user_id)),\n"
    "f AS (SELECT user_id, "
    + ", ".join(f"avg(CASE WHEN off BETWEEN {lo} AND {hi} THEN {m} END) AS {m}_{i}"
                for m in ("session_amt", "disconnect_amt") for i, (lo, hi) in enumerate(CUSTOM_INTERVALS, 1))
    + " FROM l GROUP BY user_id)\n"
    "SELECT s.user_id, " + ", ".join(f"{m}_{i}" for m in ("session_amt", "disconnect_amt") for i in (1, 2, 3))
    + " FROM s LEFT JOIN f USING (user_id)")


def custom_interval_features(spark: SparkSession, root: str, intervals=CUSTOM_INTERVALS) -> DataFrame:
    """Mean login metrics over caller-given intervals, which may overlap or leave gaps."""
    t = Tables(spark, root)
    cohort = first_anchor(t.churn_sample)
    src = Source("logins", t.daily_logins, ("session_amt", "disconnect_amt"))
    means = interval_means([src], cohort, intervals, add_less=False, add_more=False)
    cols = [c for m in src.metrics for c in interval_column_names(m, intervals, False, False)]
    return cohort.select("user_id").join(means, "user_id", "left").select("user_id", *cols)


AUTO_INTERVAL_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT user_id, login_last_dt FROM churn_sample),
span AS (SELECT date_diff('day', min(login_last_dt), max(login_last_dt)) + 1 AS p FROM s),
w AS (SELECT p // 4 AS w FROM span),
iv AS (SELECT CAST(k + 1 AS INTEGER) AS interval, CAST(1 + k * (w + 1) AS INTEGER) AS lo, CAST(1 + k * (w + 1) + w AS INTEGER) AS hi
       FROM w, range(0, 100) t(k) WHERE k * (w + 1) < w * 4),
l AS (SELECT d.user_id, d.session_amt, date_diff('day', d.log_dt, s.login_last_dt) + 1 AS off
      FROM (SELECT DISTINCT * FROM daily_logins) d JOIN s USING (user_id))
SELECT s.user_id, iv.interval, iv.lo, iv.hi,
       (SELECT avg(l.session_amt) FROM l WHERE l.user_id = s.user_id AND l.off BETWEEN iv.lo AND iv.hi) AS session_amt_mean
FROM s CROSS JOIN iv
"""


def auto_interval_features(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Intervals derived from the span of anchor days; mean session count per player and interval.

    The intervals are a handful of driver-side constants; the per-player work is one aggregate,
    then a narrow unpivot into (player, interval) rows.
    """
    t = Tables(spark, root)
    cohort = first_anchor(t.churn_sample)
    intervals = auto_intervals(cohort, n)
    src = Source("logins", t.daily_logins, ("session_amt",))
    means = interval_means([src], cohort, intervals, add_less=False, add_more=False)
    wide = cohort.select("user_id").join(means, "user_id", "left")
    rows = F.array(*[F.struct(F.lit(i).alias("interval"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                              F.col(f"session_amt_{i}").alias("session_amt_mean"))
                     for i, (lo, hi) in enumerate(intervals, start=1)])
    return wide.select("user_id", F.inline(rows))


PROFILE_DEDUPE_SQL = ("SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "
                      + ", ".join(f"{c} ASC NULLS FIRST" for c in PROFILE_COLUMNS) + ") = 1")


def profile_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per player: the row sorting first over all columns, NULLs first."""
    return dedupe_by_key(Tables(spark, root).player_profiles)


# --- raw match results ------------------------------------------------------------------

DAILY_MATCH_STATS_SQL = """
SELECT CAST(started_ts AS DATE) AS log_dt, user_id,
       avg(CASE WHEN isnan(min_ping_ms) THEN NULL ELSE min_ping_ms END) AS avg_min_ping,
       CASE WHEN sum(deaths) = 0 THEN NULL ELSE sum(kills) / sum(deaths) END AS kd,
       count(*) FILTER (WHERE outcome = 'win') / count(*) AS win_rate,
       count(*) FILTER (WHERE left_early) / count(*) AS leavings_rate,
       CAST(coalesce(sum(seconds_played), 0) AS BIGINT) AS session_player,
       count(*) AS matches
FROM (SELECT DISTINCT * FROM match_results) GROUP BY 1, 2
"""


def daily_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-player daily session metrics from raw match results."""
    return daily.daily_match_stats(Tables(spark, root).match_results)


DAILY_MATCH_TOTALS_SQL = """
SELECT CAST(started_ts AS DATE) AS log_dt, user_id, count(*) AS matches,
       count(*) FILTER (WHERE outcome = 'win') AS wins, count(*) FILTER (WHERE left_early) AS leaves,
       CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(coalesce(sum(seconds_played), 0) AS BIGINT) AS seconds,
       count(*) FILTER (WHERE ended_ts IS NULL) AS unfinished
FROM (SELECT DISTINCT * FROM match_results) GROUP BY 1, 2
"""


def daily_match_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-player daily counts of matches, wins, early leaves, kills, deaths and seconds."""
    return daily.daily_match_totals(Tables(spark, root).match_results)


MATCH_METRICS = ("avg_min_ping", "kd", "win_rate", "leavings_rate", "session_player")

MATCH_FEATURE_DATASET_SQL = (
    "WITH s AS (SELECT DISTINCT user_id, login_last_dt FROM churn_sample),\n"
    "d AS (" + DAILY_MATCH_STATS_SQL + "),\n"
    "l AS (SELECT d.*, date_diff('day', d.log_dt, s.login_last_dt) + 1 AS off FROM d JOIN s USING (user_id)),\n"
    "f AS (SELECT user_id, " + ", ".join(_sql_bucket_avgs(MATCH_METRICS, WEEKS)) + " FROM l GROUP BY user_id)\n"
    "SELECT s.user_id, " + ", ".join(c for m in MATCH_METRICS for c in interval_column_names(m, WEEKS))
    + " FROM s LEFT JOIN f USING (user_id)")


def match_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Weekly look-back means of daily match metrics per cohort player.

    Results are rolled up by day before joining the cohort, so the join sees at most one row
    per player and day, whatever share of the raw rows one account holds.
    """
    t = Tables(spark, root)
    cohort = first_anchor(t.churn_sample)
    stats = daily.daily_match_stats(t.match_results)
    src = Source("sessions", stats, MATCH_METRICS)
    means = interval_means([src], cohort, WEEKS, dedupe=False)
    cols = [c for m in MATCH_METRICS for c in interval_column_names(m, WEEKS)]
    return cohort.select("user_id").join(means, "user_id", "left").select("user_id", *cols)


APPROX_DAILY_PLAYERS_SQL = """
SELECT CAST(started_ts AS DATE) AS log_dt, count(DISTINCT user_id) AS players, count(DISTINCT result_id) AS results
FROM match_results GROUP BY 1
"""


def approx_daily_players(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Distinct players per day by HyperLogLog++ (one small sketch per day); exact result counts."""
    r = daily.unique_results(Tables(spark, root).match_results)
    return (r.groupBy("log_dt")
             .agg(F.approx_count_distinct("user_id", rsd).alias("players"),
                  F.count(F.lit(1)).alias("results")))


APPROX_LEVELS = (0.5, 0.9, 0.99)


def approx_match_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per server, approximate percentiles of match length and ping (Greenwald-Khanna sketches)."""
    r = daily.unique_results(Tables(spark, root).match_results)
    long = r.select("server", F.inline(F.array(
        F.struct(F.lit("seconds_played").alias("metric"), F.col("seconds_played").cast("double").alias("value")),
        F.struct(F.lit("min_ping_ms").alias("metric"),
                 F.when(F.isnan("min_ping_ms"), None).otherwise(F.col("min_ping_ms")).alias("value")))))
    long = long.filter(F.col("value").isNotNull())
    agg = long.groupBy("server", "metric").agg(
        F.percentile_approx("value", list(APPROX_LEVELS), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("server", "metric",
                      F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in APPROX_LEVELS]).alias("q"),
                                            F.col("vals").alias("value"))), "n") \
              .select("server", "metric", "q", "n", "value")


PREVIEW_SQL = f"WITH w AS ({FEATURE_DATASET_SQL}) SELECT * FROM w ORDER BY user_id LIMIT 5"


def feature_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first five players of the wide dataset by id: a top-n read, not a full sort."""
    return wide_dataset(spark, root).orderBy("user_id").limit(n)
