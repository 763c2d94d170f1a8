"""Warehouse jobs: cohorts, profiles, daily logs and their audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import duckdb_uniform
from ..functions.numbers import is_bad_decimal_text, plain_decimal
from ..operators import cohort as C
from ..operators import daily
from ..session import job_dir
from ..sources import warehouse as W
from ..sources.tables import COHORT_TABLES, DAILY_LOGS, Tables, read_table
from ..sources.typed_tables import declare_table, describe_table, load_table
from .presets import AGE_AS_OF, CHURN_WINDOW, LOG_SPAN, SEED

_U = duckdb_uniform(SEED, "user_id")

COHORT_CANDIDATES_SQL = f"""
SELECT user_id, 1 AS is_churned, CAST(login_last_ts AS DATE) AS login_last_dt FROM accounts
WHERE project_id = 1234 AND login_last_ts >= TIMESTAMP '2019-09-01' AND login_last_ts < TIMESTAMP '2019-10-01'
UNION ALL
SELECT user_id, 0, CAST(DATE '2019-09-01' + CAST(round(29 * {_U}) AS INTEGER) AS DATE) FROM accounts
WHERE project_id = 1234 AND login_first_ts < TIMESTAMP '2019-08-02' AND login_last_ts > TIMESTAMP '2019-10-31'
"""


def cohort_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Churned and retained candidates of the churn window, before level and payment rules."""
    return C.churn_candidates(Tables(spark, root).accounts, *CHURN_WINDOW, seed=SEED)


CHURN_COHORT_SQL = f"""
WITH c AS ({COHORT_CANDIDATES_SQL}),
lv AS (SELECT user_id, snap_dt, max(level) AS level FROM level_snaps GROUP BY 1, 2),
pay AS (SELECT DISTINCT * FROM payment_days WHERE project_id IN (10, 20, 30) AND log_dt < DATE '2019-10-01')
SELECT c.user_id, c.is_churned, c.login_last_dt, lv.level, coalesce(sum(pay.pay_amt), 0) AS donate_total
FROM c JOIN lv ON lv.user_id = c.user_id AND lv.snap_dt = c.login_last_dt
JOIN pay ON pay.user_id = c.user_id AND pay.log_dt <= c.login_last_dt
WHERE lv.level BETWEEN 1 AND 100
GROUP BY 1, 2, 3, 4
"""


def cohort_frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.labelled_cohort(t.accounts, t.level_snaps, t.payment_days, *CHURN_WINDOW, seed=SEED)


def churn_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cohort: written as a table (replacing it), audited, and returned."""
    out = job_dir(spark, root, "churn_cohort")
    table = W.stage_table(cohort_frame(spark, root), f"{out}/sample")
    W.audit_rows(table, "sample").write.mode("overwrite").parquet(f"{out}/audit")
    return table


DAILY_MAX_LEVEL_SQL = "SELECT snap_dt, user_id, max(level) AS level FROM level_snaps GROUP BY 1, 2"


def daily_max_level(spark: SparkSession, root: str) -> DataFrame:
    """Highest level per player and day."""
    return daily.daily_max_level(Tables(spark, root).level_snaps)


SPEND_TO_ANCHOR_SQL = """
WITH s AS (SELECT DISTINCT user_id, login_last_dt FROM churn_sample),
pay AS (SELECT DISTINCT * FROM payment_days WHERE project_id IN (10, 20, 30))
SELECT s.user_id, coalesce(sum(pay.pay_amt), 0) AS donate_total
FROM s LEFT JOIN pay ON pay.user_id = s.user_id AND pay.log_dt <= s.login_last_dt
GROUP BY 1
"""


def spend_to_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort player's payments up to the anchor day; non-payers get 0."""
    t = Tables(spark, root)
    return C.spend_to_anchor(t.churn_sample, t.payment_days, payers_only=False)


LATEST_PERSONAL_RECORD_SQL = """
SELECT DISTINCT * FROM soc_records QUALIFY rank() OVER (PARTITION BY csaid ORDER BY created DESC) = 1
"""


def latest_personal_record(spark: SparkSession, root: str) -> DataFrame:
    """Each player's newest personal records, ties kept, exact copies once."""
    return C.latest_records(Tables(spark, root).soc_records)


_DOB_SQL = ("CASE WHEN regexp_matches(swa_dob, '^[0-9]{8}$') THEN CAST(try_strptime(swa_dob, '%Y%m%d') AS DATE) END")

PLAYER_PROFILE_BUILD_SQL = f"""
WITH pl AS (SELECT DISTINCT user_id FROM churn_sample),
a AS (SELECT * FROM accounts WHERE project_id = 1234 AND user_id IN (SELECT user_id FROM pl)),
r AS (SELECT DISTINCT * FROM soc_records QUALIFY rank() OVER (PARTITION BY csaid ORDER BY created DESC) = 1),
j AS (SELECT a.*, r.* EXCLUDE (csaid), {_DOB_SQL} AS dob FROM a LEFT JOIN r ON r.csaid = a.user_id)
SELECT DISTINCT user_id,
  CAST(floor(date_diff('day', dob, DATE '2019-12-01') / 365) AS INTEGER) AS age,
  swa_gender AS gender, reg_country_name,
  coalesce(date_diff('day', CAST(register_ts AS DATE), CAST(login_first_ts AS DATE)), -1) AS days_between_reg_fl,
  coalesce(date_diff('day', CAST(login_first_ts AS DATE), CAST(donate_first_ts AS DATE)), -1) AS days_between_fl_df,
  CASE WHEN return_ts IS NOT NULL THEN 1 ELSE 0 END AS has_return_date,
  CASE WHEN swa_phone = '' THEN 0 ELSE 1 END AS has_phone_number
FROM j
"""


def profiles_frame(spark: SparkSession, root: str, sample: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return C.cohort_profiles(sample if sample is not None else t.churn_sample, t.accounts, t.soc_records, AGE_AS_OF)


def player_profile_build(spark: SparkSession, root: str) -> DataFrame:
    """Static profiles of cohort players, written as a table (replacing it) and returned."""
    return W.stage_table(profiles_frame(spark, root), f"{job_dir(spark, root, 'player_profile_build')}/profiles")


ACCOUNT_MILESTONES_SQL = """
SELECT user_id,
  date_diff('day', CAST(register_ts AS DATE), CAST(login_first_ts AS DATE)) AS days_between_reg_fl,
  coalesce(date_diff('day', CAST(login_first_ts AS DATE), CAST(donate_first_ts AS DATE)), -1) AS days_between_fl_df,
  CASE WHEN return_ts IS NOT NULL THEN 1 ELSE 0 END AS has_return_date,
  nullif(lower(regexp_replace(reg_country_name, '^\\s+|\\s+$', '', 'g')), '') AS country
FROM accounts WHERE project_id = 1234
"""


def account_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Milestone gaps, return flag and normalised country per game account."""
    return C.account_milestones(Tables(spark, root).accounts)


BIRTH_DATE_PARSE_SQL = f"""
SELECT csaid, created, dob AS birth_date,
  CAST(floor(date_diff('day', dob, DATE '2019-12-01') / 365) AS INTEGER) AS age, dob IS NOT NULL AS dob_valid
FROM (SELECT *, {_DOB_SQL} AS dob FROM soc_records)
"""


def birth_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Strict birth dates and age at a fixed day, with a validity flag, per personal record."""
    return C.parse_birth_dates(Tables(spark, root).soc_records, AGE_AS_OF)


PERIOD_PAYMENTS_SQL = """
SELECT * FROM payment_days WHERE log_dt >= DATE '2019-09-01' AND log_dt < DATE '2019-10-01' AND project_id IN (10, 20, 30)
"""

# Named-parameter warehouse query: payments of chosen channels in a half-open period.  The
# channel list expands to one bound parameter per channel, so the IN filter reaches the scan.
PERIOD_PAYMENTS_TEMPLATE = """
SELECT * FROM {payments}
WHERE log_dt >= :start AND log_dt < :end AND project_id IN (<channels>)
"""


def period_payments(spark: SparkSession, root: str, start="2019-09-01", end="2019-10-01",
                    channels=(10, 20, 30)) -> DataFrame:
    """Payments of the channels in ``[start, end)``, through a parameterised SQL template."""
    names = {f"channel_{i}": int(c) for i, c in enumerate(channels)}
    sql = PERIOD_PAYMENTS_TEMPLATE.replace("<channels>", ", ".join(f":{n}" for n in names))
    return W.run_template(spark, sql, tables={"payments": Tables(spark, root).payment_days},
                          start=start, end=end, **names)


PAYMENT_DAILY_ROLLUP_SQL = """
SELECT log_dt, user_id, sum(pay_amt) AS pay_amt, CAST(sum(trans_amt) AS BIGINT) AS trans_amt
FROM (SELECT DISTINCT * FROM payment_days WHERE project_id IN (10, 20, 30)) GROUP BY 1, 2
"""


def payment_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily payments log over the game's payment channels."""
    return daily.daily_payments(Tables(spark, root).payment_days)


AUDITED_TABLES = [("accounts", "user_id"), ("level_snaps", "user_id"), ("soc_records", "csaid"),
                  ("payment_days", "user_id"), ("churn_sample", "user_id"), ("player_profiles", "user_id"),
                  ("daily_logins", "user_id"), ("daily_reports", "user_id"), ("daily_abusers", "user_id"),
                  ("daily_shop", "user_id"), ("match_results", "user_id")]

TABLE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT {k}) AS players FROM {t}"
    for t, k in AUDITED_TABLES)


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact distinct players of every table."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [W.audit_rows(t.get(name), name, key) for name, key in AUDITED_TABLES])


def staged_warehouse_load(spark: SparkSession, root: str, start_with: str | None = None,
                          export_csv: bool = True) -> DataFrame:
    """Stage cohort, profiles and the daily logs as tables in order, audit and export each."""
    t = Tables(spark, root)
    builders = W.standard_stages(
        sample=lambda: cohort_frame(spark, root),
        profiles=lambda staged: C.cohort_profiles(staged("sample"), t.accounts, t.soc_records, AGE_AS_OF),
        tables=t)
    return W.staged_load(spark, builders, job_dir(spark, root, "staged_warehouse_load"), start_with=start_with,
                         export_csv=export_csv)


# --- log quality --------------------------------------------------------------------------

QUALITY_TABLES = ["daily_logins", "daily_reports", "daily_abusers", "daily_shop", "payment_days"]
_KEYS = ("log_dt", "user_id")


def _metric_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _KEYS]


QUALITY_REASONS = ("null_metric", "negative_metric", "bad_text", "out_of_span")


def quality_checks(df: DataFrame, table_name: str, span=LOG_SPAN) -> DataFrame:
    """Per distinct row: its columns as ``row``, its copy count and the reasons it fails."""
    metrics = _metric_columns(df)
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numeric = []
    for c in metrics:
        dtype = dict(df.dtypes)[c]
        if c == "silver_spent":
            numeric.append(plain_decimal(c))
        elif dtype in ("int", "bigint", "double", "float", "smallint"):
            numeric.append(F.col(c))
    null_any = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in metrics], F.lit(False))
    neg_any = reduce(lambda a, b: a | b, [F.coalesce(v < 0, F.lit(False)) for v in numeric], F.lit(False))
    bad = is_bad_decimal_text("silver_spent") if "silver_spent" in metrics else F.lit(False)
    out_span = (F.col("log_dt") < F.lit(span[0]).cast("date")) | (F.col("log_dt") > F.lit(span[1]).cast("date"))
    reasons = F.filter(F.array(F.when(F.col("_copies") > 1, F.lit("repeated")),
                               F.when(null_any, F.lit("null_metric")),
                               F.when(neg_any, F.lit("negative_metric")),
                               F.when(bad, F.lit("bad_text")),
                               F.when(out_span, F.lit("out_of_span"))), lambda x: x.isNotNull())
    return grouped.select(F.lit(table_name).alias("table_name"), F.struct(*df.columns).alias("row"), "_copies",
                          reasons.alias("reasons"))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, repeated rows, rows with missing or negative metrics, bad text, days out of span.

    Failing rows go to a quarantine table (table, reason, record, copies) under the shared folder.
    """
    t = Tables(spark, root)
    counts, failing = {}, []
    for name in QUALITY_TABLES:
        # Counted while failing rows are written: one pass, and sound rows are never stored.
        counts[name] = Observation(f"quality of {name}")
        checks = quality_checks(t.get(name), name).observe(
            counts[name], F.sum("_copies").alias("rows"), (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
            *[F.sum(F.when(F.array_contains("reasons", r), F.col("_copies"))).alias(r) for r in QUALITY_REASONS])
        failing.append(checks.filter(F.size("reasons") > 0).select(
            "table_name", F.explode("reasons").alias("reason"), F.to_json("row").alias("record"), F.col("_copies").alias("copies")))
    reduce(DataFrame.unionByName, failing).write.mode("overwrite").parquet(f"{job_dir(spark, root, 'log_quality_report')}/quarantine")
    columns = ["rows", "repeated", *QUALITY_REASONS]
    return spark.createDataFrame([(name, *[found.get.get(c) or 0 for c in columns]) for name, found in counts.items()],
                                 "table_name string, " + ", ".join(f"{c} long" for c in columns))


def _log_quality_sql() -> str:
    cols = {"daily_logins": ["disconnect_amt", "session_amt"], "daily_reports": ["reports_amt"],
            "daily_abusers": ["sess_with_abusers_amt"], "daily_shop": ["silver_spent", "gold_spent"],
            "payment_days": ["project_id", "pay_amt", "trans_amt"]}
    dec = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
    parts = []
    for tname in QUALITY_TABLES:
        ms = cols[tname]
        null_any = " OR ".join(f"{m} IS NULL" for m in ms)
        nums = [f"(CASE WHEN regexp_matches(trim({m}), {dec}) THEN CAST(trim({m}) AS DOUBLE) END)" if m == "silver_spent" else m for m in ms]
        neg_any = " OR ".join(f"coalesce({v} < 0, false)" for v in nums)
        bad = (f"silver_spent IS NOT NULL AND NOT regexp_matches(trim(silver_spent), {dec})" if tname == "daily_shop" else "false")
        parts.append(
            f"SELECT '{tname}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {tname})) AS repeated, "
            f"count(*) FILTER (WHERE {null_any}) AS null_metric, count(*) FILTER (WHERE {neg_any}) AS negative_metric, "
            f"count(*) FILTER (WHERE {bad}) AS bad_text, "
            f"count(*) FILTER (WHERE log_dt < DATE '2019-06-01' OR log_dt > DATE '2019-11-30') AS out_of_span FROM {tname}")
    return "\nUNION ALL\n".join(parts)


LOG_QUALITY_REPORT_SQL = _log_quality_sql()


# --- labelling audit ----------------------------------------------------------------------

COHORT_FUNNEL_SQL = f"""
WITH c AS ({COHORT_CANDIDATES_SQL}),
lv AS (SELECT c.user_id, c.is_churned, c.login_last_dt FROM c
       JOIN (SELECT user_id, snap_dt, max(level) AS level FROM level_snaps GROUP BY 1, 2) s
         ON s.user_id = c.user_id AND s.snap_dt = c.login_last_dt WHERE s.level BETWEEN 1 AND 100),
pay AS (SELECT DISTINCT lv.user_id, lv.is_churned FROM lv JOIN payment_days p
          ON p.user_id = lv.user_id AND p.log_dt <= lv.login_last_dt AND p.log_dt < DATE '2019-10-01'
         AND p.project_id IN (10, 20, 30))
SELECT 'game_accounts' AS stage, CAST(NULL AS INTEGER) AS is_churned, count(*) AS accounts FROM accounts WHERE project_id = 1234
UNION ALL SELECT 'not_labelled', CAST(NULL AS INTEGER),
  (SELECT count(*) FROM accounts WHERE project_id = 1234) - (SELECT count(*) FROM c)
UNION ALL SELECT 'candidates', is_churned, count(*) FROM c GROUP BY is_churned
UNION ALL SELECT 'level_on_anchor', is_churned, count(*) FROM lv GROUP BY is_churned
UNION ALL SELECT 'paid_to_anchor', is_churned, count(*) FROM pay GROUP BY is_churned
"""


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many game accounts each labelling rule keeps: candidates per class, then those with a
    level reading in range on the anchor day, then those with a payment up to the anchor (the
    labelled cohort).  Every count is an aggregate over the tables; nothing is sampled."""
    t = Tables(spark, root)
    start, end = CHURN_WINDOW
    game = t.accounts.filter(F.col("project_id") == C.GAME_PROJECT)
    cand = C.churn_candidates(t.accounts, start, end, seed=SEED)
    levels = C.level_on_anchor(cand, t.level_snaps).filter(F.col("level").between(1, 100))
    with_level = cand.join(levels, ["user_id", "login_last_dt"], "inner")
    payers = C.spend_to_anchor(with_level, t.payment_days, end=end, payers_only=True)
    paid = with_level.join(payers, "user_id", "left_semi")

    def per_class(df, stage):
        return df.groupBy("is_churned").agg(F.count(F.lit(1)).alias("accounts")).select(
            F.lit(stage).alias("stage"), "is_churned", "accounts")

    def overall(df, stage):
        return df.agg(F.count(F.lit(1)).alias("accounts")).select(
            F.lit(stage).alias("stage"), F.lit(None).cast("int").alias("is_churned"), "accounts")

    unlabelled = game.join(cand.select("user_id"), "user_id", "left_anti")
    return reduce(DataFrame.unionByName, [overall(game, "game_accounts"), overall(unlabelled, "not_labelled"),
                                          per_class(cand, "candidates"), per_class(with_level, "level_on_anchor"),
                                          per_class(paid, "paid_to_anchor")])


def typed_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Cohort, profiles and daily logs loaded into catalog tables with declared types; one row per table and column."""
    folder = job_dir(spark, root, "typed_warehouse")
    database = f"retention_{folder.rpartition('/')[2]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    found = []
    for name in [*COHORT_TABLES, *DAILY_LOGS, "payment_days"]:
        rows = read_table(spark, root, name)
        declare_table(spark, f"{database}.{name}", rows.schema, f"{folder}/{name}")
        load_table(f"{database}.{name}", rows, f"{folder}/{name}")
        found += describe_table(spark, f"{database}.{name}")
    return spark.createDataFrame(found, "table_name string, position int, column_name string, data_type string, "
                                        "row_count bigint, null_count bigint")
