"""Descriptive statistics jobs over cohort, profile and feature tables.

Each job runs one or two aggregate passes and returns a small table; the per-column numbers
come from distributed aggregates, never from rows brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import stats as S
from ..operators.features import dedupe_by_key
from ..sources.tables import Tables
from .features import wide_dataset

CLASS_BALANCE_SQL = """
SELECT is_churned, count(DISTINCT user_id) AS players,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM churn_sample) AS share
FROM churn_sample GROUP BY is_churned
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Players per label value (NULL = scoring players) and their share of all players."""
    players = dedupe_by_key(Tables(spark, root).churn_sample.select("user_id", "is_churned"))
    counts = players.groupBy("is_churned").agg(F.count(F.lit(1)).alias("players"))
    # The window runs over one row per label value: a handful of rows.
    total = F.sum("players").over(Window.partitionBy())
    return counts.select("is_churned", "players", (F.col("players") / total).alias("share"))


PROFILE_NUMERIC = ["age", "days_between_reg_fl", "days_between_fl_df", "has_return_date", "has_phone_number"]

COLUMN_CENTERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS median, CAST(avg({c}) AS DOUBLE) AS mean, count({c}) AS non_null FROM player_profiles"
    for c in PROFILE_NUMERIC)


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def column_centers(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and non-null count of every numeric profile column."""
    df = Tables(spark, root).player_profiles
    medians = S.medians(df, PROFILE_NUMERIC)
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mn_{c}") for c in PROFILE_NUMERIC],
                 *[F.count(c).alias(f"nn_{c}") for c in PROFILE_NUMERIC]).first()
    return _rows(spark, [(c, medians[c], row[f"mn_{c}"], row[f"nn_{c}"]) for c in PROFILE_NUMERIC],
                 "column_name string, median double, mean double, non_null bigint")


PROFILE_CATEGORICAL = ["gender", "core_type_nm"]

COLUMN_MODES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, m.value AS mode, m.n AS occurrences FROM (SELECT 1) LEFT JOIN "
    f"(SELECT {c} AS value, count(*) AS n FROM player_profiles WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, value LIMIT 1) m ON true)"
    for c in PROFILE_CATEGORICAL)


def column_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent non-null value of each categorical profile column, ties to the smallest."""
    df = Tables(spark, root).player_profiles
    found = S.modes(df, PROFILE_CATEGORICAL)
    return _rows(spark, [(c, found[c][0], found[c][1]) for c in PROFILE_CATEGORICAL],
                 "column_name string, mode string, occurrences bigint")


QUANTILE_COLUMNS = [("player_profiles", "age"), ("player_profiles", "days_between_reg_fl"),
                    ("player_profiles", "days_between_fl_df"), ("churn_sample", "level"),
                    ("churn_sample", "donate_total")]
QUANTILE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]

COLUMN_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, {q} AS q, CAST(quantile_cont({c}, {q}) AS DOUBLE) AS value FROM {t}"
    for t, c in QUANTILE_COLUMNS for q in QUANTILE_LEVELS)


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quantiles of profile and cohort columns; one pass per table."""
    t = Tables(spark, root)
    rows = []
    for table in dict.fromkeys(name for name, _ in QUANTILE_COLUMNS):
        cols = [c for name, c in QUANTILE_COLUMNS if name == table]
        found = S.quantiles(t.get(table), {f"{c}|{q}": (c, q) for c in cols for q in QUANTILE_LEVELS})
        rows += [(f"{table}.{c}", q, found[f"{c}|{q}"]) for c in cols for q in QUANTILE_LEVELS]
    return _rows(spark, rows, "column_name string, q double, value double")


def _profile_sql() -> str:
    cols = [("user_id", "bigint", True), ("age", "int", True), ("gender", "string", False),
            ("days_between_reg_fl", "int", True), ("days_between_fl_df", "int", True),
            ("has_return_date", "int", True), ("has_phone_number", "int", True), ("core_type_nm", "string", False)]
    parts = []
    for i, (c, t, num) in enumerate(cols, start=1):
        if num:
            stats = (f"avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
                     f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
                     f"CAST(max({c}) AS DOUBLE) AS max")
        else:
            stats = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
                     "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max")
        parts.append(f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count({c}) AS non_null, {stats} FROM player_profiles")
    return "\nUNION ALL\n".join(parts)


DATASET_PROFILE_SQL = _profile_sql()


def dataset_profile(spark: SparkSession, root: str, table: str = "player_profiles") -> DataFrame:
    """Per column: type, non-null count, mean, sample std, min, quartiles, max (one pass)."""
    recs = S.profile(Tables(spark, root).get(table))
    keys = ["position", "column_name", "data_type", "rows", "non_null", "mean", "std", "min", "p25", "p50", "p75", "max"]
    return _rows(spark, [tuple(r.get(k) for k in keys) for r in recs],
                 "position int, column_name string, data_type string, rows bigint, non_null bigint, mean double, "
                 "std double, min double, p25 double, p50 double, p75 double, max double")


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric wide-dataset columns over labelled players,
    NULLs dropped pairwise; NULL when undefined."""
    wide = wide_dataset(spark, root).filter(F.col("is_churned").isNotNull())
    cols = [c for c in wide.columns if c not in ("user_id", "gender", "core_type_nm")]
    wide = wide.select(*cols).persist()
    try:
        rows = S.pairwise_correlations(wide, cols)
    finally:
        wide.unpersist()
    return _rows(spark, rows, "col_a string, col_b string, n bigint, corr double")


def _feature_correlations_sql() -> str:
    from ..operators.features import interval_column_names
    from .features import FEATURE_DATASET_SQL
    from .presets import DAILY_SOURCES, WEEKS
    cols = ["is_churned", "level", "donate_total", "age", "days_between_reg_fl", "days_between_fl_df",
            "has_return_date", "has_phone_number"]
    cols += [c for _, _, ms in DAILY_SOURCES for m in ms for c in interval_column_names(m, WEEKS)]
    order = ", ".join(f"('{c}', {i})" for i, c in enumerate(cols))
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
WITH w AS ({FEATURE_DATASET_SQL}),
l AS (SELECT row_number() OVER () AS rid, {casts} FROM w WHERE is_churned IS NOT NULL),
u AS (UNPIVOT l ON {", ".join(cols)} INTO NAME col VALUE v),
o AS (SELECT * FROM (VALUES {order}) t(col, pos)),
pairs AS (SELECT a.col AS col_a, b.col AS col_b FROM o a JOIN o b ON a.pos < b.pos),
j AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS va, y.v AS vb FROM u x JOIN u y ON x.rid = y.rid),
g AS (SELECT col_a, col_b, count(*) AS n, var_samp(va) AS sa, var_samp(vb) AS sb, corr(va, vb) AS c FROM j GROUP BY 1, 2)
SELECT p.col_a, p.col_b, coalesce(g.n, 0) AS n,
       CASE WHEN coalesce(g.n, 0) < 2 OR g.sa = 0 OR g.sb = 0 THEN NULL ELSE g.c END AS corr
FROM pairs p LEFT JOIN g ON g.col_a = p.col_a AND g.col_b = p.col_b
"""


FEATURE_CORRELATIONS_SQL = _feature_correlations_sql()
