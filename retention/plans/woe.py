"""Weight-of-evidence jobs: bin tables, information values, selection and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import woe as W
from ..operators.features import dedupe_by_key
from ..operators.sampling import stratified_split
from ..session import checkpoint, job_dir
from ..sources.tables import Tables
from .features import wide_dataset
from .presets import SEED


def _labelled_sample(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).churn_sample.filter(F.col("is_churned").isNotNull()).distinct()


def woe_numeric_bins(spark: SparkSession, root: str) -> DataFrame:
    """Monotone equal-frequency bins of level and lifetime spend against churn."""
    return W.numeric_bins(_labelled_sample(spark, root), "is_churned", ["level", "donate_total"])


def _players_with_gender(spark: SparkSession, root: str, labelled_only: bool = True) -> DataFrame:
    t = Tables(spark, root)
    s = t.churn_sample
    if labelled_only:
        s = s.filter(F.col("is_churned").isNotNull())
    players = dedupe_by_key(s.select("user_id", "is_churned", "login_last_dt", "level", "donate_total"))
    return players.join(dedupe_by_key(t.player_profiles), "user_id", "left")


WOE_CATEGORICAL_BINS_SQL = """
WITH s AS (SELECT DISTINCT user_id, is_churned FROM churn_sample WHERE is_churned IS NOT NULL),
p AS (SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age NULLS FIRST, gender NULLS FIRST,
      days_between_reg_fl NULLS FIRST, days_between_fl_df NULLS FIRST, has_return_date NULLS FIRST, has_phone_number NULLS FIRST,
      core_type_nm NULLS FIRST) = 1),
j AS (SELECT s.is_churned AS y, p.gender, p.core_type_nm FROM s LEFT JOIN p USING (user_id)),
l AS (SELECT 'gender' AS VAR_NAME, gender AS CATEGORY, y FROM j UNION ALL SELECT 'core_type_nm', core_type_nm, y FROM j),
b AS (SELECT VAR_NAME, CATEGORY, count(*) AS COUNT, sum(y) AS EVENT FROM l GROUP BY 1, 2),
d AS (SELECT *, COUNT - EVENT AS NONEVENT, EVENT / COUNT AS EVENT_RATE, (COUNT - EVENT) / COUNT AS NON_EVENT_RATE,
      EVENT / sum(EVENT) OVER (PARTITION BY VAR_NAME) AS DIST_EVENT,
      (COUNT - EVENT) / sum(COUNT - EVENT) OVER (PARTITION BY VAR_NAME) AS DIST_NON_EVENT FROM b),
w AS (SELECT *, CASE WHEN DIST_EVENT > 0 AND DIST_NON_EVENT > 0 THEN ln(DIST_EVENT / DIST_NON_EVENT) ELSE 0 END AS WOE FROM d)
SELECT VAR_NAME, CATEGORY, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, COUNT, CAST(EVENT AS BIGINT) AS EVENT,
       EVENT_RATE, CAST(NONEVENT AS BIGINT) AS NONEVENT, NON_EVENT_RATE, DIST_EVENT, DIST_NON_EVENT, WOE,
       sum((DIST_EVENT - DIST_NON_EVENT) * WOE) OVER (PARTITION BY VAR_NAME) AS IV
FROM w
"""


def woe_categorical_bins(spark: SparkSession, root: str) -> DataFrame:
    """One bin per gender and core-type value (and NULL) of labelled players, with WoE and IV."""
    return W.categorical_bins(_players_with_gender(spark, root), "is_churned", ["gender", "core_type_nm"])


def _wide_labelled(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint(wide_dataset(spark, root).filter(F.col("is_churned").isNotNull()))


def wide_bin_table(wide_labelled: DataFrame) -> DataFrame:
    variables = [c for c in wide_labelled.columns if c not in ("user_id", "is_churned")]
    return W.bin_table(wide_labelled, "is_churned", variables)


def woe_bin_table(spark: SparkSession, root: str) -> DataFrame:
    """Bins of every wide-dataset variable over labelled players, numeric or categorical."""
    return wide_bin_table(_wide_labelled(spark, root))


def information_value(spark: SparkSession, root: str) -> DataFrame:
    """Information value of every wide-dataset variable as a churn predictor."""
    return W.information_values(woe_bin_table(spark, root))


def select_by_iv(spark: SparkSession, root: str, low: float = 0.01, high: float = 0.8) -> DataFrame:
    """Variables with useful but not suspicious information value (low <= IV <= high)."""
    return information_value(spark, root).filter(F.col("IV").between(low, high))


def rank_features_by_iv(spark: SparkSession, root: str, top: int = 30) -> DataFrame:
    """Variables by information value, best first; the top ``top``."""
    iv = information_value(spark, root)
    # A window over one row per variable.
    w = Window.orderBy(F.desc("IV"), F.asc("VAR_NAME"))
    return iv.select(F.row_number().over(w).alias("rank"), "VAR_NAME", "IV").filter(F.col("rank") <= top)


WOE_ENCODED = ["level", "donate_total"]


def fit_woe_bins(train: DataFrame, numeric, categorical, label: str = "is_churned") -> DataFrame:
    parts = []
    if numeric:
        parts.append(W.numeric_bins(train, label, numeric))
    if categorical:
        parts.append(W.categorical_bins(train, label, categorical))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def woe_encode(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    """Every cohort player's level, spend and gender replaced by the WoE of their bin, with
    bins fitted on the train players only and saved for scoring."""
    players = _players_with_gender(spark, root, labelled_only=False)
    labelled = players.filter(F.col("is_churned").isNotNull())
    train = (stratified_split(labelled.select("user_id", "is_churned"), "user_id", "is_churned", seed)
             .filter(F.col("split") == "train").select("user_id"))
    train_rows = labelled.join(train, "user_id", "left_semi")
    bins = fit_woe_bins(train_rows, WOE_ENCODED, ["gender"])
    path = f"{job_dir(spark, root, 'woe_encode')}/bins"
    bins.write.mode("overwrite").parquet(path)
    bins = spark.read.parquet(path)
    return W.woe_encode(players, bins, ["level", "donate_total", "gender"], numeric=set(WOE_ENCODED))
