"""Cleaning jobs: single-column repairs, the fitted preparer, scaling, cluster and PCA features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..operators import cleaning as R
from ..operators.daily import unique_results
from ..sources.tables import Tables
from .features import wide_dataset

CLEAN_AGE_SQL = """
WITH md AS (SELECT round_even(median(age), 0) AS md FROM player_profiles),
f AS (SELECT user_id, coalesce(age, md) AS age FROM player_profiles, md),
q AS (SELECT quantile_cont(age, 0.05) AS lo, quantile_cont(age, 0.95) AS hi FROM f)
SELECT user_id, CAST(CASE WHEN age < lo OR age > hi THEN md ELSE age END AS INTEGER) AS age FROM f, q, md
"""


def clean_age(spark: SparkSession, root: str) -> DataFrame:
    """Age filled with the rounded median; values outside [p5, p95] of the filled column replaced."""
    df = Tables(spark, root).player_profiles
    out = R.clean(df, {"age": R.AgeRule()}, keep=["user_id"])
    return out.select("user_id", F.col("age").cast("int"))


ENCODE_GENDER_SQL = """
WITH m AS (SELECT gender AS mode FROM player_profiles WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
f AS (SELECT user_id, coalesce(gender, (SELECT mode FROM m)) AS g FROM player_profiles),
v AS (SELECT user_id, CASE WHEN g IN ('M', 'F') THEN g ELSE (SELECT mode FROM m) END AS g FROM f)
SELECT user_id, CASE WHEN g = 'M' THEN 1.0 WHEN g = 'F' THEN 0.0 ELSE 0.0 END AS gender FROM v
"""


def encode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender as 1.0 (M) / 0.0 (F); missing and invalid values take the most frequent value."""
    df = Tables(spark, root).player_profiles
    out = R.clean(df, {"gender": R.BinaryCategoryRule()}, keep=["user_id"])
    return out.select("user_id", F.coalesce("gender", F.lit(0.0)).alias("gender"))


CLEAN_DAY_GAPS_SQL = """
SELECT user_id, CAST(coalesce(CASE WHEN days_between_reg_fl < 0 THEN 0 ELSE days_between_reg_fl END, 0) AS INTEGER) AS days_between_reg_fl,
       CAST(coalesce(CASE WHEN days_between_fl_df < 0 THEN -1 ELSE days_between_fl_df END, 0) AS INTEGER) AS days_between_fl_df
FROM player_profiles
"""


def clean_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Negative registration gaps become 0, negative payment gaps -1 (never paid), NULL 0."""
    df = Tables(spark, root).player_profiles
    plan = {"days_between_reg_fl": R.RangeRule(0, lo=0), "days_between_fl_df": R.RangeRule(-1, lo=0)}
    out = R.clean(df, plan, keep=["user_id"])
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in plan])


CLEAN_PING_SQL = """
WITH r AS (SELECT DISTINCT result_id, CASE WHEN isnan(min_ping_ms) THEN NULL ELSE min_ping_ms END AS p FROM match_results),
md AS (SELECT median(p) AS md FROM r)
SELECT result_id, CASE WHEN p IS NULL OR p < 0 THEN md ELSE p END AS min_ping_ms FROM r, md
"""


def clean_ping(spark: SparkSession, root: str) -> DataFrame:
    """Missing (NULL or NaN) and negative pings replaced by the median of all pings."""
    r = unique_results(Tables(spark, root).match_results)
    r = r.select("result_id", nan_to_null("min_ping_ms").alias("min_ping_ms"))
    return R.clean(r, {"min_ping_ms": R.NonNegativeRule()}, keep=["result_id"])


DEFAULT_CLEAN_SQL = """
WITH md AS (SELECT median(level) AS ml, median(donate_total) AS md FROM churn_sample),
f AS (SELECT user_id, coalesce(CAST(level AS DOUBLE), ml) AS level, coalesce(donate_total, md) AS donate_total FROM churn_sample, md),
q AS (SELECT quantile_cont(level, 0.95) AS hl, quantile_cont(donate_total, 0.95) AS hd FROM f)
SELECT user_id, CASE WHEN level > hl THEN hl ELSE level END AS level,
       CASE WHEN donate_total > hd THEN hd ELSE donate_total END AS donate_total FROM f, q
"""


def default_clean(spark: SparkSession, root: str) -> DataFrame:
    """Median fill and a cap at p95 of the filled column, for level and lifetime spend."""
    df = Tables(spark, root).churn_sample
    return R.clean(df, {"level": R.DefaultRule(), "donate_total": R.DefaultRule()}, keep=["user_id"])


CORE_TYPE_ONE_HOT_SQL = """
SELECT user_id, """ + ", ".join(
    f"CASE WHEN coalesce(core_type_nm, 'Other') = '{v}' THEN 1 ELSE 0 END AS Type_{v}" for v in R.CORE_TYPES) + """
FROM player_profiles
"""


def core_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Fixed flags for Core, Returns, Mantle and Other; NULL counts as Other, unknown as none."""
    df = Tables(spark, root).player_profiles
    return R.clean(df, {"core_type_nm": R.OneHotRule()}, keep=["user_id"])


IQR_OUTLIER_REPLACE_SQL = """
WITH q AS (SELECT quantile_cont(pay_amt, 0.25) AS a, quantile_cont(pay_amt, 0.75) AS b, median(pay_amt) AS md FROM payment_days)
SELECT log_dt, user_id, project_id,
       CASE WHEN pay_amt < a - 1.5 * (b - a) OR pay_amt > b + 1.5 * (b - a) THEN md ELSE pay_amt END AS pay_amt
FROM payment_days, q
"""


def iqr_outlier_replace(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts outside the 1.5 IQR fences replaced by the median amount."""
    df = Tables(spark, root).payment_days
    return R.clean(df, {"pay_amt": R.IqrRule()}, keep=["log_dt", "user_id", "project_id"])


WINSORIZE_PAYMENTS_SQL = """
WITH lo AS (SELECT quantile_cont(pay_amt, 0.05) AS lo FROM payment_days),
a AS (SELECT log_dt, user_id, project_id, CASE WHEN pay_amt < lo THEN lo ELSE pay_amt END AS pay_amt FROM payment_days, lo),
hi AS (SELECT quantile_cont(pay_amt, 0.95) AS hi FROM a)
SELECT log_dt, user_id, project_id, CASE WHEN pay_amt > hi THEN hi ELSE pay_amt END AS pay_amt FROM a, hi
"""


def winsorize_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts clipped to p5, then to p95 of the clipped column."""
    df = Tables(spark, root).payment_days
    return R.clean(df, {"pay_amt": R.WinsorizeRule(0.05, 0.95)}, keep=["log_dt", "user_id", "project_id"])


IMPUTE_COLUMNS_SQL = """
WITH s AS (SELECT median(age) AS ma, avg(days_between_reg_fl) AS mr FROM player_profiles),
m AS (SELECT gender AS mode FROM player_profiles WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)
SELECT user_id, coalesce(CAST(age AS DOUBLE), ma) AS age, coalesce(CAST(days_between_reg_fl AS DOUBLE), mr) AS days_between_reg_fl,
       coalesce(gender, (SELECT mode FROM m)) AS gender
FROM player_profiles, s
"""


def impute_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs filled with the median (age), the mean (registration gap) and the mode (gender)."""
    df = Tables(spark, root).player_profiles
    plan = {"age": R.FillRule("median"), "days_between_reg_fl": R.FillRule("mean"), "gender": R.FillRule("mode")}
    return R.clean(df, plan, keep=["user_id"])


# --- the fitted preparer over the wide dataset --------------------------------------------

def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_churned").isNotNull())


def fit_preparer(wide: DataFrame, **kwargs) -> R.PreparerModel:
    """Cleaning statistics learned on the labelled rows only."""
    return R.Preparer(**kwargs).fit(labelled(wide))


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """The wide dataset cleaned with statistics learned on labelled players, applied to all
    players: built-in rules per column family, the default rule elsewhere, then zeros."""
    from ..session import checkpoint
    wide = checkpoint(wide_dataset(spark, root))  # read by three statistics passes and the transform
    return fit_preparer(wide).transform(wide)


def feature_columns(df: DataFrame, drop_less: bool = False) -> list[str]:
    cols = [c for c in df.columns if c not in ("user_id", "is_churned")]
    return [c for c in cols if not (drop_less and c.endswith("_less"))]


def minmax_scaled(prepared: DataFrame, fit_on: DataFrame | None = None):
    """(scaled frame, bounds): min-max bounds learned on ``fit_on`` (default labelled rows)."""
    cols = feature_columns(prepared)
    bounds = R.minmax_bounds(fit_on if fit_on is not None else labelled(prepared), cols)
    return R.minmax_scale(prepared, bounds), bounds


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Prepared features scaled to [0, 1] with bounds learned on labelled players."""
    return minmax_scaled(prepare_features(spark, root))[0]


# --- cluster flags and principal components ----------------------------------------------

def derived_fields(prepared: DataFrame, kept_out=()) -> list[str]:
    """Fields for clustering and compression: every prepared column but key, label, the one-hot
    flags and those that a caller's rule keeps out."""
    return [c for c in prepared.columns if c not in ("user_id", "is_churned", *kept_out) and not c.startswith("Type_")]


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    from ..session import checkpoint
    wide = checkpoint(wide_dataset(spark, root))
    return checkpoint(fit_preparer(wide).transform(wide))


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 4) on prepared, unscaled fields, fitted on labelled players; one flag per
    cluster for every player.  The fitted centres are saved for scoring."""
    from ..operators.derived import fit_derived
    from ..session import job_dir
    prepared = _prepared(spark, root)
    model = fit_derived(labelled(prepared), derived_fields(prepared), clusters=4, components=0)
    model.write().overwrite().save(f"{job_dir(spark, root, 'cluster_features')}/model")
    out = model.transform(prepared.select("user_id", *derived_fields(prepared)))
    return out.select("user_id", *[f"cluster_{i}" for i in range(4)])


def pca_weak_features(spark: SparkSession, root: str) -> DataFrame:
    """Three centred principal components of the prepared fields whose absolute correlation
    with churn is below 0.05, fitted on labelled players, beside the original fields."""
    from ..operators.derived import fit_derived
    prepared = _prepared(spark, root)
    model = fit_derived(labelled(prepared), derived_fields(prepared), clusters=0, components=3)
    return model.transform(prepared)


def prepare_with_derived(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning with learned statistics, then cluster flags and principal components, all
    fitted on labelled players and applied unchanged to scoring players."""
    from ..operators.derived import fit_derived
    prepared = _prepared(spark, root)
    model = fit_derived(labelled(prepared), derived_fields(prepared))
    return model.transform(prepared)


# A payment is never negative, and a large one is no error to cap.
PAYMENT_RULE = R.CustomRule("greatest(coalesce({column}, 0), 0)", keep_out=["pay_amt"])


def custom_rule_features(spark: SparkSession, root: str, custom: dict | None = None) -> DataFrame:
    """Cleaning with a caller's own rules, by default one for payments, with cluster flags and principal components of
    the columns that the rules do not keep out."""
    from ..operators.derived import fit_derived
    from ..session import checkpoint
    wide = checkpoint(wide_dataset(spark, root))
    preparer = fit_preparer(wide, custom=custom or {"pay_amt": PAYMENT_RULE})
    prepared = checkpoint(preparer.transform(wide))
    kept_out = preparer.kept_out(prepared.columns)
    out = fit_derived(labelled(prepared), derived_fields(prepared, kept_out)).transform(prepared)
    return out.select("user_id", *kept_out, *[c for c in out.columns if c.startswith(("cluster_", "pca_"))])


def prepare_simple(spark: SparkSession, root: str) -> DataFrame:
    """The earlier preparer: named rules only (fixed age bounds, payment-gap repair, ping median of
    non-negative values, core type without Other), then zeros; statistics come from the frame
    being cleaned."""
    from ..session import checkpoint
    wide = checkpoint(wide_dataset(spark, root))
    return R.Preparer(preset="simple", defaultRule=False).fit(wide).transform(wide)
