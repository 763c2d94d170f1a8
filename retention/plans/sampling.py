"""Sampling jobs: seeded stratified split and folds, column permutations, SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as S
from ..operators.features import dedupe_by_key
from ..operators.smote import smote
from ..sources.tables import Tables
from .matrix import build_matrix
from .presets import SEED


def _labelled_players(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).churn_sample.filter(F.col("is_churned").isNotNull())
    return dedupe_by_key(s.select("user_id", "is_churned"))


def _hash_sql(salt: str, key: str = "user_id") -> str:
    return f"CAST(('0x' || substr(md5('{salt}' || ':' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


_RANKED_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, is_churned FROM churn_sample WHERE is_churned IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY is_churned ORDER BY {_hash_sql(SEED)}, user_id) - 1 AS rk,
             count(*) OVER (PARTITION BY is_churned) AS n FROM p)
"""

STRATIFIED_SPLIT_SQL = _RANKED_SQL + """
SELECT user_id, is_churned, CASE WHEN rk < floor(n * CAST(0.3 AS DOUBLE) + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""


def stratified_split(spark: SparkSession, root: str, seed=SEED, test_share: float = 0.3) -> DataFrame:
    """Labelled players split train / test with exactly round(0.3 n) test players per class."""
    return S.stratified_split(_labelled_players(spark, root), "user_id", "is_churned", seed, test_share)


STRATIFIED_FOLDS_SQL = _RANKED_SQL + "SELECT user_id, is_churned, CAST(rk % 3 AS INTEGER) AS fold FROM r"


def stratified_folds(spark: SparkSession, root: str, seed=SEED, k: int = 3) -> DataFrame:
    """Labelled players in k folds whose class sizes differ by at most one."""
    return S.stratified_folds(_labelled_players(spark, root), "user_id", "is_churned", seed, k)


PERMUTED = ["level", "donate_total"]

PERMUTE_COLUMNS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, is_churned, level, donate_total FROM churn_sample WHERE is_churned IS NOT NULL),
t AS (SELECT *, row_number() OVER (ORDER BY {_hash_sql(f"{SEED}:target")}, user_id) AS rk FROM p),
s1 AS (SELECT level AS v, row_number() OVER (ORDER BY {_hash_sql(f"{SEED}:source:level")}, user_id) AS rk FROM p),
s2 AS (SELECT donate_total AS v, row_number() OVER (ORDER BY {_hash_sql(f"{SEED}:source:donate_total")}, user_id) AS rk FROM p)
SELECT 'level' AS variant, t.user_id, t.is_churned, s1.v AS level, t.donate_total FROM t JOIN s1 USING (rk)
UNION ALL
SELECT 'donate_total', t.user_id, t.is_churned, t.level, s2.v FROM t JOIN s2 USING (rk)
"""


def permute_columns(spark: SparkSession, root: str, seed=SEED, pre_shuffle: bool = False) -> DataFrame:
    """One copy of the labelled rows per feature, that feature shuffled across rows."""
    s = Tables(spark, root).churn_sample.filter(F.col("is_churned").isNotNull())
    rows = s.select("user_id", "is_churned", "level", "donate_total").distinct()
    return S.permute_columns(rows, "user_id", PERMUTED, seed, pre_shuffle=pre_shuffle)


def oversampled_train(spark: SparkSession, root: str, drop_less: bool = False, seed=SEED):
    """(matrix, train rows as vectors, SMOTE output) for the train part of the split."""
    m = build_matrix(spark, root, drop_less=drop_less)
    train = m.split(seed).filter(F.col("split") == "train")
    vec = m.vectors(train)
    return m, vec, smote(vec, seed=seed)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Train rows of the scaled matrix plus synthetic churned rows up to 0.3 of the retained."""
    return oversampled_train(spark, root, drop_less=False)[2]


def class_rebalance_check(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and shares of the train rows before and after oversampling."""
    _, before, after = oversampled_train(spark, root, drop_less=False)

    def counts(df, stage):
        c = df.groupBy("is_churned").agg(F.count(F.lit(1)).alias("rows"))
        return c.select(F.lit(stage).alias("stage"), "is_churned", "rows")

    both = counts(before, "before").unionByName(counts(after, "after"))
    totals = both.groupBy("stage").agg(F.sum("rows").alias("_t"))
    return (both.join(totals, "stage")
                .select("stage", "is_churned", "rows", (F.col("rows") / F.col("_t")).alias("share")))
