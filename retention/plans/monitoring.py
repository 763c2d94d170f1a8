"""Checks around scoring: whether the players to score look like those the model learned from, whether they left, and
whether features stay important over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import models as M
from ..operators.features import first_anchor
from ..operators.selection import accuracy, permutation_importance
from ..operators.smote import smote
from ..operators.stats import distribution_gaps
from ..session import checkpoint, job_dir
from ..sources.tables import read_table
from .cleaning import labelled
from .features import wide_dataset
from .matrix import build_matrix
from .models import churn_scoring, fit_bundle, save_bundle
from .presets import CHURN_WINDOW, SEED


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, the share of missing values among labelled players and among players to score, and how far the
    two distributions lie apart (0 equal, 1 disjoint)."""
    return drift(checkpoint(wide_dataset(spark, root)))


def drift(wide: DataFrame) -> DataFrame:
    """``feature_drift`` of a wide dataset; rows without a label are the players to score.

    Numbers: the largest gap between the cumulative shares.  Text: half the summed differences of each value's share.
    The distance is NULL where a side has no value, a missing share where a side has no rows.
    """
    names = [c for c in wide.columns if c not in ("user_id", "is_churned")]
    text = [c for c in names if isinstance(wide.schema[c].dataType, T.StringType)]
    numbers = [c for c in names if c not in text]

    def long(columns: list[str], kind: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("name"), F.col(c).cast(kind).alias("value")) for c in columns]
        every = F.array(*cells) if cells else F.lit(None).cast(f"array<struct<name: string, value: {kind}>>")
        return wide.select(F.col("is_churned").isNotNull().alias("side"), F.inline(every))

    missing = {side: F.avg(F.when(F.col("side") == flag, F.col("value").isNull().cast("int"))).alias(side)
               for side, flag in (("labelled_missing", True), ("scoring_missing", False))}
    shares = long(text, "string").unionByName(long(numbers, "string")).groupBy("name").agg(*missing.values())
    counts = (long(text, "string").filter(F.col("value").isNotNull()).groupBy("name", "value")
              .agg(F.count_if("side").alias("a"), F.count_if(~F.col("side")).alias("b")))
    totals = counts.groupBy("name").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    gap = F.sum(F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))) / 2
    gaps = counts.join(totals, "name").groupBy("name").agg(gap.alias("gap")).unionByName(
        distribution_gaps(long(numbers, "double")))
    return shares.join(gaps, "name", "left").select(F.col("name").alias("feature"), *missing, F.col("gap").alias("distance"))


def scored_player_outcomes(spark: SparkSession, root: str, logs_end: str = "2019-11-30", days: int = 30,
                           least_f1: float = 0.4) -> DataFrame:
    """Compare the saved model's scores with what the players did next; fails when no model was fitted."""
    return outcomes(read_table(spark, root, "churn_sample"), read_table(spark, root, "daily_logins"),
                    churn_scoring(spark, root), logs_end, days, least_f1)


def outcomes(sample: DataFrame, logins: DataFrame, scores: DataFrame, logs_end: str = "2019-11-30", days: int = 30,
             least_f1: float = 0.4) -> DataFrame:
    """One row of counts and rates over the scored players whose next ``days`` days lie within the logs.

    A player churned without any login in these days.  A rate without a base is 0; the model is accepted when its F1
    exceeds ``least_f1``.
    """
    players = (sample.filter(F.col("is_churned").isNull() & (F.col("login_last_dt") <= F.date_sub(F.lit(logs_end).cast("date"), days)))
               .groupBy("user_id").agg(F.min("login_last_dt").alias("last")))
    seen = logins.select("user_id", "log_dt").distinct()
    back = (players.join(seen, "user_id").filter(F.datediff("log_dt", "last").between(1, days))
            .select("user_id", F.lit(True).alias("back")).distinct())
    flagged = scores.filter("is_churned = 1").select("user_id", F.lit(True).alias("flag")).distinct()
    churned, flag = F.col("back").isNull(), F.col("flag").isNotNull()
    counts = players.join(back, "user_id", "left").join(flagged, "user_id", "left").agg(
        F.count("*").alias("players"), F.count_if(churned).alias("churned"), F.count_if(flag).alias("flagged"),
        F.count_if(churned & flag).alias("hits"))

    def rate(part: str, base: str):
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(base)), F.lit(0.0))

    # The harmonic mean of hits / flagged and hits / churned.
    f1 = F.coalesce(F.try_divide(2.0 * F.col("hits"), F.col("flagged") + F.col("churned")), F.lit(0.0))
    return counts.select("*", rate("hits", "flagged").alias("precision"), rate("hits", "churned").alias("recall"),
                         f1.alias("f1"), (f1 > least_f1).alias("accepted"))


def importance_by_anchor_week(spark: SparkSession, root: str, repeats: int = 5, seed=SEED) -> DataFrame:
    """How much each feature matters for the players of every anchor week, by a model that never saw that week.

    The model fitted on all labelled players is saved beside the result, for use once the features prove stable.
    """
    matrix = build_matrix(spark, root)
    week = F.floor(F.datediff("login_last_dt", F.lit(CHURN_WINDOW[0]).cast("date")) / 7).cast("int")
    weeks = first_anchor(read_table(spark, root, "churn_sample")).select(
        "user_id", F.date_add(F.lit(CHURN_WINDOW[0]).cast("date"), week * 7).alias("week_start"))
    players = matrix.vectors(matrix.labelled()).join(weeks.filter("week_start is not null"), "user_id")
    result = weekly_importance(players, matrix.features, repeats, seed)
    final = fit_bundle(matrix.preparer, matrix.bounds, matrix.features,
                       labelled(matrix.preparer.transform(matrix.wide)), seed)
    save_bundle(spark, final, matrix.features, job_dir(spark, root, "importance_by_anchor_week"))
    return result


def weekly_importance(players: DataFrame, names: list[str], repeats: int = 5, seed=SEED,
                      params: dict | None = None) -> DataFrame:
    """One row per week and feature of ``players(user_id, is_churned, features, week_start)``.

    Each week is held out once: boosted trees learn from the oversampled players of all other weeks, and each feature
    is shuffled among the week's own players.  Needs players of two weeks or more.
    """
    players = checkpoint(players)
    sizes = sorted(map(tuple, players.groupBy("week_start").count().collect()))
    if len(sizes) == 1:
        raise ValueError("all players have one anchor week, so no other week is left to learn from")

    def held_out(size: tuple) -> list[tuple]:
        start, count = size
        week = F.col("week_start") == F.lit(start)
        model = M.fit("boosted", checkpoint(smote(players.filter(~week).drop("week_start"), seed=seed, row_id="row_id")), params)
        held = players.filter(week).withColumn("row_id", F.col("user_id"))
        base = M.churn_probability(model.transform(M.to_ml(held))).agg(accuracy()).first()[0]
        return [(start, name, count, base, mean, std)
                for name, mean, std, _ in permutation_importance(model, held, names, repeats, seed)]

    rows = [row for week in M.parallel_map(held_out, sizes) for row in week]
    return players.sparkSession.createDataFrame(
        rows, "week_start date, feature string, players long, base_score double, importance double, importance_std double")
