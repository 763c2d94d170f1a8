"""Labelled cohorts and static profiles from warehouse tables.

Churned players logged in for the last time inside the churn window; their anchor is that day.
Retained players were active well before and well after it; their anchor is a seeded draw
inside the window.  Every other account is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, compact_date, age_years, date_lit, ts_lit
from ..functions.hashing import seeded_uniform
from ..functions.numbers import strip_space
from .daily import daily_max_level

GAME_PROJECT = 1234          # the game's project id in the accounts table
PAYMENT_CHANNELS = (10, 20, 30)  # payment channels counted as the game's spend


def churn_candidates(accounts: DataFrame, start, end, seed: int = 42, project_id: int = GAME_PROJECT,
                     guard_days: int = 30) -> DataFrame:
    """(user_id, is_churned, login_last_dt) for churned and retained accounts of one project.

    Churned: last login in ``[start, end)``.  Retained: first login strictly before
    ``start - guard`` and last login strictly after ``end + guard``; anchor
    ``start + round((days - 1) * u)`` with ``u`` a seeded per-player draw.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days
    acc = accounts.filter(F.col("project_id") == project_id)
    churned = (acc.filter((F.col("login_last_ts") >= ts_lit(start)) & (F.col("login_last_ts") < ts_lit(end)))
                  .select("user_id", F.lit(1).alias("is_churned"),
                          F.to_date("login_last_ts").alias("login_last_dt")))
    shift = F.round(F.lit(days - 1) * seeded_uniform(seed, "user_id")).cast("int")
    retained = (acc.filter((F.col("login_first_ts") < ts_lit(start - dt.timedelta(days=guard_days)))
                           & (F.col("login_last_ts") > ts_lit(end + dt.timedelta(days=guard_days))))
                   .select("user_id", F.lit(0).alias("is_churned"),
                           F.date_add(date_lit(start), shift).alias("login_last_dt")))
    return churned.unionByName(retained)


def level_on_anchor(candidates: DataFrame, level_snaps: DataFrame) -> DataFrame:
    """Highest level read on exactly the anchor day; players without a reading drop out.

    The snapshots are semi-joined to the (user, anchor day) pairs before aggregating, so only
    one day per player is reduced.
    """
    pairs = candidates.select("user_id", F.col("login_last_dt").alias("snap_dt"))
    snaps = level_snaps.join(pairs, ["user_id", "snap_dt"], "left_semi")
    return daily_max_level(snaps).select("user_id", F.col("snap_dt").alias("login_last_dt"), "level")


def spend_to_anchor(cohort: DataFrame, payment_days: DataFrame, channels=PAYMENT_CHANNELS,
                    end=None, payers_only: bool = False) -> DataFrame:
    """(user_id, donate_total): payments of the channels up to and including the anchor day.

    An exact repeated payment row counts once, NULL amounts are skipped, refunds count.  With
    ``payers_only`` players without a payment row drop out, otherwise they get 0.  ``end``
    additionally bounds the days (exclusive).
    """
    anchors = cohort.select("user_id", "login_last_dt").distinct()
    pay = payment_days.filter(F.col("project_id").isin(list(channels)))
    if end is not None:
        pay = pay.filter(F.col("log_dt") < date_lit(end))
    pay = pay.dropDuplicates().join(anchors, "user_id").filter(F.col("log_dt") <= F.col("login_last_dt"))
    totals = pay.groupBy("user_id").agg(F.coalesce(F.sum("pay_amt"), F.lit(0.0)).alias("donate_total"))
    if payers_only:
        return totals
    return (anchors.select("user_id").distinct().join(totals, "user_id", "left")
                   .select("user_id", F.coalesce("donate_total", F.lit(0.0)).alias("donate_total")))


def labelled_cohort(accounts: DataFrame, level_snaps: DataFrame, payment_days: DataFrame, start, end,
                    seed: int = 42, min_level: int = 1, max_level: int = 100,
                    project_id: int = GAME_PROJECT, channels=PAYMENT_CHANNELS,
                    payers_only: bool = True) -> DataFrame:
    """Candidates with their level on the anchor day (within bounds) and spend up to it."""
    cand = churn_candidates(accounts, start, end, seed, project_id)
    levels = level_on_anchor(cand, level_snaps).filter(F.col("level").between(min_level, max_level))
    with_level = cand.join(levels, ["user_id", "login_last_dt"], "inner")
    spend = spend_to_anchor(with_level, payment_days, channels, end=end, payers_only=payers_only)
    return (with_level.join(spend, "user_id", "inner")
                      .select("user_id", "is_churned", "login_last_dt", "level", "donate_total"))


def latest_records(records: DataFrame, key: str = "csaid", order: str = "created") -> DataFrame:
    """Each key's rows with the greatest ``order`` value; all tied records kept, exact copies once.

    Written as a dedupe, max-per-key and a semi-join on (key, value) instead of a window ranked
    per key: both aggregates are partial (copies collapse map-side) and the join spreads a hot
    key's rows over many partitions.
    """
    unique = records.distinct()
    newest = unique.groupBy(key).agg(F.max(order).alias(order))
    return unique.join(newest, [key, order], "left_semi").select(*records.columns)


def cohort_profiles(sample: DataFrame, accounts: DataFrame, soc_records: DataFrame, as_of,
                    project_id: int = GAME_PROJECT) -> DataFrame:
    """Static profiles of cohort players: latest personal record, age, milestone gaps, flags."""
    players = sample.select("user_id").distinct()
    acc = accounts.filter(F.col("project_id") == project_id).join(players, "user_id", "left_semi")
    recs = soc_records.join(acc.select(F.col("user_id").alias("csaid")), "csaid", "left_semi")
    latest = latest_records(recs).withColumnRenamed("csaid", "user_id")
    joined = acc.join(latest, "user_id", "left")
    birth = compact_date("swa_dob")
    out = joined.select(
        "user_id",
        age_years(birth, as_of).alias("age"),
        F.col("swa_gender").alias("gender"),
        "reg_country_name",
        F.coalesce(F.datediff(F.to_date("login_first_ts"), F.to_date("register_ts")), F.lit(-1)).alias("days_between_reg_fl"),
        F.coalesce(F.datediff(F.to_date("donate_first_ts"), F.to_date("login_first_ts")), F.lit(-1)).alias("days_between_fl_df"),
        F.col("return_ts").isNotNull().cast("int").alias("has_return_date"),
        F.when(F.col("swa_phone") == "", 0).otherwise(1).alias("has_phone_number"),
    )
    return out.distinct()


def country_name(column: str) -> F.Column:
    """A country without surrounding white space and in lower case; NULL if nothing is left."""
    name = F.lower(strip_space(column))
    return F.when(name != "", name)


def account_milestones(accounts: DataFrame, project_id: int = GAME_PROJECT) -> DataFrame:
    """Milestone gaps, return flag and a normalised country for every account of the project."""
    return (accounts.filter(F.col("project_id") == project_id)
                    .select("user_id",
                            F.datediff(F.to_date("login_first_ts"), F.to_date("register_ts")).alias("days_between_reg_fl"),
                            F.coalesce(F.datediff(F.to_date("donate_first_ts"), F.to_date("login_first_ts")), F.lit(-1)).alias("days_between_fl_df"),
                            F.col("return_ts").isNotNull().cast("int").alias("has_return_date"),
                            country_name("reg_country_name").alias("country")))


def parse_birth_dates(soc_records: DataFrame, as_of) -> DataFrame:
    """Strict ``yyyyMMdd`` birth dates, age at ``as_of`` and a validity flag, per record."""
    birth = compact_date("swa_dob")
    return soc_records.select("csaid", "created", birth.alias("birth_date"),
                              age_years(birth, as_of).alias("age"),
                              birth.isNotNull().alias("dob_valid"))
