"""A live list of players who stay away, kept while their logins arrive in any order.

The streaming state holds every player's distinct login days, so that repeated rows change nothing and its size is
bounded by the calendar. A batch emits the days of the players it touched; the table keeps the newest row of each, and
the absences follow from it when the list is read. So a late login corrects a listed absence by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .newest_rows import MERGE_EVERY, maintain, newest_rows

SCHEMA = "user_id long, days array<date>"


def start_login_days(logins: DataFrame, last_day: str, table: str, checkpoint: str, merge_every: int = MERGE_EVERY,
                     available_now: bool = True) -> StreamingQuery:
    """Start keeping each player's login days up to ``last_day`` from a stream of ``(user_id, log_dt)``."""
    days = logins.where(F.col("user_id").isNotNull() & (F.col("log_dt") <= F.lit(last_day).cast("date")))
    days = days.groupBy("user_id").agg(F.array_sort(F.collect_set("log_dt")).alias("days"))
    return maintain(days, table, checkpoint, ["user_id"], merge_every, available_now)


def read_absences(spark: SparkSession, table: str, last_day: str, away_days: int = 30) -> DataFrame:
    """``(user_id, last_login_dt, returned_dt, days_away)``: one row for each login day that no other one follows within
    ``away_days`` days, if these are over by ``last_day``. Players who have not returned have nulls."""
    at = F.posexplode("days").alias("at", "last_login_dt")
    rows = newest_rows(spark, table, SCHEMA, ["user_id"]).select("user_id", "days", at)
    rows = rows.select("user_id", "last_login_dt", F.get("days", F.col("at") + 1).alias("returned_dt"))
    rows = rows.withColumn("days_away", F.datediff("returned_dt", "last_login_dt"))
    return rows.where((F.coalesce("days_away", F.lit(away_days + 1)) > away_days)
                      & (F.date_add("last_login_dt", away_days) <= F.lit(last_day).cast("date")))
