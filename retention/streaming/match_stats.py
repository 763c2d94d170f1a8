"""The daily match table, maintained continuously from results arriving as a stream.

Plan:

* ``dropDuplicates(result_id, day)`` in the streaming state drops re-sent results however far
  apart the copies arrive (copies share their start time, so the day is part of the key);
* a streaming ``groupBy(day, player)`` keeps complete running aggregates in the state store
  and, in ``update`` mode, emits the full new values of every (day, player) a batch touched;
* ``newest_rows`` keeps the table at the newest row of every (day, player).

The job can stop at any point, also in the middle of a write: no result is lost or counted twice.
Offsets and state live in the checkpoint folder; a table belongs to one checkpoint folder.  No watermark
is set: results are accepted however late they arrive, so dedupe state grows with the number of
results; it lies on disk (``newest_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from .newest_rows import MERGE_EVERY, maintain, newest_rows

KEYS = ["log_dt", "user_id"]
SCHEMA = ("log_dt date, user_id long, avg_min_ping double, kd double, win_rate double, leavings_rate double, "
          "session_player long, matches long")
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def daily_stats_stream(results: DataFrame) -> DataFrame:
    """Streaming per-(day, player) match metrics from a stream of raw results."""
    r = results.select("result_id", "user_id", F.to_date("started_ts").alias("log_dt"), "min_ping_ms", "kills", "deaths",
                       "outcome", "left_early", "seconds_played").dropDuplicates(["result_id", "log_dt"])
    n = F.count(F.lit(1))
    agg = r.groupBy("log_dt", "user_id").agg(
        F.avg(nan_to_null("min_ping_ms")).alias("avg_min_ping"),
        F.try_divide(F.sum("kills").cast("double"), F.sum("deaths").cast("double")).alias("kd"),
        (F.count_if(F.col("outcome") == "win") / n).alias("win_rate"),
        (F.count_if(F.col("left_early")) / n).alias("leavings_rate"),
        F.coalesce(F.sum("seconds_played"), F.lit(0)).cast("long").alias("session_player"),
        n.alias("matches"))
    return agg.select(*COLUMNS)


def start_match_stats(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      merge_every: int = MERGE_EVERY):
    """Start the maintained daily table over a folder of arriving result files.

    With ``available_now`` the query processes what has arrived and stops (run it on a
    schedule); otherwise it keeps running with the default trigger.  Returns the query.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return maintain(daily_stats_stream(reader.parquet(source)), table, checkpoint, KEYS, merge_every, available_now)


def read_match_stats(spark: SparkSession, table: str) -> DataFrame:
    """The daily table: for every (day, player) the row of the last batch that touched it."""
    return newest_rows(spark, table, SCHEMA, KEYS)
