"""Warehouse staging: parameterised SQL, typed tables written in overwrite mode, audits, and a
resumable staged load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import write_csv


def _literal(value):
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    if isinstance(value, str) and len(value) == 10 and value[4] == "-" and value[7] == "-":
        return F.lit(dt.date.fromisoformat(value))
    return F.lit(value)


def run_template(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run SQL with ``{name}`` table placeholders and ``:name`` parameters bound as literals.

    ISO date strings bind as dates and lists as arrays; nothing is pasted into the text.
    """
    return spark.sql(sql, args={k: _literal(v) for k, v in params.items()}, **(tables or {}))


def stage_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a stage as Parquet (overwrite by default, so a retry never loads rows twice) and
    return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def audit_rows(df: DataFrame, name: str, key: str = "user_id") -> DataFrame:
    """(table_name, row_count, players): all rows, and exact distinct non-null player ids."""
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(key).alias("players"))


StageBuilder = Callable[[Callable[[str], DataFrame]], DataFrame]


def standard_stages(sample: Callable[[], DataFrame], profiles: StageBuilder, tables) -> list[tuple[str, StageBuilder]]:
    """The game's stages in order: cohort, profiles, then the daily logs of cohort players."""
    from ..operators import daily

    def members(df, staged):
        return df.join(staged("sample").select("user_id").distinct(), "user_id", "left_semi")

    return [
        ("sample", lambda staged: sample()),
        ("profiles", profiles),
        ("payments", lambda staged: members(daily.daily_payments(tables.payment_days), staged)),
        ("reports", lambda staged: members(tables.daily_reports.dropDuplicates(), staged)),
        ("abusers", lambda staged: members(tables.daily_abusers.dropDuplicates(), staged)),
        ("logins", lambda staged: members(tables.daily_logins.dropDuplicates(), staged)),
        ("shop", lambda staged: members(tables.daily_shop.dropDuplicates(), staged)),
        ("sessions", lambda staged: members(daily.daily_match_stats(tables.match_results), staged)),
    ]


def staged_load(spark: SparkSession, stages: list[tuple[str, StageBuilder]], out_dir: str,
                start_with: str | None = None, export_csv: bool = False) -> DataFrame:
    """Build each stage in order as a table under ``out_dir``, audit it and optionally export it.

    Stages before ``start_with`` are not rebuilt; later stages read them from ``out_dir``.  Each
    stage overwrites its table, so rerunning or resuming never holds rows twice.  Returns one
    audit row per stage run: (stage, row_count, players).
    """
    names = [n for n, _ in stages]
    if start_with is not None and start_with not in names:
        raise ValueError(f"unknown stage {start_with!r}; stages are {names}")
    first = names.index(start_with) if start_with else 0

    def staged(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/tables/{name}")

    audits = []
    for i, (name, build) in enumerate(stages):
        if i < first:
            continue
        table = stage_table(build(staged), f"{out_dir}/tables/{name}")
        if export_csv:
            write_csv(table, f"{out_dir}/csv/{name}")
        audits.append(audit_rows(table, name).withColumnRenamed("table_name", "stage").collect()[0])
    schema = "stage string, row_count bigint, players bigint"
    return spark.createDataFrame([tuple(r) for r in audits], schema) if audits else spark.createDataFrame([], schema)

