"""File sinks: the ';' gzip CSV round trip of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.csv import read_csv, write_csv
from ..sources.tables import read_table

CSV_WRITE_ROUNDTRIP_SQL = "SELECT * FROM churn_sample"


def csv_write_roundtrip(spark: SparkSession, root: str, table: str = "churn_sample") -> DataFrame:
    """Write a table as ';' gzip CSV with a header (replacing the target) and read it back with
    the table's schema: the same rows, repeated rows kept, NULLs as NULL."""
    df = read_table(spark, root, table)
    out = f"{job_dir(spark, root, 'csv_write_roundtrip')}/{table}"
    write_csv(df, out)
    return read_csv(spark, out, df.schema)
