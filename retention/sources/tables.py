"""Reading the named Parquet tables of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the game's warehouse and of the feature-extraction inputs.
WAREHOUSE_TABLES = ["accounts", "level_snaps", "soc_records", "payment_days"]
COHORT_TABLES = ["churn_sample", "player_profiles"]
DAILY_LOGS = ["daily_logins", "daily_reports", "daily_abusers", "daily_shop"]
RAW_EVENTS = ["match_results"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the root folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).daily_logins``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
