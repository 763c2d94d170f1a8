"""Source folders: a cohort file plus any number of static and dynamic sources.

A source is a file or a folder of parts named ``<source>[.<ext>]``.  A source with a
``log_dt`` column is dynamic (a daily log whose other columns are metrics); any other source
is static (per-player attributes).  Only the folder listing and the schemas are read here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import Source, feature_dataset, weekly_intervals
from ..session import folder_names, path_exists
from .csv import infer_schema, read_csv


@dataclass
class Found:
    name: str
    path: str
    kind: str
    metrics: list[str]


def _list(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, folder):
        raise FileNotFoundError(folder)
    return folder_names(spark, folder)


def _read(spark: SparkSession, path: str) -> DataFrame:
    if _is_csv(path):
        return read_csv(spark, path, infer_schema(spark, path))
    return spark.read.parquet(path)


def _is_csv(path: str) -> bool:
    return ".csv" in path.rsplit("/", 1)[-1]


def _columns(spark: SparkSession, path: str) -> list[str]:
    if _is_csv(path):
        return spark.read.option("sep", ";").option("header", True).csv(path).columns
    return spark.read.parquet(path).columns


def discover(spark: SparkSession, folder: str, sample: str = "sample", key: str = "user_id",
             day: str = "log_dt") -> tuple[Found, list[Found]]:
    """(cohort source, other sources in name order); fails when the cohort file is missing or two
    files have the same name but for their extension."""
    names = _list(spark, folder)
    entries = {n.split(".")[0]: f"{folder.rstrip('/')}/{n}" for n in names}
    if len(entries) < len(names):
        raise ValueError(f"several files of {folder} name the same source: {names}")
    if sample not in entries:
        raise FileNotFoundError(f"cohort source {sample!r} not found in {folder}")
    found = []
    for name, path in sorted(entries.items()):
        cols = _columns(spark, path)
        kind = "dynamic" if day in cols else "static"
        found.append(Found(name, path, kind, [c for c in cols if c not in (key, day)]))
    cohort = next(f for f in found if f.name == sample)
    return cohort, [f for f in found if f.name != sample]


def discovery_table(spark: SparkSession, folder: str, sample: str = "sample") -> DataFrame:
    """(source, kind, metrics) for every source of the folder but the cohort."""
    _, others = discover(spark, folder, sample)
    return spark.createDataFrame([(f.name, f.kind, f.metrics) for f in others],
                                 "source string, kind string, metrics array<string>")


def extract_folder(spark: SparkSession, folder: str, intervals=None, sample: str = "sample") -> DataFrame:
    """The wide dataset of a source folder: static sources joined, every metric of every dynamic
    source averaged over the look-back intervals.  A new file adds features, no code change."""
    cohort, others = discover(spark, folder, sample)
    statics = [_read(spark, f.path) for f in others if f.kind == "static"]
    dynamics = [Source(f.name, _read(spark, f.path), tuple(f.metrics)) for f in others if f.kind == "dynamic"]
    return feature_dataset(_read(spark, cohort.path), statics, dynamics, intervals or weekly_intervals())
