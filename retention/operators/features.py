"""Per-user look-back features from sparse daily logs.

A cohort row carries an anchor day.  Each log row of a cohort member gets a day offset
(the anchor day is 1), and each metric is averaged per user over inclusive offset ranges
(intervals), plus ``_less`` (after the anchor, offset below the first interval) and ``_more``
(before the last interval).  Means run over the rows present, not over calendar days.

All metrics of all sources go through one union and are sent to their user once: each log is
scanned once, whatever the number of sources and intervals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_offset
from ..functions.numbers import plain_decimal


def weekly_intervals(days: int = 7, count: int = 4) -> list[tuple[int, int]]:
    """Consecutive inclusive ranges ``(1, days), (days + 1, 2 days), ...``."""
    return [(start + 1, start + days) for start in range(0, days * count, days)]


def intervals_from_span(period_days: int, n: int = 4) -> list[tuple[int, int]]:
    """Automatic intervals: ``w = P // n``; ranges ``(s, s + w)`` for s = 1, w + 2, ... while s - 1 < w n.

    Each range is ``w + 1`` days wide, so there can be fewer than ``n`` of them.
    """
    w = period_days // n
    out, start = [], 1
    while start - 1 < w * n:
        out.append((start, start + w))
        start += w + 1
    if not out:
        raise ValueError(f"no intervals fit a period of {period_days} days split {n} ways")
    return out


def auto_intervals(sample: DataFrame, n: int = 4, anchor_col: str = "login_last_dt",
                   period_days: int | None = None) -> list[tuple[int, int]]:
    """Intervals from the span of anchor days (one small aggregate), or from a given period."""
    if period_days is None:
        row = sample.agg(F.datediff(F.max(anchor_col), F.min(anchor_col)).alias("span")).first()
        if row is None or row["span"] is None:
            raise ValueError("no anchor days to derive intervals from")
        period_days = int(row["span"]) + 1
    return intervals_from_span(period_days, n)


@dataclass(frozen=True)
class Source:
    """A dynamic source: a log with a day column and the metrics to average."""

    name: str
    frame: DataFrame
    metrics: tuple[str, ...]
    cast: dict | None = None  # optional per-metric Column builders applied before averaging
    unique: bool = False  # one row per user and day already, so there are no copies to look for


def bucket_conditions(offset: Column, intervals, add_less: bool, add_more: bool):
    out = []
    if add_less:
        out.append(("less", offset < intervals[0][0]))
    for i, (lo, hi) in enumerate(intervals, start=1):
        out.append((str(i), offset.between(lo, hi)))
    if add_more:
        out.append(("more", offset > intervals[-1][1]))
    return out


def interval_column_names(metric: str, intervals, add_less: bool = True, add_more: bool = True) -> list[str]:
    names = ["less"] if add_less else []
    names += [str(i) for i in range(1, len(intervals) + 1)]
    names += ["more"] if add_more else []
    return [f"{metric}_{n}" for n in names]


def interval_means(sources: list[Source], anchors: DataFrame, intervals, add_less: bool = True,
                   add_more: bool = True, key: str = "user_id", day_col: str = "log_dt",
                   anchor_col: str = "login_last_dt", dedupe: bool = True, per: tuple = ()) -> DataFrame:
    """One row per user with at least one log row: ``<metric>_<less|1..n|more>`` means.

    ``anchors`` has one row per user (key, anchor), or per user and the columns ``per``.  Rows of users
    outside it drop out in the inner join.  With ``dedupe`` an exact repeated log row counts once.

    Plan: copies collapse within each source before its first exchange, which spreads a user's rows over all
    tasks, however many copies the logs hold.  What is left of all sources, a day and a few numbers a row, is
    stacked and sent to its user once.  There it meets the anchors and is reduced per user and source, then per
    user: no task sends or holds the means of all sources for every log row.
    """
    all_metrics = [m for s in sources for m in s.metrics]
    if len(set(all_metrics)) != len(all_metrics):
        raise ValueError("metric names must be unique across sources")
    places = range(max(len(s.metrics) for s in sources))
    parts = []
    for i, src in enumerate(sources):
        types = dict(src.frame.dtypes)
        values = []
        for m in src.metrics:
            # Text metrics: the number their trimmed text spells, else NULL.
            expr = (src.cast or {}).get(m) or (plain_decimal if types[m] == "string" else None)
            values.append((expr(F.col(m)) if expr else F.col(m)).cast("double"))
        values += [F.lit(None).cast("double")] * (len(places) - len(values))
        log = src.frame.dropDuplicates() if dedupe and not src.unique else src.frame
        parts.append(log.select(key, day_col, F.lit(i).alias("_src"), *[v.alias(f"_value{j}") for j, v in enumerate(values)]))
    # The few anchors are looked up in memory, so the many log rows need no sorting.
    days = anchors.select(key, *per, anchor_col).hint("shuffle_hash")
    rows = reduce(DataFrame.unionByName, parts).repartition(key).join(days, key, "inner")
    buckets = bucket_conditions(day_offset(anchor_col, day_col), intervals, add_less, add_more)
    means = rows.groupBy(key, *per, "_src").agg(*[
        F.avg(F.when(cond, F.col(f"_value{j}"))).alias(f"_mean{j}_{name}") for j in places for name, cond in buckets])
    return means.groupBy(key, *per).agg(*[
        F.max(F.when(F.col("_src") == i, F.col(f"_mean{j}_{name}"))).alias(f"{m}_{name}")
        for i, src in enumerate(sources) for j, m in enumerate(src.metrics) for name, _ in buckets])


def first_anchor(sample: DataFrame, key: str = "user_id", anchor_col: str = "login_last_dt") -> DataFrame:
    """One anchor per user: the earliest, matching the row ``dedupe_by_key`` keeps when the
    anchor leads its order.  A hash aggregate with a primitive buffer."""
    return sample.groupBy(key).agg(F.min(anchor_col).alias(anchor_col))


def dedupe_by_key(df: DataFrame, key: str = "user_id", order: list[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first over ``order`` (default: all other columns in
    schema order), ascending with NULLs first.  Whole rows are kept, never mixed.

    Written as ``min(struct(...))`` so it is a plain aggregate with a map-side partial step:
    a key holding a third of all rows still reduces in parallel.
    """
    order = order or [c for c in df.columns if c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key])


def feature_dataset(sample: DataFrame, statics: list[DataFrame], dynamics: list[Source], intervals,
                    add_less: bool = True, add_more: bool = True, key: str = "user_id",
                    anchor_col: str = "login_last_dt",
                    base_columns=("is_churned", "level", "donate_total"), only: Column | None = None) -> DataFrame:
    """The wide dataset: cohort base columns, static attributes, look-back means.

    With ``only``, a condition on the anchor and base columns, the work is done for the players that fulfil it alone.

    Column order: key, base columns, static sources in the given order and their schema order,
    then each dynamic source's metrics, each as ``_less, _1.._n, _more``.
    """
    base_cols = [c for c in base_columns if c in sample.columns]
    cohort = dedupe_by_key(sample.select(key, anchor_col, *base_cols), key)
    if only is not None:
        cohort = cohort.filter(only)
    out = cohort
    static_cols = []
    for st in statics:
        one = dedupe_by_key(st, key)
        static_cols += [c for c in one.columns if c != key]
        out = out.join(one, key, "left")
    anchors = first_anchor(sample, key, anchor_col)
    if only is not None:
        anchors = anchors.join(cohort.select(key), key, "left_semi")
    means = interval_means(dynamics, anchors, intervals, add_less, add_more, key=key, anchor_col=anchor_col)
    out = out.join(means, key, "left")
    metric_cols = [c for s in dynamics for m in s.metrics for c in interval_column_names(m, intervals, add_less, add_more)]
    return out.select(key, *base_cols, *static_cols, *metric_cols)
