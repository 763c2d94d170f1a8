"""Column statistics that cleaning, binning and selection learn from data.

Only statistics reach the driver.  Every function batches all requested columns into as few
aggregate passes as it can: one job for any number of medians, one for any number of modes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import col_of


SLOTS_PER_OCTAVE = 32
SLOTS_PER_PASS = 128
ROWS_TO_TELL_APART = 200_000


def _scale_slot(value: Column) -> Column:
    """A whole number that grows with the value: 32 steps each time its size doubles, from the smallest double up.

    Infinite values and NaN, which Spark orders last, have slots of their own.
    """
    size = F.least(F.log2(F.abs(value)) + 1100, F.lit(3000.0))
    return (F.when(F.isnan(value), F.lit(4000 * SLOTS_PER_OCTAVE)).when(value == 0, F.lit(0))
            .otherwise(F.floor(F.signum(value) * size * SLOTS_PER_OCTAVE)).cast("int"))


def exact_quantiles_long(long: DataFrame, levels: dict[str, list[float]],
                         weight: str | None = None) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of every column of a long (name, value[, weight]) frame, by radix selection.

    The first pass counts values by their order of magnitude, each later one by equal parts of the slots that hold a
    wanted rank, floor(h) or floor(h) + 1 with h = (n - 1) q, until such a slot holds a single value or few rows are left,
    which the last pass counts value by value. Nothing is sorted; a frequent value is reduced to one row before any
    shuffle; and the driver gets slot counts, whose number depends on the columns and levels but not on the rows.
    """
    spark = long.sparkSession
    rows = long.filter(F.col("value").isNotNull()).select(
        F.col("name").alias("part"), "value", (F.col(weight) if weight else F.lit(1)).cast("long").alias("n"),
        _scale_slot(F.col("value")).alias("slot"))
    wanted: dict = {name: None for name in levels}   # ranks to find in each part of the values
    at, found, slot = {}, {}, "slot"
    while wanted:
        counted = rows.groupBy("part", slot).agg(F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                 F.first("slot").alias("place"))
        slots = counted.select("part", "lo", "hi", "n", "place").toArrow().sort_by([("part", "ascending"), ("lo", "ascending")])
        parts, lo, hi, n, place = (c.to_numpy() for c in slots.columns)
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
        ends = np.cumsum(n)
        following, splits, left = {}, [], 0
        for start, stop in zip(starts, [*starts[1:], len(parts)], strict=True):
            part, before = parts[start], int(ends[start] - n[start])
            if part not in wanted:
                continue
            if wanted[part] is None:
                last = int(ends[stop - 1]) - before - 1
                for q in levels[part]:
                    at[part, float(q)] = (int(last * q), min(int(last * q) + 1, last), last * q - int(last * q))
                wanted[part] = {k: (part, k) for q in levels[part] for k in at[part, float(q)][:2]}
            for rank, target in wanted[part].items():
                i = start + int(ends[start:stop].searchsorted(before + rank, side="right"))
                if lo[i] < hi[i]:
                    key = (part, int(place[i]))
                    if key not in following:
                        following[key] = {}
                        left += int(n[i])
                        splits.append((part if isinstance(part, str) else int(part), key[1], len(splits), float(lo[i]), float(hi[i])))
                    following[key][before + rank - int(ends[i] - n[i])] = target
                else:
                    found[target] = float(lo[i])
        wanted = {number: following[part, slot] for part, slot, number, _, _ in splits}
        if wanted:
            kind = rows.schema["part"].dataType.simpleString()
            # One row for each wanted rank at most.
            split = F.broadcast(spark.createDataFrame(splits, f"part {kind}, slot int, number int, lo double, hi double"))
            # Halves keep the width of a slot finite.
            share = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
            rows = rows.join(split, ["part", "slot"]).select(F.col("number").alias("part"), "value", "n", F.least(
                F.floor(share * SLOTS_PER_PASS), F.lit(SLOTS_PER_PASS - 1)).cast("int").alias("slot"))
            slot = "value" if left <= ROWS_TO_TELL_APART else "slot"
    out = {(name, float(q)): None for name, qs in levels.items() for q in qs}
    for (name, q), (low, high, part) in at.items():
        x0, x1 = found[name, low], found[name, high]
        out[(name, q)] = x0 + part * (x1 - x0) if part and x0 != x1 else x0
    return out


def quantiles(df: DataFrame, specs: dict[str, tuple], relative_error: float | None = None) -> dict[str, float | None]:
    """Exact quantiles with linear interpolation at ``(n - 1) q`` (NULLs skipped).

    ``specs`` maps a result name to ``(column or expression, q)``.  With ``relative_error``
    the Greenwald-Khanna sketch is used instead.
    """
    if not specs:
        return {}
    if relative_error:
        row = df.agg(*[F.percentile_approx(col_of(c).cast("double"), float(q), int(1 / relative_error)).alias(k)
                       for k, (c, q) in specs.items()]).first()
        return {k: (None if row[k] is None else float(row[k])) for k in specs}
    exprs, levels, index = {}, {}, {}
    for k, (c, q) in specs.items():
        key = str(col_of(c))
        if key not in exprs:
            exprs[key] = (f"e{len(exprs)}", col_of(c).cast("double"))
        name = exprs[key][0]
        levels.setdefault(name, []).append(float(q))
        index[k] = (name, float(q))
    long = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("name"), e.alias("value")) for n, e in exprs.values()])))
    found = exact_quantiles_long(long, levels)
    return {k: found[index[k]] for k in specs}


def medians(df: DataFrame, cols) -> dict[str, float | None]:
    return quantiles(df, {c: (c, 0.5) for c in cols})


def means(df: DataFrame, cols) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def modes(df: DataFrame, cols) -> dict[str, tuple]:
    """Most frequent non-null value per column, ties to the smallest: {col: (value, count)}.

    Counted as (column, value) groups with map-side partial aggregation, then the best group
    per column is a min over (-count, value): no single task sees all rows of a hot value.
    """
    if not cols:
        return {}
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                         for c in cols])))
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), "value")).alias("b"))
    out = {c: (None, None) for c in cols}
    for r in best.collect():
        out[r["column_name"]] = (r["b"]["value"], -r["b"]["neg"])
    return out


def guarded_corr(a, b) -> Column:
    """Pearson correlation over rows where both are present; NULL when undefined (n < 2 or a
    constant side) instead of a division error."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    a_ = F.when(b.isNotNull(), a)
    b_ = F.when(a.isNotNull(), b)
    # Rounding can leave a constant side a tiny deviation, so constancy is told from its bounds.
    varies = (F.min(a_) < F.max(a_)) & (F.min(b_) < F.max(b_))
    return F.when(varies, F.try_divide(F.covar_samp(a_, b_), F.stddev_samp(a_) * F.stddev_samp(b_)))


def correlations_with(df: DataFrame, target: str, cols) -> dict[str, float | None]:
    """Correlation of each column with one target, in one aggregate."""
    row = df.agg(*[guarded_corr(c, target).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def pairwise_moments(df: DataFrame, cols) -> dict[tuple[int, int], tuple]:
    """Sums over rows where both columns are present, for every pair i < j:
    (n, sum a, sum b, sum a^2, sum b^2, sum ab) of values shifted by the column means.

    Each task folds its rows into k x k numpy matrices (presence masks make the NULL dropping
    pairwise); only k^2 partial rows per task are shuffled and summed.  The shift by a first
    pass of means keeps the sums of squares well conditioned.
    """
    k = len(cols)
    shift = [v if v is not None else 0.0 for v in means(df, cols).values()]

    def fold(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            x0 = np.where(m, x - np.asarray(shift), 0.0)
            mf = m.astype("float64")
            part = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sa, saa, sab = acc
        iu, ju = np.triu_indices(k, 1)
        import pandas as pd
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
                            "sa": sa[iu, ju], "sb": sa[ju, iu], "saa": saa[iu, ju], "sbb": saa[ju, iu],
                            "sab": sab[iu, ju]})

    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = values.mapInPandas(fold, schema)
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    return {(r["i"], r["j"]): (r["n"], r["sa"], r["sb"], r["saa"], r["sbb"], r["sab"]) for r in sums.collect()}


def _corr_from_moments(n, sa, sb, saa, sbb, sab, rel=1e-12):
    if n is None or n < 2:
        return None
    va = saa - sa * sa / n
    vb = sbb - sb * sb / n
    if va <= rel * max(saa, 1e-300) or vb <= rel * max(sbb, 1e-300):
        return None
    return (sab - sa * sb / n) / (va * vb) ** 0.5


def pairwise_correlations(df: DataFrame, cols) -> list[tuple]:
    """(col_a, col_b, n, corr) for every unordered pair in the given order, NULLs dropped
    pairwise; corr is NULL when n < 2 or either side is constant over the shared rows."""
    moments = pairwise_moments(df, cols)
    out = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            n, sa, sb, saa, sbb, sab = moments.get((i, j), (0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
            out.append((cols[i], cols[j], int(n), _corr_from_moments(n, sa, sb, saa, sbb, sab)))
    return out


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [c for c, t in df.dtypes if (t in NUMERIC_TYPES or t.startswith("decimal")) and c not in exclude]


def profile(df: DataFrame) -> list[dict]:
    """Per column in schema order: type, non-null count and, for numbers, mean, sample std, min, quartiles and max."""
    numeric = set(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(c).alias(f"nn{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                     F.max(x).alias(f"max{i}")]
    row = df.agg(*aggs).first()
    quartiles = quantiles(df, {(c, q): (c, q) for c in df.columns if c in numeric for q in (0.25, 0.5, 0.75)})
    types = dict(df.dtypes)
    out = []
    for i, c in enumerate(df.columns):
        rec = {"position": i + 1, "column_name": c, "data_type": types[c], "rows": row["_rows"], "non_null": row[f"nn{i}"]}
        if c in numeric:
            rec.update(mean=row[f"mean{i}"], std=row[f"std{i}"], min=row[f"min{i}"], max=row[f"max{i}"],
                       **{name: quartiles[c, q] for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))})
        out.append(rec)
    return out


def distribution_gaps(long: DataFrame) -> DataFrame:
    """``(name, gap)``: the largest difference, over all values v, between the shares of both sides' values up to v.

    ``long`` has name, value and the boolean side.  Values are counted once per side, sorted over range partitions
    and summed up inside each; totals per partition, a small table, supply what lies before it.  NULL values are
    skipped; the gap is NULL where a side has no value.
    """
    from ..session import checkpoint
    counts = (long.filter(F.col("value").isNotNull()).groupBy("name", "value")
                  .agg(F.count_if("side").alias("a"), F.count_if(~F.col("side")).alias("b")))
    ranged = checkpoint(counts.repartitionByRange("name", "value").withColumn("pid", F.spark_partition_id()))
    whole = Window.partitionBy("name")
    earlier = whole.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("name", "pid").agg(F.sum("a").alias("in_a"), F.sum("b").alias("in_b"))
    parts = parts.select("name", "pid", *[e for s in ("a", "b") for e in (
        F.coalesce(F.sum(f"in_{s}").over(earlier), F.lit(0)).alias(f"before_{s}"), F.sum(f"in_{s}").over(whole).alias(f"all_{s}"))])
    upto = Window.partitionBy("name", "pid").orderBy("value")
    share = [F.try_divide(F.col(f"before_{s}") + F.sum(s).over(upto), F.col(f"all_{s}")) for s in ("a", "b")]
    return (ranged.join(parts, ["name", "pid"]).select("name", F.abs(share[0] - share[1]).alias("gap"))
                  .groupBy("name").agg(F.max("gap").alias("gap")))
