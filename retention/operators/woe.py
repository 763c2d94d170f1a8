"""Weight of evidence (WoE) and information value (IV) against a 0/1 label.

Numeric variables get the most equal-frequency bins (from 20 down to 2) whose event rates are
strictly monotone or all equal; failing that, bins cut at min, median and max.  Categorical
variables get one bin per value.  NULL is its own bin.

Plan, for any number of variables at once:

1. unpivot to (variable, value, label) and reduce to distinct (variable, value) with counts and
   events - a map-side partial aggregate, so a value held by a third of the rows is one row;
2. exact quantiles of the weighted values give every candidate edge of every n;
3. one ``groupBy(variable, n, bin)`` over the distinct values counts every candidate binning;
4. the choice of n per variable reads that small table; WoE and IV are window sums over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .stats import exact_quantiles_long, numeric_columns

MAX_BINS = 20

BIN_COLUMNS = ["VAR_NAME", "CATEGORY", "MIN_VALUE", "MAX_VALUE", "COUNT", "EVENT", "EVENT_RATE", "NONEVENT",
               "NON_EVENT_RATE", "DIST_EVENT", "DIST_NON_EVENT", "WOE", "IV"]


def _levels(max_bins: int) -> list[float]:
    return sorted({i / n for n in range(2, max_bins + 1) for i in range(n + 1)})


def _long(df: DataFrame, label: str, variables, as_text: bool) -> DataFrame:
    cast = "string" if as_text else "double"
    items = [F.struct(F.lit(v).alias("VAR_NAME"), F.col(v).cast(cast).alias("value")) for v in variables]
    return df.select(F.col(label).cast("int").alias("_y"), F.inline(F.array(*items)))


def _distinct_values(long: DataFrame) -> DataFrame:
    return long.groupBy("VAR_NAME", "value").agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_e"))


def _bin_of(value: Column, inner_edges: Column) -> Column:
    """Right-closed bins over sorted inner edges: 1 + number of inner edges below the value."""
    return F.size(F.filter(inner_edges, lambda e: e < value)) + 1


def _strictly_monotone_or_flat(rates: list[float]) -> bool:
    if len(rates) <= 1:
        return True
    diffs = [b - a for a, b in zip(rates, rates[1:])]
    return all(d > 0 for d in diffs) or all(d < 0 for d in diffs) or all(d == 0 for d in diffs)


def _forced_edges(lo: float, md: float, hi: float) -> list[float]:
    edges = [lo, md, hi]
    if len(set(edges)) == 2:
        edges = [1.0, lo - lo / 2, md, hi]
    return sorted(set(edges))


def _finish(bins: DataFrame) -> DataFrame:
    """Rates, shares, WoE (0 where infinite) and IV per variable, from (VAR_NAME, CATEGORY,
    MIN_VALUE, MAX_VALUE, COUNT, EVENT) rows.  The windows run over the bins of one variable."""
    w = Window.partitionBy("VAR_NAME")
    b = (bins.withColumn("NONEVENT", F.col("COUNT") - F.col("EVENT"))
             .withColumn("EVENT_RATE", F.col("EVENT") / F.col("COUNT"))
             .withColumn("NON_EVENT_RATE", F.col("NONEVENT") / F.col("COUNT"))
             .withColumn("DIST_EVENT", F.try_divide(F.col("EVENT").cast("double"), F.sum("EVENT").over(w)))
             .withColumn("DIST_NON_EVENT", F.try_divide(F.col("NONEVENT").cast("double"), F.sum("NONEVENT").over(w))))
    finite = (F.col("DIST_EVENT") > 0) & (F.col("DIST_NON_EVENT") > 0)
    b = b.withColumn("WOE", F.when(finite, F.log(F.col("DIST_EVENT") / F.col("DIST_NON_EVENT"))).otherwise(F.lit(0.0)))
    b = b.withColumn("IV", F.sum((F.col("DIST_EVENT") - F.col("DIST_NON_EVENT")) * F.col("WOE")).over(w))
    return b.select(*[F.col(c).cast(t) for c, t in zip(BIN_COLUMNS, ["string", "string", "double", "double", "bigint",
                                                                    "bigint", "double", "bigint", "double", "double",
                                                                    "double", "double", "double"])])


def value_counts(df: DataFrame, label: str, variables) -> DataFrame:
    """(VAR_NAME, value, _n, _e): rows and events per distinct value of each numeric variable,
    NULL included as a value; one partial aggregate over the unpivoted rows."""
    return _distinct_values(_long(df, label, variables, as_text=False))


def numeric_bins(df: DataFrame, label: str, variables, max_bins: int = MAX_BINS,
                 counts: DataFrame | None = None) -> DataFrame:
    """Monotone equal-frequency bins with WoE and IV for numeric variables (``counts`` may be a
    precomputed ``value_counts`` table)."""
    spark = df.sparkSession
    if counts is None:
        counts = checkpoint(value_counts(df, label, variables))
    counts = counts.filter(F.col("VAR_NAME").isin(list(variables)))
    vals = counts.filter(F.col("value").isNotNull())
    nulls = counts.filter(F.col("value").isNull()).select("VAR_NAME", F.col("_n").alias("COUNT"), F.col("_e").alias("EVENT"))
    levels = _levels(max_bins)
    long = vals.select(F.col("VAR_NAME").alias("name"), "value", "_n")
    found = exact_quantiles_long(long, {v: levels for v in variables}, weight="_n")
    qs = {v: [found[(v, x)] for x in levels] for v in variables if found[(v, levels[0])] is not None}
    at = {x: i for i, x in enumerate(levels)}
    cands = []
    for var, q in qs.items():
        for n in range(max_bins, 1, -1):
            edges = [q[at[i / n]] for i in range(n + 1)]
            if len(set(edges)) == len(edges):
                cands.append((var, n, edges[1:-1]))
    schema = "VAR_NAME string, n int, inner array<double>"
    cand_df = spark.createDataFrame(cands, schema) if cands else spark.createDataFrame([], schema)
    # One row per (variable, candidate n): at most variables x (max_bins - 1) rows.
    counted = (vals.join(F.broadcast(cand_df), "VAR_NAME")
                   .withColumn("bin", _bin_of(F.col("value"), F.col("inner")))
                   .groupBy("VAR_NAME", "n", "bin")
                   .agg(F.min("value").alias("MIN_VALUE"), F.max("value").alias("MAX_VALUE"),
                        F.sum("_n").alias("COUNT"), F.sum("_e").alias("EVENT")))
    stats = {}
    for r in counted.collect():
        stats.setdefault((r["VAR_NAME"], r["n"]), []).append((r["bin"], r["EVENT"] / r["COUNT"]))
    chosen, forced = [], []
    for var, q in qs.items():
        pick = None
        for n in range(max_bins, 1, -1):
            if (var, n) in stats:
                rates = [rate for _, rate in sorted(stats[(var, n)])]
                if _strictly_monotone_or_flat(rates):
                    pick = n
                    break
        if pick is None:
            edges = _forced_edges(q[at[0.0]], q[at[0.5]], q[at[1.0]])
            forced.append((var, -1, edges[1:-1]))
        else:
            chosen.append((var, pick))
    parts = []
    if chosen:
        choice = spark.createDataFrame(chosen, "VAR_NAME string, n int")
        parts.append(counted.join(F.broadcast(choice), ["VAR_NAME", "n"]).select("VAR_NAME", "MIN_VALUE", "MAX_VALUE", "COUNT", "EVENT"))
    if forced:
        fdf = spark.createDataFrame(forced, schema)
        parts.append(vals.join(F.broadcast(fdf), "VAR_NAME")
                         .withColumn("bin", _bin_of(F.col("value"), F.col("inner")))
                         .groupBy("VAR_NAME", "bin")
                         .agg(F.min("value").alias("MIN_VALUE"), F.max("value").alias("MAX_VALUE"),
                              F.sum("_n").alias("COUNT"), F.sum("_e").alias("EVENT"))
                         .drop("bin"))
    parts.append(nulls.select("VAR_NAME", F.lit(None).cast("double").alias("MIN_VALUE"),
                              F.lit(None).cast("double").alias("MAX_VALUE"), "COUNT", "EVENT"))
    bins = reduce(DataFrame.unionByName, parts).withColumn("CATEGORY", F.lit(None).cast("string"))
    out = _finish(bins)
    return out


def categorical_bins(df: DataFrame, label: str, variables) -> DataFrame:
    """One bin per distinct value (compared exactly, as text) plus a NULL bin, with WoE and IV."""
    long = _long(df, label, variables, as_text=True)
    bins = (long.groupBy("VAR_NAME", "value").agg(F.count(F.lit(1)).alias("COUNT"), F.sum("_y").alias("EVENT"))
                .select("VAR_NAME", F.col("value").alias("CATEGORY"), F.lit(None).cast("double").alias("MIN_VALUE"),
                        F.lit(None).cast("double").alias("MAX_VALUE"), "COUNT", "EVENT"))
    return _finish(bins)


def split_variables(df: DataFrame, variables) -> tuple[list[str], list[str]]:
    """Numeric with more than 2 distinct values (NULL counted as one) -> numeric binning; else
    categorical.  Distinct counts for all variables in one aggregate."""
    num = set(numeric_columns(df))
    cand = [v for v in variables if v in num]
    if not cand:
        return [], list(variables)
    row = df.agg(*[(F.count_distinct(v) + F.max(F.col(v).isNull().cast("int"))).alias(v) for v in cand]).first()
    numeric = [v for v in cand if row[v] > 2]
    return numeric, [v for v in variables if v not in numeric]


def bin_table(df: DataFrame, label: str, variables) -> DataFrame:
    """Bins of every variable, numeric or categorical as its values decide.  The distinct-value
    table that binning needs also decides which numeric variables have more than 2 values."""
    num = set(numeric_columns(df))
    cand = [v for v in variables if v in num]
    numeric = []
    counts = None
    if cand:
        counts = checkpoint(value_counts(df, label, cand))
        distinct = {r["VAR_NAME"]: r["k"] for r in counts.groupBy("VAR_NAME").agg(F.count(F.lit(1)).alias("k")).collect()}
        numeric = [v for v in cand if distinct.get(v, 0) > 2]
    categorical = [v for v in variables if v not in numeric]
    parts = []
    if numeric:
        parts.append(numeric_bins(df, label, numeric, counts=counts))
    if categorical:
        parts.append(categorical_bins(df, label, categorical))
    return reduce(DataFrame.unionByName, parts)


def information_values(bins: DataFrame) -> DataFrame:
    return bins.groupBy("VAR_NAME").agg(F.max("IV").alias("IV"))


def numeric_woe(x: Column, rows: list) -> Column:
    """WoE of a number from its fitted bins: the first bin (ascending) whose max is at least the value, 0 above all."""
    out = F.lit(0.0)
    for r in sorted((r for r in rows if r["MAX_VALUE"] is not None), key=lambda r: r["MAX_VALUE"], reverse=True):
        out = F.when(x.cast("double") <= F.lit(r["MAX_VALUE"]), F.lit(r["WOE"])).otherwise(out)
    return out


def woe_encode(df: DataFrame, bins: DataFrame, variables, keep=("user_id",), suffix: str = "_woe",
               numeric: set | None = None) -> DataFrame:
    """Replace each variable by the WoE of its bin in a fitted bin table.

    Numbers: see ``numeric_woe``; their bins are a few rows per variable and become one expression.  Text takes its own
    category's WoE, 0 if unseen; categories can be many and are joined.  NULL takes the NULL bin's WoE, 0 without one.
    """
    mine = checkpoint(bins.filter(F.col("VAR_NAME").isin(list(variables))).select("VAR_NAME", "CATEGORY", "MIN_VALUE", "MAX_VALUE", "WOE"))
    by_var = {}
    for r in mine.filter(F.col("CATEGORY").isNull()).collect():
        by_var.setdefault(r["VAR_NAME"], []).append(r)
    if numeric is None:
        numeric = {v for v, rows in by_var.items() if any(r["MAX_VALUE"] is not None for r in rows)}
    exprs = [F.col(k) for k in keep]
    for i, v in enumerate(variables):
        rows, woe = by_var.get(v, []), f"_woe_{i}"
        if v in numeric:
            value = numeric_woe(F.col(v), rows)
        else:
            categories = mine.filter((F.col("VAR_NAME") == v) & F.col("CATEGORY").isNotNull()).select(
                F.col("CATEGORY").alias(f"_category_{i}"), F.col("WOE").alias(woe))
            df = df.join(categories, F.col(v).cast("string") == F.col(f"_category_{i}"), "left")
            value = F.coalesce(woe, F.lit(0.0))
        null_woe = next((r["WOE"] for r in rows if r["MIN_VALUE"] is None), 0.0)
        exprs.append(F.when(F.col(v).isNull(), F.lit(null_woe)).otherwise(value).alias(f"{v}{suffix}"))
    return df.select(*exprs)
