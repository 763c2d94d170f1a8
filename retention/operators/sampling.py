"""Seeded, partition-independent sampling: hash ranks, stratified splits and folds, permutations.

A rank within a class would naively be a window partitioned by the class alone: one task per
class.  Here rows are first spread over hash buckets (the leading bits of the row's seeded
hash), ranked inside (class, bucket) - many small windows - and offset by the cumulative sizes
of the earlier buckets of the class, from a table of (classes x buckets) counts.  The rank is
the same however the input is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash

DEFAULT_BUCKET_BITS = 10  # 1024 buckets per class


def hash_rank(df: DataFrame, key: str, seed, by: list[str] | None = None, bucket_bits: int = DEFAULT_BUCKET_BITS,
              salt: str = "", out: str = "_rank") -> DataFrame:
    """Add ``out``: the 0-based rank of each row within ``by`` ordered by (seeded hash, key)."""
    by = list(by or [])
    h = seeded_hash(f"{seed}{salt}", key)
    shift = 32 - bucket_bits
    ranked = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = ranked.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most (distinct values of ``by``) x 2^bucket_bits rows.
    wc = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*by, "_b").orderBy("_h", key)
    joined = ranked.join(F.broadcast(offsets), [*by, "_b"]) if by else ranked.join(F.broadcast(offsets), ["_b"])
    return joined.select(*df.columns, (F.col("_off") + F.row_number().over(w) - 1).alias(out))


def class_sizes(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("_size"))


def stratified_split(df: DataFrame, key: str, label: str, seed, test_share: float = 0.3,
                     bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``split``: exactly ``round(test_share * n)`` rows of each class (half up) are 'test'."""
    ranked = hash_rank(df, key, seed, [label], bucket_bits)
    sizes = class_sizes(df, label)
    cut = F.floor(F.col("_size") * F.lit(test_share) + F.lit(0.5))
    return (ranked.join(F.broadcast(sizes), label)
                  .select(*df.columns, F.when(F.col("_rank") < cut, F.lit("test")).otherwise(F.lit("train")).alias("split")))


def stratified_folds(df: DataFrame, key: str, label: str, seed, k: int = 3,
                     bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``fold`` in 0..k-1: rank within class modulo k, so fold sizes differ by at most 1."""
    ranked = hash_rank(df, key, seed, [label], bucket_bits)
    return ranked.select(*df.columns, (F.col("_rank") % k).cast("int").alias("fold"))


def grouped_folds(df: DataFrame, group: str, label: str, seed, k: int = 3, units: int = 4096) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that no value of ``group`` (NULL is one, too) is in two folds, with sizes and class shares
    as even as that allows.

    Groups are dealt largest first, each to the fold that stays closest to an equal share of every class.  Groups with
    less than one in ``units`` of the rows are dealt together, by hash, so the driver sees few units however many groups
    there are.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(label).alias("_label")).agg(F.count("*").alias("n"))
    sizes = counts.groupBy("_group").agg(F.sum("n").alias("size"))
    least = (sizes.agg(F.sum("size")).first()[0] or 0) / units
    kind = df.schema[group].dataType.simpleString()
    large = F.col("size") >= least
    unit = F.struct(F.when(large, -1).otherwise((seeded_hash(f"{seed}:group", "_group") % units).cast("int")).alias("bucket"),
                    F.when(large, F.col("_group")).alias("name"))
    named = sizes.select("_group", unit.alias("unit"))
    same = F.col("_group").eqNullSafe(F.col("_other"))
    dealt: dict = {}
    for r in (counts.join(named.withColumnRenamed("_group", "_other"), same).groupBy("unit", "_label")
              .agg(F.sum("n").alias("n")).collect()):
        dealt.setdefault((r["unit"]["bucket"], r["unit"]["name"]), {})[r["_label"]] = r["n"]
    totals: dict = {}
    for classes in dealt.values():
        for c, n in classes.items():
            totals[c] = totals.get(c, 0) + n
    filled = [dict.fromkeys(totals, 0) for _ in range(k)]
    rows = []
    for (bucket, name), classes in sorted(dealt.items(), key=lambda u: (-sum(u[1].values()), u[0][0], str(u[0][1]))):
        # The rise of the summed squared shares, if the unit went to each fold.
        rise = [sum(((f[c] + n) ** 2 - f[c] ** 2) / totals[c] ** 2 for c, n in classes.items()) for f in filled]
        fold = rise.index(min(rise))
        for c, n in classes.items():
            filled[fold][c] += n
        rows.append((bucket, name, fold))
    # At most two units for each of ``units``.
    folds = F.broadcast(df.sparkSession.createDataFrame(rows, f"bucket int, name {kind}, fold int"))
    unit_fold = named.join(folds, (F.col("unit.bucket") == F.col("bucket")) & F.col("unit.name").eqNullSafe(F.col("name")))
    return df.join(unit_fold.select("_group", "fold"), F.col(group).eqNullSafe(F.col("_group"))).select(*df.columns, "fold")


def permute_columns(df: DataFrame, key: str, features: list[str], seed, pre_shuffle: bool = False,
                    variant_col: str = "variant", bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One copy of ``df`` per feature, with that feature's values moved between rows by a seeded
    permutation and every other column left in place.

    The permutation pairs the row of rank r under one hash order with the row of rank r under a
    second: a join on rank, not a collect.  With ``pre_shuffle`` all variants share one
    permutation; otherwise each feature draws its own.
    """
    variants = []
    base = hash_rank(df, key, seed, bucket_bits=bucket_bits, salt=":target", out="_to")
    for f in features:
        salt = ":source" if pre_shuffle else f":source:{f}"
        src = hash_rank(df.select(key, f), key, seed, bucket_bits=bucket_bits, salt=salt, out="_to")
        moved = src.select("_to", F.col(f).alias("_v"))
        rows = base.join(moved, "_to").select(F.lit(f).alias(variant_col), *[
            (F.col("_v") if c == f else F.col(c)).alias(c) for c in df.columns])
        variants.append(rows)
    out = variants[0]
    for v in variants[1:]:
        out = out.unionByName(v)
    return out

