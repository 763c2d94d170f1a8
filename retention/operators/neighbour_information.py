"""Mutual information of numbers with a class, from distances between rows (Ross, 2014), without bins.

A number tells much about the class if the rows nearest to a row are mostly of its own class. Equal values are counted
once; neighbours are found in pieces of the sorted values that share their borders; and the rows within a distance are
counted by running sums over sorted ranges. So neither a frequent value nor a long column has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

DIGITS = 6
PIECE = 100_000


def digamma(n: Column) -> Column:
    """The digamma function of whole numbers from 1 upwards."""
    x = n.cast("double") + 8
    y = 1 / (x * x)
    series = F.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240)))
    return series - sum(1 / (n.cast("double") + i) for i in range(8))


def running_sums(rows: DataFrame, by: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with ``upto_<column>``: the sum of that column over all rows of the group up to this one by ``order``."""
    ranged = checkpoint(rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        *by, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    here = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, [*by, "_range"]).select(
        *rows.columns, *[(F.col(f"_{c}") + F.sum(c).over(here)).alias(f"upto_{c}") for c in columns])


def _kth_distances(cells: DataFrame, k: int, piece: int) -> DataFrame:
    """``cells`` with ``d``: the distance from each value to its k-th nearest other row of the class."""
    placed = running_sums(cells.withColumn("one", F.lit(1)), ["feature", "label"], ["value"], ["one"]).drop("one")
    at = F.col("upto_one") - 1
    own = F.floor(at / piece)
    # The first and last k values of a piece belong to its neighbours, too.
    copies = placed.withColumn("piece", F.explode(F.array_distinct(F.array(own, F.floor((at - k) / piece), F.floor((at + k) / piece)))))
    near = Window.partitionBy("feature", "label", "piece").orderBy("value").rowsBetween(-k, k)
    copies = copies.withColumn("near", F.collect_list(F.struct("value", "n")).over(near)).where(F.col("piece") == own)
    distances = F.array_sort(F.flatten(F.transform("near", lambda c: F.array_repeat(
        F.abs(c["value"] - F.col("value")), F.least(c["n"] - (c["value"] == F.col("value")).cast("int"), F.lit(k)).cast("int")))))
    return copies.select("feature", "label", "value", "n", "size", F.element_at(distances, F.least(
        F.lit(k), F.col("size") - 1).cast("int")).alias("d"))


def neighbour_information(df: DataFrame, label: str, features: list[str], k: int = 3, piece: int = PIECE) -> DataFrame:
    """``(feature, players, mi)``: how many nats each numeric feature tells about ``label``, at least 0.

    ``players`` counts the rows used: those where the feature is null or NaN are left out, and so is a class with a single
    row. Values count to six decimals. ``mi`` is null where no row is left.
    """
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    unit = 10.0 ** DIGITS
    long = df.select(F.col(label).alias("label"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    cells = (long.where("label is not null and value is not null and not isnan(value)")
             .groupBy("feature", "label", F.rint(F.round("value", DIGITS) * unit).alias("value")).agg(F.count("*").alias("n")))
    sizes = cells.groupBy("feature", "label").agg(F.sum("n").alias("size")).where("size > 1")
    cells = checkpoint(_kth_distances(cells.join(sizes, ["feature", "label"]), k, piece))
    # Each value asks for the rows below both ends of its neighbourhood; the ends themselves belong to it only at distance 0.
    reach = F.when(F.col("d") == 0, F.lit(1)).otherwise(F.lit(-1))
    ends = F.array(*[F.struct((F.col("value") + sign * F.col("d")).alias("at"), (sign * reach).alias("side"), F.lit(sign).alias("sign"))
                     for sign in (1, -1)])
    asked = cells.select("feature", F.struct("label", "value").alias("cell"), F.inline(ends))
    labels = [r[0] for r in sizes.select("label").distinct().collect()]
    if not labels:
        return names.select("feature", F.lit(0).cast("long").alias("players"), F.lit(None).cast("double").alias("mi"))
    counts = [f"c{i}" for i in range(len(labels))]
    rows = cells.groupBy("feature", F.col("value").alias("at")).agg(
        *[F.sum(F.when(F.col("label") == v, F.col("n")).otherwise(0)).alias(c) for v, c in zip(labels, counts, strict=True)])
    rows = rows.withColumns({"side": F.lit(0), "sign": F.lit(0), "cell": F.lit(None).cast(asked.schema["cell"].dataType)})
    asked = asked.withColumns({c: F.lit(0).cast("long") for c in counts})
    summed = running_sums(rows.unionByName(asked), ["feature"], ["at", "side"], counts).where("sign != 0")
    mine = F.coalesce(*[F.when(F.col("cell.label") == v, F.col(f"upto_{c}")) for v, c in zip(labels, counts, strict=True)])
    every = sum((F.col(f"upto_{c}") for c in counts), F.lit(0))
    within = summed.groupBy("feature", "cell").agg(F.sum(F.col("sign") * mine).alias("a"), F.sum(F.col("sign") * every).alias("m"))
    terms = (within.select("feature", "cell.label", "cell.value", "a", "m").join(cells, ["feature", "label", "value"])
             .groupBy("feature").agg(F.sum("n").alias("players"), F.sum(F.col("n") * (
                 digamma(F.col("a")) - digamma(F.col("size")) - digamma(F.col("m")))).alias("terms")))
    return names.join(terms, "feature", "left").select(
        "feature", F.coalesce("players", F.lit(0)).alias("players"),
        F.when(F.col("players") > 0, F.greatest(F.lit(0.0), digamma(F.col("players")) + F.col("terms") / F.col("players"))).alias("mi"))
