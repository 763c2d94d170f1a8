"""SMOTE oversampling (Chawla et al., 2002) as Spark jobs.

Minority rows are added until minority / majority reaches ``ratio``.  Each new row is
``x + u (y - x)`` for a minority row ``x``, one of its ``k`` nearest other minority rows ``y``
(Euclidean, ties by key) and ``u`` in [0, 1).

Nearest neighbours are exact, and searched only for rows that new rows start from.  Rows gather around
pivots, in blocks of bounded size, and first find neighbours in their own block.  By the triangle
inequality a block whose pivot is farther from a row than the block's radius plus the row's k-th distance
so far holds nothing better, so a row is compared only with the other blocks.  These lie in a few groups
of bounded size, so that rows are sent a few times, not once per block; distances in single precision,
with room for their rounding, leave few pairs to compare exactly.

Draws are seeded hashes of (seed, key, copy number), so the output does not depend on
partitioning.  SMOTE belongs to fitting only; it is never a stage of a scoring pipeline.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, seeded_uniform
from ..session import checkpoint
from .sampling import hash_rank


def synthetic_count(majority: int, minority: int, ratio: float) -> int:
    """Rows to add so that minority = floor(ratio * majority); none if already met."""
    return max(0, math.floor(ratio * majority) - minority)


CHUNK_ROWS = 512  # query rows per distance chunk: CHUNK_ROWS x block rows doubles in memory
PAIR_ROWS = 65_536  # pairs whose exact distance is taken at once
MAX_PIVOTS = 2048  # beyond, the rows around a pivot are cut into several blocks
ASKING_GROUPS, HELD_GROUPS = 8, 16  # groups of blocks that rows come from, and that they are compared with
GROUP_BLOCKS = 64  # most blocks of a group; beyond, there are more groups
_FOUND = "qkey long, rkey long, d2 double"


def _top_k(qx, qk, rx, rk, k: int):
    """Per chunk of query rows, their top ``k`` reference rows (exact squared distance, ties by key).

    Distances from one matrix product are exact but for rounding, so every row up to the k-th of
    them plus that rounding is a candidate, however many tie there.
    """
    rn = (rx * rx).sum(1)
    for lo in range(0, qx.shape[0], CHUNK_ROWS):
        q, keys = qx[lo:lo + CHUNK_ROWS], qk[lo:lo + CHUNK_ROWS]
        qn = (q * q).sum(1)
        approx = qn[:, None] + rn[None, :] - 2.0 * q @ rx.T
        approx[keys[:, None] == rk[None, :]] = np.inf
        at = min(k, rx.shape[0]) - 1
        limit = np.partition(approx, at, axis=1)[:, at] + 1e-9 * (qn + rn.max() + 1)
        rows, cols = np.nonzero((approx <= limit[:, None]) & np.isfinite(approx))
        d2 = np.concatenate([((rx[cols[i:i + PAIR_ROWS]] - q[rows[i:i + PAIR_ROWS]]) ** 2).sum(1)
                             for i in range(0, rows.size, PAIR_ROWS)] or [np.zeros(0)])
        order = np.lexsort((rk[cols], d2, rows))
        rows, cols, d2 = rows[order], cols[order], d2[order]
        best = np.arange(rows.size) - np.searchsorted(rows, rows) < k
        yield pd.DataFrame({"qkey": keys[rows[best]], "rkey": rk[cols[best]], "d2": d2[best]})


def _matrix(features) -> np.ndarray:
    return np.stack(features.to_numpy()).astype("float64")


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all rows to all pivots; too short by rounding at most."""
    d2 = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2.0 * x @ pivots.T
    return np.sqrt(np.maximum(d2, 0))


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    none = pd.DataFrame({"qkey": np.zeros(0, "int64"), "rkey": np.zeros(0, "int64"), "d2": np.zeros(0)})
    if queries.empty or rows.empty:
        return none
    return pd.concat([none, *_top_k(_matrix(queries["features"]), queries["key"].to_numpy("int64"),
                                    _matrix(rows["features"]), rows["key"].to_numpy("int64"), k)], ignore_index=True)


def _few_true(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true values, fast where these are rare."""
    at = (np.flatnonzero(np.packbits(flags))[:, None] * 8 + np.arange(8)).ravel()
    at = at[at < flags.size]
    return np.divmod(at[flags.ravel()[at]], flags.shape[1])


def _search_open(queries: pd.DataFrame, rows: pd.DataFrame, k: int, groups: int) -> pd.DataFrame:
    """The top ``k`` of ``rows`` for every query, among the blocks open to it and not beyond its ``reach``."""
    found = [pd.DataFrame({"qkey": np.zeros(0, "int64"), "rkey": np.zeros(0, "int64"), "d2": np.zeros(0)})]
    if queries.empty or rows.empty:
        return found[0]
    rows = rows.sort_values("block", kind="stable")
    r, rk = _matrix(rows["features"]), rows["key"].to_numpy("int64")
    blocks, first = np.unique(rows["block"].to_numpy(), return_index=True)
    ends = [*first[1:], len(rows)]
    centre = r.mean(0)
    rn = ((r - centre) ** 2).sum(1)
    largest = np.sqrt(rn.max())
    kind = "float32" if largest < 1e15 else "float64"
    held = [np.vstack([-2 * (r[a:b] - centre).T, rn[a:b]]).astype(kind) for a, b in zip(first, ends)]
    for lo in range(0, len(queries), CHUNK_ROWS):
        part = queries.iloc[lo:lo + CHUNK_ROWS]
        q, keys, reach = _matrix(part["features"]), part["key"].to_numpy("int64"), part["reach"].to_numpy("float64")
        is_open = np.unpackbits(np.frombuffer(b"".join(part["open"]), "uint8").reshape(len(part), -1), axis=1).astype(bool)
        qn = ((q - centre) ** 2).sum(1)
        sent = np.column_stack([q - centre, np.ones(len(q))]).astype(kind)
        limit = reach - qn + (q.shape[1] + 8) * 2.0 ** -22 * (np.sqrt(qn) + largest) ** 2
        limit = np.nextafter(limit.astype(kind), np.array(np.inf, kind))[:, None]
        pairs = []
        for block, a, b, columns in zip(blocks, first, ends, held):
            asks = is_open[:, block // groups]
            without = np.flatnonzero(asks & np.isinf(reach))
            if without.size:
                found += _top_k(q[without], keys[without], r[a:b], rk[a:b], k)
            asks = np.flatnonzero(asks & np.isfinite(reach))
            if asks.size:
                i, j = _few_true(sent[asks] @ columns <= limit[asks])
                pairs.append((asks[i], a + j))
        if not pairs:
            continue
        i, j = (np.concatenate(side) for side in zip(*pairs))
        other = keys[i] != rk[j]
        i, j = i[other], j[other]
        d2 = np.concatenate([((r[j[at:at + PAIR_ROWS]] - q[i[at:at + PAIR_ROWS]]) ** 2).sum(1)
                             for at in range(0, i.size, PAIR_ROWS)] or [np.zeros(0)])
        order = np.lexsort((rk[j], d2, i))
        i, j, d2 = i[order], j[order], d2[order]
        best = np.arange(i.size) - np.searchsorted(i, i) < k
        found.append(pd.DataFrame({"qkey": keys[i[best]], "rkey": rk[j[best]], "d2": d2[best]}))
    return pd.concat(found, ignore_index=True)


def _around_pivots(points: DataFrame, pivots: np.ndarray, block_rows: int, seed) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``points`` with the block they belong to, and each block's pivot and radius.

    A point belongs to its nearest pivot; a pivot with more than ``block_rows`` points has several blocks.
    """
    def nearest(batches):
        for pdf in batches:
            for lo in range(0, len(pdf), CHUNK_ROWS):
                part = pdf.iloc[lo:lo + CHUNK_ROWS]
                d = _distances(_matrix(part["features"]), pivots)
                yield part.assign(cell=d.argmin(1).astype("int32"), away=d.min(1))

    placed = checkpoint(points.select("key", "features").mapInPandas(nearest, "key long, features array<double>, cell int, away double"))
    cells = sorted(placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect())
    parts = [-(-r["n"] // block_rows) for r in cells]
    first = np.cumsum([0, *parts])
    # One row for each pivot.
    table = F.broadcast(points.sparkSession.createDataFrame(
        [(r["cell"], int(f), p) for r, f, p in zip(cells, first, parts)], "cell int, first int, parts int"))
    blocks = placed.join(table, "cell").select(
        "key", "features", (F.col("first") + seeded_hash(f"{seed}:block", "key") % F.col("parts")).cast("int").alias("block"))
    return blocks, np.repeat([r["cell"] for r in cells], parts), np.repeat([r["radius"] for r in cells], parts)


def open_blocks(blocks: DataFrame, found: DataFrame, pivots: np.ndarray, radius: np.ndarray, k: int,
                groups: int = HELD_GROUPS) -> DataFrame:
    """``(key, features, block, reach, held, open)``: the blocks that may hold a better neighbour of a row, its own aside.

    Block ``b`` belongs to group ``b % groups``. There is a row for each group ``held`` with such blocks; ``open`` has a
    bit for every block of the group, and ``reach`` is the squared distance of the k-th neighbour so far.
    """
    limits = found.groupBy(F.col("qkey").alias("key")).agg(F.count("*").alias("n"), F.max("d2").alias("d2"))
    rows = blocks.join(limits, "key", "left").withColumn("reach", F.when(F.col("n") >= k, F.col("d2")).otherwise(F.lit(float("inf"))))

    def ask(batches):
        for pdf in batches:
            for lo in range(0, len(pdf), CHUNK_ROWS):
                part = pdf.iloc[lo:lo + CHUNK_ROWS]
                d, limit = _distances(_matrix(part["features"]), pivots), np.sqrt(part["reach"].to_numpy())[:, None]
                # Equal distances count, as ties go to the lower key; the margin covers rounding.
                may = d - radius <= limit + 1e-6 * (1 + d)
                may[np.arange(len(part)), part["block"].to_numpy()] = False
                for held in range(min(groups, len(radius))):
                    asks = np.flatnonzero(may[:, held::groups].any(axis=1))
                    bits = np.packbits(may[asks, held::groups], axis=1)
                    yield part.iloc[asks].assign(held=np.int32(held), open=[b.tobytes() for b in bits])

    return rows.select("key", "features", "block", "reach").mapInPandas(
        ask, "key long, features array<double>, block int, reach double, held int, open binary")


def nearest_neighbours(points: DataFrame, k: int = 5, block_rows: int = 4096, seed=42,
                       count: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """(qkey, nn, rkey, d2): the ``k`` nearest other points of every point, nn = 0..k-1.

    ``points`` has ``key`` (long) and ``features`` (array<double>).  With ``only``, a frame of keys, neighbours are
    searched for these points alone, still among all.
    """
    def asking(rows: DataFrame, key: str) -> DataFrame:
        return rows if only is None else rows.join(only.select(F.col("key").alias(key)), key, "left_semi")

    n = points.count() if count is None else count
    if n <= block_rows:
        found = asking(points.select("key", "features", F.lit(0).alias("block")).groupBy("block").applyInPandas(
            lambda pdf: _search(pdf, pdf, k), _FOUND), "qkey")
    else:
        chosen = points.orderBy(seeded_hash(f"{seed}:pivot", "key"), "key").limit(min(MAX_PIVOTS, math.ceil(n / block_rows)))
        pivots = np.array([r["features"] for r in chosen.select("features").collect()], "float64")
        blocks, cell, radius = _around_pivots(points, pivots, block_rows, seed)
        near = checkpoint(asking(blocks.groupBy("block").applyInPandas(lambda pdf: _search(pdf, pdf, k), _FOUND), "qkey"))
        least = math.ceil(len(cell) / GROUP_BLOCKS)
        come, held = max(ASKING_GROUPS, least), max(HELD_GROUPS, least)
        asked = open_blocks(asking(blocks, "key"), near, pivots[cell], radius, k, held).withColumn("come", F.col("block") % come)
        rows = blocks.select("key", "features", "block", (F.col("block") % held).alias("held"),
                             F.explode(F.sequence(F.lit(0), F.lit(min(come, len(cell)) - 1))).alias("come"))
        far = asked.groupBy("come", "held").cogroup(rows.groupBy("come", "held")).applyInPandas(
            lambda queries, others: _search_open(queries, others, k, held), _FOUND)
        found = near.unionByName(far)
    w = Window.partitionBy("qkey").orderBy("d2", "rkey")
    return found.withColumn("nn", F.row_number().over(w) - 1).filter(F.col("nn") < k)


def smote(df: DataFrame, key: str = "user_id", label: str = "is_churned", features: str = "features",
          ratio: float = 0.3, k: int = 5, seed=42, minority_label: int = 1, block_rows: int = 4096,
          row_id: str | None = None) -> DataFrame:
    """Input rows unchanged (``is_synthetic`` false) plus synthetic minority rows with NULL key.

    With ``row_id`` every row also gets a stable long id: its key, or for a synthetic row a
    hash of (base key, copy number), for jobs that rank or fold the oversampled rows.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    b = counts.get(minority_label, 0)
    a = sum(v for lab, v in counts.items() if lab != minority_label)
    extra = synthetic_count(a, b, ratio)
    extra_cols = [F.col(key).cast("long").alias(row_id)] if row_id else []
    original = df.select(key, label, F.lit(False).alias("is_synthetic"), features, *extra_cols)
    if extra == 0 or b == 0:
        return original
    minority = df.filter(F.col(label) == minority_label).select(F.col(key).alias("key"), F.col(features).alias("features"))
    per, rest = divmod(extra, b)
    ranked = hash_rank(minority, "key", f"{seed}:base", out="_r")
    copies = F.lit(per) + F.when(F.col("_r") < rest, 1).otherwise(0)
    chosen = ranked.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    # Read twice below: the search itself runs once.
    nbrs = checkpoint(nearest_neighbours(minority, k, block_rows, seed, b, None if per else checkpoint(chosen.select("key"))))
    avail = nbrs.groupBy(F.col("qkey").alias("key")).agg(F.count(F.lit(1)).alias("_kk"))
    base = chosen.withColumn("_c", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    base = base.join(avail, "key", "left")
    u_pick = seeded_uniform(f"{seed}:pick", "key", "_c")
    u_gap = seeded_uniform(f"{seed}:gap", "key", "_c")
    base = base.select("key", "features", "_c", F.coalesce("_kk", F.lit(0)).alias("_kk"),
                       F.floor(u_pick * F.coalesce("_kk", F.lit(1))).cast("int").alias("_nn"), u_gap.alias("_u"))
    pick = nbrs.select(F.col("qkey").alias("key"), F.col("nn").alias("_nn"), "rkey")
    with_nbr = base.join(pick, ["key", "_nn"], "left")
    partner = minority.select(F.col("key").alias("rkey"), F.col("features").alias("_y"))
    with_y = with_nbr.join(partner, "rkey", "left")
    y = F.coalesce(F.col("_y"), F.col("features"))
    new = F.zip_with("features", y, lambda xv, yv: xv + F.col("_u") * (yv - xv))
    sid = [F.xxhash64(F.lit(f"{seed}:synthetic"), "key", "_c").alias(row_id)] if row_id else []
    synthetic = with_y.select(F.lit(None).cast(df.schema[key].dataType).alias(key),
                              F.lit(minority_label).cast(df.schema[label].dataType).alias(label),
                              F.lit(True).alias("is_synthetic"), new.alias(features), *sid)
    return original.unionByName(synthetic)
