"""Near-duplicate embeddings by spherical-cap filters.

A filter direction joins one codeword from each half of a random product code, so a few hundred codewords stand for
tens of thousands of directions. There are several codes, each under its own random rotation. In every code each vector
lies in the caps of its nearest directions, the same number for all vectors; those that share a direction are compared
by exact cosine. Because of the rotations, how likely a pair is missed depends on its cosine only, not on how the
vectors lie: about one pair in 100,000 at the similarity limit, fewer above it. Nothing below the limit is ever linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.arrow_groups import bounds, whole_groups
from retention.llm.components import connected_components
from retention.session import checkpoint

BLOCK = 1024
#: Share of the pairs at the similarity limit that may be missed, and the random pairs by which codes are judged.
MISSED = 1e-5
TRIALS = 2000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, whatever their magnitude."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotated_code(rng: np.random.Generator, dimension: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of both halves of a randomly rotated space, as columns."""
    turn, signs = np.linalg.qr(rng.standard_normal((dimension, dimension)))
    turn *= np.sign(np.diag(signs))
    half = max(1, dimension // 2)
    words = [rng.standard_normal((codewords, n)) for n in (half, dimension - half)]
    first, second = (w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-9) for w in words)
    return turn[:, :half] @ first.T, turn[:, half:] @ second.T


def nearest_directions(vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray], hits: int) -> np.ndarray:
    """A row for each vector with the numbers of the ``hits`` directions of a code that are nearest to it."""
    sides = [vectors @ words for words in code]
    codewords = sides[0].shape[1]
    best = [np.argsort(-side, axis=1)[:, :hits] for side in sides]
    # Behind a pair of ranks lie all pairs of lower ones, so only pairs with a small product can be among the nearest.
    ranks = np.arange(1, min(hits, codewords) + 1)
    i, j = np.nonzero(np.outer(ranks, ranks) <= hits)
    along = sum(np.take_along_axis(side, order, 1)[:, r] for side, order, r in zip(sides, best, (i, j), strict=True))
    near = np.argpartition(-along, min(hits, len(i)) - 1, axis=1)[:, :hits]
    return np.take_along_axis(best[0], i[near], 1) * codewords + np.take_along_axis(best[1], j[near], 1)


@lru_cache(maxsize=8)
def product_codes(dimension: int, least: float, codewords: int, hits: int, codes: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes that together miss at most ``MISSED`` of the pairs of cosine ``least``, judged by random pairs.

    Few dimensions or a low limit need wider caps, thus fewer codewords; where none do, one direction holds all vectors.
    """
    rng = np.random.default_rng(dimension)
    one, other = unit(rng.standard_normal((2, TRIALS, dimension)).reshape(-1, dimension)).reshape(2, TRIALS, dimension)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    other = least * one + np.sqrt(max(0, 1 - least**2)) * other
    while codewords**2 > hits:
        made = [_rotated_code(rng, dimension, codewords) for _ in range(codes)]
        apart = [~(nearest_directions(one, code, hits)[:, :, None] == nearest_directions(other, code, hits)[:, None])
                 .any(axis=(1, 2)) for code in made]
        if np.mean(apart) ** codes <= MISSED:
            return made
        codewords //= 2
    return [(np.zeros((dimension, 1)), np.zeros((dimension, 1)))]


def directions(vectors: np.ndarray, least: float, codewords: int, hits: int, codes: int) -> np.ndarray:
    """A row for each unit vector with the sorted numbers of all directions, of any code, whose cap it lies in."""
    made = product_codes(vectors.shape[1], least, codewords, hits, codes)
    return np.sort(np.concatenate([nearest_directions(vectors, code, hits) + k * code[0].shape[1]**2
                                   for k, code in enumerate(made)], axis=1), axis=1)


def _vectors(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(
        [[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)


def _decode(batches: Iterator[pa.RecordBatch], least: float, codewords: int, hits: int,
            codes: int) -> Iterator[pa.RecordBatch]:
    """The same rows with ``caps``, the sorted numbers of the directions whose cap each vector lies in."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = pa.Table.from_batches([batch.slice(start, BLOCK)])
            values, at = _vectors(part["vector"])
            size = np.diff(at)
            for dimension in np.unique(size):
                rows = np.flatnonzero(size == dimension)
                found = directions(unit(values[at[rows][:, None] + np.arange(dimension)]),
                                   least, codewords, hits, codes)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
                caps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel(), pa.int32()))
                yield from part.take(pa.array(rows)).append_column("caps", caps).to_batches()


def _meetings(coded: DataFrame, part_rows: int) -> DataFrame:
    """Every vector once for each group in which it is compared, with the group's ``cap``, ``low`` and ``high`` part.

    A cap of more than ``part_rows`` vectors is cut into parts, and any two parts meet in a group of their own, so that
    no task holds a whole group of near copies. Caps are as many as the codes have directions, which bounds the
    broadcast; those of vectors of another length have other numbers.
    """
    placed = (coded.withColumn("cap", F.explode("caps"))
              .withColumn("cap", F.shiftleft(F.size("vector").cast("long"), 32) + F.col("cap")))
    large = (placed.groupBy("cap").agg(F.ceil(F.count("*") / part_rows).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    return (placed.join(F.broadcast(large), "cap", "left")
            .withColumn("part", F.pmod(F.xxhash64("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .select(F.xxhash64("cap", "low", "high").alias("meeting"), "cap", "low", "high", "part", "node", "weight",
                    "vector", "caps"))


def _shared_before(caps: list[np.ndarray], others: list[np.ndarray], cap: int) -> np.ndarray:
    """Which pairs of members share a direction numbered below ``cap``, so that its group has counted them."""
    lower = [[x[x < cap] for x in side] for side in (caps, others)]
    names = np.unique(np.concatenate([*lower[0], *lower[1]]))
    lies = [np.zeros((len(side), len(names)), np.float32) for side in lower]
    for table, side in zip(lies, lower, strict=True):
        table[np.repeat(np.arange(len(side)), [len(x) for x in side]), np.searchsorted(names, np.concatenate(side))] = 1
    return lies[0] @ lies[1].T > 0


def _tiles(rows: int, cut: int) -> Iterator[tuple[slice, slice]]:
    """Blocks that compare all rows with each other or, with a ``cut``, those before it with those from it on."""
    for i in range(0, cut or rows, BLOCK):
        for j in range(cut or i, rows, BLOCK):
            yield slice(i, min(i + BLOCK, cut or rows)), slice(j, min(j + BLOCK, rows))


def _group_links(cap: int, cut: int, nodes: np.ndarray, weights: np.ndarray, vectors: np.ndarray,
                 caps: list[np.ndarray], least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(node, links, smallest node linked to it)`` from one group, block against block; a pair counts in one group."""
    for left, right in _tiles(len(nodes), cut):
        near = vectors[left] @ vectors[right].T >= least
        if left == right:
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        near = near[np.ix_(rows, columns)]
        rows, columns = rows + left.start, columns + right.start
        near &= ~_shared_before([caps[r] for r in rows], [caps[c] for c in columns], cap)
        low, low_other = nodes[rows], nodes[columns]
        while True:
            top = np.iinfo(np.int64).max
            new = np.minimum(low, np.where(near, low_other, top).min(axis=1))
            other = np.minimum(low_other, np.where(near, new[:, None], top).min(axis=0))
            if (new == low).all() and (other == low_other).all():
                break
            low, low_other = new, other
        yield nodes[rows], near @ weights[columns], low
        if left != right:
            yield nodes[columns], weights[rows] @ near, low_other


def _verify(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "meeting"):
        cap, low, high, part, nodes, weights = (
            table[c].to_numpy() for c in ("cap", "low", "high", "part", "node", "weight"))
        values, at = _vectors(table["vector"])
        caps, caps_at = _vectors(table["caps"])
        group = np.unique(np.concatenate([bounds(x) for x in (cap, low, high)]))
        found = []
        for start, stop in zip(group[:-1], group[1:], strict=True):
            cut = int(np.searchsorted(part[start:stop], high[start])) if low[start] != high[start] else 0
            if stop - start > 1 and (cut or low[start] == high[start]) and cut < stop - start:
                vectors = unit(values[at[start]:at[stop]].reshape(stop - start, -1))
                lists = [caps[caps_at[r]:caps_at[r + 1]] for r in range(start, stop)]
                found += _group_links(cap[start] & 0xFFFFFFFF, cut, nodes[start:stop], weights[start:stop], vectors, lists, least)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             ["node", "links", "low"])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                     codewords: int = 256, hits: int = 10, codes: int = 5, part_rows: int = 8192) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: links of cosine ``least`` or more, and their components.

    Equal vectors are compared once and count with their number. Vectors that are null, empty or zero, or that hold a
    null or non-finite component, link with nothing; vectors of different lengths do not link. ``kept`` marks the
    smallest id of each component. A row without an id has null results. Each vector lies in ``hits`` caps of each of
    the ``codes``, which have at most ``codewords`` squared directions. A task compares at most twice ``part_rows``
    vectors of one direction.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    classes = (rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).groupBy("vector")
               .agg(F.min("id").cast("long").alias("node"), F.count("*").alias("weight")))
    parts = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    classes = checkpoint(classes.repartition(parts, "node").mapInArrow(
        lambda b: _decode(b, least, codewords, hits, codes),
        f"vector {classes.schema['vector'].dataType.simpleString()}, node long, weight long, caps array<int>"))
    found = checkpoint(_meetings(classes, part_rows).repartition("meeting")
                       .sortWithinPartitions("meeting", "cap", "low", "high", "part")
                       .mapInArrow(lambda b: _verify(b, least), "node long, links long, low long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    resolved = (classes.join(links, "node", "left").join(components, "node", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector"))).join(resolved, "vector", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
