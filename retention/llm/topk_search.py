"""Exact top-k inner-product search over integer vectors, one term at a time.

Rows are turned into sparse integer weights per term (dimension). Candidates are dealt into blocks that keep their
weights as postings by term; each query scatters its own weights times the postings into one dense score array per
block, a partition selects the block's best, and the best of all blocks are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The most rows and the most components (dimensions times rows) of a block, on average.
QUERY_BLOCK = 2_000, 800_000
CANDIDATE_BLOCK = 20_000, 8_000_000


class Postings:
    """Weights of one block of rows by term."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, weights: np.ndarray, size: int):
        order = np.argsort(terms, kind="stable")
        self.rows, self.weights, self.size = rows[order], weights[order], size
        names, starts = np.unique(terms[order], return_index=True)
        self.spans = dict(zip(names.tolist(), zip(starts, np.append(starts[1:], len(terms)), strict=True), strict=True))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every row's inner product with a sparse query; a row occurs once in each term's postings."""
        total = np.zeros(self.size, np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term in self.spans:
                low, high = self.spans[term]
                total[self.rows[low:high]] += weight * self.weights[low:high]
        return total


def _sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    weights = column.flatten().to_numpy()
    sizes = column.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(column)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = weights != 0
    return terms[held], rows[held], weights[held]


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores but the query's own, ties to the smaller id."""
    rows = np.flatnonzero(ids != own)
    if len(rows) > k:
        limit = -np.partition(-scores[rows], k - 1)[k - 1]
        rows = rows[scores[rows] >= limit]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids, asked = candidates["id"].to_numpy(), queries["id"].to_numpy()
    postings = Postings(*_sparse(candidates["weights"]), len(ids))
    terms, rows, weights = _sparse(queries["weights"])
    cuts = np.searchsorted(rows, np.arange(len(asked) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        scores = postings.scores(terms[low:high], weights[low:high])
        best = _best(scores, ids, asked[q], k)
        found.append((np.full(len(best), asked[q]), ids[best], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])


def integer_weights(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, weights)`` with ``floor(scale * x)`` per component; rows that are null or hold a null, NaN or infinity go.

    Every id has one row: of rows that share an id, the one with the greatest weights, compared from the first component on.
    """
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & ~bad)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"))
            .groupBy("id").agg(F.max("weights").alias("weights")))


def _blocks(rows: DataFrame, most: tuple[int, int]) -> int:
    """How many blocks keep both limits."""
    held = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("weights")), F.lit(0))).first()
    return max(1, *[-(-size // limit) for size, limit in zip(held, most, strict=True)])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's k highest inner products with all other rows, best first.

    Both sides are ``(id, weights)`` with one row per id; ties go to the smaller id, and a query with fewer than k candidates gets all.
    Vectors of different lengths meet on the terms that both have. Scores are exact while they fit a long. Every query
    block is compared with every candidate block, each pair of blocks as a task of bounded size.
    """
    query_blocks, candidate_blocks = _blocks(queries, QUERY_BLOCK), _blocks(candidates, CANDIDATE_BLOCK)

    def deal(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = deal(queries, "q", query_blocks, "c", candidate_blocks)
    right = deal(candidates, "c", candidate_blocks, "q", query_blocks).select("id", "weights", "q", "c")
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
