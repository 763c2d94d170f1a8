"""Second-order boosted trees for a 0/1 label (Chen and Guestrin, 2016), with L1 and L2 weights on the leaves.

Each pass over the rows sums the gradients and Hessians of the log loss per node, feature and bin. The task that adds up
the last of these sums picks every node's split, so the driver receives a few numbers per node. All parameter sets of a search are fitted in the same
passes. Columns with up to ``MAX_BINS`` distinct values are split exactly, others at equal-frequency edges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .partial_sums import SCHEMA, add_up, as_batch
from .stats import exact_quantiles_long

DEFAULTS = {"max_depth": 3, "n_estimators": 100, "learning_rate": 0.1, "colsample_bytree": 0.5, "min_child_weight": 3.0,
            "reg_alpha": 0.0, "reg_lambda": 0.0, "seed": 42}
MAX_BINS = 512
BLOCK_ROWS = 16_384
TREES_PER_CHECKPOINT = 20
_BLOCK = "label binary, bins binary, margin binary"


def split_points(train: DataFrame, size: int, max_bins: int = MAX_BINS) -> list[np.ndarray]:
    """Per feature, the values that may part its rows: between neighbouring values, or quantiles where these are many."""
    long = (train.select(F.posexplode("features").alias("name", "value")).withColumn("name", F.col("name").cast("string"))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    distinct = checkpoint(long.groupBy("name", "value").agg(F.count("*").alias("n")))
    counts = {r["name"]: r["k"] for r in distinct.groupBy("name").agg(F.count("*").alias("k")).collect()}
    many = [name for name, k in counts.items() if k > max_bins]
    values: dict[str, list[float]] = {}
    for r in distinct.where(~F.col("name").isin(many)).select("name", "value").collect():
        values.setdefault(r["name"], []).append(r["value"])
    levels = [i / max_bins for i in range(1, max_bins)]
    if many:
        for (name, _), edge in exact_quantiles_long(distinct.where(F.col("name").isin(many)), dict.fromkeys(many, levels), "n").items():
            values.setdefault(name, []).append(edge)
    out = []
    for i in range(size):
        v = np.unique(np.array(values.get(str(i), []), float))
        between = v[:-1] / 2 + v[1:] / 2
        out.append(np.where(between < v[1:], between, v[:-1]) if str(i) not in many else v)
    return out


def _go(nodes: np.ndarray, tree: dict, level: int, right_of) -> np.ndarray:
    """The nodes of the next level: ``right_of(feature, split)`` tells for each row whether it goes right."""
    at = 2 ** level - 1 + nodes
    feature = tree["feature"][at]
    return 2 * nodes + (right_of(feature, tree["split"][at]) & (feature >= 0))


def _margins(trees: list[dict], rows: int, right_of) -> np.ndarray:
    total = np.zeros(rows)
    for tree in trees:
        nodes = np.zeros(rows, np.int64)
        for level in range(tree["depth"]):
            nodes = _go(nodes, tree, level, right_of)
        total += tree["weight"][nodes]
    return total


def _blocks(train: DataFrame, label: str, edges: list[np.ndarray], models: int) -> DataFrame:
    """Training rows as blocks of bin numbers, labels and one margin per model (log-odds so far)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = _matrix(part["features"])
                bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)]).astype(np.uint16)
                y = part["label"].to_numpy(zero_copy_only=False).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (y, bins, np.zeros((models, len(y))))],
                                                 ["label", "bins", "margin"])

    return checkpoint(train.select(F.col(label).cast("double").alias("label"), "features").mapInArrow(pack, _BLOCK))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unpacked(batches: Iterator[pa.RecordBatch], models: int, features: int, recent: list[list[dict]]):
    """Every block as (labels, bins, margins, function that tells who goes right), with the latest trees added."""
    for batch in batches:
        for row in batch.to_pylist():
            y = np.frombuffer(row["label"])
            bins = np.frombuffer(row["bins"], np.uint16).reshape(features, len(y))
            every = np.arange(len(y))

            def right_of(feature, split, bins=bins, every=every):
                return bins[feature, every] > split

            margin = np.frombuffer(row["margin"]).reshape(models, len(y))
            yield row, y, bins, margin + [_margins(trees, len(y), right_of) for trees in recent], right_of


def _splits(blocks: DataFrame, parts: int, features: int, width: int, recent: list[list[dict]], growing: dict[int, tuple],
            grid: list[dict]) -> dict[int, np.ndarray]:
    """The best split of every node, as ``_best_splits`` gives it, for every growing tree ``{model: (tree, level, columns)}``."""
    shapes = {m: (2, len(columns), 2 ** level, width) for m, (_, level, columns) in growing.items()}

    def choose(sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return {m: _best_splits(s.reshape(shapes[m]), grid[m]) for m, s in sums.items()}

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {m: np.zeros((2, len(columns), 2 ** level * width)) for m, (_, level, columns) in growing.items()}
        for _, y, bins, margins, right_of in _unpacked(batches, len(recent), features, recent):
            for m, (tree, level, columns) in growing.items():
                p = 1 / (1 + np.exp(-margins[m]))
                nodes = np.zeros(len(y), np.int64)
                for above in range(level):
                    nodes = _go(nodes, tree, above, right_of)
                for j, column in enumerate(columns):
                    place = nodes * width + bins[column]
                    for k, value in enumerate((p - y, p * (1 - p))):
                        sums[m][k, j] += np.bincount(place, value, 2 ** level * width)
        yield as_batch(sums if parts > 1 else choose(sums))

    found = add_up(blocks.mapInArrow(local, SCHEMA), parts, choose if parts > 1 else None)
    return {m: splits.reshape(-1, 6) for m, splits in found.items()}


def _score(g, h, p: dict):
    """The fall in loss that a leaf with these sums brings, doubled."""
    room = h + p["reg_lambda"]
    return np.divide(np.maximum(np.abs(g) - p["reg_alpha"], 0) ** 2, room, out=np.zeros_like(room), where=room > 0)


def _best_splits(sums: np.ndarray, p: dict) -> np.ndarray:
    """Per node of a level: column, place, then the gradient and Hessian sums of the left and of the right side.

    ``sums`` are those by node, column and bin. Where no split lowers the loss, the column is -1 and all is left.
    """
    out = np.zeros((sums.shape[2], 6))
    for node in range(len(out)):
        g, h = sums[:, :, node]
        all_g, all_h = g[0].sum(), h[0].sum()
        left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
        right_g, right_h = all_g - left_g, all_h - left_h
        score = _score(left_g, left_h, p) + _score(right_g, right_h, p)
        score[(left_h < p["min_child_weight"]) | (right_h < p["min_child_weight"])] = -1
        at = np.unravel_index(score.argmax(), score.shape)
        own = float(_score(np.array(all_g), np.array(all_h), p))
        # Rounding alone must not look like a gain.
        gains = score[at] > own * (1 + 1e-9) + 1e-12
        out[node] = (*at, left_g[at], left_h[at], right_g[at], right_h[at]) if gains else (-1, 0, all_g, all_h, 0, 0)
    return out


def _grow(tree: dict, level: int, columns: np.ndarray, splits: np.ndarray, p: dict) -> None:
    """Split every node of ``level`` at its best place, and give weights to the leaves below it."""
    for node, (column, split, *below) in enumerate(splits):
        if column >= 0:
            at = 2 ** level - 1 + node
            tree["feature"][at], tree["split"][at] = columns[int(column)], split
        if level == tree["depth"] - 1:
            for side, (a, b) in enumerate((below[:2], below[2:])):
                room = b + p["reg_lambda"]
                tree["weight"][2 * node + side] = (-p["learning_rate"] * np.sign(a) * max(abs(a) - p["reg_alpha"], 0) / room
                                                   if room > 0 else 0.0)


def fit_second_order(train: DataFrame, grid: list[dict], label: str = "is_churned", max_bins: int = MAX_BINS) -> list["SecondOrderTrees"]:
    """One model per parameter set of ``grid``, all fitted in the same passes over ``train(features, label)``.

    Missing values go right at every split. The start probability is 0.5. The same rows in the same partitions and the
    same seed give the same trees. A parameter without a meaning here is rejected.
    """
    unknown = sorted({k for p in grid for k in p} - set(DEFAULTS))
    if unknown:
        raise ValueError(f"unknown parameters of second-order trees: {unknown}")
    grid = [DEFAULTS | p for p in grid]
    first = train.select(F.size("features")).first()
    if first is None:
        raise ValueError("no rows to fit trees on")
    edges = split_points(train, first[0], max_bins)
    width = max(len(e) for e in edges) + 1
    blocks = _blocks(train, label, edges, len(grid))
    parts = blocks.rdd.getNumPartitions()
    done: list[list[dict]] = [[] for _ in grid]
    saved = 0
    for number in range(max(p["n_estimators"] for p in grid)):
        growing = {}
        for m, p in enumerate(grid):
            if number < p["n_estimators"]:
                rng = np.random.default_rng([p["seed"], number])
                columns = np.sort(rng.choice(len(edges), max(1, round(p["colsample_bytree"] * len(edges))), replace=False))
                growing[m] = ({"depth": p["max_depth"], "feature": np.full(2 ** p["max_depth"] - 1, -1),
                               "split": np.zeros(2 ** p["max_depth"] - 1), "weight": np.zeros(2 ** p["max_depth"])}, columns)
        recent = [trees[saved:] for trees in done]
        for level in range(max(tree["depth"] for tree, _ in growing.values())):
            here = {m: (tree, level, columns) for m, (tree, columns) in growing.items() if level < tree["depth"]}
            for m, splits in _splits(blocks, parts, len(edges), width, recent, here, grid).items():
                _grow(here[m][0], level, here[m][2], splits, grid[m])
        for m, (tree, _) in growing.items():
            done[m].append(tree)
        if (number + 1) % TREES_PER_CHECKPOINT == 0:
            blocks, saved = _with_margins(blocks, len(edges), [trees[saved:] for trees in done]), number + 1
    return [SecondOrderTrees(trees=json.dumps([_by_value(t, edges) for t in trees])) for trees in done]


def _with_margins(blocks: DataFrame, features: int, recent: list[list[dict]]) -> DataFrame:
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, _, margins, _ in _unpacked(batches, len(recent), features, recent):
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (row["label"], row["bins"], margins.tobytes())],
                                             ["label", "bins", "margin"])

    return checkpoint(blocks.mapInArrow(update, _BLOCK))


def _by_value(tree: dict, edges: list[np.ndarray]) -> dict:
    """The tree with feature values for bin numbers."""
    split = [float(edges[f][int(s)]) if f >= 0 else 0.0 for f, s in zip(tree["feature"], tree["split"], strict=True)]
    return {"depth": tree["depth"], "feature": tree["feature"].tolist(), "split": split, "weight": tree["weight"].tolist()}


class SecondOrderTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` (of class 0 and 1) to rows with ``features_vec``."""

    trees = Param(Params._dummy(), "trees", "trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, trees="[]"):
        super().__init__()
        self._setDefault(trees="[]")
        self._set(**self._input_kwargs)

    def learned(self) -> list[dict]:
        return [t | {k: np.array(t[k]) for k in ("feature", "split", "weight")} for t in json.loads(self.getOrDefault("trees"))]

    def shortened(self, trees: int) -> "SecondOrderTrees":
        """The model after its first ``trees`` rounds."""
        return SecondOrderTrees(trees=json.dumps(json.loads(self.getOrDefault("trees"))[:trees]))

    def importances(self, size: int) -> np.ndarray:
        """How often each feature splits a node, as shares."""
        used = np.zeros(size)
        for tree in self.learned():
            np.add.at(used, tree["feature"][tree["feature"] >= 0], 1)
        return used / max(used.sum(), 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = self.learned()

        @F.arrow_udf("double")
        def churn(features: pa.Array) -> pa.Array:
            x = _matrix(features) if len(features) else np.zeros((0, 1))
            every = np.arange(len(x))
            margin = _margins(trees, len(x), lambda feature, split: ~(x[every, feature] <= split))
            return pa.array(1 / (1 + np.exp(-margin)))

        p = churn(vector_to_array("features_vec"))
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))
