"""A Merkle manifest of a dataset: one hash tree per group of rows, and one over the groups.

Trees have sixteen children a node and are stored as aligned subtrees ("blocks") of up to 4,096 entries. Inside a
block nodes lie in van Emde Boas order: the subtree is split at half its height, the upper part comes first, then each
lower part in turn, all stored the same way. So a walk from a leaf to the block's root touches few places at any
size of memory page. Building and reading both find nodes by address arithmetic; the roots of blocks are the entries
of the next tier of blocks, until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 16
BLOCK_HEIGHT = 3
_HEX = 64
_PATH = "array<struct<before: string, after: string>>"


def field_text(*columns: str) -> F.Column:
    """All values in order as one text that no other values give: ``-`` if null, else byte count, ``:`` and value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def size(height: int) -> int:
    """Nodes of a full tree whose leaves lie ``height`` levels below its root."""
    return (FAN_OUT ** (height + 1) - 1) // (FAN_OUT - 1)


def addresses(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of level ``depth`` (0: the root) in a tree of that height."""
    if height == 0:
        return np.zeros_like(index)
    upper = (height - 1) // 2
    if depth <= upper:
        return addresses(upper, depth, index)
    lower, below = height - upper - 1, depth - upper - 1
    subtree, inside = np.divmod(index, FAN_OUT ** below)
    return size(upper) + subtree * size(lower) + addresses(lower, below, inside)


@lru_cache(maxsize=64)
def _level(height: int, depth: int) -> np.ndarray:
    return addresses(height, depth, np.arange(FAN_OUT ** depth))


def block_height(total: int, span: int) -> int:
    """The height of the blocks of a tree with ``total`` entries, ``span`` at most in each: a tree ends at one node."""
    height = 0
    while FAN_OUT ** height < min(total, span):
        height += 1
    return height


def build_block(digests: list[str], height: int) -> bytes:
    """All nodes of a block as hex texts in van Emde Boas order; places without a node stay blank."""
    nodes = np.full(size(height), b"", f"S{_HEX}")
    level = digests
    for depth in range(height, -1, -1):
        nodes[_level(height, depth)[:len(level)]] = level
        level = [sha256("".join(level[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(level), FAN_OUT)]
    return nodes.tobytes()


def block_siblings(nodes: bytes, height: int, entry: int) -> list[tuple[str, str]]:
    """The siblings before and after each node on the way from an entry to its block's root, from below."""
    stored, path = np.frombuffer(nodes, f"S{_HEX}"), []
    for depth in range(height, 0, -1):
        run = entry - entry % FAN_OUT
        near = stored[_level(height, depth)[run:run + FAN_OUT]]
        path.append((b"".join(near[:entry - run]).decode(), b"".join(near[entry - run + 1:]).decode()))
        entry //= FAN_OUT
    return path


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, path: str, group: str, *order: str) -> DataFrame:
    """``rows`` with ``position`` (from 0) in their group by ``order``, and ``total``, the group's size; nulls first.

    Rows are sorted over range partitions, so a group may be larger than a task, and stored under ``path``.
    """
    ranged = _stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("row", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("row", 33)), path)
    whole = Window.partitionBy("_group")
    parts = (ranged.groupBy(F.col(group).alias("_group"), F.col("part").alias("_part"))
             .agg(F.min("row").alias("from"), F.count("*").alias("n"))
             .select("_group", "_part", "from", F.sum("n").over(whole).alias("total"),
                     (F.sum("n").over(whole.orderBy("_part")) - F.col("n")).alias("before")))
    return (ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
            .select(*rows.columns, F.expr("before + row - from").alias("position"), "total"))


def build_trees(entries: DataFrame, path: str, span: int) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of blocks from the leaves upwards, stored under ``path``, and every tree's root ``(tree, digest)``.

    ``entries`` are ``(tree, position, total, digest)``; a block holds ``span`` of them at most.
    """
    kind = entries.schema["tree"].dataType.simpleString()

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        total = group["total"][0].as_py()
        nodes = build_block(group["digest"].to_pylist(), block_height(total, span))
        return pa.table({"tree": group["tree"][:1], "block": group["block"][:1], "total": group["total"][:1],
                         "nodes": pa.array([nodes], pa.binary()), "digest": pa.array([nodes[:_HEX].decode()])})

    tiers, roots = [], []
    while True:
        blocks = _stored(entries.withColumn("block", F.expr(f"position div {span}")).groupBy("tree", "block").applyInArrow(
            build, f"tree {kind}, block long, total long, nodes binary, digest string"), f"{path}/tier_{len(tiers)}")
        tiers.append(blocks)
        roots.append(blocks.where(F.col("total") <= span).select("tree", "digest"))
        higher = blocks.where(F.col("total") > span)
        if higher.isEmpty():
            return tiers, reduce(DataFrame.unionByName, roots)
        entries = higher.select("tree", F.col("block").alias("position"), "digest",
                                F.expr(f"(total + {span - 1}) div {span}").alias("total"))


def _with_blocks(above: DataFrame, blocks: DataFrame) -> DataFrame:
    """``blocks`` with the siblings ``above`` their roots."""
    above = above.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "above")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).select(
        *blocks.columns, "above")


def _entry_paths(blocks: DataFrame, span: int) -> DataFrame:
    """``(tree, block, above)`` of every entry of ``blocks``, an entry being a block of the tier below."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.schema([batch.schema.field("tree"), ("block", pa.int64()), batch.schema.field("above")])
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                height, first = block_height(row["total"], span), row["block"] * span
                yield pa.RecordBatch.from_pylist([
                    {"tree": row["tree"], "block": first + entry,
                     "above": [{"before": b, "after": a} for b, a in block_siblings(row["nodes"], height, entry)] + row["above"]}
                    for entry in range(min(row["total"] - first, span))], kind)

    return blocks.mapInArrow(walk, f"tree {blocks.schema['tree'].dataType.simpleString()}, block long, above {_PATH}")


def _block_paths(tiers: list[DataFrame], above: DataFrame, span: int) -> DataFrame:
    """The lowest tier's blocks with the siblings above their roots, given those above each tree's root."""
    reached = None
    for blocks in reversed(tiers):
        tops = blocks.where(F.col("total") <= span).select(F.col("tree").alias("_tree"), "block")
        tops = above.join(tops, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "block", "above")
        reached = _with_blocks(tops if reached is None else tops.unionByName(_entry_paths(reached, span)), blocks)
    return reached


def prove_rows(rows: DataFrame, path: str, span: int = FAN_OUT ** BLOCK_HEIGHT) -> DataFrame:
    """Build a manifest of ``rows(tree, id, digest, presented)`` under ``path`` and check every row against it.

    Leaves stand in their tree by id, then digest; trees by name, nulls first. ``presented`` is the digest of the row as
    found later. The result has a row for each given one: ``id``, ``leaf``, its tree's ``subroot``, the ``root`` over all
    trees, ``proof`` (the digest of all siblings from leaf to root), ``folded_root`` (the root that the presented digest
    and the siblings give) and ``verified`` (whether that is the root). Repeated rows are leaves of their own. ``path``
    must not exist yet. ``span``, the entries of a full block, is a power of sixteen.
    """
    leaves = number_rows(rows, f"{path}/leaves", "tree", "id", "digest")
    tiers, subroots = build_trees(leaves.select("tree", "position", "total", "digest"), f"{path}/trees", span)
    groups = number_rows(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("name"), "digest"),
                         f"{path}/groups", "all", "name").withColumnRenamed("all", "tree")
    upper, top = build_trees(groups.select("tree", "position", "total", "digest"), f"{path}/top", span)
    none = top.select("tree", F.array().cast(_PATH).alias("above"))
    above = _entry_paths(_block_paths(upper, none, span), span).select(F.col("block").alias("position"), "above")
    above = groups.join(above, "position").select(F.col("name").alias("tree"), "above")
    blocks = _block_paths(tiers, above, span)
    blocks = blocks.join(subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot")),
                         F.col("tree").eqNullSafe(F.col("_tree"))).crossJoin(F.broadcast(top.select(F.col("digest").alias("root"))))
    kind = rows.schema["id"].dataType.simpleString()

    def prove(mine: pa.Table, block: pa.Table) -> pa.Table:
        stored = block.to_pylist()[0]
        height, above = block_height(stored["total"], span), [(p["before"], p["after"]) for p in stored["above"]]
        proofs, folded = [], []
        for position, digest in zip(mine["position"].to_pylist(), mine["presented"].to_pylist(), strict=True):
            siblings = block_siblings(stored["nodes"], height, position % span) + above
            proofs.append(sha256("".join(b + a for b, a in siblings).encode()).hexdigest())
            for before, after in siblings:
                digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
            folded.append(digest)
        return pa.table({"id": mine["id"], "leaf": mine["digest"], "subroot": [stored["subroot"]] * len(mine),
                         "root": [stored["root"]] * len(mine), "proof": proofs, "folded_root": folded,
                         "verified": [f == stored["root"] for f in folded]})

    return (leaves.withColumn("block", F.expr(f"position div {span}")).groupBy("tree", "block")
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(
                prove, f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"))
