"""Packing of token pieces into sequences of a fixed capacity by minimum bin slack.

Only lengths matter for packing, and there are at most as many as the capacity. For one sequence at a time, the longest
piece left is joined by the combination of other lengths that fills the rest best, found by subset sums over a bitset;
the combination is used as often as the pieces left allow, then removed. The plan is therefore a short list however
many pieces there are, and Spark deals the pieces to it by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.byte_tokens import END_ID, byte_tokens, text_blocks
from retention.session import checkpoint


def _fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``left`` has the lengths in descending order."""
    reach, steps = 1, []
    for length, count in left.items():
        part = 1
        count = min(count, room // length)
        while count and not reach >> room & 1:
            part = min(part, count)
            steps.append((length, part, reach))
            reach |= reach << length * part & (2 << room) - 1
            count -= part
            part *= 2
    top = reach.bit_length() - 1
    used: dict[int, int] = {}
    for length, part, before in reversed(steps):
        if not before >> top & 1:
            used[length] = used.get(length, 0) + part
            top -= length * part
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces of each length, number of sequences)`` for pieces counted by length, each at most the capacity."""
    left = dict(sorted(((n, c) for n, c in counts.items() if c), reverse=True))
    plan = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        used = _fullest(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[n] // c for n, c in used.items())
        plan.append((used, times))
        for n, c in used.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """By length, rows ``(first rank, pieces per sequence, first sequence, offset)`` in ascending order of rank."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for used, times in plan:
        offset = 0
        for length, count in used.items():
            slots.setdefault(length, []).append((taken.get(length, 0), count, sequence, offset))
            taken[length] = taken.get(length, 0) + count * times
            offset += length * count
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences as the plan finds, gapless from offset 0.

    Lengths must be between 1 and the capacity; rows with another or a null length get nulls. Rows that are equal in
    everything are separate pieces. The input is checkpointed once, so that every retry deals the same pieces.
    """
    pieces = checkpoint(pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("length")))
    fits = F.col("length").between(1, capacity)
    parts = pieces.withColumn("part", F.spark_partition_id())
    order = Window.partitionBy("part", "length").orderBy(F.xxhash64("row"))
    counts = checkpoint(parts.where(fits).groupBy("part", "length").agg(F.count("*").alias("pieces")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (parts.where(fits).withColumn("rank", F.row_number().over(order) - 1)
              .join(counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), ["part", "length"])
              .select("row", "length", (F.col("rank") + F.col("before")).alias("rank")))
    totals = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = _slots(plan_sequences(totals, capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        found = np.zeros((2, len(lengths)), np.int64)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            slot = slots[int(size)]
            first, each, sequence, offset = slot[np.searchsorted(slot[:, 0], ranks[rows], side="right") - 1].T
            past = ranks[rows] - first
            found[:, rows] = sequence + past // each, offset + past % each * size
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", "rank")).select("row.*", "place.sequence_id", "place.offset")
    none = F.lit(None).cast("long")
    return placed.unionByName(pieces.where(~F.coalesce(fits, F.lit(False)))
                              .select("row.*", none.alias("sequence_id"), none.alias("offset")))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids)``: each text's token ids and an end id, cut only where longer than the capacity.

    Pieces are counted from the text's end, so that only the first one may be short. ``ids`` holds little-endian
    unsigned 32-bit integers. Null texts count as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch["text"]):
                ids, sizes = byte_tokens(tokenizer).encode(block)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, END_ID).astype("<u4")
                sizes = sizes + 1
                count = (sizes + capacity - 1) // capacity
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                short = sizes - (count - 1) * capacity
                length = np.where(piece == 0, short[doc], capacity)
                start = np.where(piece == 0, 0, short[doc] + (piece - 1) * capacity)
                at = np.concatenate([[0], 4 * np.cumsum(length)])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                    None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(ids.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(doc + row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), data], [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")
