"""Near-duplicate documents by SimHash fingerprints, linked through Burkhard-Keller trees.

Two fingerprints at most ``radius`` bits apart agree exactly on one of ``radius + 1`` equal cuts of their bits. The
value of a cut names a shard; each fingerprint joins one shard per cut, and a shard's tree is built where its
fingerprints meet, so that nothing that grows with the corpus is broadcast. In a tree, children are keyed by their
Hamming distance to the parent, and a search follows only the edges within the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.arrow_groups import bounds, whole_groups
from retention.llm.byte_tokens import text_blocks
from retention.llm.components import connected_components
from retention.session import checkpoint

BITS = 64
BLOCK_BYTES = 1_000_000
SMALL = 32
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[32, *range(9, 14)]] = True

# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many slices of one byte array at once; ``data`` must have 8 spare bytes at its end."""
    words = np.ascontiguousarray(np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)))
    seed = np.uint64(seed)
    at, rest = starts.copy(), lengths.copy()
    with np.errstate(over="ignore"):
        out = np.full(len(at), seed + _P5, np.uint64)
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            lanes = [np.full(len(long), v, np.uint64) for v in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            live = np.arange(len(long))
            while len(live):
                row = long[live]
                for k, lane in enumerate(lanes):
                    lane[live] = _turn(lane[live] + words[at[row] + 8 * k] * _P2, 31) * _P1
                at[row] += 32
                rest[row] -= 32
                live = live[rest[row] >= 32]
            mixed = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
            for lane in lanes:
                mixed = (mixed ^ (_turn(lane * _P2, 31) * _P1)) * _P1 + _P4
            out[long] = mixed
        out += lengths.astype(np.uint64)
        row = np.flatnonzero(rest >= 8)
        while len(row):
            out[row] = _turn(out[row] ^ (_turn(words[at[row]] * _P2, 31) * _P1), 27) * _P1 + _P4
            at[row] += 8
            rest[row] -= 8
            row = row[rest[row] >= 8]
        row = np.flatnonzero(rest >= 4)
        out[row] = _turn(out[row] ^ ((words[at[row]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        at[row] += 4
        rest[row] -= 4
        row = np.flatnonzero(rest > 0)
        while len(row):
            out[row] = _turn(out[row] ^ (data[at[row]].astype(np.uint64) * _P5), 11) * _P1
            at[row] += 1
            rest[row] -= 1
            row = row[rest[row] > 0]
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))


def _bit_counts(raw: np.ndarray, offsets: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a block: how many shingle hashes have each bit set, and the number of shingles."""
    texts = len(offsets) - 1
    visible = ~_IS_WHITE[raw]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = visible[edges]
    words = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(words, offsets))
    counts, totals = np.zeros((texts, BITS), np.int64), np.maximum(per_text - size + 1, per_text > 0)
    if not len(words):
        return counts, totals
    # Words in one buffer with a space after each, so that a shingle is one slice whatever stood between its words.
    of_word = np.cumsum(begins)[visible] - 1
    sizes = np.bincount(of_word, minlength=len(words))
    buffer = np.full(int(sizes.sum()) + len(words) + 8, 32, np.uint8)
    buffer[np.arange(len(of_word)) + of_word] = _LOWER[raw[visible]]
    at = np.cumsum(sizes + 1) - (sizes + 1)
    first_word = np.cumsum(per_text) - per_text
    ends = np.cumsum(totals)
    shingle = np.arange(ends[-1]) + np.repeat(first_word - (ends - totals), totals)
    last = np.minimum(shingle + size - 1, np.repeat(first_word + per_text - 1, totals))
    hashes = xxh64(buffer, at[shingle], at[last] + sizes[last] - at[shingle], seed)
    # Eight one-byte counters in a long add up to 255 hashes at once.
    has = np.flatnonzero(totals)
    runs = (totals[has] + 254) // 255
    run_ends = np.cumsum(runs)
    cuts = np.repeat((ends - totals)[has], runs) + 255 * (np.arange(run_ends[-1]) - np.repeat(run_ends - runs, runs))
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        by_byte = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts[has, bit::8] = np.add.reduceat(by_byte, run_ends - runs, axis=0)
    return counts, totals


def _pieces(text: bytes, size: int, words: int = 100_000) -> Iterator[bytes]:
    """A very long text in pieces that share ``size - 1`` words, so that each shingle is in one of them."""
    starts: list[int] = []
    end, shared = 0, 0
    for match in _WORD.finditer(text):
        starts.append(match.start())
        end = match.end()
        if len(starts) == words + size - 1:
            yield text[starts[0]:end]
            starts = starts[words:]
            shared = size - 1
    if len(starts) > shared:
        yield text[starts[0]:end]


def simhash(texts: pa.Array, size: int = 3, seed: int = 42) -> np.ndarray:
    """The unsigned 64-bit SimHash of each text over its word shingles; no words: zero."""
    out = np.zeros(len(texts), np.uint64)
    for row, block in text_blocks(texts, BLOCK_BYTES):
        offsets = np.frombuffer(block.buffers()[1], np.int64)[block.offset:block.offset + len(block) + 1]
        data = block.buffers()[2]
        raw = np.frombuffer(data if data is not None else b"", np.uint8)[offsets[0]:offsets[-1]]
        if len(raw) > 4 * BLOCK_BYTES:
            parts = [_bit_counts(np.frombuffer(p, np.uint8), np.array([0, len(p)]), size, seed)
                     for p in _pieces(raw.tobytes(), size)]
            counts = sum((c for c, _ in parts), np.zeros((1, BITS), np.int64))
            totals = sum((t for _, t in parts), np.zeros(1, np.int64))
        else:
            counts, totals = _bit_counts(raw, offsets - offsets[0], size, seed)
        bits = (2 * counts > totals[:, None]).astype(np.uint64)
        out[row:row + len(block)] = (bits << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


class BKTree:
    """A tree over distinct fingerprints whose found members leave it; leaves below the root hold up to ``SMALL``."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.free = np.ones(len(codes), bool)
        self.root = self._grow(np.arange(len(codes)))

    def _grow(self, members: np.ndarray):
        """Nodes are ``[pivot, {distance to the pivot: child}]``; built without recursion, as paths can be long."""
        top: dict = {}
        todo = [(top, 0, members)]
        while todo:
            into, key, rows = todo.pop()
            if into is not top and len(rows) <= SMALL:
                into[key] = rows
                continue
            apart = np.bitwise_count(self.codes[rows[1:]] ^ self.codes[rows[0]])
            children: dict = {}
            into[key] = (int(rows[0]), children)
            todo += [(children, int(d), rows[1:][apart == d]) for d in np.unique(apart)]
        return top[0]

    def take(self, row: int, radius: int) -> np.ndarray:
        """Members within the radius of member ``row``, which leave the tree."""
        code, found, todo = self.codes[row], [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                pivot, children = node
                apart = int(np.bitwise_count(self.codes[pivot] ^ code))
                if apart <= radius and self.free[pivot]:
                    found.append(np.array([pivot]))
                for key in [k for k in children if abs(k - apart) <= radius]:
                    if isinstance(children[key], np.ndarray):
                        children[key] = children[key][self.free[children[key]]]
                        if not len(children[key]):
                            del children[key]
                            continue
                    todo.append(children[key])
            elif len(node):
                near = node[np.bitwise_count(self.codes[node] ^ code) <= radius]
                found.append(near[self.free[near]])
        rows = np.concatenate(found) if found else np.zeros(0, int)
        self.free[rows] = False
        return rows


def _shard_links(codes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one shard: each member is searched once, among those not reached."""
    tree = BKTree(codes)
    for start in range(len(codes)):
        if tree.free[start]:
            tree.free[start] = False
            todo = [start]
            while todo:
                row = todo.pop()
                for other in tree.take(row, radius).tolist():
                    yield row, other
                    todo.append(other)


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "shard"):
        shard, codes, nodes = (table[c].to_numpy() for c in ("shard", "code", "node"))
        codes = codes.view(np.uint64)
        at = bounds(shard)
        several = np.diff(at) > 1
        found = [np.array([*_shard_links(codes[start:stop], radius)], int).reshape(-1, 2) + start
                 for start, stop in zip(at[:-1][several], at[1:][several], strict=True)]
        a, b = np.concatenate([*found, np.zeros((0, 2), int)]).T
        yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])


def fingerprint_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``classes(code, node)`` that connect all codes within the radius (1 or more)."""
    cuts = radius + 1
    edges = [BITS * i // cuts for i in range(cuts + 1)]
    shard = F.array(*[F.shiftrightunsigned("code", low).bitwiseAND((1 << (high - low)) - 1) * cuts + i
                      for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))])
    return (classes.select(F.explode(shard).alias("shard"), "code", "node")
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(lambda batches: _links(batches, radius), "a long, b long"))


def fingerprint(text_col: str = "text", size: int = 3, seed: int = 42) -> Column:
    """The SimHash of a text column as a signed long."""
    @F.arrow_udf("long")
    def code(text: pa.Array) -> pa.Array:
        return pa.array(simhash(text, size, seed).view(np.int64))

    return code(F.col(text_col))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, radius: int = 3,
                   seed: int = 42) -> DataFrame:
    """``(id, code, component_id)`` per row of ``docs``: its fingerprint and the smallest id linked to it.

    Texts are split at ASCII white space with A-Z lower-cased, and shingles of ``size`` words hashed by XXH64. Texts
    that are null or hold no word have fingerprint zero and link like any other. A row without an id takes the
    component of an equal fingerprint, or null; it links nothing itself. Rows that repeat an id count as one document.
    """
    coded = checkpoint(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, size, seed).alias("code")))
    classes = coded.where("id is not null").groupBy("code").agg(F.min("id").alias("node"))
    components = connected_components(fingerprint_links(classes, radius))
    resolved = classes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(resolved, "code", "left").select(F.col("id").alias(id_col), "code", "component_id")


def surplus_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 3) -> DataFrame:
    """``(id, version, kept)`` of the texts of which rows must go so that one row of every near-duplicate group stays.

    A text is told by its id and ``version``, a hash of it, so that rows with equal or null ids are judged by what they
    hold. Each group keeps its smallest id, or a text without an id if none has one. Where ``kept`` is true, the text
    stays but stands in several rows.
    """
    texts = checkpoint(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                                   fingerprint(text_col).alias("code"))
                       .groupBy("id", "version", "code").agg(F.count("*").alias("copies")))
    place = F.struct(F.col("id").isNull().alias("without"), "id", "version")
    classes = texts.groupBy("code").agg(F.min(place).alias("first"))
    components = connected_components(fingerprint_links(classes.select("code", F.col("code").alias("node")), radius))
    first = (classes.join(components, F.col("code") == F.col("node"), "left")
             .groupBy(F.coalesce("component", "code").alias("component")).agg(F.min("first").alias("first"))
             .select(F.col("first.id").alias("first_id"), F.col("first.version").alias("first_version")))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("version") == F.col("first_version"))
    return checkpoint(texts.join(first, same, "left")
                      .select("id", "version", "copies", F.col("first_version").isNotNull().alias("kept"))
                      .where("not kept or copies > 1").drop("copies"))
