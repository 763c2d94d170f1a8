"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds all adjacent pairs whose joint piece is in the vocabulary, best
score first, the leftmost of equals; each merge puts the new neighbours on the agenda. Characters outside the
vocabulary become byte pieces. Merges never cross the start of a space, so chunks are encoded once and kept; every
new chunk is checked against the sentencepiece library, batch by batch.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from retention.llm.byte_tokens import ChunkTokens, cut_texts, strings, text_blocks

SPACE = "▁"


class PieceTokens(ChunkTokens):
    """Encoder and decoder for one sentencepiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.pieces = {library.id_to_piece(i): i for i in ids if not (
            library.is_control(i) or library.is_byte(i) or library.is_unknown(i) or library.is_unused(i))}
        self.rank = {p: -library.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = library.eos_id()
        joints = {a + b for p in self.pieces for a, b in zip(p, p[1:], strict=False)}
        if any(a != SPACE and b == SPACE or "\n" in (a, b) for a, b in joints):
            raise ValueError("the vocabulary merges across spaces or lines; its chunks cannot be encoded apart")
        self.stops = not any(b in ".," and (a.isascii() and a.isalnum() or "À" <= a <= "ÿ") for a, b in joints)
        self._pair_tables()

    def _pair_tables(self) -> None:
        """Numbers for all symbols that merges can meet, and the sorted pairs of them that make a piece."""
        symbols = dict.fromkeys([*self.pieces, *sorted({c for p in self.pieces for c in p})])
        number = {text: i for i, text in enumerate(symbols)}
        self.piece_of = np.array([self.pieces.get(text, -1) for text in symbols], np.int32)
        self.symbol_of = np.full(1 << 16, -1, np.int32)
        for text, i in number.items():
            if len(text) == 1 and ord(text) < 1 << 16:
                self.symbol_of[ord(text)] = i
        self.symbol_of[32] = self.symbol_of[ord(SPACE)]
        pairs = sorted((number[p[:k]] * len(number) + number[p[k:]], number[p], self.rank[p])
                       for p in self.pieces for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pair, self.joint = (np.array([x[i] for x in pairs], np.int64) for i in (0, 1))
        self.pair_rank = np.array([x[2] for x in pairs])

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs in the table, or -1."""
        key = left.astype(np.int64) * len(self.piece_of) + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where((self.pair[at] == key) & (left >= 0) & (right >= 0), at, -1)

    def _merge_many(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols, padded by -1, side by side: each round takes every row's first agenda entry."""
        done = symbols.copy()
        live = np.arange(len(symbols))
        place = self._look_up(symbols[:, :-1], symbols[:, 1:])
        rank = np.where(place >= 0, self.pair_rank[place], np.inf)
        while True:
            at = rank.argmin(axis=1)
            going = rank[np.arange(len(rank)), at] < np.inf
            if not going.all():
                done[live[~going], :symbols.shape[1]] = symbols[~going]
                done[live[~going], symbols.shape[1]:] = -1
                live, symbols, place, rank, at = (x[going] for x in (live, symbols, place, rank, at))
            if not len(live):
                return done
            row = np.arange(len(live))
            merged = self.joint[place[row, at]]
            keep = np.ones(symbols.shape, bool)
            keep[row, at + 1] = False
            symbols = symbols[keep].reshape(len(row), -1)
            symbols[row, at] = merged
            place, rank = (x[keep[:, 1:]].reshape(len(row), -1) for x in (place, rank))
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < rank.shape[1]))
                new = self._look_up(symbols[has, side[has]], symbols[has, side[has] + 1])
                place[has, side[has]] = new
                rank[has, side[has]] = np.where(new >= 0, self.pair_rank[new], np.inf)
            if not rank.shape[1]:
                done[live, :1], done[live, 1:] = symbols, -1
                return done

    def merge(self, text: str) -> list[int]:
        """Ids of a chunk whose spaces are written as in the vocabulary."""
        rank = self.rank
        parts: list[str | None] = list(text)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(str.__add__, text, text[1:])) if pair in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            left = parts[i]
            j = after[i]
            if left is None or j >= size or len(left) + len(parts[j]) != len(pair) or left + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, None
            after[i] = j = after[j]
            if j < size:
                before[j] = i
                joint = pair + parts[j]
                if joint in rank:
                    heappush(agenda, (rank[joint], i, joint))
            j = before[i]
            if j >= 0:
                joint = parts[j] + pair
                if joint in rank:
                    heappush(agenda, (rank[joint], j, joint))
        ids = []
        for part in parts:
            if part is not None:
                known = self.pieces.get(part)
                ids += [self.bytes[b] for b in part.encode()] if known is None else [known]
        return ids

    def _learn(self, chunks: pa.Array) -> None:
        words = strings(chunks)
        sizes = pc.utf8_length(chunks).to_numpy()
        for low, high in ((0, 8), (8, 16), (16, 32), (32, sizes.max())):
            group = [words[i] for i in np.flatnonzero((sizes > low) & (sizes <= high))]
            if group:
                self._learn_group(group, min(high, 33))

    def _learn_group(self, words: list[str], width: int) -> None:
        codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
        symbols = np.where(codes < 1 << 16, self.symbol_of[np.minimum(codes, 0xFFFF)], -1)
        symbols[codes == 0] = -1
        length = np.array([len(w) for w in words])
        found = self._merge_many(symbols) if width <= 32 else symbols
        ids = np.where(found >= 0, self.piece_of[found], -1)
        # Long chunks, and those with characters that no piece holds, are merged one by one.
        alone = (length > 32) | ((symbols >= 0).sum(axis=1) < length) | ((found >= 0) & (ids < 0)).any(axis=1)
        ids[alone] = -1
        counts = (ids >= 0).sum(axis=1)
        flat = np.split(ids[ids >= 0], np.cumsum(counts)[:-1]) if alone.any() else None
        for i in np.flatnonzero(alone):
            flat[i] = np.array(self.merge(words[i].replace(" ", SPACE)), np.int32)
            counts[i] = len(flat[i])
        flat = ids[ids >= 0] if flat is None else np.concatenate(flat)
        self._check(words, flat, counts)
        self._keep(words, flat, counts)

    def _check(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Compare with the library; a newline keeps a chunk apart from the space that it puts before a text."""
        checked = self.library.encode(["\n" + w for w in words], num_threads=1)
        sizes = np.array([len(x) for x in checked])
        expected = np.array([i for x in checked for i in x[2:]], np.int32)
        if not np.array_equal(sizes - 2, counts) or not np.array_equal(expected, ids):
            raise ValueError("the library encodes some chunks otherwise; this is no merge-type vocabulary")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text with the end id; nulls count as empty."""
        found = []
        for _, block in text_blocks(texts):
            space, empty = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
            spaced = pc.if_else(pc.equal(block, empty), empty, pc.binary_join_element_wise(space, block, empty))
            ids, sizes = self._assemble(*cut_texts(pc.replace_substring(spaced, SPACE, " "), self.stops, True))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, self.end)
            found.append(pa.ListArray.from_arrays(np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32), pa.array(ids)))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def piece_tokens(path: str) -> PieceTokens:
    """One encoder for each worker process and file."""
    return PieceTokens(path)


def encode_pieces(text: Column | str, model: str) -> Column:
    """The ids of a text with an end id, as ``array<int>``; a null text counts as empty."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return piece_tokens(model).encode(texts)

    return encode(text)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """The text of a list of ids, by the library; a null list gives null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library, values = piece_tokens(model).library, lists.flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy())])
        texts = [library.decode(values[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)
