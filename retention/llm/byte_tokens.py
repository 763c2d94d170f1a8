"""Byte-level BPE token ids for Arrow columns of text, through the tokenizers library.

A byte-level BPE vocabulary splits a text by a pattern before it merges, so the ids of a text are those of chunks cut
at places where the pattern always splits. Corpora repeat their chunks: each worker encodes a chunk once with
the library, keeps the ids, and assembles texts by numpy gathers. Texts with a space between two other white-space
characters, or a newline beside a white-space character outside ASCII, where that law does not hold, go through the
library whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
MAX_CHUNKS = 400_000
BLOCK_BYTES = 4_000_000
_WHITE, _VISIBLE = r"[\s\x0b\x{85}\p{Z}]", r"[^\s\x0b\x{85}\p{Z}]"
_WIDE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_UNCUT = f"{_WHITE} {_WHITE}|\n{_WIDE}|{_WIDE}\n"
_JOINED = 200
_SPACE, _NEWLINE, _WHITE_KIND, _OTHER, _STOP, _LETTER = range(6)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 11, 12, 13]] = _WHITE_KIND
_KIND[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE
_KIND[[ord("."), ord(",")]] = _STOP
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _LETTER


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Source indices of consecutive segments: segment i covers ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def strings(texts: pa.Array) -> list[str]:
    """Python strings of an Arrow array without nulls."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Slices ``(first row, texts)`` of about ``block_bytes`` each; nulls become empty, a longer text stands alone."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + block_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class ChunkTokens:
    """Ids of texts put together from chunks; a chunk is encoded once and kept, in bounded memory."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.int32)
        self.used = 0

    def _learn(self, chunks: pa.Array) -> None:
        raise NotImplementedError

    def _keep(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first, count = len(self.known), len(words)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while first + count > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.lengths[first:first + count] = sizes
        self.starts[first:first + count] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.known.update(zip(words, range(first, first + count), strict=True))

    def _assemble(self, chunks: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that ``chunks`` make up, ``counts`` chunks each, and the number of ids of each text."""
        if len(self.known) > MAX_CHUNKS:
            self._forget()
        coded = chunks.dictionary_encode()
        entry = np.fromiter(map(self.known.get, strings(coded.dictionary), repeat(-1)), np.int64)
        if (entry < 0).any():
            new = coded.dictionary.filter(pa.array(entry < 0))
            self._learn(new)
            entry[entry < 0] = [self.known[c] for c in strings(new)]
        entry = entry[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[entry]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.pool[gather(self.starts[entry], lengths)], np.diff(ends)


class ByteTokens(ChunkTokens):
    """Token ids of text columns by one tokenizers file; special-token strings in a text are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.newline = vocabulary["Ċ"]

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: pa.Array) -> None:
        """Encode new chunks and keep their ids. Plain chunks are encoded many at a time and cut apart after."""
        spaced = pc.match_substring_regex(chunks, f"^ {_VISIBLE}+$")
        bare = pc.match_substring_regex(chunks, f"^{_VISIBLE}+$")
        for kind, joint in ((spaced, ""), (bare, "\n"), (pc.invert(pc.or_(spaced, bare)), None)):
            words = strings(chunks.filter(kind))
            if joint is None:
                each = self._library_ids(words)
                ids, sizes = np.concatenate([*each, np.zeros(0, np.int32)]), np.array([len(x) for x in each], np.int64)
            else:
                runs = [joint + joint.join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)]
                ids = np.concatenate([*self._library_ids(runs), np.zeros(0, np.int32)])
                first = self.spaced[ids] if joint == "" else ids == self.newline
                sizes = np.diff(np.append(np.flatnonzero(first), len(ids)))
                if joint:
                    ids, sizes = ids[~first], sizes - 1
            if len(sizes) != len(words):
                raise ValueError("the vocabulary merges across white space; its chunks cannot be encoded apart")
            self._keep(words, ids, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        odd = pc.match_substring_regex(texts, _UNCUT).to_numpy(zero_copy_only=False)
        if odd.any():
            return self._encode_mixed(texts, odd)
        return self._assemble(*cut_texts(texts))

    def _encode_mixed(self, texts: pa.Array, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = iter(self._library_ids(texts.filter(pa.array(odd)).to_pylist()))
        rest = texts.filter(pa.array(~odd))
        ids, sizes = self.encode(rest) if len(rest) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        plain = iter(np.split(ids, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        each = [next(whole if o else plain) for o in odd]
        return np.concatenate(each), np.array([len(x) for x in each], np.int64)


def cut_texts(texts: pa.Array, stops: bool = True, join_spaces: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts as one array without copying, and the number of chunks of each text.

    A chunk starts at each text's start, at every space (or at the first of several, with ``join_spaces``), around a
    newline between visible characters, and with ``stops`` at a stop or comma after a letter or digit: the split
    pattern of byte-level BPE has a boundary at each of these places.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[low:high] if data is not None else np.zeros(0, np.uint8)
    kind = _KIND[raw]
    start = kind == _SPACE
    before, here = kind[:-1], kind[1:]
    visible = before >= _OTHER
    if join_spaces:
        start[1:] &= before != _SPACE
    start[1:] |= (here == _NEWLINE) & visible
    if stops:
        start[1:] |= (here == _STOP) & (before == _LETTER)
        # U+00C0 to U+00FF are letters but for the signs of multiplication and division.
        latin = (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7)
        start[2:] |= (here[1:] == _STOP) & latin
    start[2:] |= (here[1:] >= _OTHER) & (before[1:] == _NEWLINE) & visible[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0] - low
    start[begins] = True
    at = np.flatnonzero(start)
    counts = np.diff(np.searchsorted(at, offsets - low))
    bounds = np.append(at, high - low) + low
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int64)), data), counts


@lru_cache(maxsize=1)
def byte_tokens(path: str) -> ByteTokens:
    """One encoder for each worker process and file."""
    return ByteTokens(path)
