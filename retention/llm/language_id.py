"""Language identification by error-correcting output codes.

Every language has a binary codeword. One classifier per bit tells from a text's letter n-grams whether the language
has that bit set; the codeword with the least loss over all bits, weighted by how well each bit separates the
languages, names the language. Languages whose losses lie close together make the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.byte_tokens import text_blocks

UNKNOWN = "und"
BUCKETS = 1 << 15
BLOCK_BYTES = 1_000_000
#: A text is ambiguous if the best language is less than this many times as likely as the next.
CLOSE = 1.25
#: Letters in lower case, other characters as one space; bytes of other scripts stay as they are.
_FOLD = np.full(256, 32, np.uint64)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _grams(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 3-byte windows of the folded texts, and the text of each; pure space is left out."""
    offsets = np.frombuffer(block.buffers()[1], np.int64)[block.offset:block.offset + len(block) + 1]
    data = block.buffers()[2]
    raw = np.frombuffer(data if data is not None else b"", np.uint8)[offsets[0]:offsets[-1]]
    # Two spaces between texts, so that no window holds letters of two of them.
    text = np.repeat(np.arange(len(block)), np.diff(offsets))
    folded = np.full(len(raw) + 2 * len(block) + 2, 32, np.uint64)
    folded[np.arange(len(raw)) + 2 * text + 2] = _FOLD[raw]
    owner = np.repeat(np.arange(len(block)), np.diff(offsets) + 2)
    window = folded[:-2] << np.uint64(16) | folded[1:-1] << np.uint64(8) | folded[2:]
    held = np.flatnonzero(window != 0x202020)
    spread = window[held] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)
    return spread.astype(np.int64), owner[np.minimum(held, len(owner) - 1)] if len(owner) else held


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all ways to split up to seven languages, else random well-spread ones."""
    if not languages:
        return np.zeros((0, 0))
    if languages <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, float).reshape(-1, languages).T
    rng = np.random.default_rng(languages)
    bits = 16 * int(np.ceil(np.log2(languages)))
    trials = [rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)]
    return max(trials, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Bit classifiers over n-gram buckets, the languages' codewords, and the expected margin of each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Loss of every language for rows of bit margins; bits count by how far they hold the languages apart."""
        trust = self.scale / max(self.scale.sum(), 1e-12)
        against = -margins[:, None, :] / np.maximum(self.scale, 1e-12) * self.codes[None]
        return np.logaddexp(0, 4 * against) @ trust

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is ambiguous, for each text."""
        best, score, close = [], [], []
        for _, block in text_blocks(texts, BLOCK_BYTES):
            gram, owner = _grams(block)
            counts = np.maximum(np.bincount(owner, minlength=len(block)), 1)
            margins = np.stack([np.bincount(owner, self.weights[gram, b], len(block)) / counts
                                for b in range(self.codes.shape[1])], axis=1) if self.codes.size else np.zeros((len(block), 0))
            odds = np.exp(-4 * self.losses(margins))
            odds /= odds.sum(axis=1, keepdims=True)
            ranked = np.sort(odds, axis=1)
            best += [self.languages[i] for i in odds.argmax(axis=1)]
            score.append(ranked[:, -1])
            close.append(ranked[:, -1] < CLOSE * ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(block), bool))
        return best, np.concatenate([*score, []]), np.concatenate([*close, []]).astype(bool)


def fit_languages(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
                  sample_rows: int = 20_000) -> LanguageModel:
    """Learn from whole texts with a non-null label; above ``sample_rows`` labelled rows, from about that many.

    The sample is drawn by a hash of the key, so that it is the same on every run. Only the number of each n-gram
    bucket by language reaches the driver.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, sample_rows / max(docs.where(F.col(label_col).isNotNull()).count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), key_col), F.lit(1_000_000)) < int(1_000_000 * share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["label"].to_pylist()
            for row, block in text_blocks(batch["text"], BLOCK_BYTES):
                gram, owner = _grams(block)
                labels = np.array(names[row:row + len(block)], object)
                for name in set(labels):
                    # Each text counts as one, so that long texts do not speak for their language.
                    weight = 1 / np.maximum(np.bincount(owner, minlength=len(block)), 1)
                    mine = (labels == name)[owner]
                    total[name] = total.get(name, 0) + np.bincount(gram[mine], weight[owner[mine]], BUCKETS)
        for name, sums in total.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(sums[used])],
                                             ["label", "bucket", "weight"])

    rows = (sample.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
            .mapInArrow(count, "label string, bucket long, weight double")
            .groupBy("label", "bucket").agg(F.sum("weight").alias("weight")).toArrow())
    languages = tuple(sorted(set(rows["label"].to_pylist())))
    share_of = np.full((len(languages), BUCKETS), 1e-6)
    index = {name: i for i, name in enumerate(languages)}
    label = np.array([index[x] for x in rows["label"].to_pylist()], np.int64)
    np.add.at(share_of, (label, rows["bucket"].to_numpy().astype(np.int64)), np.round(rows["weight"].to_numpy(), 6))
    share_of /= share_of.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.stack([share_of[codes[:, b] == side].mean(axis=0) for b in range(codes.shape[1])], axis=1)
             if codes.size else np.zeros((BUCKETS, 0)) for side in (1, -1)]
    weights = np.clip(np.log(sides[0] / sides[1]), -4, 4) if codes.size else sides[0]
    scale = ((share_of @ weights) * codes).min(axis=0) if codes.size else np.zeros(0)
    return LanguageModel(languages, codes, weights, np.maximum(scale, 0))


def has_letter(text_col: str = "text") -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``language``: ``lang``, ``score`` from 0 to 1 and ``ambiguous``.

    Texts that are null or have no letter are ``und`` with score 0, as is every text under a model without languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in shared.value.predict(texts)], ["lang", "score", "ambiguous"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if not model.languages:
        return docs.withColumn("language", none)
    return docs.withColumn("language", F.when(has_letter(text_col), predict(text_col)).otherwise(none))
