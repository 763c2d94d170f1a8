"""Token operators against the tokenizer libraries themselves."""

import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from retention.llm.byte_tokens import byte_tokens, text_blocks, tokenizer_path
from retention.llm.packing import pack, plan_sequences, token_pieces
from retention.llm.piece_tokens import decode_pieces, encode_pieces, piece_tokens
from retention.llm.token_files import ids_crc32, read_token_files, write_token_files

BYTE_BPE, PIECE_BPE = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
TEXTS = ["", None, " ", "  ", "a  b", "a   b", "a\n \nb", "\n \n", " \n a", "a\n", "ends  ", " lead", "don't 's 3,4 5.6, i.e.",
         "é 漢字 ﬁ ① 😀 👍🏽", "a\x00 b", "\x1c \x1c a", "日本 　x", "\x85 \x85", "tab\t\t x  y", "▁ ▁▁x", "<0x0A> </s> <|endoftext|>",
         "Répaaux, la éaux. Pas×, ÷. ²." * 50, "x" * 3000, "long words " * 4000]


def test_byte_ids_equal_the_library():
    tokens = byte_tokens(BYTE_BPE)
    for _, block in text_blocks(pa.array(TEXTS), 1000):
        ids, sizes = tokens.encode(block)
        want = [e.ids for e in tokens.library.encode_batch(block.to_pylist(), add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_random_white_space_gives_the_library_ids():
    white = [*" \n\t\r\x0b\x0c", *map(chr, (0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]
    marks = ["a", "Ab", "é", "9", ".", ",", "'s", "!", "×", "日本", "Ж", "😀", "½", "\u200b", "\ufeff", "\x1c"]
    rng, tokens = np.random.default_rng(8), byte_tokens(BYTE_BPE)
    for few in (white, ["\n", " ", "\xa0"]):
        texts = ["".join(rng.choice(few if w else marks) for w in rng.random(rng.integers(1, 10)) < 0.5) for _ in range(15_000)]
        ids, sizes = tokens.encode(pa.array(texts, pa.large_string()))
        want = [e.ids for e in tokens.library.encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_pieces_equal_the_library_and_decode(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").select(
        "id", encode_pieces("text", PIECE_BPE).alias("ids"))
    library = piece_tokens(PIECE_BPE).library
    for row in rows.select("id", "ids", decode_pieces("ids", PIECE_BPE).alias("text")).collect():
        want = library.encode(TEXTS[row["id"]] or "", add_eos=True)
        assert row["ids"] == want and row["text"] == library.decode(want)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length long").repartition(3)


@pytest.fixture(scope="module")
def expected():
    encoded = byte_tokens(BYTE_BPE).library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [np.array([*e.ids, 0], "<u4") for e in encoded]


def test_packed_pieces_hold_every_token_once(docs, expected):
    rows = pack(token_pieces(docs, BYTE_BPE, 256), 256).collect()
    placed, found = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == placed.get(r["sequence_id"], 0)
        placed[r["sequence_id"]] = r["offset"] + r["length"]
        found[r["doc_id"], r["piece"]] = (r["start"], bytes(r["ids"]))
    assert max(placed.values()) <= 256
    for i, ids in enumerate(expected):
        pieces = [found[k] for k in sorted(found) if k[0] == i]
        assert b"".join(p for _, p in pieces) == ids.tobytes() and len(pieces) == -(-len(ids) // 256)
        assert [s for s, _ in pieces] == np.cumsum([0, *[len(p) // 4 for _, p in pieces[:-1]]]).tolist()


def test_plan_uses_every_piece_and_fills_sequences():
    counts = {7: 3, 5: 4, 4: 1, 3: 6, 2: 2, 10: 1}
    plan = plan_sequences(counts, 10)
    used = {}
    for pattern, times in plan:
        assert sum(n * c for n, c in pattern.items()) <= 10
        for n, c in pattern.items():
            used[n] = used.get(n, 0) + c * times
    assert used == counts
    assert sum(t for _, t in plan) == -(-sum(n * c for n, c in counts.items()) // 10)
    assert plan_sequences({}, 10) == []


def test_unpackable_lengths_have_no_place(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 11), (4, 5), (4, 5)], "id int, length int")
    got = sorted((r["id"], r["offset"]) for r in pack(rows, 10).collect() if r["sequence_id"] is not None)
    assert [i for i, _ in got] == [1, 4, 4] and pack(rows, 10).count() == 5


def test_token_files_read_back(spark, docs, expected, scratch):
    path = f"{scratch}/{uuid4().hex}"
    write_token_files(docs, path, BYTE_BPE)
    rows = read_token_files(spark, path).withColumn("crc", ids_crc32("ids")).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row["start"], row["n_tokens"], row["crc"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
