"""Document operators against plain Python versions, on small rows with nulls, blanks, ties and repeats."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retention.llm import jobs
from retention.llm.chat_format import ChatTemplate, chat_digests, format_chats
from retention.llm.language_id import UNKNOWN, fit_languages, identify_languages
from retention.llm.line_dedup import remove_repeated_lines
from retention.llm.simhash_dedup import BKTree, _shard_links, simhash_groups

PASSAGE = " ".join(f"word{i}" for i in range(60))
SPLIT_PASSAGE = [" ".join(f"part{i}x{j}" for j in range(20)) for i in range(3)]
DOCS = [
    (1, f"intro one\n{PASSAGE}\nend one", "en"), (2, f"other\n  {PASSAGE}  \nrest", "en"), (3, None, None), (4, "", "en"),
    (5, "\n".join(["a", *SPLIT_PASSAGE, "b"]), "fr"), (6, "\n".join([*SPLIT_PASSAGE, "", "c"]), "fr"),
    (7, "short line\nshort line", "en"), (8, "short line\nshort line", "en"), (9, "\n".join([PASSAGE] * 3), None),
    (10, " ".join(["tail"] * 5000), "fr"), (10, " ".join(["tail"] * 5000), "fr"), (11, "\t\n \x0b", "en"),
    (12, "123 456 !!", "en"), (None, "no id at all here", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside the text have names that the operators use inside."""
    return spark.createDataFrame([(*d, i, "kept") for i, d in enumerate(DOCS)],
                                 "doc_id long, text string, lang string, line int, hash string").repartition(3)


def test_repeated_passages_go_and_the_rest_stays(docs):
    got = {r["line"]: r for r in remove_repeated_lines(docs).collect()}
    assert len(got) == len(DOCS) and {r["hash"] for r in got.values()} == {"kept"}
    changed = {1: "other\nrest", 5: "\nc", 8: ""}
    for i, (_, text, _) in enumerate(DOCS):
        assert got[i]["text"] == changed.get(i, text)


def test_first_occurrence_within_a_text_stays(spark):
    one = spark.createDataFrame([(1, "\n".join(["start", PASSAGE, "between", PASSAGE, "end"]))], "doc_id long, text string")
    assert remove_repeated_lines(one).first()["text"] == "\n".join(["start", PASSAGE, "between", "end"])


@pytest.mark.parametrize("end", ["\r", "\t", "\u00a0 \t", "\u3000"])
def test_white_space_at_line_ends_does_not_hide_a_copy(spark, end):
    copy = f"{end}\n".join([*SPLIT_PASSAGE[:2], end, SPLIT_PASSAGE[2], "new"])
    two = spark.createDataFrame([(1, "\n".join(SPLIT_PASSAGE)), (2, copy)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in remove_repeated_lines(two).collect()}
    assert kept[1] == "\n".join(SPLIT_PASSAGE) and kept[2].split() == ["new"]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_plain_version(docs):
    rows = simhash_groups(docs).collect()
    text_of = {d[0]: d[1] for d in DOCS}
    assert len(rows) == len(DOCS)
    codes = {r["doc_id"]: r["code"] % 2**64 for r in rows}
    assert codes == {i: plain_simhash(t) for i, t in text_of.items()}
    known = {i: c for i, c in codes.items() if i is not None}
    group = {i: i for i in known}
    for _ in known:
        group = {i: min(group[j] for j in known if (known[i] ^ known[j]).bit_count() <= 3) for i in known}
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group


def test_one_row_of_each_group_stays(spark):
    near = " ".join(f"word{i}" for i in range(400))
    rows = [(5, near), (5, near), (3, near + " more"), (None, near), (None, "only without an id"), (None, "only without an id"),
            (None, "another text"), (7, "given twice"), (7, "given twice"), (7, "same id but other words"), (8, "alone")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, version string").repartition(3)
    want = [(3, near + " more", "kept"), (7, "given twice", "kept"), (7, "same id but other words", "kept"), (8, "alone", "kept"),
            (None, "another text", "kept"), (None, "only without an id", "kept")]
    assert sorted(map(tuple, jobs.keep_one_of_each(docs).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("size", [2, 5, 600])
def test_tree_equals_brute_force(size):
    """Fingerprints of one shard, many of them a few bits from each other."""
    rng = np.random.default_rng(size)
    codes = np.repeat(rng.integers(0, 2**48, size // 20 + 1, np.uint64), 40)
    for _ in range(4):
        codes ^= np.uint64(1) << rng.integers(0, 48, len(codes), np.uint64)
    codes = rng.permutation(np.unique(codes))[:size]
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    for row in range(0, size, 7):
        tree = BKTree(codes)
        pivot, children = tree.root
        assert len(codes) == size and pivot == 0 and children
        assert sorted(tree.take(row, 3)) == np.flatnonzero(near[row]).tolist()
    want, got = np.arange(size), np.arange(size)
    for _ in range(size):
        want = np.where(near, want, size).min(axis=1)
    for a, b in _shard_links(codes, 3):
        assert near[a, b] and got[a] != got[b]
        got[got == max(got[a], got[b])] = min(got[a], got[b])
    assert (got == want).all()


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert remove_repeated_lines(none).count() == 0
    assert simhash_groups(none).count() == 0
    assert identify_languages(none, fit_languages(none)).count() == 0
    assert identify_languages(docs, fit_languages(none)).where(F.col("language.lang") != UNKNOWN).count() == 0


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    judged = identify_languages(docs.where(held), fit_languages(docs.where(~held)))
    right, total, score = judged.where("lang is not null").agg(
        F.sum((F.col("language.lang") == F.col("lang")).cast("int")), F.count("*"), F.max("language.score")).first()
    assert right > 0.98 * total and score <= 1


def test_texts_without_letters_have_no_language(docs):
    got = {r["line"]: r["language"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert all((got[i]["lang"] == UNKNOWN) == (i in (2, 3, 11, 12)) for i in got)


def test_texts_with_letters_stay_without_labels(docs):
    got = jobs.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert got.columns == docs.columns
    assert {r["line"] for r in got.collect()} == set(range(len(DOCS))) - {2, 3, 11, 12}


def test_chats_round_trip(spark):
    # Made-up turns, among them texts that consist of the template's own marks.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"[\INST] <\\s> é"),
             (1, 3, "assistant", "twice"), (2, 0, "tool]", "[TEXT]x"), (2, 1, None, None), (2, 1, None, None), (3, 0, "assistant", "")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    template = ChatTemplate()
    for row in chats.collect():
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == row["conv_id"])
        assert template.parse(row["formatted"]) == [(r, x) for _, r, x in own]
        learned = [template.unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss_spans"]]
        assert learned == [x for _, r, x in own if r == "assistant"]
    first = chat_digests(chats).where("conv_id = 1").first()
    assert first["loss_sha256"] == sha256((turns[2][3] + "twice").encode()).hexdigest()
    assert chat_digests(chats.where("conv_id = 9")).count() == 0


def test_crc_split_is_that_of_python(spark):
    assert spark.range(1).select(F.crc32(F.lit("17"))).first()[0] == zlib.crc32(b"17")
