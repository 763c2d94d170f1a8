"""Web archives: exact round trips of made-up pages through small chunks."""

import glob
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from retention.llm.web_archive import read_warc, verified_records, write_warc

# Made-up pages: equal payloads, lines that look like the start of a record, split letters, nulls and a long text.
MARK = "\nWARC/1.1\r\n"
PAGES = [(5, "http://a.example/x y", "same"), (3, "http://a.example/", "same"), (9, None, "same"), (None, "u", "same"),
         (1, "http://b.example/ä", None), (2, "http://b.example/", ""), (4, "c", f"WARC/1.1\r\nx{MARK}{MARK}y\n"),
         (6, "c", "\nWARC/1.1"), (7, "c", "ß€" * 50 + "\r\n\r\n"), (8, "d\r\nWARC-Type: x", "\r\n" * 40), (10, "e", "long " * 9000)]


def expected(pages, least=0):
    out = []
    for i, _, text in pages:
        data = (text or "").encode()
        first = min(j for j, _, t in pages if (t or "") == (text or "") and j is not None)
        again = len(data) >= least and first != i
        out.append((i, len(data), b32encode(sha1(data).digest()).decode(), "revisit" if again else "response",
                    first if again else None))
    return sorted(out, key=str)


def result(records):
    return sorted(map(tuple, records.select("id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize(("chunk", "least"), [(7, 0), (1 << 20, 0), (64, 5)])
def test_records_come_back_whole(spark, scratch, chunk, least):
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("value", F.lit(1))
    write_warc(table.repartition(3), f"{scratch}/w", min_revisit_bytes=least, chunk_bytes=chunk)
    chunks = read_warc(spark, f"{scratch}/w")
    assert result(verified_records(chunks)) == expected(PAGES, least)
    texts = {}
    for r in chunks.where("record_type is null or record_type = 'response'").orderBy("record", "chunk").collect():
        assert len(r["data"]) <= chunk
        texts[r["id"]] = texts.get(r["id"], b"") + r["data"]
    assert all(texts[i] == (t or "").encode() for i, _, t in PAGES if i in texts) and {1, 3, 4, 6, 7, 8, 10} <= set(texts)


def test_files_split_anywhere(spark, scratch):
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_warc(table.coalesce(1), f"{scratch}/w", chunk_bytes=300, compression="none")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        spark.conf.set("spark.sql.files.maxPartitionBytes", 401)
        chunks = read_warc(spark, f"{scratch}/w")
        assert chunks.rdd.getNumPartitions() > 50
        assert result(verified_records(chunks)) == expected(PAGES)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_repeated_and_missing_rows(spark, scratch):
    rows = [(1, "u", "text " * 100)] * 2 + [(2, "u", "text " * 100)] * 2
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_warc(table.coalesce(1), f"{scratch}/w", chunk_bytes=100)
    assert [r[3:] for r in result(verified_records(read_warc(spark, f"{scratch}/w")))] == [
        ("response", None), ("response", None), ("revisit", 1), ("revisit", 1)]
    write_warc(table.limit(0), f"{scratch}/none")
    assert verified_records(read_warc(spark, f"{scratch}/none")).count() == 0


def test_damage_is_noticed(spark, scratch):
    write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{scratch}/w",
               chunk_bytes=9000, compression="none")
    (name,) = glob.glob(f"{scratch}/w/part-*")
    data = open(name, "rb").read()
    open(f"{scratch}/damaged.warc", "wb").write(data.replace(b"long long", b"long lung", 1))
    with pytest.raises(Exception, match="does not match its digest"):
        verified_records(read_warc(spark, f"{scratch}/damaged.warc")).collect()
