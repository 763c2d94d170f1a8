"""Web archives (WARC 1.1) as chunk rows, written and read by Spark's text source.

A payload longer than a chunk becomes several WARC segments, each a row of record id and chunk number with a running
SHA-1 carried from chunk to chunk, so that neither side ever builds a whole record. Records with equal payloads are
stored once; the others are revisits of the one with the smallest id.

The text source ends every row with the blank lines that end a WARC record, and splits files at the line that starts
one. Payloads that hold such a line are cut inside it, into one more segment.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
FLUSH_BYTES = 8 << 20
_VERSION = b"WARC/1.1"
_NAME = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = ("record string, id long, chunk int, last boolean, record_type string, refers_to long, uri string, "
          "payload_bytes long, payload_digest string, data binary")


def _base32(digest) -> str:
    return b32encode(digest.digest()).decode()


def _cuts(payload: memoryview, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of chunks of at most ``size`` bytes, none of which holds a line that starts like a record."""
    start = 0
    while True:
        end = min(start + size, len(payload))
        at = (b"\n" + payload[start:end]).find(b"\n" + _VERSION)
        if at >= 0:
            end = start + at + 1
        yield start, end
        start = end
        if start >= len(payload):
            return


def _payloads(texts: pa.Array) -> Iterator[memoryview]:
    for text in texts:
        yield memoryview(text.as_buffer() if text.is_valid else b"")


def payload_index(pages: DataFrame, id_col: str, payload_col: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(id, version, payload_bytes, payload_digest)`` of every row; version is a 64-bit hash of the payload."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for payload in _payloads(batch["payload"]):
                running = sha1()
                for start in range(0, len(payload), chunk_bytes):
                    running.update(payload[start:start + chunk_bytes])
                sizes.append(len(payload))
                digests.append(_base32(running))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.string())], ["id", "version", "payload_bytes", "payload_digest"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(payload_col).alias("version"),
                         F.col(payload_col).alias("payload"))
            .mapInArrow(digest, "id long, version long, payload_bytes long, payload_digest string"))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
               min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` as new WARC files under ``path``, which must not exist yet.

    Of the rows with equal payloads of at least ``min_revisit_bytes``, those with the smallest id are responses and the
    others revisits without a payload. A null payload counts as empty, a null id as larger than all others, and a null
    address is left out; characters that an address must not hold are percent-encoded. Rows that repeat both id and
    payload are records of their own. Integer ids only. A compressed file is read by one task, one with ``compression`` "none"
    by many.
    """
    index = (payload_index(pages, id_col, payload_col, chunk_bytes)
             .groupBy("id", "version", "payload_bytes", "payload_digest").agg(F.count("*").alias("copies")))
    first = (index.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
             .agg(F.min("id").alias("first"), F.first("payload_bytes").alias("payload_bytes"), F.count("*").alias("n"))
             .where("n > 1 and first is not null").drop("n"))
    # Joined on the size as well, so that both sides are shuffled anew and a very common payload can be split.
    marks = (index.join(first, ["payload_digest", "payload_bytes"], "left")
             .select("id", "version", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"),
                     (F.col("copies") > 1).alias("repeated")).where("refers_to is not null or repeated"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(payload_col).alias("version"),
                        F.col(uri_col).cast("string").alias("uri"), F.col(payload_col).alias("payload"))
    rows = rows.join(marks, rows["id"].eqNullSafe(marks["id"]) & (rows["version"] == marks["version"]), "left").select(
        rows["id"], "uri", "payload", "refers_to", F.coalesce("repeated", F.lit(False)).alias("repeated"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, count = [], 0, 0
        for batch in batches:
            meta = batch.select(["id", "uri", "refers_to", "repeated"]).to_pylist()
            for row, payload in zip(meta, _payloads(batch["payload"]), strict=True):
                count += 1
                copy = f"#{TaskContext.get().partitionId()}-{count}" if row["repeated"] else ""
                for record in _record(row, payload, copy, date, chunk_bytes):
                    out.append(record)
                    size += len(record)
                    if size >= FLUSH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                        out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    (rows.mapInArrow(segments, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path))


def _record(row: dict, payload: memoryview, copy: str, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC segments of one row; a record that fits into one chunk has a single one."""
    running = sha1()
    for start in range(0, len(payload), chunk_bytes):
        running.update(payload[start:start + chunk_bytes])
    digest = _base32(running)
    name = f"{_NAME}{'null' if row['id'] is None else row['id']}:{digest}"
    revisit = row["refers_to"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    bounds = [(0, 0)] if revisit else list(_cuts(payload, chunk_bytes))
    for number, (start, end) in enumerate(bounds, 1):
        head = {"WARC-Type": ("revisit" if revisit else "response") if number == 1 else "continuation",
                "WARC-Record-ID": f"<{name}{copy}>" if number == 1 else f"<{name}{copy}/{number}>", "WARC-Date": date}
        if number == 1:
            if row["uri"] is not None:
                head["WARC-Target-URI"] = quote(row["uri"], safe="%/:?#[]@!$&'()*+,;=~")
            head["WARC-Payload-Digest"] = f"sha1:{digest}"
            head["Content-Type"] = "application/http;msgtype=response"
        else:
            head["WARC-Segment-Origin-ID"] = f"<{name}{copy}>"
        if revisit:
            head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_NAME}{row['refers_to']}:{digest}>"}
        if len(bounds) > 1:
            head["WARC-Segment-Number"] = number
            if number == len(bounds):
                head["WARC-Segment-Total-Length"] = len(http) + len(payload)
        before = http if number == 1 else b""
        head["Content-Length"] = len(before) + end - start
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
        yield b"".join([_VERSION, b"\r\n", lines, b"\r\n", before, payload[start:end]])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives that ``write_warc`` wrote: one row per segment, in no particular order.

    ``record`` and ``chunk`` (from 1) identify a row. Address, type, size and digest stand in a record's first chunk.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record", pa.string()), ("id", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("uri", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_segment(memoryview(v.as_buffer())) for v in batch["value"]], schema)

    lines = spark.read.option("lineSep", f"\n{_VERSION.decode()}\r\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, _CHUNK)


def _head(text: memoryview) -> tuple[dict[str, str], int]:
    """Header fields up to the first blank line, and where the block behind it starts."""
    size = 4096
    while (end := bytes(text[:size]).find(b"\r\n\r\n")) < 0:
        if size >= len(text):
            raise ValueError("a WARC record without an end of its header")
        size *= 8
    fields = (line.partition(": ") for line in bytes(text[:end]).decode().split("\r\n"))
    return {name.lower(): value for name, _, value in fields}, end + 4


def _named_id(name: str) -> int | None:
    number = name.strip("<>").removeprefix(_NAME).partition(":")[0]
    return None if number == "null" else int(number)


def _segment(text: memoryview) -> dict:
    head, start = _head(text)
    block = text[start:start + int(head["content-length"])]
    if len(block) != int(head["content-length"]):
        raise ValueError(f"WARC record {head['warc-record-id']} is cut off")
    record = head.get("warc-segment-origin-id", head["warc-record-id"])
    number = int(head.get("warc-segment-number", 1))
    row = {"record": record, "id": _named_id(record), "chunk": number,
           "last": "warc-segment-number" not in head or "warc-segment-total-length" in head}
    if number == 1:
        http, at = _head(block)
        block = block[at:]
        refers = head.get("warc-refers-to")
        row |= {"record_type": head["warc-type"], "refers_to": refers and _named_id(refers), "uri": head.get("warc-target-uri"),
                "payload_bytes": int(http["content-length"]), "payload_digest": head["warc-payload-digest"].partition(":")[2]}
    return row | {"data": bytes(block)}


def verified_records(chunks: DataFrame) -> DataFrame:
    """``(id, payload_bytes, payload_digest, record_type, refers_to, uri)`` of every record in a chunk table.

    Size and digest are taken anew from the chunks and must equal those of the record's header. Only the chunks of
    records that have several are shuffled with their data.
    """
    names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri"]
    fields = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, uri string"

    def checked(first: dict, size: int, digest: str) -> dict:
        if first["record_type"] != "revisit" and (size, digest) != (first["payload_bytes"], first["payload_digest"]):
            raise ValueError(f"payload of WARC record {first['record']} does not match its digest")
        return first

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(["data"]).to_pylist()
            for row, data in zip(rows, batch["data"], strict=True):
                if row["last"] and row["chunk"] == 1:
                    payload = memoryview(data.as_buffer())
                    checked(row, len(payload), _base32(sha1(payload)))
                    row["data"] = None
                else:
                    row["data"] = data.as_py()
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, running, size, due = None, sha1(), 0, 1
        missing = "WARC record {} lacks a chunk".format
        for batch in batches:
            out = []
            for row, data in zip(batch.drop_columns(["data"]).to_pylist(), batch["data"], strict=True):
                if first is None:
                    first, running, size, due = row, sha1(), 0, 1
                if row["record"] != first["record"] or row["chunk"] != due:
                    raise ValueError(missing(first["record"]))
                due += 1
                if data.is_valid:
                    payload = memoryview(data.as_buffer())
                    running.update(payload)
                    size += len(payload)
                if row["last"]:
                    out.append(checked(first, size, _base32(running)) if data.is_valid else first)
                    first = None
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in out], pa.schema(
                [batch.schema.field(n) for n in names]))
        if first is not None:
            raise ValueError(missing(first["record"]))

    return (chunks.mapInArrow(alone, _CHUNK).repartition("record").sortWithinPartitions("record", "chunk")
            .mapInArrow(joined, fields))
