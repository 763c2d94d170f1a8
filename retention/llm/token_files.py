"""Token ids of a corpus as ORC files in the order of document ids.

Ids are integer columns, which ORC stores run-length encoded. Stripes are read in parallel; row indexes and Bloom
filters on the document id let a reader skip the stripes and row groups that cannot hold a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retention.llm.byte_tokens import END_ID, byte_tokens, text_blocks

STRIPE_BYTES = 64 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``(id, part, start_in_part, n_tokens, ids)`` per document to new ORC files under ``path``.

    Files hold ascending ranges of document ids, nulls first. Every text ends with the end id; null texts count as
    empty. ``path`` must not exist yet.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, block in text_blocks(batch["text"]):
                ids, sizes = byte_tokens(tokenizer).encode(block)
                ids, sizes = np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(block)), pa.array(np.full(len(block), part), pa.int32()),
                     pa.array(start + ends - sizes), pa.array(sizes), lists],
                    [id_col, "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, f"`{id_col}` {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
     .write.option("orc.bloom.filter.columns", id_col).option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``: the number of ids in all documents before each."""
    files = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written file: few enough for a broadcast, whatever the size of the corpus.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return (files.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part")).drop("part", "start_in_part", "before"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    from zlib import crc32

    at = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    data = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
    return pa.array([crc32(data[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
