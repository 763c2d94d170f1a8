"""Arrays of numbers summed over the partitions of a frame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "key int, sums binary"


def as_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    """The sums of one partition as rows of ``SCHEMA``."""
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                      ["key", "sums"])


def add_up(partial: DataFrame, parts: int, finish: Callable[[dict[int, np.ndarray]], dict[int, np.ndarray]] | None = None) -> dict:
    """Flat sums by key over ``parts`` partitions that hold rows of ``SCHEMA``.

    They are added up in stages, each over an eighth of the partitions, so that few arrays reach the caller.  With
    ``finish`` the last stage is a single task, and only what ``finish`` makes of the whole sums reaches the caller.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                here = np.frombuffer(row["sums"])
                sums[row["key"]] = sums[row["key"]] + here if row["key"] in sums else here
        return sums

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_batch(total(batches))

    def add_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_batch(finish(total(batches)))

    while parts > 8:
        parts = -(-parts // 8)
        partial = partial.withColumn("to", F.spark_partition_id() % parts).repartition(parts, "to").drop("to").mapInArrow(add, SCHEMA)
    if finish:
        # A fixed order of adding gives the same sums on every run.
        partial = partial.withColumn("from", F.spark_partition_id()).repartition(1).sortWithinPartitions("from").drop("from")
        partial = partial.mapInArrow(add_last, SCHEMA)
    sums: dict[int, np.ndarray] = {}
    for row in partial.collect():
        key, here = row["key"], np.frombuffer(row["sums"])
        sums[key] = sums[key] + here if key in sums else here
    return sums
