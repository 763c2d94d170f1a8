"""Tables that a stream maintains: the newest row per key, written batch by batch.

Every micro-batch writes the new rows of the keys it touched to a folder of its own, ``batch=<id>``; a batch that is run
again after a failure replaces its own folder and no other. Every ``merge_every`` batches, the newest rows of all
earlier ones are merged into a folder ``merged=<id>``. Readers take the last complete merge and the batches from that id
on, so a stop in the middle of a write or a merge loses nothing. Merged folders stand for all older ones; the library
deletes neither, so whoever owns the table may remove them once no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import folder_names, path_exists

MERGE_EVERY = 20

# State grows with the stream: it lies on the executors' disks, in bounded memory, and a batch saves only what it changed.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_CONF = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Put the new rows of the keys that a batch touched into the table."""
    batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def _numbered(spark: SparkSession, table: str, kind: str) -> list[int]:
    names = folder_names(spark, table) if path_exists(spark, table) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{kind}="))


def _last_merge(spark: SparkSession, table: str) -> int | None:
    """The id of the last merge whose write came to its end."""
    return next((m for m in reversed(_numbered(spark, table, "merged")) if path_exists(spark, f"{table}/merged={m}/_SUCCESS")), None)


def folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that hold the table now, oldest first."""
    merge = _last_merge(spark, table)
    batches = [f"{table}/batch={b}" for b in _numbered(spark, table, "batch") if merge is None or b >= merge]
    return batches if merge is None else [f"{table}/merged={merge}", *batches]


def newest_rows(spark: SparkSession, table: str, schema: StructType | str, keys: list[str], before: int | None = None) -> DataFrame:
    """For every key the row of the last batch that touched it; with ``before``, of the last one before that batch."""
    empty = spark.createDataFrame([], schema)
    parts = empty.withColumn("_age", F.lit(0))
    for age, folder in enumerate(folders(spark, table)):
        if before is None or not folder.endswith(f"/batch={before}"):
            parts = parts.unionByName(spark.read.schema(schema).parquet(folder).withColumn("_age", F.lit(age)))
    values = [c for c in empty.columns if c not in keys]
    newest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), "_age").alias("_newest"))
    return newest.select(*keys, "_newest.*").select(*empty.columns)


def merge_batches(spark: SparkSession, table: str, schema: StructType | str, keys: list[str], before: int) -> None:
    """Merge all batches before ``before``, which must have been written whole, unless that was done already."""
    if before > 0 and _last_merge(spark, table) != before:
        newest_rows(spark, table, schema, keys, before).write.mode("overwrite").parquet(f"{table}/merged={before}")


def maintain(stream: DataFrame, table: str, checkpoint: str, keys: list[str], merge_every: int = MERGE_EVERY,
             available_now: bool = True) -> StreamingQuery:
    """Start keeping ``table`` at the newest row per key of a stream that emits changed rows.

    A table belongs to one checkpoint folder. With ``available_now`` the query stops after what has arrived.
    State is kept in RocksDB, unless the session names another store or the checkpoint folder was begun with one.
    """
    schema, conf = stream.schema, stream.sparkSession.conf

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id % merge_every == 0:
            merge_batches(batch.sparkSession, table, schema, keys, batch_id)
        write_batch(batch, batch_id, table)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if conf.get(STATE_PROVIDER, None):
        return writer.start()
    # A query keeps the settings that it started with, so the session gets its own back.
    before = {key: conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
