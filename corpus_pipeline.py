"""A corpus from raw documents to packed training sequences.

Each stage gets all documents that the one before it kept, written as Parquet and read again, so that a stopped run
loses one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import jobs
from retention.llm.line_dedup import remove_repeated_lines
from retention.session import shared_dir
from retention.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; without any language label, only those without letters."""
    return jobs.keep_identified(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that occurred before; ``n_chars`` follows the new text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return jobs.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' token pieces into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [("language", identify_language), ("line_dedup", dedupe_lines), ("near_dedup", dedupe_documents),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; the result of the last one."""
    folder = f"{shared_dir(spark)}/retention/corpus/{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
