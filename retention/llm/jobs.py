"""The corpus operators applied to whole tables of a table root.

Every job is a function ``(spark, table_root)`` over ``documents`` or ``embeddings``, with the parameters that a
production run would use. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.byte_tokens import tokenizer_path
from retention.llm.embedding_dedup import embedding_groups
from retention.llm.language_id import UNKNOWN, fit_languages, has_letter, identify_languages
from retention.llm.line_dedup import remove_repeated_lines
from retention.llm.merkle import field_text, prove_rows
from retention.llm.packing import pack, token_pieces
from retention.llm.piece_tokens import decode_pieces, encode_pieces
from retention.llm.simhash_dedup import simhash_groups, surplus_texts
from retention.llm.token_files import ids_crc32, read_token_files, write_token_files
from retention.llm.topk_search import integer_weights, top_k
from retention.llm.web_archive import read_warc, verified_records, write_warc
from retention.llm.whitening import fixed_point, whiten
from retention.session import shared_dir
from retention.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with passages of 50 words or more deleted where they occur again."""
    return remove_repeated_lines(read_table(spark, root, "documents"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings, one row per vector."""
    return embedding_groups(read_table(spark, root, "embeddings"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the quarter of documents that is held out."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def document_piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_path(PIECE_BPE)
    coded = read_table(spark, root, "documents").select("doc_id", encode_pieces("text", model).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every token piece's place in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Places of all pieces of ``docs``; ids are reduced to a checksum before pieces are dealt, so texts never move."""
    pieces = token_pieces(docs, tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    weights = integer_weights(read_table(spark, root, "embeddings"), "vec_id", "embedding", 256)
    return top_k(weights.where("id % 50 = 0"), weights, 5).withColumnRenamed("id", "vec_id")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each starts, its length and its checksum."""
    path = f"{shared_dir(spark)}/retention/token_files/{uuid4().hex}"
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(BYTE_BPE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and read back size, digest and type of every record."""
    path = f"{shared_dir(spark)}/retention/web_archives/{uuid4().hex}"
    write_warc(read_table(spark, root, "pages"), path)
    return verified_records(read_warc(spark, path)).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents by source, and a check of every row against it.

    As an exercise of the check, the text of about every fifth document is presented in lower case (A to Z only).
    """
    def leaf(text: str) -> F.Column:
        return F.sha2(field_text("doc_id", "source", "lang", "n_chars", text), 256)

    docs = read_table(spark, root, "documents").withColumn("lowered", F.translate("text", ascii_uppercase, ascii_lowercase))
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), leaf("text").alias("digest"),
                       F.when(altered, leaf("lowered")).otherwise(leaf("text")).alias("presented"))
    return prove_rows(rows, f"{shared_dir(spark)}/retention/manifests/{uuid4().hex}").withColumnsRenamed(
        {"id": "doc_id", "proof": "proof_sha256"})


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(fixed_point(read_table(spark, root, "embeddings"), "vec_id", "embedding")).withColumnRenamed("id", "vec_id")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told: those without letters and those between two languages go.

    If no document has a language label, no language can be learned, and all documents with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where((F.col("language.lang") != UNKNOWN) & ~F.col("language.ambiguous")).select("row.*")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of every group of near-equal fingerprints: the one with the smallest id.

    This holds for rows that repeat an id and its text and for rows without an id, too; only repeated rows are shuffled
    with their texts.
    """
    surplus = surplus_texts(docs)
    same = docs["doc_id"].eqNullSafe(surplus["id"]) & (F.xxhash64(docs["text"]) == surplus["version"])
    repeated = docs.join(surplus.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(surplus, same, "left_anti").unionByName(repeated)
