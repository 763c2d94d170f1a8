"""Removal of repeated passages, found by winnowing line hashes.

A passage is a run of lines that holds at least ``min_words`` words. Around every line stand the shortest windows of
that size, one that starts and one that ends with it. Each window selects its smallest line hash as fingerprint, so
that any passage that occurs twice has fingerprints in common. Where a fingerprint occurs at several positions, the
windows on both sides of it are compared as a whole; overlapping matches extend to the full repeated run. All
but the first occurrence are deleted, by the order of document ids and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DOC = ["id", "version"]
_WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``(id, version, line)`` of every line in a later occurrence of a passage; version is a hash of the text.

    Lines are compared without white space at their ends; blank lines are no part of a passage. An occurrence that
    overlaps the first one in the same text is not a later one.
    """
    line = F.trim(F.col("raw"), F.lit(_WHITE))
    lines = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                         F.posexplode(F.split(text_col, "\n")).alias("line", "raw"))
             .select(*_DOC, "line", F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("check"),
                     F.when(line != "", F.size(F.split(line, r"\s+"))).alias("words"))
             .where("words > 0").repartition(*_DOC).dropDuplicates([*_DOC, "line"]))
    by_doc = Window.partitionBy(*_DOC)
    lines = lines.withColumn("end", F.sum("words").over(by_doc.orderBy("line"))).withColumn("start", F.expr("end - words"))
    frames = {"after": by_doc.orderBy("start").rangeBetween(0, min_words - 1),
              "before": by_doc.orderBy("end").rangeBetween(1 - min_words, 0)}
    for name, frame in frames.items():
        lines = lines.withColumn(name, F.when(F.sum("words").over(frame) >= min_words, F.collect_list(
            F.struct("line", "hash", "check")).over(frame)))
    windows = (lines.select(*_DOC, F.explode(F.array(*frames)).alias("run")).where("run is not null")
               .select(*_DOC, F.col("run.line").alias("lines"), F.array_min("run.hash").alias("fingerprint"),
                       F.xxhash64("run.hash").alias("hash"), F.xxhash64("run.check").alias("check"),
                       F.array_position("run.hash", F.array_min("run.hash")).cast("int").alias("at")))
    place = F.struct(*_DOC, F.expr("lines[at - 1]"))
    repeated = windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    windows = windows.join(repeated, "fingerprint", "left_semi")
    first = windows.groupBy("hash", "check").agg(
        F.min(F.struct(*_DOC, F.expr("lines[0]").alias("from"), F.element_at("lines", -1).alias("to"))).alias("first"))
    return (windows.join(first, ["hash", "check"])
            .where("not (id <=> first.id and version <=> first.version and lines[0] <= first.to)")
            .select(*_DOC, F.explode("lines").alias("line")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 50) -> DataFrame:
    """``docs`` with every later occurrence of a passage deleted from its texts; all rows and columns stay.

    A text that is repeated as a whole becomes empty; null and short texts stay as they are. Rows that repeat both id
    and text are one document and get the same result.
    """
    # The deleted lines of a text as bits of longs, so that each line is looked up at once.
    marks = (repeated_lines(docs, id_col, text_col, min_words)
             .groupBy(*_DOC, F.expr("line div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
             .groupBy(*_DOC).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
                                 F.max("word").alias("last"))
             .select(*_DOC, F.expr("transform(sequence(0, last), w -> coalesce(bits[w], 0L))").alias("bits")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))
    joined = rows.join(marks, rows["id"].eqNullSafe(marks["id"]) & (rows["version"] == marks["version"]), "left")
    kept = F.expr("array_join(filter(split(text, '\n'), (x, i) -> "
                  "coalesce(shiftright(get(bits, shiftright(i, 6)), i & 63) & 1L, 0L) = 0L), '\n')")
    text = F.when(F.col("bits").isNull(), F.col("text")).otherwise(kept)
    return joined.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*")
