"""Allow and block rules for page addresses, found through a blocked Bloom filter and an exact join.

A rule names a host and the start of a path; it fits that host and all its subdomains. Every address yields the keys
of the rules that could fit it. A Bloom filter of fixed size, one 64-bit block per key, passes the few keys that may be
listed; a hash join with the rules removes false positives, and the longest rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter holds one long for each block: 512 KB to broadcast, however long the list of rules is.
BLOCKS = 65_536

_BLOCK = f"pmod(xxhash64(rule_host, rule_path), {BLOCKS})"
#: The four bits that a key sets within its block.
_BITS = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(rule_path, rule_host), {8 * i}) & 63 as int))"
                   for i in range(4))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z lower-cased, and the path up to a query or fragment; else empty."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row of ``pages``.

    ``rules(host, path, verdict)`` must start each path with ``/``; rules with a null in them are left out. The
    longest rule (host and path together) that fits wins, then the longer host, then the greater verdict, so that
    ``block`` beats ``allow``. Addresses that no rule fits have a null rule and the default verdict.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"),
                         F.coalesce(path, F.lit("")).alias("path"))
    rules = rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"),
                         F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna()
    passed = rules.groupBy(F.expr(_BLOCK).alias("block")).agg(F.bit_or(F.expr(_BITS)).alias("bits"))
    # Only keys of a shape that the rules have can fit: so many host labels and so long a path.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"),
                          F.length("rule_path").alias("size")).distinct().collect()
    shape = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.size).alias("size")) for s in shapes]).cast(
        "array<struct<labels:int,size:int>>")
    keys = (pages.select("host", "path").distinct()
            .withColumn("shape", F.explode(F.filter(shape, lambda s: (s["size"] <= F.length("path")) & (
                s["labels"] <= F.size(F.split("host", r"\."))))))
            .selectExpr("host", "path", "substring_index(host, '.', -shape.labels) as rule_host",
                        "left(path, shape.size) as rule_path"))
    hits = (keys.withColumn("block", F.expr(_BLOCK)).join(F.broadcast(passed), "block")
            .where(F.expr(f"(bits & ({_BITS})) = ({_BITS})"))
            .join(rules, ["rule_host", "rule_path"]))
    size = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "rule_verdict")
    best = hits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"), size).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
