"""Exact dedup by deterministic block naming.

Texts are compared after every run of ASCII white space has become one space. A text whose
length and checksum no other text shares is unique and needs no name. All others are cut into
blocks of fixed size; the distinct blocks are sorted and numbered, then adjacent numbers are
paired and the distinct pairs numbered again, until each text has a single number. Equal
numbers mean equal texts: a checksum never decides that two texts are the same.

Everything runs as DataFrame operations. A group of copies costs one row per copy in joins that
Spark can split, and no group is gathered in one place.

Defined results: a NULL text is the empty text; rows that repeat both ``doc_id`` and text are
one document; a NULL ``doc_id`` stays only if no row of its group has an id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.session import materialized

BLOCK_CHARS = 4096


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(parts: DataFrame, columns: list[str]) -> DataFrame:
    """``parts`` with ``name``: the number of its values in ``columns`` among the sorted distinct ones."""
    names = parts.select(*columns).distinct().orderBy(*columns)
    names = materialized(names.withColumn("name", F.monotonically_increasing_id()), "block-names")
    same = [parts[c].eqNullSafe(names[c]) for c in columns]
    condition = same[0]
    for more in same[1:]:
        condition = condition & more
    named = parts.join(names, condition)
    return materialized(named.select(parts["doc_id"], parts["text_sha256"], parts["place"], names["name"]), "named-parts")


def block_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, text_sha256, identity``: equal identities exactly where ``text`` is equal.

    ``texts`` has ``doc_id, text_sha256, text``; the first two only tell its rows apart.
    """
    longest = texts.agg(F.max(F.length("text"))).first()[0] or 0
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.length("text") == 0, F.array(F.lit(""))).otherwise(blocks)
    parts = texts.select("doc_id", "text_sha256", F.posexplode(blocks).alias("place", "block"))
    parts = _numbered(parts, ["block"])
    for _ in range(math.ceil(math.log2(max(1, -(-longest // block_chars))))):
        even = F.col("place") % 2 == 0
        parts = parts.groupBy("doc_id", "text_sha256", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right")
        )
        parts = _numbered(parts, ["left", "right"])
    return parts.select("doc_id", "text_sha256", F.col("name").alias("identity"))


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the smallest ``doc_id`` stays (``kept``).
    """
    text = normalized(F.col("text"))
    summary = materialized(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("chars"), F.xxhash64("text").alias("checksum"))
        .distinct(),
        "text-summaries",
    )
    shared = summary.groupBy("chars", "checksum").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    candidates = summary.join(shared, ["chars", "checksum"], "left_semi")
    ids = candidates.select(F.col("doc_id").alias("candidate")).distinct()
    texts = materialized(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(ids, F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
        .select("doc_id", text.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text"),
        "shared-texts",
    )
    named = block_identities(texts, block_chars).distinct()
    groups = named.groupBy("identity").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    members = named.join(groups, "identity").select(
        F.col("doc_id").alias("member"), F.col("text_sha256").alias("member_sha256"), "keep_id", "group_size"
    )
    return summary.join(
        members, F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("text_sha256") == F.col("member_sha256")), "left"
    ).select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    gone = exact_groups(docs).where("NOT kept").select(F.col("doc_id").alias("gone_id"), "text_sha256")
    sha256 = F.sha2(normalized(F.col("text")), 256)
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (sha256 == gone["text_sha256"]), "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    again = left["doc_id"].eqNullSafe(repeated["repeated_id"])
    once = left.join(repeated, again, "left_anti")
    return once.unionByName(
        left.join(repeated, again, "left_semi").withColumn("_sha256", sha256).dropDuplicates(["doc_id", "_sha256"]).drop("_sha256")
    )
