"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Exact copies are grouped first and take part once. Every distinct text gets a MinHash signature
for each tree of an LSH forest, a trie over signature values. Matching starts with long
prefixes and shortens them until two texts at the least wanted similarity share one in some tree
with the target recall. Every match is verified on full shingle sets, in two steps:

1. Texts under one prefix are paired with its first and its last text, which joins most groups
   at the cost of a few pairs for each text.
2. Where texts under a shortest prefix are still in different classes, all of them are compared,
   in blocks of bounded size. A block returns what each text is connected to, never its pairs.

Links are counted in the same blocks, within each class.

Defined results: a text of one to four words has one shingle, the text itself; a NULL text or one
without words is in a class of its own; rows that repeat an id form one document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.session import materialized
from marketmill.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
TREES = 12
DEEPEST = 7
RECALL = 0.998
#: Bytes of a shingle's hash. Two texts of 20,000 words share one by chance once in 700,000 pairs.
SHINGLE_BYTES = 6
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 1 << 22

_FACTORS = np.random.default_rng(17).integers(1, 2**62, TREES * DEEPEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NO_ID = -(2**63)


def prefix_lengths(similarity: float = SIMILARITY, recall: float = RECALL) -> list[int]:
    """The longest prefix length and the longest one that reaches ``recall``.

    Lengths between them would only find links that the shorter prefix finds too.
    """
    enough = (n for n in range(DEEPEST, 0, -1) if 1 - (1 - similarity**n) ** TREES >= recall)
    return sorted({DEEPEST, next(enough, 1)}, reverse=True)


def shingles(texts) -> tuple[int, np.ndarray, np.ndarray]:
    """Per chunk: first row, shingle hashes, and the first shingle of each row."""
    for row, data, offsets in textbytes.chunks(texts):
        found = textbytes.words(data, offsets)
        grams, first = textbytes.row_ngrams(found, SHINGLE)
        counts = np.diff(found.row_words)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        if len(short):
            whole = [textbytes.ngrams(found.hashes[found.row_words[k] : found.row_words[k + 1]], int(counts[k]))[0] for k in short]
            at = found.row_words[short]
            first, grams = np.concatenate([first, at]), np.concatenate([grams, np.array(whole, np.uint64)])
            order = np.argsort(first, kind="stable")
            first, grams = first[order], grams[order]
        yield row, grams, np.searchsorted(first, found.row_words)


def _signatures(batches, lengths):
    """Per row: two checksums of the whole word sequence, and the prefixes of all trees."""
    for batch in batches:
        count = len(batch["text"])
        identity, prefixes = np.zeros((2, count), np.uint64), np.zeros((count, TREES * len(lengths)), np.uint64)
        some = np.zeros(count, bool)
        for row, grams, starts in shingles(batch["text"]):
            filled = np.flatnonzero(np.diff(starts))
            if not len(filled):
                continue
            at = row + filled
            some[at] = True
            place = np.arange(len(grams), dtype=np.uint64) - np.repeat(starts[filled], np.diff(starts)[filled]).astype(np.uint64)
            for k in (0, 1):
                identity[k, at] = np.add.reduceat(textbytes.mix(grams + place * _FACTORS[k]), starts[filled])
            for tree in range(TREES):
                prefix = np.full(len(filled), tree + 1, np.uint64)
                for depth in range(1, DEEPEST + 1):
                    least = np.minimum.reduceat(grams * _FACTORS[tree * DEEPEST + depth - 1], starts[filled])
                    prefix = textbytes.mix(prefix * _FACTORS[0] + least)
                    if depth in lengths:
                        prefixes[at, tree * len(lengths) + lengths.index(depth)] = prefix
        cuts = np.arange(count + 1, dtype=np.int32) * prefixes.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(some), *(pa.array(x.view(np.int64)) for x in identity), pa.ListArray.from_arrays(cuts, prefixes.ravel().view(np.int64))],
            ["doc_id", "has_words", "check_a", "check_b", "prefixes"],
        )


def _packed(shingle_set: np.ndarray) -> bytes:
    """The low ``SHINGLE_BYTES`` bytes of each shingle; sets are most of what is sent between tasks."""
    return shingle_set.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes()


def _unpacked(value: pa.Scalar) -> np.ndarray:
    found = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, SHINGLE_BYTES)
    wide = np.zeros((len(found), 8), np.uint8)
    wide[:, :SHINGLE_BYTES] = found
    return wide.view("<i8").ravel()


def _shingle_sets(batches):
    for batch in batches:
        sets = [np.zeros(0, np.int64)] * len(batch["text"])
        for row, grams, starts in shingles(batch["text"]):
            for k in range(len(starts) - 1):
                sets[row + k] = np.unique(grams[starts[k] : starts[k + 1]] >> np.uint64(64 - 8 * SHINGLE_BYTES)).view(np.int64)
        sizes = pa.array([len(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array([_packed(s) for s in sets], pa.binary())], ["doc_id", "size", "shingles"])


def _similar(batches, similarity):
    """Keep the pairs whose shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch["shingles"], batch["other_shingles"], strict=True):
            a, b = _unpacked(a), _unpacked(b)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common >= similarity * (len(both) - common))
        yield batch.select(["low", "high"]).filter(pa.array(keep, pa.bool_()))


def _common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each ``left`` set shares with each ``right`` one."""
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    width = BLOCK_TEXTS
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[part], column[part] - start] = 1
        common += held[left] @ held[right].T
    return common


def similar_in_block(texts: pa.Table, similarity: float) -> pa.Table:
    """What each text of a block is connected to, and how many texts it is similar to.

    ``texts`` has ``text_id, own, low_block, high_block, shingles``; the texts of the two blocks are
    compared with each other, or among themselves if the blocks are the same.
    """
    sets = [_unpacked(s) for s in texts["shingles"]]
    ids, number = np.unique(texts["text_id"].to_numpy(), return_inverse=True)
    own, sizes = texts["own"].to_numpy(), np.array([len(s) for s in sets])
    left = np.flatnonzero(own == texts["low_block"][0].as_py())
    right = np.flatnonzero(own == texts["high_block"][0].as_py())
    common = _common_shingles(sets, left, right)
    a, b = np.nonzero(common >= similarity * (sizes[left][:, None] + sizes[right] - common))
    links = np.zeros((len(ids), len(ids)), bool)
    links[number[left[a]], number[right[b]]] = True
    links |= links.T
    np.fill_diagonal(links, False)
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(links, root, len(ids)).min(axis=1))
    found = np.flatnonzero(links.any(axis=1))
    return pa.table({"text_id": ids[found], "root": ids[root[found]], "similar": links.sum(axis=1)[found]})


def compared_in_blocks(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``text_id, root, similar`` of every block of every group (``group_id, text_id``).

    A group is cut into blocks by the number and length of its texts, and every two blocks of it
    meet in one task, so that no group is ever held whole.
    """
    sized = groups.join(sets.select(F.col("doc_id").alias("text_id"), "size"), "text_id")
    blocks = sized.groupBy("group_id").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    placed = groups.join(blocks, "group_id").withColumn("own", F.pmod(F.xxhash64("text_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("group_id", "text_id", "own", F.least("own", "other").alias("low_block"), F.greatest("own", "other").alias("high_block"))
    placed = materialized(placed, "blocks")
    texts = placed.join(sets.select(F.col("doc_id").alias("text_id"), "shingles"), "text_id")
    return texts.groupBy("group_id", "low_block", "high_block").applyInArrow(
        lambda t: similar_in_block(t, similarity), "text_id long, root long, similar long"
    )


def _undecided(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    """``group_id, text_id``: texts under the prefixes that still hold more than one class.

    Prefixes of several trees that hold the same texts count once.
    """
    under = prefixes.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    mixed = under.groupBy("prefix").agg(
        F.min("root").alias("first"), F.max("root").alias("last"), F.count(F.lit(1)).alias("texts"),
        F.bit_xor(F.xxhash64("text_id")).alias("check_a"), F.bit_xor(F.xxhash64("text_id", F.lit(1))).alias("check_b"),
    ).where("first < last")
    once = mixed.groupBy("texts", "check_a", "check_b").agg(F.min("prefix").alias("prefix")).select("prefix")
    return under.join(once, "prefix").select(F.col("prefix").alias("group_id"), "text_id")


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``links`` (``low, high``) reaches."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("next")).union(links.select("high", "low"))
    roots = materialized(both.groupBy("node").agg(F.least(F.first("node"), F.min("next")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("next"), F.col("root").alias("near")), "next").groupBy("node").agg(F.min("near").alias("near"))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("lower"))
        jump = roots.select(F.col("node").alias("lower"), F.col("root").alias("jump"))
        moved = materialized(lower.join(jump, "lower", "left").select("node", F.col("root").alias("before"), F.coalesce("jump", "lower").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return roots


class Classes(NamedTuple):
    """Classes of texts: ``doc_id, text_id`` of all rows, ``text_id, root`` of linked texts, and shingle sets."""

    members: DataFrame
    roots: DataFrame
    sets: DataFrame


def text_classes(docs: DataFrame, similarity: float, recall: float) -> Classes:
    """Join the distinct texts of ``docs`` into classes of near duplicates."""
    ship_package(docs.sparkSession)
    lengths = prefix_lengths(similarity, recall)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    signed = materialized(
        docs.mapInArrow(
            lambda it: _signatures(it, lengths), "doc_id long, has_words boolean, check_a long, check_b long, prefixes array<long>"
        ),
        "signatures",
    )
    copies = signed.where("has_words").groupBy("check_a", "check_b").agg(F.min("doc_id").alias("text_id"))
    members = materialized(signed.select("doc_id", "check_a", "check_b").join(copies, ["check_a", "check_b"], "left").select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id")).distinct(), "members")

    texts = signed.where("has_words").join(copies.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id", "check_a", "check_b"])
    texts = materialized(texts.select("doc_id", F.posexplode("prefixes").alias("place", "prefix")), "prefixes")
    # The last bit of a prefix tells whether it is a shortest one, so that both uses below read the same two columns.
    shortest = (F.col("place") % len(lengths) == len(lengths) - 1).cast("long")
    under = texts.select("doc_id", F.col("prefix").bitwiseAND(F.lit(-2)).bitwiseOR(shortest).alias("prefix")).where("prefix IS NOT NULL").repartition("prefix")
    ends = under.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = materialized(under.join(ends, "prefix"), "shared-prefixes")
    pairs = shared.select("doc_id", F.explode(F.array("first", "last")).alias("end")).where("doc_id <> end")
    pairs = materialized(pairs.select(F.least("doc_id", "end").alias("low"), F.greatest("doc_id", "end").alias("high")).distinct(), "candidate-pairs")

    # Stored first: its size is then known before Spark decides whether the texts have to move.
    wanted = materialized(pairs.select(F.col("low").alias("doc_id")).union(pairs.select("high")).distinct(), "candidate-texts")
    sets = materialized(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, size long, shingles binary"), "shingle-sets")
    links = materialized(
        pairs.join(sets.select(F.col("doc_id").alias("low"), "shingles"), "low")
        .join(sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("other_shingles")), "high")
        .mapInArrow(lambda it: _similar(it, similarity), "low long, high long")
        .distinct(),
        "links",
    )
    shortest = shared.where("prefix % 2 <> 0").select(F.col("doc_id").alias("text_id"), "prefix").distinct()
    undecided = materialized(_undecided(shortest, connected(links).withColumnRenamed("node", "text_id")), "undecided")
    more = compared_in_blocks(undecided, sets, similarity).where("root < text_id").select(F.col("root").alias("low"), F.col("text_id").alias("high"))
    links = materialized(links.union(more).distinct(), "links")
    return Classes(members, connected(links).withColumnRenamed("node", "text_id"), sets)


def _real(name: str) -> Column:
    return F.when(F.col(name) != _NO_ID, F.col(name)).alias(name)


def _document_classes(found: Classes) -> DataFrame:
    classes = found.members.join(found.roots, "text_id", "left")
    return classes.groupBy("doc_id").agg(F.min(F.coalesce("root", "text_id")).alias("class_id"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, n_links``.

    ``class_id`` is the smallest ``doc_id`` of the class; ``n_links`` counts the different texts
    that the document's text is similar to.
    """
    found = text_classes(docs, similarity, recall)
    groups = found.roots.select(F.col("root").alias("group_id"), "text_id")
    counts = compared_in_blocks(groups, found.sets, similarity).groupBy("text_id").agg(F.sum("similar").alias("n_links"))
    links = found.members.join(counts, "text_id").groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = _document_classes(found)
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").join(links, "doc_id", "left").select(
        _real("doc_id"), _real("class_id"), "class_size", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each class, with all their columns."""
    gone = _document_classes(text_classes(docs, similarity, recall)).where("doc_id <> class_id")
    return docs.join(gone.select(F.col("doc_id").alias("gone_id")), F.col("doc_id") == F.col("gone_id"), "left_anti")
