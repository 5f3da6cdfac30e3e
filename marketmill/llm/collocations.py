"""Phrases whose words occur together more often than their parts suggest, for each language.

Tasks count the phrases of one to three words in runs of whole texts, exactly, and Spark adds the
counts up. What can matter (``LEAST`` uses or more) is kept as sorted count streams. In prefix order a
phrase follows its first words, in suffix order its last ones, so merge joins that walk two sorted
streams in step find the counts of the left part, the right part and the longer phrases around it.

The score of a phrase is ``uses² / (left uses * right uses)`` in millionths, at its weakest cut.
A phrase that mostly occurs inside a longer one is left to that one. Only a phrase that is one word
longer need be looked at: whatever holds it is at least as frequent as the phrases around it.

Defined results: a NULL text is empty; a NULL language is ``und``; equal scores are ordered by
uses, then phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.operators.series import number_within_groups
from marketmill.session import materialized, ship_package

LONGEST = 3
LEAST = 10
INSIDE_PERCENT = 50
TOP = 2000
RUN_BYTES = 1 << 22
BUCKET_BYTES = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False

STREAMS = "lang string, bucket long, size int, phrases string, uses array<int>"
COUNTS = "lang string, phrase string, size int, uses long"


def _runs(batch: pa.RecordBatch, run_bytes: int):
    """Cut a batch into runs of whole texts of about ``run_bytes``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(ends):
        end = int(np.searchsorted(ends, (ends[row - 1] if row else 0) + run_bytes, "right"))
        end = max(end, row + 1)
        yield batch.slice(row, end - row)
        row = end


def _phrase_counts(run: pa.RecordBatch, buckets: int):
    """Uses of every phrase of a run, as one stream for each language and bucket.

    Streams are in prefix order, since words are numbered in theirs. The stream of size 0 holds the
    number of words.
    """
    langs = pc.fill_null(run["lang"], "und").dictionary_encode()
    texts = [(t.as_py() or "").encode() for t in run["text"]]
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    distinct, place = words.dictionary.take(order), np.argsort(order)
    word = place[words.indices.to_numpy()]
    _, letters, bounds = next(textbytes.chunks(distinct, len(data)))
    checksums = textbytes.range_hashes(letters, bounds[:-1], bounds[1:])
    piece = np.cumsum(_ENDS_PIECE[data])[starts]
    row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    lang = langs.indices.to_numpy().astype(np.int64)[row]
    total = np.bincount(lang, minlength=len(langs.dictionary))
    yield _streams(langs.dictionary, np.arange(len(total)), np.zeros(len(total), np.int64), 0, pa.array([""] * len(total)), total)
    phrase, spread = lang, np.zeros(len(word), np.uint64)
    for size in range(1, LONGEST + 1):
        count = len(word) - size + 1
        if count < 1:
            return
        at = np.flatnonzero(piece[:count] == piece[size - 1 :])
        _, first, number, uses = np.unique(
            phrase[at] * len(distinct) + word[at + size - 1], return_index=True, return_inverse=True, return_counts=True
        )
        phrase, first = np.zeros(count, np.int64), at[first]
        phrase[at] = number
        spread = textbytes.mix(spread[:count] + checksums[word[size - 1 :]])
        parts = [distinct.take(pa.array(word[first + k])) for k in range(size)]
        texts = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
        yield _streams(langs.dictionary, lang[first], (spread[first] % np.uint64(buckets)).astype(np.int64), size, texts, uses)


def _streams(langs: pa.Array, lang: np.ndarray, bucket: np.ndarray, size: int, phrases: pa.Array, uses: np.ndarray) -> pa.RecordBatch:
    """One row for each language and bucket: its phrases by line, and their uses."""
    order = np.lexsort([bucket, lang])
    lang, bucket = lang[order], bucket[order]
    first = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
    cuts = pa.array(np.append(first, len(order)), pa.int32())
    lines = pc.binary_join(pa.ListArray.from_arrays(cuts, phrases.take(pa.array(order))), "\n")
    counts = pa.ListArray.from_arrays(cuts, pa.array(uses[order], pa.int32()))
    sizes = pa.array(np.full(len(first), size, np.int32))
    return pa.RecordBatch.from_arrays([langs.take(pa.array(lang[first])), pa.array(bucket[first]), sizes, lines, counts], ["lang", "bucket", "size", "phrases", "uses"])


def _counted(batches, buckets: int, run_bytes: int):
    for batch in batches:
        for run in _runs(batch, run_bytes):
            yield from _phrase_counts(run, buckets)


def _added_up(streams: pa.Table, least: int) -> pa.Table:
    """Total uses of the phrases of one language, bucket and size; rare phrases go."""
    lang, size = streams["lang"][0].as_py(), streams["size"][0].as_py()
    phrases = pc.list_flatten(pc.split_pattern(streams["phrases"], "\n"))
    every = pa.table({"phrase": phrases, "uses": pc.list_flatten(streams["uses"]).cast(pa.int64())})
    total = every.group_by("phrase", use_threads=False).aggregate([("uses", "sum")])
    total = total.filter(pc.greater_equal(total["uses_sum"], least if size else 0))
    same = [pa.array([value] * len(total), kind) for value, kind in ((lang, pa.string()), (size, pa.int32()))]
    return pa.table({"lang": same[0], "phrase": total["phrase"], "size": same[1], "uses": total["uses_sum"]})


def phrase_counts(docs: DataFrame, least: int = LEAST, run_bytes: int = RUN_BYTES) -> DataFrame:
    """``lang, phrase, size, uses`` of all phrases of up to three words with ``least`` uses or more.

    The empty phrase (size 0) holds the number of words of its language. Nearly all phrases of a
    corpus are rare, so they travel as packed streams and only frequent ones become rows. The
    number of buckets follows from the length of all texts, which bounds what a task adds up.
    """
    ship_package(docs.sparkSession)
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + length // BUCKET_BYTES
    streams = docs.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(lambda it: _counted(it, buckets, run_bytes), STREAMS)
    return streams.groupBy("lang", "bucket", "size").applyInArrow(lambda table: _added_up(table, least), COUNTS)


def _whole(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def collocations(
    docs: DataFrame, least: int = LEAST, inside_percent: int = INSIDE_PERCENT, top: int = TOP, run_bytes: int = RUN_BYTES
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest score, and ``n`` all
    words of the language.
    """
    counts = materialized(phrase_counts(docs, least, run_bytes), "phrase-counts")
    phrases = counts.where("size > 1").withColumnRenamed("uses", "a")
    parts = counts.where("size BETWEEN 1 AND 2")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    by_prefix = parts.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l"))
    by_suffix = parts.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r"))
    scored = cuts.hint("merge").join(by_prefix, ["lang", "left"]).hint("merge").join(by_suffix, ["lang", "right"])
    scored = scored.withColumn("_above", _whole("a") * _whole("a") * _whole(F.lit(1_000_000))).withColumn("_below", _whole("l") * _whole("r"))
    scored = scored.withColumn("score", F.expr("_above div _below"))
    weakest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")
    )).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = weakest.hint("merge").join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * inside_percent)
    )
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (-F.col("cut.score")).alias("_score"), (-F.col("a")).alias("_a"))
    ranked = number_within_groups(kept, ["lang"], ["_score", "_a", "phrase"], name="rank").where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("uses").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
