"""Substring dedup: remove passages of 20 words that already occurred in an earlier document.

A *window* is ``window`` consecutive words of one document. Every word covered by a window
whose word sequence also starts earlier (in a document with a smaller id, or earlier in the
same document) is removed. Four steps find all such windows without shuffling a row per word:

1. **Find recurring phrases.** Every window is represented by its smallest ``phrase``-word
   hash, so equal windows share it. One row per phrase and document shard is counted.
2. **Confirm recurring passages.** Each shard hashes only the windows around its recurring
   phrases; the earliest place of every repeated window is found over all shards. A shard that
   only holds a window's earliest place has nothing to remove and hears nothing of it.
3. **Compile.** Each shard compiles its recurring phrases into an Aho-Corasick automaton over
   word numbers.
4. **Stream.** All documents of the shard run through the automaton. At every phrase it
   locates, the surrounding windows are compared with the confirmed passages.

A shard is a fixed-size group of documents chosen by id, so automata stay small however large
the corpus is, and a passage that a third of all documents share costs one row per shard.

Defined results: a NULL text has no words; rows with a NULL ``doc_id`` come before all others;
repeated rows of one ``doc_id`` are read in the order of their text, as occurrences of the same
document one after the other; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.session import ship_package

WINDOW = 20
PHRASE = 5
SHARD_DOCUMENTS = 1000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _slide(choose, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[:-rest], values[rest:]) if rest else values


def _window_phrases(found: textbytes.Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window inside one row: its smallest phrase hash, and its first word."""
    least = _slide(np.minimum, textbytes.ngrams(found.hashes, phrase), window - phrase + 1)
    first = np.arange(len(least))
    row_end = np.repeat(found.row_words[1:], np.diff(found.row_words))[: len(least)]
    inside = first + window <= row_end
    return least[inside], first[inside]


def _shard_phrases(batches, window, phrase):
    """Rows (phrase, shard, uses): the places of phrases that are the smallest of a window."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for row, data, offsets in textbytes.chunks(batch["text"]):
            found = textbytes.words(data, offsets)
            least, first = _window_phrases(found, window, phrase)
            if not len(least):
                continue
            grams, spare = textbytes.ngrams(found.hashes, phrase), window - phrase
            padded = np.zeros(len(grams) + spare, np.uint64)
            padded[first + spare] = least
            places = np.flatnonzero(grams == _slide(np.maximum, padded, spare + 1))
            rows = np.searchsorted(found.row_words, places, "right") - 1
            table = pd.DataFrame({"phrase": grams[places].view(np.int64), "shard": shards[row + rows]})
            table = table.groupby(["phrase", "shard"], sort=False).size().reset_index(name="uses")
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)


def _sorted(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _places(documents: pa.Table, found, row: int, first: np.ndarray, before: dict) -> tuple[np.ndarray, np.ndarray]:
    """(document, position) of each window; repeated rows of a document continue its positions."""
    ids = documents["doc_id"].to_numpy()
    rows = np.searchsorted(found.row_words, first, "right") - 1
    lengths = np.diff(found.row_words)
    shift = np.zeros(len(lengths), np.int64)
    for k, length in enumerate(lengths):
        shift[k] = before.get(ids[row + k], 0)
        before[ids[row + k]] = shift[k] + length
    return ids[row + rows], first - found.row_words[rows] + shift[rows]


def _shard_windows(documents: pa.Table, phrases: pa.Table, window: int, phrase: int) -> pa.Table:
    """Windows around the recurring phrases of a shard: one row each, with its earliest place."""
    documents = _sorted(documents)
    wanted = np.unique(phrases["phrase"].to_numpy())
    parts, before = [], {}
    for row, data, offsets in textbytes.chunks(documents["text"]):
        found = textbytes.words(data, offsets)
        least, first = _window_phrases(found, window, phrase)
        kept = first[_among(least.view(np.int64), wanted)]
        doc, position = _places(documents, found, row, kept, before)
        hashes = textbytes.ngrams(found.hashes, window)[kept] if len(kept) else np.zeros(0, np.uint64)
        parts.append(pd.DataFrame({"passage": hashes.view(np.int64), "position": position, "doc": doc}))
    table = pd.concat(parts) if parts else pd.DataFrame({k: np.zeros(0, np.int64) for k in ("passage", "position", "doc")})
    repeated = table.duplicated("passage", keep=False).to_numpy()
    first_use = ~table.duplicated("passage").to_numpy()
    table = table.assign(again=repeated, shard=np.int64(phrases["shard"][0].as_py() if len(phrases) else 0))[first_use]
    return pa.Table.from_pandas(table, preserve_index=False)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def phrase_automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    """Automaton over sequences of word numbers, one pattern for each row of ``phrases``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for pattern in map(tuple, phrases.tolist()):
        automaton.add_word(pattern)
    automaton.make_automaton()
    return automaton


def _removed_words(documents: pa.Table, passages: pa.Table, window: int, phrase: int) -> pa.Table:
    """Stream a shard's documents through the automaton of its phrases; keep the other words.

    ``passages`` also holds the shard's recurring phrases: the rows without a position.
    """
    documents = _sorted(documents)
    phrases = pc.less(passages["first_position"], 0)
    wanted = np.unique(passages.filter(phrases)["passage"].to_numpy())
    passages = passages.filter(pc.invert(phrases)).sort_by("passage")
    known, first_doc, first_position = (passages[c].to_numpy() for c in ("passage", "first_doc", "first_position"))
    covered, counts, before = [], [], {}
    for row, data, offsets in textbytes.chunks(documents["text"]):
        found = textbytes.words(data, offsets)
        total = len(found.hashes)
        counts.append(np.diff(found.row_words))
        marks = np.zeros(total + 1, np.int64)
        grams = textbytes.ngrams(found.hashes, phrase)
        seeds = np.flatnonzero(_among(grams.view(np.int64), wanted)) if len(known) else ()
        if len(seeds):
            names, numbers = np.unique(found.hashes, return_inverse=True)
            seeds = seeds[np.unique(grams[seeds], return_index=True)[1]]
            automaton = phrase_automaton(numbers[seeds[:, None] + np.arange(phrase)])
            ends = np.fromiter((end for end, _ in automaton.iter(tuple(numbers.tolist()))), np.int64)
            near = np.zeros(total + 1, np.int64)
            np.add.at(near, np.maximum(ends - window + 1, 0), 1)
            np.add.at(near, ends - phrase + 2, -1)
            windows = textbytes.ngrams(found.hashes, window)
            first = np.flatnonzero(np.cumsum(near)[: len(windows)] > 0)
            row_end = found.row_words[np.searchsorted(found.row_words, first, "right")]
            first = first[first + window <= row_end]
            values = windows[first].view(np.int64)
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        else:
            first = at = values = np.zeros(0, np.int64)
        doc, position = _places(documents, found, row, first, before)
        later = (known[at] == values) & ((first_doc[at] != doc) | (first_position[at] != position))
        np.add.at(marks, first[later], 1)
        np.add.at(marks, first[later] + window, -1)
        covered.append(np.cumsum(marks)[:total] > 0)
    removed = np.concatenate(covered) if covered else np.zeros(0, bool)
    ends = np.cumsum(np.concatenate(counts)) if counts else []
    start, out = 0, []
    for doc_id, text, end in zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), ends, strict=True):
        gone = removed[start:end]
        words = _WORD.findall(text or "")
        kept = words if not gone.any() else [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        out.append((None if doc_id == _NO_ID else doc_id, len(words), len(words) - len(kept), " ".join(kept)))
        start = end
    columns = list(zip(*out, strict=True)) or [[], [], [], []]
    return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "n_words": pa.array(columns[1], pa.int64()), "n_removed": pa.array(columns[2], pa.int64()), "kept_text": pa.array(columns[3], pa.string())})


_NO_ID = -(2**63)


def remove_repeated_passages(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    ``kept_text`` holds the words that stay, joined by one space. ``shard_documents`` bounds the
    documents that one automaton serves; it changes memory use, never the result.
    """
    ship_package(docs.sparkSession)
    shards = max(1, -(-docs.count() // shard_documents))
    docs = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))

    uses = docs.mapInArrow(lambda it: _shard_phrases(it, window, phrase), "phrase long, shard long, uses long")
    recurring = (
        uses.withColumn("total", F.sum("uses").over(W.partitionBy("phrase"))).where("total > 1").select("phrase", "shard")
    )
    by_shard = docs.groupBy("shard")
    windows = by_shard.cogroup(recurring.groupBy("shard")).applyInArrow(
        lambda d, p: _shard_windows(d, p, window, phrase),
        "passage long, position long, doc long, again boolean, shard long",
    )
    # The numbers that differ from row to row stand side by side, which shuffles compress better.
    same = W.partitionBy("passage")
    passages = (
        windows.withColumn("first", F.min(F.struct("doc", "position")).over(same))
        .where("again OR first.doc <> doc OR first.position <> position")
        .select("shard", "passage", F.col("first.position").alias("first_position"), F.col("first.doc").alias("first_doc"))
        .union(recurring.select("shard", "phrase", F.lit(-1), F.lit(0)))
    )
    return by_shard.cogroup(passages.groupBy("shard")).applyInArrow(
        lambda d, p: _removed_words(d, p, window, phrase), "doc_id long, n_words long, n_removed long, kept_text string"
    )
