"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``s-t-u-p-i-d``, ``c l o w n``, ``stuuupid``) are read as the output
of a noisy channel: each character stands for one or more letters, separators for none, and a
repeated letter for one or two. The Viterbi algorithm picks the letters that a character trigram
model, counted over all documents, finds most likely. Restored words take the place of the
disguised ones. Spaced-out letters hide where words begin, so stems are looked for from each of them.

Restored texts are scored by logistic regression on the words and word stems they hold. Which
of them can tell toxic documents apart is counted over a large bounded sample of labelled documents;
their weights are fitted on a smaller one.

Defined results: a text that is NULL, empty or without a telling word scores by the bias alone;
every score is 0 if no document is labelled toxic.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.llm.labelled import bounded_sample, fit_ftrl, sigmoid
from marketmill.session import ship_package

#: What a sign can stand for besides itself.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
STEMS = (4, 5, 6)
CAUTION = 3.0
LEAST_DOCUMENTS = 3
SAMPLE_DOCUMENTS = 20_000
#: Labelled documents in which telling words are counted, at most.
LABELLED_DOCUMENTS = 200_000
CACHED_BYTES = 64
_SEPARATORS = ".-_*"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_IS_LETTER = np.zeros(256, np.uint8)
_IS_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_READS = np.zeros(256, bool)
_READS[[ord(c) for c in READINGS]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[[ord(c) for c in READINGS if c.isdigit()] + [ord("@")]] = True
_SEPARATES = np.zeros(256, bool)
_SEPARATES[[ord(c) for c in _SEPARATORS]] = True
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:] = 27


def _trigrams(batches):
    """Counts of letter trigrams, word borders included, once per batch."""
    for batch in batches:
        total = np.zeros(28**3, np.int64)
        for _, data, offsets in textbytes.chunks(batch["text"]):
            letters = np.zeros(len(data) + 2, np.int64)
            letters[2:] = _SYMBOL[_LOWER[data]]
            total += np.bincount(letters[:-2] * 784 + letters[1:-1] * 28 + letters[2:], minlength=28**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "uses"])


def fit_letters(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, ``[before, last, next]``, from all documents."""
    ship_package(docs.sparkSession)
    rows = docs.select("text").mapInArrow(_trigrams, "trigram long, uses long").groupBy("trigram").agg(F.sum("uses").alias("uses"))
    counts = np.full(28**3, 0.1)
    for trigram, uses in rows.collect():
        counts[trigram] += uses
    counts = counts.reshape(28, 28, 28)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def _lattice(word: str) -> list[list[str]]:
    """For each sign or run of one letter: the letters it can stand for."""
    steps = []
    for run in re.finditer(r"([a-z])\1*|.", word, re.DOTALL):
        sign, length = run[0][0], len(run[0])
        if sign in READINGS:
            steps.append(list(READINGS[sign]))
        elif "a" <= sign <= "z":
            steps.append([sign * length] if length < 3 else [sign, sign * 2])
        elif sign.isalpha():
            steps.append([run[0]])
    return steps


def restore_word(word: str, letters: np.ndarray) -> str:
    """The most likely letters behind ``word``, as a word of its own."""
    best, steps = {(0, 0): 0.0}, []
    for step in [*_lattice(word.lower()), [""]]:
        reached, came_from = {}, {}
        for state, score in best.items():
            for reading in step:
                (a, b), total = state, score
                for symbol in [ord(c) - 96 if "a" <= c <= "z" else 27 for c in reading] or [0]:
                    total += float(letters[a, b, symbol])
                    a, b = b, symbol
                if (a, b) not in reached or total > reached[a, b]:
                    reached[a, b], came_from[a, b] = total, (state, reading)
        best = reached
        steps.append(came_from)
    state, restored = max(best, key=best.get), []
    for came_from in reversed(steps):
        state, reading = came_from[state]
        restored.append(reading)
    return "".join(reversed(restored))


def _disguised(data: np.ndarray, found: textbytes.Words) -> list[tuple[int, int, int]]:
    """(first word, last word + 1, row) of each disguised word of a chunk."""
    lower = _LOWER[data]
    letter, size = _IS_LETTER[lower] > 0, len(data)
    readable = letter | _READS[data]
    sign = np.zeros(size, bool)
    if size > 2:
        sign[:-1] = _READS[data[:-1]] & letter[1:]
        sign[1:] |= _DIGIT[data[1:]] & letter[:-1]
        sign[1:-1] |= (lower[1:-1] == lower[:-2]) & (lower[1:-1] == lower[2:]) & letter[1:-1]
        apart = _SEPARATES[data[1:-1]] & readable[:-2] & readable[2:]
        sign[1:-3] |= apart[:-2] & apart[2:] & (letter[:-4] | letter[2:-2] | letter[4:])
    hits = np.unique(np.searchsorted(found.starts, np.flatnonzero(sign), "right") - 1)
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    single = (characters[found.ends] - characters[found.starts] == 1) & readable[found.starts]
    letters = np.concatenate([[0], np.cumsum(letter[found.starts])])
    cuts = np.union1d(np.flatnonzero(np.diff(single)) + 1, found.row_words)
    runs = [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b - a >= 4 and single[a] and 2 * (letters[b] - letters[a]) >= b - a]
    spans = [(h, h + 1) for h in hits.tolist()] + [(int(a), int(b)) for a, b in runs]
    rows = np.searchsorted(found.row_words, [a for a, _ in spans], "right") - 1
    return [(a, b, int(r)) for (a, b), r in zip(spans, rows, strict=True)]


def _terms(texts, letters: np.ndarray, restore):
    """Per chunk: first row, number of rows, and for each word or stem its hash and row."""
    for row, data, offsets in textbytes.chunks(texts):
        found = textbytes.words(data, offsets)
        restored = [[] for _ in range(len(offsets) - 1)]
        plain = _LOWER[data]
        for first, last, at in _disguised(data, found) if len(data) else ():
            start, end = int(found.starts[first]), int(found.ends[last - 1])
            word = restore(data[start:end].tobytes())
            restored[at].append(word)
            if last - first > 1:
                restored[at] += [word[i : i + max(STEMS) + 1] for i in range(1, len(word) - min(STEMS))]
            plain[start:end] = 0x20
        hashes, rows = _word_terms(plain, offsets)
        if any(restored):
            parts = [(hashes, rows)]
            for start, more, more_offsets in textbytes.chunks(pa.array([" ".join(r) for r in restored], pa.large_string())):
                extra, extra_rows = _word_terms(_LOWER[more], more_offsets)
                parts.append((extra, start + extra_rows))
            hashes, rows = (np.concatenate(part) for part in zip(*parts, strict=True))
        yield row, len(offsets) - 1, hashes, rows


def _word_terms(lower: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = textbytes.words(lower, offsets, _IS_LETTER)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(found.row_words))
    hashes, at = [found.hashes], [rows]
    for length in STEMS:
        longer = found.ends - found.starts > length
        starts = found.starts[longer]
        hashes.append(textbytes.range_hashes(lower, starts, starts + length) ^ np.uint64(length))
        at.append(rows[longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(at)


def _restorer(letters: np.ndarray):
    def restore(word: bytes) -> str:
        return restore_word(word.decode("utf-8", "ignore"), letters)

    short = lru_cache(100_000)(restore)
    return lambda word: short(word) if len(word) <= CACHED_BYTES else restore(word)


def _term_counts(batches, letters):
    restore = _restorer(letters)
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for row, _, hashes, rows in _terms(batch["text"], letters, restore):
            table = pd.DataFrame({"term": hashes, "row": rows}).drop_duplicates()
            table["toxic"] = toxic[row + table["row"].to_numpy()].astype(np.int64)
            table = table.groupby("term", sort=False)["toxic"].agg(["sum", "size"]).reset_index()
            table.columns = ["term", "toxic", "documents"]
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)


def _held_terms(texts, letters, restore, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch and the numbers of the known terms that each holds, every pair once."""
    held = [np.zeros((0, 2), np.int64)]
    for row, _, hashes, rows in _terms(texts, letters, restore) if len(known) else ():
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        held.append(np.unique(np.stack([row + rows[hit], at[hit]], axis=1), axis=0))
    return tuple(np.concatenate(held).T)


def fit_terms(labelled: DataFrame, letters: np.ndarray, limit: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Telling terms (sorted hashes) and their weights, the bias last.

    ``labelled`` has ``doc_id, text, toxic`` (0 or 1).
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("long").alias("toxic"))
    toxic, total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic:
        return np.zeros(0, np.int64), np.array([-60.0])
    context = labelled.sparkSession.sparkContext
    shared = context.broadcast(letters)
    counts = labelled.select("text", "toxic").mapInArrow(
        lambda it: _term_counts(it, shared.value), "term long, toxic long, documents long"
    )
    chance = (F.col("toxic") + CAUTION * toxic / total) / (F.col("documents") + CAUTION)
    known = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (chance >= 0.5))
        .select("term").orderBy("term").toArrow()["term"].to_numpy()
    )
    terms = context.broadcast(known)

    def held(batches):
        restore = _restorer(shared.value)
        for batch in batches:
            rows, numbers = _held_terms(batch["text"], shared.value, restore, terms.value)
            cuts = np.searchsorted(rows, np.arange(len(batch["text"]) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(cuts, numbers), batch["toxic"]], ["terms", "toxic"])

    sample = bounded_sample(labelled, limit).select("text", "toxic").mapInArrow(held, "terms array<long>, toxic long").toArrow()
    examples = [
        (np.append(t, len(known)).astype(np.int64), np.ones(len(t) + 1), y)
        for t, y in zip(sample["terms"].to_pylist(), sample["toxic"].to_pylist(), strict=True)
    ]
    return known, fit_ftrl(examples, len(known) + 1)


def score_toxicity(docs: DataFrame, letters: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((letters, *model))

    def scores(batches):
        letters, known, weights = shared.value
        restore = _restorer(letters)
        for batch in batches:
            rows, numbers = _held_terms(batch["text"], letters, restore, known)
            total = weights[-1] + np.bincount(rows, weights[numbers], minlength=len(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sigmoid(total))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scores, "doc_id long, score double")
