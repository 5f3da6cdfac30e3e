"""Quality classifier: hashed word n-gram logistic regression, trained by FTRL.

Tokens are runs of letters and digits or runs of other signs; a token equal to the one before it
counts as a repetition. Single tokens and pairs are hashed into a fixed number of weights, and a
text's score is the sparse dot product of its n-gram frequencies with them. Training uses a
bounded sample of the labelled documents; scoring is one pass over all whole texts.

Defined results: a NULL or empty text scores by the bias alone; with no labelled document, or
labels of one kind only, every score is that kind's share (0.5 without labels).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.llm.labelled import bounded_sample, fit_ftrl, row_sums, sigmoid
from marketmill.session import ship_package

BITS = 18
SCALE = 20.0
SAMPLE_DOCUMENTS = 6000

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def token_ngrams(data: np.ndarray, offsets: np.ndarray, bits: int = BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed single tokens and pairs of a chunk, each with the first entry of every row."""
    found = textbytes.words(data, offsets, _KINDS)
    hashes = found.hashes.copy()
    if len(hashes):
        same = np.zeros(len(hashes), bool)
        same[1:] = found.hashes[1:] == found.hashes[:-1]
        hashes[same] = _REPEATED
    found = found._replace(hashes=hashes)
    out = []
    for n in (1, 2):
        grams, first = textbytes.row_ngrams(found, n)
        out.append(((grams >> np.uint64(64 - bits)).astype(np.int64), np.searchsorted(first, found.row_words)))
    return out


def _features(batches, columns):
    """Per row: distinct n-gram numbers with their frequencies, and ``columns`` unchanged."""
    for batch in batches:
        indices, values = [], []
        for _, data, offsets in textbytes.chunks(batch["text"]):
            (one, one_rows), (two, two_rows) = token_ngrams(data, offsets)
            for k in range(len(offsets) - 1):
                grams = np.concatenate([one[one_rows[k] : one_rows[k + 1]], two[two_rows[k] : two_rows[k + 1]]])
                index, count = np.unique(grams, return_counts=True)
                indices.append(index.astype(np.int32))
                values.append((count * (SCALE / max(len(grams), 1))).astype(np.float32))
        arrays = [pa.array(indices, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(arrays + [batch[c] for c in columns], ["indices", "values", *columns])


def sampled_features(labelled: DataFrame, limit: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """(indices, values, label) of about ``limit`` rows of ``labelled`` (``doc_id, text, label``)."""
    ship_package(labelled.sparkSession)
    rows = bounded_sample(labelled.where("label IS NOT NULL"), limit).select("text", F.col("label").cast("int").alias("label"))
    sample = rows.mapInArrow(
        lambda it: _features(it, ["label"]), "indices array<int>, values array<float>, label int"
    ).toArrow()
    columns = (sample[c].to_pylist() if c == "label" else [x.values.to_numpy() if x.is_valid else None for x in sample[c]] for c in ("indices", "values", "label"))
    return list(zip(*columns, strict=True))


def fit_quality(labelled: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights of all n-gram numbers, the bias last, from ``doc_id, text, label`` rows."""
    bias = 1 << BITS
    examples = [(np.append(i, bias), np.append(v, 1.0), y) for i, v, y in sampled_features(labelled, limit)]
    share = np.mean([y for *_, y in examples]) if examples else 0.5
    if share in (0.0, 0.5, 1.0) and len({y for *_, y in examples}) < 2:
        weights = np.zeros(bias + 1)
        weights[bias] = 60.0 * (2 * share - 1)
        return weights
    return fit_ftrl(examples, bias + 1)


def _scores(batches, weights):
    for batch in batches:
        score = np.zeros(len(batch["text"]))
        for row, data, offsets in textbytes.chunks(batch["text"]):
            total, count = 0.0, 0
            for grams, rows in token_ngrams(data, offsets):
                total = total + row_sums(weights[grams], rows)
                count = count + np.diff(rows)
            score[row : row + len(offsets) - 1] = sigmoid(weights[-1] + SCALE * total / np.maximum(count, 1))
        columns = [batch[c] for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], [*(c for c in batch.schema.names if c != "text"), "score"])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return rows.mapInArrow(lambda it: _scores(it, shared.value), "doc_id long, score double")
