"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its letter trigrams (word borders included), hashed
into a fixed table. Table and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled documents. A slice of the sample that training does not see sets the
temperature of the probabilities and the score below which a prediction is rejected: where
predictions are wrong more often than right, or twice as doubtful as the most doubtful right one. Texts
in languages that nobody labelled end up there.

Defined results: a text that is NULL or has no letter is ``und`` with score 0; so is every text
if no document is labelled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.llm.labelled import bounded_sample, row_sums
from marketmill.session import ship_package

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_DOCUMENTS = 6000

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x41:0x5B] = np.arange(1, 27)
_LETTERS[0x80:] = np.arange(27, 155)


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray
    """Score of each bucket for each language: embeddings times softmax weights."""
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around each letter of a chunk, and the first one of each row."""
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = _LETTERS[data]
    before, here, after = letters[:-2].copy(), letters[1:-1], letters[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    buckets = ((before * np.uint32(155) + here) * np.uint32(155) + after) * np.uint32(2654435761) >> np.uint32(18)
    place = np.flatnonzero(here)
    return buckets[place], np.searchsorted(place, offsets)


def _counts(batches):
    for batch in batches:
        buckets, counts = [], []
        for _, data, offsets in textbytes.chunks(batch["text"]):
            found, rows = subwords(data, offsets)
            for k in range(len(offsets) - 1):
                bucket, count = np.unique(found[rows[k] : rows[k + 1]], return_counts=True)
                buckets.append(bucket.astype(np.int32))
                counts.append(count.astype(np.int32))
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(buckets, kind), pa.array(counts, kind), batch["lang"]], ["buckets", "counts", "lang"])


def fit_languages(labelled: DataFrame, limit: int = SAMPLE_DOCUMENTS, epochs: int = 5) -> LanguageModel | None:
    """Train on about ``limit`` rows of ``labelled`` (``doc_id, text, lang``) at most."""
    ship_package(labelled.sparkSession)
    rows = bounded_sample(labelled.where("lang IS NOT NULL"), limit).select("text", "lang")
    sample = rows.mapInArrow(_counts, "buckets array<int>, counts array<int>, lang string").toArrow()
    texts = [(b.values.to_numpy(), c.values.to_numpy(), y) for b, c, y in zip(sample["buckets"], sample["counts"], sample["lang"].to_pylist(), strict=True) if len(b)]
    if not texts:
        return None
    languages = sorted({y for *_, y in texts})
    texts = [(b, c / c.sum(), languages.index(y)) for b, c, y in texts]
    random = np.random.default_rng(5)
    order = random.permutation(len(texts))
    held = max(1, len(texts) // 5) if len(texts) >= 10 else 0
    check, train = order[:held], order[held:]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for k in random.permutation(train):
            bucket, share, label = texts[k]
            rate = 2.0 * (1 - step / steps) + 0.02
            step += 1
            average = share @ embeddings[bucket]
            error = _softmax(average @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            embeddings[bucket] -= rate * np.outer(share, back)
    table = (embeddings @ weights).astype(np.float32)
    if not held:
        return LanguageModel(languages, table, bias, 1.0, 0.0)
    logits = np.array([texts[k][1] @ table[texts[k][0]] + bias for k in check])
    labels = np.array([texts[k][2] for k in check])
    temperature = min(np.geomspace(0.5, 8, 25), key=lambda t: -np.mean(np.log(_softmax(logits / t)[np.arange(held), labels] + 1e-12)))
    return LanguageModel(languages, table, bias, float(temperature), _rejection(_softmax(logits / temperature), labels))


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _rejection(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The score up to which most predictions (of ten at least) are wrong, or the one that is twice
    as far from certain as any right prediction, if that is higher."""
    score = probabilities.max(axis=1)
    order = np.argsort(score)
    right = probabilities.argmax(axis=1) == labels
    count = np.arange(1, len(order) + 1)
    wrong_more = np.flatnonzero((np.cumsum(right[order]) * 2 < count) & (count >= 10))
    mostly_wrong = float(np.nextafter(score[order[wrong_more[-1]]], 1)) if len(wrong_more) else 0.0
    return max(mostly_wrong, 1 - 2 * (1 - float(score[right].min()))) if right.any() else mostly_wrong


def _predict(texts, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and acceptance of each text."""
    names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for row, data, offsets in textbytes.chunks(texts) if model else ():
        found, rows = subwords(data, offsets)
        count = np.diff(rows)
        logits = row_sums(model.table[found], rows) / np.maximum(count, 1)[:, None] + model.bias
        chances = _softmax(logits / model.temperature)
        some = np.flatnonzero(count)
        names[row + some] = np.array(model.languages, object)[chances.argmax(axis=1)[some]]
        score[row + some] = chances.max(axis=1)[some]
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names[~lettered], score[~lettered] = UNKNOWN, 0.0
    return names, score, (names != UNKNOWN) & (score >= (model.reject_below if model else 0))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every row of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictions(batches):
        for batch in batches:
            found = [pa.array(x) for x in _predict(batch["text"], shared.value)]
            found[0] = found[0].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predictions, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def in_known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose predicted language is accepted, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accepted(batches):
        for batch in batches:
            yield batch.filter(pa.array(_predict(batch["text"], shared.value)[2], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)
