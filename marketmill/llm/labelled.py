"""Helpers of the trained classifiers: fold numbers, bounded samples and online learners."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows of ``rows`` at most, chosen by a hash of ``doc_id``."""
    return sampled(rows, limit, rows.count())


def sampled(rows: DataFrame, limit: int, total: int) -> DataFrame:
    """``bounded_sample`` of a table that is known to hold ``total`` rows, however many."""
    if total <= limit:
        return rows
    million, fine = F.lit(1_000_000), F.lit(1 << 40)
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), million) + F.pmod(F.xxhash64("doc_id", F.lit(12)), fine) / fine
    return rows.where(place < limit * 1_000_000 / total)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def row_sums(values: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows of numbers too) between consecutive ``row_starts``."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=sums[1:])
    return sums[row_starts[1:]] - sums[row_starts[:-1]]


def fit_ftrl(examples, size: int, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
    """Logistic regression by follow-the-regularised-leader; returns the weights.

    ``examples`` is a list of (indices, values, label); index ``size - 1`` should be the bias.
    """
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(3)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            index, value, label = examples[k]
            w = weights(z[index], n[index])
            gradient = (sigmoid(w @ value) - label) * value
            squares = gradient * gradient
            z[index] += gradient - (np.sqrt(n[index] + squares) - np.sqrt(n[index])) / alpha * w
            n[index] += squares
    return weights(z, n)
