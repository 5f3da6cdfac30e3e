"""Mix documents to target weights when their domains are known only softly.

A classifier trained on labelled documents gives every document its chance of belonging to each
domain. Each document then gets a rate: how many times it should appear. Rates are nonnegative
and fitted by least squares, so that the expected tokens of every domain (rate x tokens x
chance, summed) match the targets. Projected gradient steps run over the whole table: because
the gradient of a document's rate depends only on its chances, a step is one number per domain. Each
costs one aggregation, and a document's rate follows from its chances and the list of steps.

Defined results: a NULL or empty text has no tokens and keeps the rate its chances give; a
domain without any expected tokens cannot be matched and is left out; with no labelled document
every rate is 1.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import textbytes
from marketmill.llm.labelled import fit_ftrl, row_sums, sigmoid
from marketmill.llm.quality import BITS, SAMPLE_DOCUMENTS, SCALE, sampled_features, token_ngrams
from marketmill.session import materialized
from marketmill.session import ship_package

MOST_COPIES = 4.0
STEPS = 60
TOLERANCE = 1e-5
LOG = logging.getLogger(__name__)


def fit_domains(labelled: DataFrame, domains: list[str], limit: int = SAMPLE_DOCUMENTS) -> np.ndarray | None:
    """One weight column per domain (bias in the last row), from ``doc_id, text, domain`` rows."""
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = labelled.where(F.col("domain").isin(domains)).select("doc_id", "text", number.alias("label"))
    bias = 1 << BITS
    sample = [(np.append(i, bias), np.append(v, 1.0), y) for i, v, y in sampled_features(rows, limit)]
    if not sample:
        return None
    return np.stack([fit_ftrl([(i, v, int(y == k)) for i, v, y in sample], bias + 1) for k in range(len(domains))], axis=1)


def domain_chances(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, tokens, chances`` of every row of ``docs``; chances sum to 1."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def chances(batches):
        for batch in batches:
            tokens = np.zeros(len(batch["text"]), np.int64)
            share = np.zeros((len(tokens), shared.value.shape[1]))
            for row, data, offsets in textbytes.chunks(batch["text"]):
                total, count = 0.0, 0
                for grams, rows in token_ngrams(data, offsets):
                    total = total + row_sums(shared.value[grams], rows)
                    count = count + np.diff(rows)
                    if row + len(offsets) - 1 and not tokens[row : row + len(offsets) - 1].any():
                        tokens[row : row + len(offsets) - 1] = np.diff(rows)
                share[row : row + len(offsets) - 1] = sigmoid(shared.value[-1] + SCALE * total / np.maximum(count, 1)[:, None])
            share /= share.sum(axis=1, keepdims=True)
            cuts = np.arange(len(tokens) + 1, dtype=np.int32) * share.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tokens), pa.ListArray.from_arrays(cuts, share.ravel())], ["doc_id", "tokens", "chances"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(chances, "doc_id long, tokens long, chances array<double>")


def _rate(steps: list[np.ndarray], most: float) -> Column:
    """The rate after all ``steps``, each of them projected onto 0 to ``most``."""
    if not steps:
        return F.lit(1.0)

    def step(rate: Column, size: Column) -> Column:
        moved = sum((F.col("chances")[k] * size[k] for k in range(len(steps[0]))), rate)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), moved))

    return F.aggregate(F.lit([[float(x) for x in s] for s in steps]), F.lit(1.0), step)


def fit_rates(chances: DataFrame, weights: list[float], upper: list[bool], most: float = MOST_COPIES) -> Column:
    """The column of rates under which expected domain tokens are in proportion to ``weights``.

    The budget is the largest one that needs no domain to hold more tokens than it has. Domains
    marked in ``upper`` have no say in it: they are thinned out above their share and else kept.

    What a domain misses counts in proportion to the tokens it holds. As a document's chances sum to 1,
    steps of length 1 then never overshoot, whatever the documents are. A warning is logged if the
    totals still move after the last step.
    """
    count = len(weights)
    held = [F.sum(F.col("tokens") * F.col("chances")[k]) for k in range(count)]
    current = np.array([x or 0.0 for x in chances.agg(*held).first()])
    share = np.array(weights, float)
    use = (current > 0) & (share > 0) & ~np.array(upper, bool)
    if not use.any():
        return F.lit(1.0)
    targets = share * (current[use] / share[use]).min()
    targets = np.where(upper, np.minimum(targets, current), targets)
    steps, totals = [], current
    for _ in range(STEPS):
        steps.append(np.where(current > 0, targets - totals, 0.0) / np.maximum(current, 1e-9))
        rate = _rate(steps, most)
        before, totals = totals, np.array(chances.agg(*(F.sum(rate * F.col("tokens") * F.col("chances")[k]) for k in range(count))).first())
        if np.abs(totals - before).max() <= TOLERANCE * targets.sum():
            break
    else:
        LOG.warning("rates still moved after %d steps; domain tokens %s, wanted %s", STEPS, totals.round(), targets.round())
    return _rate(steps, most)


def mix(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], limit: int = SAMPLE_DOCUMENTS, at_most: frozenset[str] = frozenset()
) -> DataFrame:
    """``doc_id, tokens, chances, rate, copies`` of every row of ``docs``.

    ``labelled`` has ``doc_id, text, domain``; ``weights`` gives each domain its share of tokens,
    for the domains in ``at_most`` the highest share: where they hold less, the others stay whole.
    ``copies`` rounds the rate up or down by a hash of the id, so that expected totals hold.
    """
    model = fit_domains(labelled, list(weights), limit)
    if model is None:
        model = np.zeros(((1 << BITS) + 1, len(weights)))
        weights = dict.fromkeys(weights, 0.0)
    chances = materialized(domain_chances(docs, model), "domain-chances")
    return chances.withColumn("rate", fit_rates(chances, list(weights.values()), [d in at_most for d in weights])).withColumn(
        "copies", F.floor(F.col("rate") + F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(29)), F.lit(1_000_000)) / 1_000_000).cast("int")
    )
