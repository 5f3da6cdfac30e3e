"""Prepare a corpus for training: from raw documents to piece numbers in five stages.

Documents in no known language go, then exact copies, then all but one of each group of near
duplicates. What is left is mixed to the wanted shares of good and low-quality text, and
encoded. ``run`` applies the stages to the ``documents`` table of a folder; each stage's result
is written once and read back by the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import exact_dedup, jaccard_join, language_id, pieces, queries
from marketmill.session import materialized


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents whose language the classifier rejects."""
    return language_id.in_known_language(docs, language_id.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.one_of_each(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thin out the domains that hold more than their share; no document appears twice."""
    dropped = queries.mixing_rates(spark, root, docs).where("copies = 0").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece numbers of each remaining document."""
    table = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    return pieces.encode_documents(docs, table, pieces.frequent_words(docs, table)).select("doc_id", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate dedup", drop_near_duplicates),
    ("domain mixing", mix_domains),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
