"""The corpus operations applied to a folder of tables (``<root>/<table>.parquet``).

Classifiers learn from the labelled documents outside one fold of ids and score every document,
the held-out ones too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import (
    collocations, exact_dedup, jaccard_join, language_id, merkle, mixing, pieces, quality, secret_scan, substring_dedup, top_k,
    toxicity, word_bpe,
)
from marketmill.llm.labelled import bounded_sample, fold
from marketmill.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"

#: Wanted share of tokens of each domain.
DOMAIN_WEIGHTS = {"good": 0.97, "low_quality": 0.03}
#: Domains that may hold less than their share; a lack of them is no reason to drop other documents.
AT_MOST = frozenset({"low_quality"})


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out(folds: int, held: int) -> Column:
    """Documents that no model learns from; rows without an id are among them."""
    return F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(True))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, text, quality, toxic`` of the documents that have labels."""
    docs = _table(spark, root, "documents")
    return docs.select("doc_id", "text").join(_table(spark, root, "labels").select("doc_id", "quality", "toxic"), "doc_id")


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """What substring dedup leaves of every document, as counts and a checksum."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.exact_groups(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    docs, held_out = _table(spark, root, "documents"), _held_out(5, 0)
    letters = toxicity.fit_letters(docs)
    labels = _table(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labels = F.broadcast(bounded_sample(labels, toxicity.LABELLED_DOCUMENTS))
    model = toxicity.fit_terms(docs.select("doc_id", "text").join(labels, "doc_id"), letters)
    return toxicity.score_toxicity(docs, letters, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece numbers of every document, and whether decoding gives back its text."""
    docs = _table(spark, root, "documents")
    table = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = pieces.encode_documents(docs, table, pieces.frequent_words(docs, table), check=True)
    return encoded.select("doc_id", "pieces", "restored")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from texts outside the held-out fold."""
    docs, held_out = _table(spark, root, "documents"), _held_out(4, 2)
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    return top_k.nearest_embeddings(_table(spark, root, "embeddings"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fold."""
    held_out = _held_out(4, 2)
    labelled = _labelled(spark, root).where(~held_out).select("doc_id", "text", F.col("quality").alias("label"))
    return quality.score_quality(_table(spark, root, "documents"), quality.fit_quality(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def with_domains(labelled: DataFrame) -> DataFrame:
    """``doc_id, text, domain`` from quality labels."""
    domain = F.when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "good")
    return labelled.select("doc_id", "text", domain.alias("domain"))


def mixing_rates(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """How often each document should appear for the domains to reach their wanted shares."""
    docs = _table(spark, root, "documents") if docs is None else docs
    return mixing.mix(docs, with_domains(_labelled(spark, root)), DOMAIN_WEIGHTS, at_most=AT_MOST)


def merkle_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document against one root, with one tree per language.

    For every seventh document, by a hash of its id, the proof is checked with one character too
    many in ``n_chars``, so that a manifest that accepts altered rows would show.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    is_altered = (fold(F.col("doc_id"), 7) == 0) & F.col("n_chars").isNotNull()
    leaves = _table(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", merkle.leaf_hash(*map(F.col, columns)).alias("leaf"),
        F.when(is_altered, merkle.leaf_hash(*altered)).alias("altered_leaf"),
    )
    proved = merkle.prove(leaves, "lang", "doc_id", ["doc_id", "altered_leaf"])
    folded = merkle.folded_root(F.coalesce("altered_leaf", "leaf"), F.col("proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def word_token_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's word-level BPE tokens and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL)
    encoded = word_bpe.encode_documents(_table(spark, root, "documents"), model)
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))
