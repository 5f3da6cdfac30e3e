"""Encoding and decoding with a SentencePiece table, and the whole corpus pipeline."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketmill.llm import pieces
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def table():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_relational_lattice_merges_like_the_model(spark, table, model):
    words = [" the", " reading", " Überraschung", " 漢字x", " ", " zzzzqqqq", "   indented", " aaaaaaaaaaaa", *(" " + w for w in set(prose(4, 300).split()))]
    found = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table).collect()
    assert {word: numbers for word, numbers in found} == {w: model.encode(w[1:]) or [model.piece_to_id("▁")] for w in words}
    (line,) = pieces.encode_words(spark.createDataFrame([("\n",)], "word string"), table).collect()
    assert line.numbers == [table.first_byte + 10]


def test_documents_get_the_pieces_of_the_model(spark, table, model, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, "x" * 3000 + "  two\t\r\n  lines \n"), (-2, "漢字" * 500)], "doc_id long, text string"))
    for limit in (0, 500):
        for row in pieces.encode_documents(docs, table, pieces.frequent_words(docs, table, limit)).collect():
            if "▁" not in (row.text or ""):
                assert row.pieces == model.encode(row.text or ""), row.doc_id


def test_round_trip_is_exact_with_any_codebook(spark, table):
    texts = [prose(1, 200), "  two  spaces\t\r\nand ▁ lines \n", "漢字😀", None, "", " ", "x" * 5000, prose(2, 3000)]
    docs = documents(spark, texts)
    codebook = pieces.frequent_words(docs, table, limit=50)
    encoded = pieces.encode_documents(docs, table, codebook)
    decoded = {r.doc_id: r for r in pieces.decode_documents(encoded, table).collect()}
    assert [decoded[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    empty = pieces.Codebook(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int32))
    again = {r.doc_id: r.pieces for r in pieces.encode_documents(docs, table, empty).collect()}
    assert again == {i: r.pieces for i, r in decoded.items()}


def test_pipeline_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    docs = docs.unionByName(docs.limit(5).withColumn("doc_id", F.col("doc_id") + 10**6)).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root).cache()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count()
        docs = left
    assert docs.where("doc_id >= 1000000").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == docs.count()
