"""Word-level BPE against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmill.llm import word_bpe
from tests.llm.rows import documents, prose

TEXTS = [
    None, "", "  \t\n", "Hello, WORLD! It's 42 o'clock; they'll're ...", prose(11, 500), "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ straße éệ", "中文字符 한국어 🙂🙂🙂 ​ x", "՘꟎\U0001e6c0 new letters", "a" * 5000, "ab" * 3000 + "é" * 999,
    "".join(prose(k, 3).replace(" ", "") for k in range(900)), "!" * 700 + "?!" * 300, "1234567890" * 20,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(model_file):
    return Tokenizer.from_file(model_file)


@pytest.fixture(scope="module")
def bpe(model_file):
    with open(model_file, encoding="utf-8") as file:
        return word_bpe.WordBpe(file.read())


def test_documents_get_the_tokens_and_texts_of_the_library(spark, model_file, library):
    found = {r.doc_id: r for r in word_bpe.encode_documents(documents(spark, TEXTS), model_file).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aeinst' lrvd́ΣA1.", max_size=80))
def test_any_text_gets_the_tokens_of_the_library(bpe, library, text):
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text("aeinsthoor", min_size=1, max_size=200))
def test_long_words_are_merged_like_short_ones(bpe, word):
    assert bpe.merge_long(word) == bpe.merge_short(word)


def test_an_empty_table_has_no_rows(spark, model_file):
    assert word_bpe.encode_documents(documents(spark, []), model_file).count() == 0
