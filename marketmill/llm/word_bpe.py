"""Byte-pair encoding of whole texts with a word-level vocabulary, and decoding.

The vocabulary file is one of the ``tokenizers`` library, with lower-cased words, byte-level signs
and an end-of-word mark. Each distinct word is merged once per task. A word is held as an array of
part boundaries, each with the rank of joining the two parts beside it. The smallest rank is looked
up by scanning, its boundary goes, and the ranks next to it are refreshed. Words of more than
``SHORT`` signs keep the same arrays in numpy and drop all boundaries of the smallest rank at once:
a merge can only be followed by merges of higher rank, so the result is the same.

Defined results: a NULL or empty text has no tokens and decodes to the empty text; the texts of
special tokens stand for those tokens, as in the library.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmill.session import ship_package

SHORT = 64
CACHED_WORDS = 200_000
OUT_BYTES = 1 << 22
NEVER = 1 << 60

_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Characters that every version of Unicode classes and lower-cases alike, one by one.
_SETTLED = regex.compile(r"[\x00-\u03A2\u03A4-\u0557\u2000-\u208E\u20A0-\u20BF]*")


def _byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies use for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordBpe:
    """A vocabulary: numbers of tokens, ranks of merges, and the words merged so far."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        description = json.loads(model)
        self.numbers = description["model"]["vocab"]
        self.end = description["model"]["end_of_word_suffix"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in description["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(_WORD)
        self.signs = _byte_signs()
        self.tokens = np.full(1 + max([*self.numbers.values(), *self.special.values()]), "", object)
        for token, number in [*self.numbers.items(), *self.special.items()]:
            self.tokens[number] = token
        left, right, joined = (np.array([self.numbers[t] for t in part], np.int64) for part in zip(*((a, b, a + b) for a, b in pairs), strict=True))
        keys = left * len(self.tokens) + right
        order = np.argsort(keys)
        self.keys, self.key_ranks, self.joined = keys[order], order, joined
        self.packed: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of ``text`` after normalisation, as the library finds them."""
        if _SETTLED.fullmatch(text):
            plain = text if text.isascii() else unicodedata.normalize("NFC", text)
            return self.words.findall(plain.lower())
        normal = self.library.normalizer.normalize_str(text)
        if _SETTLED.fullmatch(normal):
            return self.words.findall(normal)
        back = {sign: byte for byte, sign in enumerate(self.signs)}
        return [bytes(back[s] for s in word).decode() for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def merge_short(self, word: str) -> list[int]:
        """Token numbers of a word of byte signs, by scanning its ranks."""
        ends = [*range(len(word)), len(word) + len(self.end)]
        word += self.end
        ranks = self.ranks

        def rank(i: int) -> int:
            return ranks.get((word[ends[i] : ends[i + 1]], word[ends[i + 1] : ends[i + 2]]), NEVER)

        joins = [rank(i) for i in range(len(ends) - 2)]
        while joins:
            least = min(joins)
            if least == NEVER:
                break
            i = joins.index(least)
            del ends[i + 1], joins[i]
            if i < len(joins):
                joins[i] = rank(i)
            if i:
                joins[i - 1] = rank(i - 1)
        return [self.numbers[word[a:b]] for a, b in zip(ends, ends[1:], strict=False)]

    def merge_long(self, word: str) -> list[int]:
        """The same for long words: every boundary of the smallest rank goes in one step."""
        parts = np.array([self.numbers[s] for s in word[:-1]] + [self.numbers[word[-1] + self.end]], np.int64)
        joins = self._pair_ranks(parts[:-1], parts[1:])
        while len(joins) and (least := joins.min()) < NEVER:
            at = np.flatnonzero(joins == least)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            parts[at] = self.joined[least]
            parts = np.delete(parts, at + 1)
            joins = np.delete(joins, at)
            new = at - np.arange(len(at))
            near = np.unique(np.concatenate([new - 1, new]))
            near = near[(near >= 0) & (near < len(joins))]
            joins[near] = self._pair_ranks(parts[near], parts[near + 1])
        return parts.tolist()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NEVER)

    def encode_word(self, word: str) -> bytes:
        """Token numbers of one word, packed as little-endian 32-bit integers."""
        signs = "".join([self.signs[b] for b in word.encode()])
        numbers = self.merge_short(signs) if len(signs) <= SHORT else self.merge_long(signs)
        return np.array(numbers, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token numbers of ``text``, packed as little-endian 32-bit integers."""
        found, packed = [], self.packed
        for i, part in enumerate(self.cut.split(text)):
            if i % 2:
                found.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            for word in self.split(part):
                numbers = packed.get(word)
                if numbers is None:
                    numbers = self.encode_word(word)
                    if len(word) <= SHORT:
                        packed[word] = numbers
                found.append(numbers)
        if len(packed) > CACHED_WORDS:
            packed.clear()
        return b"".join(found)

    def decode(self, packed: bytes) -> str:
        """The text of packed token numbers: their tokens with spaces between, as in the library."""
        return " ".join(self.tokens[np.frombuffer(packed, "<u4")].tolist())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, tokens, decoded``: the packed token numbers of every whole text, and their text.

    ``tokens`` holds little-endian unsigned 32-bit integers, the form in which training jobs map
    token files into memory.
    """
    ship_package(docs.sparkSession)
    with open(model_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches):
        bpe = WordBpe(shared.value)
        for batch in batches:
            ids, tokens, texts, size = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                packed = bpe.encode(text.as_py() or "")
                ids.append(doc_id)
                tokens.append(packed)
                texts.append(bpe.decode(packed))
                size += len(packed) + len(texts[-1])
                if size > OUT_BYTES:
                    yield _result(ids, tokens, texts)
                    ids, tokens, texts, size = [], [], [], 0
            yield _result(ids, tokens, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encoded, "doc_id long, tokens binary, decoded string")


def _result(ids: list[int], tokens: list[bytes], texts: list[str]) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(tokens, pa.binary()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "decoded"])
