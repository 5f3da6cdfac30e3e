"""SentencePiece encoding and decoding with a piece table that is joined, not called.

A word is a lattice: an edge for every substring that is a piece, scored as in the model. The scores
are merge ranks: a word starts as single signs, and of all edges that join two neighbouring parts the
best-scored one, the leftmost of equals, is taken until none is left. Signs without a piece fall back
to byte pieces.

``encode_words`` builds the lattice as tables: bounded-length substrings are exploded, joined with
the piece table and grouped by word, and a higher-order ``aggregate`` merges each word along its
edges. It encodes the most frequent words of the corpus, about four fifths of all its tokens. Their
number is bounded, so every task can hold the result. The rare rest grows with the corpus, so it is never
gathered: the tasks that read the documents merge those words in the same order.

Defined results: a NULL or empty text has no pieces; decoding gives back every other text exactly.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmill.llm import textbytes
from marketmill.session import materialized
from marketmill.session import ship_package

FREQUENT_WORDS = 50_000
CACHED_WORDS = 100_000

_FIRST = np.zeros(256, np.uint8)
_FIRST[0x09:0x0D] = 2
_FIRST[0x20] = 1


class PieceTable(NamedTuple):
    """Pieces by number as bytes, with word borders as spaces; scores; the number of byte 0."""

    pieces: list[bytes]
    scores: np.ndarray
    first_byte: int
    usable: np.ndarray
    """Numbers of the pieces that a text can hold, byte pieces excluded."""


def load_pieces(model_file: str) -> PieceTable:
    """The pieces of a SentencePiece model with byte fallback. Its size never depends on the data."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in numbers]
    first_byte = next(i for i in numbers if model.is_byte(i))
    pieces = [
        bytes([i - first_byte]) if model.is_byte(i) else b"" if special[i] else model.id_to_piece(i).replace("▁", " ").encode()
        for i in numbers
    ]
    usable = np.array([i for i in numbers if pieces[i] and not model.is_byte(i)])
    return PieceTable(pieces, np.array([model.get_score(i) for i in numbers]), first_byte, usable)


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``word, numbers``: the piece numbers of each distinct ``word``, by a relational lattice."""
    spark = words.sparkSession
    rows = [(table.pieces[i].decode(), int(i), float(table.scores[i])) for i in table.usable]
    pieces = F.broadcast(spark.createDataFrame(rows, "piece string, number int, score double"))
    longest = max(len(piece) for piece, *_ in rows)
    start, size, length = F.col("start"), F.col("size"), F.length("word")
    parts = (
        words.select("word", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
        .select("word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), length - start))).alias("size"))
        .withColumn("piece", F.substring("word", start + 1, size))
    )
    end = (start + size).alias("end")
    known = parts.join(pieces, "piece").select("word", (-F.col("score")).alias("rank"), "start", end, F.array("number").alias("numbers"))
    code = F.hex(F.encode("piece", "UTF-8"))
    as_bytes = F.transform(
        F.sequence(F.lit(0), F.octet_length("piece") - 1),
        lambda i: F.conv(F.substring(code, i * 2 + 1, F.lit(2)), 16, 10).cast("int") + table.first_byte,
    )
    single = parts.where("size = 1").select("word", F.lit(float("inf")).alias("rank"), "start", end, as_bytes.alias("numbers"))
    edges = known.unionByName(single).groupBy("word").agg(F.array_sort(F.collect_list(F.struct("rank", "start", "end", "numbers"))).alias("edges"))

    def joins_two(edge, borders):
        """Whether both ends of ``edge`` are borders, with one more between them."""
        first = F.array_position(borders, edge["start"])
        return (first > 0) & (F.get(borders, (first + 1).cast("int")) == edge["end"])

    def merge(borders, _):
        best = F.slice(F.filter("longer", lambda e: joins_two(e, borders)), 1, 1)
        return F.aggregate(best, borders, lambda old, e: F.filter(old, lambda b: (b <= e["start"]) | (b >= e["end"])))

    def numbers(borders):
        def part(start, i):
            return F.get(F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == F.get(borders, i + 1))), F.lit(0))["numbers"]

        return F.flatten(F.transform(F.slice(borders, 1, F.size(borders) - 1), part))

    edges = edges.withColumn("longer", F.filter("edges", lambda e: e["end"] - e["start"] > 1))
    borders = F.aggregate(F.slice(F.sequence(F.lit(1), length), 2, length), F.sequence(F.lit(0), length), merge)
    merged = edges.select("word", "edges", borders.alias("borders"))
    return merged.select("word", numbers(F.col("borders")).alias("numbers"))


def _spaced(texts) -> pa.Array:
    """Texts with the space that SentencePiece puts before the first word; empty ones stay empty."""
    return pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.large_string())


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the spaces before them (no piece crosses their borders), and each row's first."""
    kind = _FIRST[data]
    start = kind == 2
    start[1:] |= (kind[1:] == 1) & (kind[:-1] != 1) | (kind[:-1] == 2)
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def _word_counts(batches):
    for batch in batches:
        for _, data, offsets in textbytes.chunks(_spaced(batch["text"])):
            if len(data):
                starts, ends, _ = _units(data, offsets)
                _, first, uses = np.unique(textbytes.range_hashes(data, starts, ends), return_index=True, return_counts=True)
                often = np.flatnonzero(uses > 1)
                whole = data.tobytes()
                words = [whole[starts[i] : ends[i]].decode() for i in first[often]]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(uses[often])], ["word", "uses"])


class Codebook(NamedTuple):
    """Piece numbers of words, found by the words' sorted hashes."""

    hashes: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray


def frequent_words(docs: DataFrame, table: PieceTable, limit: int = FREQUENT_WORDS) -> Codebook:
    """Encode the ``limit`` words that are used most."""
    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(_word_counts, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    words = materialized(counts.where("length(word) <= 64").orderBy(F.desc("uses"), "word").limit(limit).select("word"), "frequent-words")
    encoded = encode_words(words.repartition(F.col("word")), table).toArrow()
    texts, paths = encoded["word"].to_pylist(), encoded["numbers"].to_pylist()
    hashes = np.zeros(0, np.uint64)
    if texts:
        joined = np.frombuffer("".join(texts).encode(), np.uint8)
        ends = np.cumsum([len(t.encode()) for t in texts])
        hashes = textbytes.range_hashes(joined, np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    paths = [paths[i] for i in order]
    return Codebook(hashes[order], np.cumsum([0, *map(len, paths)]), np.array([n for p in paths for n in p], np.int32))


class _Merger:
    """The same merges for one word at a time."""

    def __init__(self, table: PieceTable):
        self.pieces = {table.pieces[i].decode(): (-float(table.scores[i]), int(i)) for i in table.usable}
        self.first_byte = table.first_byte
        self.short = lru_cache(CACHED_WORDS)(self.encode)

    def encode(self, word: str) -> list[int]:
        """Piece numbers of ``word``. A queue of possible merges keeps the work near its length."""
        pieces, parts, size = self.pieces, list(word), len(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for i in range(size - 1):
            joined = parts[i] + parts[i + 1]
            if joined in pieces:
                queue.append((pieces[joined][0], i, i + 1, joined))
        heapify(queue)
        while queue:
            _, left, right, joined = heappop(queue)
            if after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            follower = after[left] = after[right]
            after[right] = -1
            if follower < size:
                before[follower] = left
            for a, b in ((before[left], left), (left, follower)):
                if a >= 0 and b < size and (joined := parts[a] + parts[b]) in pieces:
                    heappush(queue, (pieces[joined][0], a, b, joined))
        numbers = []
        for part in filter(None, parts):
            numbers += [pieces[part][1]] if part in pieces else [self.first_byte + b for b in part.encode()]
        return numbers

    def encode_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all words one after another, and where each word's begin."""
        found = [(self.short if len(w) <= 64 else self.encode)(w.decode()) for w in words]
        return np.array([n for f in found for n in f], np.int32), np.cumsum([0, *map(len, found)])


def _encode_chunk(data, offsets, codebook: Codebook, merger: _Merger) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all rows one after another, and how many each row has."""
    starts, ends, rows = _units(data, offsets)
    sums = textbytes.prefix_sums(data)
    hashes, first, which = np.unique(textbytes.hash_ranges(sums, starts, ends), return_index=True, return_inverse=True)
    begin, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    known = np.zeros(len(hashes), bool)
    if len(codebook.hashes):
        at = np.minimum(np.searchsorted(codebook.hashes, hashes), len(codebook.hashes) - 1)
        known = codebook.hashes[at] == hashes
        begin[known], count[known] = codebook.starts[at[known]], np.diff(codebook.starts)[at[known]]
    whole = data.tobytes()
    numbers, cuts = merger.encode_all([whole[starts[i] : ends[i]] for i in first[~known]])
    begin[~known], count[~known] = cuts[:-1] + len(codebook.numbers), np.diff(cuts)
    numbers = np.concatenate([codebook.numbers, numbers])
    lengths = count[which]
    total = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(total[-1]) + np.repeat(begin[which] - total[:-1], lengths)
    return numbers[places], np.diff(total[rows])


def encode_documents(docs: DataFrame, table: PieceTable, codebook: Codebook, check: bool = False) -> DataFrame:
    """``doc_id, text, pieces``: the piece numbers of every whole text.

    With ``check``, ``restored`` takes the place of ``text``: whether the pieces decode to it again. The
    task that encodes a text then decodes it too, so it is not sent to Python twice.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((table, codebook))

    def encoded(batches):
        table, codebook = shared.value
        merger, pieces = _Merger(table), np.array(table.pieces, object)
        for batch in batches:
            spaced = _spaced(batch["text"])
            for row, data, offsets in textbytes.chunks(spaced):
                count = len(offsets) - 1
                numbers, lengths = _encode_chunk(data, offsets, codebook, merger) if len(data) else (np.zeros(0, np.int32), np.zeros(count, np.int64))
                cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                part = batch.slice(row, count)
                second = part["text"]
                if check:
                    second = pa.array([
                        _decoded(numbers[a:b], pieces) == (text.as_py() or "") for a, b, text in zip(cuts, cuts[1:], second, strict=False)
                    ])
                yield pa.RecordBatch.from_arrays([part["doc_id"], second, pa.ListArray.from_arrays(cuts, numbers)], ["doc_id", column, "pieces"])

    column = "restored" if check else "text"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encoded, f"doc_id long, {column} {'boolean' if check else 'string'}, pieces array<int>")


def _decoded(numbers: np.ndarray, pieces: np.ndarray) -> str:
    """The text behind piece numbers, without the space that was put before it."""
    return b"".join(pieces[numbers])[1:].decode()


def decode_documents(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``pieces`` stand for."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(table.pieces)

    def decoded(batches):
        pieces = np.array(shared.value, object)
        for batch in batches:
            texts = [_decoded(p.values.to_numpy(), pieces) if p.is_valid else None for p in batch["pieces"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
