"""Vectorised word and n-gram hashing over the UTF-8 bytes of Arrow text columns.

Tasks hash whole Arrow batches with numpy instead of looping over Python strings. A text is
never cut: rows are taken in chunks of about ``CHUNK_BYTES``, and a longer text is a chunk of
its own. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_P = np.uint64(0x9E3779B97F4A7C17)
_P_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of a chunk: byte range, 64-bit hash, and the first word of each row (with an end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_words: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit of the result depends on every bit of h."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_ranges`` gets the hash of any byte range of the chunk."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        size = max(len(data) + 1, CHUNK_BYTES + 1)
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _P)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _P_INVERSE)]), dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of each byte range."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_ranges(prefix_sums(data), starts, ends)


def _runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of one non-zero kind; runs end where their row ends."""
    n = len(kinds)
    change = np.ones(n + 1, bool)
    change[1:n] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    keep = kinds[cuts[:-1]] > 0
    return cuts[:-1][keep], cuts[1:][keep]


def words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of a chunk: runs of bytes outside ASCII white space.

    ``kinds`` (256 small numbers, 0 for separators) splits words where the kind changes too.
    """
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    starts, ends = _runs((~_SPACE).astype(np.uint8)[data] if kinds is None else kinds[data], offsets)
    return Words(starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each position (positions near the end: fewer rows)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, width, done, power = None, hashes, 0, 1
    size = 1
    while True:
        if n & size:
            part = width[done : done + len(hashes) - n + 1]
            factor = np.uint64(pow(int(_P), done, 1 << 64))
            total = part * factor if total is None else total + part * factor
            done += size
        size *= 2
        if size > n:
            return mix(total)
        power = np.uint64(pow(int(_P), size // 2, 1 << 64))
        width = width[: len(width) - size // 2] + width[size // 2 :] * power


def row_ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes that stay inside one row, and the first word of each."""
    grams = ngrams(found.hashes, n)
    first = np.arange(len(grams))
    row_end = np.repeat(found.row_words[1:], np.diff(found.row_words))[: len(grams)]
    inside = first + n <= row_end
    return grams[inside], first[inside]
