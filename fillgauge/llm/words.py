"""64-bit hashes of the words in Arrow text columns.

The words of a whole block of texts are found and hashed with a few array
operations on its UTF-8 bytes, so no Python object is made per word.  Equal
words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; longer texts are cut between words.
STRIDE = 1 << 19
#: Bytes of text in a block of rows; a longer text is a block of its own.
BLOCK = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(text: str = "", ranges: tuple[tuple[int, int], ...] = ()) -> np.ndarray:
    """A table of 256 flags, set for the bytes in ``ranges`` (ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    table[list(text.encode())] = True
    return table


NOT_SPACE = ~byte_class(" ", ((0x09, 0x0D),))
LETTERS_DIGITS = byte_class("", ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)))
LETTERS = byte_class("", ((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)))


@lru_cache(maxsize=None)
def _byte_values(fold: bool) -> np.ndarray:
    """A random value per byte; with ``fold`` A-Z have the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base & _MASK, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Words(NamedTuple):
    hashes: np.ndarray
    """One per word, in text order."""
    rows: np.ndarray
    """Row r has the words rows[r] up to rows[r + 1]."""
    prefixes: list[np.ndarray]
    """For each wanted length, the hash of each word's first bytes."""


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each row starts in them; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or rows[-1] == rows[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def words_of(texts: pa.Array, kind: np.ndarray, fold: bool = False, prefixes: tuple[int, ...] = ()) -> Words:
    """Hashes of the runs of ``kind`` bytes in each text; ``fold`` ignores the case of A-Z."""
    data, rows = text_bytes(texts)
    values = _byte_values(fold)
    hashes, heads, firsts = [], [[] for _ in prefixes], []
    at = 0
    while at < len(data):
        end = min(at + STRIDE, len(data))
        while end < len(data):  # never cut inside a word
            if len(gaps := np.flatnonzero(~kind[data[max(at, end - 4096) : end]])):
                end = max(at, end - 4096) + int(gaps[-1]) + 1
                break
            end = min(end + 4096, len(data))
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = kind[piece]
        new_row = np.zeros(len(piece) + 1, bool)
        new_row[rows[np.searchsorted(rows, at) : np.searchsorted(rows, end, "right")] - at] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_row[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_row[1:])) + 1
        power, inverse = _powers(max(STRIDE, 1 << (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
        base, back = sums[starts], inverse[starts]
        hashes.append(mix((sums[ends] - base) * back))
        for k, n in enumerate(prefixes):
            heads[k].append(mix((sums[np.minimum(starts + n, ends)] - base) * back + np.uint64(n)))
        firsts.append(starts + at)
        at = end
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(joined(hashes, np.uint64), np.searchsorted(joined(firsts, np.int64), rows), [joined(h, np.uint64) for h in heads])


def runs_of(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every k consecutive words, across row ends too."""
    n = max(0, len(words) - k + 1)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total *= np.uint64(_BASE)
        total += words[j : j + n]
    return mix(total)


def row_of(rows: np.ndarray) -> np.ndarray:
    """The row of each word, from the offsets of the rows."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``limit`` bytes at most."""
    for batch in batches:
        _, rows = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    if (rest := width - span) and len(values):
        values = pick(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values
