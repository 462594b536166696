"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into pieces before merging, as byte-level vocabularies ask for:
an English contraction ending; or letters, digits or other visible characters,
each with one space before them at most; or white space, whose last character
is left to what follows.  No regular expression runs: every code point's class
is a function from one scanner state to the next, and since such functions can
be combined in any grouping, the states of a whole block of texts follow from
a few array operations.  Each distinct piece is merged once and then cached.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.words import blocks, text_bytes

#: Distinct pieces that a process remembers.
CACHED_PIECES = 1 << 18

# Classes of code points.
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# What the scanner reads: a class, or what follows shows that ...
_ENDING_2, _ENDING_3 = 4, 5  # an apostrophe may begin an ending of two or three characters
_LAST_BLANK, _LAST_SPACE = 6, 7  # a blank, or other white space, stands before something visible
_SYMBOLS = 8
# What it has just read.
_NOTHING, _LETTERS, _DIGITS, _OTHERS, _BLANK, _SPACES, _ONE_LEFT, _TWO_LEFT = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ENDINGS_2 = "stmd"
ENDINGS_3 = ("re", "ve", "ll")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = _SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this symbol."""
    if symbol == _LETTER:
        if state in (_ONE_LEFT, _TWO_LEFT):
            return (_NOTHING if state == _ONE_LEFT else _ONE_LEFT), False
        return _LETTERS, state not in (_LETTERS, _BLANK)
    if symbol == _DIGIT:
        return _DIGITS, state not in (_DIGITS, _BLANK)
    if symbol in (_OTHER, _ENDING_2, _ENDING_3):
        if state in (_OTHERS, _BLANK):
            return _OTHERS, False
        return {_OTHER: _OTHERS, _ENDING_2: _ONE_LEFT, _ENDING_3: _TWO_LEFT}[symbol], True
    if symbol == _SPACE:
        return _SPACES, state != _SPACES
    return (_BLANK if symbol == _LAST_BLANK else _NOTHING), True


class _Scanner(NamedTuple):
    functions: np.ndarray
    """For each function its value at every state."""
    combined: np.ndarray
    """The function that applies the first and then the second."""
    begins: np.ndarray
    """By state and symbol, whether a piece begins."""


@lru_cache(maxsize=1)
def _scanner() -> _Scanner:
    """All functions that combinations of symbols amount to.

    The first ones are those of the symbols, then those of symbols that begin a text.
    """
    states = range(8)
    plain = [tuple(_step(s, symbol)[0] for s in states) for symbol in range(_SYMBOLS)]
    known = plain + [(f[_NOTHING],) * 8 for f in plain]
    ids: dict[tuple[int, ...], int] = {}
    for at, f in enumerate(known):
        ids.setdefault(f, at)
    table, at = {}, 0
    while at < len(known):
        for other in range(at + 1):
            for a, b in ((at, other), (other, at)):
                f = tuple(known[b][s] for s in known[a])
                if f not in ids:
                    ids[f] = len(known)
                    known.append(f)
                table[a, b] = ids[f]
        at += 1
    combined = np.zeros((len(known), len(known)), np.uint16)
    for (a, b), f in table.items():
        combined[a, b] = f
    begins = np.array([[_step(s, symbol)[1] for symbol in range(_SYMBOLS)] for s in states])
    return _Scanner(np.array(known, np.uint8), combined, begins)


def _states_before(functions: np.ndarray) -> np.ndarray:
    """The scanner's state before each symbol; the first symbol begins a text."""
    scanner, width = _scanner(), 256
    n = len(functions)
    padded = np.zeros(-(-n // width) * width, np.uint16)
    padded[:n] = functions
    run = np.ascontiguousarray(padded.reshape(-1, width).T)  # each column is a stretch of text
    for row in range(1, width):
        run[row] = scanner.combined[run[row - 1], run[row]]
    entered = np.zeros(run.shape[1], np.uint8)
    state = _NOTHING
    for at, f in enumerate(run[-1].tolist()):
        entered[at] = state
        state = int(scanner.functions[f, state])
    after = scanner.functions[run, entered].T.ravel()[:n]
    return np.concatenate([[np.uint8(_NOTHING)], after[:-1]])


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of texts that begin at ``rows``."""
    if not len(data):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(codes) + 3, bool)  # of a text
    first[np.searchsorted(at, rows)] = True
    symbols = _classes()[codes]
    # White space followed by something visible in the same text.
    visible_next = np.append((symbols[1:] != _SPACE) & ~first[1 : len(codes)], False)
    last = np.flatnonzero((symbols == _SPACE) & visible_next)
    for mark in np.flatnonzero(codes == ord("'")):
        ending = "".join(map(chr, codes[mark + 1 : mark + 3]))
        if ending[:1] and ending[0] in ENDINGS_2 and not first[mark + 1]:
            symbols[mark] = _ENDING_2
        elif ending in ENDINGS_3 and not first[mark + 1] and not first[mark + 2]:
            symbols[mark] = _ENDING_3
    symbols[last] = np.where(codes[last] == 0x20, _LAST_BLANK, _LAST_SPACE)
    before = _states_before(symbols + np.where(first[: len(codes)], _SYMBOLS, 0).astype(np.uint16))
    return at[_scanner().begins[before, symbols] | first[: len(codes)]]


class _Pairs:
    """The tokens that two neighbouring tokens form, in an open hash table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_TOKEN, np.int32)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's token, or _NO_TOKEN."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], _NO_TOKEN)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found, wanted = self.keys[slots[open_]], keys[open_]
            same = found == wanted
            out[open_[same]] = self.ranks[slots[open_[same]]]
            open_ = open_[~same & (found != -1)]
        return out


_NO_TOKEN = np.iinfo(np.int32).max


def _merge_words(pieces: list[bytes], pairs: _Pairs, byte_ids: np.ndarray) -> list[bytes]:
    """The ids of short pieces, merged in step: each round makes one merge in every piece."""
    width = max(map(len, pieces))
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    columns = np.arange(width)
    ids = byte_ids[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)]
    ids = np.hstack([np.where(columns < sizes[:, None], ids, -1), np.full((len(ids), 1), -1, np.int32)])
    ranks = np.hstack([pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width), np.full((len(ids), 1), _NO_TOKEN, np.int32)])
    out, rows = ids, np.arange(len(ids))
    columns = np.arange(width + 1)
    while len(rows):
        at = ranks.argmin(1)  # the leftmost of the least
        each = np.arange(len(rows))
        least = ranks[each, at]
        if (done := least == _NO_TOKEN).any():
            out[rows[done]] = ids[done]
            ids, ranks, rows, at, least = ids[~done], ranks[~done], rows[~done], at[~done], least[~done]
            each = np.arange(len(rows))
        source = np.minimum(columns + (columns > at[:, None]), width)
        ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
        ids[each, at] = least
        ranks[each, at] = pairs.rank(least, ids[each, np.minimum(at + 1, width)])
        inner = np.flatnonzero(at)
        ranks[inner, at[inner] - 1] = pairs.rank(ids[inner, at[inner] - 1], least[inner])
    ends = np.cumsum((out >= 0).sum(1)) * 4
    flat = out[out >= 0].astype("<u4").tobytes()
    return [flat[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """The ids of a long piece; a heap of pairs lets time hardly grow faster than length."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that begins at a byte; 0 if none does
    before = list(range(-1, n - 1))  # where the part to the left begins
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the parts has merged otherwise
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := ranks.get(piece[start : end[stop]])) is not None:
                heapq.heappush(queue, (rank, start, end[stop]))
        if start and (rank := ranks.get(piece[before[start] : stop])) is not None:
            heapq.heappush(queue, (rank, before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return np.array(ids, "<u4").tobytes()


class Tokenizer:
    """A byte-level vocabulary; made on the driver, then sent to every task."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._start()

    def _start(self) -> None:
        self._cache: dict[bytes, bytes] = {}
        self._pairs = _Pairs(self.ranks)
        self._byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._offsets = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __getstate__(self) -> dict[bytes, int]:
        return self.ranks

    def __setstate__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._start()

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """From lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as UTF-8 bytes, and where each text begins among them."""
        starts = piece_starts(data, rows)
        raw, ends = data.tobytes(), np.append(starts[1:], len(data)).tolist()
        pieces = [raw[i:j] for i, j in zip(starts.tolist(), ends)]
        coded = self._pieces(pieces)
        sizes = np.zeros(len(coded) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)), out=sizes[1:])
        return np.frombuffer(b"".join(coded), "<u4"), sizes[np.searchsorted(starts, rows)] // 4

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        known = self._cache
        new = {piece for piece in set(pieces) if piece not in known}
        for low, high in ((0, 12), (12, 24), (24, 48)):
            if group := [piece for piece in new if low < len(piece) <= high]:
                known.update(zip(group, _merge_words(group, self._pairs, self._byte_ids)))
        if long := {piece: _merge_long(piece, self.ranks) for piece in new if len(piece) > 48}:
            coded = [known.get(piece) or long[piece] for piece in pieces]
        else:
            coded = list(map(known.__getitem__, pieces))
        return coded

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the bytes they stand for, and their end."""
        out = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.lengths[ids], out=out[1:])
        return out

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The bytes of tokens that begin at ``starts``, which ends with the end of the last."""
        shift = self._offsets[ids] - starts[:-1]
        return self._bytes[np.repeat(shift, np.diff(starts)) + np.arange(starts[0], starts[-1])].tobytes() if len(ids) else b""


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts`` of every row; a null text is an empty one.

    Both are little-endian unsigned 32-bit integers in one binary value: the
    token ids, and where each token begins in the text's UTF-8 bytes.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=1 << 20):
            ids, rows = tokenizer.encode(*text_bytes(batch.column("text")))
            starts, rows = tokenizer.starts(ids), rows.tolist()
            values = [(ids[i:j].tobytes(), (starts[i:j] - starts[i]).astype("<u4").tobytes()) for i, j in zip(rows, rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*values))], ["doc_id", "ids", "starts"])

    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary, starts binary")


def decode(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The rows of ``encode`` with the column ``decoded``, the UTF-8 bytes that their ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                out = []
                for ids, starts in zip(batch.column("ids"), batch.column("starts")):
                    ids = np.frombuffer(ids.as_buffer(), "<u4")
                    starts = np.frombuffer(starts.as_buffer(), "<u4").astype(np.int64)
                    end = starts[-1:] + tokenizer.lengths[ids[-1:]]
                    out.append(tokenizer.decode(ids, np.concatenate([starts, end])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids", "starts").mapInArrow(decoded, f"doc_id {kind}, ids binary, starts binary, decoded binary")


def default_tokenizer() -> Tokenizer:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document, decodes it again and returns a digest of both."""
    tokenizer = default_tokenizer()
    tokens = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer), tokenizer)
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
