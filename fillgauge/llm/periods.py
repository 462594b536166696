"""Finds stretches in which a text repeats itself, and keeps one period of each.

A run is a stretch of words that equals itself shifted by its period, is at
least two periods long, and can't be extended.  Its first word and the word one
period later begin a maximal pair: two places followed by the same words, with
different words before them and after those.  So the places of a text are sorted
by what follows them, and the tree of common beginnings (LCP intervals) is built
bottom-up.  Each interval keeps its places in text order, with the class of the
word to their left.  Where two intervals meet, neighbours of different classes
are maximal pairs; those no further apart than what they share are the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillgauge.llm.words import NOT_SPACE, blocks, mix, row_of, runs_of, words_of

#: Words of the shortest run.
SHORTEST = 12
#: The first word of a run and the one a period later share at least so many words.
SHARED = SHORTEST // 2


def _repeating_rows(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows in which some SHARED words occur twice; others have no run."""
    windows = runs_of(words, SHARED)
    row = row_of(rows)[: len(windows)]
    fits = np.arange(len(windows)) + SHARED <= rows[1:][row]
    keys = windows[fits] + mix(row[fits].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    return np.unique(row[fits][order[1:][keys[order[1:]] == keys[order[:-1]]]])


def _sorted_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places sorted by the words that follow them, and how many words each shares with the next.

    ``codes`` numbers the words from 1, with different numbers in different
    rows, so no two places of different rows share anything.  Ranks by the first
    3 words (2 in huge texts) are refined to 6, 12 and so on; only what is still
    tied is sorted.
    """
    n = len(codes)
    wide = int(codes.max()).bit_length()
    begin = 3 if wide <= 21 else 2  # as many as fit into 63 bits
    padded, keys = np.append(codes, [0, 0]), np.zeros(n, np.int64)
    for k in range(begin):
        keys = keys << wide | padded[k : k + n]
    order = np.argsort(keys)
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    single = new & np.append(new[1:], True)
    tied, width, history = order[~single], begin, []
    while len(tied):
        history.append((width, rank.copy()))
        first, second = rank[tied], rank[np.minimum(tied + width, n)] + 1
        again = np.argsort(first * (n + 1) + second)
        tied, first, second = tied[again], first[again], second[again]
        at = np.arange(len(tied))
        old, new = np.ones(len(tied), bool), np.ones(len(tied), bool)
        old[1:] = first[1:] != first[:-1]
        new[1:] = old[1:] | (second[1:] != second[:-1])
        rank[tied] = first + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(old, at, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    order[rank[:n]] = np.arange(n)
    shared = np.zeros(n, np.int64)
    single = np.append(codes, -1)
    near = np.flatnonzero(history[0][1][order[:-1]] == history[0][1][order[1:]]) if history else np.zeros(0, np.int64)
    left, right, found = order[near], order[near + 1], np.zeros(len(near), np.int64)
    for width, ranks in [*reversed(history), *[(1, single)] * (begin - 1)]:
        found += width * (ranks[np.minimum(left + found, n)] == ranks[np.minimum(right + found, n)])
    shared[near] = found
    return order, shared


def _maximal_pairs(order: np.ndarray, shared: np.ndarray, before: np.ndarray) -> list[tuple[int, int, int]]:
    """First place, shared words and distance of the maximal pairs that are runs, some with a multiple of the period."""
    tree = shared >= SHARED
    used = np.flatnonzero(tree | np.append(False, tree[:-1]))
    left = before.tolist()
    found, open_intervals = [], []
    for place, depth in zip(order[used].tolist(), shared[used].tolist()):
        places = [place]
        # What was read so far and shares more than the next place does is complete.
        while open_intervals and open_intervals[-1][0] >= depth:
            common, large = open_intervals.pop()
            small = places
            if len(small) > len(large):
                small, large = large, small
            for p in small:
                at = bisect_left(large, p)
                if at and p - large[at - 1] <= common and left[p] != left[large[at - 1]]:
                    found.append((large[at - 1], common, p - large[at - 1]))
                if at < len(large) and large[at] - p <= common and left[p] != left[large[at]]:
                    found.append((p, common, large[at] - p))
            if 16 * len(small) < len(large):
                for p in small:
                    insort(large, p)
            else:
                large.extend(small)
                large.sort()
            places = large
        if depth >= SHARED:
            open_intervals.append((depth, places))
    return found


def runs_in(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Row, start, length and period of every run, in this order; ``rows`` says where each row's words begin."""
    chosen = _repeating_rows(words, rows)
    sizes = rows[chosen + 1] - rows[chosen]
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(chosen)), sizes)
    if not len(row):
        return np.zeros((0, 4), np.int64)
    taken = words[np.arange(len(row)) + (rows[chosen] - starts)[row]]
    codes = np.unique(taken + mix(row.astype(np.uint64) + np.uint64(1)), return_inverse=True)[1] + 1
    order, shared = _sorted_places(codes)
    before = np.append(0, codes[:-1])
    before[starts] = 0
    pairs = np.array(_maximal_pairs(order, shared, before), np.int64).reshape(-1, 3)
    pairs = pairs[pairs[:, 1] + pairs[:, 2] >= SHORTEST]
    first, period = pairs[:, 0], pairs[:, 2]
    found = np.stack([chosen[row[first]], first - starts[row[first]], pairs[:, 1] + period, period], axis=1)
    # A run of many periods is also found with multiples of its period.
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        texts = batch.column("text")
        words = words_of(texts, NOT_SPACE)
        runs = runs_in(words.hashes, words.rows)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        kept = []
        for text, a, b in zip(texts, bounds, bounds[1:]):
            own = (text.as_py() or "").encode().split()
            if a < b:
                gone = np.zeros(len(own) + 1, np.int64)
                np.add.at(gone, runs[a:b, 1] + runs[a:b, 3], 1)
                np.add.at(gone, runs[a:b, 1] + runs[a:b, 2], -1)
                own = [own[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            kept.append(b" ".join(own).decode())
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists start (counted in words from 0), length and smallest period of
    every run of at least ``SHORTEST`` words, by start and period.  ``collapsed``
    is the text with only the first period of each, its words joined by one
    space.  Words are cut at ASCII white space.  A null text is an empty one;
    repeated rows and rows without a doc_id are rows like others.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
