"""SimHash fingerprints of documents, and a search for close ones.

Every distinct run of ``RUN`` words (a shorter text: all its words) votes on
each of ``BITS`` bits with the bit of its hash; its weight grows with the
logarithm of its count.  The more runs two texts share, the more bits agree.

Close fingerprints are found by block tables: the bits are cut into blocks, and
two fingerprints within the radius differ by few bits in at least one of them.  A
query asks each table for its own block and for all that differ from it by so few
bits, so a join finds every close fingerprint.  The more fingerprints there are,
the longer are the blocks, so that each query meets few that aren't close.

Of texts that share four fifths of their word 5-grams or more, nearly all lie
within ``NEAR`` bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.llm.words import NOT_SPACE, blocks, mix, row_of, runs_of, words_of

BITS = 128
RUN = 2
#: Bits within which 98 % of the texts lie that are alike by just four fifths.
NEAR = 19
#: The fewest blocks; with fewer, a query would have too many keys.
FEWEST_BLOCKS = 4
#: Fingerprints of one block that a query meets at once when they are only counted.
LISTED = 256


def _runs(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every run of words; a text with fewer words is one run."""
    row = row_of(rows)
    fits = np.arange(len(hashes)) + RUN <= rows[1:][row]
    runs = np.concatenate([runs_of(hashes, RUN), np.zeros(min(RUN - 1, len(hashes)), np.uint64)])
    short = np.flatnonzero(np.diff(rows) < RUN)
    alone = short[np.diff(rows)[short] > 0]
    return np.concatenate([row[fits], alone]), np.concatenate([runs[fits], mix(hashes[rows[alone]])])


def simhash(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, as BITS / 8 bytes; all zero without words."""
    words = words_of(texts, NOT_SPACE, fold=True)
    rows, runs = _runs(words.hashes, words.rows)
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1])
    at = np.flatnonzero(first)
    rows, runs = rows[at], runs[at]
    weights = 1 + np.log(np.diff(np.append(at, len(first))))
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for part in range(BITS // 64):
        octets = mix(runs + np.uint64(part)).view(np.uint8).reshape(-1, 8)
        for k in range(8):
            # The weight behind each value of this octet gives the votes on its eight bits.
            behind = np.bincount(rows * 256 + octets[:, k], weights, len(texts) * 256).reshape(-1, 256)
            out[:, part * 8 + k] = np.packbits(behind @ signs > 1e-9, axis=1)[:, 0]
    return out


def add_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds the fingerprint of each text column under the given name, in hexadecimal, and drops the texts.

    A null text has the fingerprint of an empty one, all zeros.
    """
    kept = [c for c in documents.columns if c not in columns]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, next(iter(columns))):
            prints = [pa.array([row.tobytes().hex() for row in simhash(batch.column(c))], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *prints], [*kept, *columns.values()])

    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept] + [f"`{name}` string" for name in columns.values()])
    return documents.select(*kept, *columns).mapInArrow(fingerprinted, schema)


def distance(left: str, right: str) -> F.Column:
    """The number of bits in which two hexadecimal fingerprints differ."""
    part = lambda column, k: F.conv(F.substring(column, 8 * k + 1, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(left, k).bitwiseXOR(part(right, k))) for k in range(BITS // 32)), F.lit(0))


def likeness(left: str, right: str) -> F.Column:
    """The share of equal bits."""
    return 1 - distance(left, right) / F.lit(float(BITS))


def block_count(radius: int, n: int) -> int:
    """The number of blocks that costs the least when a query meets n fingerprints: its keys and what they find by chance."""
    def cost(blocks: int) -> float:
        bits = BITS // blocks
        keys = blocks * sum(comb(bits, k) for k in range(radius // blocks + 1))
        return keys * (1 + n / 2**bits)
    return min(range(FEWEST_BLOCKS, BITS // 8 + 1), key=cost)


def _met(fingerprints: DataFrame, queries: DataFrame, radius: int) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """The keys that queries ask the block tables for, the keys of what is known, and each block's hexadecimal digits.

    A query and a fingerprint within the radius meet in at least one table, and at most once in each.
    """
    known = fingerprints.select("fingerprint").where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("n"))
    n = block_count(radius, known.count())
    cuts = [round(k * BITS / 4 / n) for k in range(n + 1)]  # in hexadecimal digits
    parts = list(zip(cuts, cuts[1:]))
    block = lambda a, b: F.conv(F.substring("fingerprint", a + 1, b - a), 16, 10).cast("long")

    def masks(bits: int) -> F.Column:
        values = [sum(1 << bit for bit in chosen) for m in range(radius // n + 1) for chosen in combinations(range(bits), m)]
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    found = known.select(F.col("fingerprint").alias("found"), "n", F.inline(F.array(*(F.struct(F.lit(k).alias("nth"), block(a, b).alias("block")) for k, (a, b) in enumerate(parts)))))
    asked = queries.select("fingerprint").where("fingerprint is not null").distinct().select(
        F.col("fingerprint").alias("query"),
        F.inline(F.array(*(F.struct(F.lit(k).alias("nth"), block(a, b).alias("own"), masks(4 * (b - a)).alias("masks")) for k, (a, b) in enumerate(parts)))),
    )
    keys = asked.select("query", "nth", "own", F.explode("masks").alias("mask")).select("query", "nth", F.col("own").bitwiseXOR(F.col("mask")).alias("block"))
    # Spark sizes the keys before they are multiplied by the masks, so it must not choose to broadcast them.
    return keys.hint("merge"), found, parts


def within(fingerprints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """All pairs of distinct fingerprints, ``query`` and ``found``, at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; repeated ones count once, so a
    large group of copies costs no more than one text.  Nulls find nothing.
    In a large group of near copies there are as many pairs as queries times
    members; ``count_within`` counts them without listing them.
    """
    keys, found, _ = _met(fingerprints, queries, radius)
    return keys.join(found, ["nth", "block"]).where(distance("query", "found") <= radius).select("query", "found").distinct()


def _halves(column: str) -> list[F.Column]:
    """A hexadecimal fingerprint as two whole numbers of 64 bits."""
    return [F.conv(F.substring(column, 16 * k + 1, 16), 16, -10).cast("long") for k in range(2)]


def count_within(fingerprints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """For each distinct fingerprint of ``queries``, as ``query``, the number ``n`` of rows of ``fingerprints`` at most ``radius`` bits apart.

    Queries meet what is known in lists of up to ``LISTED``, and only the counts
    leave the task.  So a large group of near copies makes no row per pair, though
    each query is still compared with each of its members.  Queries that find nothing are left out.
    """
    keys, found, parts = _met(fingerprints, queries, radius)
    high, low = _halves("found")
    nth_found = F.row_number().over(Window.partitionBy("nth", "block").orderBy("found"))
    lists = (
        found.select("nth", "block", high.alias("high"), low.alias("low"), "n", F.floor((nth_found - 1) / LISTED).alias("list"))
        .groupBy("nth", "block", "list").agg(F.collect_list(F.struct("high", "low", "n")).alias("found"))
    )
    flips = radius // len(parts)
    # The bits of each block in both halves.
    ones = [((1 << 4 * (b - a)) - 1) << (BITS - 4 * b) for a, b in parts]
    bits = [(np.uint64(one >> 64), np.uint64(one & (1 << 64) - 1)) for one in ones]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("found")
            row = np.repeat(np.arange(len(batch)), column.value_lengths().to_numpy())
            known = column.flatten()
            apart = [batch.column(half).to_numpy()[row].view(np.uint64) ^ known.field(half).to_numpy().view(np.uint64) for half in ("high", "low")]
            near = np.flatnonzero(np.bitwise_count(apart[0]) + np.bitwise_count(apart[1]) <= radius)
            row, copies = row[near], known.field("n").to_numpy()[near]
            high, low = (half[near] for half in apart)
            nth = batch.column("nth").to_numpy()[row]
            # A pair counts in the first of the tables in which it meets.
            first = np.ones(len(near), bool)
            for k, (in_high, in_low) in enumerate(bits[:-1]):
                first &= (nth <= k) | (np.bitwise_count(high & in_high) + np.bitwise_count(low & in_low) > flips)
            n = np.bincount(row[first], copies[first], len(batch)).astype(np.int64)
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(some)), pa.array(n[some])], ["query", "n"])

    high, low = _halves("query")
    met = keys.join(lists, ["nth", "block"]).select("query", "nth", high.alias("high"), low.alias("low"), "found")
    return met.mapInArrow(counted, "query string, n long").groupBy("query").agg(F.sum("n").alias("n"))
