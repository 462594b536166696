"""Finds benchmark passages in documents by winnowed word fingerprints.

Of every ``WINDOWS`` neighbouring runs of ``RUN`` words the one with the least
hash is kept, in documents and benchmark items alike.  Two texts that share
``SPAN`` consecutive words therefore share a kept run inside them.  Kept runs
are joined on their hash, and each hit is extended word by word to both sides.
An item of fewer words is looked for as a whole: every run of its length counts.

Only runs that a fixed-size bit table of the benchmark lets through leave the
task that reads the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.keyfilter import bit_table, may_hold
from fillgauge.llm.words import LETTERS_DIGITS, blocks, mix, row_of, runs_of, slide, words_of

#: Shared words in a row that are always found.
SPAN = 10
RUN = 5
WINDOWS = SPAN - RUN + 1
#: Words kept on either side of a run, as far as a span around it can reach.
REACH = SPAN - RUN

_PRINTS = "id {id}, n_words long, length int, key long, at int, before array<long>, after array<long>"


def _kept_runs(hashes: np.ndarray, ends: np.ndarray, run: int, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are least in some window; ``ends`` has each word's row end."""
    runs = runs_of(hashes, run) | np.uint64(1)
    if not len(runs):
        return np.zeros(0, np.int64), runs
    fits = np.arange(len(runs)) + run <= ends[: len(runs)]
    if windows == 1:
        at = np.flatnonzero(fits)
        return at, runs[at]
    least = slide(runs, windows, np.minimum)
    least[np.arange(len(least)) + windows + run - 1 > ends[: len(least)]] = 0
    padded = np.zeros(len(least) + 2 * (windows - 1), np.uint64)
    padded[windows - 1 : windows - 1 + len(least)] = least
    at = np.flatnonzero(slide(padded, windows, np.maximum) == runs)
    return at, runs[at]


def _neighbours(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, steps: range) -> pa.Array:
    """The words at the given steps from each position; 0 outside its row."""
    where = at[:, None] + np.array(steps)
    inside = (where >= low[:, None]) & (where < high[:, None])
    found = np.where(inside, hashes[np.clip(where, 0, len(hashes) - 1)], 0).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(steps), pa.int32()), pa.array(found.ravel()))


def _prints(batches: Iterator[pa.RecordBatch], lengths: list[int] | None, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row per text and one per kept run.

    ``lengths``: the window lengths to look for; None: each text's own, as for
    benchmark items.  ``table``: the keys that matter; None: all.
    """
    for number, batch in enumerate(blocks(batches)):
        words = words_of(batch.column("text"), LETTERS_DIGITS, fold=True)
        counts, row = np.diff(words.rows), row_of(words.rows)
        starts, ends = words.rows[:-1][row], words.rows[1:][row]
        found = []
        for length in range(1, SPAN + 1) if lengths is None else lengths:
            at, keys = _kept_runs(words.hashes, ends, *((RUN, WINDOWS) if length == SPAN else (length, 1)))
            keys = mix(keys + np.uint64(length))
            if lengths is None:
                wanted = np.minimum(counts[row[at]], SPAN) == length
            else:
                wanted = may_hold(table, keys)
            found.append((np.full(wanted.sum(), length), at[wanted], keys[wanted]))
        length, at, keys = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))
        of = row[at]
        ids = batch.column("id")
        none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
        # The key of a text's own row meets no other: it only spreads these rows evenly.
        spread = mix(np.arange(batch.num_rows, dtype=np.uint64) + (words.hashes[:1].sum() ^ np.uint64(number)))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(counts), pa.array(np.zeros(len(counts), np.int32)), pa.array(spread.view(np.int64)), pa.nulls(len(counts), pa.int32()), none, none],
            ["id", "n_words", "length", "key", "at", "before", "after"],
        )
        if len(at):
            low, high, run = words.rows[:-1][of], words.rows[1:][of], np.where(length == SPAN, RUN, length)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(of)), pa.array(counts[of]), pa.array(length.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array((at - low).astype(np.int32)),
                    _neighbours(words.hashes, low, high, at, range(-1, -REACH - 1, -1)), _neighbours(words.hashes, low, high, at + run, range(REACH)),
                ],
                ["id", "n_words", "length", "key", "at", "before", "after"],
            )


def _same(left: str, right: str) -> F.Column:
    """How many leading words two lists share; 0 is no word."""
    return F.expr(f"coalesce(nullif(array_position(zip_with({left}, {right}, (a, b) -> a = b and a <> 0), false), 0) - 1, {REACH})")


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per ``doc_id``: its words, how many lie in passages of benchmark items, and the items.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Words are runs of ASCII letters, digits and all
    non-ASCII characters; A-Z equals a-z.  A null or empty text has no words,
    and an item without words is found nowhere.  Rows that share a doc_id give
    one row with all their passages.  Columns: doc_id, n_words, n_hit, items
    (sorted as strings).
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = (
        benchmark.select(F.col("item_id").alias("id"), "text")
        .mapInArrow(lambda batches: _prints(batches, None, None), _PRINTS.format(id=item_type))
        .where("length > 0")
        .select(F.col("id").alias("item_id"), F.col("length").alias("item_length"), F.col("key").alias("item_key"), F.col("before").alias("item_before"), F.col("after").alias("item_after"))
        .distinct()
    )
    lengths = sorted(r[0] for r in items.select("item_length").distinct().collect())  # ten at most
    table = bit_table(items, "item_key")
    prints = documents.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        lambda batches: _prints(batches, lengths, table), _PRINTS.format(id=documents.schema["doc_id"].dataType.simpleString())
    )
    left, right = _same("before", "item_before"), _same("after", "item_after")
    whole = F.col("item_length") < SPAN
    run = F.when(whole, F.col("item_length")).otherwise(RUN)
    spans = (
        prints.join(items, (F.col("key") == F.col("item_key")) & (F.col("length") == F.col("item_length")), "left")
        .withColumn("left", F.when(whole, 0).otherwise(left))
        .withColumn("right", F.when(whole, 0).otherwise(right))
        .withColumn("hit", F.col("item_key").isNotNull() & (whole | (F.col("left") + F.col("right") + RUN >= SPAN)))
        .select(
            F.col("id").alias("doc_id"), "n_words",
            F.when(F.col("hit"), F.struct((F.col("at") - F.col("left")).cast("int").alias("start"), (F.col("at") + run + F.col("right")).cast("int").alias("end"))).alias("span"),
            F.when(F.col("hit"), F.col("item_id").cast("string")).alias("item"),
        )
    )
    covered = "aggregate(array_sort(spans), named_struct('n', 0L, 'to', 0), (a, s) -> named_struct('n', a.n + greatest(s.end - greatest(s.start, a.to), 0), 'to', greatest(a.to, s.end)), a -> a.n)"
    return (
        spans.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
        .select("doc_id", "n_words", F.expr(covered).alias("n_hit"), "items")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    Rows are told apart by their texts, so those without a doc_id are judged too.
    """
    digest = F.sha2("text", 256)
    hit = find_passages(documents.select(digest.alias("doc_id"), "text"), benchmark).where("n_hit > 0").select(F.col("doc_id").alias("_hit"))
    return documents.join(hit, digest == F.col("_hit"), "left_anti")
