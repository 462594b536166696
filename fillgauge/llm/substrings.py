"""Finds and removes passages that occur more than once in a corpus.

Every window of ``WINDOW`` words has an anchor, its run of ``RUN`` words of least
hash, so equal windows have equal anchors.  Neighbouring windows with one anchor
form a segment.  Only segments whose anchor occurs again can hold a repeated
window.  They are dealt out to shards by anchor, equal ones as one with its
count.  Each shard builds a compressed full-text index of its segments and
streams them through it: the matched lengths tell which windows occur elsewhere.

Anchors that are very common, as in a line that many documents share, would all
meet in one shard.  Their windows therefore take the next best anchor if they
have one; if not, all their words are common, and few distinct segments remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.fmindex import Index
from fillgauge.llm.keyfilter import bit_table, may_hold
from fillgauge.llm.storage import settled, shuffle_width
from fillgauge.llm.words import NOT_SPACE, blocks, mix, row_of, runs_of, slide, words_of

WINDOW = 35
RUN = 8
#: An anchor is common when it makes up this share of all, so there are at most 1,000.
COMMON = 1e-3

_PLACE = 22  # bits for a position within a block of texts
_TOP = np.uint64(1 << 63)


def _anchors(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of all texts.

    Returns the words, the rows' offsets in them, each segment's row, first
    window, number of windows and anchor, and whether a window's first choice
    was common.
    """
    words = words_of(texts, NOT_SPACE)
    hashes, row = words.hashes, row_of(words.rows)
    runs = runs_of(hashes, RUN)
    spans = WINDOW - RUN + 1
    none = np.zeros(0, np.int64)
    if len(runs) < spans:
        return hashes, words.rows, none, none, none, none.view(np.uint64), none.astype(bool)
    wide = max(_PLACE, int(len(runs)).bit_length())
    last = np.uint64((1 << wide) - 1)
    # The last of equal runs wins: positions count down.
    order = runs >> np.uint64(1) & ~last | last - np.arange(len(runs), dtype=np.uint64)
    least = slide(order, spans, np.minimum)
    at = (last - (least & last)).astype(np.int64)
    forced = np.zeros(len(at), bool)
    if len(common):
        near = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        hot = common[near] == runs
        if hot.any():
            forced = hot[at]
            at = (last - (slide(np.where(hot, order | _TOP, order), spans, np.minimum) & last)).astype(np.int64)
    start = np.flatnonzero(np.arange(len(at)) + WINDOW <= words.rows[1:][row[: len(at)]])
    new = np.ones(len(start), bool)
    new[1:] = (at[start[1:]] != at[start[:-1]]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    if not len(first):
        return hashes, words.rows, none, none, none, none.view(np.uint64), none.astype(bool)
    counts = np.diff(np.append(first, len(start)))
    return hashes, words.rows, row[start[first]], start[first], counts, runs[at[start[first]]], np.logical_or.reduceat(forced[start], first)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        anchors = _anchors(batch.column("text"), np.zeros(0, np.uint64))[5]
        yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], ["anchor"])


def _segments(batches: Iterator[pa.RecordBatch], common: np.ndarray, repeated: np.ndarray, places: bool) -> Iterator[pa.RecordBatch]:
    """The segments that may hold repeated windows: where they are, or their words."""
    for batch in blocks(batches):
        words, rows, row, first, counts, anchors, forced = _anchors(batch.column("text"), common)
        keep = np.flatnonzero(forced | may_hold(repeated, anchors))
        row, first, counts, anchors = row[keep], first[keep], counts[keep], anchors[keep]
        sizes = counts + WINDOW - 1
        # A sum over the words, each times a power for its place, tells segments apart.
        starts = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
        codes = words[np.repeat(first, sizes) + inside]
        scattered = mix(codes + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scattered, dtype=np.uint64)])
        segment = pa.array(mix(sums[starts[1:]] - sums[starts[:-1]] + anchors).view(np.int64))
        if places:
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(first - rows[row]), segment], ["key", "first", "segment"])
        else:
            raw = codes.astype(np.uint32).tobytes()
            values = [raw[4 * i : 4 * j] for i, j in zip(starts.tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([segment, pa.array(anchors.view(np.int64)), pa.array(values, pa.binary())], ["segment", "anchor", "words"])


def _repeated_in_shard(table: pa.Table) -> pa.Table:
    """The part of each segment that windows occurring more than once cover.

    All windows of a segment hold its anchor, so what they cover is one stretch,
    from the first repeated window to the end of the last.
    """
    texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("words")]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    index = Index(np.concatenate(texts), starts, table.column("n").to_numpy())
    begins = starts[:-1] + np.arange(len(texts))  # in the index, which ends each segment with a mark
    windows = np.diff(starts) - WINDOW + 1

    low = np.zeros(len(texts), np.int64)
    live = np.arange(len(texts))
    while len(live):
        matched = index.matched(begins[live] + low[live] + WINDOW, WINDOW)
        # No window that holds the matched words and the one before them occurs again.
        live, matched = live[matched < WINDOW], matched[matched < WINDOW]
        low[live] += WINDOW - matched
        live = live[low[live] < windows[live]]
    found = np.flatnonzero(low < windows)
    high = windows - 1
    live = found[high[found] > low[found]]
    while len(live):
        matched = index.matched(begins[live] + high[live] + WINDOW, WINDOW)
        live = live[matched < WINDOW]
        high[live] -= 1
        live = live[high[live] > low[live]]
    return pa.table({"segment": table.column("segment").take(pa.array(found)), "low": low[found], "high": high[found] + WINDOW})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the words in ``spans`` out of each text."""
    for batch in blocks(batches):
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid and len(spans):
                gone = np.zeros(len(words) + 1, np.int64)
                for low, high in zip(*(spans.values.field(k).to_pylist() for k in range(2))):
                    gone[low] += 1
                    gone[high] -= 1
                words = [word for word, g in zip(words, np.cumsum(gone).tolist()) if not g]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` of every row.

    ``kept`` is the text without the words of any window of ``WINDOW`` words that
    also begins somewhere else in the corpus, the same text included; its words
    are joined by one space.  Words are cut at ASCII white space.  A null text is
    an empty one.  Each row is judged by its own text, whether its doc_id is
    missing or also stands in other rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    counts = settled(texts.select("text").mapInArrow(_anchor_rows, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    repeated = bit_table(counts, "anchor", 20)
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = np.array([r["anchor"] for r in counts.where(F.col("n") > max(100, COMMON * total)).select("anchor").collect()], np.int64).view(np.uint64)
    common.sort()

    segments = (
        texts.mapInArrow(lambda batches: _segments(batches, common, repeated, False), "segment long, anchor long, words binary")
        .groupBy("segment").agg(F.count("*").alias("n"), F.first("anchor").alias("anchor"), F.first("words").alias("words"))
    )
    ranges = (
        segments.withColumn("shard", F.pmod("anchor", F.lit(4 * shuffle_width(documents))))
        .groupBy("shard").applyInArrow(_repeated_in_shard, "segment long, low long, high long")
    )
    places = texts.select("key", "text").mapInArrow(lambda batches: _segments(batches, common, repeated, True), "key long, first long, segment long")
    spans = places.join(ranges, "segment").groupBy("key").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_without, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
