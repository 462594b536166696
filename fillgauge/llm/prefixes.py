"""The trie of all beginnings that conversations share, with what caching them saves.

Conversations are sorted and cut into ranges, so that a very long one is spread
over many tasks.  Each turn gets the key of its conversation's beginning up to
there: a polynomial of the turns' digests, which can be continued in the next
range from the little that the range before it hands on.  Equal beginnings have
equal keys and become one node.  Sums over subtrees come from contracting the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.contraction import subtree_sums
from fillgauge.llm.storage import settled, shuffle_width

_PRIME = (1 << 127) - 1
_BASE = int.from_bytes(hashlib.sha256(b"beginnings").digest()[:15])
ROOT = bytes(16)


def _digest(role: str, text: str) -> int:
    role, text = role.encode(), text.encode()
    return int.from_bytes(hashlib.blake2b(len(role).to_bytes(8) + role + text, digest_size=16).digest()) % _PRIME


def _range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last conversation of a sorted range: how many of its turns are here and their polynomial."""
    last, whole, n, key = None, True, 0, 0
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if n and conv_id != last:
                whole, n, key = False, 0, 0
            last, n, key = conv_id, n + 1, (key * _BASE + _digest(role, text)) % _PRIME
    if n:
        row = [[TaskContext.get().partitionId()], [last], [whole], [n], [key.to_bytes(16)]]
        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.int64()), *map(pa.array, row[2:])], ["range", "conv_id", "whole", "n", "key"])


def _beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``key``, ``parent`` and ``words`` of every turn."""
    turns = settled(
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(shuffle_width(turns), "conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
    ).select("conv_id", "role", "text")
    # One row per range: where a conversation goes on in the next range, and with what.
    carried, last, n, key = {}, None, 0, 0
    for row in sorted(turns.mapInArrow(_range_ends, "range int, conv_id long, whole boolean, n long, key binary").collect()):
        carried[row["range"]] = (last, n, key)
        own = int.from_bytes(row["key"])
        if row["whole"] and row["conv_id"] == last:
            n, key = n + row["n"], (key * pow(_BASE, row["n"], _PRIME) + own) % _PRIME
        else:
            last, n, key = row["conv_id"], row["n"], own

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n, key = carried.get(TaskContext.get().partitionId(), (None, 0, 0))
        for batch in batches:
            depths, keys, parents, words = [], [], [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != last:
                    last, n, key = conv_id, 0, 0
                parents.append(key.to_bytes(16))
                n, key = n + 1, (key * _BASE + _digest(role, text)) % _PRIME
                depths.append(n)
                keys.append(key.to_bytes(16))
                words.append(len(text.encode().split()))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, (depths, keys, parents, words))], ["conv_id", "depth", "key", "parent", "words"])

    return turns.mapInArrow(keyed, "conv_id long, depth long, key binary, parent binary, words long")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of its ascending conv_ids, joined by commas.

    Ids are streamed in order, so even a beginning at which very many
    conversations end needs no memory for them.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            keys, out = [], []
            for key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if key != last:
                    if digest:
                        keys.append(last)
                        out.append(digest.hexdigest())
                    last, digest = key, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(out, pa.string())], ["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    return ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digested, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id (bigint), turn, role and text.  A conversation's turns
    follow ``turn`` (null first), equal ones role and text; repeated rows are
    turns of their own, and a null role or text is empty.  ``conversations`` may
    name further conv_ids that have no turns.  Rows without a conv_id are left
    out.  Without any conversation there is no row.

    Returns conv_id (the least that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (beginnings below that none continues), saved_tokens
    (words that needn't be read again when every beginning below is read once)
    and ends_sha256 (of the conv_ids that end here).
    """
    rows = settled(_beginnings(turns.where("conv_id is not null")))
    everyone = rows.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root = F.lit(ROOT)
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("conv_id", F.col("last.key").alias("key"))
    ends = settled(everyone.distinct().join(last, "conv_id", "left").withColumn("key", F.coalesce("key", root)))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = settled(
        rows.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words").alias("words"))
        .unionByName(top.select(root.alias("key"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words")))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = settled(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    tree = nodes.select(
        F.col("key").alias("node"), "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"]).withColumnRenamed("node", "key")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "key").join(_id_digests(ends), "key", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
