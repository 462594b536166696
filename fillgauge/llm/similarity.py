"""Groups documents whose sets of word n-grams are alike, by their exact Jaccard similarity.

The order of all n-grams (by hash) is cut into fragments.  Each fragment counts
on its own how many n-grams its part of every document shares with others, and
the sums tell which documents can be alike at all: those that share most of
their n-grams.  Only these are compared, equal sets as one.

Alike sets share one of their rarest n-grams.  Of the sets that hold such an
n-gram the most typical one is the hub, and all others are compared with it,
again by partial overlaps per fragment.  Whatever isn't alike to its hub is then
compared with all sets around that hub, in chunks.  So a group of n near copies
costs about n comparisons, not n squared, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.llm.components import components
from fillgauge.llm.keyfilter import bit_table, may_hold
from fillgauge.llm.storage import settled, shuffle_width
from fillgauge.llm.words import NOT_SPACE, blocks, mix, row_of, runs_of, words_of

#: Words in an n-gram.
RUN = 5
#: Sets are alike from this share of common n-grams on, in percent.
ALIKE = 80
#: Fragments in which pairs are compared.
PARTS = 8
#: Sets around a hub that one task compares with the hub's strangers.
CHUNK = 512

_BITS = 52  # of an n-gram's hash; the row takes the other twelve
_ROWS = 1 << (64 - _BITS)
_HELD = 1 << 22  # n-grams that a task gathers before it deals them out


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows and hashes of all distinct n-grams, sorted; fewer than _ROWS texts.

    A text of fewer words has one n-gram, all of it.
    """
    words = words_of(texts, NOT_SPACE, fold=True)
    row, counts = row_of(words.rows), np.diff(words.rows)
    runs = runs_of(words.hashes, RUN)
    fits = np.arange(len(runs)) + RUN <= words.rows[1:][row[: len(runs)]]
    rows, hashes = [row[: len(runs)][fits]], [runs[fits]]
    for n in range(1, RUN):
        short = np.flatnonzero(counts == n)
        if len(short):
            rows.append(short)
            hashes.append(mix(runs_of(words.hashes, n)[words.rows[short]] + np.uint64(n)))
    keys = np.unique(np.concatenate(rows).astype(np.uint64) << np.uint64(_BITS) | np.concatenate(hashes) >> np.uint64(64 - _BITS))
    return (keys >> np.uint64(_BITS)).astype(np.int64), keys & np.uint64((1 << _BITS) - 1)


def _signatures(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A number for each of n rows that equal sets share."""
    bounds = np.searchsorted(rows, np.arange(n + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([np.ascontiguousarray(v, np.uint32).tobytes() for v in values], pa.binary())


def _numbers(values: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint32) for v in values]


def _dealt(batches: Iterator[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    """Cuts the n-grams of many documents into fragments.

    Each row holds a fragment's n-grams, by document: ``rows`` numbers the
    documents of the block, ``counts`` says how many n-grams each has here.  The
    first fragment also carries the ids, sizes and signatures of the whole sets.
    """
    held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]] = []
    number = 0

    def deal() -> pa.RecordBatch:
        bases = np.cumsum([0] + [len(ids) for ids, *_ in held])
        rows = np.concatenate([rows + base for (_, _, rows, _), base in zip(held, bases)])
        hashes = np.concatenate([hashes for *_, hashes in held])
        ids = pa.concat_arrays([ids for ids, *_ in held])
        signatures = np.concatenate([signatures for _, signatures, *_ in held])
        fragment = (hashes >> np.uint64(_BITS - 32)) * np.uint64(fragments) >> np.uint64(32)
        order = np.argsort(fragment.astype(np.uint16 if fragments <= 1 << 16 else np.uint32), kind="stable")
        cuts = np.searchsorted(fragment[order], np.arange(1, fragments))
        parts, counts = [], []
        for part in np.split(rows[order], cuts):
            at = np.flatnonzero(np.diff(part, prepend=-1))
            parts.append(part[at])
            counts.append(np.diff(np.append(at, len(part))))
        first = lambda values: pa.ListArray.from_arrays(pa.array([0, *[len(values)] * fragments], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(fragments, dtype=np.int32)), pa.array(np.full(fragments, TaskContext.get().partitionId() << 32 | number)),
                first(ids), first(pa.array(np.bincount(rows, minlength=len(ids)))), first(pa.array(signatures)), _binary(parts), _binary(counts),
                _binary(np.split((hashes & np.uint64(0xFFFFFFFF))[order], cuts)),
            ],
            ["fragment", "block", "ids", "sizes", "signatures", "rows", "counts", "grams"],
        )

    for batch in _small(batches):
        rows, hashes = _sets(batch.column("text"))
        held.append((batch.column("doc_id"), _signatures(rows, hashes, batch.num_rows), rows, hashes))
        if sum(len(rows) for *_, rows in held) >= _HELD:
            yield deal()
            held.clear()
            number += 1
    if held:
        yield deal()


def _shared(table: pa.Table) -> pa.Table:
    """Of one fragment: how many n-grams of each document some other document has too."""
    rows, counts, grams = (_numbers(table.column(c)) for c in ("rows", "counts", "grams"))
    cuts = np.cumsum([len(r) for r in rows])
    owner = np.repeat(np.arange(cuts[-1], dtype=np.uint64), np.concatenate(counts))
    keys = np.concatenate(grams).astype(np.uint64) << np.uint64(32) | owner
    keys.sort()
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] = keys[1:] >> np.uint64(32) == keys[:-1] >> np.uint64(32)
    shared = np.bincount((keys & np.uint64(0xFFFFFFFF))[twice[1:] | twice[:-1]].astype(np.int64), minlength=int(cuts[-1]))
    return table.select(["block", "ids", "sizes", "signatures", "rows"]).append_column("shared", _binary(np.split(shared, cuts[:-1])))


def _summed(table: pa.Table) -> pa.Table:
    """Adds up the fragments of one block of documents."""
    ids, sizes, signatures = (pa.concat_arrays([c.flatten() for c in table.column(name).chunks]) for name in ("ids", "sizes", "signatures"))
    total = np.zeros(len(ids), np.int64)
    for rows, shared in zip(_numbers(table.column("rows")), _numbers(table.column("shared"))):
        total[rows] += shared
    return pa.table({"doc_id": ids, "size": sizes, "signature": signatures, "shared": pa.array(total)})


def set_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``size`` and ``signature`` of its set and how many of its n-grams are ``shared`` with other rows."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    fragments = shuffle_width(documents)
    lists = f"block long, ids array<{kind}>, sizes array<long>, signatures array<long>, rows binary"
    return (
        documents.select("doc_id", "text")
        .mapInArrow(lambda batches: _dealt(batches, fragments), f"fragment int, {lists}, counts binary, grams binary")
        .groupBy("fragment").applyInArrow(_shared, f"{lists}, shared binary")
        .groupBy("block").applyInArrow(_summed, f"doc_id {kind}, size long, signature long, shared long")
    )


def _cut_sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The n-grams of documents whose ``key`` the bit table lets through, in PARTS fragments."""
    for whole in _small(batches):
        batch = whole.filter(pa.array(may_hold(wanted, whole.column("key").to_numpy().view(np.uint64))))
        rows, hashes = _sets(batch.column("text"))
        part = rows * PARTS + (hashes >> np.uint64(_BITS - 3)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(batch.num_rows * PARTS + 1))
        grams = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes.astype(np.int64)))
        parts = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * PARTS, pa.int32()), grams)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.bincount(rows, minlength=batch.num_rows)), parts], ["node", "size", "parts"])


def _alike(common: str, left: str, right: str) -> F.Column:
    return F.expr(f"100 * {common} >= {ALIKE} * ({left} + {right} - {common})")


def _around_hubs(sets: DataFrame) -> DataFrame:
    """``node`` and ``hub`` for every two sets of which one may be alike to the other or to its neighbours.

    Each set is listed by its rarest n-grams, so many that any alike set has one of them.
    """
    grams = sets.select("node", "size", F.explode(F.flatten("parts")).alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    of_node = Window.partitionBy("node")
    listed = (
        grams.join(common, "gram")
        .withColumns({
            "nth": F.row_number().over(of_node.orderBy("n", "gram")),
            "shared": F.count("*").over(of_node),
            "typical": F.sum(F.least("n", F.lit(1000))).over(of_node) / F.col("size"),
        })
        .where(F.col("nth") <= F.col("shared") - F.ceil(F.col("size") * ALIKE / 100) + 1)
        .select("gram", "node", "typical")
    )
    hubs = listed.groupBy("gram").agg(F.max_by("node", F.struct("typical", "node")).alias("hub"))
    return listed.join(hubs, "gram").select("node", "hub").distinct()


def _links_in_chunk(table: pa.Table) -> pa.Table:
    """Links between a hub's strangers and some of the sets around it, as one edge per linked set at most."""
    kind = table.column("node").type
    members, strangers = table.filter(pc.invert(table.column("strange"))), table.filter(table.column("strange"))
    nodes = members.column("node").to_pylist() + strangers.column("node").to_pylist()
    lists = [[np.asarray(x.values) for x in t.column("grams")] for t in (members, strangers)]
    root = list(range(len(nodes)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    if lists[0] and lists[1]:
        known, places = np.unique(np.concatenate(lists[0]), return_inverse=True)
        sizes = np.array([len(x) for x in lists[0]])
        starts = np.cumsum(sizes) - sizes
        for k, grams in enumerate(lists[1]):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            has = np.zeros(len(known), np.int32)
            has[at[known[at] == grams]] = 1
            common = np.add.reduceat(has[places], starts)
            for m in np.flatnonzero(100 * common >= ALIKE * (sizes + len(grams) - common)).tolist():
                root[find(len(lists[0]) + k)] = find(m)
    edges = [(nodes[k], nodes[find(k)]) for k in range(len(nodes)) if find(k) != k]
    return pa.table({"a": pa.array([a for a, _ in edges], kind), "b": pa.array([b for _, b in edges], kind)})


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the least doc_id that links lead to, itself included.
    Two documents link when they have at least ``ALIKE`` percent of all their
    distinct n-grams of ``RUN`` words in common; A-Z equals a-z.  Null and empty
    texts have no n-grams and no links.  Rows that share a doc_id have to be equal.
    A null doc_id stays null and links nothing.
    """
    sizes = settled(set_sizes(documents))
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Of equal sets only the one of least doc_id is compared.
    copies = sizes.where(F.expr(f"doc_id is not null and size > 0 and 100 * shared >= {ALIKE} * size")).select("doc_id", "signature").distinct()
    nodes = copies.groupBy("signature").agg(F.min("doc_id").alias("node"))
    wanted = bit_table(nodes.select(F.xxhash64("node").alias("key")), "key", 20)
    distinct = settled(
        documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
        .mapInArrow(lambda batches: _cut_sets(batches, wanted), f"node {kind}, size long, parts array<array<long>>")
        .join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])
    )
    around = settled(_around_hubs(distinct))

    part = distinct.select("node", "size", F.posexplode("parts").alias("part", "grams"))
    as_hub = part.select(F.col("node").alias("hub"), F.col("size").alias("hub_size"), "part", F.col("grams").alias("hub_grams"))
    compared = settled(
        around.where("node <> hub").join(part, "node").join(as_hub, ["hub", "part"])
        .groupBy("node", "hub").agg(F.first("size").alias("size"), F.first("hub_size").alias("hub_size"), F.sum(F.size(F.array_intersect("grams", "hub_grams"))).alias("common"))
        .select("node", "hub", _alike("common", "size", "hub_size").alias("alike"))
    )

    strangers = compared.where("not alike").select("node", "hub")
    chunks = around.join(strangers.select("hub").distinct(), "hub").groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    whole = distinct.select("node", F.flatten("parts").alias("grams"))
    members = around.join(chunks, "hub").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")).join(whole, "node").select("hub", "chunk", "node", "grams", F.lit(False).alias("strange"))
    asking = strangers.join(chunks, "hub").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).join(whole, "node").select("hub", "chunk", "node", "grams", F.lit(True).alias("strange"))
    others = members.unionByName(asking).groupBy("hub", "chunk").applyInArrow(_links_in_chunk, f"a {kind}, b {kind}")

    linked = components(compared.where("alike").select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(others))
    found = copies.join(nodes, "signature").join(linked, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id"))
    return sizes.select("doc_id", F.col("size").alias("n_shingles")).join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_similar(documents: DataFrame) -> DataFrame:
    """One row of each group, one of least doc_id, with all its columns.

    Rows of equal doc_id and text are one document.  Rows without a doc_id are
    compared too, and come last in their group; without words as well they all stay.
    """
    wordless = F.col("doc_id").isNull() & ~F.coalesce("text", F.lit("")).rlike(r"\S")
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", "text", F.when(wordless, F.monotonically_increasing_id())))
    groups = settled(similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).where("n_shingles > 0").select(F.col("doc_id").alias("_key"), "component_id").distinct())
    ids = keyed.select("_key", "doc_id").distinct()
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key")).alias("first"))
    extra = groups.join(first.select("first._key"), "_key", "left_anti").select("_key")
    return keyed.join(extra, "_key", "left_anti").dropDuplicates(["_key"]).select(*documents.columns)
