"""Puts linked rows into the same shard while all shards keep the same number of rows.

Equal rows form groups.  Groups are first packed largest first, by their sizes
alone: those over a quarter of a shard go where they fit most tightly, smaller
ones where most room is.  A group is cut only when no shard has room for all of it.

Then labels propagate: in rounds of joins every group moves to the shard where
most of what it is linked with lies, as far as that shard has room.  Rounds lead
downwards and upwards in turn, so that two neighbours never just change places.
Rows without links then fill the shards up, so that their sizes differ by one row
at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.llm.storage import settled, shuffle_width

#: Rounds in which groups move.
ROUNDS = 6
#: Lots among those who want to move to one shard.
LOTS = 256
#: Sentences of so many bytes or fewer, such as greetings, link no documents.
SHORT = 20

_PLAN = "n long, first long, end long, starts array<long>, shards array<int>"


def _listed(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def _rows_of_pieces(placed: DataFrame) -> DataFrame:
    """``shard`` and ``n`` rows of every piece of every group."""
    ends = F.concat(F.slice("_starts", 2, 1 << 30), F.array("n"))
    return placed.select(F.inline(F.arrays_zip(F.col("_shards").alias("shard"), F.col("_starts").alias("start"), ends.alias("end")))).select("shard", (F.col("end") - F.col("start")).alias("n"))


def _packed(counts: dict[int, int], quota: list[int]) -> tuple[list[tuple], list[int]]:
    """Where groups go, from the number of groups of each size, and the room that is left.

    Each entry holds a size, which groups of that size it is for (from ``first``
    to before ``end``), and from which of a group's rows on which shard takes them.
    A cut fills at least one shard, so fewer groups are cut than there are shards.
    """
    room, plan = list(quota), []
    for n in sorted(counts, reverse=True):
        at, share = 0, -(-counts[n] // len(room))
        while at < counts[n]:
            fits = [s for s, free in enumerate(room) if free >= n]
            if fits:
                large = 4 * n > max(quota)
                to = min(fits, key=room.__getitem__) if large else max(fits, key=room.__getitem__)
                some = min(counts[n] - at, room[to] // n, counts[n] if large else share)
                plan.append((n, at, at + some, [0], [to]))
                room[to] -= some * n
                at += some
                continue
            starts, shards, placed = [], [], 0
            while placed < n:
                to = max(range(len(room)), key=room.__getitem__)
                starts.append(placed)
                shards.append(to)
                some = min(room[to], n - placed)
                room[to] -= some
                placed += some
            plan.append((n, at, at + 1, starts, shards))
            at += 1
    return plan, room


def _numbered(rows: DataFrame, by: list[str], key: str) -> DataFrame:
    """Adds ``nth``, the number of a group's rows before each, without bringing a group into one task."""
    bucket = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(4 * shuffle_width(rows))).cast("int")
    rows = rows.withColumn("bucket", bucket)
    before = Window.partitionBy(by[0]).orderBy(*by[1:], "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*by, "bucket").agg(F.count("*").alias("n_bucket")).withColumn("offset", F.coalesce(F.sum("n_bucket").over(before), F.lit(0))).drop("n_bucket")
    place = F.row_number().over(Window.partitionBy(*by, "bucket").orderBy(key)) - 1
    return rows.withColumn("place", place).join(offsets, [*by, "bucket"]).withColumn("nth", F.col("offset") + F.col("place")).drop("bucket", "offset", "place")


def _votes(groups: DataFrame, links: DataFrame, hot: DataFrame, parts: int) -> DataFrame:
    """For every group, how many rows of a shard share a key with it, itself included.

    Every key speaks for the group's own shard and for the one that holds most of
    its rows.  What a key tells is one short list.  For very common keys it is copied to
    several parts, over which their groups are spread.
    """
    placed = links.join(groups, "link").join(F.broadcast(hot), "key", "left").withColumn("hot", F.coalesce("hot", F.lit(False)))
    near = (
        placed.groupBy("key", "hot", "shard").agg(F.sum("n").alias("near"))
        .groupBy("key", "hot").agg(F.collect_list(F.struct(F.col("shard").alias("to"), "near")).alias("where"))
        .withColumn("most", F.array_max(F.transform("where", lambda w: F.struct(w["near"], (-w["to"]).alias("to")))))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.when(F.col("hot"), parts - 1).otherwise(0)))).drop("hot")
    )
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("link"), F.lit(parts))).otherwise(0).cast("int")
    heard = F.filter("where", lambda w: (w["to"] == F.col("shard")) | (w["to"] == -F.col("most.to")))
    return (
        placed.withColumn("part", part).join(near, ["key", "part"]).select("link", "n", "shard", F.inline(heard))
        .groupBy("link", "n", "shard", "to").agg(F.sum("near").alias("votes"), F.count("*").alias("keys"))
    )


def propagate(groups: DataFrame, links: DataFrame, quota: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Moves groups (``link``, ``n`` rows, ``shard``) towards what they share keys with.

    ``links`` has ``link`` and ``key``, each pair once.  No shard gets more rows
    than its quota by moves: the groups that want to go to a shard draw one of
    ``LOTS`` lots, and the lightest lots that it has room for go there.
    """
    parts = shuffle_width(groups)
    total = links.count()
    hot = settled(links.groupBy("key").count().where(F.col("count") > max(1000, total / 1000)).select("key", F.lit(True).alias("hot")))
    idle = 0
    for turn in range(rounds):
        # A group's own rows don't keep it where it is.
        others = F.when(F.col("to") == F.col("shard"), F.col("votes") - F.col("n") * F.col("keys")).otherwise(F.col("votes"))
        wishes = settled(
            _votes(groups, links, hot, parts).withColumn("others", others)
            .groupBy("link", "n", "shard").agg(F.max(F.struct("others", (-F.col("to")).alias("to"))).alias("best"), F.max(F.when(F.col("to") == F.col("shard"), F.col("others"))).alias("here"))
            .withColumn("to", -F.col("best.to")).where(F.col("best.others") > F.col("here"))
            .where(F.col("to") < F.col("shard") if turn % 2 == 0 else F.col("to") > F.col("shard"))
            .select("link", "n", "to", (F.col("to") * LOTS + F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(LOTS))).cast("int").alias("lot"))
        )
        wanted = [(r["n"], r["lot"]) for r in wishes.groupBy("lot").agg(F.sum("n").alias("n")).collect()]
        # Neither upwards nor downwards does any group want to move.
        idle = 0 if wanted else idle + 1
        if idle == 2:
            break
        if not wanted:
            continue
        room = list(quota)
        for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            room[r["shard"]] -= r["n"]
        taken = ["0"] * (LOTS * len(quota))
        for n, lot in sorted(wanted):
            if n <= room[lot // LOTS]:
                room[lot // LOTS] -= n
                taken[lot] = "1"
        moves = wishes.where(F.get(F.split(F.lit(",".join(taken)), ","), F.col("lot")) == "1").select("link", "to")
        groups = settled(groups.join(moves, "link", "left").select("link", "n", F.coalesce("to", "shard").alias("shard")))
    return groups


def assign_shards(rows: DataFrame, shards: int, links: DataFrame | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows with ``id`` and ``link``; other columns stay.

    Rows with an equal ``link`` belong together; null links to nothing.
    ``links`` may tie different ones: those that share a ``key`` are neighbours.
    Shards are numbered from 0 and their sizes differ by one row at most.  Slots
    number a shard's rows from 0 without gaps.  Columns named shard or slot are
    replaced.
    """
    kept = [c for c in rows.columns if c not in ("link", "shard", "slot")]
    rows = rows.select("id", "link", F.struct(*kept).alias("_kept"))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    groups = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("n"))
    if links is None:
        groups = settled(groups.where("n > 1"))
    else:
        links = settled(links.where("link is not null and key is not null").select("link", "key").distinct())
        shared = links.groupBy("key").count().where("count > 1").select("key")
        links = settled(links.join(shared, "key", "left_semi"))
        tied = links.select("link").distinct().withColumn("tied", F.lit(True))
        groups = settled(groups.join(tied, "link", "left").where("n > 1 or tied").drop("tied"))
    # There are fewer sizes than the root of twice the number of rows.
    counts = {r["n"]: r["count"] for r in groups.groupBy("n").count().collect()}
    plan, _ = _packed(counts, quota)
    places = F.broadcast(rows.sparkSession.createDataFrame(plan, _PLAN).withColumnRenamed("n", "size_of"))
    placed = settled(
        _numbered(groups, ["n"], "link")
        .join(places, (F.col("n") == F.col("size_of")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")))
        .select("link", "n", F.col("starts").alias("_starts"), F.col("shards").alias("_shards"))
    )
    if links is not None:
        # Cut groups stay where they are; they fill whole shards.
        cut = placed.where(F.size("_starts") > 1)
        taken = {r["shard"]: r["n"] for r in _rows_of_pieces(cut).groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        whole = placed.where(F.size("_starts") == 1).select("link", "n", F.get("_shards", F.lit(0)).alias("shard"))
        moved = propagate(whole, links, [q - taken.get(s, 0) for s, q in enumerate(quota)])
        placed = cut.unionByName(moved.select("link", "n", F.array(F.lit(0).cast("bigint")).alias("_starts"), F.array("shard").alias("_shards")))
    room = list(quota)
    for r in _rows_of_pieces(placed).groupBy("shard").agg(F.sum("n").alias("n")).collect():
        room[r["shard"]] -= r["n"]
    start = settled(rows.join(placed.drop("n"), "link", "left"))

    # Rows without links are dealt out by the room that groups leave.
    ends = [sum(room[: s + 1]) for s in range(shards)]
    lot = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, ends[-1])))
    alone = F.least(F.size(F.filter(_listed(ends, "bigint"), lambda end: end <= lot)), F.lit(shards - 1))
    cut = F.coalesce(F.size("_starts") > 1, F.lit(False))
    piece = F.size(F.filter("_starts", lambda first: first <= F.col("nth"))) - 1
    dealt = (
        start.where(~cut).withColumn("shard", F.coalesce(F.get("_shards", F.lit(0)), alone))
        .unionByName(_numbered(start.where(cut), ["link"], "id").withColumn("shard", F.get("_shards", piece)).drop("nth"))
        .withColumn("alone", F.col("_starts").isNull()).drop("_starts", "_shards")
    )
    ranked = settled(_numbered(dealt, ["shard", "alone"], "id").withColumnRenamed("nth", "rank"))

    # Rows beyond a shard's quota, none of them linked, go to the shards that are short of rows.
    found = {r["shard"]: r["n"] for r in ranked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    over, short, over_before, short_before = 0, 0, [], []
    for s in range(shards):
        over_before.append(over)
        short_before.append(short)
        over += max(0, found.get(s, 0) - quota[s])
        short += max(0, quota[s] - found.get(s, 0))
    at = lambda values, column="shard": F.get(_listed(values, "bigint"), F.col(column))
    kept = [min(quota[s], found.get(s, 0)) for s in range(shards)]
    extra = F.col("rank") - at(quota)
    return (
        ranked.withColumn("nth", F.when(extra >= 0, at(over_before) + extra))
        .withColumn("to", F.size(F.filter(_listed(short_before, "bigint"), lambda b: b <= F.col("nth"))) - 1)
        .withColumn("slot", F.when(F.col("nth").isNull(), F.col("rank")).otherwise(at(kept, "to") + F.col("nth") - at(short_before, "to")).cast("long"))
        .withColumn("shard", F.when(F.col("nth").isNull(), F.col("shard")).otherwise(F.col("to")).cast("int"))
        .select("_kept.*", "shard", "slot")
    )


def sentence_links(documents: DataFrame) -> DataFrame:
    """``link`` (the hash of a text) and ``key``: each of its sentences or lines, of which edited copies share some."""
    sentences = F.array_distinct(F.filter(F.transform(F.split("text", r"[.\n]"), F.btrim), lambda s: F.octet_length(s) > SHORT))
    return documents.select(F.xxhash64("text").alias("link"), F.explode(F.transform(sentences, lambda s: F.xxhash64(s))).alias("key"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals all documents out to 24 shards of the same number of rows; equal texts and, where there is room, near copies stay together."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    rows = documents.select(F.col("doc_id").alias("id"), size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("link"))
    return assign_shards(settled(rows), 24, sentence_links(documents)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
