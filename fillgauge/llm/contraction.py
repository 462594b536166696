"""Sums over all subtrees of a tree of any shape, by contracting it in rounds of joins.

Every round first rakes: leaves hand their sums to their parents and are done.
Then it compresses: every other node of a chain, in which each has one child
left, is taken out, and its child moves up to its parent.  Round after round
another binary digit of the depths picks them, so a chain is halved each time and
neither wide nor deep trees need many rounds.  Afterwards the nodes taken out are
put back, last ones first, each with its child's total and the difference that
was noted when it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.storage import settled


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all below it.

    ``tree`` has ``node`` (unique), ``parent`` (null for a root), ``depth`` (a
    bigint that grows from each parent to its children) and the values, which are
    not null.  Every parent is a node itself.  An empty tree has no sums.
    """
    above = [f"{v}_above" for v in values]  # of nodes taken out between a node and its parent
    inner = tree.select("parent").where("parent is not null").distinct().select(F.col("parent").alias("node"), F.lit(False).alias("leaf"))
    live = settled(
        tree.select("node", "parent", "depth", *values, *(F.lit(0).cast("long").alias(a) for a in above)).join(inner, "node", "left")
        .withColumn("leaf", F.coalesce("leaf", F.lit(True)))
    )
    digits = max(1, int(live.agg(F.max("depth")).first()[0] or 0).bit_length())
    totals, taken, turn = [], [], 0
    while not live.isEmpty():
        totals.append(live.where("leaf").select("node", *values))
        branch = F.when(~F.col("leaf"), F.struct("node", "depth"))
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(branch).alias("branches"), F.min(branch).alias("branch"),
            *(F.sum(F.when(F.col("leaf"), F.col(v) + F.col(a)).otherwise(0)).alias(f"{v}_raked") for v, a in zip(values, above)),
        )
        raked = settled(
            live.where("not leaf").join(children, "node")
            .select("node", "parent", "depth", *((F.col(v) + F.col(f"{v}_raked")).alias(v) for v in values), *above, "branches", F.col("branch.node").alias("branch"), F.col("branch.depth").alias("below"))
        )
        digit = lambda depth: F.shiftright(depth, turn % digits).bitwiseAND(1)
        out = raked.where((F.col("branches") == 1) & F.col("parent").isNotNull() & (digit("depth") == 1) & (digit("below") == 0))
        moved = out.select(
            F.col("branch").alias("node"), F.col("node").alias("out"), F.col("parent").alias("up"),
            *(F.col(v).alias(f"{v}_out") for v in values), *(F.col(a).alias(f"{a}_out") for a in above),
        )
        stay = raked.join(out.select("node"), "node", "left_anti").join(moved, "node", "left")
        live = settled(stay.select(
            "node", F.coalesce("up", "parent").alias("parent"), "depth", *values,
            *((F.col(a) + F.coalesce(F.col(f"{v}_out") + F.col(f"{a}_out"), F.lit(0))).alias(a) for v, a in zip(values, above)),
            (F.col("branches") == 0).alias("leaf"), "out", *((F.col(f"{v}_out") + F.col(a)).alias(f"{v}_more") for v, a in zip(values, above)),
        ))
        taken.append(live.where("out is not null").select("node", "out", *(f"{v}_more" for v in values)))
        live = live.drop("out", *(f"{v}_more" for v in values))
        turn += 1

    done = None
    for turn in reversed(range(len(totals))):
        # A node taken out in a round has a child that left in a later one.
        back = None if done is None else taken[turn].join(done, "node").select(F.col("out").alias("node"), *((F.col(v) + F.col(f"{v}_more")).alias(v) for v in values))
        now = totals[turn] if back is None else totals[turn].unionByName(back)
        done = settled(now if done is None else done.unionByName(now))
    return tree.select("node", *values).limit(0) if done is None else done
