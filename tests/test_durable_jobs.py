"""Jobs that must survive stops: streams, resumable backfill, offload, rewrites."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fillgauge.operators import results as res
from fillgauge.sources.tables import read_table
from reference import rows_of_spark

BASE = data_dir("sf0.001")


def _split_changes(spark, folder: str, parts: int = 3) -> list[str]:
    """The change log cut into parts by arrival order, one folder of files per part."""
    changes = read_table(spark, BASE, "change_log")
    ordered = changes.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths: list[str], source: str, upto: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(source, f"{i}-{f}"))


def test_offload_round_trip_and_idempotence(spark):
    history = res.distinct_history(read_table(spark, BASE, "score_history")).drop("instant_ms")
    once = res.offload_oversized(history, limit=200)
    twice = res.offload_oversized(once.drop("input_bytes", "offloaded"), limit=200)
    assert rows_of_spark(once.drop("input_bytes", "offloaded")) == \
        rows_of_spark(twice.drop("input_bytes", "offloaded"))
    assert once.where("offloaded").count() > 0
    # Every entry keeps an empty input once offloaded, and the blob restores them all.
    blanked = once.where("offloaded").select(F.explode("results").alias("r", "v")) \
        .where(F.col("v").isNotNull() & (F.col("v.input") != "")).count()
    assert blanked == 0
    restored = res.restore_offloaded(once).select("tpt_id_key", "timestamp", "rule", "input")
    original = res.restored_inputs(history).select(
        "tpt_id_key", "timestamp", F.explode("_inputs").alias("rule", "input"))
    offloaded_keys = once.where("offloaded").select("tpt_id_key", "timestamp")
    assert rows_of_spark(restored) == rows_of_spark(
        original.join(offloaded_keys, ["tpt_id_key", "timestamp"], "left_semi"))
