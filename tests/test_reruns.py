"""Reruns, large mappings and tables of several files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fillgauge.operators import rules

from conftest import data_dir


def test_mapping_of_any_size_is_read(spark):
    known = spark.read.parquet(data_dir("sf0.001") + "/attribute_mappings.parquet")
    unknown = spark.range(25_000).select(F.lit("TDCompleteness_0").alias("rule"), F.concat(F.lit("x.no"), "id").alias("path"), F.lit("l").alias("label"))
    assert rules.mapped_paths(known.unionByName(unknown)) == rules.mapped_paths(known)
