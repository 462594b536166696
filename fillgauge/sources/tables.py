"""Readers of the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from fillgauge.sources.schemas import (
    DOCUMENT_TYPES,
    RESPONSE_ROOTS,
    RESULT_ENTRY_TYPE,
    SCHEMAS,
    struct,
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Parquet keeps column pruning and filter pushdown: a plan that reads two
    columns of the change log scans only those two.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_responses(spark: SparkSession, base: str, name: str, fields: list[str]) -> DataFrame:
    """A response table whose documents hold only the given top-level fields.

    Spark prunes no columns inside a list that a plan takes apart, so the
    read schema names them: neither the scan nor a shuffle moves the rest.
    """
    root, document = RESPONSE_ROOTS[name], DOCUMENT_TYPES[name]
    narrow = StructType([f for f in document.fields if f.name in fields])
    schema = StructType([f for f in SCHEMAS[name].fields if f.name != "data"]) \
        .add("data", struct((root, ArrayType(narrow))))
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_scores(spark: SparkSession, base: str) -> DataFrame:
    """The result history without the scored inputs, which make up most of it."""
    entry = StructType([f for f in RESULT_ENTRY_TYPE.fields if f.name != "input"])
    kept = [f for f in SCHEMAS["score_history"].fields
            if f.name not in ("results", "compressed_input")]
    schema = StructType(kept).add("results", MapType(StringType(), entry))
    return spark.read.schema(schema).parquet(table_path(base, "score_history"))
