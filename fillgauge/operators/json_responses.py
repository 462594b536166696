"""Archived JSON response bodies as typed documents.

A body is read with the nested schema of its document type.  Text that isn't
well-formed, such as a body that was cut off or an HTML error page, is told
apart from a well-formed answer without documents, and goes to quarantine as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fillgauge.operators.documents import latest_responses
from fillgauge.operators.own_rules import TABLES, is_json
from fillgauge.operators.presence import fresh, q
from fillgauge.sources.schemas import DOCUMENT_TYPES, RESPONSE_ROOTS, struct


def value_count_sql(value: str, dtype: DataType) -> str:
    """SQL of the number of non-NULL scalars at any depth of a nested value."""
    if isinstance(dtype, StructType):
        return "(" + " + ".join(value_count_sql(f"{value}.{q(f.name)}", f.dataType) for f in dtype.fields) + ")"
    if isinstance(dtype, ArrayType):
        total, element = fresh("a"), fresh("e")
        inner = value_count_sql(element, dtype.elementType)
        return f"coalesce(aggregate({value}, 0L, ({total}, {element}) -> {total} + {inner}), 0L)"
    return f"if({value} IS NULL, 0L, 1L)"


def readable(body: Column) -> Column:
    """Whether a body is missing or well-formed JSON."""
    return body.isNull() | is_json(body)


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Every response whose body can't be read, unchanged; copies of a response count once."""
    return responses.where(~readable(F.col("body"))).dropDuplicates(["tpt_id_key", "fetched_at"])


def typed_documents(responses: DataFrame, doc_type: str) -> DataFrame:
    """The latest response of each key of one document type, with its current document.

    ``responses`` holds one row per key.  Columns: tpt_id_key, doc_type,
    fetched_at, outcome, doc_position, n_values and ``doc``, which has the schema
    of the type's response table.  Members that the schema lacks are ignored;
    a member of another type than the schema's is NULL.
    """
    table = TABLES[doc_type]
    root, dtype = RESPONSE_ROOTS[table], DOCUMENT_TYPES[table]
    envelope = struct(("data", struct((root, ArrayType(dtype)))))
    body = F.when(F.col("body").rlike(r"^\s*\{"), F.col("body"))
    parsed = (responses.where(F.col("doc_type") == doc_type)
              .withColumn("readable", readable(F.col("body")))
              .withColumn("data", F.when(F.col("readable"), F.from_json(body, envelope)["data"]))
              .withColumn("list", F.col("data")[root])
              .withColumn("doc_position", F.expr("nullif(array_position(transform(list, x -> x IS NOT NULL), true), 0)")
                          .cast("int"))
              .withColumn("doc", F.get("list", F.col("doc_position") - 1)))
    found = F.col("doc").isNotNull()
    outcome = (F.when(~F.col("readable"), "unreadable").when(F.col("data").isNull(), "failed")
               .when(found, "document").otherwise("empty"))
    return parsed.select("tpt_id_key", "doc_type", "fetched_at", outcome.alias("outcome"), "doc_position",
                         F.when(found, F.expr(value_count_sql("doc", dtype))).alias("n_values"), "doc")


def latest_bodies(responses: DataFrame) -> DataFrame:
    """The row of each key with the greatest fetched_at."""
    return latest_responses(responses.select("tpt_id_key", "doc_type", "fetched_at", "body"))
