"""Fetched document snapshots: unwrap, classify and project.

A response row holds ``data.<root>``, a list of documents.  The current
document of a requested key is the first non-NULL element of the list in
the key's latest response; repeated rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from fillgauge.operators.rules import Rule
from fillgauge.sources.schemas import RESPONSE_ROOTS

SOURCE_NAMES = {"td_responses": "td", "protocol_responses": "protocol", "trial_responses": "trial"}


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest response row of every requested key.

    It is the one that no other row comes before.  A rank would make Spark sort
    whole documents before the shuffle too, to drop the few that are fetched
    again; sorted in large pieces of input, they don't fit into memory.
    """
    w = Window.partitionBy("tpt_id_key").orderBy(F.col("fetched_at").desc())
    return responses.withColumn("_later", F.lag(F.lit(True)).over(w)).where("_later IS NULL").drop("_later")


def unwrap_documents(responses: DataFrame, table: str) -> DataFrame:
    """One row per requested key: fetched_at, outcome, n_documents, doc_key,
    doc_position and the current document ``doc`` (NULL without one)."""
    root = RESPONSE_ROOTS[table]
    lst = F.col("data")[root]
    pos = F.array_position(F.transform(lst, lambda x: x.isNotNull()), True)
    doc = F.when(pos > 0, F.element_at(lst, pos.cast("int")))
    latest = latest_responses(responses)
    return latest.select(
        "tpt_id_key",
        "fetched_at",
        F.when(doc.isNotNull(), F.lit("document"))
        .when(F.col("data").isNull(), F.lit("failed"))
        .otherwise(F.lit("empty")).alias("outcome"),
        F.when(lst.isNull(), F.lit(0))
        .otherwise(F.size(F.filter(lst, lambda x: x.isNotNull()))).alias("n_documents"),
        doc["tptIdKey"].alias("doc_key"),
        F.when(doc.isNotNull(), pos.cast("int")).alias("doc_position"),
        doc.alias("doc"),
    )


def current_documents(responses: DataFrame, table: str) -> DataFrame:
    """(tpt_id_key, doc) for every requested key that has a current document."""
    return unwrap_documents(responses, table).where(F.col("doc").isNotNull()) \
        .select("tpt_id_key", "doc")


def payload_check(responses: DataFrame, table: str) -> DataFrame:
    """Every distinct response with whether its root list holds a document."""
    root = RESPONSE_ROOTS[table]
    lst = F.col("data")[root]
    return responses.select(
        F.lit(SOURCE_NAMES[table]).alias("source"),
        "tpt_id_key",
        "fetched_at",
        F.coalesce(F.size(lst) > 0, F.lit(False)).alias("has_payload"),
        F.when(lst.isNotNull(), F.size(lst)).alias("n_elements"),
    ).dropDuplicates(["tpt_id_key", "fetched_at"])


def key_mismatch(unwrapped: DataFrame, table: str) -> DataFrame:
    """Current documents whose own key differs from the requested key."""
    d = unwrapped.where(F.col("outcome") == "document")
    k, dk = F.col("tpt_id_key"), F.col("doc_key")
    return d.where(dk.isNull() | (dk != k)).select(
        F.lit(SOURCE_NAMES[table]).alias("source"),
        "tpt_id_key",
        "doc_key",
        F.when(dk.isNull(), F.lit("null"))
        .when(F.upper(dk) == F.upper(k), F.lit("case"))
        .otherwise(F.lit("other")).alias("kind"),
    )


def project_view_columns(current: DataFrame, rule: Rule) -> DataFrame:
    """One row per key: the requested key and every field of the view."""
    return current.select("tpt_id_key", *[F.col("doc")[f].alias(f) for f in rule.view_fields()])


_ROW_TYPE = ("array<struct<path:string,state:string,value_text:string,"
             "value_number:double,value_flag:boolean>>")


def _row(path: Column, state: str, text=None, number=None, flag=None) -> Column:
    return F.struct(
        path.alias("path"), F.lit(state).alias("state"),
        (text if text is not None else F.lit(None).cast("string")).alias("value_text"),
        (number if number is not None else F.lit(None).cast("double")).alias("value_number"),
        (flag if flag is not None else F.lit(None).cast("boolean")).alias("value_flag"),
    )


def _leaf_rows(v: Column, dtype: DataType, path: Column) -> Column:
    if isinstance(dtype, StringType):
        present = _row(path, "value", text=v)
    elif isinstance(dtype, NumericType):
        present = _row(path, "value", number=v.cast("double"))
    elif isinstance(dtype, BooleanType):
        present = _row(path, "value", flag=v)
    else:
        present = _row(path, "value", text=v.cast("string"))
    return F.array(F.when(v.isNull(), _row(path, "null")).otherwise(present))


def _path_rows(v: Column, dtype: DataType, path: Column) -> Column:
    null_row = F.array(_row(path, "null"))
    if isinstance(dtype, StructType):
        parts = [_path_rows(v[f.name], f.dataType, F.concat(path, F.lit("." + f.name)))
                 for f in dtype.fields]
        return F.when(v.isNull(), null_row).otherwise(F.concat(*parts))
    if isinstance(dtype, ArrayType):
        elem = dtype.elementType

        def element(x, i):
            return _path_rows(x, elem, F.concat(path, F.lit("["), (i + 1).cast("string"),
                                                F.lit("]")))

        return (F.when(v.isNull(), null_row)
                .when(F.size(v) == 0, F.array(_row(path, "empty")))
                .otherwise(F.flatten(F.transform(v, element))))
    return _leaf_rows(v, dtype, path)


def project_path_rows(current: DataFrame, rule: Rule) -> DataFrame:
    """One row per key and path of the rule's view of its current document.

    Paths join field names with ``.`` and put the 1-based position after a
    list name for each element.  Leaves carry their value; NULL structs,
    lists and elements give one ``null`` row, empty lists one ``empty`` row.
    """
    dtype = rule.document_type
    parts = [_path_rows(F.col("doc")[f], dtype[f].dataType, F.lit(f)) for f in rule.view_fields()]
    rows = F.concat(*parts).cast(_ROW_TYPE)
    return current.select("tpt_id_key", F.inline(rows))
