"""Which members raw document responses carry, whether or not the schema knows them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.operators.own_rules import TABLES
from fillgauge.operators.rules import schema_paths
from fillgauge.sources.schemas import DOCUMENT_TYPES, RESPONSE_ROOTS

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}
_FOUND = "doc_type string, path string, kind string, documents long, first_seen timestamp, last_seen timestamp"


def _not_json(name: str) -> None:
    raise ValueError(name)


def _kinds_by_path(document: dict) -> dict[str, set[str]]:
    """The kinds of values at every dotted path of a document; lists add nothing to a path."""
    found: dict[str, set[str]] = {}
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        if path:
            found.setdefault(path, set()).add(_KINDS[type(value)])
        if isinstance(value, list):
            todo.extend((path, element) for element in value)
        elif isinstance(value, dict):
            todo.extend((f"{path}.{name}" if path else name, member) for name, member in value.items())
    return found


def _documents(doc_type: str, body: str | None) -> list[dict]:
    """The objects in the document list of a body; none if it isn't well-formed JSON."""
    try:
        data = json.loads(body or "", parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return []
    for name in ("data", RESPONSE_ROOTS[TABLES[doc_type]]):
        data = data.get(name) if isinstance(data, dict) else None
    return [d for d in data if isinstance(d, dict)] if isinstance(data, list) else []


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up each batch, so that far fewer rows than members leave a task.

    A path's row with kind NULL counts the documents that hold it.
    """
    for batch in batches:
        found: dict[tuple, list] = {}
        for doc_type, at, body in zip(*(batch.column(c).to_pylist() for c in ("doc_type", "fetched_at", "body"))):
            for document in _documents(doc_type, body):
                for path, kinds in _kinds_by_path(document).items():
                    for kind in (None, *kinds):
                        row = found.setdefault((doc_type, path, kind), [0, at, at])
                        row[0] += 1
                        if at is not None:
                            row[1:] = min(row[1] or at, at), max(row[2] or at, at)
        rows = [(doc_type, path.encode("utf-8", "replace").decode(), kind, *row) for (doc_type, path, kind), row in found.items()]
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), batch.schema.field("fetched_at").type, batch.schema.field("fetched_at").type]
        names = ["doc_type", "path", "kind", "documents", "first_seen", "last_seen"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def member_inventory(responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every member path of the documents in raw responses, per document type.

    Columns: in how many documents it occurs, the kinds of its values, whether the
    document schema and the rules' mappings know it, and when it was first and
    last seen.  Bodies that can't be read and unknown document types are left out;
    copies of a response count once.
    """
    spark = responses.sparkSession
    found = (responses.where(F.col("doc_type").isin(*TABLES)).dropDuplicates(["tpt_id_key", "fetched_at"])
             .select("doc_type", "fetched_at", "body").mapInArrow(_members, _FOUND)
             .groupBy("doc_type", "path")
             .agg(F.sum(F.when(F.col("kind").isNull(), F.col("documents"))).alias("documents"),
                  F.array_sort(F.collect_set("kind")).alias("kinds"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    schema = spark.createDataFrame([(doc_type, path, True) for doc_type, table in TABLES.items() for path, _ in schema_paths(DOCUMENT_TYPES[table])],
                                   "doc_type string, path string, known boolean")
    roots = F.create_map(*(F.lit(x) for doc_type, table in TABLES.items() for x in (doc_type, RESPONSE_ROOTS[table])))
    mapped = mappings.select(F.col("path").alias("full_path")).distinct().withColumn("mapped", F.lit(True))
    return (found.withColumn("full_path", F.concat_ws(".", roots[F.col("doc_type")], "path"))
            .join(F.broadcast(schema), ["doc_type", "path"], "left").join(mapped, "full_path", "left")
            .select("doc_type", "path", "documents", "kinds", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("mapped", F.lit(False)).alias("mapped"), "first_seen", "last_seen"))
