"""The values of every document field: what changed between snapshots, and what is spelt in several ways.

A field is a scalar or a list of scalars anywhere in a document, named by its
dotted path; the values of all list elements on the way belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from fillgauge.functions.text import NON_BLANK_PATTERN, WHITE_SPACE_CLASS, strip_white_space
from fillgauge.operators.documents import SOURCE_NAMES
from fillgauge.operators.rules import schema_paths
from fillgauge.sources.schemas import DOCUMENT_TYPES, RESPONSE_ROOTS


def _scalar_type(dtype: DataType, path: list[str]) -> DataType:
    while isinstance(dtype, ArrayType):
        dtype = dtype.elementType
    return _scalar_type(dtype[path[0]].dataType, path[1:]) if isinstance(dtype, StructType) else dtype


def _all_values(value: Column, dtype: DataType, path: list[str]) -> Column:
    """Every scalar at ``path`` as text, NULLs included; never NULL itself."""
    if isinstance(dtype, StructType):
        return _all_values(value[path[0]], dtype[path[0]].dataType, path[1:])
    if isinstance(dtype, ArrayType):
        inner = F.flatten(F.transform(value, lambda x: _all_values(x, dtype.elementType, path)))
        return F.coalesce(inner, F.array().cast("array<string>"))
    return F.array(value.cast("string"))


def values_of(doc: Column, dtype: StructType, path: str) -> Column:
    """The values of one field of a document as text, without NULLs and blank text."""
    steps = path.split(".")
    text = isinstance(_scalar_type(dtype, steps), StringType)
    return F.filter(_all_values(doc, dtype, steps),
                    lambda v: v.rlike(NON_BLANK_PATTERN) if text else v.isNotNull())


def fields_of(dtype: StructType, text_only: bool = False) -> list[str]:
    return [path for path, kind in schema_paths(dtype)
            if kind == "leaf" and (not text_only or isinstance(_scalar_type(dtype, path.split(".")), StringType))]


def field_changes(responses: DataFrame, table: str) -> DataFrame:
    """Fields whose values differ between a document's successive snapshots in one response table.

    The order of values doesn't count.  ``removed`` and ``added`` count values
    that only the earlier or only the later snapshot has, each repeat by itself.
    Snapshots are put in order by key and time alone; documents are then joined to
    their predecessors, so a key with very many snapshots is spread over tasks.
    """
    dtype = DOCUMENT_TYPES[table]
    doc = F.get(F.filter(F.col("data")[RESPONSE_ROOTS[table]], lambda d: d.isNotNull()), F.lit(0))
    snapshots = responses.select("tpt_id_key", "fetched_at", doc.alias("doc")).where(F.col("doc").isNotNull()) \
        .dropDuplicates(["tpt_id_key", "fetched_at"])
    in_time = Window.partitionBy("tpt_id_key").orderBy("fetched_at")
    times = (responses.select("tpt_id_key", "fetched_at", doc.isNotNull().alias("found")).where("found")
             .select("tpt_id_key", "fetched_at").distinct()
             .withColumn("previous_fetched_at", F.lag("fetched_at").over(in_time))
             .where(F.col("previous_fetched_at").isNotNull()))
    before = snapshots.select("tpt_id_key", F.col("fetched_at").alias("previous_fetched_at"), F.col("doc").alias("old"))
    pairs = (snapshots.join(times, ["tpt_id_key", "fetched_at"]).join(before, ["tpt_id_key", "previous_fetched_at"])
             .where(F.col("doc") != F.col("old")))

    compared = F.array(*(F.struct(F.lit(path).alias("field"), F.array_sort(values_of(F.col("old"), dtype, path)).alias("old"),
                                  F.array_sort(values_of(F.col("doc"), dtype, path)).alias("new")) for path in fields_of(dtype)))
    snapshot = ["tpt_id_key", "fetched_at", "previous_fetched_at"]
    differing = pairs.select(*snapshot, F.inline(F.filter(compared, lambda f: f["old"] != f["new"])))
    signed = F.concat(F.transform("old", lambda v: F.struct(v.alias("value"), F.lit(-1).alias("sign"))),
                      F.transform("new", lambda v: F.struct(v.alias("value"), F.lit(1).alias("sign"))))
    per_value = (differing.select(*snapshot, "field", F.inline(signed))
                 .groupBy(*snapshot, "field", "value")
                 .agg(F.sum("sign").alias("net"), F.count(F.when(F.col("sign") < 0, 1)).alias("old"), F.count(F.when(F.col("sign") > 0, 1)).alias("new")))
    change = F.when(F.sum("old") == 0, "filled").when(F.sum("new") == 0, "emptied").otherwise("changed")
    return (per_value.groupBy(*snapshot, "field")
            .agg(change.alias("change"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("removed"), F.sum(F.greatest("net", F.lit(0))).alias("added"))
            .select(F.lit(SOURCE_NAMES[table]).alias("source"), "tpt_id_key", "fetched_at", "field", "previous_fetched_at", "change", "removed", "added"))


def common_form(text: Column) -> Column:
    """A text in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(strip_white_space(text), f"[{WHITE_SPACE_CLASS}]+", " "))


def value_spellings(current: DataFrame, table: str) -> DataFrame:
    """Values of text fields that the current documents of a table spell in more than one way.

    The spellings of a value are neighbours in the sorted list of what one document
    has in a field.  So a document counts once without any regrouping, and only
    counts per distinct text move.
    """
    dtype = DOCUMENT_TYPES[table]
    spelt = lambda path: F.transform(F.array_distinct(values_of(F.col("doc"), dtype, path)),
                                     lambda t: F.struct(common_form(t).alias("value"), t.alias("text")))
    fields = F.array(*(F.struct(F.lit(path).alias("field"), F.array_sort(spelt(path)).alias("texts"))
                       for path in fields_of(dtype, text_only=True)))
    differs = lambda t, i: ~F.get("texts", i)["value"].eqNullSafe(t["value"])
    # Each document is counted at the first of its spellings.
    marked = F.transform("texts", lambda t, i: F.struct(
        t["value"].alias("value"), t["text"].alias("text"), differs(t, i - 1).alias("first"), differs(t, i + 1).alias("last")))
    counts = (current.select(F.inline(fields)).select("field", F.inline(marked))
              .groupBy("field", "value", "text")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("first"), F.count_if(F.col("first") & F.col("last")).alias("alone")))
    return (counts.groupBy("field", "value")
            .agg(F.array_sort(F.collect_list("text")).alias("spellings"), F.sum("first").alias("documents"),
                 F.min(F.struct((-F.col("n")).alias("order"), "text", "alone")).alias("most"))
            .where(F.size("spellings") > 1)
            .select(F.lit(SOURCE_NAMES[table]).alias("source"), "field", "value", "spellings", "documents",
                    F.col("most.text").alias("usual"), (F.col("documents") - F.col("most.alone")).alias("unusual_documents")))
