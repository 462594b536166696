"""Slot counts of nested lists and the test for text; all values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from fillgauge.operators.presence import has_text_sql, presence_sql
from fillgauge.operators.rules import MappedPath
from fillgauge.sources.schemas import array_of, struct


def test_lists_are_counted_whole(spark):
    """Null and empty lists, null elements and nested lists; no count is summed element by element."""
    doc_type = struct(("a", array_of(("t", StringType()), ("s", struct(("n", LongType()))), ("b", array_of(("t", StringType()))))))
    leaves = [MappedPath(f"r.{p}", p, p, "leaf") for p in ("a.t", "a.s.n", "a.b.t")]
    sql = presence_sql("doc", doc_type, leaves)
    assert "aggregate(" not in sql
    docs = [None, (None,), ([],), ([None, ("x", (1,), [("y",), None, (" ",)])],), ([("", None, []), ("x", (None,), None), ("x", (2,), [("y",)])],)]
    rows = spark.createDataFrame(list(enumerate(docs)), struct(("id", LongType()), ("doc", doc_type))).orderBy("id").select(F.expr(sql).alias("p")).collect()
    got = [[(p.n_slots, p.n_filled) for p in r.p.paths] for r in rows]
    assert got == [[(1, 0)] * 3] * 3 + [[(2, 1), (2, 1), (4, 1)], [(3, 2), (3, 1), (3, 1)]]


def test_most_texts_are_told_without_the_pattern(spark):
    texts = ["x", "!", "~", " x", "\tx", "é", "　é", "\x7f", "\x00", "", " ", "\n\r", "\x85", " ", "　 ", None]
    sql = has_text_sql("v")
    assert 0 < sql.find("v >= ") < sql.find("RLIKE")
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, v string").orderBy("id").select(F.expr(sql).alias("t")).collect()
    assert [r.t for r in got] == [True] * 9 + [False] * 7
