"""Removes lines that an earlier document already holds, over any number of batches.

The hashes of all lines seen so far lie in sorted runs, tables that are bucketed
and sorted by hash.  Runs have levels: every batch adds one to the lowest, and
``FAN_IN`` runs of a level are merged into one of the next, so even after many
batches there are few.  A new batch is anti-joined with each run by merging, and
what no run holds becomes its own run, with the least doc_id that has the line.
The runs therefore also say which document keeps each line.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.storage import checkpoint_folder, shuffle_width

#: Shorter lines, such as lone brackets, always stay.
SHORTEST = 10
#: Runs of one level that are merged into one of the next.
FAN_IN = 4
#: Batches that a whole corpus is cut into.
BATCHES = 8

_KEY = ["key", "check"]  # 128 bits, so that different lines never meet in a corpus of any size


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    """Two hashes of every line, as a struct, or null for a short line; case and outer white space don't count."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    stripped = F.transform(_lines(folded), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")))
    return F.transform(
        stripped,
        lambda line: F.when(F.char_length(line) >= SHORTEST, F.struct(F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("check"))),
    )


class SeenLines:
    """The lines of all batches so far, in levelled sorted runs under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_folder(spark)}/lines-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        """Writes a run; a level that is full is merged into the next one first."""
        if level == len(self.levels):
            self.levels.append([])
        if len(self.levels[level]) == FAN_IN:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._read(merged), level + 1)
            self._forget(merged)
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = shuffle_width(lines)
        lines.repartition(buckets, *_KEY).write.bucketBy(buckets, *_KEY).sortBy(*_KEY).option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.levels[level].append(name)

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spark.table(names[0]).schema).parquet(*(f"{self.folder}/{name}" for name in names))

    def _forget(self, names: list[str]) -> None:
        """Takes runs out of the catalog; their files stay for readers."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Adds the lines of a batch, rows of ``doc_id``, ``key`` and ``check``.

        Lines that an earlier batch had stay with its document, whatever the
        doc_ids.  Adding a batch again changes nothing.
        """
        new = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("doc_id"))
        for name in (name for level in self.levels for name in level):
            new = new.join(self.spark.table(name).hint("merge"), _KEY, "left_anti")
        self._write(new, 0)

    def close(self) -> DataFrame:
        """``doc_id`` and ``key`` of every line, with the document that keeps it; ends the use of the runs."""
        names = [name for level in self.levels for name in level]
        holders = self._read(names).select("doc_id", "key")
        self._forget(names)
        return holders


def line_hashes(documents: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``others``, ``key`` and ``check`` of every line that is long enough, in documents with a doc_id."""
    keys = F.filter(_keys(F.col("text")), lambda key: key.isNotNull())
    return documents.where("doc_id is not null").select("doc_id", *others, F.inline(keys))


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once per row, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _held(keys: Column, own: Column) -> Column:
    """The numbers of the lines whose key is among ``own``.

    Both are sorted into one list, in which each own key stands before its lines,
    so a document of any length takes no quadratic time.
    """
    entry = lambda key, line: F.struct(key.alias("key"), line.alias("line"))
    numbered = F.filter(F.transform(keys, lambda key, n: entry(key["key"], n)), lambda e: e["key"].isNotNull())
    marks = F.transform(F.coalesce(own, F.array().cast("array<bigint>")), lambda key: entry(key, F.lit(-1)))

    def lines_after(both: Column, heads: Column) -> Column:
        def after(head: Column, n: Column) -> Column:
            end = F.coalesce(F.get(heads, n + 1), F.size(both))
            same = F.filter(F.slice(both, head + 2, end - head - 1), lambda e: e["key"] == F.get(both, head)["key"])
            return F.transform(same, lambda e: e["line"])
        return F.flatten(F.transform(heads, after))

    heads_of = lambda both: F.filter(F.transform(both, lambda e, n: F.when(e["line"] < 0, n)), lambda n: n.isNotNull())
    return _let(F.sort_array(F.concat(numbered, marks)), lambda both: _let(heads_of(both), lambda heads: lines_after(both, heads)))


def keep_lines(documents: DataFrame, holders: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``: each text with only its short lines and those it holds."""
    own = holders.groupBy("doc_id").agg(F.collect_list("key").alias("_own"))
    short = lambda keys: F.filter(F.transform(keys, lambda key, n: F.when(key.isNull(), n)), lambda n: n.isNotNull())
    every = F.sequence(F.lit(0), F.size(_lines(F.col("text"))) - 1)
    stay = F.when(F.col("doc_id").isNull(), every).otherwise(
        _let(_keys(F.col("text")), lambda keys: F.sort_array(F.concat(short(keys), _held(keys, F.col("_own")))))
    )
    kept = _let(_lines(F.col("text")), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        _let(stay, lambda numbers: F.struct(
            F.size(numbers).cast("long").alias("n"),
            F.array_join(F.transform(numbers, lambda n: F.get(lines, n)), "\n").alias("text"),
        )).alias("kept"),
    ))
    return (
        documents.select("doc_id", "text").join(own, "doc_id", "left").select("doc_id", kept.alias("_row"))
        .select("doc_id", "_row.n_lines", (F.col("_row.n_lines") - F.col("_row.kept.n")).alias("n_dropped"), F.col("_row.kept.text").alias("kept"))
    )


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Keeps every line only in the document of least doc_id that has it.

    Lines are equal when they differ only in the case of A-Z and in white space at
    their ends; a document keeps its own repetitions.  Returns ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept`` of every row.  A null text is an empty
    line.  Rows that share a doc_id count as one document; rows without one lose
    nothing and take nothing from others.  ``documents`` needs a numeric doc_id
    and is read twice.
    """
    spark = documents.sparkSession
    seen = SeenLines(spark)
    cuts = documents.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 10000)).first()[0] or []
    batch = sum((F.when(F.col("doc_id") >= F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    staged = f"{seen.folder}/staged"
    line_hashes(documents.select("doc_id", "text", batch.alias("_batch")), "_batch").write.partitionBy("_batch").parquet(staged)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, key long, check long, _batch int"
    for n in range(len(set(cuts)) + 1):
        seen.add(spark.read.schema(schema).parquet(staged).where(F.col("_batch") == n).drop("_batch"))
    return keep_lines(documents, seen.close())


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
