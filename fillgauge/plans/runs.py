"""Scoring runs: from a routed work list to result records and audits.

A run reads each response table once, keeps only the rows of keys it
scores, picks their current documents, scores every rule of the table on
the same row and builds each key's record on that row, so a record never
needs a regrouping shuffle.  The records are written once; audits and
counts are then derived from the written table, not recomputed.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.text import iso_millis
from fillgauge.operators import audit as audit_ops
from fillgauge.operators import worklist as wl
from fillgauge.operators.documents import current_documents
from fillgauge.operators.results import offload_oversized
from fillgauge.operators.rules import (
    RULES,
    RULES_BY_TABLE,
    MappedPath,
    mapped_paths,
    require_valid_weights,
)
from fillgauge.operators.scoring import score_documents
from fillgauge.sources import sinks
from fillgauge.sources.tables import read_table

ENTRY_COLUMNS = ["tpt_id_key", "doc_type", "trial_year", "rule", "version", "earned",
                 "possible", "score", "missing_fields"]

RULE_VERSION_MAP = {r.name: r.version for r in RULES}


@dataclass
class Inputs:
    """The input tables of a scoring run."""

    changes: DataFrame
    registry: DataFrame
    codes: DataFrame
    td_responses: DataFrame
    protocol_responses: DataFrame
    trial_responses: DataFrame
    weights: DataFrame
    mappings: DataFrame
    paths: dict[str, list[MappedPath]] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> "Inputs":
        r = functools.partial(read_table, spark, base)
        return cls(r("change_log"), r("field_testing"), r("master_code"), r("td_responses"),
                   r("protocol_responses"), r("trial_responses"), r("rule_weights"),
                   r("attribute_mappings"))

    def responses(self, table: str) -> DataFrame:
        return getattr(self, table)

    def scoring_paths(self) -> dict[str, list[MappedPath]]:
        """The mapped paths of each rule, once the weights are known to be valid.

        Every run scores through here, so none can use a broken weights table.
        """
        if self.paths is None:
            require_valid_weights(self.weights, sorted({r.version for r in RULES}))
            self.paths = mapped_paths(self.mappings)
        return self.paths


def _routed_documents(routed: DataFrame, inputs: Inputs, table: str, route: str) -> DataFrame:
    """The current documents of a route's keys with their columns of the work list."""
    wanted = routed.where(F.col("route") == route).select("tpt_id_key", "doc_type", "trial_year", "route")
    return current_documents(wl.restrict_to_keys(inputs.responses(table), wanted), table).join(wanted, "tpt_id_key")


def stage_current_documents(routed: DataFrame, inputs: Inputs, out_dir: str) -> dict[str, DataFrame]:
    """Write the current document of every routed key, per response table.

    Scoring then starts from a plain scan, so its large expressions are
    planned once, and the snapshot a run scored stays on disk next to it.
    Each document has its key's columns of the work list, so that it need not
    be shuffled once more to meet them.
    """
    spark = routed.sparkSession
    staged = {}
    for table, rules in RULES_BY_TABLE.items():
        current = _routed_documents(routed, inputs, table, rules[0].route)
        path = os.path.join(out_dir, "current", table)
        current.write.mode("overwrite").parquet(path)
        staged[table] = spark.read.schema(current.schema).parquet(path)
    return staged


def score_routed(routed: DataFrame, inputs: Inputs, with_input: bool = False,
                 current_docs: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per routed key that has a current document for its route.

    Columns: tpt_id_key, doc_type, trial_year, route and ``results``, a map
    from each rule of the route to its stored result (NULL when unscored).
    ``current_docs`` may hold the already staged current documents per table.
    """
    paths = inputs.scoring_paths()
    field = "entry_input" if with_input else "entry"
    parts = []
    for table, rules in RULES_BY_TABLE.items():
        current = current_docs[table] if current_docs is not None else _routed_documents(routed, inputs, table, rules[0].route)
        scored = score_documents(current, list(rules), paths, inputs.weights, (field,))
        results = F.map_from_arrays(
            F.array(*[F.lit(r.name) for r in rules]),
            F.array(*[F.col(f"r_{r.name}")[field] for r in rules]))
        parts.append(scored.select("tpt_id_key", "doc_type", "trial_year", "route",
                                   results.alias("results")))
    return functools.reduce(DataFrame.unionByName, parts)


def entries_of(records: DataFrame) -> DataFrame:
    """One row per key and rule entry, with the rule's version on NULL entries."""
    versions = F.create_map(*[x for n, v in RULE_VERSION_MAP.items() for x in (F.lit(n), F.lit(v))])
    e = records.select("tpt_id_key", "doc_type", "trial_year",
                       F.explode("results").alias("rule", "v"))
    return e.select(
        "tpt_id_key", "doc_type", "trial_year", "rule",
        F.coalesce(F.col("v")["version"], F.try_element_at(versions, F.col("rule"))).alias("version"),
        F.col("v")["earned"].alias("earned"), F.col("v")["possible"].alias("possible"),
        F.col("v")["score"].alias("score"), F.col("v")["missing_fields"].alias("missing_fields"))


def scored_entries(routed: DataFrame, inputs: Inputs) -> DataFrame:
    """The run's output rows without writing anything (no inputs kept)."""
    return entries_of(score_routed(routed, inputs).withColumnRenamed("route", "_route")
                      .drop("_route"))


def build_records(scored: DataFrame, run_id: str, write_ts=None) -> DataFrame:
    """Stored records: one per key with a result map, timestamp as UTC text."""
    ts = write_ts if write_ts is not None else F.current_timestamp()
    return scored.select(
        "tpt_id_key", "trial_year",
        iso_millis(ts).alias("timestamp"),
        F.col("route").alias("doc_type"),
        F.lit(run_id).alias("run_id"),
        "results",
        F.lit(None).cast("binary").alias("compressed_input"),
    )


@dataclass
class RunOutput:
    run_id: str
    worklist: DataFrame
    records_path: str
    audit_path: str
    records: DataFrame
    entries: DataFrame
    audit: DataFrame
    summary: DataFrame


def run_worklist(routed: DataFrame, inputs: Inputs, run_ts: datetime, out_dir: str,
                 results_path: str | None = None) -> RunOutput:
    """Score a routed work list and write records, audits and counts.

    Records go to ``results_path`` (default ``out_dir/results``) partitioned
    by run_id and doc_type; rewriting a run replaces all its records.
    Records over the store limit are offloaded.  Audit rows are written as
    headerless CSV per kind under ``out_dir/audit/<MMddyyyy_HHmmss>``.
    """
    spark = routed.sparkSession
    inputs.scoring_paths()  # before anything is written
    run_id = run_ts.strftime("%Y%m%d_%H%M%S")
    worklist_path = os.path.join(out_dir, "worklist", f"run_id={run_id}")
    routed.write.mode("overwrite").parquet(worklist_path)
    routed_w = spark.read.schema(routed.schema).parquet(worklist_path)

    staged = stage_current_documents(routed_w, inputs, os.path.join(out_dir, f"run_id={run_id}"))
    records = offload_oversized(build_records(
        score_routed(routed_w, inputs, with_input=True, current_docs=staged), run_id))
    records_path = results_path or os.path.join(out_dir, "results")
    sinks.write_results(records.drop("input_bytes", "offloaded"), records_path, run_id)
    stored = sinks.read_results(spark, records_path, run_id)

    audit = audit_ops.run_audit(routed_w, stored)
    stamp = run_ts.strftime("%m%d%Y_%H%M%S")
    audit_path = os.path.join(out_dir, "audit")
    sinks.write_audit_logs(audit, audit_path, stamp)
    summary_path = os.path.join(out_dir, "summary", f"run_id={run_id}")
    audit_ops.run_summary(routed_w, audit).coalesce(1).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.schema("kind string, n bigint").parquet(summary_path)
    return RunOutput(run_id, routed_w, records_path, os.path.join(audit_path, stamp),
                     stored, entries_of(stored), audit, summary)


def incremental_worklist(inputs: Inputs, run_ts: datetime) -> DataFrame:
    start, end = wl.window_bounds(run_ts)
    return wl.worklist_from_changes(wl.changes_in_window(inputs.changes, start, end),
                                    inputs.registry, inputs.codes)


def backfill_worklist(inputs: Inputs, key_list: DataFrame, year: int) -> DataFrame:
    return wl.worklist_from_keys(key_list, inputs.registry, inputs.codes, year)


def route_report(run: RunOutput) -> DataFrame:
    """Per route of a run: keys, stored records, entries and scored entries."""
    keys = run.worklist.where(F.col("route").isNotNull()).groupBy("route").agg(
        F.count(F.lit(1)).alias("keys"))
    scored = F.size(F.filter(F.map_values("results"), lambda v: v.isNotNull()))
    stored = run.records.groupBy(F.col("doc_type").alias("route")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.size("results")).alias("entries"),
        F.sum(scored).alias("scored"))
    return keys.join(stored, "route", "left").na.fill(0)
