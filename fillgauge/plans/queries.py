"""Named jobs over a folder of input tables.

Every function here takes a session and the folder holding the input
tables and returns a DataFrame; jobs that must store something write it
under the session's checkpoint folder and return what they read back.
Parameters have the defaults of the scheduled production runs.
"""

from __future__ import annotations

import functools
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from fillgauge.operators import documents as doc_ops
from fillgauge.operators import field_values, history_reports, response_members
from fillgauge.operators import json_responses as json_ops
from fillgauge.operators import own_rules, registry as reg_ops, results as res_ops
from fillgauge.operators import rules as rule_ops
from fillgauge.operators import schedule, worklist as wl
from fillgauge.operators.rules import PROTOCOL, TD_STATUS0, TD_STATUS1, TRIAL
from fillgauge.operators.sites import site_report
from fillgauge.plans import runs
from fillgauge.plans.scored import score_all
from fillgauge.operators.scoring import score_decimal
from fillgauge.plans.workspace import exists, job_dir, numbered_folders
from fillgauge.sources.tables import read_responses, read_scores, read_table

DEFAULT_RUN_TS = datetime(2024, 1, 16, 5, 0, 0, tzinfo=timezone.utc)
DEFAULT_BACKFILL_YEAR = 2022


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _responses(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The response tables with no more of each document than its own key."""
    return {t: read_responses(spark, base, t, ["tptIdKey"])
            for t in ("td_responses", "protocol_responses", "trial_responses")}


def _naive_utc(ts: datetime) -> datetime:
    """``ts`` as an aware UTC instant; a naive value is taken to be UTC."""
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


# --------------------------------------------------------------- work list

def changes_in_window(spark, base, start: datetime | None = None, end: datetime | None = None):
    s, e = wl.window_bounds(DEFAULT_RUN_TS)
    return wl.changes_in_window(_t(spark, base, "change_log"), start or s, end or e)


def distinct_changes(spark, base):
    return wl.distinct_changes(_t(spark, base, "change_log"))


def latest_change_per_key(spark, base):
    return wl.latest_change_per_key(_t(spark, base, "change_log"))


def decode_registry(spark, base):
    return wl.decode_registry(_t(spark, base, "field_testing"), _t(spark, base, "master_code"))


def _whole_log_worklist(spark, base) -> DataFrame:
    return wl.enrich_worklist(wl.latest_change_per_key(_t(spark, base, "change_log")),
                              _t(spark, base, "field_testing"), _t(spark, base, "master_code"))


def enrich_worklist(spark, base):
    return _whole_log_worklist(spark, base)


def route_documents(spark, base):
    return wl.route_documents(_whole_log_worklist(spark, base)) \
        .select("tpt_id_key", "doc_type", "route")


def restrict_to_keys(spark, base, keys: list[str] | None = None):
    reg = _t(spark, base, "field_testing")
    ks = _t(spark, base, "backfill_keys") if keys is None else \
        spark.createDataFrame([(k,) for k in keys], "tpt_id_key string")
    return wl.restrict_to_keys(reg, ks)


def ordered_worklist(spark, base):
    return wl.ordered_worklist(_whole_log_worklist(spark, base))


def sample_changes(spark, base, n: int = 10):
    return wl.sample_changes(_t(spark, base, "change_log"), n)


def expand_rules(spark, base):
    return wl.expand_rules(wl.route_documents(_whole_log_worklist(spark, base)))


def attach_documents(spark, base):
    return _with_documents(spark, base, wl.route_documents(_whole_log_worklist(spark, base)))


def _with_documents(spark, base, routed):
    """Each scoring task of a routed work list and whether its document is there."""
    tasks = wl.expand_rules(routed)
    resp = _responses(spark, base)
    have = None
    for table, rules in rule_ops.RULES_BY_TABLE.items():
        docs = doc_ops.current_documents(resp[table], table).select("tpt_id_key")
        names = F.array(*[F.lit(r.name) for r in rules])
        part = docs.select("tpt_id_key", F.explode(names).alias("rule"))
        have = part if have is None else have.unionByName(part)
    marked = tasks.join(have.withColumn("has_document", F.lit(True)), ["tpt_id_key", "rule"], "left")
    return marked.select("tpt_id_key", "rule",
                         F.coalesce("has_document", F.lit(False)).alias("has_document"))


# --------------------------------------------------------------- documents

def _unwrap_and_store(spark, base, table):
    unwrapped = doc_ops.unwrap_documents(_t(spark, base, table), table)
    path = job_dir(spark, f"current_{table}")
    unwrapped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("tpt_id_key", "fetched_at", "outcome",
                                           "n_documents", "doc_key", "doc_position")


def unwrap_td_documents(spark, base):
    return _unwrap_and_store(spark, base, "td_responses")


def ingest_json_responses(spark, base, out: str | None = None):
    """Archived JSON bodies as typed current documents, one table per document type.

    Documents go to ``out/<response table>``, bodies that can't be read to
    ``out/quarantine``.  Returns every key's latest response without the document.
    """
    out = out or job_dir(spark, "json_responses")
    responses = _t(spark, base, "json_responses")
    json_ops.unreadable_responses(responses).write.mode("overwrite").parquet(f"{out}/quarantine")
    latest = json_ops.latest_bodies(responses)
    parts = []
    for doc_type, table in own_rules.TABLES.items():
        typed = json_ops.typed_documents(latest, doc_type)
        typed.write.mode("overwrite").parquet(f"{out}/{table}")
        parts.append(spark.read.schema(typed.schema).parquet(f"{out}/{table}").drop("doc"))
    return functools.reduce(DataFrame.unionByName, parts)


def response_member_inventory(spark, base):
    """Every member that archived JSON responses carry, and whether the schema and the rules know it."""
    return response_members.member_inventory(_t(spark, base, "json_responses"), _t(spark, base, "attribute_mappings"))


def document_field_changes(spark, base):
    """Which fields changed from one fetched snapshot of a document to the next."""
    return functools.reduce(DataFrame.unionByName, (
        field_values.field_changes(_t(spark, base, table), table) for table in doc_ops.SOURCE_NAMES))


def value_spellings(spark, base):
    """Values that current documents spell in several ways, which exact comparisons would miss."""
    return functools.reduce(DataFrame.unionByName, (
        field_values.value_spellings(doc_ops.current_documents(_t(spark, base, table), table), table) for table in doc_ops.SOURCE_NAMES))


def unwrap_protocol_documents(spark, base):
    return _unwrap_and_store(spark, base, "protocol_responses")


def unwrap_trial_documents(spark, base):
    return _unwrap_and_store(spark, base, "trial_responses")


def response_payload_check(spark, base):
    parts = [doc_ops.payload_check(df, t) for t, df in _responses(spark, base).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def document_key_mismatch(spark, base):
    parts = [doc_ops.key_mismatch(doc_ops.unwrap_documents(df, t), t)
             for t, df in _responses(spark, base).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _current(spark, base, rule):
    """Current documents with the fields of the rule's view."""
    responses = read_responses(spark, base, rule.table, rule.view_fields())
    return doc_ops.current_documents(responses, rule.table)


def project_td_status0(spark, base):
    return doc_ops.project_view_columns(_current(spark, base, TD_STATUS0), TD_STATUS0)


def project_td_status1(spark, base):
    return doc_ops.project_path_rows(_current(spark, base, TD_STATUS1), TD_STATUS1)


def project_protocol(spark, base):
    return doc_ops.project_path_rows(_current(spark, base, PROTOCOL), PROTOCOL)


def project_trial(spark, base):
    return doc_ops.project_path_rows(_current(spark, base, TRIAL), TRIAL)


# ------------------------------------------------------------------- rules

def load_attribute_mappings(spark, base):
    return rule_ops.load_attribute_mappings(_t(spark, base, "attribute_mappings")).drop("in_view")


def mapping_coverage(spark, base):
    return rule_ops.mapping_coverage(_t(spark, base, "attribute_mappings"))


def label_weight_mismatch(spark, base):
    return rule_ops.label_weight_mismatch(_t(spark, base, "attribute_mappings"),
                                          _t(spark, base, "rule_weights"))


def validate_rule_weights(spark, base):
    return rule_ops.validate_rule_weights(_t(spark, base, "rule_weights"))


def rule_weight_totals(spark, base):
    return rule_ops.rule_weight_totals(_t(spark, base, "rule_weights"))


def rule_context(spark, base):
    return rule_ops.rule_context(_t(spark, base, "field_testing"), _t(spark, base, "rule_weights"))


# ----------------------------------------------------------------- scoring

def _score_all(spark, base, want, rules=None, only=None, **more):
    """Scores of all current documents, or of those whose keys ``only`` holds."""
    def read(table, fields):
        responses = read_responses(spark, base, table, fields)
        return responses if only is None else wl.restrict_to_keys(responses, only)
    return score_all(read, _t(spark, base, "attribute_mappings"), _t(spark, base, "rule_weights"), want, rules, **more)


def field_presence(spark, base):
    s = _score_all(spark, base, ("paths",))
    return s.select("rule", "tpt_id_key", F.inline("res.paths")) \
        .select("rule", "tpt_id_key", "path", "label", "n_slots", "n_filled")


def container_gaps(spark, base):
    s = _score_all(spark, base, ("gaps",))
    g = s.select("rule", "tpt_id_key", F.inline("res.gaps"))
    kinds = F.array(F.struct(F.lit("null").alias("gap"), F.col("n_null").alias("n")),
                    F.struct(F.lit("empty").alias("gap"), F.col("n_empty").alias("n")))
    return g.select("rule", "tpt_id_key", "path", "label", F.inline(kinds)) \
        .where(F.col("n") >= 1).select("rule", "tpt_id_key", "path", "gap", "label", "n")


def label_presence(spark, base):
    s = _score_all(spark, base, ("labels",))
    return s.select("rule", "tpt_id_key", F.inline("res.labels"))


def _weighted(spark, base):
    return _score_all(spark, base, ("weighted",)).select(
        "rule", "tpt_id_key", F.inline("res.weighted"))


def attach_weights(spark, base):
    return _weighted(spark, base).select("rule", "tpt_id_key", "label", "filled", "weight",
                                         "exception", "section")


def apply_exceptions(spark, base):
    return _weighted(spark, base).select("rule", "tpt_id_key", "label", "filled", "weight",
                                         "exception", "section", "waived", "effective_weight")


def completeness_score(spark, base):
    s = _score_all(spark, base, ("earned", "possible", "score"))
    return s.select("rule", "tpt_id_key", "res.earned", "res.possible",
                    F.col("res.score").cast("double").alias("score"))


def missing_fields(spark, base):
    s = _score_all(spark, base, ("missing",))
    return s.select("rule", "tpt_id_key", F.col("res.missing").alias("missing"))


def section_scores(spark, base):
    s = _score_all(spark, base, ("sections",)).select("rule", "tpt_id_key",
                                                      F.inline("res.sections"))
    return s.select("rule", "tpt_id_key", "section", "earned", "possible",
                    F.when(F.col("possible") > 0, score_decimal(F.col("earned"), F.col("possible"))
                           .cast("double")).alias("score"))


def rule_coverage_by_section(spark, base):
    """Per rule, how many documents fill each section that they require, least filled first."""
    required = section_scores(spark, base).where(F.col("possible") > 0)
    share = F.col("complete") / F.col("documents")
    return required.groupBy("rule", "section").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("earned") == F.col("possible"), 1)).alias("complete")) \
        .withColumn("share", share.cast("double")) \
        .withColumn("skip_rank", F.rank().over(Window.partitionBy("rule").orderBy("share")))


def _score_rule(spark, base, rule, only=None):
    s = _score_all(spark, base, ("earned", "possible", "score", "missing"), [rule], only)
    return s.select("tpt_id_key", "res.earned", "res.possible",
                    F.col("res.score").cast("double").alias("score"), "res.missing")


def score_td_status0(spark, base):
    return _score_rule(spark, base, TD_STATUS0)


def score_td_status1(spark, base):
    return _score_rule(spark, base, TD_STATUS1)


def score_protocol(spark, base):
    return _score_rule(spark, base, PROTOCOL)


def score_trial(spark, base):
    return _score_rule(spark, base, TRIAL)


def score_declared_contexts(spark, base):
    """Every current document scored in the weight context that its owner declared."""
    s = _score_all(spark, base, ("earned", "possible", "score", "missing"),
                   declared=_t(spark, base, "declared_contexts"))
    return s.select("rule", "tpt_id_key", "region", "trial", "indication", "res.earned", "res.possible",
                    F.col("res.score").cast("double").alias("score"), "res.missing")


def own_rule_verdicts(spark, base):
    """Which of the rules that callers bring along can be used, and why the others can't."""
    return own_rules.verdicts(_t(spark, base, "own_rules"))


def score_own_rules(spark, base):
    """Every current document scored by each usable rule of its type that callers bring along."""
    facts = functools.reduce(DataFrame.unionByName, (
        own_rules.document_facts(doc_ops.current_documents(_t(spark, base, table), table), doc_type)
        for doc_type, table in own_rules.TABLES.items()))
    return own_rules.score(facts, _t(spark, base, "own_rules"))


def site_scorecard(spark, base):
    """Per rule and site: how complete the documents naming it are, and the label they miss most often."""
    s = _score_all(spark, base, ("score", "missing"), [TD_STATUS0, TD_STATUS1, PROTOCOL], keep=("trialResponsibles",))
    return site_report(s.select("rule", "trialResponsibles", "res.score", "res.missing"))


# ----------------------------------------------------------------- results

def _whole_log_run(spark, base) -> runs.RunOutput:
    """A scoring run over every key of the change log, written once."""
    routed = wl.route_documents(_whole_log_worklist(spark, base))
    return _run(spark, base, routed, DEFAULT_RUN_TS, "whole_log_run")


def collect_rule_results(spark, base):
    out = _whole_log_run(spark, base)
    without_input = F.transform_values("results", lambda k, v: v.dropFields("input"))
    return out.records.select("tpt_id_key", without_input.alias("results"))


def build_result_records(spark, base):
    out = _whole_log_run(spark, base)
    return out.records.select(
        "tpt_id_key", "trial_year", "doc_type", "timestamp",
        F.size("results").alias("n_entries"),
        F.size(F.filter(F.map_values("results"), lambda v: v.isNotNull())).alias("n_scored"))


def audit_no_document(spark, base):
    return attach_documents(spark, base).where(~F.col("has_document")).select("tpt_id_key", "rule")


def run_summary(spark, base):
    return _whole_log_run(spark, base).summary


def restore_offloaded(spark, base):
    return res_ops.restore_offloaded(_t(spark, base, "score_history"))


def latest_results(spark, base, n: int = 3, keys: list[str] | None = None):
    ks = None if keys is None else spark.createDataFrame([(k,) for k in keys], "tpt_id_key string")
    return res_ops.latest_results(read_scores(spark, base), n, ks)


def upsert_current_scores(spark, base, out: str | None = None):
    """Merge the history into the current table in ``out`` and return what it holds.

    Each call writes a new version beside the last, which readers may still use.
    """
    folder = out or job_dir(spark, "current_scores", stable_key=base)
    history = _t(spark, base, "score_history")
    versions = [v for v in numbered_folders(spark, folder, "version")
                if exists(spark, os.path.join(folder, f"version={v}", "_SUCCESS"))]
    last = versions[-1] if versions else 0
    current = spark.read.schema(history.schema).parquet(os.path.join(folder, f"version={last}")) \
        if last else None
    path = os.path.join(folder, f"version={last + 1}")
    res_ops.upsert_current(current, history).drop("instant_ms").write.mode("overwrite").parquet(path)
    return res_ops.current_summary(spark.read.schema(history.schema).parquet(path))


def completeness_trend(spark, base):
    return res_ops.completeness_trend(read_scores(spark, base)).select(
        "tpt_id_key", "rule", "timestamp", "score", "previous_score", "delta")


def score_regressions(spark, base, threshold: float = 5.0):
    return res_ops.score_regressions(read_scores(spark, base), threshold)


def gap_lifetimes(spark, base):
    """How long every missing label stayed missing, and which gaps came back."""
    return history_reports.gap_lifetimes(read_scores(spark, base))


def monthly_score_snapshots(spark, base, out: str | None = None):
    """Publish the scores of all documents as of each month's end in ``out`` and sum them up.

    Each call writes a new version, partitioned by month, which counts once it is
    complete; ``published_snapshots`` reads the latest one.
    """
    folder = out or job_dir(spark, "monthly_scores", stable_key=base)
    snapshots = history_reports.monthly_snapshots(read_scores(spark, base))
    version = max(numbered_folders(spark, folder, "version"), default=0) + 1
    snapshots.repartition("month", "tpt_id_key").write.partitionBy("month").parquet(os.path.join(folder, f"version={version}"))
    return history_reports.snapshot_summary(published_snapshots(spark, folder))


def published_snapshots(spark, folder: str) -> DataFrame:
    """The latest complete version of the monthly snapshots in ``folder``: one row per month, key and rule."""
    complete = [path for v in numbered_folders(spark, folder, "version")
                if exists(spark, os.path.join(path := os.path.join(folder, f"version={v}"), "_SUCCESS"))]
    return spark.read.schema(history_reports.SNAPSHOT_SCHEMA).parquet(complete[-1])


def restate_score_history(spark, base):
    """What every stored record would score under the current rules, from its own stored documents."""
    path = job_dir(spark, "restated_entries")

    def stage(entries: DataFrame) -> DataFrame:
        entries.write.partitionBy("scorer").parquet(path)
        return spark.read.schema(entries.schema).parquet(path)

    return history_reports.restated_scores(
        _t(spark, base, "score_history"), _t(spark, base, "attribute_mappings"), _t(spark, base, "rule_weights"), stage)


def edit_effect(spark, base):
    return res_ops.edit_effect(read_scores(spark, base), _t(spark, base, "change_log"))


def missing_field_frequency(spark, base):
    return res_ops.missing_field_frequency(read_scores(spark, base))


def completeness_by_context(spark, base):
    return res_ops.completeness_by_context(read_scores(spark, base))


def validate_result_history(spark, base):
    return res_ops.validate_result_history(read_scores(spark, base))


def approx_score_quantiles(spark, base, accuracy: int = 10_000):
    e = res_ops.current_entries(read_scores(spark, base))
    s = F.col("v")["score"].cast("double")
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return e.groupBy("rule").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "rule", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_missing_fields(spark, base, min_share: float = 0.05):
    f = res_ops.missing_field_frequency(read_scores(spark, base))
    return f.where(F.col("share") >= min_share).select(
        "rule", "label", F.col("documents").cast("double").alias("approx_documents"))


# ----------------------------------------------------------------- lineage


# ---------------------------------------------------------------- schedule

def replay_windows(spark, base):
    return schedule.replay_windows(_t(spark, base, "change_log"))


def missed_changes(spark, base):
    return schedule.missed_changes(_t(spark, base, "change_log"))


def window_overlap_cost(spark, base):
    return schedule.window_overlap_cost(_t(spark, base, "change_log"))


def scoring_latency(spark, base):
    return schedule.scoring_latency(_t(spark, base, "change_log"))


# ------------------------------------------------------------- change log


# ---------------------------------------------------------------- registry

def registry_year_check(spark, base):
    return reg_ops.registry_year_check(_t(spark, base, "field_testing"))


def duplicate_registry_keys(spark, base):
    return reg_ops.duplicate_registry_keys(_t(spark, base, "field_testing"))


def document_coverage_report(spark, base):
    return reg_ops.document_coverage_report(_t(spark, base, "field_testing"),
                                            _responses(spark, base))


# ------------------------------------------------------------ whole runs

# Each run takes ``out``, the folder of its results, audits and counts.  With the same
# folder a rerun replaces its own run there; without one, each call has a new folder.

def _run(spark, base, routed, run_ts, job, out=None):
    inputs = runs.Inputs.from_folder(spark, base)
    return runs.run_worklist(routed, inputs, _naive_utc(run_ts), out or job_dir(spark, job))


def _incremental(spark, base, run_ts, out):
    inputs = runs.Inputs.from_folder(spark, base)
    routed = runs.incremental_worklist(inputs, _naive_utc(run_ts))
    return _run(spark, base, routed, run_ts, "incremental_run", out)


def incremental_completeness_run(spark, base, run_ts: datetime = DEFAULT_RUN_TS,
                                 out: str | None = None):
    return _incremental(spark, base, run_ts, out).entries


def registry_backfill(spark, base, year: int = DEFAULT_BACKFILL_YEAR,
                      run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None):
    """Score every registered document once; counts per route lie beside the records."""
    out = out or job_dir(spark, "registry_backfill")
    inputs = runs.Inputs.from_folder(spark, base)
    routed = runs.backfill_worklist(inputs, inputs.registry.select("tpt_id_key"), year)
    run = _run(spark, base, routed, run_ts, "registry_backfill", out)
    runs.route_report(run).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out, "routes", f"run_id={run.run_id}"))
    return run.entries


def single_key_rescore(spark, base, keys: list[str] | None = None,
                       year: int = DEFAULT_BACKFILL_YEAR):
    inputs = runs.Inputs.from_folder(spark, base)
    if keys is None:
        ks = inputs.registry.select("tpt_id_key").distinct().orderBy("tpt_id_key").limit(10)
    else:
        ks = spark.createDataFrame([(k,) for k in keys], "tpt_id_key string")
    routed = runs.backfill_worklist(inputs, ks, year)
    return runs.scored_entries(routed, inputs)


def sample_changes_run(spark, base, n: int = 10):
    inputs = runs.Inputs.from_folder(spark, base)
    sample = wl.sample_changes(inputs.changes, n)
    routed = wl.worklist_from_changes(sample, inputs.registry, inputs.codes)
    return runs.scored_entries(routed, inputs)


def audit_log_export(spark, base, run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None):
    return _incremental(spark, base, run_ts, out).audit


def write_result_records(spark, base, run_ts: datetime = DEFAULT_RUN_TS, out: str | None = None):
    return _incremental(spark, base, run_ts, out).records
