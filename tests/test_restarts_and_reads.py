"""Jobs that go on after a stop, results that stay readable, and what scans and shuffles move."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fillgauge.operators import results
from fillgauge.plans import queries as jobs
from fillgauge.plans import runs
from fillgauge.sources.tables import read_table
from reference import assert_same, duck

BASE = data_dir("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def history_row(key, timestamp, run_id="r"):
    return (key, 2022, timestamp, "TD", run_id, {}, None)


def test_current_table_takes_upserts_and_keeps_earlier_versions(spark, scratch_dir):
    schema = read_table(spark, BASE, "score_history").schema
    old, new, out = (os.path.join(scratch_dir, n) for n in ("old", "new", "current"))
    write = lambda folder, *rows: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/score_history.parquet")
    write(old, history_row("A", "2023-01-01T00:00:00.9Z"), history_row("B", "2023-01-01T00:00:00.5Z"))
    write(new, history_row("A", "2023-01-01T00:00:00.10Z"), history_row("B", "2022-01-01T00:00:00.5Z"),
          history_row("C", "2022-01-01T00:00:00.5Z"))
    times = lambda df: {r.tpt_id_key: r.timestamp for r in df.collect()}
    before = jobs.upsert_current_scores(spark, old, out)
    want = {"A": "2023-01-01T00:00:00.10Z", "B": "2023-01-01T00:00:00.5Z", "C": "2022-01-01T00:00:00.5Z"}
    assert times(jobs.upsert_current_scores(spark, new, out)) == want
    assert times(jobs.upsert_current_scores(spark, old, out)) == want
    assert before.count() == 2


def test_runs_refuse_broken_weights_but_audits_of_documents_need_none(spark):
    inputs = runs.Inputs.from_folder(spark, BASE)
    inputs.weights = inputs.weights.where(F.col("region") != "LOCAL").unionByName(inputs.weights)
    routed = runs.backfill_worklist(inputs, inputs.registry.limit(5), 2022)
    with pytest.raises(ValueError, match="weights"):
        runs.scored_entries(routed, inputs)
    assert "weight" not in plan_of(jobs.audit_no_document(spark, BASE))


def test_scans_and_shuffles_leave_out_what_a_job_does_not_use(spark):
    assert "treatments" not in plan_of(jobs.score_td_status0(spark, BASE))
    assert "treatments" not in plan_of(jobs.response_payload_check(spark, BASE))
    for job in (jobs.latest_results, jobs.completeness_trend, jobs.missing_field_frequency):
        assert "input:" not in plan_of(job(spark, BASE))


def test_edits_between_records(spark):
    assert_same(jobs.edit_effect(spark, BASE), duck(BASE), results.EDIT_EFFECT_SQL)


def test_sections_that_teams_skip(spark):
    sections = [r for r in jobs.section_scores(spark, BASE).collect() if r.possible > 0]
    for row in jobs.rule_coverage_by_section(spark, BASE).collect():
        mine = [r for r in sections if (r.rule, r.section) == (row.rule, row.section)]
        assert row.documents == len(mine)
        assert row.complete == sum(r.earned == r.possible for r in mine)


def test_registry_backfill_counts_add_up(spark, scratch_dir):
    entries = jobs.registry_backfill(spark, BASE, out=scratch_dir)
    per_rules = {(r.doc_type, r.n) for r in entries.groupBy("tpt_id_key", "doc_type")
                 .agg(F.count("*").alias("n")).collect()}
    assert {n for kind, n in per_rules if kind == "TD"} == {2}
    assert {n for kind, n in per_rules if kind != "TD"} == {1}
    assert [r.trial_year for r in entries.select("trial_year").distinct().collect()] == [2022]
    routes = spark.read.parquet(os.path.join(scratch_dir, "routes"))
    assert routes.agg(F.sum("entries")).first()[0] == entries.count()
