"""Gaps, month ends and restated scores against plain Python, and against the scorer itself."""

from __future__ import annotations

import json
import zlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fillgauge.operators import history_reports
from fillgauge.plans import queries as jobs
from fillgauge.sources.schemas import SCHEMAS
from reference import assert_same, duck

CASES = [(jobs.gap_lifetimes, history_reports.GAP_LIFETIMES_SQL), (jobs.monthly_score_snapshots, history_reports.MONTHLY_SCORE_SNAPSHOTS_SQL)]


def entry(missing=(), score="50.0000", text=None):
    return {"version": "v", "earned": 1, "possible": 2, "score": score and Decimal(score), "missing_fields": None if missing is None else list(missing), "input": text}


def history(spark, *rows):
    return spark.createDataFrame([(key, None, at, "TD", run, results, blob) for key, at, run, results, blob in rows], SCHEMAS["score_history"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_gaps_open_close_and_return(spark):
    at = lambda s: f"2024-01-01T00:00:0{s}Z"
    listed = [("1", ["a", "a", None]), ("2", ["a", "b"]), ("3", None), ("4.5", ["b"]), ("5", []), ("6", ["a"])]
    rows = [("K", at(s), "r", {"R": entry(missing)}, None) for s, missing in listed]
    rows += [rows[0], ("K", at("4"), "r", {"R": None, "other": entry(["a"])}, None)]
    got = {(r.rule, r.label, r.occurrence): (r.opened, r.closed, r.records, r.open_ms) for r in history_reports.gap_lifetimes(history(spark, *rows)).collect()}
    assert got == {
        ("R", "a", 1): (at("1"), at("4.5"), 2, 3005), ("R", "a", 2): (at("6"), None, 1, None),
        ("R", "b", 1): (at("2"), at("5"), 2, 3000), ("other", "a", 1): (at("4"), None, 1, None)}


def test_a_record_stands_until_the_next_replaces_it_whole(spark):
    rows = [("A", "2024-01-31T23:59:59.1000Z", "r", {"R": entry([])}, None),  # 1000 ms: already February
            ("A", "2024-04-02T00:00:00.000Z", "r", {"S": entry(["x"], "10.0000")}, None),
            ("B", "2024-01-05T00:00:00.000Z", "r", {"R": entry(None, None), "S": None}, None), ("C", "no time", "r", {"R": entry()}, None)]
    snapshots = history_reports.monthly_snapshots(history(spark, *rows, rows[0]))
    got = {(r.month, r.rule): tuple(r)[2:] for r in history_reports.snapshot_summary(snapshots).collect()}
    month = lambda m: date(2024, m, 1)
    assert got == {
        (month(1), "R"): (1, 1, 0, None, 0), (month(1), "S"): (1, 1, 0, None, 0),
        (month(2), "R"): (2, 1, 1, 50.0, 1), (month(2), "S"): (1, 0, 0, None, 0),
        (month(3), "R"): (2, 0, 1, 50.0, 1), (month(3), "S"): (1, 0, 0, None, 0),
        (month(4), "R"): (1, 0, 0, None, 0), (month(4), "S"): (2, 1, 1, 10.0, 0)}


def test_readers_see_only_complete_snapshots(spark, scratch_dir):
    base = data_dir("sf0.001")
    first = sorted(jobs.monthly_score_snapshots(spark, base, scratch_dir).collect())
    rows = jobs.published_snapshots(spark, scratch_dir).count()
    # A run that stopped while it wrote leaves files without the mark of a complete version.
    jobs.published_snapshots(spark, scratch_dir).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{scratch_dir}/version=2")
    assert jobs.published_snapshots(spark, scratch_dir).count() == rows
    assert sorted(jobs.monthly_score_snapshots(spark, base, scratch_dir).collect()) == first
    assert jobs.published_snapshots(spark, scratch_dir).count() == rows


def test_current_documents_are_restated_as_they_are_scored(spark, scratch_dir):
    """Stores today's documents as a history, inline and offloaded: both get today's scores."""
    base = data_dir("sf0.001")
    docs = jobs._current(spark, base, jobs.PROTOCOL).limit(40).select("tpt_id_key", F.to_json("doc").alias("text")).collect()
    name = jobs.PROTOCOL.name
    inline = [(r.tpt_id_key, "2024-01-01T00:00:00.000Z", "r", {name: entry(text=r.text)}, None) for r in docs]
    packed = [(key, "2024-01-02T00:00:00.000Z", run, {name: entry(text="")}, bytearray(zlib.compress(json.dumps({name: results[name]["input"]}).encode())))
              for key, _, run, results, _ in inline]
    odd = [("X1", "t", "r", {"Unknown": entry(text="{}"), name: entry(text="[]")}, None), ("X2", "t", "r", {name: entry(text=None)}, None),
           ("", "t", "r", {name: entry(text="{}")}, None), ("X3", "t", "r", {name: None}, None)]
    stage = lambda df: (df.write.partitionBy("scorer").parquet(f"{scratch_dir}/entries"), spark.read.schema(df.schema).parquet(f"{scratch_dir}/entries"))[1]
    got = history_reports.restated_scores(history(spark, *inline, *packed, *odd, inline[0]), jobs._t(spark, base, "attribute_mappings"),
                                          jobs._t(spark, base, "rule_weights"), stage).collect()
    want = {r.tpt_id_key: r for r in jobs.score_protocol(spark, base).collect()}
    stored = [r for r in got if r.timestamp != "t"]
    assert len(stored) == 2 * len(docs) > 0
    for r in stored:
        now = want[r.tpt_id_key]
        assert (r.earned, r.possible, r.score and float(r.score), r.missing) == (now.earned, now.possible, now.score, now.missing)
        assert r.outcome == ("unscored" if now.score is None else "restated")
        assert r.delta == (None if now.score is None else r.score - 50)
    assert {(r.tpt_id_key, r.rule): r.outcome for r in got if r.timestamp == "t"} == {
        ("X1", "Unknown"): "unknown_rule", ("X1", name): "no_input", ("X2", name): "no_input", ("", name): "unscored"}
