"""What jobs shuffle, sort and hold at once, which decides how large their tables may grow."""

from __future__ import annotations

import re
import zlib
from datetime import datetime

import pandas as pd
from fillgauge.operators import documents, field_values
from fillgauge.operators.rules import TD_STATUS0, TD_STATUS1
from fillgauge.operators.scoring import score_documents
from fillgauge.plans import runs
from fillgauge.sources.schemas import SCHEMAS

NOON = datetime(2024, 1, 1, 12)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def shuffles(df) -> list[str]:
    """What each shuffle of the plan deals rows out by."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_of(df))


def change_log(spark, *rows):
    return spark.createDataFrame([(k, t, NOON) for k, t in rows], SCHEMAS["change_log"])


def responses(spark, folder):
    """An empty table of fetched trial descriptions, read from files as in a run."""
    spark.createDataFrame([], SCHEMAS["td_responses"]).write.parquet(f"{folder}/td")
    return spark.read.schema(SCHEMAS["td_responses"]).parquet(f"{folder}/td")


def test_spellings_are_counted_without_regrouping_documents(spark):
    schema = SCHEMAS["td_responses"]["data"].dataType["trialDescriptions"].dataType.elementType
    rows = [("A", {"keywords": ["Wheat", "wheat ", "Wheat", " "]}), ("B", {"keywords": ["wheat "]}), ("C", {"keywords": ["Rye", None]})]
    current = spark.createDataFrame(rows, f"tpt_id_key string, doc {schema.simpleString()}")
    found = field_values.value_spellings(current, "td_responses")
    assert [tuple(r) for r in found.collect()] == [("td", "keywords", "wheat", ["Wheat", "wheat "], 2, "wheat ", 1)]
    assert not any("tpt_id_key" in by for by in shuffles(found))


def test_latest_response_is_chosen_without_sorting_before_the_shuffle(spark, scratch_dir):
    latest = documents.latest_responses(responses(spark, scratch_dir))
    assert "WindowGroupLimit" not in plan_of(latest)
    times = spark.createDataFrame([("A", 1), ("A", 2), ("A", 2), ("B", None), ("B", None), ("C", None), ("C", 3)], "tpt_id_key string, fetched_at int")
    assert sorted(map(tuple, documents.latest_responses(times).collect())) == [("A", 2), ("B", None), ("C", 3)]


def test_documents_are_not_shuffled_by_their_weight_context(spark, scratch_dir):
    spark.createDataFrame([], SCHEMAS["rule_weights"]).write.parquet(f"{scratch_dir}/weights")
    weights = spark.read.schema(SCHEMAS["rule_weights"]).parquet(f"{scratch_dir}/weights")
    current = documents.current_documents(responses(spark, scratch_dir), "td_responses")
    scored = score_documents(current, [TD_STATUS0, TD_STATUS1], {}, weights)
    assert "SortMergeJoin" not in plan_of(scored)


def test_staged_documents_carry_their_work_list_columns(spark, scratch_dir):
    routed = spark.createDataFrame([("A", "TD", 2022, "TD")], "tpt_id_key string, doc_type string, trial_year int, route string")
    inputs = runs.Inputs(*[None] * 3, *(spark.createDataFrame([], SCHEMAS[t]) for t in ("td_responses", "protocol_responses", "trial_responses")), None, None)
    staged = runs.stage_current_documents(routed, inputs, scratch_dir)
    assert all({"doc_type", "trial_year", "route"} <= set(docs.columns) for docs in staged.values())
