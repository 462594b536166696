"""Presence, weighting and waiver rules on small hand-built documents.

The documents, mappings and weights below are made up for the tests.
"""

from __future__ import annotations

import copy
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fillgauge.operators import documents, rules, scoring
from fillgauge.sources.schemas import SCHEMAS

KEY = "HA22000001ADR"


def full_td(key: str = KEY) -> dict:
    """A trial description with every field filled."""
    return {
        "tptIdKey": key, "siteType": "field", "plannedNumberOfApplications": 0,
        "numberOfReplicates": 4, "experimentalSeason": "2022", "keywords": ["efficacy"],
        "projectNumbers": ["P1"], "crops": [{"name": "wheat"}], "targets": [{"name": "weed"}],
        "trialResponsibles": [{"siteName": "S1", "internalValue": "INT", "testType": "T",
                               "hasName": True, "plannedNumberOfTrials": 2}],
        "dataDeadline": "2022-10-01", "gepCode": "G", "gepCertification": "http://c",
        "guidelines": ["EPPO"], "plannedNumberOfAssessments": 3, "controlFieldCode": "C",
        "plannedAssessments": [{"partRated": "leaf", "sampleSize": 10.0, "sampleSizeUnit": "plants",
                                "ratingDataType": "pct", "standardEvaluationId": "SE1",
                                "assessmentCode": "A1", "target": {"name": "weed"},
                                "crop": {"name": "wheat"}}],
        "treatments": [{"applications": [{"applicationCode": "A", "applicationTiming": "pre",
                                          "crops": [{"cropStageCode": "BBCH10"}],
                                          "products": [{"equipment": {"method": "spray",
                                                                      "placement": "foliar"}}]}]}],
    }


def responses(spark, docs: list[tuple[str, datetime, object]]):
    rows = [{"tpt_id_key": k, "fetched_at": ts,
             "data": None if d == "failed" else {"trialDescriptions": d}} for k, ts, d in docs]
    return spark.createDataFrame(rows, SCHEMAS["td_responses"])


T0 = datetime(2024, 1, 1, 0, 0, 0)
T1 = datetime(2024, 1, 2, 0, 0, 0)

MAPPING = [
    ("TDCompleteness_0", "trialDescriptions.siteType", "Site"),
    ("TDCompleteness_0", "trialDescriptions.plannedNumberOfApplications", "Apps"),
    ("TDCompleteness_0", "trialDescriptions.keywords", "Keywords"),
    ("TDCompleteness_0", "trialDescriptions.crops", "Crop"),
    ("TDCompleteness_0", "trialDescriptions.crops.name", "Crop"),
    ("TDCompleteness_0", "trialDescriptions.targets.name", "Target"),
    ("TDCompleteness_0", "trialDescriptions.trialResponsibles.siteName", "Site name"),
    ("TDCompleteness_0", "trialDescriptions.trialResponsibles.hasName", "Responsible"),
    ("TDCompleteness_0", "trialDescriptions.trialResponsibles.internalValue", "Responsible"),
    ("TDCompleteness_0", "trialDescriptions.gepCode", "Outside view"),
    ("TDCompleteness_0", "trialDescriptions.irrigations.amount", "Absent"),
    ("TDCompleteness_1", "trialDescriptions.plannedAssessments.target", "Assessment target"),
    ("TDCompleteness_1", "trialDescriptions.plannedAssessments.target.name", "Assessment target"),
    ("TDCompleteness_1", "trialDescriptions.treatments.applications.products.equipment.method",
     "Method"),
]

# (field, weight, exception, section) for status 0 in context (TBD, A, H).
WEIGHTS0 = [
    ("Site", 5, None, "general"), ("Apps", 4, None, "general"), ("Keywords", 5, None, "general"),
    ("Crop", 5, None, "crop"), ("Target", 5, "SAFETYONLY", "target"),
    ("Site name", 5, None, "responsible"), ("Responsible", 4, None, "responsible"),
]
WEIGHTS1 = [("Assessment target", 5, None, "assessments"), ("Method", 0, None, "applications")]


@pytest.fixture
def tables(spark):
    mapping = spark.createDataFrame(MAPPING, SCHEMAS["attribute_mappings"])
    rows = [("completeness_TD_V1_0_0", f, 0, "TBD", "A", "H", w, e, s) for f, w, e, s in WEIGHTS0]
    rows += [("completeness_TD_V1_0_0", f, 1, "TBD", "A", "H", w, e, s) for f, w, e, s in WEIGHTS1]
    weights = spark.createDataFrame(rows, SCHEMAS["rule_weights"])
    return mapping, weights


def score(spark, tables, docs, want=scoring.ALL_FIELDS, rule=rules.TD_STATUS0):
    mapping, weights = tables
    current = documents.current_documents(responses(spark, docs), "td_responses")
    paths = rules.mapped_paths(mapping)
    out = scoring.score_documents(current, [rule], paths, weights, want)
    return {r.tpt_id_key: r[f"r_{rule.name}"] for r in out.collect()}


def presence(result) -> dict[str, tuple[int, int]]:
    return {p.path.split(".", 1)[1]: (p.n_slots, p.n_filled) for p in result.paths}


def test_full_document_scores_100(spark, tables):
    r = score(spark, tables, [(KEY, T0, [full_td()])])[KEY]
    assert (r.earned, r.possible, float(r.score), r.missing) == (33, 33, 100.0, [])
    # Paths outside the view or absent from the schema are skipped.
    assert set(presence(r)) == {"siteType", "plannedNumberOfApplications", "keywords",
                                "crops.name", "targets.name", "trialResponsibles.siteName",
                                "trialResponsibles.hasName", "trialResponsibles.internalValue"}


def test_blank_text_null_lists_and_flags(spark, tables):
    d = full_td()
    d["siteType"] = " \t　"            # only white space
    d["keywords"] = [" ", None]                  # list of blanks is one unfilled slot
    d["crops"] = []                              # empty list: one unfilled slot
    d["targets"] = None                          # NULL list: one unfilled slot
    d["trialResponsibles"] = [
        {"siteName": "S1", "internalValue": "​", "testType": "T", "hasName": False,
         "plannedNumberOfTrials": 1},
        None,
        {"siteName": "\n", "internalValue": "x", "testType": "T", "hasName": True,
         "plannedNumberOfTrials": 1},
    ]
    r = score(spark, tables, [(KEY, T0, [d])])[KEY]
    p = presence(r)
    assert p["siteType"] == (1, 0)
    assert p["plannedNumberOfApplications"] == (1, 1)       # zero is filled
    assert p["keywords"] == (1, 0)
    assert p["crops.name"] == (1, 0)
    assert p["targets.name"] == (1, 0)
    assert p["trialResponsibles.siteName"] == (3, 1)        # NULL element is an unfilled slot
    assert p["trialResponsibles.hasName"] == (3, 1)         # false is unfilled
    assert p["trialResponsibles.internalValue"] == (3, 2)   # zero-width space is not blank
    labels = {lab.label: (lab.n_slots, lab.n_filled, lab.filled) for lab in r.labels}
    assert labels["Responsible"] == (6, 3, False)
    # Target is unfilled but its exception does not apply: still missing.
    assert r.missing == ["Crop", "Keywords", "Responsible", "Site", "Site name", "Target"]
    assert (r.earned, r.possible) == (4, 33)
    assert float(r.score) == 12.1212


def test_exception_waives_only_exact_upper_cased_keyword(spark, tables):
    waived, not_waived = full_td("HA22000002ADR"), full_td("HA22000003ADR")
    waived["keywords"] = ["safetyOnly"]
    waived["targets"] = []
    not_waived["keywords"] = ["SAFETYONLY "]
    not_waived["targets"] = []
    r = score(spark, tables, [("HA22000002ADR", T0, [waived]), ("HA22000003ADR", T0, [not_waived])])
    a, b = r["HA22000002ADR"], r["HA22000003ADR"]
    assert (a.earned, a.possible, a.missing) == (28, 28, [])
    assert [w.waived for w in a.weighted if w.label == "Target"] == [True]
    assert (b.earned, b.possible, b.missing) == (28, 33, ["Target"])
    assert float(b.score) == 84.8485


def test_context_without_weights_is_unscored(spark, tables):
    r = score(spark, tables, [("XA22000001ADR", T0, [full_td("XA22000001ADR")])])["XA22000001ADR"]
    assert (r.earned, r.possible, r.score, r.missing) == (None, None, None, None)
    assert r.weighted == []


def test_nested_lists_and_zero_weight(spark, tables):
    d = full_td()
    d["plannedAssessments"] = [
        {"partRated": "x", "target": None},
        {"partRated": "y", "target": {"name": "  "}},
        {"partRated": "z", "target": {"name": "weed"}},
    ]
    d["treatments"] = [
        {"applications": [
            {"products": [{"equipment": {"method": "spray"}}, {"equipment": None}]},
            {"products": []},
        ]},
        None,
    ]
    r = score(spark, tables, [(KEY, T0, [d])], rule=rules.TD_STATUS1)[KEY]
    p = presence(r)
    assert p["plannedAssessments.target.name"] == (3, 1)
    assert p["treatments.applications.products.equipment.method"] == (4, 1)
    # Method weighs 0: not required, never missing.
    assert (r.earned, r.possible, r.missing) == (0, 5, ["Assessment target"])
    gaps = {(g.path.split(".", 1)[1], g.n_null, g.n_empty) for g in r.gaps}
    assert gaps == {("plannedAssessments.target", 1, 0)}


def test_container_gaps_stop_above_missing_parents(spark, tables):
    d = full_td()
    d["crops"] = None
    d2 = full_td("HA22000004ADR")
    d2["crops"] = []
    r = score(spark, tables, [(KEY, T0, [d]), ("HA22000004ADR", T0, [d2])])
    assert [(g.n_null, g.n_empty) for g in r[KEY].gaps] == [(1, 0)]
    assert [(g.n_null, g.n_empty) for g in r["HA22000004ADR"].gaps] == [(0, 1)]
    d3 = full_td("HA22000005ADR")
    d3["plannedAssessments"] = None
    r3 = score(spark, tables, [("HA22000005ADR", T0, [d3])], rule=rules.TD_STATUS1)
    assert [(g.n_null, g.n_empty) for g in r3["HA22000005ADR"].gaps] == [(0, 0)]


def test_current_document_is_first_non_null_of_latest_fetch(spark):
    rows = [
        ("K1", T0, [full_td("K1")]), ("K1", T1, [None, full_td("k1")]),   # later fetch wins
        ("K2", T1, "failed"), ("K3", T1, []), ("K4", T1, None), ("K5", T1, [None]),
        ("K6", T0, [full_td("K6")]), ("K6", T0, [full_td("K6")]),         # exact repeat
    ]
    u = documents.unwrap_documents(responses(spark, rows), "td_responses")
    got = {r.tpt_id_key: (r.outcome, r.n_documents, r.doc_key, r.doc_position)
           for r in u.collect()}
    assert got == {
        "K1": ("document", 1, "k1", 2), "K2": ("failed", 0, None, None),
        "K3": ("empty", 0, None, None), "K4": ("empty", 0, None, None),
        "K5": ("empty", 0, None, None), "K6": ("document", 1, "K6", 1),
    }
    mismatch = documents.key_mismatch(u, "td_responses").collect()
    assert [(m.tpt_id_key, m.kind) for m in mismatch] == [("K1", "case")]


def test_path_rows_number_list_elements(spark):
    d = full_td()
    d["keywords"] = ["a", None]
    d["treatments"] = [{"applications": [None, {"applicationCode": "B", "applicationTiming": None,
                                               "crops": [], "products": None}]}]
    current = documents.current_documents(responses(spark, [(KEY, T0, [d])]), "td_responses")
    rows = {r.path: (r.state, r.value_text, r.value_number, r.value_flag)
            for r in documents.project_path_rows(current, rules.TD_STATUS1).collect()}
    assert rows["keywords[1]"] == ("value", "a", None, None)
    assert rows["keywords[2]"] == ("null", None, None, None)
    assert rows["plannedNumberOfApplications"] == ("value", None, 0.0, None)
    assert rows["treatments[1].applications[1]"] == ("null", None, None, None)
    assert rows["treatments[1].applications[2].applicationCode"] == ("value", "B", None, None)
    assert rows["treatments[1].applications[2].applicationTiming"] == ("null", None, None, None)
    assert rows["treatments[1].applications[2].crops"] == ("empty", None, None, None)
    assert rows["treatments[1].applications[2].products"] == ("null", None, None, None)
    assert "siteType" not in rows


def test_score_rounding_is_half_up_and_exact(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (1, 3), (5, 7)], "earned bigint, possible bigint")
    got = [float(r.s) for r in df.select(
        scoring.score_decimal(F.col("earned"), F.col("possible")).alias("s")).collect()]
    assert got == [12.5, 66.6667, 33.3333, 71.4286]
