"""Rules, contexts, sites and assessment plans on small rows with results written out by hand.

All documents, rules and site names are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from conftest import data_dir
from fillgauge.operators import own_rules, rules, schedule, sites
from fillgauge.plans import queries as jobs
from fillgauge.sources.schemas import SCHEMAS, TD_DOCUMENT_TYPE, struct
from test_scoring_semantics import full_td

RULE = "rule string, doc_type string, version string, status int, mapping string, weights string"
CONTEXTS = ["TBD,R,H", "TBD,A,H"]


def weights(*labels: str, contexts=CONTEXTS) -> str:
    """CSV of labels, each given as field,status | weight,exception,section."""
    rows = ["Field,Status,Region,Trial,Indication,Weight,Exception,Section"]
    for label in labels:
        head, tail = label.split("|")
        rows += [f"{head},{context},{tail}" for context in contexts]
    return "\n".join(rows) + "\n"


def mapping(**labels: str) -> str:
    return json.dumps({f"trialDescriptions.{path.replace('__', '.')}": label for path, label in labels.items()})


GOOD = ("Own", "TD", "v1", 1,
        mapping(siteType="Site, type", gepCode='The "code"', crops="Crop", crops__name="Crop", targets__name="Target", nowhere="Lost"),
        weights('"Site, type",1|3,,a', '"The ""code""",1|2,,a', "Crop,1|5,,b", "Target,1|7,EFFICACY,b", "Lost,1|9,,b", "Crop,0|50,,b"))


def documents(spark, *docs: tuple[str, dict]):
    return spark.createDataFrame([{"tpt_id_key": key, "doc": doc} for key, doc in docs],
                                 struct(("tpt_id_key", SCHEMAS["change_log"]["tpt_id_key"].dataType), ("doc", TD_DOCUMENT_TYPE)))


def test_own_rule_scores(spark, monkeypatch):
    lacking = full_td() | {"gepCode": " \t", "crops": [{"name": "wheat"}, {"name": None}], "keywords": ["other"]}
    facts = own_rules.document_facts(documents(
        spark, ("HA22000001ADR", full_td()), ("HR22000001ADR", lacking), ("HP22000001ADR", full_td())), "TD")
    own = spark.createDataFrame([GOOD], RULE)
    want = {
        "HA22000001ADR": ("Own", "v1", 10, 10, 100.0, []),  # the keyword "efficacy" waives Target
        "HR22000001ADR": ("Own", "v1", 10, 17, 58.8235, ["Crop", 'The "code"']),
        "HP22000001ADR": ("Own", "v1", None, None, None, None),  # no weights for local trials
    }
    for limit in (own_rules.BROADCAST_TEXT_BYTES, 0):  # beyond the limit, documents and rules are shuffled
        monkeypatch.setattr(own_rules, "BROADCAST_TEXT_BYTES", limit)
        got = own_rules.score(facts, own).collect()
        assert len(got) == 3
        assert {r.tpt_id_key: (r.rule, r.version, r.earned, r.possible, r.score, r.missing) for r in got} == want


def test_rejected_rules_say_why(spark):
    rule = lambda name, **other: tuple((dict(zip(("rule", "doc_type", "version", "status", "mapping", "weights"), GOOD)) | {"rule": name} | other).values())
    own = spark.createDataFrame([
        rule("fine"), rule("cut", mapping=GOOD[4][:-9]), rule("list", mapping="[1]"), rule("two", mapping=GOOD[4] * 2), rule("type", doc_type="td"),
        rule("twice", weights=GOOD[5] + "Crop,1,TBD,R,H,5,,b\n"), rule("gap", weights=GOOD[5].rsplit("\n", 2)[0]),
        rule("text", weights=GOOD[5].replace(",9,", ",nine,")), rule("none", weights=weights()), rule("header", weights=GOOD[5][6:]),
    ], RULE)
    assert {r.rule: r.reason for r in own_rules.verdicts(own).collect()} == {
        "fine": None, "cut": "mapping is not a JSON object", "list": "mapping is not a JSON object", "two": "mapping is not a JSON object",
        "type": "unknown document type", "twice": "1 weights repeated", "gap": "1 weights missing", "text": "2 weights unusable",
        "none": "weights have no rows", "header": "weights lack the expected header",
    }


def test_shared_rule_as_own_rule_scores_alike(spark):
    """The built-in protocol rule, written as a caller's files, gives the built-in scores."""
    base = data_dir("sf0.001")
    mapped = {r.path: r.label for r in jobs.load_attribute_mappings(spark, base).where("rule = 'ProtocolCompleteness'").collect()}
    rows = jobs._t(spark, base, "rule_weights").where("version = 'completeness_Protocol_V1_0_0'").collect()
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    lines = [",".join(quoted(r[c]) for c in ("field", "status", "region", "trial", "indication", "weight", "exception", "section")) for r in rows]
    own = spark.createDataFrame([("P", "Protocol", "v", 1, json.dumps(mapped), own_rules.WEIGHTS_HEADER + "\n" + "\n".join(lines))], RULE)
    docs = jobs.doc_ops.current_documents(jobs._t(spark, base, "protocol_responses"), "protocol_responses")
    figures = ("tpt_id_key", "earned", "possible", "score", "missing")
    got = own_rules.score(own_rules.document_facts(docs, "Protocol"), own).select(*figures).collect()
    assert len(got) > 5 and sorted(map(tuple, got), key=str) == sorted(map(tuple, jobs.score_protocol(spark, base).select(*figures).collect()), key=str)


def test_declared_contexts_change_weights_only(spark):
    base = data_dir("sf0.01")
    declared = {r.tpt_id_key: r for r in jobs._t(spark, base, "declared_contexts").collect()}
    plain = {(r.rule, r.tpt_id_key): r for r in jobs._score_all(spark, base, ("earned", "possible", "missing")).collect()}
    rows = jobs.score_declared_contexts(spark, base).collect()
    assert len(rows) == len(plain)
    for r in rows:
        own = declared.get(r.tpt_id_key)
        if own is None:
            assert tuple(plain[r.rule, r.tpt_id_key].res) == (r.earned, r.possible, r.missing)
        else:
            assert all(own[c] in (None, r[c]) for c in ("region", "trial", "indication"))
    assert any(r.indication == "II" and r.score is not None for r in rows)


def test_site_report(spark):
    at = lambda *names: [{"siteName": name} for name in names]
    rows = [
        ("r", at("A", "A", None, "B"), 50.0, ["x", "y"]), ("r", at("A"), 100.0, []), ("r", at("A", "a"), 70.0, ["y", "x"]), ("r", at("B"), None, None),
        ("r", at("　", None), 30.0, ["z"]), ("r", None, 10.0, ["z"]), ("q", [], None, None),
    ]
    got = sites.site_report(spark.createDataFrame(rows, "rule string, trialResponsibles array<struct<siteName: string>>, score double, missing array<string>"))
    assert {(r.rule, r.site): tuple(r)[2:] for r in got.collect()} == {
        ("r", "A"): (3, 3, pytest.approx(220 / 3), 1, "x", 2), ("r", "a"): (1, 1, 70.0, 0, "x", 1), ("r", "B"): (2, 1, 50.0, 0, "x", 1),
        ("r", None): (2, 2, 20.0, 0, "z", 2), ("q", None): (1, 0, None, 0, None, None),
    }


def test_runs_that_see_no_key_have_no_overlap(spark):
    changes = spark.sql("""SELECT * FROM VALUES (NULL, TIMESTAMP '2024-01-01 12:00:00', TIMESTAMP '2024-01-01 12:00:01'),
        ('K', TIMESTAMP '2024-03-01 12:00:00', TIMESTAMP '2024-03-01 12:00:01') AS t(tpt_id_key, create_date, loaded_at)""")
    got = schedule.window_overlap_cost(changes)
    assert {str(r.run_ts)[:10] for r in got.collect()} == {"2024-03-02"}


def test_document_key_is_outside_partial_views(spark):
    rows = [(rule.name, f"{rule.root}.tptIdKey", "Key") for rule in rules.RULES]
    got = rules.mapping_coverage(spark.createDataFrame(rows, "rule string, path string, label string"))
    assert {r.rule: (r.leaves_in_view, r.outside_view) for r in got.collect()} == {
        "TDCompleteness_0": (0, 1), "TDCompleteness_1": (0, 1), "ProtocolCompleteness": (1, 0), "TrialCompleteness": (1, 0)}
