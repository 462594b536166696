"""JSON bodies against Python's own parser, and tables that batches merge into."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from conftest import data_dir
from fillgauge.operators import json_responses
from fillgauge.plans import queries as jobs
from fillgauge.sources.schemas import DOCUMENT_TYPES, RESPONSE_ROOTS, SCHEMAS

TABLES = {"TD": "td_responses", "Protocol": "protocol_responses", "Trial": "trial_responses"}


def n_values(value, dtype) -> int:
    kind = dtype.typeName()
    if value is None:
        return 0
    if kind == "struct":
        return sum(n_values(value.get(f.name), f.dataType) for f in dtype.fields)
    return sum(n_values(v, dtype.elementType) for v in value) if kind == "array" else 1


def reading(doc_type, body):
    """Outcome, position and number of values by Python's parser."""
    if body is None:
        return "failed", None, None
    try:
        data = json.loads(body)
    except ValueError:
        return "unreadable", None, None
    if not isinstance(data, dict) or not isinstance(data.get("data"), dict):
        return "failed", None, None
    docs = data["data"].get(RESPONSE_ROOTS[TABLES[doc_type]]) or []
    at = next((k for k, doc in enumerate(docs) if doc is not None), None)
    return ("empty", None, None) if at is None else ("document", at + 1, n_values(docs[at], DOCUMENT_TYPES[TABLES[doc_type]]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bodies_of_the_archive(spark, scratch_dir, folder):
    base = data_dir(folder)
    got = {r.tpt_id_key: tuple(r)[1:] for r in jobs.ingest_json_responses(spark, base, scratch_dir).collect()}
    rows = jobs._t(spark, base, "json_responses").collect()
    latest = {r.tpt_id_key: r for r in sorted(rows, key=lambda r: r.fetched_at)}
    assert got == {key: (r.doc_type, r.fetched_at, *reading(r.doc_type, r.body)) for key, r in latest.items()}
    kept = {(r.tpt_id_key, r.body) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    assert kept == {(r.tpt_id_key, r.body) for r in rows if reading(r.doc_type, r.body)[0] == "unreadable"}
    stored = spark.read.parquet(f"{scratch_dir}/td_responses").where("outcome = 'document'")
    assert stored.schema["doc"].dataType == DOCUMENT_TYPES["td_responses"]
    assert stored.where("doc is null").count() == 0 < stored.count()


def test_odd_bodies(spark):
    # Made-up bodies: cut off, followed by other text, of the wrong shape, or with unknown members.
    doc = '{"tptIdKey": "X", "siteType": " ", "keywords": ["a", null, ""], "crops": [{"name": null}, null], "other": {"a": 1}}'
    whole = f'{{"data": {{"protocols": [null, {doc}, {{}}]}}}}'
    bodies = [whole, whole[:-1], whole + "x", whole + whole, "", " ", "[]", "3", "null", '{"data": []}', '{"data": {}}', '{"data": {"protocols": null}}',
              '{"data": {"protocols": [null]}}', '{"data": {"trialDescriptions": [{}]}}', '{"data": null}', f" \n{whole}\t", whole.replace("X", "\\u00e9"), "<html>", None]
    rows = [(f"K{k:02}", datetime(2024, 1, 1), "Protocol", body) for k, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, SCHEMAS["json_responses"])
    got = {r.tpt_id_key: (r.outcome, r.doc_position, r.n_values) for r in json_responses.typed_documents(frame, "Protocol").collect()}
    assert got == {key: reading("Protocol", body) for key, _, _, body in rows}
    assert got["K00"] == ("document", 2, 4)
