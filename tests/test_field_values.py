"""Field changes, spellings and response members against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fillgauge.operators import field_values, response_members
from fillgauge.operators.documents import SOURCE_NAMES, current_documents
from fillgauge.plans import queries as jobs
from fillgauge.sources.schemas import RESPONSE_ROOTS, SCHEMAS

FOLDERS = ["sf0.01", "odd"]
ROOTS = {"TD": "trialDescriptions", "Protocol": "protocols", "Trial": "fieldtrials"}


def values(value, path=""):
    """(field, value) of every scalar of a document given as a dict."""
    if isinstance(value, dict):
        for name, member in value.items():
            yield from values(member, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for element in value:
            yield from values(element, path)
    elif value is not None and not (isinstance(value, str) and not value.strip()):
        yield path, value


def snapshots(frame, table):
    """First document of every response as a dict, by key and time."""
    out = {}
    for r in frame.select("tpt_id_key", "fetched_at", "data").collect():
        data = r.data.asDict(recursive=True) if r.data else {}
        doc = next((d for d in data.get(RESPONSE_ROOTS[table]) or [] if d is not None), None)
        out[r.tpt_id_key, r.fetched_at] = doc
    return out


def expected_changes(frame, table):
    last, out = {}, {}
    for (key, at), doc in sorted(((k, v) for k, v in snapshots(frame, table).items() if v is not None), key=lambda x: x[0]):
        now = defaultdict(Counter)
        for field, value in values(doc):
            now[field][value] += 1
        if key in last:
            before_at, before = last[key]
            for field in {*before, *now}:
                old, new = before.get(field, Counter()), now.get(field, Counter())
                if old != new:
                    change = "filled" if not old else "emptied" if not new else "changed"
                    out[SOURCE_NAMES[table], key, at, field] = (before_at, change, (old - new).total(), (new - old).total())
        last[key] = at, now
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_fields(spark, folder):
    base, want = data_dir(folder), {}
    for table in SOURCE_NAMES:
        want |= expected_changes(jobs._t(spark, base, table), table)
    rows = jobs.document_field_changes(spark, base).collect()
    assert len(rows) == len(want) > 0
    assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == want


def responses(spark, *documents):
    """Made-up protocol snapshots of one key, an hour apart; a document is a dict, or None for a failed response."""
    rows = [json.dumps({"tpt_id_key": "K", "fetched_at": f"2024-01-01T{n:02}:00:00Z", "data": doc and {"protocols": [None, doc]}}) for n, doc in enumerate(documents)]
    frame = spark.createDataFrame([(r,) for r in rows], "body string")
    return frame.select(F.from_json("body", SCHEMAS["protocol_responses"]).alias("r")).select("r.*")


def test_order_and_blank_text_are_no_change(spark):
    frame = responses(
        spark, {"keywords": ["a", "b", "a"], "crops": [{"name": "x"}, {"name": "y"}], "gepCode": " "},
        {"keywords": ["b", "a", "a"], "crops": [{"name": "y"}, None, {"name": "x"}]}, None,
        {"keywords": ["a", "c"], "crops": [], "siteType": "s", "numberOfReplicates": 3})
    got = {(r.fetched_at.hour, r.previous_fetched_at.hour, r.field): (r.change, r.removed, r.added) for r in field_values.field_changes(frame.unionByName(frame), "protocol_responses").collect()}
    assert got == {(3, 1, "keywords"): ("changed", 2, 1), (3, 1, "crops.name"): ("emptied", 2, 0),
                   (3, 1, "siteType"): ("filled", 0, 1), (3, 1, "numberOfReplicates"): ("filled", 0, 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_spellings(spark, folder):
    base, want = data_dir(folder), {}
    for table, source in SOURCE_NAMES.items():
        held = defaultdict(lambda: defaultdict(set))
        for r in current_documents(jobs._t(spark, base, table), table).collect():
            for field, value in values(r.doc.asDict(recursive=True)):
                if isinstance(value, str):
                    held[source, field, " ".join(value.split()).lower()][value].add(r.tpt_id_key)
        for found, by_text in held.items():
            if len(by_text) > 1:
                usual = min(by_text, key=lambda text: (-len(by_text[text]), text))
                others = set().union(*(keys for text, keys in by_text.items() if text != usual))
                want[found] = (sorted(by_text), len(set().union(*by_text.values())), usual, len(others))
    rows = jobs.value_spellings(spark, base).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want
    assert len(rows) == len(want)


def test_documents_count_once_per_spelling(spark):
    frame = responses(spark, {"keywords": ["Wheat", "Wheat", " wheat", "rye"]}).select("data")
    keys = spark.createDataFrame([("A",), ("B",)], "tpt_id_key string")
    docs = keys.join(frame.select(F.col("data.protocols")[1].alias("doc")), F.lit(True)) \
        .unionByName(responses(spark, {"keywords": ["WHEAT", "Wheat "], "siteType": "wheat"}).select("tpt_id_key", F.col("data.protocols")[1].alias("doc")))
    got = [tuple(r)[1:] for r in field_values.value_spellings(docs, "protocol_responses").collect()]
    assert got == [("keywords", "wheat", [" wheat", "WHEAT", "Wheat", "Wheat "], 3, " wheat", 3)]


def kind(value) -> set[str]:
    if isinstance(value, list):
        return {"array"}.union(*map(kind, value))
    names = {dict: "object", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    return {names[type(value)]}


def members(value, path=""):
    if isinstance(value, list):
        for element in value:
            yield from members(element, path)
    elif isinstance(value, dict):
        for name, member in value.items():
            below = f"{path}.{name}" if path else name
            yield below, kind(member)
            yield from members(member, below)


def expected_members(rows):
    out = {}
    for doc_type, at, body in {(r.doc_type, r.fetched_at, r.tpt_id_key): (r.doc_type, r.fetched_at, r.body) for r in rows}.values():
        try:
            docs = json.loads(body)["data"][ROOTS[doc_type]]
        except (ValueError, TypeError, KeyError):
            continue
        for doc in docs or []:
            found = defaultdict(set)
            for path, kinds in members(doc):
                found[path] |= kinds
            for path, kinds in found.items():
                n, before, first, last = out.get((doc_type, path), (0, set(), at, at))
                out[doc_type, path] = (n + 1, before | kinds, min(first, at), max(last, at))
    return {k: (n, sorted(kinds), first, last) for k, (n, kinds, first, last) in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_members_of_the_archive(spark, folder):
    base = data_dir(folder)
    rows = jobs.response_member_inventory(spark, base).collect()
    want = expected_members(jobs._t(spark, base, "json_responses").collect())
    assert {(r.doc_type, r.path): (r.documents, r.kinds, r.first_seen, r.last_seen) for r in rows} == want
    assert len(rows) == len(want) > 0
    mapped = {r.path for r in jobs._t(spark, base, "attribute_mappings").collect()}
    assert all(r.mapped == (f"{ROOTS[r.doc_type]}.{r.path}" in mapped) for r in rows)


def test_odd_members(spark):
    # Made-up bodies: unknown, nested, escaped and repeated members, other shapes, and text that isn't JSON.
    whole = r'{"data": {"protocols": [null, 3, {"crops": [[{"name": null}], {"name": "x"}], "Crops": NAN}, {"crops": 1e400, "\ud800": true}]}}'
    bodies = [whole.replace("NAN", "{}"), whole, whole[:-1], '{"data": {"protocols": {}}}', '{"data": []}', "[]", "", None]
    rows = [(f"K{k}", datetime(2024, 1, 1 + k), "Protocol", body) for k, body in enumerate(bodies)] + [("L", None, "Protocol", bodies[0]), ("M", datetime(2020, 1, 1), None, bodies[0])]
    mappings = spark.createDataFrame([("r", "protocols.crops.name", "l"), ("s", "protocols.crops.name", "m")], SCHEMAS["attribute_mappings"])
    found = response_members.member_inventory(spark.createDataFrame(rows + rows[:1], SCHEMAS["json_responses"]), mappings)
    got = {r.path: (r.documents, r.kinds, r.known, r.mapped) for r in found.collect()}
    assert got == {"crops": (4, ["array", "number", "object"], True, False), "crops.name": (2, ["null", "string"], True, True),
                   "Crops": (2, ["object"], False, False), "?": (2, ["boolean"], False, False)}
    assert {r.first_seen for r in found.collect()} == {datetime(2024, 1, 1)}
