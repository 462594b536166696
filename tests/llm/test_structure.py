"""Repeated lines, repeating stretches and shared beginnings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fillgauge.llm import contraction, lines, periods, prefixes
from fillgauge.llm.words import NOT_SPACE, words_of

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def without_repeats(rows):
    """What each (doc_id, text) keeps when only the least doc_id keeps a line."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    stays = lambda doc, line: doc is None or len(key(line)) < lines.SHORTEST or min(holders[key(line)]) == doc
    return sorted(((doc, "\n".join(x for x in (text or "").split("\n") if stays(doc, x))) for doc, text in rows), key=str)


def test_lines_stay_in_the_first_document(documents, table):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    rows += [
        (-5, "first of all lines\n  FIRST of all Lines\t\nshort\n\nÉcole élémentaire"), (1, "école élémentaire\nÉcole Élémentaire\nÉcole élémentaire"),
        (2001, "First of all lines\n\nshort\n"), (2001, "First of all lines\n\nshort\n"), (2002, "only in this row of 2002\nx"), (2002, "only in this row of 2002"),
        (None, "first of all lines\nnobody else's line"), (2003, "nobody else's line"), (2004, "\n".join(f"line number {k % 3000}" for k in range(9000))), (2005, "line number 7\r\nline number 3001"),
    ]
    for batches in (1, 7):
        got = lines.drop_repeated_lines(table(rows, "doc_id long, text string").selectExpr("*", "1 as key", "'x' as n_lines"), batches).collect()
        assert sorted(((r["doc_id"], r["kept"]) for r in got), key=str) == without_repeats(rows)
        assert all(r["n_lines"] - r["n_dropped"] == (r["kept"].count("\n") + 1 if r["n_lines"] > r["n_dropped"] else 0) for r in got)


def test_no_documents_have_no_lines(table):
    assert lines.drop_repeated_lines(table([], "doc_id long, text string")).count() == 0


def test_a_batch_added_again_changes_nothing(spark, table):
    seen = lines.SeenLines(spark)
    batches = [lines.line_hashes(table([(9 - k, f"a line of batch {k // 2}\na line of all batches")], "doc_id long, text string")) for k in range(6)]
    for batch in [*batches, *batches]:
        seen.add(batch)
    # Runs were merged on the way: there are fewer than batches.
    assert sum(map(len, seen.levels)) < 2 * len(batches)
    assert sorted(r["doc_id"] for r in seen.close().collect()) == [5, 7, 9, 9]


def runs_of_text(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def random_texts(rng, n):
    for _ in range(n):
        words = [rng.choice("abcdefg"[: rng.choice([1, 2, 3, 7])]) for _ in range(rng.randint(0, 90))]
        if rng.random() < 0.5:
            start = rng.randint(0, len(words))
            words[start:] = (words[start : start + rng.randint(1, 20)] * 90)[: len(words) - start]
        yield " ".join(words)


def test_runs_equal_brute_force():
    texts = list(random_texts(random.Random(1), 1500))
    # The Thue-Morse sequence repeats a lot but never three times; two words that look alike to many hashes.
    texts.append(" ".join("ab"[k.bit_count() % 2] for k in range(4096)))
    for block in (texts[:700], texts[700:1500], texts[1500:]):
        words = words_of(pa.array(block), NOT_SPACE)
        got = defaultdict(list)
        for row, start, length, period in periods.runs_in(words.hashes, words.rows).tolist():
            got[row].append((start, period, length))
        assert dict(got) == {k: runs for k, text in enumerate(block) if (runs := runs_of_text(text.split()))}


def test_long_repetition_takes_no_quadratic_time():
    words = np.tile(np.arange(1, 4, dtype=np.uint64), 200_000)
    assert periods.runs_in(words, np.array([0, len(words)])).tolist() == [[0, 0, len(words), 3]]


def test_one_period_stays(documents, table):
    got = {r["doc_id"]: r for r in periods.collapse_runs(documents).collect()}
    for row in documents.collect():
        words = (row["text"] or "").encode().split()
        if len(words) > 1000:
            continue
        runs = runs_of_text(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in got[row["doc_id"]]["runs"]] == runs
        assert got[row["doc_id"]]["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert got[1006]["collapsed"] == "a b"
    assert periods.collapse_runs(documents.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["random", "chain", "star", "caterpillar"])
def test_subtree_sums(table, shape):
    rng = random.Random(2)
    parent = {"random": lambda k: rng.randrange(k), "chain": lambda k: k - 1, "star": lambda k: 0, "caterpillar": lambda k: k - 1 if k % 2 else max(0, k - 2)}[shape]
    rows = [(0, None, 0, 5, 1)]
    for k in range(1, 60):
        up = parent(k)
        rows.append((k, up, rows[up][2] + 1, rng.randrange(9), 1))
    want = {k: [a, b] for k, _, _, a, b in rows}
    for k, up, *_ in reversed(rows):
        if up is not None:
            want[up] = [x + y for x, y in zip(want[up], want[k])]
    got = contraction.subtree_sums(table(rows, "node long, parent long, depth long, a long, b long"), ["a", "b"]).collect()
    assert len(got) == 60 and {r["node"]: [r["a"], r["b"]] for r in got} == want


def trie_of(turns, others=()):
    told, members, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        told[conv].append((role or "", text or ""))
    for conv in {*told, *others}:
        for n in range(len(told[conv]) + 1):
            members[tuple(told[conv][:n])].append(conv)
        ends[tuple(told[conv])].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        ids = ",".join(map(str, sorted(ends[path])))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], sum(not children[p] for p in below), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_brute_force(table):
    rng = random.Random(4)
    # Turns made up for this test, with ties, repeated rows and nulls.
    turns = [(conv, turn, rng.choice(["user", None]), rng.choice(["a b", "c", "", None])) for conv in range(40) for turn in range(rng.randint(1, 5))]
    turns += [(7, 1, "user", "c"), (7, 1, "user", "c"), (8, None, None, "first"), (None, 0, "user", "nobody's")]
    turns += [(100, k, "user", "on and on") for k in range(300)] + [(101, k, "user", "on and on") for k in range(280)]
    schema = "conv_id long, turn int, role string, text string"
    got = prefixes.prefix_trie(table(turns, schema).selectExpr("*", "'x' as key", "0 as depth"), table([(500,), (7,), (None,)], "conv_id int"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == trie_of(turns, [500])


def test_trie_of_nothing_and_of_turnless_conversations(table):
    none = table([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefixes.prefix_trie(none, table([(3,), (2,)], "conv_id long")).collect()] == [(2, 0, None, 2, 0, 1, 0)]
