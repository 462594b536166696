"""Word-based searches against brute force over small tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from fillgauge.llm import decontamination, similarity, substrings
from fillgauge.llm.fmindex import Index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_passages_equal_brute_force(documents, table):
    docs = rows_of(documents, "doc_id", "text")
    long = next(words(t) for _, t in docs if len(words(t)) > 60)
    items = [(1, " ".join(long[20:32])), (2, " ".join(long[40:49])), (3, "WORD"), (4, None), (5, "..."), (6, "a b a b a b a b a b a"), (7, " ".join(long[20:29]) + " other"), (1, "b a")]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    want = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (key := tuple(w[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[key]
        want[doc] = (len(w), len(hit), sorted(found))
    got = decontamination.find_passages(documents, table(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want
    assert sum(hit > 0 for _, hit, _ in want.values()) >= 3


def test_no_benchmark_and_no_documents(documents, table):
    none = table([], "item_id long, text string")
    assert decontamination.find_passages(documents, none).where("n_hit > 0").count() == 0
    assert decontamination.find_passages(documents.limit(0), none).count() == 0
    assert decontamination.drop_contaminated(documents, none).columns == documents.columns


def test_passages_in_rows_without_id_are_dropped(table):
    docs = table([(None, "one two three four"), (None, "other words"), (None, None), (1, "two three"), (2, "three two")], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, table([(1, "two three")], "item_id long, text string"))
    assert sorted(rows_of(kept, "doc_id", "text"), key=str) == [(2, "three two"), (None, "other words"), (None, None)]


def test_groups_equal_brute_force(documents):
    sets = {}
    for doc, text in rows_of(documents, "doc_id", "text"):
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    got = similarity.similar_groups(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_one_row_of_each_group_stays(table):
    text, other = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    rows = [(7, text), (3, text + " tail"), (3, text + " tail"), (None, text), (None, other), (None, other), (5, "alone"), (5, "alone"), (6, None), (None, None), (None, "")]
    kept = similarity.drop_similar(table(rows, "doc_id long, text string"))
    assert sorted(rows_of(kept, "doc_id", "text"), key=str) == sorted([(3, text + " tail"), (None, other), (5, "alone"), (6, None), (None, None), (None, "")], key=str)


def test_chain_of_near_copies_is_one_group(table):
    text = [f"w{k}" for k in range(200)]
    rows = []
    for n in range(12):  # each differs a little from the one before it, the last ones much from the first
        text[n * 16] = f"new{n}"
        rows.append((n, " ".join(text)))
    assert {r["component_id"] for r in similarity.similar_groups(table(rows, "doc_id long, text string")).collect()} == {0}


def test_no_texts_make_no_groups(table):
    assert similarity.similar_groups(table([], "doc_id long, text string")).count() == 0
    assert [tuple(r) for r in similarity.similar_groups(table([(3, None)], "doc_id long, text string")).select("doc_id", "n_shingles", "component_id").collect()] == [(3, 0, 3)]


def test_repeats_equal_brute_force(documents):
    docs = [(doc, (text or "").encode().split()) for doc, text in rows_of(documents, "doc_id", "text")]
    seen = Counter(tuple(w[k : k + 35]) for _, w in docs for k in range(len(w) - 34))
    want = {}
    for doc, w in docs:
        gone = {i for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for i in range(k, k + 35)}
        want[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = substrings.remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want


def test_rows_with_a_shared_or_missing_id_lose_their_own_repeats(table):
    passage = " ".join(f"w{k}" for k in range(40))
    rows = [(1, f"one {passage}"), (1, "short"), (None, f"{passage} two"), (None, "other"), (None, None), (2, passage), (2, passage)]
    got = substrings.remove_repeats(table(rows, "doc_id long, text string").selectExpr("*", "'x' as key")).collect()
    assert sorted(((r["doc_id"], r["n_removed"], r["kept"]) for r in got), key=str) == sorted(
        [(1, 40, "one"), (1, 0, "short"), (None, 40, "two"), (None, 0, "other"), (None, 0, ""), (2, 40, ""), (2, 40, "")], key=str)
    assert substrings.remove_repeats(table([], "doc_id long, text string")).count() == 0


def test_index_counts_weighted_matches():
    rng = np.random.default_rng(1)
    sequences = [rng.integers(5, 9, n).astype(np.uint32) for n in rng.integers(4, 20, 40)]
    weights = rng.integers(1, 3, 40)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    index = Index(np.concatenate(sequences), starts, weights)
    for k, s in enumerate(sequences):
        matched = index.matched(np.array([starts[k] + k + 4]), 4)[0]
        counts = [sum(w * sum(s[4 - n : 4].tolist() == t[i : i + n].tolist() for i in range(len(t) - n + 1)) for t, w in zip(sequences, weights)) for n in range(1, 5)]
        assert matched == next((n for n, c in enumerate(counts) if c < 2), 4)
