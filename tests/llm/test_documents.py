"""Operators that judge, place or fingerprint whole documents."""

from __future__ import annotations

import re
import textwrap
import time
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from fillgauge.llm import fingerprints, licenses, secrets, sharding, toxicity
from conftest import data_dir


def test_secrets_by_pattern_and_by_model(table):
    # All credentials are made up for this test.
    rng = Random(5)
    made_up = lambda: "".join(rng.choices(secrets.ALPHABET[:62], k=24))
    random = made_up()
    rows = [(1, f'é🙂 Password : "{random}" x'), (2, "token=secret: abcdefghijklmn"), (3, f"AKIA{'A1' * 8} deadbeef{'0' * 9}"), (4, None), (5, f"see {made_up()} there")]
    rows += [(10 + k, f"apikey={made_up()} internationalization_of_names") for k in range(300)]
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(table(rows, "doc_id long, text string")).collect()}
    assert found[1] == [(3, 0, 3 + len(f'Password : "{random}'))]
    assert found[2] == found[4] == []
    assert found[3] == [(0, 1, 20), (21, 2, 38)]
    assert found[5] == [(4, 3, 4 + len(random))]
    assert all(len(found[10 + k]) == 1 for k in range(300))


def test_patterns_equal_brute_force(table):
    # Texts of made-up credentials and what may surround them.
    rng, parts = Random(6), ["token=", "Secret : ", "api_key", "'", '"', " ", "=", "AKIA", "A1B2C3D4E5F6G7", "deadbeef01", "0123456789abcdef", "é🙂", "xyz.+/", "\n", "password"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + [None, "", "".join(rng.choices(parts, k=3000))]
    patterns = [
        (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12), (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16),
    ]
    want = {k: sorted((m.start(), kind, m.end()) for kind, (p, group, least) in enumerate(patterns) for m in p.finditer(text or "") if len(m[group]) >= least) for k, text in enumerate(texts)}
    got = secrets.find_candidates(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["base"]] for r in got} == want
    assert sum(map(len, want.values())) > 300


def test_a_very_long_string_is_scanned_in_seconds(table):
    long = "".join(Random(7).choices(secrets.ALPHABET[:62], k=1_000_000))
    many = "token=abcdefabcdef12 " * 20_000
    begun = time.monotonic()
    got = {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(table([(1, long), (2, many)], "doc_id long, text string")).collect()}
    assert got[2] == 20_000 and got[1] <= 1 and time.monotonic() - begun < 60


def test_masking_keeps_columns_and_other_text(table):
    rows = [(1, "a token=abcdefabcdefabcdef12 b", 30, "x"), (2, None, None, None)]
    got = secrets.mask_secrets(table(rows, "doc_id long, text string, n_chars long, spans string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "a [secret] b", 12, "x"), (2, None, None, None)]


def test_rows_without_id_are_masked_and_judged(table):
    # The credential and the toxic word are made up for this test.
    schema = "doc_id long, text string"
    docs = table([(None, "a token=abcdefabcdefabcdef12 b"), (None, "vile vile vile"), (None, None), (4, "kind words")], schema)
    assert {r["text"] for r in secrets.mask_secrets(docs).collect()} == {"a [secret] b", "vile vile vile", None, "kind words"}
    model = toxicity.fit(table([("vile things",)] * 20, "text string"), table([("kind words",)] * 20, "text string"), 0.1)
    assert {r["text"] for r in toxicity.drop_toxic(docs, model).collect()} == {"a token=abcdefabcdefabcdef12 b", None, "kind words"}


def test_shards_are_even_and_keep_copies_together(table):
    rows = [(k, f"text {k % 400 if k < 900 else k}") for k in range(1500)] + [(2000 + k, "many copies") for k in range(500)]
    docs = table(rows, "id long, link string").withColumn("link", F.xxhash64("link"))
    got = sharding.assign_shards(docs, 7).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        groups[texts[r["id"]]].add(r["shard"])
    assert {len(s) for s in slots.values()} == {285, 286} and len(got) == 2000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    together = Counter(len(shards) for text, shards in groups.items() if text != "many copies")
    assert together[1] >= 0.98 * sum(together.values())
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_only_groups_larger_than_a_shard_are_cut(table):
    # Four shards of 250 rows: one group needs two of them, the others fit whole.
    sizes = {"a": 300, "b": 200, "c": 130, "d": 110, **{f"e{k}": 13 for k in range(15)}}
    links = [link for link, n in sizes.items() for _ in range(n)]
    rows = [(k, links[k] if k < len(links) else None) for k in range(1000)]
    shards = defaultdict(set)
    got = sharding.assign_shards(table(rows, "id long, link string"), 4).collect()
    for r in got:
        shards[rows[r["id"]][1]].add(r["shard"])
    assert sorted(Counter(r["shard"] for r in got).values()) == [250] * 4
    assert {link: len(shards[link]) for link in sizes} == {link: 2 if link == "a" else 1 for link in sizes}


def test_licences_are_found_and_inherited(table):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "import os"), ("a/b/c/y.py", None),
        ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0.\nMore."), ("a/b/z.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("d.py", "a licence of no kind"), (None, "x"),
    ]
    got = {r["path"]: (r["licence"], r["source"], r["licence_file"]) for r in licenses.file_licences(table(rows, "path string, text string")).collect()}
    assert got["a/x.py"] == ("MIT", "inherited", "a/LICENSE")
    assert got["a/b/c/y.py"] == ("Apache-2.0", "inherited", "a/b/COPYING.txt")
    assert got["a/b/z.py"] == ("CC-BY-NC-4.0", "own", None)
    assert got["d.py"] == got[None] == (None, "none", None)


def test_standard_notices_are_found(table):
    # The usual wrapping of real notices, with made-up holders.
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details."""
    wrap = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 72))
    bsd2, bsd3 = (next(t for name, t in licenses.TEMPLATES if name == n and len(t) > 900) for n in ("BSD-2-Clause", "BSD-3-Clause"))
    want = {
        "a/gpl.c": ("GPL-3.0", "/*\n * Copyright (C) 2021 Jo Doe\n *\n" + gpl + "\n */\nint main() {}"),
        "b/COPYING": ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation\n\nPreamble"),
        "c/LICENSE": ("BSD-3-Clause", "Copyright (c) 2020, Jo Doe\nAll rights reserved.\n\n" + wrap(bsd3)),
        "d/LICENSE": ("BSD-2-Clause", "Copyright (c) 2020, Jo Doe\n\n" + wrap(bsd2)),
        "e/mpl.js": ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nlet a"),
        "f/LICENSE.txt": ("Apache-2.0", "\n                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n"),
        "g/x.rs": ("MIT", "// SPDX-License-Identifier: MIT\nfn main() {}"),
        "h/LICENSE": ("MIT", "MIT License\n\nCopyright (c) 2020 Jo Doe\n\n" + wrap(next(t for n, t in licenses._TEXTS if t.startswith("Permission")))),
        "i/y.py": ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os"),
        "j/z.py": ("BSD-3-Clause", wrap("Copyright 2020 Jo Doe. All rights reserved. " + bsd3, "# ") + "\nimport os"),
        "k/story.txt": (None, "She had no permission to drive, and his licence had expired long ago."),
        "c/src/deep/a.c": ("BSD-3-Clause", "int a;"),
    }
    files = [(path, text) for path, (_, text) in want.items()] + [(f"docs/{k}.txt", f"a story of the {k} and of you and me in version {k}") for k in range(200)]
    got = {r["path"]: r for r in licenses.file_licences(table(files, "path string, text string")).collect()}
    assert {path: got[path]["licence"] for path in want} == {path: licence for path, (licence, _) in want.items()}
    assert got["c/src/deep/a.c"]["licence_file"] == "c/LICENSE" and not any(got[f"docs/{k}.txt"]["licence"] for k in range(200))


def test_no_files_have_no_licences(table):
    assert licenses.file_licences(table([], "path string, text string")).count() == 0


def test_close_fingerprints_are_all_found(documents):
    prints = fingerprints.add_fingerprints(documents, {"text": "fingerprint"})
    rows = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert rows[0] == rows[1008] and rows[1001] == rows[1002] == "0" * 32 and rows[1004] == rows[1005]
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    known = set(rows.values())
    got = {(r["query"], r["found"]) for r in fingerprints.within(prints, prints.where("doc_id % 5 = 0"), 9).collect()}
    assert got == {(a, b) for a in {p for doc, p in rows.items() if doc % 5 == 0} for b in known if apart(a, b) <= 9}


def test_near_copies_are_counted_without_a_row_per_pair(table):
    """Fingerprints made up for the test: a group of near copies, some repeated, and others far from it."""
    rng = Random(5)
    flip = lambda value, n: value ^ sum(1 << bit for bit in rng.sample(range(128), n))
    centre = rng.getrandbits(128)
    prints = [flip(centre, rng.randrange(15)) for _ in range(700)] + [rng.getrandbits(128) for _ in range(300)]
    prints += prints[::7]
    rows = table([(i, f"{p:032x}") for i, p in enumerate(prints)] + [(-1, None)], "id long, fingerprint string")
    want = {f"{q:032x}": sum((q ^ p).bit_count() <= 19 for p in prints) for q in prints[::5]}
    found = fingerprints.count_within(rows, rows.where("id % 5 = 0"), 19)
    assert {r["query"]: r["n"] for r in found.collect()} == want and sum(want.values()) > 40_000

    def made(node):
        """The most rows that a join of the plan made."""
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return made(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return made(node.plan())
        rows = node.metrics().get("numOutputRows").get().value() if "Join" in kind else 0
        return max([rows, *(made(node.children().apply(k)) for k in range(node.children().size()))])

    assert 0 < made(found._jdf.queryExecution().executedPlan()) < 40_000


def test_near_copies_lie_within_the_near_radius(spark):
    rng, pairs = Random(3), []
    for (text,) in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("n_chars > 600").select("text").limit(400).collect():
        words = text.lower().split()
        runs = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
        edited = list(words)
        while 100 * len(runs(words) & runs(edited)) >= 80 * len(runs(words) | runs(edited)):
            last = list(edited)
            edited[rng.randrange(len(edited))] = f"new{rng.random()}"
        pairs.append((" ".join(words), " ".join(last)))
    schema = "text string, edited string"
    prints = fingerprints.add_fingerprints(spark.createDataFrame(pairs, schema), {"text": "fingerprint", "edited": "edited"})
    apart = sorted((int(r["fingerprint"], 16) ^ int(r["edited"], 16)).bit_count() for r in prints.collect())
    assert sum(d <= fingerprints.NEAR for d in apart) >= 0.98 * len(apart) > 0, apart
    found = fingerprints.within(prints, prints.select(F.col("edited").alias("fingerprint")), fingerprints.NEAR)
    got = {(r["query"], r["found"]) for r in found.collect()}
    near = {(r["edited"], r["fingerprint"]) for r in prints.collect() if (int(r["fingerprint"], 16) ^ int(r["edited"], 16)).bit_count() <= fingerprints.NEAR}
    assert near <= got


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.9
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.97


def test_toxicity_without_examples_is_the_prior(table):
    docs = table([(1, None), (2, "a")], "doc_id long, text string")
    model = toxicity.fit(docs.limit(0), docs, 0.1)
    assert {round(r["score"], 6) for r in toxicity.score(docs, model).collect()} == {0.1}


def test_larger_corpora_get_longer_blocks():
    counts = [fingerprints.block_count(fingerprints.NEAR, 10**k) for k in range(2, 11)]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] == fingerprints.FEWEST_BLOCKS


def test_block_keys_are_never_broadcast(documents):
    prints = fingerprints.add_fingerprints(documents, {"text": "fingerprint"})
    found = fingerprints.within(prints, prints, fingerprints.NEAR)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_linked_rows_move_together(spark, table):
    # 60 topics of 20 rows each; every row shares keys with others of its topic, some with another topic.
    rng = Random(8)
    ties = {k: {f"{k % 60}-{rng.randrange(4)}" for _ in range(3)} | ({f"{rng.randrange(60)}-0"} if rng.random() < 0.1 else set()) for k in range(1200)}
    rows = table([(k, k if k < 1200 else None, "x", 0) for k in range(2400)], "id long, link long, rank string, nth int")
    links = table([(k, key) for k, keys in ties.items() for key in keys], "link long, key string")

    def cut(got):
        shard = {r["id"]: r["shard"] for r in got}
        held = defaultdict(Counter)
        for k, keys in ties.items():
            for key in keys:
                held[key][shard[k]] += 1
        return sum(sum(c.values()) - max(c.values()) for c in held.values())

    apart = sharding.assign_shards(rows, 6).collect()
    together = sharding.assign_shards(rows, 6, links).collect()
    assert set(Counter(r["shard"] for r in together).values()) == {400} and {(r["rank"], r["nth"]) for r in together} == {("x", 0)}
    assert cut(together) < 0.3 * cut(apart)


def test_moves_keep_to_the_quota(table):
    groups = table([(k, 1 + k % 3, k % 4) for k in range(200)], "link long, n long, shard int")
    links = table([(k, "all") for k in range(200)], "link long, key string")
    size = lambda df: {r["shard"]: r["n"] for r in df.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    quota = [150] * 4
    assert all(n <= 150 for n in size(sharding.propagate(groups, links, quota)).values())
    assert max(size(groups).values()) < 120 < max(size(sharding.propagate(groups, links, quota)).values())


def test_copies_are_linked_by_any_sentence(spark):
    """Two copies, made up for the test, that share none of their longest sentences."""
    shared = "This short sentence is in both copies"
    texts = [". ".join([f"{word} {i} stands in a much longer sentence of one copy alone" for i in range(5)] + [shared]) for word in ("First", "Second")]
    links = sharding.sentence_links(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert links.groupBy("key").count().where("count = 2").count() == 1
