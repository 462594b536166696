"""Finds out under which licence each file of a tree stands.

Notices, headers and whole licence files are compared with templates by the
cosine of their sparse TF-IDF vectors; how rare a word is, all files tell.  Lines
that were wrapped are joined first, and comment marks are taken off.  A file's own
notice counts first; a file without one inherits from the nearest directory above
it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.llm.storage import settled

# Titles of licence files, headers of source files and short notices, by SPDX name.
_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_TEXTS = [
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", _GPL_HEADER.format("", 2)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", _GPL_HEADER.format("", 3)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", _GPL_HEADER.format("Lesser ", 3)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _GPL_HEADER.format("Affero ", 3)),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", f"{_BSD} {_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES} {_AS_IS}"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
]
#: Every licence can also be named by its identifier.
TEMPLATES = _TEXTS + [
    (name, f"SPDX-License-Identifier: {name}{suffix}")
    for name in dict.fromkeys(name for name, _ in _TEXTS)
    for suffix in ("", *(("-only", "-or-later") if "GPL" in name else ()))
]
#: Words that a notice has at least one of.
SIGNS = r"(?i)licen[cs]e|permission|redistribution|endorse|public domain|spdx"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Cosine from which a text counts as a template's notice.
LIKE = 0.8
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
_COMMENT = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)?[ \t]*|[ \t\r]+$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _weighted(terms: DataFrame, weights: DataFrame, by: list[str], unknown: float) -> DataFrame:
    """The normalised TF-IDF vector of each text, a row per term."""
    counts = terms.groupBy(*by, "term").agg(F.count("*").alias("n")).join(F.broadcast(weights), "term", "left")
    weight = F.col("n") * F.coalesce("idf", F.lit(unknown))
    return counts.select(*by, "term", weight.alias("w")).withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*by))))


def _rarity(files: DataFrame, known_terms: DataFrame) -> DataFrame:
    """``idf`` of every word of the templates, from the number of files that have it."""
    words = sorted(r["term"] for r in known_terms.select("term").distinct().collect())
    listed = F.split(F.lit(" ".join(words)), " ")
    total = files.count()
    held = files.select(F.explode(F.array_intersect(_terms(F.col("text")), listed)).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    idf = F.log(1 + (total + 1) / (F.coalesce("files", F.lit(0)) + 1))
    return known_terms.select("term").distinct().join(held, "term", "left").select("term", idf.alias("idf"))


def _notices(text: Column, whole: Column) -> Column:
    """What may be a notice: lines, sentences and paragraphs with a sign, comment lines that open a text, and all of a licence file."""
    clean = lambda value: F.regexp_replace(value, _COMMENT, "")
    joined = lambda value: F.regexp_replace(value, r"\s+", " ")
    paragraphs = F.transform(F.split(clean(text), r"\n\s*\n"), joined)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?])\s+(?=\p{Lu})")))
    header = joined(clean(F.regexp_extract(text, r"^(?:[ \t]*(?:#|//|/?\*|--|;|%)[^\n]*\n?)++", 0)))
    found = F.concat(F.split(clean(text), "\n"), sentences, paragraphs, F.array(header, F.when(whole, joined(clean(text))).otherwise("")))
    return F.array_distinct(F.filter(found, lambda s: s.rlike(SIGNS)))


def own_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``path``, ``licence`` and ``likeness`` of the files that carry a notice anywhere in their text.

    Of several notices the most alike counts, then the longest template and the first by name.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(k, name, text, -len(text)) for k, (name, text) in enumerate(templates)], "template int, licence string, notice string, short int")
    known_terms = known.select("template", F.explode(_terms(F.col("notice"))).alias("term"))
    weights = settled(_rarity(files, known_terms))
    usual = weights.agg(F.avg("idf")).first()[0]
    vectors = _weighted(known_terms, weights, ["template"], usual).join(known.select("template", "licence", "short"), "template").withColumnRenamed("w", "v")
    whole = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    notices = files.where(F.col("text").rlike(SIGNS)).select("path", F.posexplode(_notices(F.col("text"), whole)).alias("nth", "notice"))
    return (
        _weighted(notices.select("path", "nth", F.explode(_terms(F.col("notice"))).alias("term")), weights, ["path", "nth"], usual)
        .join(F.broadcast(vectors), "term")
        .groupBy("path", "nth", "template", "licence", "short").agg(F.sum(F.col("w") * F.col("v")).alias("likeness"))
        .where(F.col("likeness") >= LIKE)
        .groupBy("path").agg(F.min(F.struct((-F.round("likeness", 6)).alias("unlike"), "short", "licence")).alias("best"))
        .select("path", "best.licence", (-F.col("best.unlike")).alias("likeness"))
    )


def file_licences(files: DataFrame) -> DataFrame:
    """Every path with its own licence or the one it inherits.

    ``files`` has path and text.  A path's directories are cut by ``/``.  A null
    text has no notice, and a null path inherits nothing.  Repeated paths give
    one row.  Columns: path, licence, likeness (of its own notice), source (own,
    inherited or none) and licence_file (the one inherited from).
    """
    own = own_licences(files)
    paths = files.select("path").distinct()
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.regexp_extract("path", "[^/]*$", 0)
    granted = (
        own.where(name.rlike(LICENCE_FILE)).withColumn("above", folder)
        .groupBy("above").agg(F.min(F.struct((-F.col("likeness")).alias("unlike"), "path", "licence")).alias("by"))
    )
    folders = paths.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (
        folders.select("folder", F.inline(above)).join(granted, "above")
        .groupBy("folder").agg(F.max_by("by", "depth").alias("by"))
    )
    return (
        paths.withColumn("folder", folder).join(inherited, "folder", "left").join(own, "path", "left")
        .select(
            "path", F.coalesce("licence", "by.licence").alias("licence"), "likeness",
            F.when(F.col("licence").isNotNull(), "own").when(F.col("by").isNotNull(), "inherited").otherwise("none").alias("source"),
            F.when(F.col("licence").isNull(), F.col("by.path")).alias("licence_file"),
        )
    )
