"""Finds credentials in texts by fixed patterns and by how random a string looks.

Patterns find assigned values, access keys and long hexadecimal strings.  Other
long strings are judged by two character Markov models, one of random strings
and one of ordinary identifiers: a string is a secret when the first explains it
better by ``MIN_RATIO``, as a log-likelihood ratio.  The models learn from the
corpus's own long strings, labelled by whether a pattern found them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.storage import settled

#: Kinds in the order of their spans, with pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "random": (r"[A-Za-z0-9+/_=-]{16,}", 0, 16),
}
#: A text without a match of this has none of any kind.
ANY = r"""[A-Za-z0-9+/_=-]{16}|(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MIN_RATIO = 6.0
#: Transitions from a character that count as much as what is known of all characters.
PRIOR = 10.0
MASK = "[secret]"
#: Matches whose lengths are summed up together.
BLOCK = 64

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_before(lengths: Column) -> Column:
    """The sum of all lengths before each one.

    It takes whole blocks of ``BLOCK`` and then the rest of a block, so long lists take no quadratic time.
    """
    add = lambda values: F.aggregate(values, F.lit(0), lambda total, n: total + n)
    part = lambda values, block, n: F.slice(values, block * BLOCK + 1, n)
    block_of = lambda i: F.floor(i / BLOCK).cast("int")
    sums = lambda values: F.transform(F.sequence(F.lit(0), block_of(F.size(values))), lambda k: add(part(values, k, F.lit(BLOCK))))
    return _let(lengths, lambda values: _let(sums(values), lambda blocks: F.transform(
        values, lambda _, i: add(F.slice(blocks, F.lit(1), block_of(i))) + add(part(values, block_of(i), i % BLOCK)))))


def _spans(text: Column, kind: str) -> Column:
    """Matches in order, with code point offsets: the lengths of gaps and matches add up to them."""
    pattern, group, least = PATTERNS[kind]
    order = list(PATTERNS).index(kind)
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    sizes = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), F.transform(found, F.char_length).alias("size"), values.alias("value"))

    def placed(matches: Column) -> Column:
        before = _sums_before(F.transform(matches, lambda m: m["gap"] + m["size"]))
        return F.zip_with(matches, before, lambda m, at: F.struct(
            (at + m["gap"]).alias("start"), F.lit(order).alias("kind"), (at + m["gap"] + m["size"]).alias("end"), m["value"].alias("value")))

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), F.filter(_let(sizes, placed), lambda span: F.char_length(span["value"]) >= least)).otherwise(none)


def _apart(spans: Column, base: Column) -> Column:
    """The spans that overlap none of ``base``, which is sorted; only blocks of it that reach so far are looked through."""
    part = F.transform(F.sequence(F.lit(0), F.floor(F.size(base) / BLOCK).cast("int")), lambda k: F.slice(base, k * BLOCK + 1, F.lit(BLOCK)))
    blocks = F.transform(F.filter(part, lambda b: F.size(b) > 0), lambda b: F.struct(
        F.get(b, F.lit(0))["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    return _let(blocks, lambda all_blocks: F.filter(
        spans, lambda span: ~F.exists(all_blocks, lambda b: meets(b, span) & F.exists(b["spans"], lambda s: meets(s, span)))))


def find_candidates(documents: DataFrame, kept: str = "doc_id") -> DataFrame:
    """The column ``kept`` with the spans that patterns find and the other long strings, per row."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    likely = documents.select(kept, F.when(text.rlike(ANY), text).alias("likely"))
    found = likely.select(kept, *(F.when(F.col("likely").isNotNull(), _spans(F.col("likely"), kind)).otherwise(none).alias(kind) for kind in PATTERNS))
    base = F.array_sort(F.concat("assign", "access", "hex"))
    return found.select(kept, base.alias("base"), "random").select(kept, "base", _apart(F.col("random"), F.col("base")).alias("others"))


def _steps(value: Column) -> Column:
    """The transitions of a string as numbers, from its start on; characters outside the alphabet are 0."""
    size = len(ALPHABET) + 2
    codes = F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    follow = lambda c: F.zip_with(F.concat(F.array(F.lit(size - 1)), c), c, lambda before, after: before * size + after)
    return F.slice(_let(codes, follow), F.lit(1), F.char_length(value))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each transition between characters.

    ``samples`` has ``value`` and ``is_random``.  A transition seen
    once doesn't count, as it may come from a secret among the identifiers.  Where
    few from a character are known, the overall share of the next one decides.  The result's
    size depends on the alphabet alone.
    """
    size = len(ALPHABET) + 2
    counts = {(r["is_random"], r["step"]): r["n"] for r in samples.where("value <> ''").select("is_random", F.explode(_steps(F.col("value"))).alias("step")).groupBy("is_random", "step").agg(F.count("*").alias("n")).collect()}
    chances = {}
    for kind in (True, False):
        table = [[max(0, counts.get((kind, before * size + after), 0) - 1) for after in range(size)] for before in range(size)]
        total = sum(map(sum, table))
        overall = [(sum(column) + 1) / (total + size) for column in zip(*table)]
        chances[kind] = [(n + PRIOR * p) / (sum(row) + PRIOR) for row in table for n, p in zip(row, overall)]
    ratios = [math.log(a / b) for a, b in zip(chances[True], chances[False])]
    return ratios


def ratio(value: Column, ratios: list[float]) -> Column:
    """How much better random strings explain a value than identifiers do."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))


def _learned(candidates: DataFrame) -> list[float]:
    labelled = lambda column, is_random: candidates.select(F.explode(column).alias("span")).select(F.col("span.value").alias("value"), F.lit(is_random).alias("is_random"))
    return train(labelled("base", True).unionByName(labelled("others", False)))


def _all_spans(ratios: list[float]) -> Column:
    secret = F.filter("others", lambda span: ratio(span["value"], ratios) >= MIN_RATIO)
    return F.array_sort(F.concat("base", secret))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row.

    ``base`` holds what patterns find, ``spans`` also the strings that look
    random; both are sorted by start and kind, and have code point offsets, end
    exclusive.  A null text is an empty one, and repeated rows stay.
    """
    candidates = settled(find_candidates(documents))
    return candidates.select("doc_id", "base", _all_spans(_learned(candidates)).alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern and the places of all."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == list(PATTERNS).index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same documents with ``MASK`` in place of each secret, and with ``n_chars`` to match.

    Overlapping secrets get one mask.  Each row's own text decides, whatever its doc_id.
    """
    ratios = _learned(settled(find_candidates(documents)))
    # The texts are searched again, so that spans stay with their row and need no key.
    rows = documents.select(F.struct("*").alias("row"), "text")
    found = find_candidates(rows, "row").select("row", _all_spans(ratios).alias("_spans"))
    text = F.col("row.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cover = lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(
        F.struct(s["end"].alias("at"), F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))).alias("out"))
    )
    masked = F.aggregate("_spans", start, cover, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text))))
    out = found.select("row.*", F.when(F.size("_spans") > 0, masked).alias("_masked")).withColumn("text", F.coalesce("_masked", "text"))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.coalesce(F.char_length("_masked").cast(documents.schema["n_chars"].dataType), "n_chars"))
    return out.select(*documents.columns)
