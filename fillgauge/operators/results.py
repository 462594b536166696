"""Result records: build, offload, restore and read the result history.

A record holds one key's results as a map from rule name to
(version, earned, possible, score, missing_fields, input); an unscored rule
has a NULL value.  Records whose inputs together exceed the store limit
keep empty inputs and one zlib-compressed JSON object of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.codec import zlib_compress, zlib_decompress_pieces, zlib_decompress_text
from fillgauge.functions.text import ISO_MILLIS_PATTERN, history_instant_millis
from fillgauge.operators.rules import RULES
from fillgauge.operators.scoring import score_decimal

# Largest total input, in UTF-8 bytes, that a record stores inline.
OFFLOAD_LIMIT_BYTES = 409_600

RULE_VERSIONS = {r.name: r.version for r in RULES}


def restored_inputs(df: DataFrame, decompress=zlib_decompress_text) -> DataFrame:
    """Add ``_inputs``: map rule -> original input, from compressed_input or inline."""
    blob_map = F.from_json(decompress(F.col("compressed_input")), "map<string,string>")
    inline = F.map_from_entries(F.transform(
        F.map_entries("results"),
        lambda e: F.struct(e["key"].alias("key"), e["value"]["input"].alias("value"))))
    return df.withColumn("_inputs", F.when(F.col("compressed_input").isNotNull(), blob_map)
                         .otherwise(inline))


def offload_oversized(records: DataFrame, limit: int = OFFLOAD_LIMIT_BYTES,
                      decompress=zlib_decompress_text) -> DataFrame:
    """Offload the inputs of records whose inputs exceed ``limit`` bytes.

    Adds input_bytes and offloaded.  An offloaded record keeps every entry
    with an empty input and stores the zlib stream of the JSON object rule
    -> input in compressed_input; others keep inputs and a NULL blob.  A
    record that is already offloaded is measured on its restored inputs, so
    applying the job twice equals applying it once.  Records that may be
    offloaded in great number need ``zlib_decompress_pieces``.
    """
    r = restored_inputs(records, decompress)
    total = F.aggregate(F.map_values(F.col("_inputs")), F.lit(0).cast("bigint"),
                        lambda a, v: a + F.coalesce(F.octet_length(v), F.lit(0)).cast("bigint"))
    r = r.withColumn("input_bytes", total).withColumn("offloaded", F.col("input_bytes") > limit)
    inputs_json = F.to_json(F.col("_inputs"))
    blob = zlib_compress(F.when(F.col("offloaded") & F.col("compressed_input").isNull(),
                                inputs_json))
    blanked = F.transform_values("results", lambda k, v: F.when(v.isNotNull(),
                                                                v.withField("input", F.lit(""))))
    restored = F.transform_values("results", lambda k, v: F.when(
        v.isNotNull(), v.withField("input", F.col("_inputs")[k])))
    return (r.withColumn("compressed_input",
                         F.when(F.col("offloaded"),
                                F.coalesce(F.col("compressed_input"), blob)))
            .withColumn("results", F.when(F.col("offloaded"), blanked).otherwise(restored))
            .drop("_inputs"))


def restore_offloaded(records: DataFrame) -> DataFrame:
    """One row per offloaded record and member of its compressed object."""
    off = records.where(F.col("compressed_input").isNotNull()).dropDuplicates(
        ["tpt_id_key", "timestamp"])
    members = F.from_json(zlib_decompress_pieces(F.col("compressed_input")), "map<string,string>")
    return off.select("tpt_id_key", "timestamp", "results",
                      F.explode(members).alias("rule", "input")).select(
        "tpt_id_key", "timestamp", "rule", "input",
        F.octet_length("input").cast("bigint").alias("input_bytes"),
        F.coalesce(F.array_contains(F.map_keys("results"), F.col("rule")), F.lit(False))
        .alias("in_map"))


# ----------------------------------------------------------------- history

def distinct_history(history: DataFrame) -> DataFrame:
    """History with exact repeats once; rows equal in key and timestamp are copies.

    Dealt by key, so that windows per key need no further shuffle.
    """
    return history.repartition("tpt_id_key").dropDuplicates(["tpt_id_key", "timestamp"]) \
        .withColumn("instant_ms", history_instant_millis(F.col("timestamp")))


def latest_results(history: DataFrame, n: int = 3, key_set: DataFrame | None = None) -> DataFrame:
    """Newest ``n`` records per key: year descending (NULL last), then instant."""
    h = distinct_history(history)
    if key_set is not None:
        ks = key_set.select(F.col("tpt_id_key").alias("_k")).distinct()
        h = h.join(ks, h["tpt_id_key"] == ks["_k"], "left_semi")
    w = Window.partitionBy("tpt_id_key").orderBy(
        F.col("trial_year").desc_nulls_last(), F.col("instant_ms").desc_nulls_last(),
        F.col("timestamp").desc())
    return (h.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("tpt_id_key", "rank", "trial_year", "timestamp", "doc_type", "run_id",
                    F.size("results").alias("n_entries")))


def current_records(history: DataFrame) -> DataFrame:
    """Each key's newest record: latest instant, then timestamp text, then run_id.

    The choice is a max over a total order, so applying records in any
    order or batching, or twice, gives the same table.  It is computed
    with a per-key top-1 window, limited per partition before the shuffle.
    """
    h = history.withColumn("instant_ms", history_instant_millis(F.col("timestamp")))
    w = Window.partitionBy("tpt_id_key").orderBy(
        F.col("instant_ms").desc_nulls_last(), F.col("timestamp").desc(),
        F.col("run_id").desc_nulls_last())
    return h.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into a current-state table; the newer record wins."""
    if current is None:
        return current_records(updates)
    cols = updates.columns
    return current_records(current.select(*cols).unionByName(updates.select(*cols)))


def current_summary(current: DataFrame) -> DataFrame:
    return current.select(
        "tpt_id_key", "timestamp", "run_id", "doc_type", "trial_year",
        F.size("results").alias("rule_count"),
        F.size(F.filter(F.map_values("results"), lambda v: v.isNotNull())).alias("scored_count"))


def current_entries(history: DataFrame) -> DataFrame:
    """Entries with a non-NULL value of each key's newest record."""
    cur = current_records(history)
    return cur.select("tpt_id_key", "doc_type", "trial_year",
                      F.explode("results").alias("rule", "v")).where(F.col("v").isNotNull())


def completeness_trend(history: DataFrame) -> DataFrame:
    """Per record and scored rule: score, previous score and delta.

    The window is per (key, rule), whose history is bounded by the number of
    scheduled runs, not by the volume of edits.
    """
    h = distinct_history(history)
    e = h.select("tpt_id_key", "timestamp", "instant_ms",
                 F.explode("results").alias("rule", "v")).where(F.col("v").isNotNull())
    w = Window.partitionBy("tpt_id_key", "rule").orderBy("instant_ms", "timestamp")
    score = F.col("v")["score"].cast("double")
    return (e.withColumn("score", score)
            .withColumn("previous_score", F.lag("score").over(w))
            .withColumn("_order", F.row_number().over(w))
            .select("tpt_id_key", "rule", "timestamp", "score", "previous_score",
                    (F.col("score") - F.col("previous_score")).alias("delta"), "_order",
                    "instant_ms"))


def score_regressions(history: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Latest score per (key, rule) that dropped at least ``threshold`` points."""
    t = completeness_trend(history)
    w = Window.partitionBy("tpt_id_key", "rule").orderBy(F.col("_order").desc())
    latest = t.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.where(F.col("delta") <= -threshold).select(
        "tpt_id_key", "rule", "timestamp", "score", "previous_score",
        (-F.col("delta")).alias("drop"))


def missing_field_frequency(history: DataFrame) -> DataFrame:
    """Per rule and label: documents currently missing it, out of those scored.

    One pass: each scored document counts once for its rule and once for each
    label it misses.  A key has one current record, so plain counts suffice.
    """
    missing = F.coalesce(F.array_distinct(F.col("v")["missing_fields"]), F.array().cast("array<string>"))
    counted = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("label"))),
        F.transform(missing, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("label"))))
    counts = current_entries(history).select("rule", F.inline(counted)) \
        .groupBy("rule", "whole", "label").agg(F.count(F.lit(1)).alias("documents"))
    scored = F.max(F.when(F.col("whole"), F.col("documents"))).over(Window.partitionBy("rule"))
    return counts.withColumn("scored", scored).where(~F.col("whole")).select(
        "rule", "label", "documents", "scored",
        (F.col("documents") / F.col("scored")).cast("double").alias("share"))


def edit_effect(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Each movement of a stored score with the edits made since the previous one.

    Edits are first counted per key between neighbouring records, whatever
    the rule.  A rule's interval is then a sum of a few such counts, so the
    edits of a busy key are never sorted or held together.
    """
    h = distinct_history(history)
    per_rule = Window.partitionBy("tpt_id_key", "rule").orderBy("instant_ms", "timestamp")
    score = F.col("v")["score"].cast("double")
    moves = (h.select("tpt_id_key", "timestamp", "instant_ms", F.explode("results").alias("rule", "v"))
             .where(F.col("v").isNotNull())
             .select("tpt_id_key", "rule", "timestamp", "instant_ms",
                     F.lag("timestamp").over(per_rule).alias("previous_timestamp"),
                     F.lag("instant_ms").over(per_rule).alias("previous_ms"),
                     (score - F.lag(score).over(per_rule)).alias("delta"))
             .where(F.col("previous_timestamp").isNotNull()))
    instants = h.groupBy("tpt_id_key").agg(F.array_sort(F.collect_set("instant_ms")).alias("instants"))
    edits = changes.where(F.col("tpt_id_key").isNotNull() & F.col("create_date").isNotNull()) \
        .select("tpt_id_key", "create_date").distinct()
    next_record = F.array_min(F.filter(
        "instants", lambda i: i * 1000 >= F.unix_micros("create_date")))
    counts = (edits.join(instants, "tpt_id_key")
              .select("tpt_id_key", "create_date", next_record.alias("until_ms"))
              .where(F.col("until_ms").isNotNull())
              .groupBy("tpt_id_key", "until_ms")
              .agg(F.count(F.lit(1)).alias("n"), F.max("create_date").alias("last"))
              .groupBy("tpt_id_key").agg(F.collect_list(F.struct("until_ms", "n", "last")).alias("counts")))
    between = F.filter("counts", lambda c: (c["until_ms"] > F.col("previous_ms"))
                       & (c["until_ms"] <= F.col("instant_ms")))
    return (moves.join(counts, "tpt_id_key", "left").withColumn("between", between)
            .select("tpt_id_key", "rule", "timestamp", "previous_timestamp", "delta",
                    F.coalesce(F.aggregate("between", F.lit(0).cast("bigint"), lambda a, c: a + c["n"]),
                               F.lit(0)).cast("bigint").alias("edits"),
                    F.array_max(F.transform("between", lambda c: c["last"])).alias("last_edit")))


def completeness_by_context(history: DataFrame) -> DataFrame:
    """Current scores by rule, document type, indication, trial type and year."""
    e = current_entries(history)
    k = F.col("tpt_id_key")
    second = F.substring(k, 2, 1)
    e = e.withColumn("indication", F.substring(k, 1, 1)) \
        .withColumn("trial", F.when(second.isin("R", "A", "D"), second).otherwise(F.lit("TT")))
    s = F.col("v")["score"].cast("double")
    return e.groupBy("rule", "doc_type", "indication", "trial", "trial_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"), F.min(s).alias("min_score"), F.max(s).alias("max_score"),
        F.avg(F.col("v")["possible"].cast("double")).alias("mean_possible"))


def validate_result_history(history: DataFrame) -> DataFrame:
    """Stored records whose timestamp, rule, version or numbers break the format."""
    h = history.dropDuplicates(["tpt_id_key", "timestamp"])
    bad_ts = h.where(~F.coalesce(F.col("timestamp").rlike(ISO_MILLIS_PATTERN), F.lit(False))) \
        .select("tpt_id_key", "timestamp", F.lit(None).cast("string").alias("rule"),
                F.lit("bad_timestamp").alias("problem"))
    versions = F.create_map(*[x for name, v in RULE_VERSIONS.items()
                              for x in (F.lit(name), F.lit(v))])
    e = h.select("tpt_id_key", "timestamp", F.explode("results").alias("rule", "v")) \
        .where(F.col("v").isNotNull())
    want = F.try_element_at(versions, F.col("rule"))
    earned, possible, score = F.col("v")["earned"], F.col("v")["possible"], F.col("v")["score"]
    checks = F.array(
        F.when(want.isNull(), F.lit("unknown_rule")),
        F.when(want.isNotNull() & ~F.col("v")["version"].eqNullSafe(want), F.lit("wrong_version")),
        F.when((earned > possible) | (earned < 0) | (possible < 0), F.lit("earned_over_possible")),
        F.when((possible > 0) & ~score.eqNullSafe(score_decimal(earned, possible)),
               F.lit("score_mismatch")),
    )
    per_entry = e.select("tpt_id_key", "timestamp", "rule",
                         F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem"))
    return bad_ts.unionByName(per_entry).distinct()


# Reference SQL (DuckDB dialect) of the history jobs: timestamps are read as
# seconds plus a count of milliseconds, exact repeats count once.

_HISTORY_CTE = r"""
WITH h AS (SELECT DISTINCT ON (tpt_id_key, "timestamp") * FROM score_history),
p AS (SELECT *,
        epoch_ms(try_strptime(regexp_extract("timestamp",
              '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?Z$', 1), '%Y-%m-%dT%H:%M:%S'))
        + coalesce(TRY_CAST(nullif(regexp_extract("timestamp",
              '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?Z$', 3), '') AS BIGINT), 0)
        AS inst
      FROM h)
"""

UPSERT_CURRENT_SCORES_SQL = _HISTORY_CTE + """
SELECT tpt_id_key, "timestamp", run_id, doc_type, trial_year,
       CAST(cardinality(results) AS INTEGER) AS rule_count,
       CAST(len(list_filter(map_values(results), lambda v: v IS NOT NULL)) AS INTEGER)
         AS scored_count
FROM (SELECT *, row_number() OVER (PARTITION BY tpt_id_key
                                   ORDER BY inst DESC NULLS LAST, "timestamp" DESC,
                                            run_id DESC NULLS LAST) AS rn FROM p)
WHERE rn = 1
"""

LATEST_RESULTS_SQL = _HISTORY_CTE + """
SELECT tpt_id_key, CAST(rn AS INTEGER) AS rank, trial_year, "timestamp", doc_type, run_id,
       CAST(cardinality(results) AS INTEGER) AS n_entries
FROM (SELECT *, row_number() OVER (PARTITION BY tpt_id_key
                                   ORDER BY trial_year DESC NULLS LAST, inst DESC NULLS LAST,
                                            "timestamp" DESC) AS rn FROM p)
WHERE rn <= 3
"""

_CURRENT_ENTRIES_CTE = _HISTORY_CTE + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tpt_id_key
                                   ORDER BY inst DESC NULLS LAST, "timestamp" DESC,
                                            run_id DESC NULLS LAST) AS rn FROM p) WHERE rn = 1),
e AS (SELECT * FROM (SELECT tpt_id_key, doc_type, trial_year, unnest(map_keys(results)) AS rule,
                            unnest(map_values(results)) AS v FROM cur) WHERE v IS NOT NULL)
"""

MISSING_FIELD_FREQUENCY_SQL = _CURRENT_ENTRIES_CTE + """,
scored AS (SELECT rule, count(DISTINCT tpt_id_key) AS scored FROM e GROUP BY rule),
miss AS (SELECT rule, label, count(DISTINCT tpt_id_key) AS documents
         FROM (SELECT rule, tpt_id_key, unnest(v.missing_fields) AS label FROM e)
         GROUP BY rule, label)
SELECT rule, label, documents, scored, CAST(documents AS DOUBLE) / scored AS share
FROM miss JOIN scored USING (rule)
"""

COMPLETENESS_BY_CONTEXT_SQL = _CURRENT_ENTRIES_CTE + """
SELECT rule, doc_type, substring(tpt_id_key, 1, 1) AS indication,
       CASE WHEN substring(tpt_id_key, 2, 1) IN ('R', 'A', 'D') THEN substring(tpt_id_key, 2, 1)
            ELSE 'TT' END AS trial,
       trial_year, count(*) AS n, avg(CAST(v.score AS DOUBLE)) AS mean_score,
       min(CAST(v.score AS DOUBLE)) AS min_score, max(CAST(v.score AS DOUBLE)) AS max_score,
       avg(CAST(v.possible AS DOUBLE)) AS mean_possible
FROM e GROUP BY ALL
"""

EDIT_EFFECT_SQL = _HISTORY_CTE + """,
e AS (SELECT tpt_id_key, "timestamp", inst, unnest(map_keys(results)) AS rule,
             unnest(map_values(results)) AS v FROM p),
m AS (SELECT tpt_id_key, rule, "timestamp", inst, CAST(v.score AS DOUBLE) AS score,
             lag("timestamp") OVER w AS previous_timestamp, lag(inst) OVER w AS previous_inst,
             lag(CAST(v.score AS DOUBLE)) OVER w AS previous_score
      FROM e WHERE v IS NOT NULL
      WINDOW w AS (PARTITION BY tpt_id_key, rule ORDER BY inst NULLS FIRST, "timestamp"))
SELECT m.tpt_id_key, rule, "timestamp", previous_timestamp, score - previous_score AS delta,
       count(DISTINCT create_date) AS edits, max(create_date) AS last_edit
FROM m LEFT JOIN change_log c ON c.tpt_id_key = m.tpt_id_key
     AND epoch_us(create_date) > previous_inst * 1000 AND epoch_us(create_date) <= inst * 1000
WHERE previous_timestamp IS NOT NULL GROUP BY ALL
"""
