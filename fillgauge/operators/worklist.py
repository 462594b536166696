"""Work list: which documents to score, with their type, year and route.

The change log is the largest table and is skewed: one template key holds
about a tenth of all rows.  Every aggregation here is a hash aggregation
with a map-side partial step, so a hot key contributes one row per input
partition to the shuffle, never its whole history to one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.functions import keys
from fillgauge.operators.common import broadcast_if_small
from fillgauge.operators.rules import rules_frame

# Lag of the scoring window behind the run time: [run - 18 h, run - 11.5 h].
WINDOW_START_LAG = timedelta(hours=18)
WINDOW_END_LAG = timedelta(hours=11, minutes=30)


def window_bounds(run_ts: datetime) -> tuple[datetime, datetime]:
    """(start, end) of the lagged window of a run at ``run_ts``."""
    return run_ts - WINDOW_START_LAG, run_ts - WINDOW_END_LAG


def changes_in_window(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Change rows with start <= create_date <= end; the range reaches the scan."""
    return changes.where(F.col("create_date").between(F.lit(start), F.lit(end)))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Distinct (tpt_id_key, create_date) pairs; NULLs are values here."""
    return changes.select("tpt_id_key", "create_date").distinct()


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """Per non-NULL key with a non-NULL time: latest, n_changes, n_distinct.

    Two hash aggregations instead of a count-distinct: first per
    (key, time), which also spreads a hot key over many tasks, then per key.
    """
    per_time = changes.where(F.col("tpt_id_key").isNotNull()) \
        .groupBy("tpt_id_key", "create_date").agg(F.count(F.lit(1)).alias("rows"))
    return (per_time.groupBy("tpt_id_key")
            .agg(F.max("create_date").alias("latest"),
                 F.sum("rows").alias("n_changes"),
                 F.count("create_date").alias("n_distinct"))
            .where(F.col("latest").isNotNull()))


def decode_registry(registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Registry rows with their type text and ``code: text`` status, distinct."""
    c = broadcast_if_small(codes)
    t = c.select(F.col("code_id").alias("_tid"), F.col("decode1").alias("doc_type"))
    s = c.select(F.col("code_id").alias("_sid"), F.col("code_value").alias("_sv"),
                 F.col("decode1").alias("_sd"))
    return (registry
            .join(t, registry["field_testing_type_code_id"] == t["_tid"], "left")
            .join(s, registry["status_code_id"] == s["_sid"], "left")
            .select("tpt_id_key", "doc_type", F.col("field_year").alias("year"),
                    F.concat(F.coalesce("_sv", F.lit("")), F.lit(": "),
                             F.coalesce("_sd", F.lit(""))).alias("status"))
            .distinct())


def registry_types(registry: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per registered key: doc_type and trial_year.

    ``Trial Description`` is renamed ``TD``; the year ignores surrounding
    white space.  A key registered several times keeps its greatest
    (trial_year, doc_type), NULL lowest.
    """
    c = broadcast_if_small(codes.select(F.col("code_id").alias("_tid"), "decode1"))
    typed = registry.join(c, registry["field_testing_type_code_id"] == c["_tid"], "left").select(
        "tpt_id_key",
        F.when(F.col("decode1") == "Trial Description", F.lit("TD"))
        .otherwise(F.col("decode1")).alias("doc_type"),
        keys.year_from_text(F.col("field_year")).alias("trial_year"),
    )
    best = typed.groupBy("tpt_id_key").agg(F.max(F.struct("trial_year", "doc_type")).alias("b"))
    return best.select("tpt_id_key", "b.doc_type", "b.trial_year")


def enrich_worklist(latest: DataFrame, registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Work-list keys with latest time, doc_type and trial_year; misses keep NULLs."""
    return latest.select("tpt_id_key", "latest") \
        .join(registry_types(registry, codes), "tpt_id_key", "left") \
        .select("tpt_id_key", "latest", "doc_type", "trial_year")


def route_documents(worklist: DataFrame) -> DataFrame:
    """Add ``route``: the doc type when the key has that type's exact length."""
    n = F.length("tpt_id_key")
    route = F.lit(None).cast("string")
    for doc_type, length in keys.ROUTE_KEY_LENGTHS.items():
        route = F.when((F.col("doc_type") == doc_type) & (n == length), F.lit(doc_type)) \
            .otherwise(route)
    return worklist.withColumn("route", route)


def restrict_to_keys(df: DataFrame, key_set: DataFrame, key: str = "tpt_id_key") -> DataFrame:
    """Rows of ``df`` whose key exactly equals one of ``key_set``'s keys."""
    ks = key_set.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(ks, df[key] == ks["_k"], "left_semi")


def ordered_worklist(worklist: DataFrame) -> DataFrame:
    """The work list in code-point order of its keys (binary string order)."""
    return worklist.orderBy("tpt_id_key")


def sample_changes(changes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct non-NULL (key, time) pairs by key, then time."""
    pairs = changes.where(F.col("tpt_id_key").isNotNull() & F.col("create_date").isNotNull()) \
        .select("tpt_id_key", "create_date").distinct()
    return pairs.orderBy("tpt_id_key", "create_date").limit(n)


def expand_rules(routed: DataFrame) -> DataFrame:
    """One task per routed key and rule: tpt_id_key, route, rule, version, status."""
    rs = F.broadcast(rules_frame(routed.sparkSession).select("route", "rule", "version", "status"))
    return routed.where(F.col("route").isNotNull()).select("tpt_id_key", "route") \
        .join(rs, "route").select("tpt_id_key", "route", "rule", "version", "status")


def worklist_from_changes(changes: DataFrame, registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Routed work list of every key in ``changes``."""
    return route_documents(enrich_worklist(latest_change_per_key(changes), registry, codes))


def worklist_from_keys(key_list: DataFrame, registry: DataFrame, codes: DataFrame,
                       year: int | None = None) -> DataFrame:
    """Routed work list of a key list, exactly as written; ``year`` overrides."""
    ks = key_list.where(F.col("tpt_id_key").isNotNull()).select("tpt_id_key").distinct() \
        .withColumn("latest", F.lit(None).cast("timestamp"))
    wl = enrich_worklist(ks, registry, codes)
    if year is not None:
        wl = wl.withColumn("trial_year", F.lit(year).cast("int"))
    return route_documents(wl)


# Reference SQL (DuckDB dialect, input tables as views) stating the results
# of the operators above for the whole change log and the default window.

CHANGES_IN_WINDOW_SQL = """
SELECT tpt_id_key, create_date, loaded_at FROM change_log
WHERE create_date BETWEEN TIMESTAMPTZ '2024-01-15 11:00:00+00'
                      AND TIMESTAMPTZ '2024-01-15 17:30:00+00'
"""

DISTINCT_CHANGES_SQL = """
SELECT DISTINCT tpt_id_key, create_date FROM change_log
"""

LATEST_CHANGE_PER_KEY_SQL = """
SELECT tpt_id_key, max(create_date) AS latest, count(*) AS n_changes,
       count(DISTINCT create_date) AS n_distinct
FROM change_log WHERE tpt_id_key IS NOT NULL
GROUP BY tpt_id_key HAVING max(create_date) IS NOT NULL
"""

DECODE_REGISTRY_SQL = """
SELECT DISTINCT f.tpt_id_key, t.decode1 AS doc_type, f.field_year AS year,
       coalesce(s.code_value, '') || ': ' || coalesce(s.decode1, '') AS status
FROM field_testing f
LEFT JOIN master_code t ON t.code_id = f.field_testing_type_code_id
LEFT JOIN master_code s ON s.code_id = f.status_code_id
"""

ENRICH_WORKLIST_SQL = """
WITH wl AS (
  SELECT tpt_id_key, max(create_date) AS latest FROM change_log
  WHERE tpt_id_key IS NOT NULL GROUP BY tpt_id_key HAVING max(create_date) IS NOT NULL
), reg AS (
  SELECT f.tpt_id_key,
         CASE WHEN m.decode1 = 'Trial Description' THEN 'TD' ELSE m.decode1 END AS doc_type,
         TRY_CAST(regexp_replace(f.field_year, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS trial_year
  FROM field_testing f LEFT JOIN master_code m ON m.code_id = f.field_testing_type_code_id
), best AS (
  SELECT tpt_id_key, doc_type, trial_year FROM (
    SELECT *, row_number() OVER (PARTITION BY tpt_id_key
                                 ORDER BY trial_year DESC NULLS LAST, doc_type DESC NULLS LAST) AS rn
    FROM reg) WHERE rn = 1
)
SELECT wl.tpt_id_key, wl.latest, best.doc_type, best.trial_year
FROM wl LEFT JOIN best ON best.tpt_id_key = wl.tpt_id_key
"""

ROUTE_DOCUMENTS_SQL = """
SELECT tpt_id_key, doc_type,
       CASE WHEN doc_type = 'TD' AND length(tpt_id_key) = 12 THEN 'TD'
            WHEN doc_type = 'Protocol' AND length(tpt_id_key) = 10 THEN 'Protocol'
            WHEN doc_type = 'Trial' AND length(tpt_id_key) = 14 THEN 'Trial' END AS route
FROM (""" + ENRICH_WORKLIST_SQL + """)
"""

RESTRICT_TO_KEYS_SQL = """
SELECT * FROM field_testing
WHERE tpt_id_key IN (SELECT tpt_id_key FROM backfill_keys WHERE tpt_id_key IS NOT NULL)
"""

SAMPLE_CHANGES_SQL = """
SELECT DISTINCT tpt_id_key, create_date FROM change_log
WHERE tpt_id_key IS NOT NULL AND create_date IS NOT NULL
ORDER BY tpt_id_key, create_date LIMIT 10
"""

EXPAND_RULES_SQL = """
WITH routed AS (""" + ROUTE_DOCUMENTS_SQL + """),
rules(route, rule, version, status) AS (VALUES
  ('TD', 'TDCompleteness_0', 'completeness_TD_V1_0_0', 0),
  ('TD', 'TDCompleteness_1', 'completeness_TD_V1_0_0', 1),
  ('Protocol', 'ProtocolCompleteness', 'completeness_Protocol_V1_0_0', 1),
  ('Trial', 'TrialCompleteness', 'completeness_Trial_V1_0_0', 1))
SELECT routed.tpt_id_key, routed.route, rules.rule, rules.version, rules.status
FROM routed JOIN rules ON rules.route = routed.route
"""
