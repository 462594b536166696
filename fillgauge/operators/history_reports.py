"""Reports over the whole result history: how long gaps last, where scores stood
at each month's end, and what stored documents score under today's rules."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.codec import zlib_decompress_pieces
from fillgauge.functions.text import history_instant_millis
from fillgauge.operators.own_rules import is_json
from fillgauge.operators.results import _HISTORY_CTE, distinct_history
from fillgauge.operators.rules import RULES, RULES_BY_NAME, mapped_paths
from fillgauge.operators.scoring import score_documents

DAY_MS = 86_400_000

SNAPSHOT_SCHEMA = ("month date, tpt_id_key string, rule string, recorded date, timestamp string, version string, "
                   "earned long, possible long, score decimal(7,4), missing_fields array<string>")


def gap_lifetimes(history: DataFrame) -> DataFrame:
    """Every stretch of successive records of a document and rule that miss a label.

    A gap opens with the first record that lists the label and closes with the
    next one that doesn't; the last columns say how long that took and whether it
    is the label's first gap.  Entries without a list of missing labels are
    passed over.
    """
    per_rule = Window.partitionBy("tpt_id_key", "rule").orderBy("instant_ms", "timestamp")
    records = (distinct_history(history)
               .select("tpt_id_key", "timestamp", "instant_ms", F.explode("results").alias("rule", "v"))
               .where(F.col("v.missing_fields").isNotNull())
               .select("tpt_id_key", "rule", "timestamp", "instant_ms", F.array_distinct("v.missing_fields").alias("labels"),
                       F.row_number().over(per_rule).alias("nth"),
                       F.lead(F.struct("timestamp", "instant_ms")).over(per_rule).alias("next")))
    per_label = Window.partitionBy("tpt_id_key", "rule", "label").orderBy("nth")
    opens = (F.col("nth") - F.lag("nth", 1, -1).over(per_label) > 1).cast("int")
    listed = (records.withColumn("label", F.explode("labels")).where(F.col("label").isNotNull())
              .withColumn("opens", opens).withColumn("occurrence", F.sum("opens").over(per_label)))
    gaps = listed.groupBy("tpt_id_key", "rule", "label", "occurrence").agg(
        F.min_by(F.struct("timestamp", "instant_ms"), "nth").alias("first"),
        F.max_by("next", "nth").alias("next"), F.count(F.lit(1)).alias("records"))
    return gaps.select("tpt_id_key", "rule", "label", F.col("first.timestamp").alias("opened"),
                       F.col("next.timestamp").alias("closed"), "records",
                       (F.col("next.instant_ms") - F.col("first.instant_ms")).alias("open_ms"),
                       F.col("occurrence").cast("int").alias("occurrence"))


def monthly_snapshots(history: DataFrame) -> DataFrame:
    """What every key's newest record said at the end of each UTC month, one row per month, key and rule.

    A record stands until a newer one replaces it whole.  Months run from the
    earliest record's to the latest one's.  Only one record per key and month
    is spread over the months that it stands for.  Records without a readable timestamp are left out.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("instant_ms") / DAY_MS).cast("int")), "month")
    dated = (history.withColumn("instant_ms", history_instant_millis(F.col("timestamp")))
             .where(F.col("instant_ms").isNotNull()).withColumn("recorded", month))
    newest = Window.partitionBy("tpt_id_key", "recorded").orderBy(
        F.col("instant_ms").desc(), F.col("timestamp").desc(), F.col("run_id").desc_nulls_last())
    last = dated.agg(F.max("recorded")).first()[0]
    following = F.lead("recorded").over(Window.partitionBy("tpt_id_key").orderBy("recorded"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last).cast("date"))
    standing = (dated.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
                .withColumn("until", until)
                .withColumn("month", F.explode(F.sequence("recorded", "until", F.expr("interval 1 month")))))
    return (standing.select("month", "tpt_id_key", "recorded", "timestamp", F.explode("results").alias("rule", "v"))
            .select("month", "tpt_id_key", "rule", "recorded", "timestamp",
                    "v.version", "v.earned", "v.possible", "v.score", "v.missing_fields"))


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Per month and rule: documents, how many were renewed, scored and complete, and their mean score."""
    scored = F.col("score").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    # Decimals add up exactly, so the mean doesn't depend on the order of rows.
    mean = F.sum("score").cast("double") / count(scored)
    return snapshots.groupBy("month", "rule").agg(
        F.count(F.lit(1)).alias("documents"), count(F.col("recorded") == F.col("month")).alias("renewed"),
        count(scored).alias("scored"), F.when(count(scored) > 0, mean).alias("mean_score"),
        count(scored & (F.size("missing_fields") == 0)).alias("complete"))


def _stored_inputs(history: DataFrame) -> DataFrame:
    """Every stored entry with the text of the document that it scored, wherever the record keeps it."""
    offloaded = F.from_json(zlib_decompress_pieces(F.col("compressed_input")), "map<string,string>")
    return (history.select("tpt_id_key", "timestamp", "results", offloaded.alias("offloaded"))
            .select("tpt_id_key", "timestamp", "offloaded", F.explode("results").alias("rule", "v"))
            .where(F.col("v").isNotNull())
            .select("tpt_id_key", "timestamp", "rule", F.col("v.score").alias("old_score"),
                    F.coalesce(F.expr("nullif(v.input, '')"), F.try_element_at("offloaded", F.col("rule"))).alias("input")))


def restated_scores(history: DataFrame, mappings: DataFrame, weights: DataFrame,
                    stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every stored entry scored again from its own stored document under the given mappings and weights.

    ``stage`` writes the entries partitioned by ``scorer`` and reads them back, so
    that each rule scans its own entries and nothing is decompressed twice.  The
    context is that of the record's key.  Copies of a record are dropped after
    scoring, when rows are small.
    """
    known = F.col("rule").isin(*RULES_BY_NAME)
    usable = is_json(F.col("input")) & F.col("input").rlike(r"^\s*\{")
    entries = stage(_stored_inputs(history)
                    .withColumn("outcome", F.when(~known, "unknown_rule").when(~usable, "no_input"))
                    .withColumn("input", F.when(F.col("outcome").isNull(), F.col("input")))
                    .withColumn("scorer", F.when(F.col("outcome").isNull(), F.col("rule")).otherwise("none")))
    record = ["tpt_id_key", "timestamp", "rule", "old_score"]
    figures = {"earned": "bigint", "possible": "bigint", "score": "decimal(7,4)", "missing": "array<string>"}
    paths = mapped_paths(mappings)
    parts = [entries.where("scorer = 'none'")
             .select(*record, "outcome", *(F.lit(None).cast(kind).alias(c) for c, kind in figures.items()))]
    for rule in RULES:
        documents = (entries.where(F.col("scorer") == rule.name)
                     .select(*record, F.from_json("input", rule.document_type).alias("doc")))
        result = F.col(f"r_{rule.name}")
        outcome = F.when(result["score"].isNull(), "unscored").otherwise("restated")
        parts.append(score_documents(documents, [rule], paths, weights)
                     .select(*record, outcome.alias("outcome"), *(result[c].cast(kind).alias(c) for c, kind in figures.items())))
    return (functools.reduce(DataFrame.unionByName, parts).dropDuplicates(["tpt_id_key", "timestamp", "rule"])
            .select("tpt_id_key", "timestamp", "rule", "outcome", "old_score", *figures,
                    (F.col("score") - F.col("old_score")).cast("decimal(8,4)").alias("delta")))


# Reference SQL (DuckDB dialect).

GAP_LIFETIMES_SQL = _HISTORY_CTE + """,
e AS (SELECT tpt_id_key, "timestamp", inst, unnest(map_keys(results)) AS rule,
             unnest(map_values(results)) AS v FROM p),
r AS (SELECT *, row_number() OVER w AS nth, lead("timestamp") OVER w AS next_timestamp, lead(inst) OVER w AS next_inst
      FROM e WHERE v.missing_fields IS NOT NULL
      WINDOW w AS (PARTITION BY tpt_id_key, rule ORDER BY inst NULLS FIRST, "timestamp")),
l AS (SELECT * EXCLUDE (v), unnest(list_distinct(v.missing_fields)) AS label FROM r),
g AS (SELECT *, nth - row_number() OVER (PARTITION BY tpt_id_key, rule, label ORDER BY nth) AS island FROM l),
s AS (SELECT tpt_id_key, rule, label, island, min_by("timestamp", nth) AS opened, min_by(inst, nth) AS opened_inst,
             max(nth) AS last, count(*) AS records FROM g GROUP BY ALL)
SELECT tpt_id_key, rule, label, opened, next_timestamp AS closed, records, next_inst - opened_inst AS open_ms,
       CAST(row_number() OVER (PARTITION BY tpt_id_key, rule, label ORDER BY island) AS INTEGER) AS occurrence
FROM s JOIN r USING (tpt_id_key, rule) WHERE r.nth = s.last
"""

MONTHLY_SCORE_SNAPSHOTS_SQL = _HISTORY_CTE + """,
d AS (SELECT *, date_trunc('month', make_timestamp(inst * 1000)) AS recorded FROM p WHERE inst IS NOT NULL),
m AS (SELECT unnest(generate_series(min(recorded), max(recorded), INTERVAL 1 MONTH)) AS month FROM d),
s AS (SELECT * FROM m JOIN d ON d.recorded <= m.month
      QUALIFY row_number() OVER (PARTITION BY month, tpt_id_key ORDER BY inst DESC, "timestamp" DESC,
                                 run_id DESC NULLS LAST) = 1),
e AS (SELECT month, recorded, unnest(map_keys(results)) AS rule, unnest(map_values(results)) AS v FROM s)
SELECT CAST(month AS DATE) AS month, rule, count(*) AS documents, count(*) FILTER (recorded = month) AS renewed,
       count(v.score) AS scored, CAST(sum(v.score) AS DOUBLE) / nullif(count(v.score), 0) AS mean_score,
       count(*) FILTER (v.score IS NOT NULL AND len(v.missing_fields) = 0) AS complete
FROM e GROUP BY ALL
"""
