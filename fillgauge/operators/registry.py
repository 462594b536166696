"""Registry checks: years, duplicate registrations and document coverage."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.functions import keys
from fillgauge.functions.text import strip_white_space
from fillgauge.operators.documents import unwrap_documents

# Registry type code of each response table.
TYPE_TABLES = {"1": "td_responses", "2": "protocol_responses", "3": "trial_responses"}


def registry_year_check(registry: DataFrame) -> DataFrame:
    """Year text against the key's year digits: null, mismatch, padded or ok."""
    year = keys.four_digit_year(F.col("field_year"))
    key_year = keys.key_year(F.col("tpt_id_key"))
    padded = strip_white_space(F.col("field_year")) != F.col("field_year")
    verdict = (F.when(year.isNull(), F.lit("null"))
               .when(key_year.isNotNull() & (key_year != year), F.lit("mismatch"))
               .when(padded, F.lit("padded"))
               .otherwise(F.lit("ok")))
    return registry.select("field_testing_id", "tpt_id_key", year.alias("year"),
                           key_year.alias("key_year"), verdict.alias("verdict"))


def duplicate_registry_keys(registry: DataFrame) -> DataFrame:
    """Keys registered two or more times, with whether the rows disagree."""
    g = registry.groupBy("tpt_id_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("field_testing_id")).alias("ids"),
        F.array_sort(F.collect_set("field_year")).alias("years"),
        F.array_sort(F.collect_set("status_code_id")).alias("statuses"),
        F.array_sort(F.collect_set("field_testing_type")).alias("types"))
    return g.where(F.col("n_rows") >= 2).withColumn(
        "conflict", (F.size("years") > 1) | (F.size("statuses") > 1) | (F.size("types") > 1))


def document_coverage_report(registry: DataFrame, responses: dict[str, DataFrame]) -> DataFrame:
    """Per registry type and year: keys with a document, failed, empty or never fetched."""
    reg = registry.select("tpt_id_key", "field_testing_type",
                          keys.year_from_text(F.col("field_year")).alias("year")).distinct()
    outcomes = functools.reduce(DataFrame.unionByName, [
        unwrap_documents(responses[table], table)
        .select("tpt_id_key", F.lit(code).alias("field_testing_type"), "outcome")
        for code, table in TYPE_TABLES.items()])
    j = reg.join(outcomes, ["tpt_id_key", "field_testing_type"], "left")
    o = F.col("outcome")
    return j.groupBy("field_testing_type", "year").agg(
        F.count_distinct("tpt_id_key").alias("keys"),
        F.count(F.when(o == "document", 1)).alias("with_document"),
        F.count(F.when(o == "failed", 1)).alias("failed"),
        F.count(F.when(o == "empty", 1)).alias("empty"),
        F.count(F.when(o.isNull(), 1)).alias("never_fetched"))


# Reference SQL (DuckDB dialect) of the registry checks.

REGISTRY_YEAR_CHECK_SQL = """
WITH y AS (
  SELECT field_testing_id, tpt_id_key, field_year,
         regexp_replace(field_year, '^\\s+|\\s+$', '', 'g') AS stripped,
         CASE WHEN regexp_matches(substring(tpt_id_key, 3, 2), '^[0-9]{2}$')
              THEN 2000 + CAST(substring(tpt_id_key, 3, 2) AS INTEGER) END AS key_year
  FROM field_testing
)
SELECT field_testing_id, tpt_id_key,
       CASE WHEN regexp_matches(stripped, '^[0-9]{4}$') THEN CAST(stripped AS INTEGER) END AS year,
       key_year,
       CASE WHEN NOT coalesce(regexp_matches(stripped, '^[0-9]{4}$'), false) THEN 'null'
            WHEN key_year IS NOT NULL AND key_year <> CAST(stripped AS INTEGER) THEN 'mismatch'
            WHEN stripped <> field_year THEN 'padded'
            ELSE 'ok' END AS verdict
FROM y
"""

DUPLICATE_REGISTRY_KEYS_SQL = """
SELECT tpt_id_key, count(*) AS n_rows,
       list_sort(list(field_testing_id)) AS ids,
       coalesce(list_sort(list(DISTINCT field_year) FILTER (WHERE field_year IS NOT NULL)),
                []) AS years,
       coalesce(list_sort(list(DISTINCT status_code_id) FILTER (WHERE status_code_id IS NOT NULL)),
                []) AS statuses,
       coalesce(list_sort(list(DISTINCT field_testing_type)
                FILTER (WHERE field_testing_type IS NOT NULL)), []) AS types,
       (count(DISTINCT field_year) > 1 OR count(DISTINCT status_code_id) > 1
        OR count(DISTINCT field_testing_type) > 1) AS conflict
FROM field_testing GROUP BY tpt_id_key HAVING count(*) >= 2
"""
