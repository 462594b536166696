"""Completeness per trial site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.text import NON_BLANK_PATTERN


def site_report(scores: DataFrame) -> DataFrame:
    """Figures per (rule, site) from each document's trialResponsibles, score and missing labels.

    A document counts once for every distinct site that it names, or for site
    NULL when it names none.  The label that most documents of a site miss is
    found from counts per label, so no list of documents is ever held; of
    equally frequent labels the first in code-point order wins.
    """
    named = F.filter(F.transform("trialResponsibles", lambda r: r["siteName"]), lambda name: name.rlike(NON_BLANK_PATTERN))
    sites = F.coalesce(F.array_distinct(named), F.array().cast("array<string>"))
    rows = scores.select("rule", "score", "missing", F.explode_outer(sites).alias("site"))
    totals = rows.groupBy("rule", "site").agg(
        F.count(F.lit(1)).alias("documents"), F.count("score").alias("scored"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.count(F.when(F.col("score").isNotNull() & (F.size("missing") == 0), 1)).alias("complete"))
    per_label = rows.select("rule", "site", F.explode("missing").alias("label")) \
        .groupBy("rule", "site", "label").agg(F.count(F.lit(1)).alias("n"))
    top = per_label.groupBy("rule", "site").agg(F.min(F.struct((-F.col("n")).alias("rank"), "label")).alias("top")) \
        .select(F.col("rule").alias("_rule"), F.col("site").alias("_site"), F.col("top.label").alias("top_missing"),
                (-F.col("top.rank")).alias("top_missing_documents"))
    return totals.join(top, (F.col("rule") == F.col("_rule")) & F.col("site").eqNullSafe(F.col("_site")), "left") \
        .drop("_rule", "_site")
