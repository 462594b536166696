"""Scoring of every current document of every rule, for the per-step reports."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.operators.documents import current_documents
from fillgauge.operators.rules import RULES_BY_TABLE, Rule, mapped_paths
from fillgauge.operators.scoring import CONTEXT, score_documents


def score_all(read: Callable[[str, list[str]], DataFrame], mappings: DataFrame, weights: DataFrame,
              want: tuple[str, ...], rules: list[Rule] | None = None,
              declared: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(rule, tpt_id_key, res) for each rule and current document of its table.

    Both rules of a table are scored on the same row, so a table is read
    and shuffled once whatever the number of its rules.  ``read`` gives a
    response table whose documents hold the listed fields, those that the
    rules' views need.  ``declared`` contexts replace those of the keys and are
    returned too, as are the fields of the document that ``keep`` names.
    """
    paths = mapped_paths(mappings)
    context = CONTEXT if declared is not None else []
    parts = []
    for table, table_rules in RULES_BY_TABLE.items():
        chosen = [r for r in table_rules if rules is None or r in rules]
        if not chosen:
            continue
        fields = sorted({f for r in chosen for f in r.view_fields()})
        current = current_documents(read(table, fields), table)
        scored = score_documents(current, chosen, paths, weights, want, declared)
        pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"r_{r.name}").alias("res"))
                          for r in chosen])
        kept = [F.col("doc")[f].alias(f) for f in keep]
        parts.append(scored.select("tpt_id_key", *context, *kept, F.inline(pairs)))
    return functools.reduce(DataFrame.unionByName, parts) \
        .select("rule", "tpt_id_key", *context, *keep, "res")
