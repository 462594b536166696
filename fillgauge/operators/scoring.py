"""Weighted completeness scores of documents.

Per document and rule the scorer computes label presence (``presence``),
looks every label up in the weights of the rule's version, status and the
key's context, waives labels whose exception token is among the upper-cased
keywords, and sums the effective weights.

Weights reach the documents as one map per context, joined on the context
columns from a table of a few dozen rows.  Everything after that join is a
per-row expression, so scoring is one narrow stage with no shuffle, however
many documents there are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions import keys
from fillgauge.operators.common import broadcast_if_small
from fillgauge.operators.presence import (
    container_gaps_sql,
    fresh,
    let_sql,
    presence_sql,
    q,
    sql_str,
    struct_sql,
)
from fillgauge.operators.rules import MappedPath, Rule

CONTEXT = ["region", "trial", "indication"]


def with_context(df: DataFrame, key: str = "tpt_id_key") -> DataFrame:
    k = F.col(key)
    return df.withColumn("region", keys.region(k)) \
        .withColumn("trial", keys.trial_type(k)) \
        .withColumn("indication", keys.indication(k))


def weight_maps(weights: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per context with a map from label to (weight, exception,
    section) for each rule, in columns ``w_0``, ``w_1``, ...

    If a table repeats a cell, the smallest row wins; such a table fails
    ``validate_rule_weights``.
    """
    cell = ["version", "status", *CONTEXT, "field"]
    one_per_cell = weights.groupBy(*cell).agg(
        F.min(F.struct("weight", "exception", "section")).alias("w"))
    maps = one_per_cell.groupBy("version", "status", *CONTEXT).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "w"))).alias("wmap"))
    # Rules side by side by grouping, whose planned size stays that of the table.  A join
    # of the rules' maps looks too large to broadcast, and documents were then shuffled
    # by context, of which there are only a few.
    return maps.groupBy(*CONTEXT).agg(*(
        F.first(F.when((F.col("version") == r.version) & (F.col("status") == r.status), F.col("wmap")), ignorenulls=True).alias(f"w_{i}")
        for i, r in enumerate(rules)))


def score_decimal(earned: Column, possible: Column) -> Column:
    """100 × earned / possible rounded half up to 4 places, as decimal(7,4).

    The rounding is floor((2·10^6·earned + possible) / (2·possible)) units of
    0.0001.  The remainder is taken off first: a decimal quotient is rounded to
    six places, which could lift a value just below a whole number.
    """
    doubled = (F.lit(2) * possible).cast("decimal(38,0)")
    total = (F.lit(2000000) * earned + possible).cast("decimal(38,0)")
    units = F.floor((total - F.pmod(total, doubled)) / doubled)
    return (units.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).try_cast("decimal(7,4)")


def score_decimal_sql(earned: str, possible: str) -> str:
    units = f"((2000000L * {earned} + {possible}) div (2L * {possible}))"
    return f"try_cast(CAST({units} AS DECIMAL(18,0)) * 0.0001BD AS DECIMAL(7,4))"


def _weighted_labels_sql(labels: str, wmap: str, keywords: str | None) -> str:
    l, x, y, k = fresh("l"), fresh("x"), fresh("y"), fresh("k")
    looked_up = (f"transform({labels}, {l} -> named_struct('label', {l}.label, "
                 f"'n_slots', {l}.n_slots, 'n_filled', {l}.n_filled, 'filled', {l}.filled, "
                 f"'w', try_element_at({wmap}, {l}.label)))")
    matched = f"filter({looked_up}, {x} -> {x}.w IS NOT NULL)"
    if keywords is None:
        waived = "false"
    else:
        waived = (f"({y}.w.exception IS NOT NULL AND "
                  f"coalesce(exists({keywords}, {k} -> upper({k}) = {y}.w.exception), false))")
    return (f"transform({matched}, {y} -> " + let_sql(waived, lambda wv: (
        f"named_struct('label', {y}.label, 'n_slots', {y}.n_slots, 'n_filled', {y}.n_filled, "
        f"'filled', {y}.filled, 'weight', {y}.w.weight, 'exception', {y}.w.exception, "
        f"'section', {y}.w.section, 'waived', {wv}, "
        f"'effective_weight', CASE WHEN {wv} THEN 0 ELSE {y}.w.weight END)")) + ")")


def _totals_sql(weighted: str) -> str:
    a, x, b, z = fresh("a"), fresh("x"), fresh("a"), fresh("x")
    earned = (f"aggregate({weighted}, 0L, ({a}, {x}) -> {a} + CASE WHEN {x}.filled "
              f"THEN CAST(coalesce({x}.effective_weight, 0) AS BIGINT) ELSE 0L END)")
    possible = (f"aggregate({weighted}, 0L, ({b}, {z}) -> {b} + "
                f"CAST(coalesce({z}.effective_weight, 0) AS BIGINT))")
    return f"named_struct('earned', {earned}, 'possible', {possible})"


def _sections_sql(weighted: str) -> str:
    s, x, y = fresh("s"), fresh("x"), fresh("x")
    names = f"array_distinct(transform({weighted}, {x} -> {x}.section))"
    mine = f"filter({weighted}, {y} -> {y}.section <=> {s})"
    return (f"transform({names}, {s} -> " + let_sql(_totals_sql(mine), lambda t: (
        f"named_struct('section', {s}, 'earned', {t}.earned, 'possible', {t}.possible)")) + ")")


def _view_sql(doc: str, rule: Rule) -> str:
    if rule.view is None:
        return doc
    return struct_sql([(f, f"{doc}.{q(f)}") for f in rule.view_fields()])


SCORE_FIELDS = ("earned", "possible", "score", "missing")
ALL_FIELDS = ("paths", "labels", "weighted", "gaps", "sections", *SCORE_FIELDS)


def rule_result_sql(doc: str, rule: Rule, paths: list[MappedPath], wmap: str,
                    want: tuple[str, ...] = SCORE_FIELDS) -> str:
    """SQL of a struct of the requested figures of one rule on one document.

    ``want`` picks among paths, labels, weighted, gaps, sections, earned,
    possible, score, missing and input; only those are computed.
    """
    dtype = rule.document_type
    leaves = [p for p in paths if p.kind == "leaf"]
    containers = [p for p in paths if p.kind == "container"]
    keywords = f"{doc}.keywords" if "keywords" in dtype.fieldNames() else None
    needs_scoring = any(f in want for f in ("labels", "weighted", "sections", "entry",
                                            "entry_input", *SCORE_FIELDS))
    needs_paths = "paths" in want or needs_scoring

    def with_presence(pres: str | None) -> str:
        def with_weighted(weighted: str | None) -> str:
            def with_totals(t: str | None) -> str:
                scored = f"(size({weighted}) > 0 AND {t}.possible > 0)" if t else None
                m, x = fresh("m"), fresh("x")
                make = {
                    "paths": lambda: f"{pres}.paths",
                    "labels": lambda: f"{pres}.labels",
                    "weighted": lambda: weighted,
                    "gaps": lambda: container_gaps_sql(doc, dtype, containers),
                    "sections": lambda: _sections_sql(weighted),
                    "earned": lambda: f"CASE WHEN {scored} THEN {t}.earned END",
                    "possible": lambda: f"CASE WHEN {scored} THEN {t}.possible END",
                    "score": lambda: (f"CASE WHEN {scored} THEN "
                                      f"{score_decimal_sql(t + '.earned', t + '.possible')} END"),
                    "missing": lambda: (
                        f"CASE WHEN {scored} THEN array_sort(array_distinct(transform("
                        f"filter({weighted}, {m} -> NOT {m}.filled AND {m}.effective_weight > 0), "
                        f"{x} -> {x}.label))) END"),
                    "input": lambda: (f"to_json({_view_sql(doc, rule)}, "
                                      f"map('ignoreNullFields', 'false'))"),
                }

                def entry(with_input: bool) -> str:
                    """The stored result of the rule: NULL when unscored."""
                    missing = (f"array_sort(array_distinct(transform(filter({weighted}, "
                               f"{m} -> NOT {m}.filled AND {m}.effective_weight > 0), "
                               f"{x} -> {x}.label)))")
                    fields = [("version", sql_str(rule.version)), ("earned", f"{t}.earned"),
                              ("possible", f"{t}.possible"),
                              ("score", score_decimal_sql(t + ".earned", t + ".possible")),
                              ("missing_fields", missing)]
                    if with_input:
                        fields.append(("input", make["input"]()))
                    return f"CASE WHEN {scored} THEN {struct_sql(fields)} END"

                make["entry"] = lambda: entry(False)
                make["entry_input"] = lambda: entry(True)
                return struct_sql([(f, make[f]()) for f in want])

            if weighted is None:
                return with_totals(None)
            return let_sql(_totals_sql(weighted), with_totals)

        if not needs_scoring:
            return with_weighted(None)
        return let_sql(_weighted_labels_sql(f"{pres}.labels", wmap, keywords), with_weighted)

    if not needs_paths:
        return with_presence(None)
    parts = tuple(f for f, needed in (("paths", "paths" in want), ("labels", needs_scoring)) if needed)
    return let_sql(presence_sql(doc, dtype, leaves, parts), with_presence)


def score_documents(current: DataFrame, rules: list[Rule], paths: dict[str, list[MappedPath]],
                    weights: DataFrame, want: tuple[str, ...] = SCORE_FIELDS,
                    declared: DataFrame | None = None) -> DataFrame:
    """Score the current documents of one table by each of ``rules``.

    ``current`` has ``tpt_id_key`` and ``doc``.  The output keeps its
    columns and adds one result struct per rule, named ``r_<rule>``.  With
    ``declared`` contexts per key, each value that is not NULL there replaces
    the one derived from the key, and the output also has the context used.
    """
    maps = broadcast_if_small(weight_maps(weights, rules))
    placed = with_context(current)
    if declared is not None:
        own = declared.select("tpt_id_key", *(F.col(c).alias(f"own_{c}") for c in CONTEXT))
        placed = placed.join(own, "tpt_id_key", "left") \
            .withColumns({c: F.coalesce(f"own_{c}", c) for c in CONTEXT})
    joined = placed.join(maps, CONTEXT, "left")
    results = [F.expr(rule_result_sql("doc", r, paths.get(r.name, []), f"w_{i}", want))
               .alias(f"r_{r.name}") for i, r in enumerate(rules)]
    return joined.select(*current.columns, *(CONTEXT if declared is not None else []), *results)


# Reference SQL (DuckDB dialect) of rule TDCompleteness_0 over the current
# trial descriptions: one slot expression per leaf of the status-0 view,
# summed per mapped label, weighted by context and waived by keyword.

_TEXT = ("({v} IS NOT NULL AND regexp_matches({v}, "
         "'[^\\x{{09}}-\\x{{0D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
         "\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]'))")


def _text(v: str) -> str:
    return _TEXT.format(v=v)


def _scalar_slot(rel: str, filled: str) -> str:
    return (f"SELECT tpt_id_key, '{rel}' AS rel, 1 AS n_slots, "
            f"CASE WHEN {filled} THEN 1 ELSE 0 END AS n_filled FROM docs")


def _list_slot(rel: str, lst: str, filled: str) -> str:
    return (f"SELECT tpt_id_key, '{rel}' AS rel, "
            f"CASE WHEN {lst} IS NULL OR len({lst}) = 0 THEN 1 ELSE len({lst}) END AS n_slots, "
            f"CASE WHEN {lst} IS NULL THEN 0 ELSE len(list_filter({lst}, lambda e: e IS NOT NULL AND "
            f"{filled})) END AS n_filled FROM docs")


def _strings_slot(rel: str, lst: str) -> str:
    return _scalar_slot(rel, f"coalesce(len(list_filter({lst}, lambda e: {_text('e')})) > 0, false)")


SCORE_TD_STATUS0_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tpt_id_key ORDER BY fetched_at DESC)
                 AS rn FROM td_responses) WHERE rn = 1),
docs AS (
  SELECT * FROM (SELECT tpt_id_key,
                        list_filter(data.trialDescriptions, lambda x: x IS NOT NULL)[1] AS d
                 FROM latest) WHERE d IS NOT NULL),
slots AS (
""" + "\nUNION ALL\n".join([
    _scalar_slot("siteType", _text("d.siteType")),
    _scalar_slot("plannedNumberOfApplications", "d.plannedNumberOfApplications IS NOT NULL"),
    _scalar_slot("numberOfReplicates", "d.numberOfReplicates IS NOT NULL"),
    _scalar_slot("experimentalSeason", _text("d.experimentalSeason")),
    _strings_slot("keywords", "d.keywords"),
    _strings_slot("projectNumbers", "d.projectNumbers"),
    _list_slot("crops.name", "d.crops", _text("e.name")),
    _list_slot("targets.name", "d.targets", _text("e.name")),
    _list_slot("trialResponsibles.siteName", "d.trialResponsibles", _text("e.siteName")),
    _list_slot("trialResponsibles.internalValue", "d.trialResponsibles", _text("e.internalValue")),
    _list_slot("trialResponsibles.testType", "d.trialResponsibles", _text("e.testType")),
    _list_slot("trialResponsibles.hasName", "d.trialResponsibles", "coalesce(e.hasName, false)"),
    _list_slot("trialResponsibles.plannedNumberOfTrials", "d.trialResponsibles",
               "e.plannedNumberOfTrials IS NOT NULL"),
]) + """
),
m AS (SELECT DISTINCT label, substr(path, instr(path, '.') + 1) AS rel
      FROM attribute_mappings WHERE rule = 'TDCompleteness_0'),
lab AS (SELECT s.tpt_id_key, m.label, sum(s.n_slots) AS ns, sum(s.n_filled) AS nf
        FROM slots s JOIN m ON m.rel = s.rel GROUP BY s.tpt_id_key, m.label),
ctx AS (SELECT tpt_id_key, d.keywords AS kw,
               substring(tpt_id_key, 1, 1) AS ind,
               CASE WHEN substring(tpt_id_key, 2, 1) IN ('R', 'A', 'D') THEN 'TBD' ELSE 'LOCAL' END
                 AS region,
               CASE WHEN substring(tpt_id_key, 2, 1) IN ('R', 'A', 'D')
                    THEN substring(tpt_id_key, 2, 1) ELSE 'TT' END AS trial
        FROM docs WHERE length(tpt_id_key) >= 2),
w AS (SELECT * FROM rule_weights WHERE version = 'completeness_TD_V1_0_0' AND status = 0),
lw AS (SELECT lab.tpt_id_key, lab.label, lab.ns = lab.nf AS filled,
              CASE WHEN w.exception IS NOT NULL
                        AND coalesce(list_contains(list_transform(ctx.kw, lambda k: upper(k)),
                                                   w.exception), false)
                   THEN 0 ELSE w.weight END AS eff
       FROM lab JOIN ctx USING (tpt_id_key)
       JOIN w ON w.field = lab.label AND w.region = ctx.region AND w.trial = ctx.trial
             AND w.indication = ctx.ind),
tot AS (SELECT tpt_id_key, sum(CASE WHEN filled THEN eff ELSE 0 END) AS earned,
               sum(eff) AS possible,
               coalesce(list_sort(list(DISTINCT label) FILTER (WHERE NOT filled AND eff > 0)), [])
                 AS missing
        FROM lw GROUP BY tpt_id_key)
SELECT docs.tpt_id_key,
       CASE WHEN possible > 0 THEN earned END AS earned,
       CASE WHEN possible > 0 THEN possible END AS possible,
       CASE WHEN possible > 0 THEN ((2000000 * earned + possible) // (2 * possible)) / 10000.0 END
         AS score,
       CASE WHEN possible > 0 THEN missing END AS missing
FROM docs LEFT JOIN tot USING (tpt_id_key)
"""
