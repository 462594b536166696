"""Completeness rules, their mappings and their weights.

A rule reads one response table, projects a view of the document, maps
dotted paths of the view to labels and weighs each label by version,
status and the context derived from the document key.  The rule set below
is configuration; the mappings and weights are tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fillgauge.functions import keys
from fillgauge.operators.common import broadcast_if_small
from fillgauge.sources.schemas import DOCUMENT_TYPES, RESPONSE_ROOTS


@dataclass(frozen=True)
class Rule:
    """One completeness rule.

    ``view`` lists the top-level document fields the rule reads, in the
    order its stored input keeps them; ``None`` means every field.
    """

    name: str
    route: str
    table: str
    version: str
    status: int
    view: tuple[str, ...] | None

    @property
    def root(self) -> str:
        return RESPONSE_ROOTS[self.table]

    @property
    def document_type(self) -> StructType:
        return DOCUMENT_TYPES[self.table]

    def view_fields(self) -> list[str]:
        """Top-level fields of the view, in document order for a full view."""
        if self.view is None:
            return list(self.document_type.fieldNames())
        return list(self.view)

    def reads(self, field: str) -> bool:
        """Whether a path below ``field`` can count; a partial view has the key only to identify the document."""
        if self.view is None:
            return field in self.document_type.fieldNames()
        return field in self.view and field != "tptIdKey"


# Status-0 view of a trial description: site, responsibles, crops, targets.
TD_STATUS0_VIEW = (
    "tptIdKey", "siteType", "plannedNumberOfApplications", "numberOfReplicates",
    "experimentalSeason", "keywords", "projectNumbers", "crops", "targets", "trialResponsibles",
)
# Status-1 view: GEP, planned assessments and applications.
TD_STATUS1_VIEW = (
    "tptIdKey", "plannedNumberOfApplications", "keywords", "dataDeadline", "gepCode",
    "gepCertification", "guidelines", "plannedNumberOfAssessments", "controlFieldCode",
    "plannedAssessments", "treatments",
)

TD_STATUS0 = Rule("TDCompleteness_0", "TD", "td_responses", "completeness_TD_V1_0_0", 0,
                  TD_STATUS0_VIEW)
TD_STATUS1 = Rule("TDCompleteness_1", "TD", "td_responses", "completeness_TD_V1_0_0", 1,
                  TD_STATUS1_VIEW)
PROTOCOL = Rule("ProtocolCompleteness", "Protocol", "protocol_responses",
                "completeness_Protocol_V1_0_0", 1, None)
TRIAL = Rule("TrialCompleteness", "Trial", "trial_responses", "completeness_Trial_V1_0_0", 1,
             None)

RULES: tuple[Rule, ...] = (TD_STATUS0, TD_STATUS1, PROTOCOL, TRIAL)
RULES_BY_NAME = {r.name: r for r in RULES}
RULES_BY_TABLE: dict[str, tuple[Rule, ...]] = {
    t: tuple(r for r in RULES if r.table == t) for t in RESPONSE_ROOTS
}


def rules_frame(spark: SparkSession) -> DataFrame:
    """The rule set as a small table: rule, route, table, version, status."""
    return spark.createDataFrame(
        [(r.name, r.route, r.table, r.version, r.status) for r in RULES],
        "rule string, route string, response_table string, version string, status int",
    )


def schema_paths(dtype: StructType) -> list[tuple[str, str]]:
    """Every dotted field path of a document schema with its kind.

    Lists are walked through to their elements.  A scalar or a list of
    scalars is a ``leaf``; a struct or a list of structs is a ``container``.
    """
    out: list[tuple[str, str]] = []

    def walk(prefix: str, t: DataType) -> None:
        for f in t.fields:
            path = f"{prefix}{f.name}"
            inner = f.dataType
            while isinstance(inner, ArrayType):
                inner = inner.elementType
            if isinstance(inner, StructType):
                out.append((path, "container"))
                walk(path + ".", inner)
            else:
                out.append((path, "leaf"))

    walk("", dtype)
    return out


def schema_path_frame(spark: SparkSession) -> DataFrame:
    """(rule, rel_path, kind, in_view) for every path of every rule's schema."""
    rows = []
    for r in RULES:
        for path, kind in schema_paths(r.document_type):
            rows.append((r.name, path, kind, r.reads(path.split(".", 1)[0])))
    return spark.createDataFrame(rows, "rule string, rel_path string, kind string, in_view boolean")


def load_attribute_mappings(mappings: DataFrame) -> DataFrame:
    """Classify every mapped path against the document schema of its rule.

    One row per (rule, path): label, root (text before the first dot),
    rel_path (the rest), kind (``leaf``, ``container`` or ``absent``) and
    in_view (the first segment of rel_path is a field the rule reads).
    Exact repeats count once.
    """
    spark = mappings.sparkSession
    m = (mappings.select("rule", "path", "label").distinct()
         .withColumn("root", F.substring_index("path", ".", 1))
         .withColumn("rel_path", F.when(F.instr("path", ".") > 0,
                                        F.expr("substr(path, instr(path, '.') + 1)"))
                     .otherwise(F.lit(""))))
    known = F.broadcast(schema_path_frame(spark))
    return (m.join(known, ["rule", "rel_path"], "left")
            .select("rule", "path", "label", "root", "rel_path",
                    F.coalesce("kind", F.lit("absent")).alias("kind"),
                    F.coalesce("in_view", F.lit(False)).alias("in_view")))


@dataclass(frozen=True)
class MappedPath:
    path: str
    label: str
    rel_path: str
    kind: str

    @property
    def segments(self) -> list[str]:
        return self.rel_path.split(".")


def mapped_paths(mappings: DataFrame) -> dict[str, list[MappedPath]]:
    """In-view leaf and container paths of each rule, for compiling the scorer.

    Only paths that the rule's document schema has reach the driver, however
    many rows the mapping holds.
    """
    rows = (load_attribute_mappings(mappings)
            .where(F.col("in_view") & (F.col("kind") != "absent")).collect())
    out: dict[str, list[MappedPath]] = {r.name: [] for r in RULES}
    for row in sorted(rows, key=lambda x: (x.rule, x.path)):
        out[row.rule].append(MappedPath(row.path, row.label, row.rel_path, row.kind))
    return out


def mapping_coverage(mappings: DataFrame) -> DataFrame:
    """Per rule: how its mapping paths line up with the fields its view reads."""
    m = load_attribute_mappings(mappings)
    leaf_in = (F.col("kind") == "leaf") & F.col("in_view")
    cont_in = (F.col("kind") == "container") & F.col("in_view")
    return m.groupBy("rule").agg(
        F.count_distinct("path").alias("entries"),
        F.count(F.when(leaf_in, 1)).alias("leaves_in_view"),
        F.count(F.when(cont_in, 1)).alias("containers_in_view"),
        F.count(F.when(F.col("kind").isin("leaf", "container") & ~F.col("in_view"), 1))
        .alias("outside_view"),
        F.count(F.when(F.col("kind") == "absent", 1)).alias("absent"),
        F.count_distinct(F.when(leaf_in, F.col("label"))).alias("labels_in_view"),
    )


def rule_weights_of(weights: DataFrame, rule_set: DataFrame) -> DataFrame:
    """Weight rows of each rule's version and status, tagged with the rule."""
    return weights.join(F.broadcast(rule_set.select("rule", "version", "status")),
                        ["version", "status"])


def label_weight_mismatch(mappings: DataFrame, weights: DataFrame) -> DataFrame:
    """Mapped labels without a weight row and weight labels no mapping uses."""
    spark = mappings.sparkSession
    rule_set = rules_frame(spark)
    mapped = (load_attribute_mappings(mappings)
              .where((F.col("kind") == "leaf") & F.col("in_view"))
              .select("rule", "label").distinct())
    weighted = (rule_weights_of(weights, rule_set)
                .select("rule", F.col("field").alias("label")).distinct())
    mapping_only = mapped.join(weighted, ["rule", "label"], "left_anti") \
        .withColumn("side", F.lit("mapping_only"))
    weights_only = weighted.join(mapped, ["rule", "label"], "left_anti") \
        .withColumn("side", F.lit("weights_only"))
    sides = mapping_only.unionByName(weights_only)
    other = (mapped.withColumn("side", F.lit("weights_only"))
             .unionByName(weighted.withColumn("side", F.lit("mapping_only")))
             .select("rule", "side", F.col("label").alias("other"),
                     F.lower("label").alias("folded")))
    near = (sides.withColumn("folded", F.lower("label"))
            .join(other, ["rule", "side", "folded"], "left")
            .groupBy("rule", "label", "side").agg(F.min("other").alias("near_match")))
    return near.select("rule", "label", "side", "near_match")


def validate_rule_weights(weights: DataFrame) -> DataFrame:
    """Per version: labels, contexts, missing and duplicate cells, bad weights."""
    cell = ["field", "status", "region", "trial", "indication"]
    per_version = weights.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("field", "status")).alias("n_labels"),
        F.count_distinct(F.struct("region", "trial", "indication")).alias("n_contexts"),
        F.count_distinct(F.struct(*cell)).alias("n_cells"),
        F.count(F.when(F.col("weight").isNull() | (F.col("weight") < 0), 1)).alias("bad_weight"),
    )
    return per_version.select(
        "version", "n_rows", "n_labels", "n_contexts",
        (F.col("n_labels") * F.col("n_contexts") - F.col("n_cells")).alias("missing"),
        (F.col("n_rows") - F.col("n_cells")).alias("duplicates"),
        "bad_weight",
    ).withColumn("valid", (F.col("missing") == 0) & (F.col("duplicates") == 0)
                 & (F.col("bad_weight") == 0))


def require_valid_weights(weights: DataFrame, versions: list[str]) -> None:
    """Fail the run when a version in use is missing or not a complete, clean table."""
    report = validate_rule_weights(weights.where(F.col("version").isin(*versions))) \
        .select("version", "valid").collect()
    valid = {r.version for r in report if r.valid}
    bad = sorted(set(versions) - valid)
    if bad:
        raise ValueError(f"rule weights not valid for versions {bad}")


def rule_weight_totals(weights: DataFrame) -> DataFrame:
    """Total weight per version, status and context."""
    positive = F.col("weight") > 0
    return weights.groupBy("version", "status", "region", "trial", "indication").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.when(positive, 1)).alias("required"),
        F.coalesce(F.sum(F.when(F.col("exception").isNotNull(), F.col("weight"))), F.lit(0))
        .cast("bigint").alias("waivable"),
        F.array_sort(F.collect_set(F.when(positive, F.col("section")))).alias("sections"),
    )


def rule_context(registry: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight context of each registered key and whether any weight row has it."""
    contexts = weights.select("region", "trial", "indication").distinct() \
        .withColumn("has_weights", F.lit(True))
    k = F.col("tpt_id_key")
    ctx = registry.select("tpt_id_key").distinct().select(
        "tpt_id_key",
        keys.indication(k).alias("indication"),
        keys.region(k).alias("region"),
        keys.trial_type(k).alias("trial"),
    )
    return (ctx.join(broadcast_if_small(contexts), ["region", "trial", "indication"], "left")
            .select("tpt_id_key", "indication", "region", "trial",
                    F.coalesce("has_weights", F.lit(False)).alias("has_weights")))


# Reference SQL (DuckDB dialect) of the weight-table reports.

RULE_WEIGHT_TOTALS_SQL = """
SELECT version, status, region, trial, indication,
       coalesce(sum(weight), 0) AS total, count(*) FILTER (WHERE weight > 0) AS required,
       coalesce(sum(weight) FILTER (WHERE exception IS NOT NULL), 0) AS waivable,
       coalesce(list_sort(list(DISTINCT section) FILTER (WHERE weight > 0)), []) AS sections
FROM rule_weights GROUP BY version, status, region, trial, indication
"""

VALIDATE_RULE_WEIGHTS_SQL = """
WITH v AS (
  SELECT version, count(*) AS n_rows,
         count(DISTINCT field || chr(1) || status) AS n_labels,
         count(DISTINCT region || chr(1) || trial || chr(1) || indication) AS n_contexts,
         count(DISTINCT field || chr(1) || status || chr(1) || region || chr(1) || trial
               || chr(1) || indication) AS n_cells,
         count(*) FILTER (WHERE weight IS NULL OR weight < 0) AS bad_weight
  FROM rule_weights GROUP BY version)
SELECT version, n_rows, n_labels, n_contexts, n_labels * n_contexts - n_cells AS missing,
       n_rows - n_cells AS duplicates, bad_weight,
       (n_labels * n_contexts - n_cells = 0 AND n_rows - n_cells = 0 AND bad_weight = 0) AS valid
FROM v
"""

RULE_CONTEXT_SQL = """
WITH k AS (SELECT DISTINCT tpt_id_key FROM field_testing),
c AS (SELECT tpt_id_key,
             CASE WHEN length(tpt_id_key) >= 1 THEN substring(tpt_id_key, 1, 1) END AS indication,
             CASE WHEN length(tpt_id_key) >= 2 THEN
                  CASE WHEN substring(tpt_id_key, 2, 1) IN ('R', 'A', 'D') THEN 'TBD'
                       ELSE 'LOCAL' END END AS region,
             CASE WHEN length(tpt_id_key) >= 2 THEN
                  CASE WHEN substring(tpt_id_key, 2, 1) IN ('R', 'A', 'D')
                       THEN substring(tpt_id_key, 2, 1) ELSE 'TT' END END AS trial
      FROM k)
SELECT c.*, EXISTS (SELECT 1 FROM rule_weights w WHERE w.region = c.region
                      AND w.trial = c.trial AND w.indication = c.indication) AS has_weights
FROM c
"""
