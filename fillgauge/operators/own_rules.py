"""Rules that callers bring along, loaded from the text of their files.

Such a rule is a row of data, never part of a plan: its mapping is JSON from
paths to labels, its weights are CSV.  Every document is first reduced to the
leaf paths of its schema that it leaves unfilled.  A rule then only asks which
of its labels have one of these paths, so any number of rules costs one look at
each document, and a new rule needs no new code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.operators.presence import presence_sql
from fillgauge.operators.rules import MappedPath, schema_paths, validate_rule_weights
from fillgauge.operators.scoring import CONTEXT, score_decimal, with_context
from fillgauge.sources.schemas import DOCUMENT_TYPES

# The response table of each document type that a rule may name.
TABLES = {"TD": "td_responses", "Protocol": "protocol_responses", "Trial": "trial_responses"}

WEIGHTS_HEADER = "Field,Status,Region,Trial,Indication,Weight,Exception,Section"
_WEIGHTS_ROW = ("field string, status int, region string, trial string, indication string, "
                "weight int, exception string, section string")
# A line of CSV; quoted fields may hold commas, doubled quotes and line breaks.
_CSV_LINE = r'(?:[^"\r\n]|"[^"]*")+'

# Rule texts up to this size in all are sent to every task.
BROADCAST_TEXT_BYTES = 8 * 1024 * 1024


def is_json(text: Column) -> Column:
    """Whether a text is exactly one well-formed JSON value.

    The parser ignores what follows the first value; inside a list and inside
    an object nothing but white space may.  A member that occurs twice in an
    object makes the text unusable, since either value could be meant.
    """
    parses = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull()
              for a, b in (("[", "]"), ('{"value":', "}"))]
    return F.coalesce(parses[0] & parses[1], F.lit(False))


def read_mappings(own: DataFrame) -> DataFrame:
    """(rule, path, label) of every rule whose mapping is a JSON object."""
    return own.where(is_json(F.col("mapping"))) \
        .select("rule", F.explode(F.from_json("mapping", "map<string,string>")).alias("path", "label"))


def read_weights(own: DataFrame) -> DataFrame:
    """The weight rows of every rule; an empty exception is none.

    A value of the wrong type is NULL, which ``verdicts`` counts as a bad weight.
    """
    lines = F.regexp_extract_all("weights", F.lit(_CSV_LINE), F.lit(0))
    rows = own.select("rule", F.explode(F.slice(lines, 2, 2 ** 31 - 1)).alias("line")) \
        .select("rule", F.from_csv("line", _WEIGHTS_ROW, {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                                                          "ignoreTrailingWhiteSpace": "false"}).alias("w"))
    return rows.select("rule", "w.*").withColumn("exception", F.expr("nullif(exception, '')"))


def verdicts(own: DataFrame) -> DataFrame:
    """Every rule with ``accepted`` and, for rejected ones, the ``reason``."""
    report = validate_rule_weights(read_weights(own).withColumnRenamed("rule", "version")) \
        .select(F.col("version").alias("rule"), "missing", "duplicates", "bad_weight", "valid")
    header = F.get(F.regexp_extract_all("weights", F.lit(_CSV_LINE), F.lit(0)), F.lit(0))
    count = lambda name, text: F.when(F.col(name) > 0, F.concat(F.col(name), F.lit(text)))
    problems = F.concat_ws(
        ", ", count("missing", " weights missing"), count("duplicates", " weights repeated"),
        count("bad_weight", " weights unusable"))
    reason = (F.when(~F.col("doc_type").isin(*TABLES), "unknown document type")
              .when(~is_json(F.col("mapping")) | ~F.col("mapping").rlike(r"^\s*\{"), "mapping is not a JSON object")
              .when(~F.coalesce(header == WEIGHTS_HEADER, F.lit(False)), "weights lack the expected header")
              .when(F.col("valid").isNull(), "weights have no rows")
              .when(~F.col("valid"), problems))
    return own.join(report, "rule", "left").select("rule", "version", reason.isNull().alias("accepted"),
                                                   reason.alias("reason"))


def compiled(own: DataFrame) -> DataFrame:
    """One row per accepted rule: its labels per weight context, with their paths.

    Labels without a path to a leaf of the document schema never match and are
    left out.
    """
    spark = own.sparkSession
    leaves = spark.createDataFrame(
        [(doc_type, path) for doc_type, table in TABLES.items()
         for path, kind in schema_paths(DOCUMENT_TYPES[table]) if kind == "leaf"],
        "doc_type string, rel_path string")
    accepted = own.join(verdicts(own).where("accepted").select("rule"), "rule", "left_semi")
    labels = (read_mappings(accepted)
              .withColumn("rel_path", F.expr("if(instr(path, '.') > 0, substr(path, instr(path, '.') + 1), '')"))
              .join(accepted.select("rule", "doc_type"), "rule")
              .join(F.broadcast(leaves), ["doc_type", "rel_path"])
              .groupBy("rule", "label").agg(F.collect_set("rel_path").alias("paths")))
    weighted = (read_weights(accepted).withColumnRenamed("field", "label")
                .join(accepted.select("rule", "status"), ["rule", "status"])
                .join(labels, ["rule", "label"])
                .groupBy("rule", *CONTEXT)
                .agg(F.collect_list(F.struct("label", "weight", "exception", "paths")).alias("labels")))
    contexts = weighted.groupBy("rule").agg(F.collect_list(F.struct(*CONTEXT, "labels")).alias("contexts"))
    return accepted.select("rule", "version", "doc_type").join(contexts, "rule", "left")


def document_facts(current: DataFrame, doc_type: str) -> DataFrame:
    """What rules need of each current document: its context, unfilled leaf paths and keywords."""
    dtype = DOCUMENT_TYPES[TABLES[doc_type]]
    leaves = [MappedPath(path, path, path, kind) for path, kind in schema_paths(dtype) if kind == "leaf"]
    paths = F.expr(presence_sql("doc", dtype, leaves))["paths"]
    unfilled = F.transform(F.filter(paths, lambda p: p["n_slots"] != p["n_filled"]), lambda p: p["path"])
    keywords = F.transform("doc.keywords", F.upper) if "keywords" in dtype.fieldNames() else F.lit(None)
    return with_context(current).select("tpt_id_key", F.lit(doc_type).alias("doc_type"), *CONTEXT,
                                        unfilled.alias("unfilled"), keywords.cast("array<string>").alias("keywords"))


def _per_rule(facts: DataFrame, own: DataFrame) -> DataFrame:
    """Every document once with each rule of its type.

    Large rule sets are not broadcast.  As there are only three document types
    to join on, documents are then dealt out to parts of their type, each of
    which gets all of its rules.
    """
    rules = compiled(own)
    size = own.agg(F.sum(F.octet_length("mapping") + F.octet_length("weights"))).first()[0] or 0
    if size <= BROADCAST_TEXT_BYTES:
        return facts.join(F.broadcast(rules), "doc_type")
    parts = int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = facts.withColumn("part", F.pmod(F.xxhash64("tpt_id_key"), F.lit(parts)))
    spread = rules.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return dealt.join(spread.hint("merge"), ["doc_type", "part"])


def score(facts: DataFrame, own: DataFrame) -> DataFrame:
    """rule, version, tpt_id_key, earned, possible, score and missing labels.

    One row per accepted rule and document of its type; the figures are NULL
    when no weight applies to the document.
    """
    own_context = F.filter("contexts", lambda c: (c["region"] == F.col("region")) & (c["trial"] == F.col("trial"))
                           & (c["indication"] == F.col("indication")))
    judged = _per_rule(facts, own).withColumn("labels", F.transform(
        F.get(own_context, F.lit(0))["labels"],
        lambda l: F.struct(
            l["label"].alias("label"), (~F.arrays_overlap(l["paths"], "unfilled")).alias("filled"),
            F.when(F.coalesce(F.array_contains("keywords", l["exception"]), F.lit(False)), 0)
            .otherwise(l["weight"]).cast("bigint").alias("weight"))))
    total = lambda labels: F.aggregate(labels, F.lit(0).cast("bigint"), lambda a, l: a + l["weight"])
    missing = F.filter("labels", lambda l: ~l["filled"] & (l["weight"] > 0))
    scored = F.col("all") > 0
    return (judged.withColumns({"all": total("labels"), "got": total(F.filter("labels", lambda l: l["filled"]))})
            .select("rule", "version", "tpt_id_key", F.when(scored, F.col("got")).alias("earned"),
                    F.when(scored, F.col("all")).alias("possible"),
                    F.when(scored, score_decimal(F.col("got"), F.col("all"))).cast("double").alias("score"),
                    F.when(scored, F.array_sort(F.transform(missing, lambda l: l["label"]))).alias("missing")))
