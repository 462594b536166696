"""Explicit schemas of every input table.

Inputs are always read with these schemas, so a column that drifts in type
fails the read instead of silently changing a result.  Nested document
schemas follow the fields the document service returns for each type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STR = StringType()
INT = IntegerType()
LONG = LongType()
DBL = DoubleType()
BOOL = BooleanType()
TS = TimestampType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """Struct of nullable fields given as (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def array_of(*fields: tuple[str, DataType]) -> ArrayType:
    """List of structs of the given fields."""
    return ArrayType(struct(*fields), True)


STRINGS = ArrayType(STR, True)

# Trial description and protocol documents share one shape.
TD_DOCUMENT_TYPE = struct(
    ("tptIdKey", STR),
    ("siteType", STR),
    ("plannedNumberOfApplications", INT),
    ("numberOfReplicates", INT),
    ("experimentalSeason", STR),
    ("keywords", STRINGS),
    ("projectNumbers", STRINGS),
    ("crops", array_of(("name", STR))),
    ("targets", array_of(("name", STR))),
    ("trialResponsibles", array_of(
        ("siteName", STR), ("internalValue", STR), ("testType", STR),
        ("hasName", BOOL), ("plannedNumberOfTrials", INT))),
    ("dataDeadline", STR),
    ("gepCode", STR),
    ("gepCertification", STR),
    ("guidelines", STRINGS),
    ("plannedNumberOfAssessments", INT),
    ("controlFieldCode", STR),
    ("plannedAssessments", array_of(
        ("partRated", STR), ("sampleSize", DBL), ("sampleSizeUnit", STR),
        ("ratingDataType", STR), ("standardEvaluationId", STR), ("assessmentCode", STR),
        ("target", struct(("name", STR))), ("crop", struct(("name", STR))))),
    ("treatments", array_of(
        ("applications", array_of(
            ("applicationCode", STR), ("applicationTiming", STR),
            ("crops", array_of(("cropStageCode", STR))),
            ("products", array_of(
                ("equipment", struct(("method", STR), ("placement", STR))))))))),
)

TRIAL_DOCUMENT_TYPE = struct(
    ("tptIdKey", STR),
    ("status", STR),
    ("quality", STR),
    ("objectivesFulfilled", STR),
    ("tillageType", STR),
    ("location", struct(("city", STR), ("country", STR), ("latitude", DBL), ("longitude", DBL))),
    ("soil", struct(("texture", STR))),
    ("crops", array_of(
        ("name", STR), ("variety", STR),
        ("planting", struct(
            ("date", STR), ("rate", DBL), ("rateUnit", STR), ("seedCount", DBL),
            ("seedCountUnit", STR), ("depth", DBL), ("depthUnit", STR))))),
    ("targets", array_of(("name", STR))),
    ("treatments", array_of(
        ("applications", array_of(
            ("applicationCode", STR), ("date", STR), ("applicationTiming", STR),
            ("percentRelativeHumidity", DBL), ("airTemperature", DBL),
            ("airTemperatureUnit", STR), ("percentCloudCover", DBL), ("windStrength", STR),
            ("plantCondition", STR), ("soilMoisture", STR), ("soilCondition", STR),
            ("crops", array_of(
                ("percentageCropCoverage", DBL), ("plantingCondition", STR),
                ("cropStage", STR), ("percentageAtCropStage", DBL), ("maxCropStage", STR),
                ("percentageAtMaxCropStage", DBL), ("minCropStage", STR),
                ("percentageAtMinCropStage", DBL))),
            ("targets", array_of(
                ("targetStage", STR), ("percentageAtTargetStage", DBL),
                ("maxTargetStage", STR), ("percentageAtMaxTargetStage", DBL),
                ("minTargetStage", STR), ("percentageAtMinTargetStage", DBL))),
            ("products", array_of(
                ("equipment", struct(
                    ("method", STR), ("placement", STR), ("equipmentType", STR),
                    ("propellantType", STR), ("diluentCarrier", STR),
                    ("sprayVolume", DBL), ("sprayVolumeUnit", STR))))))),
        ("assessmentMeanValues", array_of(
            ("standardEvaluationId", STR), ("label", STR), ("target", struct(("name", STR))),
            ("targetStage", STR), ("cropStage", STR), ("partRated", STR),
            ("ratingType", STR), ("unit", STR), ("sampleSize", DBL),
            ("sampleSizeUnit", STR), ("date", STR), ("assessmentCode", STR))))),
)

# Root list of each response table, as the document service names it.
RESPONSE_ROOTS = {
    "td_responses": "trialDescriptions",
    "protocol_responses": "protocols",
    "trial_responses": "fieldtrials",
}

DOCUMENT_TYPES = {
    "td_responses": TD_DOCUMENT_TYPE,
    "protocol_responses": TD_DOCUMENT_TYPE,
    "trial_responses": TRIAL_DOCUMENT_TYPE,
}

RESULT_ENTRY_TYPE = struct(
    ("version", STR), ("earned", LONG), ("possible", LONG), ("score", DecimalType(7, 4)),
    ("missing_fields", STRINGS), ("input", STR),
)

RESULT_MAP_TYPE = MapType(STR, RESULT_ENTRY_TYPE, True)


def _response_schema(table: str) -> StructType:
    root = RESPONSE_ROOTS[table]
    return struct(
        ("tpt_id_key", STR),
        ("fetched_at", TS),
        ("data", struct((root, ArrayType(DOCUMENT_TYPES[table], True)))),
    )


SCHEMAS: dict[str, StructType] = {
    "change_log": struct(("tpt_id_key", STR), ("create_date", TS), ("loaded_at", TS)),
    "field_testing": struct(
        ("field_testing_id", LONG), ("tpt_id_key", STR), ("field_year", STR),
        ("field_testing_type", STR), ("field_testing_type_code_id", INT),
        ("status_code_id", INT)),
    "master_code": struct(("code_id", INT), ("code_value", STR), ("decode1", STR)),
    "td_reference": struct(("field_testing_id", LONG), ("td_key", STR)),
    "backfill_keys": struct(("tpt_id_key", STR)),
    "rule_weights": struct(
        ("version", STR), ("field", STR), ("status", INT), ("region", STR), ("trial", STR),
        ("indication", STR), ("weight", INT), ("exception", STR), ("section", STR)),
    "attribute_mappings": struct(("rule", STR), ("path", STR), ("label", STR)),
    "td_responses": _response_schema("td_responses"),
    "protocol_responses": _response_schema("protocol_responses"),
    "trial_responses": _response_schema("trial_responses"),
    "score_history": struct(
        ("tpt_id_key", STR), ("trial_year", INT), ("timestamp", STR), ("doc_type", STR),
        ("run_id", STR), ("results", RESULT_MAP_TYPE), ("compressed_input", BinaryType())),
    "declared_contexts": struct(
        ("tpt_id_key", STR), ("region", STR), ("trial", STR), ("indication", STR)),
    "json_responses": struct(("tpt_id_key", STR), ("fetched_at", TS), ("doc_type", STR), ("body", STR)),
    "own_rules": struct(
        ("rule", STR), ("doc_type", STR), ("version", STR), ("status", INT), ("mapping", STR), ("weights", STR)),
}
