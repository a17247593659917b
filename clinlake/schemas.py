"""Declared schemas of every layer.

Input JSON is schemaless, so every flat table is declared here: empty batches
and all-null columns keep their types, and a new resource type is one entry in
``FLAT_COLUMNS`` plus one projection in ``clinlake.operators.flatten``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Resource types in ingest order.
RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")

PREFIX_COLUMNS = ("resource_id", "resource_type", "resource_version_id", "fhir_last_updated")

# Flat columns per resource type, in table order; all strings except `active`.
FLAT_COLUMNS = {
    "Patient": PREFIX_COLUMNS
    + (
        "active",
        "gender",
        "birth_date",
        "family_name",
        "given_name",
        "full_name",
        "phone",
        "city",
        "state",
        "country",
        "postal_code",
    ),
    "Encounter": PREFIX_COLUMNS
    + (
        "status",
        "class_code",
        "type_system",
        "type_code",
        "type_display",
        "patient_id",
        "patient_reference",
        "period_start",
        "period_end",
    ),
    "Observation": PREFIX_COLUMNS
    + (
        "status",
        "code_system",
        "code",
        "code_display",
        "patient_id",
        "patient_reference",
        "encounter_id",
        "encounter_reference",
        "effective_datetime",
        "value",
        "value_unit",
        "value_type",
    ),
    "Condition": PREFIX_COLUMNS
    + (
        "clinical_status",
        "verification_status",
        "code_system",
        "code",
        "code_display",
        "patient_id",
        "patient_reference",
        "encounter_id",
        "encounter_reference",
        "onset_datetime",
        "recorded_date",
    ),
}

BOOLEAN_COLUMNS = frozenset({"active", "is_current"})
TIMESTAMP_COLUMNS = frozenset({"effective_from", "effective_to"})

# The resource as received, then the five lineage columns.
LINEAGE_COLUMNS = (
    "extraction_timestamp",
    "api_url_or_params",
    "api_call_timestamp",
    "saved_timestamp",
    "load_timestamp",
)
BRONZE_SUFFIX = ("raw_json",) + LINEAGE_COLUMNS

# Type 2 history columns appended to Silver rows.
HISTORY_COLUMNS = ("version_hash", "effective_from", "effective_to", "is_current")

# Columns left out of the version hash: lineage, raw text and history columns.
HASH_EXCLUDE = (
    "extraction_timestamp",
    "api_url_or_params",
    "raw_json",
    "effective_from",
    "effective_to",
    "is_current",
    "version_hash",
    "load_timestamp",
    "api_call_timestamp",
    "saved_timestamp",
)


def check_type(resource_type: str) -> str:
    """Return the resource type or raise for one the lakehouse does not know."""
    if resource_type not in FLAT_COLUMNS:
        raise ValueError(f"unknown resource type {resource_type!r}; expected one of {RESOURCE_TYPES}")
    return resource_type


def _field(name: str) -> StructField:
    if name in BOOLEAN_COLUMNS:
        return StructField(name, BooleanType(), True)
    if name in TIMESTAMP_COLUMNS:
        return StructField(name, TimestampType(), True)
    return StructField(name, StringType(), True)


def flat_schema(resource_type: str) -> StructType:
    return StructType([_field(c) for c in FLAT_COLUMNS[check_type(resource_type)]])


def bronze_columns(resource_type: str) -> tuple[str, ...]:
    return FLAT_COLUMNS[check_type(resource_type)] + BRONZE_SUFFIX


def bronze_schema(resource_type: str) -> StructType:
    return StructType([_field(c) for c in bronze_columns(resource_type)])


def silver_columns(resource_type: str) -> tuple[str, ...]:
    return bronze_columns(resource_type) + HISTORY_COLUMNS


def silver_schema(resource_type: str) -> StructType:
    return StructType([_field(c) for c in silver_columns(resource_type)])


def table_name(resource_type: str, layer: str = "bronze") -> str:
    """`bronze_patient`, `silver_observation`, ..."""
    return f"{layer}_{check_type(resource_type).lower()}"


# Landed search pages: one row per stored page.
SEARCH_PAGES_SCHEMA = StructType(
    [
        StructField("page_path", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("resource", StringType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("api_url", StringType(), True),
        StructField("api_call_timestamp", StringType(), True),
        StructField("saved_timestamp", StringType(), True),
        StructField("bundle", StringType(), True),
    ]
)

# The parts of a search Bundle the lakehouse reads.  Entries stay JSON text so
# bare resources and unknown fields survive the parse.
BUNDLE_SCHEMA = StructType(
    [
        StructField("resourceType", StringType(), True),
        StructField("id", StringType(), True),
        StructField("type", StringType(), True),
        StructField("total", StringType(), True),
        StructField(
            "link",
            ArrayType(StructType([StructField("relation", StringType()), StructField("url", StringType())])),
            True,
        ),
        StructField("entry", ArrayType(StringType()), True),
    ]
)

RUN_LOG_LINES_SCHEMA = StructType(
    [
        StructField("log_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

LAYER_STATS = StructType(
    [
        StructField("rows", LongType(), True),
        StructField("columns", ArrayType(StringType()), True),
        StructField("current_rows", LongType(), True),
    ]
)

# One ingestion log line, in either of its two layouts.
INGESTION_LINE_SCHEMA = StructType(
    [
        StructField("resource", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("raw_pages", LongType(), True),
        StructField("raw_entries", LongType(), True),
        StructField("pages", LongType(), True),
        StructField("entries", LongType(), True),
        StructField("bronze", LAYER_STATS, True),
        StructField("silver_current", LAYER_STATS, True),
        StructField("silver_scd2", LAYER_STATS, True),
        StructField("api_call_timestamp", StringType(), True),
        StructField("saved_timestamp", StringType(), True),
    ]
)

INGESTION_RUNS_SCHEMA = StructType(
    [
        StructField("log_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("resource", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("pages", LongType(), True),
        StructField("entries", LongType(), True),
        StructField("bronze_rows", LongType(), True),
        StructField("api_call_timestamp", TimestampType(), True),
        StructField("saved_timestamp", TimestampType(), True),
    ]
)
