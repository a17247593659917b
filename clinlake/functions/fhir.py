"""FHIR datatypes as Spark schemas and null-safe column expressions.

A resource is kept as JSON text and parsed once with ``from_json`` into the
declared struct below.  Numbers are read as text, so ``72``, ``72.0`` and
``72.00`` stay distinct, and nested objects read into string fields keep every
field as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from clinlake.functions.json_text import numbers_as_text
from clinlake.functions.text import col_of, or_else, reference_id

S = StringType()

META = StructType([StructField("versionId", S), StructField("lastUpdated", S), StructField("source", S)])
CODING = StructType([StructField("system", S), StructField("code", S), StructField("display", S)])
CONCEPT = StructType([StructField("text", S), StructField("coding", ArrayType(CODING))])
REFERENCE = StructType([StructField("reference", S)])
PERIOD = StructType([StructField("start", S), StructField("end", S)])
QUANTITY = StructType([StructField("value", S), StructField("unit", S)])
HUMAN_NAME = StructType([StructField("family", S), StructField("given", ArrayType(S))])
CONTACT = StructType([StructField("system", S), StructField("value", S)])
ADDRESS = StructType(
    [StructField("city", S), StructField("state", S), StructField("country", S), StructField("postalCode", S)]
)

# Every field the flatteners read, for all four resource types.  Fields a type
# does not have parse as null.
RESOURCE_SCHEMA = StructType(
    [
        StructField("resourceType", S),
        StructField("id", S),
        StructField("meta", META),
        # Patient
        StructField("active", BooleanType()),
        StructField("gender", S),
        StructField("birthDate", S),
        StructField("name", ArrayType(HUMAN_NAME)),
        StructField("telecom", ArrayType(CONTACT)),
        StructField("address", ArrayType(ADDRESS)),
        # Encounter
        StructField("status", S),
        StructField("class", StructType([StructField("code", S)])),
        StructField("type", ArrayType(CONCEPT)),
        StructField("period", PERIOD),
        # Observation and Condition
        StructField("code", CONCEPT),
        StructField("subject", REFERENCE),
        StructField("encounter", REFERENCE),
        StructField("effectiveDateTime", S),
        StructField("effectivePeriod", PERIOD),
        StructField("valueQuantity", QUANTITY),
        StructField("valueString", S),
        StructField("valueCodeableConcept", CONCEPT),
        StructField("valueBoolean", S),
        StructField("valueInteger", S),
        StructField("clinicalStatus", CONCEPT),
        StructField("verificationStatus", CONCEPT),
        StructField("onsetDateTime", S),
        StructField("onsetPeriod", PERIOD),
        StructField("recordedDate", S),
    ]
)

ENTRY_SCHEMA = StructType([StructField("resource", S), StructField("fullUrl", S)])

# value[x] kinds read by the Observation flattener, in precedence order.
VALUE_KINDS = (
    ("valueQuantity", "Quantity"),
    ("valueString", "String"),
    ("valueCodeableConcept", "CodeableConcept"),
    ("valueBoolean", "Boolean"),
    ("valueInteger", "Integer"),
)

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def entry_resource(entry: Column | str) -> Column:
    """The resource of a Bundle entry: its ``resource`` object when present and
    non-empty, else the entry itself (a bare resource)."""
    e = col_of(entry)
    inner = F.from_json(e, ENTRY_SCHEMA, JSON_OPTIONS)["resource"]
    usable = inner.isNotNull() & inner.startswith("{") & (inner != "{}")
    return F.when(usable, inner).otherwise(e)


def parse_resource(text: Column | str) -> Column:
    """Parse resource JSON text into ``RESOURCE_SCHEMA``."""
    return F.from_json(numbers_as_text(text), RESOURCE_SCHEMA, JSON_OPTIONS)


def object_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object, null-valued keys included."""
    return F.json_object_keys(col_of(text))


def first(arr: Column) -> Column:
    """First element of an optional array; null for a null or empty array."""
    return F.get(arr, 0)


def codeable_concept(concept: Column) -> tuple[Column, Column, Column]:
    """(system, code, display) of the first coding; display falls back to the
    concept text when null or empty."""
    coding = first(concept["coding"])
    return coding["system"], coding["code"], or_else(coding["display"], concept["text"])


def first_coding_code(concept: Column) -> Column:
    """Code of the first coding, never the concept text."""
    return first(concept["coding"])["code"]


def human_name(name: Column) -> tuple[Column, Column, Column]:
    """(given_name, family_name, full_name) of one HumanName.

    Given names are joined by single spaces (``""`` when there are none).  The
    full name joins the non-empty parts with a space and is null when there are
    none."""
    given = F.coalesce(F.array_join(name["given"], " "), F.lit(""))
    family = name["family"]
    full = F.nullif(F.concat_ws(" ", F.nullif(given, F.lit("")), F.nullif(family, F.lit(""))), F.lit(""))
    return given, family, full


def choice_datetime(date_time: Column, period: Column) -> Column:
    """A choice-typed time: the dateTime variant unless null or empty, else
    the period start."""
    return or_else(date_time, period["start"])


def observation_value(r: Column, keys: Column) -> tuple[Column, Column, Column]:
    """(value, value_unit, value_type) from the first value[x] key present.

    Presence is decided on the key, so a key holding null is chosen and gives a
    null value.  Booleans read as ``True``/``False``; a concept gives its
    display, else its text, else its code."""
    has = {k: F.coalesce(F.array_contains(keys, k), F.lit(False)) for k, _ in VALUE_KINDS}
    _, cc_code, cc_display = codeable_concept(r["valueCodeableConcept"])
    boolean = F.when(F.lower(r["valueBoolean"]) == "true", F.lit("True")).when(
        F.lower(r["valueBoolean"]) == "false", F.lit("False")
    ).otherwise(r["valueBoolean"])
    value = (
        F.when(has["valueQuantity"], r["valueQuantity"]["value"])
        .when(has["valueString"], r["valueString"])
        .when(has["valueCodeableConcept"], or_else(cc_display, cc_code))
        .when(has["valueBoolean"], boolean)
        .when(has["valueInteger"], r["valueInteger"])
    )
    unit = F.when(has["valueQuantity"], r["valueQuantity"]["unit"])
    kind = F.lit(None).cast("string")
    for key, name in reversed(VALUE_KINDS):
        kind = F.when(has[key], F.lit(name)).otherwise(kind)
    return value, unit, kind


def ref_parts(ref: Column) -> tuple[Column, Column]:
    """(id, reference text) of a Reference."""
    text = ref["reference"]
    return reference_id(text), text


def states_other_type(json: Column | str, resource_type: str) -> Column:
    """True when the resource text names another type than ``resource_type``."""
    return F.coalesce(F.get_json_object(col_of(json), "$.resourceType") != resource_type, F.lit(False))
