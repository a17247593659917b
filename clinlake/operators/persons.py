"""Patient records that describe one person under several ids."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.fhir import states_other_type
from clinlake.functions.json_text import numbers_as_text
from clinlake.functions.text import WHITESPACE, nonblank, strip_ws
from clinlake.operators.components import components

IDENTIFIERS = "identifier array<struct<system: string, value: string>>"


def _plain(name: str) -> Column:
    """Text without regard to case and to the amount of white space."""
    return F.lower(F.upper(F.regexp_replace(strip_ws(name), f"[{re.escape(WHITESPACE)}]+", " ")))


def person_index(patients: DataFrame) -> DataFrame:
    """patient_id, person_id (the least patient_id of the person) and records
    (the person's number of patient_ids) of every current Patient row.

    Records are linked if they share an identifier (system and value), or name,
    gender and full birth date, and are one person if links lead from one to the
    other.  Blank values link nothing.  Rows that hold another type of resource
    are left out.

    A value that many records share ties each of them to the least one, so links
    grow with the records and not with their pairs."""
    rows = patients.filter(~states_other_type("raw_json", "Patient"))
    parsed = F.from_json(numbers_as_text("raw_json"), IDENTIFIERS)["identifier"]
    each = rows.select("resource_id", F.explode(parsed).alias("i")).filter(nonblank("i.system") & nonblank("i.value"))
    by_identifier = each.select("resource_id", F.struct(strip_ws("i.system"), strip_ws("i.value"), F.lit("")).alias("shared"))
    described = rows.filter(nonblank("full_name") & nonblank("gender") & strip_ws("birth_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    by_description = described.select("resource_id", F.struct(_plain("full_name"), _plain("gender"), strip_ws("birth_date")).alias("shared"))
    keys = by_identifier.union(by_description).select("resource_id", F.sha2(F.to_json("shared"), 256).alias("key"))

    ends = keys.groupBy("key").agg(F.min("resource_id").alias("least"), F.max("resource_id").alias("greatest"))
    links = keys.join(ends.filter("least <> greatest"), "key").select(F.col("resource_id").alias("a"), F.col("least").alias("b"))
    linked = components(links)
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    found = linked.join(sizes, "component").withColumnRenamed("id", "resource_id")
    return rows.select("resource_id").join(found, "resource_id", "left").select(
        F.col("resource_id").alias("patient_id"),
        F.coalesce("component", "resource_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("records"),
    )
