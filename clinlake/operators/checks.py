"""Checks of what was loaded: missing references, the log against Bronze, gaps
between searches, and resources that break the rules of FHIR R4."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.json_text import MARK, mark_numbers, restore_numbers
from clinlake.functions.text import nonblank, parse_instant
from clinlake.sources.pages import distinct_search_pages, is_xml_page, next_link_of

FACT_KINDS = ("encounters", "observations", "conditions")

#: Codes that FHIR R4 allows, by type and field.
GENDERS = ("male", "female", "other", "unknown")
ENCOUNTER_STATUS = ("planned", "arrived", "triaged", "in-progress", "onleave", "finished", "cancelled", "entered-in-error", "unknown")
OBSERVATION_STATUS = ("registered", "preliminary", "final", "amended", "corrected", "cancelled", "entered-in-error", "unknown")


def missing_references(facts: Mapping[str, DataFrame], patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients and encounters that facts refer to but that are not loaded.

    ``facts`` has the fact tables by kind (see ``FACT_KINDS``); ``patients`` and
    ``encounters`` the current rows.  References are counted per id before they
    are looked up, so an id that most facts refer to is one row by then."""
    parts = []
    for kind, rows in facts.items():
        targets = [("Patient", "patient_id")] + ([("Encounter", "encounter_id")] if kind != "encounters" else [])
        for target, column in targets:
            parts.append(
                rows.filter(nonblank(column))
                .groupBy(F.lit(target).alias("target_type"), F.col(column).alias("target_id"))
                .agg(*(F.count(F.lit(1) if k == kind else F.lit(None)).alias(k) for k in FACT_KINDS))
            )
    counts = reduce(DataFrame.unionByName, parts).groupBy("target_type", "target_id").agg(*(F.sum(k).alias(k) for k in FACT_KINDS))
    loaded = patients.select(F.lit("Patient").alias("target_type"), F.col("resource_id").alias("target_id")).union(
        encounters.select(F.lit("Encounter"), "resource_id")
    )
    return counts.join(loaded, ["target_type", "target_id"], "left_anti")


def run_reconciliation(runs: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Logged searches against the Bronze rows that they left.

    One row per resource and call time on either side: ``unlogged`` rows have no
    log line, a ``lost`` search logged entries but left no rows.  repeated_rows
    are those beyond the first of rows that are equal in every column."""
    key = ["resource", "api_call_timestamp"]
    logged = runs.dropna(subset=key).groupBy(*key).agg(
        F.sum("pages").alias("logged_pages"), F.sum("entries").alias("logged_entries"), F.count(F.lit(1)).alias("lines")
    )
    parts = []
    for resource, rows in bronze.items():
        digest = F.sha2(F.to_json(F.struct(*rows.columns)), 256)
        same = rows.select(F.lit(resource).alias("resource"), parse_instant("api_call_timestamp").alias("api_call_timestamp"), digest.alias("digest"))
        parts.append(same.dropna(subset=key).groupBy(*key, "digest").agg(F.count(F.lit(1)).alias("n")))
    stored = reduce(DataFrame.unionByName, parts).groupBy(*key).agg(F.sum("n").alias("stored_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"))
    state = F.when(F.col("lines").isNull(), "unlogged").when((F.col("logged_entries") > 0) & (F.col("stored_rows") == 0), "lost").otherwise("ok")
    joined = logged.join(stored, key, "full").fillna(0, ["stored_rows", "repeated_rows"])
    return joined.select(*key, "logged_pages", "logged_entries", "stored_rows", "repeated_rows", state.alias("state"))


def search_coverage(pages: DataFrame) -> DataFrame:
    """Whether a complete search has covered each type and update date.

    A search is complete if its pages are JSON, are numbered from 0 without gaps
    and only the last has no next link.  It covers the dates from the one that
    its first page asks for to the last that had ended when it was called."""
    rows = distinct_search_pages(pages)
    first = F.col("page_no") == 0
    asked = F.regexp_extract("api_url", r"[?&]_lastUpdated=ge(\d{4}-\d\d-\d\d)", 1).try_cast("date")
    called = parse_instant("api_call_timestamp")
    last_page = F.max(F.when(next_link_of("bundle").isNull(), F.col("page_no")))
    searches = rows.groupBy("run_id", "resource").agg(
        F.max(F.when(first, asked)).alias("since"),
        F.max(F.when(first, called)).alias("called"),
        (
            ~F.bool_or(is_xml_page(rows))
            & (F.min("page_no") == 0)
            & (F.max("page_no") + 1 == F.count(F.lit(1)))
            & (F.count_if(next_link_of("bundle").isNull()) == 1)
            & (last_page == F.max("page_no"))
        ).alias("complete"),
    )
    ended = F.date_sub(F.to_date("called"), 1)
    newest = searches.agg(F.max(ended)).scalar()
    dates = searches.groupBy("resource").agg(F.min("since").alias("since")).filter(F.col("since") <= newest)
    dates = dates.select("resource", F.explode(F.sequence("since", newest)).alias("update_date"))
    covers = searches.filter(F.col("since") <= ended).select("resource", "called", "complete", F.explode(F.sequence("since", ended)).alias("update_date"))
    counts = covers.groupBy("resource", "update_date").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("complete").alias("complete_searches"),
        F.min(F.when(F.col("complete"), F.col("called"))).alias("first_covered_at"),
    )
    joined = dates.join(counts, ["resource", "update_date"], "left").fillna(0, ["searches", "complete_searches"])
    return joined.withColumn("state", F.when(F.col("complete_searches") > 0, "covered").otherwise("gap"))


def invalid_resources(rows: DataFrame, resource_type: str) -> DataFrame:
    """The rows whose ``raw_json`` breaks a rule for the fields that the flat
    tables use: resource_type, resource_id, raw_json and reasons, an array of
    (field, found).

    found is the value as sent, or null if there is none; a JSON null counts as
    absent.  A text that is no JSON object, or holds another type, has that as
    its only reason.  Repeated rows stay."""
    fields = F.from_json(mark_numbers("raw_json"), "map<string,string>")

    def inner(name: str, key: str) -> Column:
        return F.from_json(F.col("_fields")[name], "map<string,string>")[key]

    def fault(field: str, value: Column, wrong: Column) -> Column:
        number = F.translate(value, MARK, "")
        found = F.when(value.startswith(MARK), number).otherwise(restore_numbers(value))
        return F.when(wrong, F.struct(F.lit(field).alias("field"), found.alias("found")))

    def outside(value: Column, codes: tuple[str, ...]) -> Column:
        return ~F.coalesce(value.isin(*codes), F.lit(False))

    top = F.col("_fields")
    kind, own_id, gender, status = (top[name] for name in ("resourceType", "id", "gender", "status"))
    rules = [fault("id", own_id, ~F.coalesce(own_id.rlike(r"^[A-Za-z0-9.\-]{1,64}\z"), F.lit(False)))]
    if resource_type == "Patient":
        rules.append(fault("gender", gender, gender.isNotNull() & outside(gender, GENDERS)))
    elif resource_type == "Encounter":
        rules.append(fault("status", status, outside(status, ENCOUNTER_STATUS)))
    elif resource_type == "Observation":
        rules.append(fault("status", status, outside(status, OBSERVATION_STATUS)))
    elif resource_type == "Condition":
        rules.append(fault("subject", top["subject"], top["subject"].isNull()))
    times = {
        "period.start": inner("period", "start"),
        "period.end": inner("period", "end"),
        "effectiveDateTime": top["effectiveDateTime"],
        "onsetDateTime": top["onsetDateTime"],
    }
    rules += [fault(name, t, t.contains("T") & ~t.rlike(r"(Z|[+\-][0-9]{2}:[0-9]{2})\z")) for name, t in times.items()]
    amount = inner("valueQuantity", "value")
    rules.append(fault("valueQuantity.value", amount, ~amount.startswith(MARK)))
    other = ~kind.eqNullSafe(F.lit(resource_type))
    reasons = F.when(other, F.array(fault("resourceType", kind, F.lit(True)))).otherwise(F.array_compact(F.array(*rules)))
    checked = rows.select("resource_id", "raw_json", fields.alias("_fields"))
    faulty = checked.select(F.lit(resource_type).alias("resource_type"), "resource_id", "raw_json", reasons.alias("reasons"))
    return faulty.filter(F.size("reasons") > 0)
