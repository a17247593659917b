"""Raw to Bronze: flatten FHIR resources into typed rows with lineage.

Each resource type is one projection over the parsed resource struct.  The
resource text is parsed once per entry with ``from_json``; key presence for
the value[x] choice comes from ``json_object_keys`` of the same text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.fhir import (
    choice_datetime,
    codeable_concept,
    first,
    first_coding_code,
    human_name,
    object_keys,
    observation_value,
    parse_resource,
    ref_parts,
)
from clinlake.functions.text import iso_utc, parse_instant, strip_ws
from clinlake.schemas import BRONZE_SUFFIX, FLAT_COLUMNS, check_type
from clinlake.sources.pages import bundle_entries, distinct_pages, distinct_search_pages, request_summary


def _prefix(r: Column, resource_type: str) -> dict[str, Column]:
    return {
        "resource_id": r["id"],
        "resource_type": F.lit(resource_type),
        "resource_version_id": r["meta"]["versionId"],
        "fhir_last_updated": r["meta"]["lastUpdated"],
    }


def patient_columns(r: Column, keys: Column) -> dict[str, Column]:
    given, family, full = human_name(first(r["name"]))
    address = first(r["address"])
    return {
        **_prefix(r, "Patient"),
        "active": r["active"],
        "gender": r["gender"],
        "birth_date": r["birthDate"],
        "family_name": family,
        "given_name": given,
        "full_name": F.nullif(strip_ws(full), F.lit("")),
        # the first telecom value, whatever its system
        "phone": first(r["telecom"])["value"],
        "city": address["city"],
        "state": address["state"],
        "country": address["country"],
        "postal_code": address["postalCode"],
    }


def encounter_columns(r: Column, keys: Column) -> dict[str, Column]:
    system, code, display = codeable_concept(first(r["type"]))
    patient_id, patient_ref = ref_parts(r["subject"])
    return {
        **_prefix(r, "Encounter"),
        "status": r["status"],
        "class_code": r["class"]["code"],
        "type_system": system,
        "type_code": code,
        "type_display": display,
        "patient_id": patient_id,
        "patient_reference": patient_ref,
        "period_start": r["period"]["start"],
        "period_end": r["period"]["end"],
    }


def observation_columns(r: Column, keys: Column) -> dict[str, Column]:
    system, code, display = codeable_concept(r["code"])
    patient_id, patient_ref = ref_parts(r["subject"])
    encounter_id, encounter_ref = ref_parts(r["encounter"])
    value, unit, kind = observation_value(r, keys)
    return {
        **_prefix(r, "Observation"),
        "status": r["status"],
        "code_system": system,
        "code": code,
        "code_display": display,
        "patient_id": patient_id,
        "patient_reference": patient_ref,
        "encounter_id": encounter_id,
        "encounter_reference": encounter_ref,
        "effective_datetime": choice_datetime(r["effectiveDateTime"], r["effectivePeriod"]),
        "value": value,
        "value_unit": unit,
        "value_type": kind,
    }


def condition_columns(r: Column, keys: Column) -> dict[str, Column]:
    system, code, display = codeable_concept(r["code"])
    patient_id, patient_ref = ref_parts(r["subject"])
    encounter_id, encounter_ref = ref_parts(r["encounter"])
    return {
        **_prefix(r, "Condition"),
        "clinical_status": first_coding_code(r["clinicalStatus"]),
        "verification_status": first_coding_code(r["verificationStatus"]),
        "code_system": system,
        "code": code,
        "code_display": display,
        "patient_id": patient_id,
        "patient_reference": patient_ref,
        "encounter_id": encounter_id,
        "encounter_reference": encounter_ref,
        "onset_datetime": choice_datetime(r["onsetDateTime"], r["onsetPeriod"]),
        "recorded_date": r["recordedDate"],
    }


# One projection per resource type.
PROJECTIONS: dict[str, Callable[[Column, Column], dict[str, Column]]] = {
    "Patient": patient_columns,
    "Encounter": encounter_columns,
    "Observation": observation_columns,
    "Condition": condition_columns,
}


def projection(resource_type: str) -> Callable[[Column, Column], dict[str, Column]]:
    return PROJECTIONS[check_type(resource_type)]


def flatten_resources(entries: DataFrame, resource_type: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten the entries of searches for ``resource_type``.

    ``entries`` has the columns of ``bundle_entries``.  Entries of other
    searches, entries whose resource has a missing or empty id, and entries
    whose stated type differs from the searched type are dropped; repeats
    stay.  Columns in ``keep`` are carried through after the flat columns."""
    project = projection(resource_type)
    base = entries.filter(F.col("resource") == resource_type)
    parsed = base.select(
        *keep,
        parse_resource("resource_json").alias("_r"),
        object_keys("resource_json").alias("_k"),
    )
    wanted = parsed.filter((F.col("_r.resourceType") == resource_type) & (F.col("_r.id") != ""))
    cols = project(F.col("_r"), F.col("_k"))
    return wanted.select(*[cols[c].alias(c) for c in FLAT_COLUMNS[resource_type]], *keep)


def flatten_pages(pages: DataFrame, resource_type: str, keep: tuple[str, ...] = (), deduped: bool = False) -> DataFrame:
    """Flatten every entry of the distinct JSON pages searched as the type.
    Pages are made distinct before the searched type is selected, so a path
    landed twice counts once whatever its copies say."""
    check_type(resource_type)
    distinct = pages if deduped else distinct_pages(pages)
    own = distinct.filter(F.col("resource") == resource_type)
    return flatten_resources(bundle_entries(own, deduped=True), resource_type, keep)


def search_lineage(
    pages: DataFrame, extraction: Column | None = None, saved: Column | None = None, deduped: bool = False
) -> DataFrame:
    """One row per (run_id, resource) search with the five lineage values.

    ``api_url_or_params`` is the request summary; ``api_call_timestamp`` the
    earliest call time of the search's pages.  The extraction time defaults to
    the latest call time of the search (the moment its last page arrived) and
    the save time to the latest time a page was stored; load time equals save
    time.  Both can be given as columns over the per-search aggregate
    (``first_call``, ``last_call``, ``last_saved`` timestamps)."""
    distinct = pages if deduped else distinct_search_pages(pages)
    times = {
        "first_call": F.min(parse_instant("api_call_timestamp")),
        "last_call": F.max(parse_instant("api_call_timestamp")),
        "last_saved": F.max(parse_instant("saved_timestamp")),
    }
    t = request_summary(distinct, deduped=True, figures=times)
    x = extraction if extraction is not None else F.col("last_call")
    v = saved if saved is not None else F.col("last_saved")
    return t.select(
        "run_id",
        "resource",
        iso_utc(x).alias("extraction_timestamp"),
        F.col("summary").alias("api_url_or_params"),
        iso_utc(F.coalesce(F.col("first_call"), x)).alias("api_call_timestamp"),
        iso_utc(v).alias("saved_timestamp"),
        iso_utc(v).alias("load_timestamp"),
    )


def bronze_records(
    pages: DataFrame,
    resource_type: str,
    run_id: str | None = None,
    extraction: Column | None = None,
    saved: Column | None = None,
    deduped: bool = False,
) -> DataFrame:
    """Bronze rows of the searches for ``resource_type`` (one run, or all runs
    when ``run_id`` is None): the flat columns, ``raw_json`` (the resource as
    JSON text) and the lineage columns, one set of values per search.

    Pages are told apart by run, type and page number, whatever path they were
    landed under.  ``deduped`` says that ``pages`` holds each of them once."""
    check_type(resource_type)
    own = pages.filter(F.col("resource") == resource_type)
    p = own if deduped else distinct_search_pages(own)
    if run_id is not None:
        p = p.filter(F.col("run_id") == run_id)
    flat = flatten_resources(
        bundle_entries(p, deduped=True).withColumn("raw_json", F.col("resource_json")),
        resource_type,
        keep=("raw_json", "run_id", "resource"),
    )
    lineage = search_lineage(p, extraction, saved, deduped=True)
    joined = flat.join(lineage, ["run_id", "resource"], "inner")
    return joined.select(*FLAT_COLUMNS[resource_type], *BRONZE_SUFFIX)


def lineage_columns(pages: DataFrame, resource_type: str, run_id: str | None = None, **times) -> DataFrame:
    """The five lineage columns of each Bronze row, with its resource id."""
    return bronze_records(pages, resource_type, run_id, **times).select("resource_id", *BRONZE_SUFFIX[1:])
