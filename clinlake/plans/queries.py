"""Named reports over a folder of lakehouse tables.

Each function takes a session and the folder holding the input tables
(``search_pages``, ``bronze_<type>``, ``run_log_lines``, one Parquet table
each) and returns a DataFrame.  Parameters have data-derived defaults so a
report is repeatable on unchanged input: an ``as_of`` defaults to the newest
extraction time of the Bronze table it reads.  Reports whose job writes
tables write them to the lakehouse of ``lakehouse_for``.
"""

from __future__ import annotations

import functools
import secrets
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions import fhir
from clinlake.functions.digest import version_hash as digest_hash
from clinlake.functions.digest import version_hash_concat as digest_concat
from clinlake.functions.json_text import json_field
from clinlake.functions.text import parse_instant
from clinlake.operators import audit, checks, flatten, history, marts, persons, release, timeline
from clinlake.plans.gold import build_gold as run_gold
from clinlake.plans.lakehouse import (
    lakehouse_for,
    latest_instant_col,
    read_bronze,
    read_pages,
    read_run_log_lines,
)
from clinlake.schemas import RESOURCE_TYPES
from clinlake.session import configure, scratch_dir
from clinlake.sources import pages as page_ops
from clinlake.sources.tables import table_replace, table_scan



def report(fn):
    """Mark a function of (spark, tables_dir) as a report: it first applies
    the session settings the lakehouse relies on (UTC session time zone,
    dynamic partition overwrite), so text times read the same on any
    session."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run


def _as_of(df: DataFrame, as_of: datetime | None):
    """The given instant, else the newest extraction time of ``df``."""
    return as_of if as_of is not None else latest_instant_col(df)


@report
def current_silver(spark: SparkSession, tables_dir: str, resource_type: str, as_of: datetime | None = None) -> DataFrame:
    """Current Silver rows of a type: the first versions of its Bronze rows."""
    bronze = read_bronze(spark, tables_dir, resource_type)
    return history.scd2_initial_load(bronze, _as_of(bronze, as_of))


@report
def replayed_history(spark: SparkSession, tables_dir: str, resource_type: str) -> DataFrame:
    """Full history of a type from merging its Bronze runs in run order."""
    return history.scd2_replay(read_bronze(spark, tables_dir, resource_type))


# ---------------------------------------------------------------- entries


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.bundle_entries(read_pages(spark, tables_dir))


def _parsed_entries(spark: SparkSession, tables_dir: str, types: tuple[str, ...] | None = None) -> DataFrame:
    e = _entries(spark, tables_dir)
    parsed = e.select(fhir.parse_resource("resource_json").alias("r"), fhir.object_keys("resource_json").alias("k"))
    if types is not None:
        parsed = parsed.filter(F.col("r.resourceType").isin(*types))
    return parsed


@report
def bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entries(spark, tables_dir).select(
        "page_path", "run_id", "resource", "page_no", "entry_no", "stated_type", "resource_id", "entry"
    )


@report
def nested_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _entries(spark, tables_dir)
    j = "resource_json"
    return e.select(
        F.get_json_object(j, "$.id").alias("resource_id"),
        F.get_json_object(j, "$.meta.versionId").alias("version_id"),
        F.get_json_object(j, "$.meta.lastUpdated").alias("last_updated"),
        F.get_json_object(j, "$.name[0].family").alias("first_family"),
        F.get_json_object(j, "$.address[0].city").alias("first_city"),
    )


@report
def codeable_concept(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed_entries(spark, tables_dir, ("Observation", "Condition"))
    system, code, display = fhir.codeable_concept(F.col("r.code"))
    return p.select(F.col("r.id").alias("resource_id"), system.alias("system"), code.alias("code"), display.alias("display"))


@report
def first_coding_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed_entries(spark, tables_dir, ("Condition",))
    return p.select(
        F.col("r.id").alias("resource_id"),
        fhir.first_coding_code(F.col("r.clinicalStatus")).alias("clinical_status"),
        fhir.first_coding_code(F.col("r.verificationStatus")).alias("verification_status"),
    )


@report
def human_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed_entries(spark, tables_dir, ("Patient",))
    given, family, full = fhir.human_name(fhir.first(F.col("r.name")))
    return p.select(
        F.col("r.id").alias("resource_id"), given.alias("given_name"), family.alias("family_name"), full.alias("full_name")
    )


@report
def observation_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed_entries(spark, tables_dir, ("Observation",))
    value, unit, kind = fhir.observation_value(F.col("r"), F.col("k"))
    return p.select(F.col("r.id").alias("resource_id"), value.alias("value"), unit.alias("value_unit"), kind.alias("value_type"))


@report
def choice_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed_entries(spark, tables_dir, ("Observation", "Condition"))
    is_obs = F.col("r.resourceType") == "Observation"
    when = F.when(is_obs, fhir.choice_datetime(F.col("r.effectiveDateTime"), F.col("r.effectivePeriod"))).otherwise(
        fhir.choice_datetime(F.col("r.onsetDateTime"), F.col("r.onsetPeriod"))
    )
    return p.select(F.col("r.id").alias("resource_id"), F.col("r.resourceType").alias("resource_type"), when.alias("when"))


@report
def reference_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clinlake.functions.text import reference_id as ref_id

    frames = [
        read_bronze(spark, tables_dir, t).select(
            "resource_id", F.col("patient_reference").alias("reference"), ref_id("patient_reference").alias("referenced_id")
        )
        for t in ("Observation", "Condition", "Encounter")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _flatten(spark: SparkSession, tables_dir: str, resource_type: str) -> DataFrame:
    return flatten.flatten_pages(read_pages(spark, tables_dir), resource_type)


@report
def flatten_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "Patient")


@report
def flatten_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "Encounter")


@report
def flatten_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "Observation")


@report
def flatten_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flatten(spark, tables_dir, "Condition")


@report
def bronze_records(spark: SparkSession, tables_dir: str, resource_type: str = "Observation", run_id: str | None = None) -> DataFrame:
    """Bronze rows of every search of the type (or of one run)."""
    return flatten.bronze_records(read_pages(spark, tables_dir), resource_type, run_id)


@report
def lineage_columns(spark: SparkSession, tables_dir: str, resource_type: str = "Observation", run_id: str | None = None) -> DataFrame:
    return flatten.lineage_columns(read_pages(spark, tables_dir), resource_type, run_id)


@report
def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.request_summary(read_pages(spark, tables_dir))


@report
def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.page_manifest(read_pages(spark, tables_dir))


# ---------------------------------------------------------------- silver


@report
def drop_missing_keys(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    return history.drop_missing_keys(read_bronze(spark, tables_dir, resource_type))


@report
def trim_strings(spark: SparkSession, tables_dir: str, resource_type: str = "Observation") -> DataFrame:
    return history.trim_strings(read_bronze(spark, tables_dir, resource_type))


@report
def latest_per_key(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    return history.latest_per_key(read_bronze(spark, tables_dir, resource_type))


@report
def version_hash(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    t = history.trim_strings(read_bronze(spark, tables_dir, resource_type))
    return t.select("resource_id", "extraction_timestamp", digest_hash(t).alias("version_hash"))


@report
def version_hash_concat(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    b = read_bronze(spark, tables_dir, resource_type)
    return b.select("resource_id", "extraction_timestamp", digest_concat(b).alias("version_hash"))


@report
def scd2_initial_load(spark: SparkSession, tables_dir: str, resource_type: str = "Encounter", as_of: datetime | None = None) -> DataFrame:
    return current_silver(spark, tables_dir, resource_type, as_of)


@report
def scd2_adopt_table(spark: SparkSession, tables_dir: str, resource_type: str = "Patient", as_of: datetime | None = None) -> DataFrame:
    bronze = read_bronze(spark, tables_dir, resource_type)
    return history.scd2_adopt_table(history.latest_per_key(bronze), _as_of(bronze, as_of))


def _split(spark: SparkSession, tables_dir: str, resource_type: str, cutoff: datetime | None):
    """History (rows extracted before the cutoff, opened at the cutoff) and the
    batch (latest row per key of the rest).  The cutoff defaults to the newest
    extraction time, so the batch is the latest run."""
    bronze = read_bronze(spark, tables_dir, resource_type)
    c = _as_of(bronze, cutoff)
    ext = parse_instant("extraction_timestamp")
    cut = c if isinstance(c, Column) else F.lit(c).cast("timestamp")
    before = bronze.filter(ext < cut)
    after = bronze.filter(~(ext < cut) | ext.isNull())
    return history.scd2_initial_load(before, c), history.latest_per_key(after), c, after


@report
def scd2_changes(spark: SparkSession, tables_dir: str, resource_type: str = "Observation", cutoff: datetime | None = None) -> DataFrame:
    hist, batch, _, _ = _split(spark, tables_dir, resource_type, cutoff)
    return history.scd2_changes(hist, batch)


@report
def scd2_merge(
    spark: SparkSession,
    tables_dir: str,
    resource_type: str = "Observation",
    cutoff: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge the latest run into the history of all earlier runs.  ``as_of``
    defaults to the batch's newest save time (at least one second after the
    cutoff)."""
    hist, batch, c, after = _split(spark, tables_dir, resource_type, cutoff)
    if as_of is None:
        cut = c if isinstance(c, Column) else F.lit(c).cast("timestamp")
        saved = after.agg(F.max(parse_instant("saved_timestamp"))).scalar()
        as_of = F.when(saved > cut, saved).otherwise(cut + F.expr("INTERVAL 1 SECOND"))
    return history.scd2_merge(hist, batch, as_of, check_unique=False)


@report
def scd2_replay_runs(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    return replayed_history(spark, tables_dir, resource_type)


@report
def current_snapshot(spark: SparkSession, tables_dir: str, resource_type: str = "Condition") -> DataFrame:
    """Current rows of the replayed history, written as a replaceable snapshot."""
    from clinlake.sources.tables import table_replace, table_scan

    snap = history.current_snapshot(replayed_history(spark, tables_dir, resource_type))
    lake = lakehouse_for(spark)
    path = lake.snapshot(resource_type)
    table_replace(snap, path)
    return table_scan(spark, path, snap.schema)


@report
def incremental_lookback(
    spark: SparkSession, tables_dir: str, resource_type: str = "Observation", as_of: datetime | None = None, days: int = 3
) -> DataFrame:
    bronze = read_bronze(spark, tables_dir, resource_type)
    kept = history.incremental_lookback(bronze, _as_of(bronze, as_of), days)
    return kept.select("resource_id", "resource_version_id", "fhir_last_updated", "extraction_timestamp")


# ---------------------------------------------------------------- gold


def _currents(spark: SparkSession, tables_dir: str, types=RESOURCE_TYPES) -> dict[str, DataFrame]:
    return {t: current_silver(spark, tables_dir, t) for t in types}


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite the Gold table ``name`` with ``df`` and read it back."""
    from clinlake.sources.tables import table_replace, table_scan

    path = lakehouse_for(spark).gold(name)
    table_replace(df, path)
    return table_scan(spark, path, df.schema)


@report
def dim_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, marts.dim_patient(current_silver(spark, tables_dir, "Patient")), "dim_patient")


@report
def dim_condition_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, marts.dim_condition_code(current_silver(spark, tables_dir, "Condition")), "dim_condition_code")


@report
def fact_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, marts.fact_encounter(current_silver(spark, tables_dir, "Encounter")), "fact_encounter")


@report
def fact_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, marts.fact_observation(current_silver(spark, tables_dir, "Observation")), "fact_observation")


@report
def fact_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, marts.fact_condition(current_silver(spark, tables_dir, "Condition")), "fact_condition")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _currents(spark, tables_dir)
    return marts.patient_summary(
        marts.dim_patient(c["Patient"]),
        marts.fact_encounter(c["Encounter"]),
        marts.fact_observation(c["Observation"]),
        marts.fact_condition(c["Condition"]),
    )


@report
def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient summary, written as a table and registered as a view."""
    from clinlake.sources.tables import table_replace, table_scan

    s = _summary(spark, tables_dir)
    path = lakehouse_for(spark).gold("patient_summary")
    table_replace(s, path)
    out = table_scan(spark, path, s.schema)
    out.createOrReplaceTempView("patient_summary")
    return out


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dim_patient(current_silver(spark, tables_dir, "Patient"))


@report
def encounters_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    encounters = marts.fact_encounter(current_silver(spark, tables_dir, "Encounter"))
    return marts.encounters_by_patient(_dim(spark, tables_dir), encounters)


@report
def conditions_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    conditions = marts.fact_condition(current_silver(spark, tables_dir, "Condition"))
    return marts.conditions_by_patient(_dim(spark, tables_dir), conditions)


@report
def observations_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.observations_numeric(marts.fact_observation(current_silver(spark, tables_dir, "Observation")))


@report
def star_navigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    cond = current_silver(spark, tables_dir, "Condition")
    return marts.star_navigation(
        marts.fact_encounter(current_silver(spark, tables_dir, "Encounter")),
        marts.fact_observation(current_silver(spark, tables_dir, "Observation")),
        cond,
        marts.dim_condition_code(cond),
    )


@report
def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full Gold rebuild from the current Silver rows of the four tables."""
    c = _currents(spark, tables_dir)
    return run_gold(spark, lakehouse_for(spark), c, built_at=datetime.now(timezone.utc))


@report
def gold_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    built_at = datetime.now(timezone.utc)
    counts = run_gold(spark, lakehouse_for(spark), _currents(spark, tables_dir), built_at=built_at)
    return counts.withColumn("built_at", F.lit(built_at).cast("timestamp"))


# ---------------------------------------------------------------- audit


@report
def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.table_stats({f"bronze_{t.lower()}": read_bronze(spark, tables_dir, t) for t in RESOURCE_TYPES})


@report
def version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.version_summary({t: replayed_history(spark, tables_dir, t) for t in RESOURCE_TYPES})


@report
def current_flag_counts(spark: SparkSession, tables_dir: str, resource_type: str = "Patient") -> DataFrame:
    return audit.current_flag_counts(replayed_history(spark, tables_dir, resource_type))


@report
def bronze_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.bronze_type_counts([read_bronze(spark, tables_dir, t) for t in RESOURCE_TYPES])


@report
def summary_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return audit.summary_preview(_summary(spark, tables_dir), n)


@report
def distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.distinct_patients(_dim(spark, tables_dir))


@report
def distinct_patients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.distinct_patients_approx(read_bronze(spark, tables_dir, "Observation"))


@report
def activity_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.activity_by_demographic(_summary(spark, tables_dir))


@report
def top_patients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return audit.top_patients(_summary(spark, tables_dir), k)


@report
def patient_activity_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw pages alone: flatten each type, keep the latest row per id,
    and count each current patient's encounters, observations and
    conditions."""
    pages = page_ops.distinct_search_pages(read_pages(spark, tables_dir))
    latest = {t: history.latest_per_key(flatten.bronze_records(pages, t, deduped=True)) for t in RESOURCE_TYPES}
    dim = latest["Patient"].withColumnRenamed("resource_id", "patient_id")
    return marts.patient_summary(dim, latest["Encounter"], latest["Observation"], latest["Condition"])


# ---------------------------------------------------------------- jobs


def _latest_run(pages: DataFrame) -> str:
    return pages.agg(F.max("run_id").alias("r")).first()["r"]


def _prior(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: replayed_history(spark, tables_dir, t) for t in RESOURCE_TYPES}


@report
def silver_refresh(
    spark: SparkSession, tables_dir: str, resource_type: str = "Patient", as_of: datetime | None = None
) -> DataFrame:
    """Rebuild Silver of one type from all of its Bronze rows."""
    from clinlake.plans.silver import silver_refresh as refresh

    bronze = read_bronze(spark, tables_dir, resource_type)
    return refresh(spark, lakehouse_for(spark), bronze, resource_type, _as_of(bronze, as_of))


@report
def paged_search_source(spark: SparkSession, tables_dir: str, max_pages: int | None = None) -> DataFrame:
    """Read every recorded search page by page through the search source,
    following next links from each search's first URL, one task per search.
    The recorded pages table stands in for the server."""
    from clinlake.sources.paged_search import first_pages, read_searches

    searches = [r.asDict() for r in first_pages(read_pages(spark, tables_dir)).collect()]
    return read_searches(spark, searches, recorded=f"{tables_dir}/search_pages.parquet", max_pages=max_pages)


@report
def observation_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code and unit: observations, patients and numeric value statistics
    over the current observations."""
    return marts.observation_code_summary(marts.fact_observation(current_silver(spark, tables_dir, "Observation")))


@report
def latest_observation_per_patient_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's most recent current observation of every code."""
    return marts.latest_observation_per_patient_code(
        marts.fact_observation(current_silver(spark, tables_dir, "Observation"))
    )


@report
def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every time slice of the recorded search service answers."""
    from clinlake.plans.initial import initial_load as load

    return load(spark, lakehouse_for(spark), spark.read.parquet(f"{tables_dir}/load_responses.parquet"))


@report
def flatten_observation_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the stored Observation texts again, in a SQL statement."""
    from clinlake.functions.sql_functions import register_flatten_observation

    register_flatten_observation(spark)
    statement = "SELECT inline(flat) FROM (SELECT flatten_observation(raw_json) AS flat FROM {stored})"
    return spark.sql(statement, stored=read_bronze(spark, tables_dir, "Observation").select("raw_json"))


#: Fields that the flat tables lack: name, path and default.
CUSTOM_FIELDS = (
    ("source", ("meta", "source"), "unknown"),
    ("subject_name", ("subject", "display"), "unnamed"),
    ("value_system", ("valueQuantity", "system"), None),
)


@report
def custom_fields(spark: SparkSession, tables_dir: str, fields=CUSTOM_FIELDS) -> DataFrame:
    """Any nested fields of the stored resources, one row per row and field."""
    pairs = F.array(*(F.struct(F.lit(name).alias("field"), json_field("raw_json", path, default).alias("value")) for name, path, default in fields))
    tables = [read_bronze(spark, tables_dir, t).select(F.lit(t).alias("resource_type"), "resource_id", F.inline(pairs)) for t in RESOURCE_TYPES]
    return functools.reduce(DataFrame.unionByName, tables)


def _facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        marts.fact_encounter(current_silver(spark, tables_dir, "Encounter")),
        marts.fact_observation(current_silver(spark, tables_dir, "Observation")),
        marts.fact_condition(current_silver(spark, tables_dir, "Condition")),
    )


@report
def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's facts as one chronological record."""
    return timeline.patient_timeline(*_facts(spark, tables_dir))


@report
def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each finished inpatient stay, the next admission of the patient."""
    return timeline.readmissions(marts.fact_encounter(current_silver(spark, tables_dir, "Encounter")))


@report
def missing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients and encounters that facts refer to but that were never loaded."""
    facts = dict(zip(checks.FACT_KINDS, _facts(spark, tables_dir)))
    return checks.missing_references(facts, *(current_silver(spark, tables_dir, t) for t in ("Patient", "Encounter")))


@report
def invalid_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty field of the stored resources.  The resources themselves go
    to the quarantine table with their reasons, for their source to correct."""
    parts = [checks.invalid_resources(read_bronze(spark, tables_dir, t), t) for t in RESOURCE_TYPES]
    path = lakehouse_for(spark).quarantine
    table_replace(functools.reduce(DataFrame.unionByName, parts), path)
    return table_scan(spark, path).select("resource_type", "resource_id", F.inline("reasons"))


@report
def search_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update dates that no complete search has covered."""
    return checks.search_coverage(read_pages(spark, tables_dir))


@report
def version_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that changed between versions, for auditors."""
    parts = [history.field_changes(replayed_history(spark, tables_dir, t)).select(F.lit(t).alias("resource_type"), "*") for t in RESOURCE_TYPES]
    return functools.reduce(DataFrame.unionByName, parts)


@report
def summary_as_of(spark: SparkSession, tables_dir: str, at: datetime = datetime(2026, 6, 11, tzinfo=timezone.utc)) -> DataFrame:
    """The patient summary as it stood at a past instant.  Rows extracted later
    are left out before the histories are replayed."""
    then = F.lit(at).cast("timestamp")

    def in_force(resource_type: str) -> DataFrame:
        known = read_bronze(spark, tables_dir, resource_type).filter(F.coalesce(parse_instant("extraction_timestamp") <= then, F.lit(True)))
        return history.current_snapshot(history.scd2_replay(known)).filter("effective_from IS NOT NULL")

    patients, *facts = (in_force(t) for t in RESOURCE_TYPES)
    return marts.patient_summary(patients.withColumnRenamed("resource_id", "patient_id"), *facts)


@report
def run_all_resources_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every step of the ordered run reads and does to Silver, without
    running the merges."""
    pages = page_ops.distinct_search_pages(read_pages(spark, tables_dir))
    return functools.reduce(
        DataFrame.unionByName,
        [audit.step_counts(pages, replayed_history(spark, tables_dir, t), t) for t in RESOURCE_TYPES],
    )


@report
def person_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id for every person whose records lie under several patient ids."""
    return persons.person_index(current_silver(spark, tables_dir, "Patient"))


@report
def patient_record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's current record as paged bundles, written to the export
    table."""
    path = lakehouse_for(spark).record_export
    table_replace(release.patient_records(_currents(spark, tables_dir)), path)
    return table_scan(spark, path)


@report
def deidentified_release(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The clinical record without anything that identifies a patient, written
    to the release table.

    The secret behind the pseudonyms is the argument, else the session setting
    ``clinlake.release.secret``, else one drawn at random for the session."""
    secret = secret or spark.conf.get("clinlake.release.secret", None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set("clinlake.release.secret", secret)
    patients = marts.dim_patient(current_silver(spark, tables_dir, "Patient"))
    path = lakehouse_for(spark).research_release
    table_replace(release.deidentified(_facts(spark, tables_dir), patients, secret), path)
    return table_scan(spark, path)
