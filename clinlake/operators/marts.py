"""Silver to Gold: a star schema of two dimensions and three facts, the
patient summary and the reporting views.

Inputs are current Silver rows (one per id).  Keys are logical: facts keep
orphan and null patient ids, and the views decide how to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.ordering import with_row_index

DIM_PATIENT_COLUMNS = (
    "patient_id",
    "gender",
    "birth_date",
    "full_name",
    "family_name",
    "given_name",
    "city",
    "state",
    "country",
    "active",
    "fhir_last_updated",
    "version_hash",
    "effective_from",
)
FACT_ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "status",
    "class_code",
    "type_code",
    "type_display",
    "period_start",
    "period_end",
    "fhir_last_updated",
)
FACT_OBSERVATION_COLUMNS = (
    "observation_id",
    "patient_id",
    "encounter_id",
    "status",
    "code",
    "code_display",
    "effective_datetime",
    "value",
    "value_unit",
    "value_type",
    "fhir_last_updated",
)
FACT_CONDITION_COLUMNS = (
    "condition_id",
    "patient_id",
    "encounter_id",
    "clinical_status",
    "code",
    "code_display",
    "onset_datetime",
    "recorded_date",
    "fhir_last_updated",
)
SUMMARY_COLUMNS = ("patient_id", "full_name", "gender", "birth_date", "city", "state")
COUNT_COLUMNS = ("encounter_count", "observation_count", "condition_count")

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _current(silver: DataFrame) -> DataFrame:
    if "is_current" in silver.columns:
        return silver.filter(F.coalesce(F.col("is_current"), F.lit(True)))
    return silver


def dim_patient(silver_patient: DataFrame) -> DataFrame:
    """One row per current patient with demographics and version lineage."""
    rows = _current(silver_patient).withColumnRenamed("resource_id", "patient_id")
    return rows.select(*DIM_PATIENT_COLUMNS)


def dim_condition_code(silver_condition: DataFrame) -> DataFrame:
    """Distinct (code_system, code, code_display) of current conditions with a
    code, numbered densely from 1 in ascending order, nulls first."""
    triples = (
        _current(silver_condition)
        .filter(F.col("code").isNotNull())
        .select("code_system", "code", "code_display")
        .distinct()
    )
    order = [F.col(c).asc_nulls_first() for c in ("code_system", "code", "code_display")]
    numbered = with_row_index(triples, order, "condition_code_sk")
    return numbered.select("condition_code_sk", "code_system", "code", "code_display")


def fact_encounter(silver_encounter: DataFrame) -> DataFrame:
    return _current(silver_encounter).withColumnRenamed("resource_id", "encounter_id").select(*FACT_ENCOUNTER_COLUMNS)


def fact_observation(silver_observation: DataFrame) -> DataFrame:
    return (
        _current(silver_observation)
        .withColumnRenamed("resource_id", "observation_id")
        .select(*FACT_OBSERVATION_COLUMNS)
    )


def fact_condition(silver_condition: DataFrame) -> DataFrame:
    return _current(silver_condition).withColumnRenamed("resource_id", "condition_id").select(*FACT_CONDITION_COLUMNS)


def _counts(fact: DataFrame, name: str) -> DataFrame:
    # Null patient ids can match nothing; dropping them first keeps them from
    # piling up on one shuffle key.  The grouped count pre-aggregates per
    # partition, so a patient with a large share of facts is one row early.
    return fact.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias(name))


def patient_summary(dim: DataFrame, encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every patient with counts of their encounters, observations and
    conditions (0 when none).  Each fact type is counted before joining, so the
    counts are never multiplied across types; orphan facts are not counted."""
    out = dim.select(*SUMMARY_COLUMNS)
    for fact, name in ((encounters, "encounter_count"), (observations, "observation_count"), (conditions, "condition_count")):
        out = out.join(_counts(fact, name), "patient_id", "left")
    return out.select(*SUMMARY_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS])


def encounters_by_patient(dim: DataFrame, encounters: DataFrame) -> DataFrame:
    d = dim.select("patient_id", "full_name", "gender")
    e = encounters.filter(F.col("patient_id").isNotNull())
    j = d.join(e, "patient_id", "inner")
    return j.select(
        "patient_id",
        "full_name",
        "gender",
        "encounter_id",
        "status",
        "class_code",
        "type_display",
        "period_start",
        "period_end",
    )


def conditions_by_patient(dim: DataFrame, conditions: DataFrame) -> DataFrame:
    d = dim.select("patient_id", "full_name")
    c = conditions.filter(F.col("patient_id").isNotNull())
    j = d.join(c, "patient_id", "inner")
    return j.select(
        "patient_id",
        "full_name",
        "condition_id",
        "clinical_status",
        "code",
        "code_display",
        "onset_datetime",
        "encounter_id",
    )


def decimal_value(c) -> F.Column:
    """The text as a double when it is a decimal number, else null."""
    text = F.trim(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def observations_numeric(observations: DataFrame) -> DataFrame:
    """Quantity observations with their value as a number; a value that is not
    a number gives null and keeps the row."""
    q = observations.filter(F.col("value_type") == "Quantity")
    return q.select(
        "observation_id",
        "patient_id",
        "encounter_id",
        "code",
        "code_display",
        decimal_value(F.col("value")).alias("value_num"),
        "value_unit",
        "effective_datetime",
    )


def _lookup_left(facts: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left lookup that sends rows with a null key around the join, so they
    never gather on one shuffle key."""
    nulls = facts.filter(F.col(on).isNull())
    keyed = facts.filter(F.col(on).isNotNull()).join(table, on, "left")
    for c in table.columns:
        if c != on:
            nulls = nulls.withColumn(c, F.lit(None).cast(table.schema[c].dataType))
    return keyed.unionByName(nulls)


def star_navigation(
    encounters: DataFrame,
    observations: DataFrame,
    silver_condition: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Follow the star's key paths: each condition to its encounter and its
    code-dimension row (matched on all three columns, nulls matching nulls),
    each observation to its encounter.  Every fact row appears once."""
    enc = encounters.select("encounter_id", F.col("status").alias("encounter_status"))
    cond = _current(silver_condition).select(
        F.lit("condition").alias("fact"),
        F.col("resource_id").alias("fact_id"),
        "encounter_id",
        "code_system",
        "code",
        "code_display",
    )
    c = codes.select(
        F.col("code_system").alias("_s"), F.col("code").alias("_c"), F.col("code_display").alias("_d"), "condition_code_sk"
    )
    with_code = cond.join(
        c,
        cond["code_system"].eqNullSafe(c["_s"]) & (cond["code"] == c["_c"]) & cond["code_display"].eqNullSafe(c["_d"]),
        "left",
    ).select("fact", "fact_id", "encounter_id", "condition_code_sk")
    obs = observations.select(
        F.lit("observation").alias("fact"),
        F.col("observation_id").alias("fact_id"),
        "encounter_id",
        F.lit(None).cast("long").alias("condition_code_sk"),
    )
    facts = with_code.unionByName(obs)
    out = _lookup_left(facts, enc, "encounter_id")
    return out.select("fact", "fact_id", "encounter_id", "encounter_status", "condition_code_sk")


def observation_code_summary(observations: DataFrame) -> DataFrame:
    """Per observation code, display and unit: how many observations and
    patients, and the count, minimum, mean and maximum of the values that read
    as numbers.  One grouped aggregation, combined per partition first."""
    rows = observations.select(
        "code",
        "code_display",
        "value_unit",
        "patient_id",
        F.when(F.col("value_type") == "Quantity", decimal_value(F.col("value"))).alias("v"),
    )
    return rows.groupBy("code", "code_display", "value_unit").agg(
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.count_distinct("patient_id").cast("long").alias("patients"),
        F.count("v").cast("long").alias("numeric_values"),
        F.min("v").alias("min_value"),
        F.avg("v").alias("mean_value"),
        F.max("v").alias("max_value"),
    )


def latest_observation_per_patient_code(observations: DataFrame) -> DataFrame:
    """For each (patient, code), the observation with the latest effective
    time (read as an instant; unreadable times lose), ties broken by the
    greater observation id.  A grouped max of a struct, so a patient with a
    large share of observations is reduced per partition before the shuffle."""
    from clinlake.functions.text import parse_instant

    keyed = observations.filter(F.col("patient_id").isNotNull() & F.col("code").isNotNull())
    best = F.max(
        F.struct(
            parse_instant("effective_datetime").alias("t"),
            F.col("observation_id").alias("id"),
            F.col("effective_datetime").alias("effective_datetime"),
            F.col("value").alias("value"),
            F.col("value_unit").alias("value_unit"),
            F.col("value_type").alias("value_type"),
        )
    ).alias("b")
    g = keyed.groupBy("patient_id", "code").agg(best)
    return g.select(
        "patient_id",
        "code",
        F.col("b.id").alias("observation_id"),
        F.col("b.effective_datetime").alias("effective_datetime"),
        F.col("b.value").alias("value"),
        F.col("b.value_unit").alias("value_unit"),
        F.col("b.value_type").alias("value_type"),
    )
