"""Facts of patients in the order in which they happened."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import nonblank, parse_instant, strip_ws
from clinlake.operators.ordering import with_group_index

#: An inpatient stay counts as a readmission up to this many hours after a discharge.
READMITTED_HOURS = 720


def clinical_instant(c: Column | str) -> Column:
    """Instant of a clinical time that has a full date, else null."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), parse_instant(text))


def patient_facts(encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Encounters, observations and conditions of patients in one table.  Facts
    without a patient are left out."""
    kinds = (
        ("encounter", encounters, "period_start", "type_code", "type_display"),
        ("observation", observations, "effective_datetime", "code", "code_display"),
        ("condition", conditions, "onset_datetime", "code", "code_display"),
    )
    parts = [
        facts.filter(nonblank("patient_id")).select(
            "patient_id",
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("fact_id"),
            clinical_instant(time).alias("happened_at"),
            F.col(code).alias("code"),
            F.col(display).alias("display"),
        )
        for kind, facts, time, code, display in kinds
    ]
    return reduce(DataFrame.unionByName, parts)


def patient_timeline(encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each patient's encounters, observations and conditions as one record:
    position counts from 1 by time (unknown times last), kind and id.  Facts
    without a patient are left out.  A patient with most of all facts is
    numbered in several tasks."""
    order = [F.col("happened_at").asc_nulls_last(), F.col("kind"), F.col("fact_id")]
    numbered = with_group_index(patient_facts(encounters, observations, conditions), "patient_id", order, "position")
    return numbered.select("patient_id", "position", "kind", "fact_id", "happened_at", "code", "display")


def readmissions(encounters: DataFrame) -> DataFrame:
    """For each finished inpatient stay the patient's next admission, and
    whether it came within ``READMITTED_HOURS``.

    An admission that starts at the moment of the discharge is a transfer.  A
    stay that ends on a date without a time lasts to the end of that day."""
    ended = strip_ws("period_end")
    day_end = F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    admissions = encounters.select(
        "encounter_id",
        "patient_id",
        clinical_instant("period_start").alias("admitted_at"),
        F.when(ended.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), clinical_instant(ended) + day_end).otherwise(clinical_instant(ended)).alias("discharged_at"),
        (F.col("status") == "finished").alias("finished"),
    ).where(
        (F.col("class_code") == "IMP")
        & nonblank("patient_id")
        & F.col("admitted_at").isNotNull()
        & F.coalesce(~F.col("status").isin("planned", "cancelled", "entered-in-error"), F.lit(True))
    )
    # One pass over admissions and discharges by time, latest first: the last admission seen is the next one.
    # At equal times discharges come first, so a transfer is not taken for a readmission.
    stays = F.col("finished") & (F.col("discharged_at") >= F.col("admitted_at"))
    events = F.array(
        F.struct(F.lit(True).alias("admission"), F.col("admitted_at").alias("at")),
        F.when(stays, F.struct(F.lit(False).alias("admission"), F.col("discharged_at").alias("at"))),
    )
    line = admissions.select("encounter_id", "patient_id", F.explode(events).alias("event")).filter("event IS NOT NULL")
    line = line.select("encounter_id", "patient_id", "event.*")
    backwards = Window.partitionBy("patient_id").orderBy(F.col("at").desc(), F.col("admission"), F.col("encounter_id").desc())
    coming = F.last(F.when(F.col("admission"), F.struct("at", "encounter_id")), ignorenulls=True)
    found = line.withColumn("next", coming.over(backwards.rowsBetween(Window.unboundedPreceding, 0))).filter(~F.col("admission"))
    hours = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next.at")) <= F.lit(READMITTED_HOURS * 3_600_000_000)
    return found.select(
        "encounter_id",
        "patient_id",
        F.col("at").alias("discharged_at"),
        F.col("next.encounter_id").alias("next_encounter_id"),
        F.col("next.at").alias("next_admitted_at"),
        F.coalesce(hours, F.lit(False)).alias("readmitted"),
    )
