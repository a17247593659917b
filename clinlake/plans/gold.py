"""Full rebuild of Gold from current Silver rows."""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clinlake.operators import marts
from clinlake.plans.lakehouse import Lakehouse
from clinlake.sources.tables import table_replace, table_scan

GOLD_TABLES = (
    "dim_patient",
    "dim_condition_code",
    "fact_encounter",
    "fact_observation",
    "fact_condition",
    "patient_summary",
)
VIEWS = ("encounters_by_patient", "conditions_by_patient", "observations_numeric", "patient_summary")


def _write(df: DataFrame, path: str) -> int:
    """Overwrite the table and count its rows on the way."""
    seen = Observation()
    table_replace(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get.get("rows") or 0)


def build_gold(
    spark: SparkSession,
    lake: Lakehouse,
    current: Mapping[str, DataFrame],
    built_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the two dimensions, three facts and the patient summary from
    the current Silver rows of each type, register the four views and append
    one Gold log line.  Returns one row per built table: output, rows."""
    built_at = built_at or datetime.now(timezone.utc)
    # Two tables are made from the current conditions; their columns are kept until both are written.
    conditions = current["Condition"].select("code_system", "resource_id", *marts.FACT_CONDITION_COLUMNS[1:]).persist()
    tables = {
        "fact_observation": marts.fact_observation(current["Observation"]),
        "dim_condition_code": marts.dim_condition_code(conditions),
        "fact_condition": marts.fact_condition(conditions),
        "fact_encounter": marts.fact_encounter(current["Encounter"]),
        "dim_patient": marts.dim_patient(current["Patient"]),
    }
    # They don't depend on one another, so they are written at the same time.
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = {name: pool.submit(_write, df, lake.gold(name)) for name, df in tables.items()}
        rows = {name: write.result() for name, write in writes.items()}
    conditions.unpersist()
    t = {name: table_scan(spark, lake.gold(name), df.schema) for name, df in tables.items()}
    summary = marts.patient_summary(t["dim_patient"], t["fact_encounter"], t["fact_observation"], t["fact_condition"])
    rows["patient_summary"] = _write(summary, lake.gold("patient_summary"))
    t["patient_summary"] = table_scan(spark, lake.gold("patient_summary"), summary.schema)
    register_views(t)
    append_gold_log(spark, lake, built_at, {name: rows[name] for name in GOLD_TABLES})
    return spark.createDataFrame([(n, rows[n]) for n in GOLD_TABLES], "output string, rows long")


def register_views(t: Mapping[str, DataFrame]) -> None:
    """The reporting views over the Gold tables."""
    marts.encounters_by_patient(t["dim_patient"], t["fact_encounter"]).createOrReplaceTempView("encounters_by_patient")
    marts.conditions_by_patient(t["dim_patient"], t["fact_condition"]).createOrReplaceTempView("conditions_by_patient")
    marts.observations_numeric(t["fact_observation"]).createOrReplaceTempView("observations_numeric")
    t["patient_summary"].createOrReplaceTempView("patient_summary")


def append_gold_log(spark: SparkSession, lake: Lakehouse, built_at: datetime, counts: Mapping[str, int]) -> None:
    """Append ``{built_at, counts}`` to the Gold log."""
    line = json.dumps({"built_at": built_at.astimezone(timezone.utc).isoformat(), "counts": dict(counts)})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(lake.gold_log)


def read_gold_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    schema = "built_at string, counts map<string,long>"
    lines = table_scan_text(spark, lake.gold_log)
    parsed = lines.select(F.from_json("value", schema).alias("g"))
    return parsed.select(F.to_timestamp("g.built_at").alias("built_at"), "g.counts")


def table_scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text table; a missing table has none."""
    try:
        return spark.read.text(path)
    except AnalysisException:
        return spark.createDataFrame([], "value string")
