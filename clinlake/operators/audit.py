"""Audit and reporting queries over Bronze, Silver history, Gold and the run
log.  All are aggregations with map-side combine or bounded top-k sorts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import strip_ws
from clinlake.operators.flatten import flatten_resources
from clinlake.operators.history import step_changes
from clinlake.operators.ordering import with_row_index
from clinlake.sources.pages import bundle_entries


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: row count, column names in table order and current rows
    (rows with ``is_current`` true, all rows without that column)."""
    frames = []
    for name, df in tables.items():
        current = (
            F.count_if(F.coalesce(F.col("is_current"), F.lit(False)))
            if "is_current" in df.columns
            else F.count(F.lit(1))
        )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), current.alias("current_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("long"),
                F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
                F.col("current_rows").cast("long"),
            )
        )
    return _union(frames)


def version_counts(history: DataFrame) -> DataFrame:
    """total_versions, current_rows and historical_rows of one history."""
    return history.agg(
        F.count(F.lit(1)).cast("long").alias("total_versions"),
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).cast("long").alias("current_rows"),
    ).withColumn("historical_rows", F.col("total_versions") - F.col("current_rows"))


def version_summary(histories: Mapping[str, DataFrame]) -> DataFrame:
    """One row per resource type over its Silver history."""
    return _union(
        [version_counts(h).select(F.lit(t).alias("resource"), "total_versions", "current_rows", "historical_rows") for t, h in histories.items()]
    )


def current_flag_counts(history: DataFrame) -> DataFrame:
    """Row count by ``is_current`` value."""
    return history.groupBy("is_current").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def bronze_type_counts(bronze_tables: list[DataFrame]) -> DataFrame:
    """Row count by ``resource_type`` over all Bronze rows, repeats included."""
    types = _union([b.select("resource_type") for b in bronze_tables])
    return types.groupBy("resource_type").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def gold_row_counts(outputs: Mapping[str, DataFrame], built_at: datetime | Column) -> DataFrame:
    """Row count of each Gold output with one build instant on every row."""
    at = built_at if isinstance(built_at, Column) else F.lit(built_at).cast("timestamp")
    return _union(
        [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("output"), "rows") for n, df in outputs.items()]
    ).withColumn("built_at", at)


def recent_runs(runs: DataFrame) -> DataFrame:
    """Ingestion runs numbered from 1 by newest saved time, ties broken by
    log file then line number."""
    order = [F.col("saved_timestamp").desc_nulls_last(), F.col("log_file").asc(), F.col("line_no").asc()]
    numbered = with_row_index(runs, order, "position")
    return numbered.select(
        "position", "log_file", "line_no", "resource", "run_id", "pages", "entries", "saved_timestamp"
    )


def summary_preview(summary: DataFrame, n: int = 20) -> DataFrame:
    """The n summary rows with the smallest patient id (code-point order)."""
    return summary.orderBy(F.col("patient_id").asc_nulls_last()).limit(n)


def distinct_patients(dim: DataFrame) -> DataFrame:
    return dim.agg(F.count_distinct("patient_id").cast("long").alias("patients"))


def distinct_patients_approx(observations: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed, non-null patient ids.  The
    default relative standard deviation keeps the error within 2% at well over
    95% probability, with a sketch of a few kilobytes per partition."""
    ids = strip_ws("patient_id")
    return observations.agg(F.approx_count_distinct(ids, rsd).cast("double").alias("approx_patients"))


def activity_by_demographic(summary: DataFrame) -> DataFrame:
    """Patients and summed activity counts by gender and by state (null as
    its own group).  One pass: each row is exploded into its two groupings
    before a single grouped aggregation."""
    pairs = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("dim_value")),
                F.struct(F.lit("state").alias("dimension"), F.col("state").alias("dim_value")),
            )
        ).alias("g"),
        "encounter_count",
        "observation_count",
        "condition_count",
    )
    return pairs.groupBy(F.col("g.dimension").alias("dimension"), F.col("g.dim_value").alias("dim_value")).agg(
        F.count(F.lit(1)).cast("long").alias("patients"),
        F.sum("encounter_count").cast("long").alias("encounters"),
        F.sum("observation_count").cast("long").alias("observations"),
        F.sum("condition_count").cast("long").alias("conditions"),
    )


def top_patients(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k patients with the most observations, ties by smaller id.  The
    sort is a per-partition top-k merged on one task holding only k rows."""
    top = summary.orderBy(F.col("observation_count").desc(), F.col("patient_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("observation_count").desc(), F.col("patient_id").asc())).cast("long"),
    )
    return ranked.select("rank", "patient_id", "full_name", "observation_count")


def step_counts(pages: DataFrame, history_rows: DataFrame, resource_type: str) -> DataFrame:
    """Per run that searched ``resource_type``: pages, entries and Bronze rows
    read, ids that were new, changed, unchanged or stale, and the rows of Silver
    afterwards.  ``pages`` holds every page once; ``history_rows`` is the
    history before the first run.  Runs follow one another by run_id."""
    own = pages.filter(F.col("resource") == resource_type)
    runs = own.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_pages"))
    entries = bundle_entries(own, deduped=True).withColumn("raw_json", F.col("resource_json"))
    raw = entries.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_entries"))
    flat = flatten_resources(entries, resource_type, keep=("raw_json", "run_id"))
    kept = flat.groupBy("run_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    changes = step_changes(history_rows.filter("is_current"), flat, "run_id")
    kinds = ("new", "changed", "unchanged", "stale")
    by_run = changes.groupBy("run_id").agg(*(F.count_if(F.col("change") == kind).alias(f"{kind}_ids") for kind in kinds))
    before = history_rows.agg(F.count_if("is_current").alias("c"), F.count(F.lit(1)).alias("h"))
    joined = runs.join(raw, "run_id", "left").join(kept, "run_id", "left").join(by_run, "run_id", "left").fillna(0)
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    current = before.select("c").scalar() + F.sum("new_ids").over(so_far)
    every = before.select("h").scalar() + F.sum(F.col("new_ids") + F.col("changed_ids")).over(so_far)
    return joined.select(
        "run_id",
        F.lit(resource_type).alias("resource"),
        *("raw_pages", "raw_entries", "bronze_rows"),
        *(f"{kind}_ids" for kind in kinds),
        current.alias("silver_current_rows"),
        every.alias("silver_history_rows"),
    )
