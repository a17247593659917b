"""Full Silver refresh of one type from all of its Bronze rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import audit, history
from clinlake.plans.ingest import SilverState, newest_state, publish_state, read_current, write_state
from clinlake.plans.lakehouse import Lakehouse
from clinlake.schemas import silver_schema, table_name
from clinlake.sources.tables import table_scan


def silver_refresh(
    spark: SparkSession, lake: Lakehouse, bronze: DataFrame, resource_type: str, as_of: datetime | Column
) -> DataFrame:
    """Clean, keep the latest row per id, hash and open versions at
    ``as_of``; write the history and the current snapshot, and append the
    table statistics to the stats log.  A history that the lakehouse already
    holds is kept: the rows are merged into its newest state as the next one,
    so closed versions stay and rerunning adds none."""
    newest = newest_state(spark, lake, resource_type)
    if newest is None:
        state = SilverState(resource_type, 0)
        rows = history.scd2_initial_load(bronze, as_of)
    else:
        state = SilverState(resource_type, newest.version + 1)
        incoming = history.latest_per_key(bronze)
        rows = history.scd2_merge(read_current(spark, lake, newest), incoming, as_of, check_unique=False, skip_stale=True)
    write_state(rows, lake, state)
    publish_state(spark, lake, state)
    snapshot = table_scan(spark, lake.snapshot(resource_type), silver_schema(resource_type))
    stats = audit.table_stats({table_name(resource_type, "silver"): snapshot}).withColumn(
        "logged_at", F.current_timestamp()
    )
    stats.write.mode("append").parquet(lake.table_stats_log)
    return snapshot
