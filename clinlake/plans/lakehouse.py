"""Folder layout of one lakehouse and the inputs every job reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import parse_instant
from clinlake.schemas import RUN_LOG_LINES_SCHEMA, SEARCH_PAGES_SCHEMA, bronze_schema, check_type
from clinlake.session import scratch_dir


@dataclass(frozen=True)
class Lakehouse:
    """Paths of the layers below one root folder."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    def bronze(self, resource_type: str) -> str:
        return f"{self.root}/bronze/{check_type(resource_type).lower()}"

    def history(self, resource_type: str, version: int) -> str:
        return f"{self.root}/silver/{check_type(resource_type).lower()}/history/v{version:06d}"

    def snapshot(self, resource_type: str) -> str:
        return f"{self.root}/silver/{check_type(resource_type).lower()}/current"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def cleaned_pages(self) -> str:
        return f"{self.root}/cleaned/search_pages"

    @property
    def research_release(self) -> str:
        return f"{self.root}/release/facts"

    @property
    def record_export(self) -> str:
        return f"{self.root}/export/records"

    @property
    def ingestion_log(self) -> str:
        return f"{self.root}/logs/ingestion_log"

    @property
    def last_run(self) -> str:
        return f"{self.root}/logs/last_pipeline_run"

    @property
    def gold_log(self) -> str:
        return f"{self.root}/logs/gold_log"

    @property
    def table_stats_log(self) -> str:
        return f"{self.root}/logs/table_stats"

    @property
    def ingestion_runs(self) -> str:
        return f"{self.root}/meta/ingestion_runs"

    @property
    def steps(self) -> str:
        return f"{self.root}/meta/steps"

    @property
    def states(self) -> str:
        return f"{self.root}/meta/states"


def lakehouse_for(spark: SparkSession, root: str | None = None) -> Lakehouse:
    """The lakehouse at ``root``, the session setting ``clinlake.lakehouse.root``,
    or a new folder below the shared checkpoint folder."""
    root = root or spark.conf.get("clinlake.lakehouse.root", None) or scratch_dir(spark, "lakehouse")
    return Lakehouse(root.rstrip("/"))


def read_bronze(spark: SparkSession, tables_dir: str, resource_type: str) -> DataFrame:
    """A Bronze table with its declared schema."""
    name = f"bronze_{check_type(resource_type).lower()}"
    return spark.read.schema(bronze_schema(resource_type)).parquet(f"{tables_dir}/{name}.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SEARCH_PAGES_SCHEMA).parquet(f"{tables_dir}/search_pages.parquet")


def read_run_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_LINES_SCHEMA).parquet(f"{tables_dir}/run_log_lines.parquet")


def latest_instant_col(df: DataFrame, column: str = "extraction_timestamp") -> Column:
    """The newest instant of a text time column as a scalar subquery, so it is
    computed inside the query that uses it (epoch when there is none)."""
    newest = df.agg(F.max(parse_instant(column)).alias("m")).scalar()
    return F.coalesce(newest, F.lit(datetime(1970, 1, 1)).cast("timestamp"))


def latest_instant(df: DataFrame, column: str = "extraction_timestamp") -> datetime | None:
    """The newest instant in a text time column (one scalar)."""
    row = df.agg(F.max(parse_instant(column)).alias("m")).first()
    return row["m"] if row else None
