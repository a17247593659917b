"""Parquet tables: scan, replace and append."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def table_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet file or every Parquet file below a folder as one table,
    columns matched by name.  With a declared schema, files lacking a column
    give nulls; without one, the file schemas are merged.  A path that does not
    exist reads as an empty table (with ``schema`` when given)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema or StructType([]))


def few_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A table of a few rows without nulls that are at hand, such as log lines.  They go
    to Spark as one Arrow table, which needs no Python worker to be read."""
    if not rows:
        return spark.createDataFrame([], schema)
    columns = dict(zip(schema.fieldNames(), map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


def table_replace(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path`` with ``df`` (optionally partitioned),
    so a later read sees only the new rows.  ``df`` must not read ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def bronze_append(batch: DataFrame, path: str) -> bool:
    """Append a batch to a Bronze table without rewriting earlier files.  An
    empty batch writes nothing.  New columns are kept; read the table with
    ``read_appended`` to see them (null in earlier rows).  Returns whether
    anything was written."""
    if batch.isEmpty():
        return False
    batch.write.mode("append").parquet(path)
    return True


def read_appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an append-only table, merging the schemas of its files."""
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema or StructType([]))
    if schema is None:
        return df
    from pyspark.sql import functions as F

    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields],
        *extra,
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``table_replace``: partition folders
    (``col=value``) give their column back.  A missing table is empty."""
    from pyspark.sql import functions as F

    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
