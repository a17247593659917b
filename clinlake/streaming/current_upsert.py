"""A current table per type kept up to date from a stream of Bronze rows.

Each micro-batch is reduced to the best row of every id, with the ranking of
``latest_per_key``, and written as that batch's upsert part, replacing the part
on replay.  Reading the table takes, per id, the best row of all parts: a late
row with an older update loses there, and repeats change nothing.  So no state
is kept between batches, and a batch costs what its own rows cost.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from clinlake.operators.history import latest_per_key, latest_rows


def _write_part(batch: DataFrame, batch_id: int, path: str) -> None:
    rows = latest_per_key(batch).withColumn("batch_id", F.lit(batch_id).cast(LongType()))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_current_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Stream the Bronze files under ``source_dir`` into the upsert table at
    ``path`` and stop when the available input is drained."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: _write_part(df, batch_id, path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current(spark: SparkSession, path: str, schema: StructType, key: str = "resource_id") -> DataFrame:
    """The current table: per key, the best row of all upsert parts."""
    try:
        parts = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return latest_rows(parts.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), [key])
