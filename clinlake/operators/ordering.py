"""Dense, gap-free numbering of rows, of all or within groups, without a single task.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order, each row gets its
position inside its partition, and a table of per-partition offsets (one row
per partition, so its size is bounded by the partition count) is broadcast
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.session import checkpoint_root

_LOCAL_BITS = 33


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order given (which must be a
    total order for the numbering to be repeatable)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Freeze the sorted, numbered rows so both uses below see the same ids.
    frozen = ordered.checkpoint(eager=True)
    located = frozen.withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    numbered = located.join(F.broadcast(offsets), "_pid", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long")).drop(
        "_mid", "_pid", "_local", "_offset"
    )


def with_group_index(df: DataFrame, group: str, order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... within each ``group``, in the order given.

    A window over the group alone would sort each group in one task.  Here the
    rows are dealt by ranges of (group, order), so a group that holds a large
    part of all rows lies in several partitions.  Each partition numbers its own
    part, and goes on from where the group's earlier partitions ended.  Only the
    first group of a partition can have earlier parts, so the table of these
    offsets has at most one row per partition and is broadcast."""
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", "_at", F.sum("_n").over(earlier).alias("_before")).filter("_before > 0")
    own = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    numbered = dealt.join(F.broadcast(offsets), same, "left")
    position = own + F.coalesce(F.col("_before"), F.lit(0)) + F.lit(start - 1)
    return numbered.withColumn(name, position.cast("long")).drop("_part", "_group", "_at", "_before")
