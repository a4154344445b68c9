"""Dense, deterministic id assignment without a single-partition window.

``row_number()`` over an un-partitioned window pulls every row into one task.
Instead the rows are range-partitioned on the ordering key and sorted inside
each partition; per-partition row counts (one small row per partition) give
each partition its starting offset.  The result equals a global rank by the
key, whatever the partition boundaries, so reruns assign the same ids.

Spark draws range boundaries from a sample, so partitioning twice can place rows
differently.  The partitioned rows are therefore written once to the shared
checkpoint folder, and both the counts and the ids come from those files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import shared_folder

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_sequential_ids(df: DataFrame, order: str | list[Column], start: int, id_col: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` is a column name (ascending) or a list of sort columns; it must
    order the rows totally (no ties), which makes the ids deterministic.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(order)] if isinstance(order, str) else list(order)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_mono", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mono"), _PART_SHIFT))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded side, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(start) + F.col("_offset") + position + 1)
                        .cast(T.LongType()))
            .drop("_mono", "_part", "_offset"))


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table); a one-row aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
