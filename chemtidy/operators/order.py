"""Global positions after a distributed sort, without a single-partition window."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add a gap-free 1-based position in the given total order.

    The frame is range-partitioned and sorted by Spark, then checkpointed to
    the shared checkpoint folder so every later read sees the same partitions.
    Each partition's row count gives its offset (a table with one row per
    partition); a row's position is its offset plus its index in the partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint")) \
        .drop("_pid", "_idx", "_off")
