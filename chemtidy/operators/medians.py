"""Exact medians of groups of any size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str, step: float = 1 / 64) -> DataFrame:
    """``keys`` and ``name``, the median of ``value`` (finite numbers): the mean of the middle two if their number is even.

    Equal values are counted before the shuffle. The counts in steps of the value's
    range tell in which step a median lies, and only its values are put in
    order. So a group with very many rows never meets in one task.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_step", F.floor(F.col(value) / step))
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.groupBy(*keys, "_step").agg(F.sum("_n").alias("_all"))
    steps = (steps.withColumn("_below", F.coalesce(F.sum("_all").over(before), F.lit(0))).withColumn("_total", F.sum("_all").over(Window.partitionBy(*keys)))
             .withColumns({"_low": F.floor((F.col("_total") + 1) / 2), "_high": F.floor(F.col("_total") / 2) + 1})
             .where("_below < _high AND _below + _all >= _low").drop("_all", "_total"))
    inside = Window.partitionBy(*keys, "_step").orderBy(value)
    placed = counts.join(steps, [*keys, "_step"]).withColumn("_upto", F.col("_below") + F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    middle = placed.where("_upto >= _low AND _upto - _n < _high")
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))
