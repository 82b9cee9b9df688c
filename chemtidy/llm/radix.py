"""Global ranks by a distributed radix sort.

One stable counting sort for each digit of the keys, the least significant first. Rows
lie in parts of a fixed number of rows. The counts of each digit in each part
give every row its place in the next order, so a pass is one shuffle and no task
ever holds more than one part, however often a key repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved

DIGIT_BITS = 11
PART_ROWS = 200_000


def digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits that tell the keys' values apart, least significant first; ``keys`` begins with the most significant."""
    ends = rows.agg(*(f(k).alias(f"{n}{i}") for i, k in enumerate(keys) for n, f in (("a", F.min), ("b", F.max)))).first()
    found = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = ends[f"a{i}"], ends[f"b{i}"]
        for shift in range(0, (high - low).bit_length() if low is not None else 0, DIGIT_BITS):
            # Wraps round for spans of over 63 bits, where the unsigned shift is still right.
            found.append(F.expr(f"CAST(shiftrightunsigned(try_subtract({key}, {low}L), {shift}) & {(1 << DIGIT_BITS) - 1} AS int)") if high - low < 1 << 63
                         else F.expr(f"CAST(shiftrightunsigned({key} ^ {-(1 << 63)}, {shift}) & {(1 << DIGIT_BITS) - 1} AS int)"))
    return found or [F.lit(0)]


def ranked(rows: DataFrame, keys: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` with ``rank``, from 1 without gaps, by the ascending long columns ``keys``, none of them null.

    Rows with equal keys get neighbouring ranks.
    """
    rows = saved(rows.withColumn("_part", F.spark_partition_id().cast("long")).withColumn("_place", F.monotonically_increasing_id()), "unsorted")
    for digit in digits(rows, keys):
        dealt = rows.withColumn("_digit", digit)
        counts = saved(dealt.groupBy("_digit", "_part").count(), "digit-counts")
        before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # a row for each digit at most
        totals = counts.groupBy("_digit").agg(F.sum("count").alias("_n")).withColumn("_below", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        earlier = Window.partitionBy("_digit").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = (counts.withColumn("_beside", F.coalesce(F.sum("count").over(earlier), F.lit(0))).join(totals, "_digit")
                  .select("_part", "_digit", (F.col("_below") + F.col("_beside")).alias("_start")))

        def place(own: pa.Table, offsets: pa.Table) -> pa.Table:
            own = own.sort_by("_place")
            digit = own.column("_digit").to_numpy().astype(np.uint16)
            start = np.zeros(1 << DIGIT_BITS, np.int64)
            start[offsets.column("_digit").to_numpy()] = offsets.column("_start").to_numpy()
            order = np.argsort(digit, kind="stable")  # a counting sort for small integers
            first = np.concatenate(([0], np.cumsum(np.bincount(digit, minlength=len(start)))[:-1]))
            to = start[digit[order]] + np.arange(len(digit)) - first[digit[order]]
            own = own.take(pa.array(order)).drop_columns(["_part", "_place", "_digit"])
            return own.append_column("_part", pa.array(to // part_rows)).append_column("_place", pa.array(to))

        schema = rows.drop("_part", "_place").withColumn("_part", F.lit(0).cast("long")).withColumn("_place", F.lit(0).cast("long")).schema
        rows = saved(dealt.groupBy("_part").cogroup(starts.groupBy("_part")).applyInArrow(place, schema), "sorted-by-digit")
    return rows.withColumn("rank", F.col("_place") + 1).drop("_part", "_place")
