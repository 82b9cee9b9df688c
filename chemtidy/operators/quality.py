"""Data-quality checks that return a DataFrame of violations.

Each check has a thin wrapper that raises or warns; only the wrappers start a
job, and they bring back a bounded sample of violations, never the whole set.
"""

from __future__ import annotations

import warnings
from functools import reduce
from operator import and_
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored
from .schema import col, q

SAMPLE_SIZE = 20


class DataQualityError(ValueError):
    pass


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeated keys with ``n_rows`` and ``n_variants`` (distinct whole rows, nulls equal).

    Repeated keys are found first, from the key columns alone; only their rows
    are then shuffled and compared as a whole.
    """
    repeated = duplicate_keys(df, keys).select(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same = reduce(and_, [df[q(k)].eqNullSafe(repeated[f"_k{i}"]) for i, k in enumerate(keys)])
    per_row = df.join(repeated, same, "left_semi").groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*[col(k) for k in keys])
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_variants"))
            .filter(F.col("n_rows") > 1))


def report_key_violations(df: DataFrame, keys: Sequence[str], mode: str = "raise",
                          context: str = "") -> DataFrame:
    """``key_violations`` with a switch: ``"raise"`` or ``"warn"`` when any key repeats.

    Only a bounded sample of violating keys is brought back for the message. The
    result is stored first, so that the table is searched once.
    """
    violations = stored(key_violations(df, keys), "key-violations")
    sample = violations.limit(SAMPLE_SIZE).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        where = f" in {context}" if context else ""
        _report(mode, f"keys {list(keys)} repeat{where}: {shown}")
    return violations


def _report(mode: str, message: str) -> None:
    if mode == "raise":
        raise DataQualityError(message)
    if mode == "warn":
        warnings.warn(message, stacklevel=3)


def ensure_unique(df: DataFrame, keys: Sequence[str], mode: str = "raise",
                  context: str = "") -> DataFrame:
    """Check uniqueness of ``keys``; raise or warn listing a sample of repeated keys."""
    violations = duplicate_keys(df, keys)
    sample = violations.limit(SAMPLE_SIZE).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        where = f" in {context}" if context else ""
        _report(mode, f"duplicate keys {list(keys)}{where}: {shown}")
    return violations


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``column_name``, ``n_null``, ``n_rows``.

    One aggregation pass over the table, then an unpivot of its single row.
    """
    aggs = [F.count_if(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("n_null"))
                     for i, c in enumerate(df.columns)])
    return (totals.select(F.inline(rows), "n_rows")
            .select("column_name", "n_null", "n_rows"))


def ensure_not_null(df: DataFrame, required: Iterable[str], context: str = "") -> None:
    """Raise on the first required column (in the given order) holding a null.

    Absent columns are skipped.
    """
    present = [c for c in required if c in df.columns]
    if not present:
        return
    counts = df.agg(*[F.count_if(col(c).isNull()).alias(f"_n{i}")
                      for i, c in enumerate(present)]).first()
    for i, c in enumerate(present):
        if counts[f"_n{i}"]:
            where = f" in {context}" if context else ""
            raise DataQualityError(f"column {c}{where} has {counts[f'_n{i}']} null values")


# Rows per block when comparing neighbours in table order.
BLOCK_ROWS = 1 << 20


def order_breaks(df: DataFrame, key: str, order: str = "_ord",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count adjacent pairs (in table order) whose second key is smaller than the first.

    ``order`` is the (file, row) ordinal of a file scan. Rows are cut into
    blocks of ``block_rows`` consecutive rows of one file; neighbours inside a
    block are compared with a window partitioned by block, and each block's
    first key is compared with the previous block's last key over the small
    table of block summaries (one row per block).
    """
    o = F.col(order)
    d = df.select(col(key).alias("_k"), o.getField("file").alias("_f"),
                  o.getField("row").alias("_r"))
    d = d.withColumn("_b", F.floor(F.col("_r") / F.lit(block_rows)))
    w = Window.partitionBy("_f", "_b").orderBy("_r")
    inner = (d.withColumn("_prev", F.lag("_k").over(w))
             .groupBy("_f", "_b")
             .agg(F.count_if(F.col("_k") < F.col("_prev")).alias("_inner"),
                  F.min_by("_k", "_r").alias("_first"),
                  F.max_by("_k", "_r").alias("_last")))
    wb = Window.orderBy("_f", "_b")
    joined = inner.withColumn("_prev_last", F.lag("_last").over(wb))
    return joined.agg(
        (F.coalesce(F.sum("_inner"), F.lit(0))
         + F.count_if(F.col("_first") < F.col("_prev_last"))).cast("bigint").alias("n_breaks")
    ).withColumn("sorted", F.col("n_breaks") == 0)


def check_sorted(df: DataFrame, key: str, order: str = "_ord", context: str = "") -> DataFrame:
    """Warn, never fail, when rows are out of key order; returns the one-row report."""
    report = stored(order_breaks(df, key, order), "order-breaks")
    row = report.first()
    if row is not None and not row["sorted"]:
        where = f" in {context}" if context else ""
        warnings.warn(f"rows{where} are not sorted by {key}: {row['n_breaks']} breaks",
                      stacklevel=2)
    return report
