"""Keyed de-duplication, priority unions and ordered aggregation.

"The first row per key" needs an explicit order: ``sources.tables`` captures
the table order of a file scan as ``_ord``. Keeping the first row is an
aggregation of ``min(struct(order, row))``, which Spark combines on the map
side; a key holding a third of all rows therefore never lands whole in one
task, unlike a ``row_number`` window over the key.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .schema import col


def _as_cols(items) -> list:
    return [col(c) if isinstance(c, str) else c for c in items]


def _best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, best: Callable[[Column], Column]) -> DataFrame:
    """The row of each key that ``best`` picks; columns that ``order`` names travel once."""
    held = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    others = [col(c) for c in df.columns if c not in keys and c not in held]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_as_cols(order))], *([F.struct(*others).alias("_row")] if others else []))
    agg = df.groupBy(*[col(k) for k in keys]).agg(best(packed).alias("_w"))
    return agg.select(*[col(c) if c in keys else F.col("_w").getField(held[c]).alias(c) if c in held
                        else F.col("_w._row").getField(c).alias(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the smallest row by ``order`` (then by its other values), whole.

    Columns keep their input order; order columns that are part of ``df`` are kept.
    """
    return _best_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the greatest row by ``order`` (then by its other values), whole."""
    return _best_per_key(df, keys, order, F.max)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed (nulls equal)."""
    return df.distinct()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates and filling absent columns with null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def priority_union(frames: Sequence[DataFrame], keys: Sequence[str], order: str = "_ord",
                   tier_col: str = "_tier") -> DataFrame:
    """For each key, the first row of the earliest frame wins (order within a frame by ``order``)."""
    tagged = [f.withColumn(tier_col, F.lit(i)) for i, f in enumerate(frames)]
    u = union_by_name(tagged)
    return first_per_key(u, keys, [tier_col, order])


def ordered_join(df: DataFrame, keys: Sequence[str], position: str, value: str,
                 name: str = "values", sep: str = "|") -> DataFrame:
    """Count and ``sep``-joined values per group, in position order."""
    return (df.groupBy(*[col(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("count"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(
                     F.struct(col(position).alias("p"), col(value).alias("v")))),
                     lambda x: x["v"]), sep).alias(name)))


def stable_sort(df: DataFrame, by: Sequence[str], order: str = "_ord") -> DataFrame:
    """Ascending sort with nulls last, ties kept in table order."""
    missing = [c for c in by if c not in df.columns]
    if missing:
        raise KeyError(f"sort columns not found: {missing}")
    return df.orderBy(*[col(c).asc_nulls_last() for c in by], F.col(order))


def top_per_group(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group, the row with the smallest ``by`` values."""
    return first_per_key(df, keys, [col(c) for c in by])


def as_column(c) -> Column:
    return col(c) if isinstance(c, str) else c
