"""Cross-source consensus within a row.

The sources of one record sit side by side in a wide row, so consensus needs
no shuffle: the candidates become an ``array<struct<priority, source, value>>``
and higher-order functions pick the winner.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def candidates(values: Sequence[Column], names: Sequence[str]) -> Column:
    """Candidates in priority order (0 is best)."""
    return F.array(*[F.struct(F.lit(i).alias("priority"), F.lit(n).alias("source"),
                              v.alias("value"))
                     for i, (v, n) in enumerate(zip(values, names))])


def valid_candidates(cands: Column) -> Column:
    return F.filter(cands, lambda x: x["value"].isNotNull())


def mode_with_priority(valid: Column) -> Column:
    """Most frequent value and its support; ties go to the best-priority holder.

    Returns ``struct(neg_support, priority, value, source)``; null when no
    candidate is valid.
    """
    scored = F.transform(valid, lambda x: F.struct(
        (-F.size(F.filter(valid, lambda y: y["value"] == x["value"]))).alias("neg_support"),
        x["priority"].alias("priority"), x["value"].alias("value"),
        x["source"].alias("source")))
    return F.array_min(scored)


def support_of(valid: Column, value: Column) -> Column:
    return F.size(F.filter(valid, lambda y: y["value"] == value))


def best_holder(valid: Column, value: Column) -> Column:
    """Source name of the best-priority candidate holding ``value``."""
    return F.get(F.filter(valid, lambda y: y["value"] == value), 0)["source"]
