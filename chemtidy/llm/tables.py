"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtidy.sources.tables import stored as saved

__all__ = ["saved", "sized"]


def sized(ids: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``ids``, a stored table of a few numbers a row, to be broadcast in a join if it has at most ``rows`` rows.

    A larger table is left to a shuffled join.
    """
    return F.broadcast(ids) if ids.count() <= rows else ids
