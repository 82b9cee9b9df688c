"""Dated snapshot files: pick the export valid at a date.

Exports are named ``<prefix>_YYYYMMDD.<ext>``. The choice, in order: the
requested file itself; the same name in a fallback folder; the newest
snapshot dated on or before the request; the newest snapshot of all. Only
file names are listed (``binaryFile`` with its content column pruned), never
file contents.
"""

from __future__ import annotations

import re
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DATE_RE = r"_(\d{8})\.[^/.]+$"


def list_snapshots(spark: SparkSession, folder: str, prefix: str, ext: str = "csv"):
    """``(path, date)`` of every ``prefix_YYYYMMDD.ext`` file directly in ``folder``."""
    pattern = f"{folder.rstrip('/')}/{prefix}_*.{ext}"
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    dated = files.select("path", F.regexp_extract("path", DATE_RE, 1).alias("date")) \
        .filter(F.col("date") != "")
    return [(r["path"], r["date"]) for r in dated.collect()]


def locate_snapshot(spark: SparkSession, folder: str, prefix: str, as_of: str,
                    ext: str = "csv", fallback_folder: Optional[str] = None) -> Optional[str]:
    """Path of the snapshot to read for ``as_of`` (YYYYMMDD), or None when there is none."""
    wanted = f"{prefix}_{as_of}.{ext}"
    for base in [folder] + ([fallback_folder] if fallback_folder else []):
        for path, _ in list_snapshots(spark, base, prefix, ext):
            if re.search(rf"/{re.escape(wanted)}$", path):
                return path
    found = list_snapshots(spark, folder, prefix, ext)
    if not found:
        return None
    earlier = [f for f in found if f[1] <= as_of]
    pool = earlier or found
    return max(pool, key=lambda f: (f[1], f[0]))[0]


def read_snapshot(spark: SparkSession, folder: str, prefix: str, as_of: str, ext: str = "csv",
                  fallback_folder: Optional[str] = None, options=None):
    """Scan the delimited export valid at ``as_of`` (see ``locate_snapshot``).

    Raises ``FileNotFoundError`` when no snapshot exists.
    """
    from .delimited import CsvOptions, read_delimited
    path = locate_snapshot(spark, folder, prefix, as_of, ext, fallback_folder)
    if path is None:
        raise FileNotFoundError(f"no {prefix}_YYYYMMDD.{ext} snapshot in {folder}")
    return read_delimited(spark, path, options or CsvOptions())
