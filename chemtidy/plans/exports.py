"""Exports of curated tables as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_flag
from ..session import scratch_path
from ..sources.delimited import CsvOptions, read_back_text, write_delimited
from . import molecules as M


def export_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                         options: CsvOptions = CsvOptions()) -> DataFrame:
    """Write ``df`` as delimited text at ``path`` and return what a reader gets back.

    Text columns read back as text (null and empty both ``""``); boolean
    columns are parsed back from ``true``/``false``.
    """
    write_delimited(df, path, options)
    back = read_back_text(spark, path, df.columns, options)
    kinds = dict(df.dtypes)
    return back.select(*[parse_flag(F.col(c)).alias(c) if kinds[c] == "boolean" else F.col(c)
                         for c in df.columns])


def curated_table_csv_export(spark: SparkSession, root: str,
                             options: CsvOptions = CsvOptions()) -> DataFrame:
    """Write the curated molecule table as CSV under the shared scratch folder and return that table."""
    curated = M.molecule_curation(spark, root)
    write_delimited(curated, scratch_path(spark, "curated-molecules-csv"), options)
    return curated
