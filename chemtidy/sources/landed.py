"""Landed API pages: one record per element of a page's entity array.

A paged API response names its records after the endpoint (``"assays": [...]``)
and some responses carry them under a generic ``"items"`` array instead. Pages
are landed as JSON files first; flattening them is a map-only scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def page_schema(entity: str, record: StructType, meta: StructType | None = None) -> StructType:
    """Page layout: ``page_meta`` (optional), the entity array and the fallback ``items`` array.

    Both arrays get the same explicit element type; inferred element types of
    the two arrays may differ and then cannot be combined.
    """
    schema = StructType()
    if meta is not None:
        schema = schema.add("page_meta", meta)
    return schema.add(entity, ArrayType(record)).add("items", ArrayType(record))


def flatten_pages(pages: DataFrame, entity: str) -> DataFrame:
    """One row per element of ``entity``, or of ``items`` when ``entity`` is missing or empty."""
    arr = F.when(F.size(F.coalesce(F.col(entity), F.array())) > 0, F.col(entity)) \
        .otherwise(F.col("items"))
    empty = F.array().cast(pages.schema[entity].dataType)
    return pages.select(F.inline(F.coalesce(arr, empty)))


def read_landed_pages(spark: SparkSession, path: str, entity: str, record: StructType,
                      multi_line: bool = False) -> DataFrame:
    """Scan landed pages (JSON lines, or one document per file with ``multi_line``) and flatten."""
    pages = spark.read.schema(page_schema(entity, record)).option("multiLine", multi_line).json(path)
    return flatten_pages(pages, entity)
