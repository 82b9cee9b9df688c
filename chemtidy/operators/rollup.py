"""Per-parent rollups of the activity fact table.

Every measure of a parent is computed in one ``groupBy().agg()``: Spark
aggregates partially on the map side, so a publication holding a large share
of all activities costs one partial row per task, not one hot task. Exact
distinct counts go through Spark's distinct-aggregate rewrite, which
deduplicates (parent, value) pairs before the final count instead of
collecting each parent's values in memory.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_true_flag
from .schema import col, lenient_cast_column

METRIC_COLUMNS = ("n_activity", "citations", "n_assay", "n_testitem")


def count_per_parent(activity: DataFrame, key: str, name: str = "n_activity") -> DataFrame:
    """Rows per non-null parent, repeats included."""
    return (activity.filter(col(key).isNotNull())
            .groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias(name)))


def flagged_count_per_parent(activity: DataFrame, key: str, flag: str,
                             name: str = "citations") -> DataFrame:
    """Rows per non-null parent whose flag is leniently true (null counts as false)."""
    return (activity.filter(col(key).isNotNull())
            .groupBy(col(key).alias(key)).agg(F.count_if(is_true_flag(col(flag))).alias(name)))


def distinct_per_parent(activity: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values per non-null parent (0 when all are null)."""
    return (activity.filter(col(key).isNotNull())
            .groupBy(col(key).alias(key)).agg(F.count_distinct(col(value)).alias(name)))


def approx_distinct_per_parent(activity: DataFrame, key: str, values: dict, precision: int = 14) -> DataFrame:
    """Estimated distinct non-null values per non-null parent (0 when all are null), as doubles.

    One aggregation with HyperLogLog sketches of ``2 ** precision`` buckets (within
    about 2% at 14). A sketch stays small for parents with few values, and tasks
    send one per parent, so a parent with most of the rows costs no more.
    """
    return (activity.filter(col(key).isNotNull()).groupBy(col(key).alias(key))
            .agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col(v), precision)), F.lit(0)).cast("double").alias(n)
                   for n, v in values.items()]))


def activity_metrics(activity: DataFrame, key: str = "document_chembl_id",
                     assay: str = "assay_chembl_id", molecule: str = "molecule_chembl_id",
                     citation: str = "is_citation") -> DataFrame:
    """The four publication measures in one aggregation.

    ``n_activity`` counts rows, ``citations`` rows with a true flag,
    ``n_assay`` and ``n_testitem`` distinct non-null ids.
    """
    return (activity.filter(col(key).isNotNull())
            .groupBy(col(key).alias(key))
            .agg(F.count(F.lit(1)).alias("n_activity"),
                 F.count_if(is_true_flag(col(citation))).alias("citations"),
                 F.count_distinct(col(assay)).alias("n_assay"),
                 F.count_distinct(col(molecule)).alias("n_testitem")))


def attach_threshold(metrics: DataFrame, thresholds: DataFrame, count_col: str = "n_activity",
                     n_col: str = "N", k_col: str = "K_min_significant",
                     flag_col: str = "citations",
                     out_flag: str = "significant_citations_fraction") -> DataFrame:
    """Exact-match threshold lookup on the count (not a range); a miss gives K = 0.

    The threshold dictionary is tiny and fixed, so Spark's size check
    broadcasts it; a larger one would fall back to a sort-merge join.
    """
    t = thresholds.select(col(n_col).alias("_N"), col(k_col).alias("_K"))
    joined = metrics.join(t, metrics[count_col] == t["_N"], "left")
    k = F.coalesce(F.col("_K"), F.lit(0)).cast("bigint")
    return (joined.withColumn(k_col, k)
            .withColumn(out_flag, F.col(flag_col) > F.col(k_col))
            .drop("_N", "_K"))


def attach_rollup(parent: DataFrame, rollup: DataFrame, parent_key: str,
                  rollup_key: Optional[str] = None, fill: Optional[dict] = None) -> DataFrame:
    """Left-join a per-parent rollup; unmatched parents get nulls, or ``fill`` values.

    The rollup holds one row per key, so the parent's rows stay as many.
    """
    rollup_key = rollup_key or parent_key
    r = rollup.withColumnRenamed(rollup_key, "_rk")
    out = parent.join(r, parent[parent_key] == r["_rk"], "left").drop("_rk")
    if fill:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items()})
    return out


def finalize_counts(df: DataFrame, columns) -> DataFrame:
    """Counts as whole numbers; null or junk becomes 0."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(lenient_cast_column(col(c), "bigint"), F.lit(0))
                           for c in present})


# Spellings of the activity id an export may use, in order of preference.
ACTIVITY_ID_COLUMNS = ("activity_id", "ACTIVITY_ID", "activity_chembl_id")
FACT_COLUMNS = ("activity_id", "document_chembl_id", "assay_chembl_id", "molecule_chembl_id",
                "is_citation")


def prepare_activity(activity: DataFrame) -> DataFrame:
    """The five columns a rollup needs, typed, from any activity export.

    The id is the first of ``activity_id``, ``ACTIVITY_ID``, ``activity_chembl_id``
    that exists (chosen from the schema, not per row), cast leniently to a whole
    number; an absent ``is_citation`` counts as false; absent references are null.
    """
    from ..functions.text import parse_flag
    from .schema import first_existing
    id_col = first_existing(activity, ACTIVITY_ID_COLUMNS)
    ident = lenient_cast_column(col(id_col), "bigint") if id_col else F.lit(None).cast("bigint")
    refs = [col(c).cast("string").alias(c) if c in activity.columns
            else F.lit(None).cast("string").alias(c)
            for c in ("document_chembl_id", "assay_chembl_id", "molecule_chembl_id")]
    flag = (F.coalesce(parse_flag(col("is_citation")), F.lit(False))
            if "is_citation" in activity.columns else F.lit(False))
    return activity.select(ident.alias("activity_id"), *refs, flag.alias("is_citation"))
