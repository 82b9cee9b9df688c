"""Activities over time: every version with its period of validity, and what each delivery brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, stored
from .activities import snapshot_date


def version_history(activity: DataFrame) -> DataFrame:
    """One row per activity and export time, with the period in which its value was the current one.

    Of several rows with one export time, the one from the greatest file counts,
    then the greatest value text (nulls lowest). Late rows take their place by export
    time. A version ends where the next begins, so at any moment from the first one on,
    exactly one is valid; the last has no end.
    """
    chosen = activity.groupBy("activity_id", F.col("extracted_at").alias("valid_from")).agg(F.max(F.struct("source_file", "standard_value")).alias("_v"))
    versions = Window.partitionBy("activity_id").orderBy("valid_from")
    return chosen.select("activity_id", F.row_number().over(versions).cast("bigint").alias("version"), "_v.standard_value", "_v.source_file", "valid_from",
                         F.lead("valid_from").over(versions).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def valid_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were valid at ``moment``, one per activity known by then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def activity_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the version history of all activities and return it."""
    return stored(version_history(read_table(spark, root, "activity")), "activity-history")


def delivery_report(activity: DataFrame) -> DataFrame:
    """One row per export file: its rows, new, changed and late records, and how many are still current.

    An activity counts as changed if its current value after this file (by the rule of
    the current state) differs from the one before it. Late rows were extracted before
    the date in the file's name.
    """
    named = F.unix_date(F.to_date(F.try_to_timestamp(F.nullif(snapshot_date(F.col("source_file")), F.lit("")), F.lit("yyyyMMdd"))))
    late = F.coalesce(F.unix_micros("extracted_at") < named.cast("bigint") * 86_400_000_000, F.lit(False))
    held = activity.groupBy("source_file", "activity_id").agg(
        F.count("*").alias("_rows"), F.count_if(late).alias("_late"), F.max(F.struct("extracted_at", "source_file", "standard_value")).alias("_own"))
    files = Window.partitionBy("activity_id").orderBy("source_file")
    states = held.select("source_file", "_rows", "_late", F.max("_own").over(files.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                         F.max("_own").over(files.rowsBetween(Window.unboundedPreceding, 0)).alias("_after"), F.max("_own").over(Window.partitionBy("activity_id")).alias("_final"))
    changed = F.col("_before").isNotNull() & ~F.col("_before.standard_value").eqNullSafe(F.col("_after.standard_value"))
    return states.groupBy("source_file").agg(
        F.sum("_rows").alias("n_rows"), F.count("*").alias("n_activities"), F.count_if(F.col("_before").isNull()).alias("n_new"),
        F.count_if(changed).alias("n_changed"), F.sum("_late").alias("n_late"), F.count_if(F.col("_final.source_file") == F.col("source_file")).alias("n_current"))


def activity_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery_report(read_table(spark, root, "activity"))
