"""Activity jobs: typed load, snapshots, current state, rollups and checks.

The activity table is the fact table (by far the largest). Every job here
either stays map-only or aggregates with map-side combining; none gathers a
key's rows into one task, so a publication holding a tenth of all rows (or an
activity id repeated across many exports) is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, parse_flag
from ..operators import quality, rollup
from ..operators.dedupe import last_per_key
from ..sources.tables import read_table

ACTIVITY_COLUMNS = [
    "activity_id", "molecule_chembl_id", "assay_chembl_id", "document_chembl_id",
    "target_chembl_id", "record_id", "standard_type", "standard_relation",
    "standard_value", "standard_units", "pchembl_value", "activity_comment",
    "data_validity_comment", "potential_duplicate", "is_citation", "src_id",
    "source_file", "extracted_at"]

# What decides which row of an activity id is the current one, the greatest first.
WINNER_ORDER = ["extracted_at", "source_file", "standard_value"]

# Snapshot files are named output.activity_YYYYMMDD.csv.
SNAPSHOT_DATE_RE = r"(\d{8})"


def conform_activity(activity: DataFrame) -> DataFrame:
    """Typed activity rows: ``standard_value`` as a double, ``is_citation`` as a boolean.

    Nothing is filtered and no other value changes. A standard value parses only
    when its trimmed text is a plain decimal number; a flag only when it is
    true/false/1/0 in any case.
    """
    return activity.withColumns({
        "standard_value": parse_decimal(F.col("standard_value")),
        "is_citation": parse_flag(F.col("is_citation")),
    }).select(*ACTIVITY_COLUMNS)


def activity_conform(spark: SparkSession, root: str) -> DataFrame:
    return conform_activity(read_table(spark, root, "activity"))


def write_typed_activity(df: DataFrame, path: str) -> None:
    """Write the typed activity table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def snapshot_date(source_file) -> F.Column:
    return F.regexp_extract(F.coalesce(source_file, F.lit("")), SNAPSHOT_DATE_RE, 1)


def snapshot_as_of(activity: DataFrame, as_of: str) -> DataFrame:
    """Rows of the snapshot valid at ``as_of`` (YYYYMMDD).

    The chosen snapshot is the newest date not later than ``as_of``, else the
    newest of all. The choice is made first, from the distinct export names
    alone (one per export file); the scan then skips row groups of other exports.
    """
    names = activity.select("source_file", snapshot_date(F.col("source_file")).alias("_snap"))
    exports = names.filter(F.col("_snap") != "").groupBy("_snap").agg(F.collect_set("source_file").alias("_names"))
    chosen = exports.agg(F.max_by("_names", F.struct(F.col("_snap") <= as_of, "_snap"))).first()[0]
    return activity.filter(F.col("source_file").isin(chosen or [])).select(*ACTIVITY_COLUMNS)


def activity_snapshot_as_of(spark: SparkSession, root: str, as_of: str = "20250301") -> DataFrame:
    return snapshot_as_of(read_table(spark, root, "activity"), as_of)


def current_state(activity: DataFrame) -> DataFrame:
    """One current row per activity id across overlapping exports.

    The winner has the latest ``extracted_at``, then the greatest
    ``source_file``, then the greatest ``standard_value`` text (nulls lowest);
    identical rows are one. It is a ``max(struct)`` aggregation, so repeated
    ids are combined on the map side, and the result does not depend on row
    order, partitioning or repetition.
    """
    return last_per_key(activity.select(*ACTIVITY_COLUMNS), ["activity_id"],
                        WINNER_ORDER)


def activity_current_state(spark: SparkSession, root: str) -> DataFrame:
    return current_state(read_table(spark, root, "activity"))


def write_current_state(df: DataFrame, path: str, buckets: int = 0) -> None:
    """Write the merged table keyed by ``activity_id``.

    With ``buckets`` the rows are hash-partitioned on the key into that many
    files per write, so later keyed merges can read only the buckets they touch.
    """
    out = df.repartition(buckets, "activity_id") if buckets else df
    out.write.mode("overwrite").parquet(path)


def activity_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity").distinct()


def activity_count_per_document(spark: SparkSession, root: str) -> DataFrame:
    return rollup.count_per_parent(read_table(spark, root, "activity"), "document_chembl_id")


def citation_count_per_document(spark: SparkSession, root: str) -> DataFrame:
    return rollup.flagged_count_per_parent(read_table(spark, root, "activity"),
                                           "document_chembl_id", "is_citation")


def distinct_assays_per_document(spark: SparkSession, root: str) -> DataFrame:
    return rollup.distinct_per_parent(read_table(spark, root, "activity"),
                                      "document_chembl_id", "assay_chembl_id", "n_assay")


def distinct_molecules_per_document(spark: SparkSession, root: str) -> DataFrame:
    return rollup.distinct_per_parent(read_table(spark, root, "activity"),
                                      "document_chembl_id", "molecule_chembl_id", "n_testitem")


def document_distinct_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return rollup.approx_distinct_per_parent(
        read_table(spark, root, "activity"), "document_chembl_id",
        {"approx_assays": "assay_chembl_id", "approx_molecules": "molecule_chembl_id"})


def orphan_activities(activity: DataFrame, documents: DataFrame, assays: DataFrame,
                      molecules: DataFrame) -> DataFrame:
    """Activities with at least one reference missing from its table.

    One scan of the activities, left-joined with the distinct ids of each
    table. A null reference isn't missing.
    """
    specs = [("document_chembl_id", documents, "ChEMBL_document_chembl_id", "missing_document"),
             ("assay_chembl_id", assays, "assay_chembl_id", "missing_assay"),
             ("molecule_chembl_id", molecules, "molecule_chembl_id", "missing_molecule")]
    out = activity.select("activity_id", "document_chembl_id", "assay_chembl_id",
                          "molecule_chembl_id")
    for key, dim, dim_key, flag in specs:
        known = dim.select(F.col(dim_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        out = (out.join(known, out[key] == known["_k"], "left")
               .withColumn(flag, F.col(key).isNotNull() & F.col("_k").isNull()).drop("_k"))
    return out.filter(F.col("missing_document") | F.col("missing_assay") | F.col("missing_molecule"))


def activity_orphans(spark: SparkSession, root: str) -> DataFrame:
    return orphan_activities(read_table(spark, root, "activity"),
                             read_table(spark, root, "document_sources"),
                             read_table(spark, root, "assay"),
                             read_table(spark, root, "testitem"))


def unique_key_violations(spark: SparkSession, root: str, mode: str = "warn") -> DataFrame:
    """Activity ids held by several rows, with row and distinct-variant counts.

    If there are any, ``mode`` ``"warn"`` warns and ``"raise"`` fails, with a sample of them.
    """
    return quality.report_key_violations(read_table(spark, root, "activity"), ["activity_id"],
                                         mode, "activity")


def null_count_report(spark: SparkSession, root: str, required: Sequence[str] = ()) -> DataFrame:
    """Nulls per column; fails on the first of the ``required`` columns that has one."""
    activity = read_table(spark, root, "activity")
    quality.ensure_not_null(activity, required, "activity")
    return quality.null_counts(activity)


def sortedness_check(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in ascending ``activity_id`` order, rows taken in table order; warns if there are any."""
    return quality.check_sorted(read_table(spark, root, "activity", with_order=True),
                                "activity_id", context="activity")


METRIC_OUTPUT = ["document_chembl_id", "n_activity", "citations", "n_assay", "n_testitem",
                 "K_min_significant", "significant_citations_fraction"]


def document_activity_metrics_frame(documents: DataFrame, activity: DataFrame,
                                    thresholds: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Per publication: activities, citations, distinct assays and molecules, threshold, significance.

    Activities are rolled up per document first (one aggregation, combined on
    the map side); the per-document result then meets the threshold table and
    the distinct publication ids. Publications without activities read null,
    or zeros with ``zero_fill``.
    """
    metrics = rollup.activity_metrics(activity)
    docs = (documents.select(F.col("ChEMBL_document_chembl_id").alias("document_chembl_id"))
            .filter(F.col("document_chembl_id").isNotNull()).distinct())
    if not zero_fill:
        metrics = rollup.attach_threshold(metrics, thresholds)
        return docs.join(metrics, "document_chembl_id", "left").select(*METRIC_OUTPUT)
    # Zero-filled: a publication without activities counts 0 everywhere, takes
    # the threshold of N = 0 (or 0) and is never significant.
    out = docs.join(metrics.withColumn("_has", F.lit(True)), "document_chembl_id", "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                           for c in rollup.METRIC_COLUMNS})
    out = rollup.attach_threshold(out, thresholds)
    out = out.withColumn("significant_citations_fraction",
                         F.col("_has").isNotNull() & F.col("significant_citations_fraction"))
    return out.select(*METRIC_OUTPUT)


def document_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    return document_activity_metrics_frame(read_table(spark, root, "document_sources"),
                                           read_table(spark, root, "activity"),
                                           read_table(spark, root, "citation_fraction"))


def document_metrics_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    return document_activity_metrics_frame(read_table(spark, root, "document_sources"),
                                           read_table(spark, root, "activity"),
                                           read_table(spark, root, "citation_fraction"),
                                           zero_fill=True)


def activity_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the activity exports into a keyed current-state table and read it back.

    The table and the stream checkpoint live in a fresh folder under the
    session's shared checkpoint folder. The table gets as many buckets as its rows need.
    """
    from ..session import scratch_path
    from ..sources.tables import table_path
    from ..streaming import activity as S
    base = scratch_path(spark, "activity-current-state")
    query = S.start_current_state_upsert(S.read_activity_stream(spark, table_path(root, "activity")),
                                         f"{base}/table", f"{base}/checkpoint",
                                         buckets=S.buckets_for(read_table(spark, root, "activity").count()))
    S.run_to_end(query)
    return S.read_current_state(spark, f"{base}/table")


def activity_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the activity exports into running per-publication counts and read them back."""
    from ..session import scratch_path
    from ..sources.tables import table_path
    from ..streaming import activity as S
    base = scratch_path(spark, "activity-counts")
    query = S.start_citation_counts(S.read_activity_stream(spark, table_path(root, "activity")),
                                    f"{base}/table", f"{base}/checkpoint")
    S.run_to_end(query)
    return S.read_citation_counts(spark, f"{base}/table")
