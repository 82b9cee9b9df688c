"""The analysis table: every current activity with what curation says of its publication, molecule, assay and target."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_decimal
from ..operators.dedupe import last_per_key
from ..operators.joins import lookup_expand
from ..sources.tables import ORDER_COL, present_columns, read_table, stored
from .activities import ACTIVITY_COLUMNS, WINNER_ORDER
from .assays import curate_assays
from .molecules import curate_molecules
from .publications import KEY, curate_publications
from .targets import curate_targets

OWN_COLUMNS = ["activity_id", "molecule_chembl_id", "assay_chembl_id", "document_chembl_id", "target_chembl_id", "standard_type",
               "standard_relation", "standard_value", "standard_units", "pchembl_value"]
# Later columns only tell rows of the current state apart that are equal here, so they needn't be shuffled.
DECIDING_COLUMNS = [*ACTIVITY_COLUMNS[:ACTIVITY_COLUMNS.index("pchembl_value") + 1], "source_file", "extracted_at"]


def with_attributes(activity: DataFrame, key: str, table: DataFrame, table_key: str, columns: Mapping[str, str]) -> DataFrame:
    """Add ``columns`` (name in ``table``: new name) by exact id, null where the id is null or unknown.

    ``table`` has one row per id. Null ids are spread over all tasks instead of meeting in one.
    """
    spread = F.coalesce(F.col(key), F.concat(F.lit("\x00"), F.col("activity_id").cast("string")))
    return lookup_expand(activity.withColumn("_id", spread), table, ["_id"], [table_key], columns).drop("_id")


def analysis_table(activity: DataFrame, publications: DataFrame, molecules: DataFrame, assays: DataFrame, targets: DataFrame) -> DataFrame:
    """Current activities joined to the curated tables, each with one row per id. Invalid records are flagged, not removed."""
    own = last_per_key(activity.select(*DECIDING_COLUMNS), ["activity_id"], WINNER_ORDER).select(*OWN_COLUMNS).withColumn("standard_value", parse_decimal(F.col("standard_value")))
    # Each join moves what the ones before it added, so long texts come late. Targets are few: once stored, Spark sees that it can broadcast them.
    targets = stored(targets.select("target_chembl_id", "gene_name", "protein_class_pred_L1", "protein_class_pred_L2"), "target-attributes")
    own = with_attributes(own, "assay_chembl_id", assays, "assay_chembl_id", {"assay_type": "assay_type", "assay_organism": "assay_organism"})
    own = with_attributes(own, "document_chembl_id", publications, "ChEMBL.document_chembl_id", {
        "doi": "doi", "completed": "completed", "review": "review", "invalid_record": "invalid_publication"})
    own = with_attributes(own, "molecule_chembl_id", molecules, "molecule_chembl_id", {
        "canonical_smiles": "canonical_smiles", "skeleton_inchi_key": "skeleton_inchi_key", "invalid_record": "invalid_molecule"})
    own = with_attributes(own, "target_chembl_id", targets, "target_chembl_id", {
        "gene_name": "gene_name", "protein_class_pred_L1": "protein_class_pred_L1", "protein_class_pred_L2": "protein_class_pred_L2"})
    return own.select(*OWN_COLUMNS, "doi", "completed", "review", "invalid_publication", "canonical_smiles", "skeleton_inchi_key", "invalid_molecule",
                      "assay_type", "assay_organism", "gene_name", "protein_class_pred_L1", "protein_class_pred_L2")


def first_rows(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    """The first row of each id in table order; curation treats every row by itself, so the others needn't be curated.

    Places are compared without the rows, so columns that nobody uses later aren't read.
    """
    rows = read_table(spark, root, name, with_order=True)
    first = rows.groupBy(key).agg(F.min(ORDER_COL).alias(ORDER_COL))
    return rows.join(first, [key, ORDER_COL], "left_semi").drop(ORDER_COL)


def curated_activity_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the analysis table and return it."""
    activity = read_table(spark, root, "activity")
    publications = curate_publications(first_rows(spark, root, "document_sources", KEY), read_table(spark, root, "document_reference", with_order=True),
                                       activity, read_table(spark, root, "citation_fraction"))
    molecules = curate_molecules(first_rows(spark, root, "testitem", "molecule_chembl_id"), read_table(spark, root, "testitem_reference", with_order=True))
    assays = curate_assays(present_columns(first_rows(spark, root, "assay", "assay_chembl_id"), root, "assay"), activity)
    targets = curate_targets(read_table(spark, root, "protein_target", with_order=True))
    return stored(analysis_table(activity, publications, molecules, assays, targets), "analysis-table")
