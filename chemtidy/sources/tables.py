"""The curation jobs' input tables, read with declared schemas.

Each logical table lives under a root folder as ``<root>/<name>.parquet`` (a
file or a folder of part files). Schemas are declared, never inferred, so a
drifting export cannot silently change a column's type.

``with_order=True`` adds ``_ord``, a struct of the file path and the row's
position inside the file. Ordering by it restores table order (files in
listing order, rows in file order) after any shuffle, which is what "keep the
first row" means for these exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

ORDER_COL = "_ord"

ACTIVITY_SCHEMA = (
    "activity_id BIGINT, molecule_chembl_id STRING, assay_chembl_id STRING, "
    "document_chembl_id STRING, target_chembl_id STRING, record_id BIGINT, "
    "standard_type STRING, standard_relation STRING, standard_value STRING, "
    "standard_units STRING, pchembl_value DOUBLE, activity_comment STRING, "
    "data_validity_comment STRING, potential_duplicate BIGINT, is_citation STRING, "
    "src_id BIGINT, source_file STRING, extracted_at TIMESTAMP")

DOCUMENT_SOURCES_COLUMNS = [
    "ChEMBL_document_chembl_id", "PMID", "PubMed_PMID", "ChEMBL_pubmed_id",
    "scholar_PMID", "crossref_PMID", "OpenAlex_PMID", "PubMed_DOI", "ChEMBL_doi",
    "scholar_DOI", "crossref_doi", "OpenAlex_doi", "PubMed_ArticleTitle",
    "PubMed_Abstract", "PubMed_PublicationType", "ChEMBL_title", "ChEMBL_abstract",
    "crossref_title", "PubMed_StartPage", "PubMed_EndPage", "ChEMBL_page",
    "PubMed_Volume", "PubMed_Issue", "ChEMBL_volume", "ChEMBL_issue",
    "ChEMBL_authors", "ChEMBL_year", "PubMed_MeSH_Descriptors",
    "OpenAlex_MeSH_descriptors", "PubMed_MeSH_Qualifiers", "OpenAlex_MeSH_qualifiers",
    "PubMed_ChemicalList", "ISSN", "completed_year", "completed_month",
    "completed_day", "revised_year", "revised_month", "revised_day",
    "OpenAlex_publication_type", "OpenAlex_crossref_type", "OpenAlex_Genre",
    "crossref_publication_type", "scholar_PublicationTypes",
    "document_contains_external_links", "is_experimental_doc", "review"]
DOCUMENT_SOURCES_SCHEMA = ", ".join(f"`{c}` STRING" for c in DOCUMENT_SOURCES_COLUMNS)

DOCUMENT_REFERENCE_SCHEMA = (
    "pubmed_id STRING, classification BIGINT, "
    "document_contains_external_links STRING, is_experimental_doc STRING")

CITATION_FRACTION_SCHEMA = (
    "N BIGINT, K_min_significant BIGINT, test_used_at_threshold STRING, "
    "p_value_at_threshold DOUBLE")

TESTITEM_SCHEMA = (
    "molecule_chembl_id STRING, pref_name STRING, all_names STRING, "
    "molecule_structures_canonical_smiles STRING, molecule_type STRING, "
    "structure_type STRING, is_radical STRING, standard_inchi_key STRING, "
    "molecule_structures_standard_inchi_key STRING, nstereo BIGINT, "
    "document_chembl_id STRING")

TESTITEM_REFERENCE_SCHEMA = "molecule_chembl_id STRING, all_names STRING, nstereo BIGINT"

ASSAY_SCHEMA = (
    "assay_chembl_id STRING, document_chembl_id STRING, target_chembl_id STRING, "
    "assay_category STRING, assay_group STRING, assay_type STRING, "
    "assay_type_description STRING, assay_organism STRING, assay_test_type STRING, "
    "assay_cell_type STRING, assay_tissue STRING, assay_tax_id BIGINT, "
    "assay_with_same_target BIGINT, confidence_score BIGINT, "
    "confidence_description STRING, relationship_type STRING, "
    "relationship_description STRING, bao_format STRING, bao_label STRING, "
    "description STRING, src_id BIGINT, src_assay_id STRING, "
    "variant_sequence_isoform STRING, variant_sequence_mutation STRING, "
    "variant_sequence_sequence STRING")

PROTEIN_TARGET_COLUMNS = [
    "target_chembl_id", "uniprot_id_primary", "recommended_name", "recommendedName",
    "pref_name", "protein_name_canonical", "protein_name_alt", "gene_name", "geneName",
    "gene_symbol_list", "target_components", "protein_classifications", "synonyms",
    "protein_class_pred_L1", "protein_class_pred_L2", "protein_class_pred_L3",
    "protein_class_pred_rule_id", "protein_class_pred_evidence",
    "protein_class_pred_confidence", "organism", "taxon_id", "lineage_superkingdom",
    "lineage_phylum", "lineage_class", "reaction_ec_numbers", "cellularity",
    "multifunctional_enzyme", "iuphar_name", "iuphar_target_id", "iuphar_family_id",
    "iuphar_type", "iuphar_class", "iuphar_subclass", "iuphar_chain",
    "iuphar_full_id_path", "iuphar_full_name_path", "isoform_ids", "isoform_names",
    "isoform_synonyms", "phosphorylation", "target_type"]
PROTEIN_TARGET_SCHEMA = ", ".join(
    f"`{c}` {'BIGINT' if c == 'taxon_id' else 'STRING'}" for c in PROTEIN_TARGET_COLUMNS)

SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "document_sources": DOCUMENT_SOURCES_SCHEMA,
    "document_reference": DOCUMENT_REFERENCE_SCHEMA,
    "citation_fraction": CITATION_FRACTION_SCHEMA,
    "testitem": TESTITEM_SCHEMA,
    "testitem_reference": TESTITEM_REFERENCE_SCHEMA,
    "assay": ASSAY_SCHEMA,
    "protein_target": PROTEIN_TARGET_SCHEMA,
}


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new table in the shared folder that ``spark.checkpoint.dir`` names, and read it back.

    This cuts the lineage: a lost executor costs the tasks that it was running,
    not the steps before them.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               with_order: bool = False) -> DataFrame:
    """Read one logical table with its declared schema.

    ``with_order`` appends the ``_ord`` ordinal (see module docstring).
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if with_order:
        df = with_file_order(df)
    return df


def present_columns(df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` without the declared columns that the table's files lack, which read as nulls."""
    own = set(df.sparkSession.read.parquet(table_path(root, name)).columns)
    return df.select(*[c for c in df.columns if c in own])


def with_file_order(df: DataFrame) -> DataFrame:
    """Append ``_ord``: (file path, row index in file) of a file scan."""
    return df.withColumn(ORDER_COL, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")))
