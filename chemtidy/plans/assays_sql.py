"""Reference SQL (DuckDB dialect) stating what the assay queries return."""

_TOTALS = """
totals AS (
  SELECT document_chembl_id, count(DISTINCT assay_chembl_id)::BIGINT AS n
  FROM activity WHERE document_chembl_id IS NOT NULL
  GROUP BY document_chembl_id
)"""

ASSAY_DOCUMENT_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT d.document_chembl_id, coalesce(t.n, 0)::BIGINT AS document_assay_total
FROM (SELECT DISTINCT document_chembl_id FROM assay WHERE document_chembl_id IS NOT NULL) d
LEFT JOIN totals t ON t.document_chembl_id = d.document_chembl_id
"""

ASSAY_CURATION_SQL = f"""
WITH {_TOTALS}
SELECT a.assay_chembl_id, a.document_chembl_id, a.target_chembl_id, a.assay_category,
       a.assay_group, a.assay_type, a.assay_type_description, a.assay_organism,
       a.assay_test_type, a.assay_cell_type, a.assay_tissue,
       a.assay_with_same_target::BIGINT AS assay_with_same_target, a.bao_format, a.bao_label,
       NULL::VARCHAR AS aidx, NULL::VARCHAR AS assay_classifications,
       NULL::VARCHAR AS assay_parameters, NULL::VARCHAR AS assay_subcellular_fraction,
       NULL::VARCHAR AS cell_chembl_id, a.description, a.src_assay_id,
       a.src_id::BIGINT AS src_id, NULL::VARCHAR AS tissue_chembl_id,
       a.variant_sequence_sequence AS sequence, a.variant_sequence_mutation AS mutation,
       a.variant_sequence_isoform AS isoform,
       coalesce(t.n, 0)::BIGINT AS document_assay_total
FROM assay a LEFT JOIN totals t ON t.document_chembl_id = a.document_chembl_id
"""

CHECKED_ACTIVITY_ASSAY_JOIN_SQL = """
SELECT a.activity_id, a.assay_chembl_id, s.document_chembl_id AS assay_document, s.assay_type
FROM activity a LEFT JOIN assay s ON a.assay_chembl_id IS NOT DISTINCT FROM s.assay_chembl_id
"""

# Required assay output columns, with the export column that can stand in for each.
_REQUIRED = [
    ("assay_chembl_id", None), ("document_chembl_id", None), ("target_chembl_id", None),
    ("assay_category", None), ("assay_group", None), ("assay_type", None),
    ("assay_type_description", None), ("assay_organism", None), ("assay_test_type", None),
    ("assay_cell_type", None), ("assay_tissue", None), ("assay_with_same_target", None),
    ("bao_format", None), ("bao_label", None), ("aidx", None), ("assay_classifications", None),
    ("assay_parameters", None), ("assay_subcellular_fraction", None), ("cell_chembl_id", None),
    ("description", None), ("src_assay_id", None), ("src_id", None), ("tissue_chembl_id", None),
    ("sequence", "variant_sequence_sequence"), ("mutation", "variant_sequence_mutation"),
    ("isoform", "variant_sequence_isoform")]

REQUIRED_COLUMNS_CHECK_SQL = """
WITH req(c, alt) AS (VALUES {values}),
have AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'assay')
SELECT c AS missing_column FROM req
WHERE c NOT IN (SELECT column_name FROM have)
  AND (alt IS NULL OR alt NOT IN (SELECT column_name FROM have))
""".format(values=", ".join(f"('{c}', {repr(a) if a else 'NULL'})" for c, a in _REQUIRED))
