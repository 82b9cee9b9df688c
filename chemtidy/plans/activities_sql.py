"""Reference SQL (DuckDB dialect) stating what the activity queries return.

Each constant reads the input tables registered as views under their table
names; tests compare the Spark jobs with these statements.
"""

# A lenient citation flag: trimmed 'true' or '1' in any case.
_CITATION = "(lower(trim(is_citation)) IN ('true', '1'))"

ACTIVITY_COUNT_PER_DOCUMENT_SQL = """
SELECT document_chembl_id, count(*)::BIGINT AS n_activity
FROM activity WHERE document_chembl_id IS NOT NULL
GROUP BY document_chembl_id
"""

CITATION_COUNT_PER_DOCUMENT_SQL = f"""
SELECT document_chembl_id,
       count(*) FILTER (WHERE coalesce({_CITATION}, false))::BIGINT AS citations
FROM activity WHERE document_chembl_id IS NOT NULL
GROUP BY document_chembl_id
"""

DISTINCT_ASSAYS_PER_DOCUMENT_SQL = """
SELECT document_chembl_id, count(DISTINCT assay_chembl_id)::BIGINT AS n_assay
FROM activity WHERE document_chembl_id IS NOT NULL
GROUP BY document_chembl_id
"""

DISTINCT_MOLECULES_PER_DOCUMENT_SQL = """
SELECT document_chembl_id, count(DISTINCT molecule_chembl_id)::BIGINT AS n_testitem
FROM activity WHERE document_chembl_id IS NOT NULL
GROUP BY document_chembl_id
"""

_METRICS = f"""
metrics AS (
  SELECT document_chembl_id,
         count(*)::BIGINT AS n_activity,
         count(*) FILTER (WHERE coalesce({_CITATION}, false))::BIGINT AS citations,
         count(DISTINCT assay_chembl_id)::BIGINT AS n_assay,
         count(DISTINCT molecule_chembl_id)::BIGINT AS n_testitem
  FROM activity WHERE document_chembl_id IS NOT NULL
  GROUP BY document_chembl_id
),
docs AS (
  SELECT DISTINCT ChEMBL_document_chembl_id AS document_chembl_id
  FROM document_sources WHERE ChEMBL_document_chembl_id IS NOT NULL
)"""

DOCUMENT_ACTIVITY_METRICS_SQL = f"""
WITH {_METRICS}
SELECT d.document_chembl_id, m.n_activity, m.citations, m.n_assay, m.n_testitem,
       CASE WHEN m.document_chembl_id IS NULL THEN NULL
            ELSE coalesce(t.K_min_significant, 0) END::BIGINT AS K_min_significant,
       CASE WHEN m.document_chembl_id IS NULL THEN NULL
            ELSE m.citations > coalesce(t.K_min_significant, 0) END AS significant_citations_fraction
FROM docs d
LEFT JOIN metrics m ON m.document_chembl_id = d.document_chembl_id
LEFT JOIN citation_fraction t ON t.N = m.n_activity
"""

DOCUMENT_METRICS_ZERO_FILLED_SQL = f"""
WITH {_METRICS}
SELECT d.document_chembl_id,
       coalesce(m.n_activity, 0)::BIGINT AS n_activity,
       coalesce(m.citations, 0)::BIGINT AS citations,
       coalesce(m.n_assay, 0)::BIGINT AS n_assay,
       coalesce(m.n_testitem, 0)::BIGINT AS n_testitem,
       coalesce(t.K_min_significant, 0)::BIGINT AS K_min_significant,
       CASE WHEN m.document_chembl_id IS NULL THEN false
            ELSE m.citations > coalesce(t.K_min_significant, 0) END AS significant_citations_fraction
FROM docs d
LEFT JOIN metrics m ON m.document_chembl_id = d.document_chembl_id
LEFT JOIN citation_fraction t ON t.N = coalesce(m.n_activity, 0)
"""

ACTIVITY_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM activity"

ACTIVITY_CONFORM_SQL = """
SELECT activity_id, molecule_chembl_id, assay_chembl_id, document_chembl_id, target_chembl_id,
       record_id, standard_type, standard_relation,
       CASE WHEN regexp_matches(trim(standard_value),
                 '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(standard_value) AS DOUBLE) END AS standard_value,
       standard_units, pchembl_value, activity_comment, data_validity_comment,
       potential_duplicate,
       CASE WHEN lower(trim(is_citation)) IN ('true', '1') THEN true
            WHEN lower(trim(is_citation)) IN ('false', '0') THEN false END AS is_citation,
       src_id, source_file, extracted_at
FROM activity
"""

ACTIVITY_SNAPSHOT_AS_OF_SQL = """
WITH snaps AS (
  SELECT DISTINCT regexp_extract(source_file, '(\\d{8})', 1) AS d FROM activity
), chosen AS (
  SELECT coalesce(max(d) FILTER (WHERE d <= '20250301'), max(d)) AS d FROM snaps WHERE d <> ''
)
SELECT a.* FROM activity a, chosen c
WHERE regexp_extract(a.source_file, '(\\d{8})', 1) = c.d
"""

ACTIVITY_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY activity_id
    ORDER BY extracted_at DESC, source_file DESC, standard_value DESC NULLS LAST,
             molecule_chembl_id DESC NULLS LAST, assay_chembl_id DESC NULLS LAST,
             document_chembl_id DESC NULLS LAST, target_chembl_id DESC NULLS LAST,
             record_id DESC NULLS LAST, standard_type DESC NULLS LAST,
             standard_relation DESC NULLS LAST, standard_units DESC NULLS LAST,
             pchembl_value DESC NULLS LAST, activity_comment DESC NULLS LAST,
             data_validity_comment DESC NULLS LAST, potential_duplicate DESC NULLS LAST,
             is_citation DESC NULLS LAST, src_id DESC NULLS LAST) AS rn
  FROM activity) WHERE rn = 1
"""

ACTIVITY_ORPHANS_SQL = """
SELECT a.activity_id, a.document_chembl_id, a.assay_chembl_id, a.molecule_chembl_id,
       (a.document_chembl_id IS NOT NULL AND a.document_chembl_id NOT IN
          (SELECT ChEMBL_document_chembl_id FROM document_sources
           WHERE ChEMBL_document_chembl_id IS NOT NULL)) AS missing_document,
       (a.assay_chembl_id IS NOT NULL AND a.assay_chembl_id NOT IN
          (SELECT assay_chembl_id FROM assay WHERE assay_chembl_id IS NOT NULL)) AS missing_assay,
       (a.molecule_chembl_id IS NOT NULL AND a.molecule_chembl_id NOT IN
          (SELECT molecule_chembl_id FROM testitem WHERE molecule_chembl_id IS NOT NULL))
          AS missing_molecule
FROM activity a
WHERE (a.document_chembl_id IS NOT NULL AND a.document_chembl_id NOT IN
          (SELECT ChEMBL_document_chembl_id FROM document_sources
           WHERE ChEMBL_document_chembl_id IS NOT NULL))
   OR (a.assay_chembl_id IS NOT NULL AND a.assay_chembl_id NOT IN
          (SELECT assay_chembl_id FROM assay WHERE assay_chembl_id IS NOT NULL))
   OR (a.molecule_chembl_id IS NOT NULL AND a.molecule_chembl_id NOT IN
          (SELECT molecule_chembl_id FROM testitem WHERE molecule_chembl_id IS NOT NULL))
"""

UNIQUE_KEY_VIOLATIONS_SQL = """
WITH per_row AS (
  SELECT activity_id, count(*) AS n FROM activity
  GROUP BY activity_id, molecule_chembl_id, assay_chembl_id, document_chembl_id,
           target_chembl_id, record_id, standard_type, standard_relation, standard_value,
           standard_units, pchembl_value, activity_comment, data_validity_comment,
           potential_duplicate, is_citation, src_id, source_file, extracted_at)
SELECT activity_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_variants
FROM per_row GROUP BY activity_id HAVING sum(n) > 1
"""

ACTIVITY_COUNTS_STREAM_SQL = f"""
SELECT document_chembl_id, count(*)::BIGINT AS n_activity,
       count(*) FILTER (WHERE coalesce({_CITATION}, false))::BIGINT AS citations
FROM activity WHERE document_chembl_id IS NOT NULL
GROUP BY document_chembl_id
"""

# Activity columns in table order.
_ACTIVITY_COLUMNS = [
    "activity_id", "molecule_chembl_id", "assay_chembl_id", "document_chembl_id",
    "target_chembl_id", "record_id", "standard_type", "standard_relation", "standard_value",
    "standard_units", "pchembl_value", "activity_comment", "data_validity_comment",
    "potential_duplicate", "is_citation", "src_id", "source_file", "extracted_at"]

NULL_COUNT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"count(*)::BIGINT AS n_rows FROM activity" for c in _ACTIVITY_COLUMNS)

# Needs ``activity`` with its table-order ``file_row_number`` (one file).
SORTEDNESS_CHECK_SQL = """
WITH o AS (SELECT activity_id, lag(activity_id) OVER (ORDER BY file_row_number) AS prev FROM activity)
SELECT count(*) FILTER (WHERE activity_id < prev)::BIGINT AS n_breaks,
       count(*) FILTER (WHERE activity_id < prev) = 0 AS sorted
FROM o
"""
