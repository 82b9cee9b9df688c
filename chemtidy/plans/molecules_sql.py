"""Reference SQL (DuckDB dialect) stating what the molecule queries return.

Statements marked "table order" need each input view to carry the scan's
``file_row_number``.
"""

from .sqltext import clean_pipe, trim_ws

_KEY = (f"(CASE WHEN nullif({trim_ws('standard_inchi_key')}, '') IS NULL "
        "THEN molecule_structures_standard_inchi_key ELSE standard_inchi_key END)")

MOLECULE_CHIRALITY_FLAG_SQL = """
SELECT molecule_chembl_id, nstereo, coalesce(nstereo <> 1, false) AS unknown_chirality
FROM testitem
"""

MOLECULE_VALIDITY_FLAG_SQL = f"""
SELECT molecule_chembl_id,
       NOT (coalesce(molecule_type = 'Small molecule', false)
            AND coalesce(structure_type = 'MOL', false)
            AND coalesce({trim_ws(_KEY)} <> '', false)) AS invalid_record
FROM testitem
"""

INCHIKEY_SKELETON_SQL = f"""
SELECT molecule_chembl_id, {_KEY} AS standard_inchi_key,
       substr(nullif({trim_ws(_KEY)}, ''), 1, 14) AS skeleton_inchi_key
FROM testitem
"""

MOLECULE_SKELETON_GROUPS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT substr(nullif({trim_ws(_KEY)}, ''), 1, 14) AS skeleton_inchi_key, molecule_chembl_id
  FROM testitem
)
SELECT skeleton_inchi_key, count(*)::BIGINT AS n_molecules,
       string_agg(molecule_chembl_id, '|' ORDER BY molecule_chembl_id) AS molecule_ids
FROM pairs
WHERE skeleton_inchi_key IS NOT NULL AND molecule_chembl_id IS NOT NULL
GROUP BY skeleton_inchi_key
HAVING count(*) >= 2
"""

# Table order.
MOLECULE_REFERENCE_OVERRIDE_SQL = """
WITH ref AS (
  SELECT molecule_chembl_id AS k, all_names, nstereo,
         row_number() OVER (PARTITION BY molecule_chembl_id ORDER BY file_row_number) AS rn
  FROM testitem_reference WHERE molecule_chembl_id IS NOT NULL
)
SELECT t.molecule_chembl_id, coalesce(r.all_names, t.all_names) AS all_names,
       coalesce(r.nstereo, t.nstereo) AS nstereo
FROM testitem t LEFT JOIN (SELECT * FROM ref WHERE rn = 1) r ON r.k = t.molecule_chembl_id
"""

# Table order.
MOLECULE_NAME_PRIORITY_UNION_SQL = """
WITH tiers AS (
  SELECT molecule_chembl_id, all_names, 'reference' AS source, 1 AS tier, file_row_number
  FROM testitem_reference WHERE molecule_chembl_id IS NOT NULL
  UNION ALL
  SELECT molecule_chembl_id, all_names, 'export', 2, file_row_number
  FROM testitem WHERE molecule_chembl_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY molecule_chembl_id
                               ORDER BY tier, file_row_number) AS rn
  FROM tiers
)
SELECT molecule_chembl_id, all_names, source FROM ranked WHERE rn = 1
"""

MOLECULE_NAME_CLEANING_SQL = f"""
SELECT molecule_chembl_id,
       nullif(lower({trim_ws('pref_name')}), '') AS pref_name,
       nullif(array_to_string({clean_pipe('all_names', sort=True)}, '|'), '') AS all_names
FROM testitem
"""

def _molecule_curation_sql(extended: bool) -> str:
    """The curated molecule table; ``extended`` adds the publication and its molecule count."""
    totals = """, totals AS (
  SELECT document_chembl_id AS doc, count(DISTINCT molecule_chembl_id)::BIGINT AS n
  FROM activity WHERE document_chembl_id IS NOT NULL GROUP BY document_chembl_id
)""" if extended else ""
    extra = ("       t.document_chembl_id, coalesce(totals.n, 0)::BIGINT AS document_testitem_total,\n"
             if extended else "")
    join = "LEFT JOIN totals ON totals.doc = t.document_chembl_id" if extended else ""
    return f"""
WITH ref AS (
  SELECT molecule_chembl_id AS k, all_names, nstereo,
         row_number() OVER (PARTITION BY molecule_chembl_id ORDER BY file_row_number) AS rn
  FROM testitem_reference WHERE molecule_chembl_id IS NOT NULL
), t AS (
  SELECT t.* REPLACE (coalesce(r.all_names, t.all_names) AS all_names,
                      coalesce(r.nstereo, t.nstereo) AS nstereo)
  FROM testitem t LEFT JOIN (SELECT * FROM ref WHERE rn = 1) r ON r.k = t.molecule_chembl_id
){totals}
SELECT t.molecule_chembl_id,
       nullif(lower({trim_ws('pref_name')}), '') AS pref_name,
       nullif(array_to_string({clean_pipe('all_names', sort=True)}, '|'), '') AS all_names,
       {_KEY} AS standard_inchi_key,
       molecule_structures_canonical_smiles AS canonical_smiles,
       substr(nullif({trim_ws(_KEY)}, ''), 1, 14) AS skeleton_inchi_key,
       coalesce(nstereo <> 1, false) AS unknown_chirality,
{extra}       NOT (coalesce(molecule_type = 'Small molecule', false)
            AND coalesce(structure_type = 'MOL', false)
            AND coalesce({trim_ws(_KEY)} <> '', false)) AS invalid_record
FROM t {join}
"""


# Table order.
MOLECULE_CURATION_SQL = _molecule_curation_sql(extended=False)

# Table order. With each molecule's publication and that publication's distinct
# molecule count in the activity table.
MOLECULE_CURATION_EXTENDED_SQL = _molecule_curation_sql(extended=True)
