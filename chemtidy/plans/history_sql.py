"""What the jobs on versions, deliveries and potency return, as SQL over the same tables."""

from .activities_sql import ACTIVITY_CURRENT_STATE_SQL

ACTIVITY_VERSION_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id, extracted_at ORDER BY source_file DESC, standard_value DESC NULLS LAST) AS r FROM activity)
SELECT activity_id, row_number() OVER w AS version, standard_value, source_file, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM ranked WHERE r = 1 WINDOW w AS (PARTITION BY activity_id ORDER BY extracted_at)
"""

# Each state is computed anew from all files up to (or before) the reported one.
ACTIVITY_DELIVERY_REPORT_SQL = """
WITH files AS (SELECT DISTINCT source_file AS f FROM activity),
upto AS (SELECT f, activity_id, standard_value, source_file,
                row_number() OVER (PARTITION BY f, activity_id ORDER BY extracted_at DESC, source_file DESC, standard_value DESC NULLS LAST) AS r
         FROM files JOIN activity ON source_file <= f),
earlier AS (SELECT f, activity_id, standard_value,
                   row_number() OVER (PARTITION BY f, activity_id ORDER BY extracted_at DESC, source_file DESC, standard_value DESC NULLS LAST) AS r
            FROM files JOIN activity ON source_file < f),
own AS (SELECT DISTINCT source_file AS f, activity_id FROM activity),
changes AS (SELECT own.f, count(*) AS n_activities, count(*) FILTER (earlier.activity_id IS NULL) AS n_new,
                   count(*) FILTER (earlier.activity_id IS NOT NULL AND earlier.standard_value IS DISTINCT FROM upto.standard_value) AS n_changed
            FROM own JOIN upto ON upto.f = own.f AND upto.activity_id = own.activity_id AND upto.r = 1
            LEFT JOIN earlier ON earlier.f = own.f AND earlier.activity_id = own.activity_id AND earlier.r = 1 GROUP BY own.f),
rows_ AS (SELECT source_file AS f, count(*) AS n_rows,
                 count(*) FILTER (extracted_at < strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d')) AS n_late FROM activity GROUP BY 1),
final AS (SELECT source_file AS f, count(*) AS n FROM upto WHERE r = 1 AND f = (SELECT max(f) FROM files) GROUP BY 1)
SELECT f AS source_file, n_rows, n_activities, n_new, n_changed, n_late, coalesce(n, 0) AS n_current
FROM changes JOIN rows_ USING (f) LEFT JOIN final USING (f)
"""

COMPOUND_TARGET_POTENCY_SQL = f"""
SELECT molecule_chembl_id, target_chembl_id, count(*) AS n_activities, count(DISTINCT document_chembl_id) AS n_documents,
       median(pchembl_value) AS median_pchembl, min(pchembl_value) AS min_pchembl, max(pchembl_value) AS max_pchembl
FROM ({ACTIVITY_CURRENT_STATE_SQL})
WHERE molecule_chembl_id IS NOT NULL AND target_chembl_id IS NOT NULL AND isfinite(pchembl_value) GROUP BY ALL
"""
