"""Reference SQL (DuckDB dialect) stating what the target queries return.

Statements marked "table order" need each input view to carry the scan's
``file_row_number``.
"""

from ..functions.labels import MULTICELLULAR_PHYLA, RESIDUE_CODES, UNICELLULAR_PHYLA
from .sqltext import clean_pipe, label_case, ordered_distinct, split_pipe, trim_ws

# Table order.
TARGET_FIRST_PER_KEY_SQL = """
SELECT target_chembl_id, uniprot_id_primary, pref_name, reaction_ec_numbers, iuphar_family_id,
       iuphar_type
FROM (SELECT *, row_number() OVER (PARTITION BY target_chembl_id ORDER BY file_row_number) AS rn
      FROM protein_target)
WHERE rn = 1
"""

TARGET_COMPONENT_DESCRIPTIONS_SQL = """
WITH m AS (
  SELECT target_chembl_id,
         regexp_extract_all(target_components,
                            '(?i)"component_description"\\s*:\\s*"([^"]+)"', 1) AS d
  FROM protein_target WHERE target_components IS NOT NULL
)
SELECT target_chembl_id, unnest(generate_series(1, len(d)))::BIGINT AS position,
       unnest(d) AS description
FROM m WHERE len(d) > 0
"""

_PATH_TOKENS = (f"list_filter(list_transform(string_split_regex(coalesce(iuphar_full_name_path, ''), "
                f"'[.:>]'), lambda x: {trim_ws('x')}), lambda x: x <> '')")

HIERARCHY_PATH_TOKENS_SQL = f"""
WITH t AS (SELECT target_chembl_id, {_PATH_TOKENS} AS toks FROM protein_target)
SELECT target_chembl_id, unnest(generate_series(1, len(toks)))::BIGINT AS level,
       unnest(toks) AS token
FROM t WHERE len(toks) > 0
"""

_MAJORS = (f"list_filter(list_transform({split_pipe('reaction_ec_numbers')}, "
           f"lambda t: split_part(t, '.', 1)), lambda m: m <> '')")

EC_MAJOR_COUNTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT unnest({_MAJORS}) AS ec_major, target_chembl_id FROM protein_target
)
SELECT ec_major, count(*)::BIGINT AS n_targets FROM pairs GROUP BY ec_major
"""

TARGET_EC_ANNOTATIONS_SQL = f"""
SELECT target_chembl_id,
       array_to_string({ordered_distinct(split_pipe('reaction_ec_numbers'))}, '|')
       AS reaction_ec_numbers,
       CASE WHEN len(list_distinct({_MAJORS})) > 1 THEN 'true' ELSE 'false' END
       AS multifunctional_enzyme
FROM protein_target
"""


def _rank(c: str) -> str:
    return f"lower({trim_ws(f'coalesce({c}, {chr(39)}{chr(39)})')})"


def _decide(r: str) -> str:
    uni = ", ".join(f"'{p}'" for p in UNICELLULAR_PHYLA)
    multi = ", ".join(f"'{p}'" for p in MULTICELLULAR_PHYLA)
    return (f"(CASE WHEN {r} IN ({uni}) THEN 'unicellular' "
            f"WHEN {r} IN ({multi}) THEN 'multicellular' END)")


TARGET_CELLULARITY_SQL = f"""
WITH r AS (
  SELECT target_chembl_id, {_rank('lineage_superkingdom')} AS sk,
         {_rank('lineage_phylum')} AS ph, {_rank('lineage_class')} AS cl
  FROM protein_target
)
SELECT target_chembl_id,
       CASE WHEN sk = 'viruses' THEN 'acellular (virus)'
            WHEN sk IN ('bacteria', 'archaea') THEN 'unicellular'
            WHEN sk = 'eukaryota' THEN
              CASE WHEN ph = '' AND cl = '' THEN 'unicellular'
                   ELSE coalesce({_decide('ph')}, {_decide('cl')}, 'ambiguous') END
            ELSE 'ambiguous' END AS cellularity
FROM r
"""

_RESIDUE_CASE = ("CASE lower(n) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RESIDUE_CODES.items())
                 + " ELSE n END")

TARGET_MODIFICATION_SITES_SQL = f"""
WITH t AS (
  SELECT target_chembl_id, {split_pipe('phosphorylation')} AS toks
  FROM protein_target WHERE {trim_ws("coalesce(phosphorylation, '')")} <> ''
), parsed AS (
  SELECT target_chembl_id, toks,
         list_transform(toks, lambda s: struct_pack(
            n := {trim_ws("regexp_extract(s, '^([^\\[]*)', 1)")},
            p := {trim_ws("regexp_extract(s, '^[^\\[]*\\[([^\\]]*)\\]', 1)")})) AS sites
  FROM t
)
SELECT target_chembl_id, len(toks)::BIGINT AS site_count,
       array_to_string(list_transform(sites, lambda x: (
         CASE lower(x.n) {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RESIDUE_CODES.items())}
         ELSE x.n END) || x.p), '|') AS aa_list
FROM parsed
"""

CANONICAL_CLASS_LABELS_SQL = f"""
SELECT target_chembl_id, {label_case('protein_class_pred_L1')} AS label FROM protein_target
"""


def _first_non_blank(*cols: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({trim_ws(c)}, '')" for c in cols) + ")"


_GENE_SYMBOLS = split_pipe("replace(replace(gene_symbol_list, '[', ''), ']', '')")

TARGET_NAME_RESOLUTION_SQL = f"""
SELECT target_chembl_id,
       {_first_non_blank('recommended_name', 'recommendedName', 'pref_name', 'protein_name_canonical')}
       AS recommended_name,
       lower({_first_non_blank('gene_name', 'geneName', f'{_GENE_SYMBOLS}[1]')}) AS gene_name
FROM protein_target
"""


def _bracketed(c: str) -> str:
    """'|' tokens after removing one enclosing [...] from the trimmed text."""
    t = trim_ws(f"coalesce({c}, '')")
    inner = (f"(CASE WHEN starts_with({t}, '[') AND ends_with({t}, ']') AND length({t}) >= 2 "
             f"THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)")
    return f"list_filter(list_transform(string_split({inner}, '|'), lambda x: {trim_ws('x')}), lambda x: x <> '')"


_SYNONYM_TOKENS = ("list_concat(" + ", ".join([
    _bracketed("protein_name_canonical"), _bracketed("pref_name"), _bracketed("protein_name_alt"),
    _GENE_SYMBOLS,
    "regexp_extract_all(coalesce(target_components, ''), "
    "'(?i)\"component_description\"\\s*:\\s*\"([^\"]+)\"', 1)"]) + ")")

TARGET_SYNONYMS_SQL = f"""
SELECT target_chembl_id,
       array_to_string({clean_pipe(f"array_to_string({_SYNONYM_TOKENS}, '|')")}, '|') AS synonyms
FROM protein_target
"""

_LABELS = (f"list_filter(list_transform(regexp_extract_all(coalesce(protein_classifications, ''), "
           f"'(?i)protein_classification\"\\s*:\\s*\"([^\"]+)\"', 1), lambda x: {label_case('x')}), "
           f"lambda x: x IS NOT NULL)")

TARGET_CLASS_FROM_JSON_SQL = f"""
WITH t AS (SELECT target_chembl_id, {_LABELS} AS l FROM protein_target)
SELECT target_chembl_id, l[1] AS L1, l[2] AS L2, l[3] AS L3,
       CASE WHEN len(l) > 0 THEN 'PROTEIN_CLASSIFICATION' END AS rule_id,
       CASE WHEN len(l) > 0 THEN 'protein_classifications' END AS evidence,
       CASE WHEN len(l) > 0 THEN '0.7' END AS confidence
FROM t
"""

_EC_NAMES = {"1": ("Oxidoreductase", "Oxidoreductase"), "2": ("Transferase", "Kinase"),
             "4": ("Lyase", "Lyase"), "5": ("Isomerase", "Isomerase"), "6": ("Ligase", "Ligase")}

TARGET_CLASS_FROM_EC_SQL = f"""
WITH r AS (
  SELECT target_chembl_id, {_rank('lineage_superkingdom')} AS sk,
         {_rank('lineage_phylum')} AS ph, {_rank('lineage_class')} AS cl,
         lower({trim_ws("coalesce(iuphar_family_id, '')")}) AS fam,
         list_filter(list_distinct({_MAJORS}), lambda m: m <> '3') AS majors
  FROM protein_target
), c AS (
  SELECT *, CASE WHEN sk = 'viruses' THEN 'acellular (virus)'
                 WHEN sk IN ('bacteria', 'archaea') THEN 'unicellular'
                 WHEN sk = 'eukaryota' THEN
                   CASE WHEN ph = '' AND cl = '' THEN 'unicellular'
                        ELSE coalesce({_decide('ph')}, {_decide('cl')}, 'ambiguous') END
                 ELSE 'ambiguous' END AS cellularity
  FROM r
), k AS (
  SELECT target_chembl_id,
         CASE WHEN fam NOT IN ('', 'n/a', 'na') OR cellularity <> 'multicellular' OR len(majors) = 0
              THEN NULL
              WHEN len(majors) > 1 THEN 'multi'
              WHEN majors[1] IN ({', '.join(f"'{m}'" for m in _EC_NAMES)}) THEN 'one'
              ELSE 'fallback' END AS kind,
         majors[1] AS major
  FROM c
)
SELECT target_chembl_id,
       CASE kind WHEN 'multi' THEN 'Enzyme' WHEN 'one' THEN 'Enzyme'
                 WHEN 'fallback' THEN 'Other Protein Target' END AS L1,
       CASE kind WHEN 'multi' THEN 'Multifunctional' WHEN 'fallback' THEN 'Other Protein Target'
                 WHEN 'one' THEN (CASE major {" ".join(f"WHEN '{m}' THEN '{a}'" for m, (a, _) in _EC_NAMES.items())} END)
       END AS L2,
       CASE kind WHEN 'multi' THEN 'Multifunctional'
                 WHEN 'one' THEN (CASE major {" ".join(f"WHEN '{m}' THEN '{b}'" for m, (_, b) in _EC_NAMES.items())} END)
       END AS L3,
       CASE kind WHEN 'multi' THEN 'EC_MAJOR_MULTI' WHEN 'one' THEN 'EC_MAJOR'
                 WHEN 'fallback' THEN 'EC_MAJOR_FALLBACK' END AS rule_id,
       CASE kind WHEN 'multi' THEN '0.6' WHEN 'one' THEN '0.6' WHEN 'fallback' THEN '0.5' END AS confidence
FROM k
"""


def _tokens(c: str, lower: bool) -> str:
    toks = split_pipe(c)
    return f"list_transform({toks}, lambda x: lower(x))" if lower else toks


TARGET_ISOFORM_ALIASES_SQL = f"""
WITH t AS (
  SELECT target_chembl_id, uniprot_id_primary, {_tokens('isoform_names', True)} AS n,
         {_tokens('isoform_ids', False)} AS i, {_tokens('isoform_synonyms', True)} AS s
  FROM protein_target
), pairs AS (
  SELECT target_chembl_id, uniprot_id_primary, n, i, s,
         unnest(generate_series(1, greatest(len(n), len(i), len(s)))) AS pos
  FROM t WHERE greatest(len(n), len(i), len(s)) > 0
), aliases AS (
  SELECT target_chembl_id, uniprot_id_primary, i[pos] AS isoform_id,
         unnest(list_distinct(CASE WHEN s[pos] IS NULL THEN [n[pos]]
                ELSE list_concat([n[pos]], flatten(list_transform(string_split(s[pos], ':'),
                     lambda x: [x, replace(x, 'pde', ''), replace(x, 'pld', '')]))) END)) AS name
  FROM pairs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isoform_id, name
                               ORDER BY uniprot_id_primary NULLS LAST, target_chembl_id) AS rn
  FROM aliases WHERE name IS NOT NULL AND name NOT IN ('', 'n/a', 'none')
)
SELECT isoform_id, uniprot_id_primary, target_chembl_id, name FROM ranked WHERE rn = 1
"""
