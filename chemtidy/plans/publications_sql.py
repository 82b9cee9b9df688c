"""Reference SQL (DuckDB dialect) stating what the publication queries return.

Each constant reads the input tables registered as views under their table
names; tests compare the Spark jobs with these statements.
"""

from ..functions import labels as L
from .sqltext import WS, clean, clean_or_null, clean_pipe, digits_key, pad, trim_ws

_DOC = "ChEMBL_document_chembl_id AS document_chembl_id"

_PMID = ("TRY_CAST(coalesce(" + ", ".join(digits_key(c) for c in (
    "PMID", "PubMed_PMID", "ChEMBL_pubmed_id", "scholar_PMID", "crossref_PMID",
    "OpenAlex_PMID")) + ") AS BIGINT)")

PMID_RESOLUTION_SQL = f"""
SELECT {_DOC}, {_PMID} AS PMID FROM document_sources
"""

OVERRIDE_KEY_NORMALIZATION_SQL = f"""
SELECT pubmed_id, {digits_key('pubmed_id')} AS pmid_key, classification FROM document_reference
"""


def _int(x: str) -> str:
    t = f"regexp_replace({clean(x)}, '\\.0$', '')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def _invalid(a: str, b: str) -> str:
    return (f"({_int(a)} IS NULL AND {_int(b)} IS NULL "
            f"AND ({clean(a)} <> '' OR {clean(b)} <> ''))")


VOLUME_ISSUE_SURVIVORSHIP_SQL = f"""
SELECT {_DOC},
       coalesce({_int('PubMed_Volume')}, {_int('ChEMBL_volume')}) AS volume,
       {_invalid('PubMed_Volume', 'ChEMBL_volume')} AS invalid_volume,
       coalesce({_int('PubMed_Issue')}, {_int('ChEMBL_issue')}) AS issue,
       {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_issue
FROM document_sources
"""


def _part(x: str, width: int) -> str:
    t = clean(x)
    t = f"(CASE WHEN {t} = '<NA>' THEN '' ELSE {t} END)"
    t = f"regexp_replace({t}, '\\.0+$', '')"
    t = f"(CASE WHEN {t} = '' THEN '0' ELSE {t} END)"
    return pad(t, width)


def _zero(p: str) -> str:
    return f"regexp_matches({p}, '^0+$')"


_PARTS = f"""
parts AS (
  SELECT {_DOC}, ISSN, {_PMID} AS pmid,
         {_part('completed_year', 4)} AS cy, {_part('completed_month', 2)} AS cm,
         {_part('completed_day', 2)} AS cd, {_part('revised_year', 4)} AS ry,
         {_part('revised_month', 2)} AS rm, {_part('revised_day', 2)} AS rd,
         {_part('ChEMBL_year', 4)} AS y
  FROM document_sources
),
dated AS (
  SELECT document_chembl_id, ISSN, pmid,
         CASE WHEN NOT ({_zero('cy')} OR {_zero('cm')} OR {_zero('cd')}) THEN cy || '-' || cm || '-' || cd
              WHEN NOT ({_zero('ry')} OR {_zero('rm')} OR {_zero('rd')}) THEN ry || '-' || rm || '-' || rd
              WHEN NOT {_zero('y')} THEN y || '-00-00'
              ELSE '0000-00-00' END AS completed
  FROM parts
)"""

PUBLICATION_COMPLETED_DATE_SQL = f"""
WITH {_PARTS}
SELECT document_chembl_id, completed FROM dated
"""

PUBLICATION_SORT_KEY_SQL = f"""
WITH {_PARTS}
SELECT document_chembl_id,
       (CASE WHEN {clean('ISSN')} = '' THEN 'unknown' ELSE {clean('ISSN')} END)
       || ':' || completed || ':' ||
       (CASE WHEN pmid IS NULL THEN '00000000' ELSE {pad('CAST(pmid AS VARCHAR)', 8)} END)
       AS sort_order
FROM dated
"""


def _page_clean(x: str) -> str:
    t = f"translate(regexp_replace(coalesce({x}, ''), '\\p{{C}}', '', 'g'), '–—', '--')"
    t = f"regexp_replace({t}, '{WS}', '', 'g')"
    return f"nullif(regexp_replace({t}, '^-+|-+$', '', 'g'), '')"


PAGE_RANGE_NORMALIZATION_SQL = f"""
SELECT {_DOC},
       coalesce(nullif(concat_ws('-', {_page_clean('PubMed_StartPage')},
                                      {_page_clean('PubMed_EndPage')}), ''),
                {_page_clean('ChEMBL_page')}) AS page
FROM document_sources
"""

MESH_QUALIFIER_FILL_SQL = f"""
SELECT {_DOC},
       CASE WHEN lower({clean('PubMed_MeSH_Qualifiers')}) <> ''
            THEN lower({clean('PubMed_MeSH_Qualifiers')})
            ELSE lower({clean('OpenAlex_MeSH_qualifiers')}) END AS MeSH_qualifiers
FROM document_sources
"""

MESH_DESCRIPTOR_ROWS_SQL = f"""
WITH tokens AS (
  SELECT {_DOC}, 'PubMed' AS source,
         unnest(string_split({trim_ws("coalesce(PubMed_MeSH_Descriptors, '')")}, '|')) AS t
  FROM document_sources
  UNION ALL
  SELECT {_DOC}, 'OpenAlex' AS source,
         unnest(string_split({trim_ws("coalesce(OpenAlex_MeSH_descriptors, '')")}, '|')) AS t
  FROM document_sources
)
SELECT DISTINCT document_chembl_id, lower({trim_ws('t')}) AS descriptor, source
FROM tokens WHERE {trim_ws('t')} <> ''
"""

PUBLICATION_SOURCE_ROWS_SQL = f"""
SELECT {_DOC}, 'PubMed' AS source, PubMed_PMID AS pmid, PubMed_DOI AS doi,
       PubMed_ArticleTitle AS title, PubMed_Volume AS volume, PubMed_Issue AS issue
FROM document_sources
UNION ALL
SELECT {_DOC}, 'crossref', crossref_PMID, crossref_doi, crossref_title, NULL, NULL FROM document_sources
UNION ALL
SELECT {_DOC}, 'OpenAlex', OpenAlex_PMID, OpenAlex_doi, NULL, NULL, NULL FROM document_sources
UNION ALL
SELECT {_DOC}, 'ChEMBL', ChEMBL_pubmed_id, ChEMBL_doi, ChEMBL_title, ChEMBL_volume, ChEMBL_issue
FROM document_sources
UNION ALL
SELECT {_DOC}, 'scholar', scholar_PMID, scholar_DOI, NULL, NULL, NULL FROM document_sources
"""

TITLE_ABSTRACT_SURVIVORSHIP_SQL = f"""
WITH c AS (
  SELECT {_DOC},
         {clean_or_null('PubMed_ArticleTitle')} AS t1, {clean_or_null('crossref_title')} AS t2,
         {clean_or_null('ChEMBL_title')} AS t3,
         {clean_or_null('PubMed_Abstract')} AS a1, {clean_or_null('ChEMBL_abstract')} AS a2
  FROM document_sources
)
SELECT document_chembl_id,
       coalesce(t1, t2, t3) AS title,
       CASE WHEN t1 IS NOT NULL THEN 'PubMed' WHEN t2 IS NOT NULL THEN 'crossref'
            WHEN t3 IS NOT NULL THEN 'ChEMBL' END AS title_source,
       coalesce(a1, a2) AS abstract,
       CASE WHEN a1 IS NOT NULL THEN 'PubMed' WHEN a2 IS NOT NULL THEN 'ChEMBL' END AS abstract_source
FROM c
"""

_DOI_PREFIX = ("^(doi:|https://doi\\.org/|http://doi\\.org/|https://dx\\.doi\\.org/|"
               "http://dx\\.doi\\.org/|doi\\.org/|dx\\.doi\\.org/)")
_DOI_EDGE = "[ .;,:)\\]}>\"'']"


def _doi(x: str) -> str:
    t = f"lower({clean(x)})"
    t = f"regexp_replace({t}, '{_DOI_PREFIX}', '')"
    t = f"regexp_replace({t}, '^{_DOI_EDGE}+|{_DOI_EDGE}+$', '', 'g')"
    t = f"replace(replace({t}, ' ', ''), '%2f', '/')"
    return (f"(CASE WHEN starts_with({t}, '10.') AND contains({t}, '/') "
            f"AND length({t}) BETWEEN 5 AND 300 THEN {t} END)")


DOI_NORMALIZATION_SQL = f"""
SELECT {_DOC}, {_doi('PubMed_DOI')} AS pubmed_doi, {_doi('crossref_doi')} AS crossref_doi,
       {_doi('OpenAlex_doi')} AS openalex_doi, {_doi('ChEMBL_doi')} AS chembl_doi,
       {_doi('scholar_DOI')} AS scholar_doi
FROM document_sources
"""


def _flag(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    return f"(CASE WHEN {t} IN ('true', '1') THEN true WHEN {t} IN ('false', '0') THEN false END)"


# Needs ``document_reference`` with its table-order ``file_row_number``.
DOCUMENT_OVERRIDE_MERGE_SQL = f"""
WITH ref AS (
  SELECT TRY_CAST({digits_key('pubmed_id')} AS BIGINT) AS k, classification,
         {_flag('document_contains_external_links')} AS links,
         {_flag('is_experimental_doc')} AS experimental,
         row_number() OVER (PARTITION BY TRY_CAST({digits_key('pubmed_id')} AS BIGINT)
                            ORDER BY file_row_number) AS rn
  FROM document_reference
  WHERE {digits_key('pubmed_id')} IS NOT NULL
), first_ref AS (SELECT * FROM ref WHERE rn = 1),
docs AS (SELECT {_DOC}, {_PMID} AS PMID, review, document_contains_external_links,
                is_experimental_doc FROM document_sources)
SELECT d.document_chembl_id, d.PMID,
       CASE WHEN r.classification IS NULL THEN {_flag('d.review')}
            ELSE r.classification = 1 END AS review,
       coalesce(r.links, {_flag('d.document_contains_external_links')}) AS document_contains_external_links,
       coalesce(r.experimental, {_flag('d.is_experimental_doc')}) AS is_experimental_doc
FROM docs d LEFT JOIN first_ref r ON r.k = d.PMID
"""


def _types(x: str, aliases=None, drop=()) -> str:
    return f"array_to_string({clean_pipe(x, aliases, drop)}, '|')"


PUBLICATION_TYPE_CLEANING_SQL = f"""
SELECT {_DOC},
       {_types('PubMed_PublicationType', L.PUBMED_TYPE_ALIASES, L.PUBMED_TYPE_DROP)} AS pubmed_type,
       {_types('scholar_PublicationTypes', None, L.SCHOLAR_TYPE_DROP)} AS scholar_type,
       {_types('OpenAlex_publication_type', L.OPENALEX_TYPE_ALIASES, L.OPENALEX_TYPE_DROP)} AS openalex_type,
       {_types('OpenAlex_crossref_type', None, L.CROSSREF_TYPE_DROP)} AS openalex_crossref_type,
       {_types('OpenAlex_Genre', None, L.OPENALEX_GENRE_DROP)} AS openalex_genre,
       {_types('crossref_publication_type', None, L.CROSSREF_TYPE_DROP)} AS crossref_type
FROM document_sources
"""

# The five normalised DOIs in priority order, their support and the audit.
_SOURCES = ["PubMed", "crossref", "OpenAlex", "ChEMBL", "scholar"]
_V = ["v1", "v2", "v3", "v4", "v5"]


def _support(i: int) -> str:
    v = _V[i]
    return (f"(CASE WHEN {v} IS NULL THEN 0 ELSE "
            + " + ".join(f"(CASE WHEN {w} = {v} THEN 1 ELSE 0 END)" for w in _V) + " END)")


_CONSENSUS = f"""
dois AS (
  SELECT {_DOC}, PubMed_Volume, ChEMBL_volume, PubMed_Issue, ChEMBL_issue,
         {_doi('PubMed_DOI')} AS v1, {_doi('crossref_doi')} AS v2, {_doi('OpenAlex_doi')} AS v3,
         {_doi('ChEMBL_doi')} AS v4, {_doi('scholar_DOI')} AS v5
  FROM document_sources
),
supported AS (
  SELECT *, {", ".join(f"{_support(i)} AS s{i + 1}" for i in range(5))} FROM dois
),
best AS (
  SELECT *, greatest(s1, s2, s3, s4, s5) AS support,
         CASE {" ".join(f"WHEN s{i + 1} = greatest(s1, s2, s3, s4, s5) AND v{i + 1} IS NOT NULL THEN v{i + 1}" for i in range(5))} END AS consensus_doi
  FROM supported
),
chosen AS (
  SELECT *, CASE WHEN v1 IS NOT NULL THEN v1 WHEN support >= 2 THEN consensus_doi
                 ELSE coalesce(v1, v2, v3, v4, v5) END AS selected_doi,
         (CASE WHEN v1 IS NULL THEN 0 ELSE
            {" + ".join(f"(CASE WHEN v{i} = v1 THEN 1 ELSE 0 END)" for i in range(2, 6))} END) AS same,
         ({" + ".join(f"(CASE WHEN v{i} IS NOT NULL THEN 1 ELSE 0 END)" for i in range(2, 6))}) AS peers
  FROM best
),
audited AS (
  SELECT *, CASE WHEN peers = 0 THEN 'insufficient_data'
                 WHEN v1 IS NULL THEN 'pubmed_doi_missing_or_malformed'
                 WHEN same > 0 THEN 'pubmed_doi_confirmed'
                 ELSE 'pubmed_doi_mismatch_with_sources' END AS reason
  FROM chosen
)"""

DOI_CONSENSUS_SQL = f"""
WITH {_CONSENSUS}
SELECT document_chembl_id, selected_doi,
       CASE WHEN v1 IS NOT NULL THEN 'PubMed'
            {" ".join(f"WHEN v{i + 1} = selected_doi THEN '{s}'" for i, s in enumerate(_SOURCES))} END
       AS selected_source,
       consensus_doi, support::BIGINT AS consensus_support, same::BIGINT AS doi_same_count, reason,
       reason IN ('pubmed_doi_missing_or_malformed', 'pubmed_doi_mismatch_with_sources') AS invalid_doi
FROM audited
"""

INVALID_RECORD_FLAG_SQL = f"""
WITH {_CONSENSUS}
SELECT document_chembl_id, support::BIGINT AS consensus_support,
       {_invalid('PubMed_Volume', 'ChEMBL_volume')} AS invalid_volume,
       {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_issue,
       support <= 2 OR {_invalid('PubMed_Volume', 'ChEMBL_volume')}
                    OR {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_record
FROM audited
"""

# Needs ``document_reference`` with its table-order ``file_row_number``.
REVIEW_VOTE_SQL = f"""
WITH ref AS (
  SELECT TRY_CAST({digits_key('pubmed_id')} AS BIGINT) AS k, classification,
         row_number() OVER (PARTITION BY TRY_CAST({digits_key('pubmed_id')} AS BIGINT)
                            ORDER BY file_row_number) AS rn
  FROM document_reference WHERE {digits_key('pubmed_id')} IS NOT NULL
),
docs AS (
  SELECT {_DOC}, {_PMID} AS PMID, {_flag('review')} AS own_review,
         {_types('PubMed_PublicationType', L.PUBMED_TYPE_ALIASES, L.PUBMED_TYPE_DROP)} AS pm,
         {_types('scholar_PublicationTypes', None, L.SCHOLAR_TYPE_DROP)} AS sc,
         {_types('OpenAlex_publication_type', L.OPENALEX_TYPE_ALIASES, L.OPENALEX_TYPE_DROP)} AS oa,
         {_types('OpenAlex_crossref_type', None, L.CROSSREF_TYPE_DROP)} AS oc
  FROM document_sources
),
votes AS (
  SELECT d.document_chembl_id,
         coalesce(CASE WHEN r.classification IS NULL THEN d.own_review
                       ELSE r.classification = 1 END, false) AS prior,
         (CASE WHEN contains(pm, 'review') THEN 1 ELSE 0 END) + (CASE WHEN sc = 'review' THEN 1 ELSE 0 END)
         + (CASE WHEN oa = 'review' THEN 1 ELSE 0 END) + (CASE WHEN oc = 'review' THEN 1 ELSE 0 END) AS v,
         2 + (CASE WHEN pm <> '' THEN 1 ELSE 0 END) + (CASE WHEN sc <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN oa <> '' THEN 1 ELSE 0 END) + (CASE WHEN oc <> '' THEN 1 ELSE 0 END) AS n
  FROM docs d LEFT JOIN (SELECT * FROM ref WHERE rn = 1) r ON r.k = d.PMID
)
SELECT document_chembl_id, n::BIGINT AS n_responces,
       prior OR (v + CASE WHEN prior THEN 2 ELSE 0 END) / n > 0.335 AS review,
       NOT (prior OR (v + CASE WHEN prior THEN 2 ELSE 0 END) / n > 0.335) AS is_experimental
FROM votes
"""

def _publication_curation_sql(extended: bool) -> str:
    """The whole curated publication table; ``extended`` adds the citation measures,
    the vote's denominator and the two override flags."""
    extra = """,
       citations, K_min_significant,
       CASE WHEN mdoc IS NULL THEN NULL ELSE citations > K_min_significant END
         AS significant_citations_fraction,
       n_resp::BIGINT AS n_responces,
       coalesce(links, own_links) AS document_contains_external_links,
       coalesce(experimental, own_experimental) AS is_experimental_doc""" if extended else ""
    return f"""
WITH base AS (
  SELECT *, {_PMID} AS pmid_n,
         {_doi('PubMed_DOI')} AS v1, {_doi('crossref_doi')} AS v2, {_doi('OpenAlex_doi')} AS v3,
         {_doi('ChEMBL_doi')} AS v4, {_doi('scholar_DOI')} AS v5,
         {_part('completed_year', 4)} AS cy, {_part('completed_month', 2)} AS cm,
         {_part('completed_day', 2)} AS cd, {_part('revised_year', 4)} AS ry,
         {_part('revised_month', 2)} AS rm, {_part('revised_day', 2)} AS rd,
         {_part('ChEMBL_year', 4)} AS y
  FROM document_sources
), supported AS (
  SELECT *, {", ".join(f"{_support(i)} AS s{i + 1}" for i in range(5))} FROM base
), best AS (
  SELECT *, greatest(s1, s2, s3, s4, s5) AS support,
         CASE {" ".join(f"WHEN s{i + 1} = greatest(s1, s2, s3, s4, s5) AND v{i + 1} IS NOT NULL THEN v{i + 1}" for i in range(5))} END AS consensus_doi,
         CASE WHEN NOT ({_zero('cy')} OR {_zero('cm')} OR {_zero('cd')}) THEN cy || '-' || cm || '-' || cd
              WHEN NOT ({_zero('ry')} OR {_zero('rm')} OR {_zero('rd')}) THEN ry || '-' || rm || '-' || rd
              WHEN NOT {_zero('y')} THEN y || '-00-00'
              ELSE '0000-00-00' END AS completed
  FROM supported
), ref AS (
  SELECT TRY_CAST({digits_key('pubmed_id')} AS BIGINT) AS k, classification,
         {_flag('document_contains_external_links')} AS links, {_flag('is_experimental_doc')} AS experimental,
         row_number() OVER (PARTITION BY TRY_CAST({digits_key('pubmed_id')} AS BIGINT)
                            ORDER BY file_row_number) AS rn
  FROM document_reference WHERE {digits_key('pubmed_id')} IS NOT NULL
), metrics AS (
  SELECT document_chembl_id AS mdoc, count(*)::BIGINT AS n_activity,
         count(DISTINCT assay_chembl_id)::BIGINT AS n_assay,
         count(DISTINCT molecule_chembl_id)::BIGINT AS n_testitem,
         count(*) FILTER (WHERE coalesce({_flag('is_citation')}, false))::BIGINT AS citations
  FROM activity WHERE document_chembl_id IS NOT NULL GROUP BY document_chembl_id
), shaped AS (
  SELECT b.*, m.mdoc, m.n_activity, m.n_assay, m.n_testitem, m.citations,
         CASE WHEN m.mdoc IS NULL THEN NULL ELSE coalesce(cf.K_min_significant, 0) END::BIGINT
           AS K_min_significant,
         r.links, r.experimental,
         {_flag('b.document_contains_external_links')} AS own_links,
         {_flag('b.is_experimental_doc')} AS own_experimental,
         coalesce(CASE WHEN r.classification IS NULL THEN {_flag('b.review')}
                       ELSE r.classification = 1 END, false) AS prior,
         {_types('PubMed_PublicationType', L.PUBMED_TYPE_ALIASES, L.PUBMED_TYPE_DROP)} AS pm,
         {_types('scholar_PublicationTypes', None, L.SCHOLAR_TYPE_DROP)} AS sc,
         {_types('OpenAlex_publication_type', L.OPENALEX_TYPE_ALIASES, L.OPENALEX_TYPE_DROP)} AS oa,
         {_types('OpenAlex_crossref_type', None, L.CROSSREF_TYPE_DROP)} AS oc,
         {_types('OpenAlex_Genre', None, L.OPENALEX_GENRE_DROP)} AS og,
         {_types('crossref_publication_type', None, L.CROSSREF_TYPE_DROP)} AS ct
  FROM best b
  LEFT JOIN (SELECT * FROM ref WHERE rn = 1) r ON r.k = b.pmid_n
  LEFT JOIN metrics m ON m.mdoc = b.ChEMBL_document_chembl_id
  LEFT JOIN citation_fraction cf ON cf.N = m.n_activity
), voted AS (
  SELECT *,
         2 + (CASE WHEN pm <> '' THEN 1 ELSE 0 END) + (CASE WHEN sc <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN oa <> '' THEN 1 ELSE 0 END) + (CASE WHEN oc <> '' THEN 1 ELSE 0 END) AS n_resp,
         prior OR ((CASE WHEN contains(pm, 'review') THEN 1 ELSE 0 END)
                   + (CASE WHEN sc = 'review' THEN 1 ELSE 0 END) + (CASE WHEN oa = 'review' THEN 1 ELSE 0 END)
                   + (CASE WHEN oc = 'review' THEN 1 ELSE 0 END) + (CASE WHEN prior THEN 2 ELSE 0 END))
                  / (2 + (CASE WHEN pm <> '' THEN 1 ELSE 0 END) + (CASE WHEN sc <> '' THEN 1 ELSE 0 END)
                     + (CASE WHEN oa <> '' THEN 1 ELSE 0 END) + (CASE WHEN oc <> '' THEN 1 ELSE 0 END))
                  > 0.335 AS is_review
  FROM shaped
)
SELECT pmid_n AS PMID,
       CASE WHEN v1 IS NOT NULL THEN v1 WHEN support >= 2 THEN consensus_doi
            ELSE coalesce(v1, v2, v3, v4, v5) END AS doi,
       (CASE WHEN {clean('ISSN')} = '' THEN 'unknown' ELSE {clean('ISSN')} END) || ':' || completed || ':' ||
       (CASE WHEN pmid_n IS NULL THEN '00000000' ELSE {pad('CAST(pmid_n AS VARCHAR)', 8)} END) AS sort_order,
       completed,
       support <= 2 OR {_invalid('PubMed_Volume', 'ChEMBL_volume')}
                    OR {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_record,
       coalesce({clean_or_null('PubMed_ArticleTitle')}, {clean_or_null('crossref_title')},
                {clean_or_null('ChEMBL_title')}, '') AS title,
       coalesce({clean_or_null('PubMed_Abstract')}, {clean_or_null('ChEMBL_abstract')}, '') AS abstract,
       lower({clean('ChEMBL_authors')}) AS authors,
       lower({clean('PubMed_MeSH_Descriptors')}) AS "PubMed.MeSH",
       lower({clean('OpenAlex_MeSH_descriptors')}) AS "OpenAlex.MeSH",
       CASE WHEN lower({clean('PubMed_MeSH_Qualifiers')}) <> '' THEN lower({clean('PubMed_MeSH_Qualifiers')})
            ELSE lower({clean('OpenAlex_MeSH_qualifiers')}) END AS "MeSH.qualifiers",
       lower({clean('PubMed_ChemicalList')}) AS chemical_list,
       ChEMBL_document_chembl_id AS "ChEMBL.document_chembl_id",
       pm AS "PubMed.publication_type", sc AS "scholar.PublicationTypes",
       oa AS "OpenAlex.publication_type", oc AS "OpenAlex.crossref_type", og AS "OpenAlex.Genre",
       ct AS "crossref.publication_type",
       n_activity, n_assay, n_testitem, is_review AS review, NOT is_review AS is_experimental{extra}
FROM voted
"""


# Table order. The whole curated publication table.
PUBLICATION_CURATION_SQL = _publication_curation_sql(extended=False)

# Table order. The curated publication table with its audit columns.
PUBLICATION_CURATION_EXTENDED_SQL = _publication_curation_sql(extended=True)

# The reconciled table before enrichment, with the DOI audit columns.
PUBLICATION_VALIDATION_REPORT_SQL = f"""
WITH base AS (
  SELECT *, {_PMID} AS pmid_n,
         {_doi('PubMed_DOI')} AS v1, {_doi('crossref_doi')} AS v2, {_doi('OpenAlex_doi')} AS v3,
         {_doi('ChEMBL_doi')} AS v4, {_doi('scholar_DOI')} AS v5,
         {_part('completed_year', 4)} AS cy, {_part('completed_month', 2)} AS cm,
         {_part('completed_day', 2)} AS cd, {_part('revised_year', 4)} AS ry,
         {_part('revised_month', 2)} AS rm, {_part('revised_day', 2)} AS rd,
         {_part('ChEMBL_year', 4)} AS y,
         {clean_or_null('PubMed_ArticleTitle')} AS t1, {clean_or_null('crossref_title')} AS t2,
         {clean_or_null('ChEMBL_title')} AS t3,
         {clean_or_null('PubMed_Abstract')} AS a1, {clean_or_null('ChEMBL_abstract')} AS a2
  FROM document_sources
), supported AS (
  SELECT *, {", ".join(f"{_support(i)} AS s{i + 1}" for i in range(5))} FROM base
), best AS (
  SELECT *, greatest(s1, s2, s3, s4, s5) AS support,
         CASE {" ".join(f"WHEN s{i + 1} = greatest(s1, s2, s3, s4, s5) AND v{i + 1} IS NOT NULL THEN v{i + 1}" for i in range(5))} END AS consensus_doi,
         CASE WHEN NOT ({_zero('cy')} OR {_zero('cm')} OR {_zero('cd')}) THEN cy || '-' || cm || '-' || cd
              WHEN NOT ({_zero('ry')} OR {_zero('rm')} OR {_zero('rd')}) THEN ry || '-' || rm || '-' || rd
              WHEN NOT {_zero('y')} THEN y || '-00-00'
              ELSE '0000-00-00' END AS completed
  FROM supported
), chosen AS (
  SELECT *, CASE WHEN v1 IS NOT NULL THEN v1 WHEN support >= 2 THEN consensus_doi
                 ELSE coalesce(v1, v2, v3, v4, v5) END AS selected_doi,
         (CASE WHEN v1 IS NULL THEN 0 ELSE
            {" + ".join(f"(CASE WHEN v{i} = v1 THEN 1 ELSE 0 END)" for i in range(2, 6))} END) AS same,
         ({" + ".join(f"(CASE WHEN v{i} IS NOT NULL THEN 1 ELSE 0 END)" for i in range(2, 6))}) AS peers
  FROM best
), audited AS (
  SELECT *, CASE WHEN peers = 0 THEN 'insufficient_data'
                 WHEN v1 IS NULL THEN 'pubmed_doi_missing_or_malformed'
                 WHEN same > 0 THEN 'pubmed_doi_confirmed'
                 ELSE 'pubmed_doi_mismatch_with_sources' END AS reason
  FROM chosen
)
SELECT ChEMBL_document_chembl_id AS document_chembl_id, pmid_n AS PMID, selected_doi AS doi,
       coalesce(t1, t2, t3) AS title,
       CASE WHEN t1 IS NOT NULL THEN 'PubMed' WHEN t2 IS NOT NULL THEN 'crossref'
            WHEN t3 IS NOT NULL THEN 'ChEMBL' END AS title_source,
       coalesce(a1, a2) AS abstract,
       CASE WHEN a1 IS NOT NULL THEN 'PubMed' WHEN a2 IS NOT NULL THEN 'ChEMBL' END AS abstract_source,
       coalesce({_int('PubMed_Volume')}, {_int('ChEMBL_volume')}) AS volume,
       {_invalid('PubMed_Volume', 'ChEMBL_volume')} AS invalid_volume,
       coalesce({_int('PubMed_Issue')}, {_int('ChEMBL_issue')}) AS issue,
       {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_issue,
       coalesce(nullif(concat_ws('-', {_page_clean('PubMed_StartPage')},
                                      {_page_clean('PubMed_EndPage')}), ''),
                {_page_clean('ChEMBL_page')}) AS page,
       completed,
       (CASE WHEN {clean('ISSN')} = '' THEN 'unknown' ELSE {clean('ISSN')} END) || ':' || completed || ':' ||
       (CASE WHEN pmid_n IS NULL THEN '00000000' ELSE {pad('CAST(pmid_n AS VARCHAR)', 8)} END) AS sort_order,
       {clean('ISSN')} AS ISSN, {clean('ChEMBL_authors')} AS authors,
       CASE WHEN lower({clean('PubMed_MeSH_Qualifiers')}) <> '' THEN lower({clean('PubMed_MeSH_Qualifiers')})
            ELSE lower({clean('OpenAlex_MeSH_qualifiers')}) END AS MeSH_qualifiers,
       support <= 2 OR {_invalid('PubMed_Volume', 'ChEMBL_volume')}
                    OR {_invalid('PubMed_Issue', 'ChEMBL_issue')} AS invalid_record,
       consensus_doi, support::BIGINT AS consensus_support, same::BIGINT AS doi_same_count,
       len(list_distinct(list_filter([v1, v2, v3, v4, v5], lambda x: x IS NOT NULL)))::BIGINT
         AS peers_valid_distinct,
       reason,
       reason IN ('pubmed_doi_missing_or_malformed', 'pubmed_doi_mismatch_with_sources') AS invalid_doi,
       CASE WHEN v1 IS NOT NULL THEN 'PubMed'
            {" ".join(f"WHEN v{i + 1} = selected_doi THEN '{s}'" for i, s in enumerate(_SOURCES))} END
         AS selected_source,
       PubMed_DOI AS pubmed_doi_raw, crossref_doi AS crossref_doi_raw, OpenAlex_doi AS openalex_doi_raw,
       ChEMBL_doi AS chembl_doi_raw, scholar_DOI AS scholar_doi_raw,
       v1 AS pubmed_doi_norm, v2 AS crossref_doi_norm, v3 AS openalex_doi_norm,
       v4 AS chembl_doi_norm, v5 AS scholar_doi_norm
FROM audited
"""
