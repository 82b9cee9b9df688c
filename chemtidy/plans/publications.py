"""Publication jobs: reconcile five sources per publication and curate the result.

A publication arrives as one wide row holding the versions of five sources
(PubMed, crossref, OpenAlex, ChEMBL, scholar) side by side. Everything that
reconciles those versions is row-local: candidates become arrays of structs
inside the row and higher-order functions pick winners, so no step shuffles.
Only three steps move rows between tasks: the curated-override join, the
activity rollup that is attached per publication, and the globally sorted
listing.

Intermediate values that later steps read several times (normalised DOIs,
parsed volumes, the resolved PMID) are materialised as their own columns in
one projection, so Catalyst does not copy their expression trees into every
consumer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions import sqlexpr as Q
from ..functions.lists import clean_pipe, split_pipe
from ..functions.text import (clean_or_null, clean_text, completed_date, completed_from_parts,
                              date_part_text, digits_only, doi_candidate, doi_if_valid,
                              pad_part, page_range, parse_flag, parse_int)
from ..operators.dedupe import first_per_key
from ..operators.order import with_positions
from ..operators.schema import OutputContract, col, conform
from ..operators.vote import weighted_vote
from ..sources.tables import ORDER_COL, read_table
from . import activities as A

KEY = "ChEMBL_document_chembl_id"

# PubMed id candidates, in priority order.
PMID_CANDIDATES = ["PMID", "PubMed_PMID", "ChEMBL_pubmed_id", "scholar_PMID",
                   "crossref_PMID", "OpenAlex_PMID"]

# DOI sources in priority order: PubMed is primary, the other four are peers.
DOI_SOURCES = [("PubMed", "PubMed_DOI"), ("crossref", "crossref_doi"),
               ("OpenAlex", "OpenAlex_doi"), ("ChEMBL", "ChEMBL_doi"),
               ("scholar", "scholar_DOI")]
DOI_NORM_COLUMNS = ["pubmed_doi", "crossref_doi", "openalex_doi", "chembl_doi", "scholar_doi"]
# Working names of the canonical DOIs; the published names above would collide,
# case-insensitively, with the raw export columns (PubMed_DOI, crossref_doi...).
DOI_WORK_COLUMNS = ["_doi_pubmed", "_doi_crossref", "_doi_openalex", "_doi_chembl", "_doi_scholar"]

# Reasons recorded by the DOI audit.
REASON_INSUFFICIENT = "insufficient_data"
REASON_MISSING = "pubmed_doi_missing_or_malformed"
REASON_CONFIRMED = "pubmed_doi_confirmed"
REASON_MISMATCH = "pubmed_doi_mismatch_with_sources"


def _doc_id(df: DataFrame) -> Column:
    return col(KEY).alias("document_chembl_id")


def _present(df: DataFrame, name: str) -> Column:
    """The column, or a string null when an export lacks it."""
    return col(name) if name in df.columns else F.lit(None).cast("string")


def _sql(df: DataFrame, name: str) -> str:
    """SQL text naming the column, or a string null when an export lacks it."""
    return Q.ident(name) if name in df.columns else "CAST(NULL AS STRING)"


# ----------------------------------------------------------------- identifiers

def pmid_digits(c: Column) -> Column:
    """A trailing ``.0`` dropped, then every non-ASCII-digit removed; null when nothing is left."""
    return F.nullif(digits_only(F.regexp_replace(c, r"\.0\z", "")), F.lit(""))


def resolved_pmid(df: DataFrame, candidates: Sequence[str] = PMID_CANDIDATES) -> Column:
    """The first candidate with any digit, as a whole number (leading zeros vanish)."""
    return F.coalesce(*[pmid_digits(_present(df, c)) for c in candidates]).try_cast("bigint")


def resolved_pmid_sql(df: DataFrame, candidates: Sequence[str] = PMID_CANDIDATES) -> str:
    """``resolved_pmid`` as SQL text."""
    return f"try_cast(coalesce({', '.join(Q.digits_key(_sql(df, c)) for c in candidates)}) AS BIGINT)"


def with_pmid(df: DataFrame) -> DataFrame:
    return Q.with_sql(df, {"_pmid": resolved_pmid_sql(df)})


def pmid_resolution(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "document_sources")
    return docs.select(_doc_id(docs), resolved_pmid(docs).alias("PMID"))


def with_normalized_dois(df: DataFrame) -> DataFrame:
    """Add one canonical DOI column per source (null when the value is not a DOI).

    The canonical spelling is staged in its own column first, because the
    validity check reads it four times.
    """
    staged = Q.with_sql(df, {f"{name}_c": Q.doi_candidate(_sql(df, src))
                             for name, (_, src) in zip(DOI_WORK_COLUMNS, DOI_SOURCES)})
    staged = Q.with_sql(staged, {name: Q.doi_if_valid(f"{name}_c") for name in DOI_WORK_COLUMNS})
    return staged.drop(*[f"{name}_c" for name in DOI_WORK_COLUMNS])


def doi_normalization(spark: SparkSession, root: str) -> DataFrame:
    docs = with_normalized_dois(read_table(spark, root, "document_sources"))
    return docs.select(_doc_id(docs), *[F.col(w).alias(n)
                                        for w, n in zip(DOI_WORK_COLUMNS, DOI_NORM_COLUMNS)])


# ------------------------------------------------------------------ consensus

def with_doi_consensus(df: DataFrame) -> DataFrame:
    """Add the DOI decision and its audit columns (needs ``with_normalized_dois``).

    The candidates become an ``array<struct<priority, source, value>>`` inside
    the row, so no step shuffles. ``consensus_doi``/``consensus_support``: the
    valid value most sources hold, ties to the best-priority holder.
    ``selected_doi``: PubMed's when valid, else the consensus when at least
    two sources hold it, else the best-priority valid value. ``reason`` and
    ``invalid_doi`` audit PubMed against its peers; ``peers_valid_distinct``
    counts the distinct valid values, PubMed included.
    """
    cands = ", ".join(f"named_struct('priority', {i}, 'source', '{src}', 'value', {name})"
                      for i, (name, (src, _)) in enumerate(zip(DOI_WORK_COLUMNS, DOI_SOURCES)))
    staged = Q.with_sql(df, {"_valid": f"filter(array({cands}), x -> x.value IS NOT NULL)"})
    staged = Q.with_sql(staged, {
        "_mode": "array_min(transform(_valid, x -> named_struct("
                 "'neg_support', -size(filter(_valid, y -> y.value = x.value)), "
                 "'priority', x.priority, 'value', x.value, 'source', x.source)))",
        "_peers": "filter(_valid, x -> x.priority > 0)",
    })
    support = "coalesce(-_mode.neg_support, 0)"
    staged = Q.with_sql(staged, {
        "consensus_doi": "_mode.value",
        "consensus_support": f"CAST({support} AS BIGINT)",
        "selected_doi": (f"CASE WHEN _doi_pubmed IS NOT NULL THEN _doi_pubmed "
                         f"WHEN {support} >= 2 THEN _mode.value ELSE get(_valid, 0).value END"),
        "doi_same_count": ("CAST(CASE WHEN _doi_pubmed IS NOT NULL "
                           "THEN size(filter(_peers, x -> x.value = _doi_pubmed)) ELSE 0 END AS BIGINT)"),
        "peers_valid_distinct": "CAST(size(array_distinct(transform(_valid, x -> x.value))) AS BIGINT)",
    })
    staged = Q.with_sql(staged, {
        "selected_source": ("CASE WHEN _doi_pubmed IS NOT NULL THEN 'PubMed' "
                            "ELSE get(filter(_valid, y -> y.value = selected_doi), 0).source END"),
        "reason": (f"CASE WHEN size(_peers) = 0 THEN '{REASON_INSUFFICIENT}' "
                   f"WHEN _doi_pubmed IS NULL THEN '{REASON_MISSING}' "
                   f"WHEN doi_same_count > 0 THEN '{REASON_CONFIRMED}' "
                   f"ELSE '{REASON_MISMATCH}' END"),
    })
    staged = Q.with_sql(staged, {"invalid_doi": f"reason IN ('{REASON_MISSING}', '{REASON_MISMATCH}')"})
    return staged.drop("_valid", "_mode", "_peers")


DOI_CONSENSUS_OUTPUT = ["document_chembl_id", "selected_doi", "selected_source", "consensus_doi",
                        "consensus_support", "doi_same_count", "reason", "invalid_doi"]


def doi_consensus(spark: SparkSession, root: str) -> DataFrame:
    docs = with_doi_consensus(with_normalized_dois(read_table(spark, root, "document_sources")))
    return docs.select(_doc_id(docs), *DOI_CONSENSUS_OUTPUT[1:])


# --------------------------------------------------------------- survivorship

TITLE_SOURCES = [("PubMed", "PubMed_ArticleTitle"), ("crossref", "crossref_title"),
                 ("ChEMBL", "ChEMBL_title")]
ABSTRACT_SOURCES = [("PubMed", "PubMed_Abstract"), ("ChEMBL", "ChEMBL_abstract")]


def survivor(df: DataFrame, sources: Sequence[tuple], name: str) -> DataFrame:
    """Add ``name`` (first non-blank cleaned candidate) and ``name_source`` (its source)."""
    keys = [f"_{name}{i}" for i in range(len(sources))]
    staged = Q.with_sql(df, {k: Q.clean_or_null(_sql(df, c)) for k, (_, c) in zip(keys, sources)})
    source = "CASE " + " ".join(f"WHEN {k} IS NOT NULL THEN '{label}'"
                                for k, (label, _) in zip(keys, sources)) + " END"
    staged = Q.with_sql(staged, {name: f"coalesce({', '.join(keys)})", f"{name}_source": source})
    return staged.drop(*keys)


def title_abstract_survivorship(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "document_sources")
    out = survivor(survivor(docs, TITLE_SOURCES, "title"), ABSTRACT_SOURCES, "abstract")
    return out.select(_doc_id(out), "title", "title_source", "abstract", "abstract_source")


def with_volume_issue(df: DataFrame) -> DataFrame:
    """Add ``volume``/``issue`` (first integer of PubMed, ChEMBL) and their invalid flags.

    A flag is raised only when neither source parses and at least one is non-blank.
    """
    sources = {"volume": ("PubMed_Volume", "ChEMBL_volume"), "issue": ("PubMed_Issue", "ChEMBL_issue")}
    stage = {}
    for name, cols in sources.items():
        for i, c in enumerate(cols):
            stage[f"_{name}{i}v"] = Q.parse_int(_sql(df, c))
            stage[f"_{name}{i}b"] = f"{Q.clean_text(_sql(df, c))} = ''"
    staged = Q.with_sql(df, stage)
    out = {}
    for name in sources:
        out[name] = f"coalesce(_{name}0v, _{name}1v)"
        out[f"invalid_{name}"] = f"_{name}0v IS NULL AND _{name}1v IS NULL AND NOT (_{name}0b AND _{name}1b)"
    return Q.with_sql(staged, out).drop(*stage)


def volume_issue_survivorship(spark: SparkSession, root: str) -> DataFrame:
    docs = with_volume_issue(read_table(spark, root, "document_sources"))
    return docs.select(_doc_id(docs), "volume", "invalid_volume", "issue", "invalid_issue")


def page_column(df: DataFrame) -> Column:
    return page_range(_present(df, "PubMed_StartPage"), _present(df, "PubMed_EndPage"),
                      _present(df, "ChEMBL_page"))


def page_range_normalization(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "document_sources")
    return docs.select(_doc_id(docs), page_column(docs).alias("page"))


DATE_PARTS = ["completed_year", "completed_month", "completed_day",
              "revised_year", "revised_month", "revised_day", "ChEMBL_year"]


DATE_WIDTHS = [4, 2, 2, 4, 2, 2, 4]


def with_completed(df: DataFrame) -> DataFrame:
    """Add ``completed`` from the partial date parts, each part cleaned once in its own column."""
    raw = {f"_dt{i}": Q.date_part_text(_sql(df, c)) for i, c in enumerate(DATE_PARTS)}
    staged = Q.with_sql(df, raw)
    padded = {f"_dp{i}": Q.pad_part(f"_dt{i}", w) for i, w in enumerate(DATE_WIDTHS)}
    staged = Q.with_sql(staged, padded)
    staged = Q.with_sql(staged, {"completed": Q.completed_from_parts(*padded)})
    return staged.drop(*raw, *padded)


def completed_column(df: DataFrame) -> Column:
    return completed_date(*[_present(df, c) for c in DATE_PARTS])


def publication_completed_date(spark: SparkSession, root: str) -> DataFrame:
    docs = with_completed(read_table(spark, root, "document_sources"))
    return docs.select(_doc_id(docs), "completed")


SORT_KEY_SQL = ("concat_ws(':', CASE WHEN _issn = '' THEN 'unknown' ELSE _issn END, completed, "
                "CASE WHEN _pmid IS NULL THEN '00000000' "
                "ELSE lpad(CAST(_pmid AS STRING), greatest(length(CAST(_pmid AS STRING)), 8), '0') END)")


def with_sort_key(df: DataFrame) -> DataFrame:
    """Add ``_pmid``, ``completed`` and ``sort_order`` (ISSN, completion date, padded PMID)."""
    staged = with_completed(Q.with_sql(df, {"_pmid": resolved_pmid_sql(df),
                                            "_issn": Q.clean_text(_sql(df, "ISSN"))}))
    return Q.with_sql(staged, {"sort_order": SORT_KEY_SQL}).drop("_issn")


def publication_sort_key(spark: SparkSession, root: str) -> DataFrame:
    docs = with_sort_key(read_table(spark, root, "document_sources"))
    return docs.select(_doc_id(docs), "sort_order")


def publication_sorted_listing(spark: SparkSession, root: str) -> DataFrame:
    """Publications by ascending sort key, ties in table order, with 1-based positions.

    The sort is a distributed range sort; positions come from per-partition
    counts, never from a single-partition window.
    """
    docs = with_sort_key(read_table(spark, root, "document_sources", with_order=True))
    keyed = docs.select(_doc_id(docs), "sort_order", F.col(ORDER_COL))
    ranked = with_positions(keyed, [F.col("sort_order"), F.col(f"{ORDER_COL}.file"),
                                    F.col(f"{ORDER_COL}.row")])
    return ranked.select("document_chembl_id", "sort_order", "position")


# ---------------------------------------------------------- publication types

@dataclass(frozen=True)
class TypeRule:
    """Cleaning rule for one publication-type column."""

    source: str
    output: str
    aliases: Mapping[str, Optional[str]] = field(default_factory=dict)
    drop: Sequence[str] = ()


TYPE_RULES = [
    TypeRule("PubMed_PublicationType", "pubmed_type", L.PUBMED_TYPE_ALIASES, L.PUBMED_TYPE_DROP),
    TypeRule("scholar_PublicationTypes", "scholar_type", {}, L.SCHOLAR_TYPE_DROP),
    TypeRule("OpenAlex_publication_type", "openalex_type", L.OPENALEX_TYPE_ALIASES,
             L.OPENALEX_TYPE_DROP),
    TypeRule("OpenAlex_crossref_type", "openalex_crossref_type", {}, L.CROSSREF_TYPE_DROP),
    TypeRule("OpenAlex_Genre", "openalex_genre", {}, L.OPENALEX_GENRE_DROP),
    TypeRule("crossref_publication_type", "crossref_type", {}, L.CROSSREF_TYPE_DROP),
]


def with_clean_types(df: DataFrame, rules: Sequence[TypeRule] = TYPE_RULES) -> DataFrame:
    """Clean each type column by its rule, keeping token order; nothing left gives ``""``."""
    return Q.with_sql(df, {r.output: Q.clean_pipe(_sql(df, r.source), r.aliases, r.drop, sort=False)
                           for r in rules})


def publication_type_cleaning(spark: SparkSession, root: str) -> DataFrame:
    docs = with_clean_types(read_table(spark, root, "document_sources"))
    return docs.select(_doc_id(docs), *[r.output for r in TYPE_RULES])


# -------------------------------------------------------------- curated overrides

def override_key(c: Column) -> Column:
    """Digits-only override key (text); null when no digit is left."""
    return pmid_digits(c)


def override_key_normalization(spark: SparkSession, root: str) -> DataFrame:
    ref = read_table(spark, root, "document_reference")
    return ref.select("pubmed_id", override_key(F.col("pubmed_id")).alias("pmid_key"),
                      "classification")


OVERRIDE_FLAGS = ["document_contains_external_links", "is_experimental_doc"]


def first_override_per_key(reference: DataFrame, key: str = "pubmed_id") -> DataFrame:
    """One override per digits-only key: the first row in table order; keyless rows ignored."""
    keyed = (reference.withColumn("_key", override_key(col(key)).try_cast("bigint"))
             .filter(F.col("_key").isNotNull()))
    cols = ["_key", "classification", *OVERRIDE_FLAGS, ORDER_COL]
    return first_per_key(keyed.select(*cols), ["_key"], [ORDER_COL]).drop(ORDER_COL)


def apply_document_overrides(docs: DataFrame, reference: DataFrame,
                             reference_key: str = "pubmed_id") -> DataFrame:
    """Join curated overrides on the digits-only PubMed id (``_pmid`` must exist).

    ``review`` becomes true for classification 1 and false for any other
    number; otherwise the row keeps its own (leniently parsed) flag. The two
    flags take the override's parsed value when it is not null. The override
    table holds one row per key after ``first_override_per_key``; Spark
    broadcasts it when its measured size allows and sort-merges otherwise.
    """
    if reference_key not in reference.columns:
        import warnings
        warnings.warn(f"override table has no {reference_key} column; overrides skipped",
                      stacklevel=2)
        return docs.withColumns({"review": parse_flag(_present(docs, "review")),
                                 **{f: parse_flag(_present(docs, f)) for f in OVERRIDE_FLAGS}})
    ov = first_override_per_key(reference, reference_key)
    ov = ov.select(F.col("_key").alias("_ov_key"), F.col("classification").alias("_ov_class"),
                   *[parse_flag(F.col(f)).alias(f"_ov_{f}") for f in OVERRIDE_FLAGS])
    joined = docs.join(ov, docs["_pmid"] == ov["_ov_key"], "left")
    cls = F.col("_ov_class")
    own_review = parse_flag(_present(docs, "review"))
    out = joined.withColumns({
        "review": F.when(cls.isNull(), own_review).otherwise(cls == 1),
        **{f: F.coalesce(F.col(f"_ov_{f}"), parse_flag(_present(docs, f))) for f in OVERRIDE_FLAGS},
    })
    return out.drop("_ov_key", "_ov_class", *[f"_ov_{f}" for f in OVERRIDE_FLAGS])


def document_override_merge(spark: SparkSession, root: str) -> DataFrame:
    docs = with_pmid(read_table(spark, root, "document_sources"))
    ref = read_table(spark, root, "document_reference", with_order=True)
    out = apply_document_overrides(docs, ref)
    return out.select(_doc_id(out), F.col("_pmid").alias("PMID"), "review", *OVERRIDE_FLAGS)


# --------------------------------------------------------------------- voting

@dataclass(frozen=True)
class ReviewVote:
    """Weighted review vote: the first column votes by containment, the rest by equality."""

    contains: Sequence[str] = ("pubmed_type",)
    equals: Sequence[str] = ("scholar_type", "openalex_type", "openalex_crossref_type")
    label: str = "review"
    weight: int = 2
    threshold: float = 0.335


def with_review_vote(df: DataFrame, spec: ReviewVote = ReviewVote()) -> DataFrame:
    """Add ``n_responces``, ``review`` and ``is_experimental`` (needs cleaned types and the prior)."""
    n, decision = weighted_vote([F.col(c) for c in spec.contains], [F.col(c) for c in spec.equals],
                                F.col("review"), spec.label, spec.weight, spec.threshold)
    return (df.withColumns({"n_responces": n, "_decision": decision})
            .withColumn("review", F.col("_decision"))
            .withColumn("is_experimental", ~F.col("_decision")).drop("_decision"))


def review_vote(spark: SparkSession, root: str) -> DataFrame:
    docs = with_clean_types(with_pmid(read_table(spark, root, "document_sources")))
    ref = read_table(spark, root, "document_reference", with_order=True)
    out = with_review_vote(apply_document_overrides(docs, ref))
    return out.select(_doc_id(out), "n_responces", "review", "is_experimental")


# ------------------------------------------------------------------ validation

def with_invalid_record(df: DataFrame, max_support: int = 2) -> DataFrame:
    """``invalid_record``: DOI support at most ``max_support``, or a bad volume or issue."""
    return df.withColumn("invalid_record", (F.col("consensus_support") <= max_support)
                         | F.coalesce(F.col("invalid_volume"), F.lit(False))
                         | F.coalesce(F.col("invalid_issue"), F.lit(False)))


def invalid_record_flag(spark: SparkSession, root: str, max_support: int = 2) -> DataFrame:
    docs = read_table(spark, root, "document_sources")
    out = with_invalid_record(with_volume_issue(with_doi_consensus(with_normalized_dois(docs))),
                              max_support)
    return out.select(_doc_id(out), "consensus_support", "invalid_volume", "invalid_issue",
                      "invalid_record")


def lower_clean(c: Column) -> Column:
    return F.lower(clean_text(c))


def mesh_qualifiers(df: DataFrame) -> Column:
    """PubMed's qualifiers when non-empty, else OpenAlex's; ``""`` when both are empty."""
    pm = lower_clean(_present(df, "PubMed_MeSH_Qualifiers"))
    oa = lower_clean(_present(df, "OpenAlex_MeSH_qualifiers"))
    return F.when(pm != "", pm).otherwise(oa)


def mesh_qualifier_fill(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "document_sources")
    return docs.select(_doc_id(docs), mesh_qualifiers(docs).alias("MeSH_qualifiers"))


MESH_SOURCES = [("PubMed", "PubMed_MeSH_Descriptors"), ("OpenAlex", "OpenAlex_MeSH_descriptors")]


def mesh_descriptor_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (publication, descriptor, source); repeats collapse in a map-side-combined distinct."""
    docs = read_table(spark, root, "document_sources")
    per_source = F.array(*[F.struct(F.lit(s).alias("source"),
                                    F.transform(split_pipe(_present(docs, c), strip_brackets=False),
                                                lambda t: F.lower(t)).alias("tokens"))
                           for s, c in MESH_SOURCES])
    pairs = docs.select(_doc_id(docs), F.inline(per_source))
    rows = pairs.select("document_chembl_id", F.explode("tokens").alias("descriptor"), "source")
    return rows.filter(F.col("descriptor") != "").distinct() \
        .select("document_chembl_id", "descriptor", "source")


# Per source: raw id, DOI, title, volume and issue columns (None where the source has none).
SOURCE_FIELDS = [
    ("PubMed", "PubMed_PMID", "PubMed_DOI", "PubMed_ArticleTitle", "PubMed_Volume", "PubMed_Issue"),
    ("crossref", "crossref_PMID", "crossref_doi", "crossref_title", None, None),
    ("OpenAlex", "OpenAlex_PMID", "OpenAlex_doi", None, None, None),
    ("ChEMBL", "ChEMBL_pubmed_id", "ChEMBL_doi", "ChEMBL_title", "ChEMBL_volume", "ChEMBL_issue"),
    ("scholar", "scholar_PMID", "scholar_DOI", None, None, None),
]


def source_rows(df: DataFrame) -> DataFrame:
    """Unpivot the wide row into one row per source; map-only."""
    names = ["pmid", "doi", "title", "volume", "issue"]

    def value(c):
        return _present(df, c) if c else F.lit(None).cast("string")

    structs = [F.struct(F.lit(s).alias("source"), *[value(c).alias(n) for c, n in zip(cols, names)])
               for s, *cols in SOURCE_FIELDS]
    return df.select(_doc_id(df), F.inline(F.array(*structs)))


def publication_source_rows(spark: SparkSession, root: str) -> DataFrame:
    return source_rows(read_table(spark, root, "document_sources"))


# ------------------------------------------------------------- whole pipelines

def reconcile(docs: DataFrame, max_support: int = 2) -> DataFrame:
    """Harmonise and reconcile the wide rows: PMID, DOI decision, survivors, dates and keys.

    Returns the input columns plus the reconciled ones; every step is row-local.
    """
    staged = with_normalized_dois(with_pmid(docs))
    staged = with_doi_consensus(staged)
    staged = with_volume_issue(staged)
    staged = survivor(survivor(staged, TITLE_SOURCES, "title"), ABSTRACT_SOURCES, "abstract")
    pm = f"lower({Q.clean_text(_sql(staged, 'PubMed_MeSH_Qualifiers'))})"
    oa = f"lower({Q.clean_text(_sql(staged, 'OpenAlex_MeSH_qualifiers'))})"
    staged = Q.with_sql(staged, {
        "page": Q.page_range(_sql(staged, "PubMed_StartPage"), _sql(staged, "PubMed_EndPage"),
                             _sql(staged, "ChEMBL_page")),
        "MeSH_qualifiers": f"CASE WHEN {pm} <> '' THEN {pm} ELSE {oa} END",
        "_issn": Q.clean_text(_sql(staged, "ISSN")),
    })
    staged = with_completed(staged)
    staged = Q.with_sql(staged, {"sort_order": SORT_KEY_SQL}).drop("_issn")
    return with_invalid_record(staged, max_support)


# Audit columns of the DOI decision kept in the validation report.
AUDIT_COLUMNS = ["consensus_doi", "consensus_support", "doi_same_count", "peers_valid_distinct",
                 "reason", "invalid_doi", "selected_source"]

VALIDATION_COLUMNS = [
    "document_chembl_id", "PMID", "doi", "title", "title_source", "abstract", "abstract_source",
    "volume", "invalid_volume", "issue", "invalid_issue", "page", "completed", "sort_order",
    "ISSN", "authors", "MeSH_qualifiers", "invalid_record"]


def validation_report(docs: DataFrame, audit: bool = True, max_support: int = 2) -> DataFrame:
    """The reconciled table before enrichment, for curators; with per-source DOI audit columns."""
    r = reconcile(docs, max_support)
    base = [_doc_id(r), F.col("_pmid").alias("PMID"), F.col("selected_doi").alias("doi"),
            "title", "title_source", "abstract", "abstract_source", "volume", "invalid_volume",
            "issue", "invalid_issue", "page", "completed", "sort_order",
            clean_text(_present(r, "ISSN")).alias("ISSN"),
            clean_text(_present(r, "ChEMBL_authors")).alias("authors"),
            "MeSH_qualifiers", "invalid_record"]
    extra = []
    if audit:
        extra = [*AUDIT_COLUMNS,
                 *[_present(r, src).alias(f"{n}_raw") for n, (_, src) in zip(DOI_NORM_COLUMNS, DOI_SOURCES)],
                 *[F.col(w).alias(f"{n}_norm") for w, n in zip(DOI_WORK_COLUMNS, DOI_NORM_COLUMNS)]]
    return r.select(*base, *extra)


def publication_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return validation_report(read_table(spark, root, "document_sources"))


# The 24 published columns of the curated publication table, in order.
PUBLICATION_CONTRACT = OutputContract(
    order=["PMID", "doi", "sort_order", "completed", "invalid_record", "title", "abstract",
           "authors", "PubMed.MeSH", "OpenAlex.MeSH", "MeSH.qualifiers", "chemical_list",
           "ChEMBL.document_chembl_id", "PubMed.publication_type", "scholar.PublicationTypes",
           "OpenAlex.publication_type", "OpenAlex.crossref_type", "OpenAlex.Genre",
           "crossref.publication_type", "n_activity", "n_assay", "n_testitem", "review",
           "is_experimental"],
    types={"PMID": "bigint", "invalid_record": "boolean", "n_activity": "bigint",
           "n_assay": "bigint", "n_testitem": "bigint", "review": "boolean",
           "is_experimental": "boolean"},
)


# Extra columns published with ``extended=True``: the citation measures and
# the vote's denominator, and the two override flags.
EXTENDED_COLUMNS = ["citations", "K_min_significant", "significant_citations_fraction",
                    "n_responces", *OVERRIDE_FLAGS]


def with_prior_and_vote(reconciled: DataFrame, reference: DataFrame, vote: ReviewVote = ReviewVote()) -> DataFrame:
    """Reconciled rows with curated overrides, clean types and the review decision."""
    return with_review_vote(with_clean_types(apply_document_overrides(reconciled, reference)), vote)


def curate_publications(docs: DataFrame, reference: DataFrame, activity: DataFrame,
                        thresholds: DataFrame, max_support: int = 2,
                        vote: ReviewVote = ReviewVote(), extended: bool = False) -> DataFrame:
    """The whole publication job, as one plan.

    Reconcile the sources (row-local), apply curated overrides (one join on
    the digits-only PMID), roll activities up per publication (one
    aggregation, combined map-side) and attach them (one join on the
    publication id), clean the type columns, vote on ``review`` and conform
    to the 24 published columns. Publications without activities keep null
    counts. ``extended`` appends the citation count, its threshold and
    significance, the vote's denominator and the two override flags.
    """
    r = with_prior_and_vote(reconcile(docs, max_support), reference, vote)
    metrics = A.rollup.attach_threshold(A.rollup.activity_metrics(activity), thresholds)
    metrics = metrics.withColumnRenamed("document_chembl_id", "_mdoc")
    r = r.join(metrics, r[KEY] == metrics["_mdoc"], "left").drop("_mdoc")
    shaped = r.select(
        F.col("_pmid").alias("PMID"), F.col("selected_doi").alias("doi"), "sort_order",
        "completed", "invalid_record",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("abstract"), F.lit("")).alias("abstract"),
        lower_clean(_present(r, "ChEMBL_authors")).alias("authors"),
        lower_clean(_present(r, "PubMed_MeSH_Descriptors")).alias("PubMed.MeSH"),
        lower_clean(_present(r, "OpenAlex_MeSH_descriptors")).alias("OpenAlex.MeSH"),
        F.col("MeSH_qualifiers").alias("MeSH.qualifiers"),
        lower_clean(_present(r, "PubMed_ChemicalList")).alias("chemical_list"),
        col(KEY).alias("ChEMBL.document_chembl_id"),
        F.col("pubmed_type").alias("PubMed.publication_type"),
        F.col("scholar_type").alias("scholar.PublicationTypes"),
        F.col("openalex_type").alias("OpenAlex.publication_type"),
        F.col("openalex_crossref_type").alias("OpenAlex.crossref_type"),
        F.col("openalex_genre").alias("OpenAlex.Genre"),
        F.col("crossref_type").alias("crossref.publication_type"),
        "n_activity", "n_assay", "n_testitem", "review", "is_experimental",
        *EXTENDED_COLUMNS)
    if not extended:
        return conform(shaped, PUBLICATION_CONTRACT)
    return conform(shaped, OutputContract(
        order=[*PUBLICATION_CONTRACT.order, *EXTENDED_COLUMNS],
        types={**PUBLICATION_CONTRACT.types, "citations": "bigint", "K_min_significant": "bigint",
               "significant_citations_fraction": "boolean", "n_responces": "bigint"}))


def publication_curation(spark: SparkSession, root: str) -> DataFrame:
    return curate_publications(read_table(spark, root, "document_sources"),
                               read_table(spark, root, "document_reference", with_order=True),
                               read_table(spark, root, "activity"),
                               read_table(spark, root, "citation_fraction"))


def publication_curation_extended(spark: SparkSession, root: str) -> DataFrame:
    """The curated publication table plus citation count, threshold, significance,
    the vote's denominator and the two override flags."""
    return curate_publications(read_table(spark, root, "document_sources"),
                               read_table(spark, root, "document_reference", with_order=True),
                               read_table(spark, root, "activity"),
                               read_table(spark, root, "citation_fraction"), extended=True)


def write_curated_publications(df: DataFrame, path: str) -> None:
    """Write the curated table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)

