"""Publication jobs: reference SQL on the shared tables, and hand-made rows for every branch."""

import pytest
from pyspark.sql import functions as F

from chemtidy.functions.text import normalize_doi
from chemtidy.plans import publications as P
from chemtidy.plans import publications_sql as S
from tests.conftest import assert_same, frame

CASES = [
    (P.pmid_resolution, S.PMID_RESOLUTION_SQL),
    (P.override_key_normalization, S.OVERRIDE_KEY_NORMALIZATION_SQL),
    (P.volume_issue_survivorship, S.VOLUME_ISSUE_SURVIVORSHIP_SQL),
    (P.publication_completed_date, S.PUBLICATION_COMPLETED_DATE_SQL),
    (P.publication_sort_key, S.PUBLICATION_SORT_KEY_SQL),
    (P.page_range_normalization, S.PAGE_RANGE_NORMALIZATION_SQL),
    (P.mesh_qualifier_fill, S.MESH_QUALIFIER_FILL_SQL),
    (P.mesh_descriptor_rows, S.MESH_DESCRIPTOR_ROWS_SQL),
    (P.publication_source_rows, S.PUBLICATION_SOURCE_ROWS_SQL),
    (P.title_abstract_survivorship, S.TITLE_ABSTRACT_SURVIVORSHIP_SQL),
    (P.doi_normalization, S.DOI_NORMALIZATION_SQL),
    (P.publication_type_cleaning, S.PUBLICATION_TYPE_CLEANING_SQL),
    (P.doi_consensus, S.DOI_CONSENSUS_SQL),
    (P.invalid_record_flag, S.INVALID_RECORD_FLAG_SQL),
    (P.publication_validation_report, S.PUBLICATION_VALIDATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)


ORDERED = [
    (P.document_override_merge, S.DOCUMENT_OVERRIDE_MERGE_SQL),
    (P.review_vote, S.REVIEW_VOTE_SQL),
    (P.publication_curation, S.PUBLICATION_CURATION_SQL),
    (P.publication_curation_extended, S.PUBLICATION_CURATION_EXTENDED_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_table_order_matches_reference_sql(spark, duck_ordered, root, job, sql):
    assert_same(job(spark, root), duck_ordered, sql)


# Made-up publication rows for the test; DOIs are invented.
def _docs(spark, rows):
    return frame(spark, "document_sources",
                 [{"ChEMBL_document_chembl_id": f"D{i}", **r} for i, r in enumerate(rows)])


def _consensus(spark, rows):
    out = P.with_doi_consensus(P.with_normalized_dois(_docs(spark, rows)))
    return {r["ChEMBL_document_chembl_id"]: r for r in out.collect()}


def test_doi_consensus_branches(spark):
    got = _consensus(spark, [
        # PubMed valid and confirmed by a peer.
        {"PubMed_DOI": "https://doi.org/10.1/A", "crossref_doi": "doi:10.1/a", "scholar_DOI": "10.9/z"},
        # PubMed malformed; two peers agree: the consensus wins.
        {"PubMed_DOI": "11.5/abc", "crossref_doi": "10.2/x", "OpenAlex_doi": "10.3/y",
         "ChEMBL_doi": "10.3/Y."},
        # No valid peer at all.
        {"PubMed_DOI": "10.4/p", "crossref_doi": "n/a"},
        # PubMed valid, peers disagree with it.
        {"PubMed_DOI": "10.5/p", "ChEMBL_doi": "10.6/q"},
        # One valid value only, held by a low-priority peer.
        {"scholar_DOI": "DOI: 10.7/s;"},
        # Nothing valid.
        {"PubMed_DOI": "0", "crossref_doi": ""},
    ])
    r = got["D0"]
    assert (r.selected_doi, r.selected_source, r.reason, r.invalid_doi) == \
        ("10.1/a", "PubMed", "pubmed_doi_confirmed", False)
    assert (r.consensus_doi, r.consensus_support, r.doi_same_count) == ("10.1/a", 2, 1)
    r = got["D1"]
    assert (r.selected_doi, r.selected_source, r.reason, r.invalid_doi) == \
        ("10.3/y", "OpenAlex", "pubmed_doi_missing_or_malformed", True)
    assert r.consensus_support == 2
    r = got["D2"]
    assert (r.selected_doi, r.reason, r.invalid_doi) == ("10.4/p", "insufficient_data", False)
    r = got["D3"]
    assert (r.selected_doi, r.reason, r.invalid_doi, r.doi_same_count) == \
        ("10.5/p", "pubmed_doi_mismatch_with_sources", True, 0)
    # Tie between PubMed and ChEMBL (one each): the better priority holds the consensus.
    assert (r.consensus_doi, r.consensus_support) == ("10.5/p", 1)
    r = got["D4"]
    assert (r.selected_doi, r.selected_source, r.consensus_support) == ("10.7/s", "scholar", 1)
    r = got["D5"]
    assert (r.selected_doi, r.consensus_doi, r.consensus_support, r.reason) == \
        (None, None, 0, "insufficient_data")


def test_doi_normalization_examples_and_idempotence(spark, root):
    df = spark.createDataFrame([("DOI:10.5%2FAb.",), ("11.5/x",), (" http://dx.doi.org/10.9/Q ",),
                                ("10.1/a b",), (None,)], "d string")
    once = df.select(normalize_doi(F.col("d")).alias("n"))
    assert [r.n for r in once.collect()] == ["10.5/ab", None, "10.9/q", "10.1/ab", None]
    docs = P.doi_normalization(spark, root)
    for c in P.DOI_NORM_COLUMNS:
        again = docs.filter(F.col(c).isNotNull()).filter(normalize_doi(F.col(c)) != F.col(c))
        assert again.count() == 0


def test_volume_issue_examples(spark):
    docs = _docs(spark, [{"PubMed_Volume": "x", "ChEMBL_volume": "7"},
                         {"PubMed_Volume": "x", "ChEMBL_volume": " "},
                         {"PubMed_Volume": "5", "ChEMBL_volume": "7"},
                         {"PubMed_Volume": "5.0"},
                         {}])
    got = [(r.volume, r.invalid_volume) for r in
           P.with_volume_issue(docs).orderBy("ChEMBL_document_chembl_id").collect()]
    assert got == [(7, False), (None, True), (5, False), (5, False), (None, False)]


def test_completed_date_fallbacks(spark):
    docs = _docs(spark, [
        {"completed_year": "2020", "completed_month": "1", "completed_day": "2.0"},
        {"completed_year": "2020", "completed_month": "0", "completed_day": "2",
         "revised_year": "2019", "revised_month": "12", "revised_day": "31"},
        {"completed_year": "<NA>", "ChEMBL_year": "2018.0"},
        {},
    ])
    got = docs.select(P.completed_column(docs).alias("c")).collect()
    assert [r.c for r in got] == ["2020-01-02", "2019-12-31", "2018-00-00", "0000-00-00"]


def test_sort_key_pads_without_truncating(spark):
    docs = _docs(spark, [{"ISSN": " 1234-5678", "PubMed_PMID": "PMID: 1001",
                          "completed_year": "2020", "completed_month": "1", "completed_day": "1"},
                         {"ChEMBL_pubmed_id": "123456789.0"},
                         {}])
    got = [r.sort_order for r in P.with_sort_key(docs).collect()]
    assert got == ["1234-5678:2020-01-01:00001001", "unknown:0000-00-00:123456789",
                   "unknown:0000-00-00:00000000"]


def test_type_cleaning_aliases_drops_and_order(spark):
    docs = _docs(spark, [{"PubMed_PublicationType": "Journal Article|Lecture| Review |review|"
                                                    "Clinical  Trial, Phase II",
                          "OpenAlex_publication_type": "component|0|Article",
                          "OpenAlex_Genre": None}])
    r = P.with_clean_types(docs).first()
    assert r.pubmed_type == "review|clinical trial"
    assert r.openalex_type == "paratext"
    assert r.openalex_genre == ""


def _vote(spark, rows):
    docs = _docs(spark, rows).withColumn("_pmid", F.lit(None).cast("bigint"))
    ref = frame(spark, "document_reference", [])
    out = P.with_review_vote(P.with_clean_types(P.apply_document_overrides(docs, ref)))
    return [(r.n_responces, r.review, r.is_experimental) for r in
            out.orderBy("ChEMBL_document_chembl_id").collect()]


def test_review_vote_boundaries(spark):
    got = _vote(spark, [
        {"PubMed_PublicationType": "Review"},                                   # 1 of 1: 1/3
        {"PubMed_PublicationType": "review", "scholar_PublicationTypes": "review",
         "OpenAlex_publication_type": "x", "OpenAlex_crossref_type": "y"},      # 2 of 4: 2/6
        {"PubMed_PublicationType": "systematic review", "scholar_PublicationTypes": "Review",
         "OpenAlex_publication_type": "article-ish"},                           # 2 of 3: 2/5
        {"review": "True"},                                                     # prior wins
    ])
    assert got == [(3, False, True), (6, False, True), (5, True, False), (2, True, False)]


def test_override_merge_first_row_per_key(spark):
    docs = P.with_pmid(_docs(spark, [{"PubMed_PMID": "12345678", "review": "false"},
                                     {"PubMed_PMID": "222", "review": "1", "is_experimental_doc": "0"},
                                     {"PubMed_PMID": "333", "review": None}]))
    # Made-up curated overrides; the second row of key 12345678 must be ignored.
    ref = frame(spark, "document_reference", [
        {"pubmed_id": "PMID:12345678", "classification": 1, "is_experimental_doc": "TRUE"},
        {"pubmed_id": "12345678.0", "classification": 0},
        {"pubmed_id": " 222 ", "classification": None, "is_experimental_doc": "yes"},
        {"pubmed_id": "n/a", "classification": 1},
    ])
    out = P.apply_document_overrides(docs, ref).orderBy("ChEMBL_document_chembl_id").collect()
    assert [(r.review, r.is_experimental_doc) for r in out] == [(True, True), (True, False),
                                                                 (None, None)]


def test_invalid_record_threshold(spark):
    docs = _docs(spark, [
        {"PubMed_DOI": "10.1/a", "crossref_doi": "10.1/a", "OpenAlex_doi": "10.1/a"},  # support 3
        {"PubMed_DOI": "10.1/a", "crossref_doi": "10.1/a"},                          # support 2
        {"PubMed_DOI": "10.1/a", "crossref_doi": "10.1/a", "OpenAlex_doi": "10.1/a",
         "PubMed_Issue": "x"},                                                       # bad issue
        {},                                                                          # support 0
    ])
    out = P.with_invalid_record(P.with_volume_issue(P.with_doi_consensus(P.with_normalized_dois(docs))))
    got = [r.invalid_record for r in out.orderBy("ChEMBL_document_chembl_id").collect()]
    assert got == [False, True, True, True]


def test_sorted_listing_positions(spark, duck_ordered, root):
    got = P.publication_sorted_listing(spark, root)
    keys = spark.createDataFrame(P.publication_sort_key(spark, root).collect()).collect()
    rows = duck_ordered.execute("SELECT file_row_number FROM document_sources").fetchall()
    order = sorted(range(len(keys)), key=lambda i: (keys[i].sort_order.encode(), rows[i][0]))
    want = [(keys[i].document_chembl_id, keys[i].sort_order, pos + 1) for pos, i in enumerate(order)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_source_rows_law(spark, root):
    docs = spark.read.parquet(f"{root}/document_sources.parquet")
    assert P.publication_source_rows(spark, root).count() == 5 * docs.count()


def test_curated_publications_shape(spark, root):
    out = P.publication_curation(spark, root)
    assert out.columns == list(P.PUBLICATION_CONTRACT.order)
    assert out.count() == spark.read.parquet(f"{root}/document_sources.parquet").count()
    types = dict(out.dtypes)
    assert types["PMID"] == "bigint" and types["review"] == "boolean"
    bad = out.filter(F.col("review") == F.col("is_experimental")).count()
    assert bad == 0


def test_extended_curation_adds_audit_columns(spark, root):
    base = P.publication_curation(spark, root)
    ext = P.publication_curation_extended(spark, root)
    assert ext.columns == base.columns + P.EXTENDED_COLUMNS
    assert ext.select(*[f"`{c}`" for c in base.columns]).exceptAll(base).count() == 0
    bad = ext.filter(F.col("n_activity").isNotNull()
                     & (F.col("significant_citations_fraction")
                        != (F.col("citations") > F.col("K_min_significant"))))
    assert bad.count() == 0


def test_validation_report_keeps_raw_and_normalised_dois(spark, root):
    report = P.publication_validation_report(spark, root)
    docs = spark.read.parquet(f"{root}/document_sources.parquet")
    raw = docs.select(F.col("PubMed_DOI").alias("pubmed_doi_raw"), F.col("ChEMBL_doi").alias("chembl_doi_raw"))
    got = report.select("pubmed_doi_raw", "chembl_doi_raw")
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0
    norm = report.filter(normalize_doi(F.col("pubmed_doi_raw")).eqNullSafe(F.col("pubmed_doi_norm")))
    assert norm.count() == report.count()
