"""Whole jobs: a golden publication, documented invariants, empty inputs, repartitioning."""

import re

from chemtidy.plans import activities as A
from chemtidy.plans import publications as P
from chemtidy.plans import targets as T
from tests.conftest import frame


def test_golden_publication(spark):
    # Made-up publication, override, activities and threshold rows.
    doi = {c: "10.1000/XYZ" for c in ("PubMed_DOI", "crossref_doi", "OpenAlex_doi", "ChEMBL_doi",
                                      "scholar_DOI")}
    docs = frame(spark, "document_sources", [{
        "ChEMBL_document_chembl_id": "DOC1", "PubMed_PMID": "12345", "ISSN": "1234-5678",
        "completed_year": "2020", "completed_month": "5", "completed_day": "6",
        "PubMed_PublicationType": "Review", "PubMed_Volume": "3", "PubMed_Issue": "1", **doi}])
    ref = frame(spark, "document_reference", [{"pubmed_id": "12345", "classification": 1}])
    activity = frame(spark, "activity", [
        {"activity_id": 1, "document_chembl_id": "DOC1", "assay_chembl_id": "A1",
         "molecule_chembl_id": "M1", "is_citation": "True"},
        {"activity_id": 2, "document_chembl_id": "DOC1", "assay_chembl_id": "A2",
         "molecule_chembl_id": "M2", "is_citation": "false"}]).drop("_ord")
    thresholds = frame(spark, "citation_fraction", [{"N": 2, "K_min_significant": 1}]).drop("_ord")
    r = P.curate_publications(docs, ref, activity, thresholds).first().asDict()
    assert (r["PMID"], r["doi"], r["completed"], r["sort_order"]) == \
        (12345, "10.1000/xyz", "2020-05-06", "1234-5678:2020-05-06:00012345")
    assert (r["n_activity"], r["n_assay"], r["n_testitem"]) == (2, 2, 2)
    assert (r["PubMed.publication_type"], r["review"], r["is_experimental"]) == ("review", True, False)
    assert r["invalid_record"] is False


def test_documented_invariants(spark, root):
    out = P.publication_curation(spark, root).collect()
    assert out
    for r in out:
        d = r["doi"]
        assert d is None or (d.startswith("10.") and "/" in d)
        assert re.fullmatch(r"\d{4,}-\d{2,}-\d{2,}", r["completed"])
        assert all(r[c] is None or r[c] >= 0 for c in ("n_activity", "n_assay", "n_testitem"))
        assert r["review"] is not r["is_experimental"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
