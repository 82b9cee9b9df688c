"""Incoming publications: alignment, identity groups, intake and curators' lists."""

import re

import pytest

from chemtidy.plans import publications, works, worklists
from chemtidy.sources.tables import DOCUMENT_SOURCES_COLUMNS, read_table, stored
from tests.conftest import frame

KEY = works.KEY


def number(text):
    digits = re.sub(r"[^0-9]", "", re.sub(r"\.0\Z", "", text or ""))
    return int(digits) if digits else None


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_alignment_against_dictionaries(spark, request, scale):
    folder = request.getfixturevalue(scale)
    first = {}
    for name, column in works.HARVESTS.items():
        first[name] = {}
        for row in read_table(spark, folder, name, with_order=True).orderBy("_ord").drop("_ord").collect():
            key = number(row[column])
            if key is not None:
                first[name].setdefault(key, {}).setdefault(row[KEY] if KEY in row else None, row.asDict())
    want = []
    for key, own in first["harvest_pubmed"].items():
        for document in first["harvest_chembl"].get(key, {None: {}}).values():
            wide = {**own[None], **document, "PMID": str(key)}
            for name in ("harvest_openalex", "harvest_crossref", "harvest_scholar"):
                wide |= first[name].get(key, {None: {}})[None]
            want.append(tuple(wide.get(c) or "" for c in DOCUMENT_SOURCES_COLUMNS))
    found = works.publication_harvest_alignment(spark, folder)
    assert found.columns == DOCUMENT_SOURCES_COLUMNS
    assert sorted(tuple(v or "" for v in r) for r in found.collect()) == sorted(want)


def document(name, pubmed=None, doi=None):
    return {KEY: name, "ChEMBL_pubmed_id": pubmed, "ChEMBL_doi": doi}


def test_groups_follow_chains_of_any_length(spark):
    chain = [document(f"D{i:03}", f"PMID: {i // 2}", f"doi:10.5/{(i + 1) // 2}x") for i in range(41)]
    shared = [document(f"S{i:03}", None, "10.9/Shared") for i in range(300)]
    alone = [document("A1", "999"), document("A1", "999"), document("A2"), document("A3", "n/a", "x"), document("A4", "", "x")]
    late = [document("D0000", "8000", "10.7/q"), document("A1", None, "10.8/a1"), document("B1", "8000.0")]
    found = works.identity_groups(frame(spark, "document_sources", chain + shared + alone), frame(spark, "document_sources", late)).collect()
    groups = {r.document_chembl_id: (r.group_id, r.n_documents, r.in_stock) for r in found}
    assert len(groups) == len(found)
    assert groups == {**{d[KEY]: ("D000", 41, True) for d in chain}, **{d[KEY]: ("S000", 300, True) for d in shared}, "D0000": ("B1", 2, False), "B1": ("B1", 2, False)}


def test_intake_adds_each_work_once(spark, root):
    stock, harvest = read_table(spark, root, "document_sources"), works.aligned_harvest(spark, root)
    reference = read_table(spark, root, "document_reference", with_order=True)
    groups = works.publication_identity_groups(spark, root)
    marked = stored(works.with_status(harvest, stock, groups), "marked")
    enlarged, aside, report = works.take_in(marked, stock, reference)
    new = marked.where("status = 'new'")
    assert {r.status for r in aside.select("status").collect()} >= {"no_document", "known_work", "repeated_work"}
    assert report.count() == harvest.count() and enlarged.count() == stock.count() + new.count()
    again = works.with_status(harvest, stored(enlarged, "enlarged"), works.identity_groups(enlarged, read_table(spark, root, "harvest_chembl")))
    assert again.where("status = 'new'").isEmpty()
    # Curating the enlarged stock gives the new rows the same values.
    none = read_table(spark, root, "activity").limit(0), read_table(spark, root, "citation_fraction")
    curated = publications.curate_publications(enlarged, reference, *none)
    columns = ["doi", "title", "completed", "review", "invalid_record"]
    want = {(r["ChEMBL.document_chembl_id"], *(r[c] for c in columns)) for r in curated.collect()}
    assert {(r.document_chembl_id, *(r[c] for c in columns)) for r in report.where("status = 'new'").collect()} <= want


def test_longer_drop_list_takes_one_vote(spark, root, odd_root):
    for folder in (root, odd_root):
        rows = worklists.review_drop_list_impact(spark, folder).collect()
        assert rows and all(r.n_responces_long == r.n_responces - 1 and r.review_long >= r.review for r in rows)


def test_field_conflicts(spark):
    docs = frame(spark, "document_sources", [
        {KEY: "same", "PubMed_ArticleTitle": "A  Title", "crossref_title": "a  title", "ChEMBL_title": "A  TITLE", "PubMed_Volume": "5.0", "ChEMBL_volume": "5"},
        {KEY: "title", "PubMed_ArticleTitle": "A", "crossref_title": "a", "ChEMBL_title": "b"},
        {KEY: "volume", "PubMed_Volume": "05", "ChEMBL_volume": "x", "PubMed_Issue": " ", "ChEMBL_issue": None},
        {KEY: "page", "PubMed_StartPage": "12", "PubMed_EndPage": "19", "ChEMBL_page": "12–18"}])
    assert sorted(map(tuple, worklists.field_conflicts(docs).collect())) == [
        ("page", "page", "12-19", None, "12-18", 0, False), ("title", "title", "a", "a", "b", 1, False), ("volume", "volume", "5", None, None, 0, True)]
