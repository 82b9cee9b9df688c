"""Target jobs against their reference SQL, and hand-made rows for every rule and tier."""

import pytest
from pyspark.sql import functions as F

from chemtidy.functions.labels import format_label
from chemtidy.plans import targets as T
from chemtidy.plans import targets_sql as Q
from tests.conftest import assert_same, frame

CASES = [
    (T.target_component_descriptions, Q.TARGET_COMPONENT_DESCRIPTIONS_SQL),
    (T.hierarchy_path_tokens, Q.HIERARCHY_PATH_TOKENS_SQL),
    (T.ec_major_counts, Q.EC_MAJOR_COUNTS_SQL),
    (T.target_cellularity, Q.TARGET_CELLULARITY_SQL),
    (T.target_ec_annotations, Q.TARGET_EC_ANNOTATIONS_SQL),
    (T.target_modification_sites, Q.TARGET_MODIFICATION_SITES_SQL),
    (T.canonical_class_labels, Q.CANONICAL_CLASS_LABELS_SQL),
    (T.target_name_resolution, Q.TARGET_NAME_RESOLUTION_SQL),
    (T.target_synonyms, Q.TARGET_SYNONYMS_SQL),
    (T.target_class_from_json, Q.TARGET_CLASS_FROM_JSON_SQL),
    (T.target_class_from_ec, Q.TARGET_CLASS_FROM_EC_SQL),
    (T.target_isoform_aliases, Q.TARGET_ISOFORM_ALIASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_first_per_key_matches_reference_sql(spark, duck_ordered, root):
    assert_same(T.target_first_per_key(spark, root), duck_ordered, Q.TARGET_FIRST_PER_KEY_SQL)


# Made-up target rows for the tests.
def _targets(spark, rows):
    return frame(spark, "protein_target",
                 [{"target_chembl_id": f"T{i}", **r} for i, r in enumerate(rows)])


def test_names_and_synonyms(spark):
    t = _targets(spark, [{
        "recommended_name": "  ", "recommendedName": " Kinase A ", "gene_symbol_list": "[ GENEA | geneb]",
        "protein_name_canonical": "Kinase A", "pref_name": "KINASE a", "protein_name_alt": "[alt 1|Alt\t1]",
        "target_components": '[{"Component_Description": "Kinase A"}, {"component_description": "sub|unit"},'
                             ' {"component_description": "trunc',
    }])
    r = t.select(T.recommended_name(t).alias("n"), T.gene_name(t).alias("g"),
                 T.synonyms(t).alias("s")).first()
    assert (r.n, r.g) == ("Kinase A", "genea")
    assert r.s == "kinase a|alt 1|alt1|genea|geneb|sub|unit"


def test_cellularity_branches(spark):
    t = _targets(spark, [
        {"lineage_superkingdom": "Viruses"},
        {"lineage_superkingdom": " bacteria "},
        {"lineage_superkingdom": "Eukaryota"},
        {"lineage_superkingdom": "Eukaryota", "lineage_phylum": "Chordata"},
        {"lineage_superkingdom": "Eukaryota", "lineage_phylum": "Unknownia", "lineage_class": "Ciliophora"},
        {"lineage_superkingdom": "Eukaryota", "lineage_phylum": "Unknownia"},
        {},
    ])
    got = [r.c for r in t.select(T.cellularity(t).alias("c")).collect()]
    assert got == ["acellular (virus)", "unicellular", "unicellular", "multicellular",
                   "unicellular", "ambiguous", "ambiguous"]


def _cascade(spark, rows):
    t = _targets(spark, [{"lineage_superkingdom": "Eukaryota", "lineage_phylum": "Chordata", **r}
                         for r in rows])
    out = T.with_class_cascade(t)
    return [tuple(r[c] for c in T.PRED) for r in out.orderBy("target_chembl_id").collect()]


def test_cascade_covers_every_rule(spark):
    got = _cascade(spark, [
        {"iuphar_type": "Enzyme.Kinase", "iuphar_chain": "0690>0690"},
        {"iuphar_class": "receptor", "iuphar_subclass": "nuclear hormone receptor"},
        {"iuphar_full_name_path": "Ion channel > Voltage-gated > Kv"},
        {"protein_classifications": '{"protein_classification": "Enzyme", '
                                    '"l2": {"protein_classification": "Enzyme: kinase"}}'},
        {"reaction_ec_numbers": "2.7.11.1|3.4.1.1"},
        {"reaction_ec_numbers": "1.1.1.1|6.3.2.1"},
        {"reaction_ec_numbers": "7.1.1.1"},
        {"reaction_ec_numbers": "1.1.1.1", "iuphar_family_id": "0690"},
        {"protein_class_pred_L1": "Kept", "reaction_ec_numbers": "1.1.1.1"},
    ])
    assert got[0] == ("Enzyme", "Kinase", "0690>0690", "IUPHAR_TYPE", "iuphar_type", "1.0")
    assert got[1] == ("Transcription factor", "TF: Other", None, "IUPHAR_CLASS", "iuphar_class", "0.9")
    assert got[2] == ("Ion Channel", "Voltage-gated", "Kv", "IUPHAR_PATH", "iuphar_full_name_path", "0.8")
    assert got[3] == ("Enzyme", "Kinase", None, "PROTEIN_CLASSIFICATION", "protein_classifications", "0.7")
    assert got[4] == ("Enzyme", "Transferase", "Kinase", "EC_MAJOR", "reaction_ec_numbers", "0.6")
    assert got[5] == ("Enzyme", "Multifunctional", "Multifunctional", "EC_MAJOR_MULTI",
                      "reaction_ec_numbers", "0.6")
    assert got[6] == ("Other Protein Target", "Other Protein Target", None, "EC_MAJOR_FALLBACK",
                      "reaction_ec_numbers", "0.5")
    assert got[7] == (None,) * 6
    # Only blank fields are filled: the row keeps its own L1.
    assert got[8] == ("Kept", "Oxidoreductase", "Oxidoreductase", "EC_MAJOR", "reaction_ec_numbers", "0.6")


def test_type_override_clears_l3_then_takes_chain(spark):
    got = _cascade(spark, [
        {"iuphar_type": "enzyme.hydrolase", "iuphar_chain": "Protease"},
        {"iuphar_type": "Receptor.Nuclear hormone receptor", "iuphar_chain": "Zinc Finger"},
    ])
    assert got[0][:3] == ("Enzyme", "Hydrolase", "Protease")
    assert got[1][:3] == ("Transcription factor", "Zinc finger", "Zinc finger")


def test_canonical_label_law(spark, root):
    once = T.canonical_class_labels(spark, root)
    twice = once.select("target_chembl_id", format_label(F.col("label")).alias("label"))
    assert once.exceptAll(twice).count() == 0
    df = spark.createDataFrame([(" enzyme ",), ("N/A",), ("Enzyme: kinase",), ("Other",), (None,)], "v string")
    assert [r.l for r in df.select(format_label(F.col("v")).alias("l")).collect()] == \
        ["Enzyme", None, "Kinase", "Other", None]


def test_isoform_alias_example(spark):
    t = _targets(spark, [{"uniprot_id_primary": "P1", "isoform_names": "a|b", "isoform_ids": "P1-1",
                          "isoform_synonyms": "PDE4A:x"}])
    got = sorted((r.isoform_id or "", r.name) for r in T.isoform_aliases(t).collect())
    assert got == [("", "b"), ("P1-1", "4a"), ("P1-1", "a"), ("P1-1", "pde4a"), ("P1-1", "x")]


def test_isoform_alias_keeps_smallest_accession(spark):
    t = _targets(spark, [{"uniprot_id_primary": "P9", "isoform_names": "same", "isoform_ids": "I1"},
                         {"uniprot_id_primary": "P2", "isoform_names": "same", "isoform_ids": "I1"},
                         {"uniprot_id_primary": None, "isoform_names": "same", "isoform_ids": "I1"}])
    rows = T.isoform_aliases(t).collect()
    assert [(r.uniprot_id_primary, r.target_chembl_id) for r in rows] == [("P2", "T1")]


def test_modification_sites_example(spark):
    t = _targets(spark, [{"phosphorylation": "Phosphoserine[15]| Glutamic_acid |Leucine[3]|"
                                             "N6-acetyllysine[7]|Phosphoserine[15]"},
                         {"phosphorylation": "  "}])
    r = T.modification_sites(t).collect()
    assert [(x.site_count, x.aa_list) for x in r] == [(5, "pS15|E|Leucine3|N6-acetyllysine7|pS15")]


def _tiers(spark, rows):
    t = _targets(spark, rows)
    out = T.with_taxonomy_tiers(T.enrich_targets(t))
    return [(r.taxonomy_tier, r.iuphar_class, r.iuphar_subclass, r.iuphar_chain)
            for r in out.orderBy("target_chembl_id").collect()]


def test_every_taxonomy_tier(spark):
    euk = {"lineage_superkingdom": "Eukaryota", "lineage_phylum": "Chordata"}
    got = _tiers(spark, [
        {**euk, "iuphar_family_id": "0690", "iuphar_class": "Own"},
        {**euk, "iuphar_family_id": "N/A", "reaction_ec_numbers": "2.7.1.1"},
        {**euk, "iuphar_family_id": "N/A", "reaction_ec_numbers": "9.1.1.1"},
        {**euk, "iuphar_family_id": "N/A", "protein_class_pred_L1": "Transporter"},
        {**euk, "iuphar_family_id": "N/A", "protein_class_pred_L2": "Zinc finger"},
        {**euk, "iuphar_family_id": "N/A", "reaction_ec_numbers": "3.1.1.1",
         "iuphar_full_id_path": "0690>1"},
        {**euk, "iuphar_family_id": "N/A"},
        {"lineage_superkingdom": "Bacteria", "iuphar_family_id": "N/A", "iuphar_class": "Kept"},
    ])
    assert got[0] == ("own", "Own", None, None)
    assert got[1] == ("ec_major", "Enzyme", "Transferase", "0690-2>0690")
    assert got[2] == ("ec_major", None, None, None)
    assert got[3] == ("class", "Transporter", "ATPase", "0865>0690")
    assert got[4] == ("l2", "Receptor", "Nuclear Hormone Receptor", "0695>0688")
    assert got[5] == ("catch_all", "Other Protein Target", "Other Protein Target", "0864-1>0864")
    assert got[6] == (None, None, None, None)
    assert got[7] == ("own", "Kept", None, None)


def test_target_job_contract(spark, root):
    out = T.target_class_prediction(spark, root)
    assert out.columns == T.TARGET_OUTPUT
    n_keys = spark.read.parquet(f"{root}/protein_target.parquet").select("target_chembl_id").distinct().count()
    assert out.count() == n_keys == out.select("target_chembl_id").distinct().count()


def test_subject_views_single_pass_equals_each_view(spark, root):
    from chemtidy.sources.tables import read_table
    stacked = T.target_subject_views(spark, root)
    for name, view in T.subject_views(read_table(spark, root, "protein_target")).items():
        got = stacked.filter(F.col("view") == name).select(*view.columns)
        assert got.exceptAll(view).count() == 0 and view.exceptAll(got).count() == 0
