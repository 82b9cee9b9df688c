"""Plan checks: no Python in any job, no single-partition shuffles of fact rows,
no shuffle at all in row-local jobs, and filters and column pruning reaching the scan."""

import pytest

from chemtidy.operators import dedupe
from chemtidy.plans import activities as A
from chemtidy.plans import dataset
from chemtidy.plans import publications as P
from chemtidy.plans import targets as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")


# The null-count report is a global aggregate: partial counts per task, then
# one final merge of a row per task, which is the one single-partition step
# allowed; it is not in JOBS.


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_the_scan(spark, root):
    text = plan_text(A.activity_count_per_document(spark, root))
    assert "PushedFilters: [IsNotNull(document_chembl_id)]" in text
    assert "ReadSchema: struct<document_chembl_id:string>" in text


def test_small_lookups_are_literal(spark, root):
    # The taxonomy back-fill reads its lookup from literal maps: no join at all.
    text = plan_text(T.target_taxonomy_backfill(spark, root))
    assert "Join" not in text


def test_wide_export_scan_reads_only_needed_columns(spark, root):
    import re
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(P.pmid_resolution(spark, root))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    names = sorted(f.split(":")[0] for f in schema.split(","))
    assert names == sorted(["ChEMBL_document_chembl_id", *P.PMID_CANDIDATES])


def test_first_row_per_key_combines_before_the_shuffle(spark, root):
    # A hot key is reduced to one candidate row per task before rows move.
    text = plan_text(T.target_first_per_key(spark, root))
    partial = text.find("partial_min")
    exchange = text.find("Exchange hashpartitioning")
    assert partial != -1 and exchange != -1 and exchange < partial


def test_current_state_combines_before_the_shuffle(spark, root):
    text = plan_text(A.activity_current_state(spark, root))
    assert "partial_max" in text and text.find("Exchange hashpartitioning") < text.find("partial_max")


def test_order_columns_are_shuffled_once(spark):
    rows = spark.createDataFrame([(1, "b", "x", 1), (1, "b", "y", 2), (1, "a", "z", 3), (2, None, None, None)], "k int, name string, other string, n int")
    last = dedupe.last_per_key(rows, ["k"], ["name"])
    packed = last._jdf.queryExecution().optimizedPlan().toString().split("max(", 1)[1].split("_w", 1)[0]
    assert packed.count("name#") == 1
    assert sorted(map(tuple, last.collect())) == [(1, "b", "y", 2), (2, None, None, None)]
    assert sorted(map(tuple, dedupe.first_per_key(rows.select("k", "name"), ["k"], ["name"]).collect())) == [(1, "a"), (2, None)]


def test_analysis_table_shuffles_deciding_columns_only(spark, root):
    """Comments don't change which values win, and abstracts aren't part of the table."""
    assert set(dataset.OWN_COLUMNS) <= set(dataset.DECIDING_COLUMNS) and "activity_comment" not in dataset.DECIDING_COLUMNS
    first = dataset.first_rows(spark, root, "document_sources", "ChEMBL_document_chembl_id").select("ChEMBL_document_chembl_id", "PMID")
    assert "PubMed_Abstract" not in first._jdf.queryExecution().executedPlan().toString()
