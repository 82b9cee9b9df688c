"""Activity rollups and activity-table jobs against their reference SQL."""

import pytest

from chemtidy.plans import activities as A
from chemtidy.plans import activities_sql as S
from tests.conftest import assert_same

CASES = [
    (A.activity_count_per_document, S.ACTIVITY_COUNT_PER_DOCUMENT_SQL),
    (A.citation_count_per_document, S.CITATION_COUNT_PER_DOCUMENT_SQL),
    (A.distinct_assays_per_document, S.DISTINCT_ASSAYS_PER_DOCUMENT_SQL),
    (A.distinct_molecules_per_document, S.DISTINCT_MOLECULES_PER_DOCUMENT_SQL),
    (A.document_activity_metrics, S.DOCUMENT_ACTIVITY_METRICS_SQL),
    (A.document_metrics_zero_filled, S.DOCUMENT_METRICS_ZERO_FILLED_SQL),
    (A.activity_distinct_rows, S.ACTIVITY_DISTINCT_ROWS_SQL),
    (A.activity_conform, S.ACTIVITY_CONFORM_SQL),
    (A.activity_snapshot_as_of, S.ACTIVITY_SNAPSHOT_AS_OF_SQL),
    (A.activity_current_state, S.ACTIVITY_CURRENT_STATE_SQL),
    (A.activity_orphans, S.ACTIVITY_ORPHANS_SQL),
    (A.unique_key_violations, S.UNIQUE_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_null_count_report_matches_reference_sql(spark, duck, root):
    assert_same(A.null_count_report(spark, root), duck, S.NULL_COUNT_REPORT_SQL)


def test_sortedness_matches_reference_sql(spark, duck_ordered, root):
    assert_same(A.sortedness_check(spark, root), duck_ordered, S.SORTEDNESS_CHECK_SQL)


def test_sortedness_warns_and_never_fails(spark, root):
    import warnings
    from chemtidy.operators.quality import check_sorted
    from chemtidy.sources.tables import read_table
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        report = check_sorted(read_table(spark, root, "activity", with_order=True), "activity_id")
    if not report.first().sorted:
        assert any("not sorted" in str(w.message) for w in caught)


def test_key_violations_switch(spark, root):
    import warnings
    from chemtidy.operators.quality import DataQualityError, report_key_violations
    from chemtidy.sources.tables import read_table
    activity = read_table(spark, root, "activity")
    with pytest.raises(DataQualityError):
        report_key_violations(activity, ["activity_id"], mode="raise")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        report_key_violations(activity, ["activity_id"], mode="warn")
    assert caught


def test_approximate_counts_within_five_percent(spark, root):
    from pyspark.sql import functions as F
    approx = A.document_distinct_counts_approx(spark, root)
    exact = A.distinct_assays_per_document(spark, root).join(
        A.distinct_molecules_per_document(spark, root), "document_chembl_id")
    joined = approx.join(exact, "document_chembl_id", "full")
    assert joined.count() == exact.count() == approx.count()
    bad = joined.filter(
        (F.abs(F.col("approx_assays") - F.col("n_assay")) > 0.05 * F.col("n_assay"))
        | (F.abs(F.col("approx_molecules") - F.col("n_testitem")) > 0.05 * F.col("n_testitem"))
        | (F.col("approx_assays") != F.round("approx_assays")))
    assert bad.count() == 0


def test_approximate_counts_are_close_for_every_publication(spark, root):
    from pyspark.sql import functions as F
    from chemtidy.operators.rollup import approx_distinct_per_parent
    from chemtidy.sources.tables import read_table
    activity = read_table(spark, root, "activity")
    approx = approx_distinct_per_parent(activity, "document_chembl_id",
                                        {"a": "assay_chembl_id", "m": "molecule_chembl_id"})
    exact = A.distinct_assays_per_document(spark, root).join(
        A.distinct_molecules_per_document(spark, root), "document_chembl_id")
    joined = approx.join(exact, "document_chembl_id", "full")
    assert joined.count() == exact.count() == approx.count()
    bad = joined.filter((F.abs(F.col("a") - F.col("n_assay")) > 0.05 * F.col("n_assay"))
                        | (F.abs(F.col("m") - F.col("n_testitem")) > 0.05 * F.col("n_testitem")))
    assert bad.count() == 0
    none = approx_distinct_per_parent(spark.createDataFrame([("D", None)], "d string, a string"), "d", {"a": "a"})
    assert [tuple(r) for r in none.collect()] == [("D", 0.0)]
