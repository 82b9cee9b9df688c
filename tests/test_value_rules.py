"""Value rules on hand-made odd values."""

import pytest
from pyspark.sql import functions as F

from chemtidy.functions import labels, text
from chemtidy.operators.quality import DataQualityError
from chemtidy.operators.schema import MissingColumnsError, lenient_cast_column
from chemtidy.plans import activities, targets


def values(spark, rows, column):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


def test_lenient_numbers(spark):
    assert values(spark, ["5", "5.0", "1.0000001", "1.5", "x", None], lenient_cast_column(F.col("x"), "bigint")) == [5, 5, None, None, None, None]
    assert values(spark, ["1.5", "1.5d", "NaN", "-2e3", None], lenient_cast_column(F.col("x"), "double")) == [1.5, None, None, -2000.0, None]


def test_whole_numbers_are_trimmed_only(spark):
    assert values(spark, [" 12 ", "1\t2", "7.0", "-3"], text.parse_int("x")) == [12, None, 7, -3]


def test_labels_are_canonical_at_once(spark):
    odd = ["Enzyme: Receptor: foo", "Enzyme: n/a", " enzyme : KINASE ", "Enzyme:", "Enzyme: Kinase:", "Other: kinase", ": x", "NA", " ", None]
    want = ["foo", None, "Kinase", "Enzyme:", "Kinase:", "Other: kinase", ": x", None, None, None]
    assert values(spark, odd, labels.format_label("x")) == want
    assert values(spark, odd, labels.format_label(F.col("x"))) == want
    assert values(spark, want, labels.format_label("x")) == want


def test_quality_queries_raise_and_warn(spark, tmp_path):
    rows = [(2, "a"), (1, None), (2, "b"), (2, "b"), (None, "c")]
    spark.createDataFrame(rows, "activity_id long, standard_type string").coalesce(1).write.parquet(str(tmp_path / "activity.parquet"))
    with pytest.warns(UserWarning, match="repeat"):
        assert activities.unique_key_violations(spark, str(tmp_path)).collect() == [(2, 3, 2)]
    with pytest.raises(DataQualityError):
        activities.unique_key_violations(spark, str(tmp_path), mode="raise")
    with pytest.raises(DataQualityError, match="column standard_type"):
        activities.null_count_report(spark, str(tmp_path), required=["absent", "standard_type", "activity_id"])
    with pytest.warns(UserWarning, match="not sorted"):
        assert activities.sortedness_check(spark, str(tmp_path)).first()["n_breaks"] == 1


def test_odd_sites_stay_as_written(spark):
    df = spark.createDataFrame([("T", "Phosphoserine[15]|Phosphoserine[15|Foo[3]bar|Foo")], "target_chembl_id string, phosphorylation string")
    found = targets.modification_sites(df).first().asDict()
    assert any("pS15" in str(v) and "Phosphoserine[15" in str(v) and "Foo[3]bar" in str(v) for v in found.values())


def test_whole_doubles_of_any_size_become_integers(spark):
    from chemtidy.operators.schema import lenient_cast
    rows = spark.createDataFrame([(12345678.0, 1.5), (-3e15, 2.0), (float("nan"), float("inf")), (None, 1e300)], "a double, b float")
    found = lenient_cast(rows, {"a": "bigint", "b": "int"}).collect()
    assert [tuple(r) for r in found] == [(12345678, None), (-3 * 10**15, 2), (None, None), (None, None)]


def test_enzyme_codes_keep_their_brackets(spark):
    from chemtidy.plans.targets import ec_tokens
    row = spark.createDataFrame([("[1.1.1.1| 2.7.1.1 ||2.7.1.1]",)], "c string").select(ec_tokens("c").alias("t")).first()
    assert row.t == ["[1.1.1.1", "2.7.1.1", "2.7.1.1]"]
