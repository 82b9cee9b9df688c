"""Generic operators on small hand-made tables."""

import warnings

import pytest
from pyspark.sql import functions as F

from chemtidy.operators import dedupe, quality, rollup, schema


def test_lenient_cast_rules(spark):
    df = spark.createDataFrame([(" 5.0 ", "TRUE", "1.5"), ("1.5", "yes", " 2 "), ("x", "0", None)],
                               "i string, b string, d string")
    out = schema.lenient_cast(df, {"i": "Int64", "b": "bool", "d": "float", "absent": "int"})
    assert [tuple(r) for r in out.collect()] == [(5, True, 1.5), (None, None, 2.0), (None, False, None)]


def test_conform_contract_and_strict_mode(spark):
    df = spark.createDataFrame([("a", "7")], "`x.y` string, n string")
    c = schema.OutputContract(order=["x.y", "count", "extra"], types={"count": "bigint"},
                              renames={"n": "count"})
    out = schema.conform(df, c)
    assert out.columns == ["x.y", "count", "extra"] and tuple(out.first()) == ("a", 7, None)
    with pytest.raises(schema.MissingColumnsError, match="extra"):
        schema.conform(df, schema.OutputContract(order=["x.y", "extra"], missing="error"))


def test_priority_union_and_ordered_join(spark):
    a = spark.createDataFrame([("k1", "a1", 2), ("k1", "a0", 1)], "k string, v string, _ord int")
    b = spark.createDataFrame([("k1", "b", 0), ("k2", "b2", 0)], "k string, v string, _ord int")
    out = dedupe.priority_union([a, b], ["k"]).drop("_tier")
    assert sorted((r.k, r.v) for r in out.collect()) == [("k1", "a0"), ("k2", "b2")]
    parts = spark.createDataFrame([("g", 2, "y"), ("g", 1, "x"), ("g", 3, "x")], "g string, p int, v string")
    r = dedupe.ordered_join(parts, ["g"], "p", "v").first()
    assert (r["count"], r["values"]) == (3, "x|y|x")


def test_stable_sort_and_top_per_group(spark):
    df = spark.createDataFrame([("b", 0), (None, 1), ("a", 2), ("a", 3)], "s string, _ord int")
    assert [r._ord for r in dedupe.stable_sort(df, ["s"]).collect()] == [2, 3, 0, 1]
    with pytest.raises(KeyError):
        dedupe.stable_sort(df, ["missing"])
    g = spark.createDataFrame([("n", "P2", "T2"), ("n", "P1", "T9")], "name string, acc string, t string")
    top = dedupe.top_per_group(g, ["name"], ["acc"]).first()
    assert (top.acc, top.t) == ("P1", "T9")


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "y")], "k int, v string")
    assert [tuple(r) for r in quality.duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    with pytest.raises(quality.DataQualityError, match="column v"):
        quality.ensure_not_null(df, ["k", "absent", "v"])
    counts = {r.column_name: r.n_null for r in quality.null_counts(df).collect()}
    assert counts == {"k": 0, "v": 1}
    assert schema.first_existing(df, ["zz", "v", "k"]) == "v"


def test_sortedness_counts_breaks(spark):
    rows = [(k, "f", i) for i, k in enumerate([1, 2, 2, 1, 5, 3])]
    df = spark.createDataFrame(rows, "k int, f string, r long") \
        .withColumn("_ord", F.struct(F.col("f").alias("file"), F.col("r").alias("row")))
    got = quality.order_breaks(df, "k", block_rows=2).first()
    assert (got.n_breaks, got.sorted) == (2, False)


def test_prepare_activity_accepts_variants(spark):
    df = spark.createDataFrame([("7.0", "D1")], "ACTIVITY_ID string, document_chembl_id string")
    r = rollup.prepare_activity(df).first()
    assert tuple(r) == (7, "D1", None, None, False)


def test_mode_with_priority(spark):
    from chemtidy.operators import consensus as C
    df = spark.createDataFrame([("x", "y", "y", None), ("a", "b", None, None), (None, None, None, None)],
                               "s0 string, s1 string, s2 string, s3 string")
    cands = C.candidates([F.col(c) for c in df.columns], ["p0", "p1", "p2", "p3"])
    out = df.select(C.valid_candidates(cands).alias("v")).select(
        C.mode_with_priority(F.col("v")).alias("m"), "v")
    got = [(r.m.value if r.m else None, -r.m.neg_support if r.m else 0) for r in out.collect()]
    assert got == [("y", 2), ("a", 1), (None, 0)]
    holder = out.select(C.best_holder(F.col("v"), F.col("m.value")).alias("h")).collect()
    assert [r.h for r in holder] == ["p1", "p0", None]
