"""Versions, deliveries, potency and the analysis table."""

import datetime as dt
import random
from statistics import median

import pytest

from chemtidy.operators.medians import exact_medians
from chemtidy.plans import activities, history, history_sql, potency
from tests.conftest import assert_same, frame

JOBS = {"history": (history.activity_version_history, history_sql.ACTIVITY_VERSION_HISTORY_SQL),
        "deliveries": (history.activity_delivery_report, history_sql.ACTIVITY_DELIVERY_REPORT_SQL),
        "potency": (potency.compound_target_potency, history_sql.COMPOUND_TARGET_POTENCY_SQL)}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, root, duck, odd_root, duck_odd, job):
    query, sql = JOBS[job]
    assert_same(query(spark, root), duck, sql)
    assert_same(query(spark, odd_root), duck_odd, sql)


def at(day):
    return dt.datetime(2024, 1, day)


def test_one_version_is_valid_at_any_moment(spark):
    rows = [(7, "a", "f1", at(5)), (7, "b", "f2", at(9)), (7, "late", "f3", at(7)), (7, "a", "f1", at(5)), (7, None, "f2", at(9)), (8, None, "f1", at(6))]
    activity = frame(spark, "activity", [dict(zip(("activity_id", "standard_value", "source_file", "extracted_at"), r)) for r in rows])
    versions = history.version_history(activity)
    assert [(r.version, r.standard_value, r.is_current) for r in versions.where("activity_id = 7").orderBy("version").collect()] == [(1, "a", False), (2, "late", False), (3, "b", True)]
    for day, want in ((4, []), (5, ["a"]), (8, ["late", None]), (20, ["b", None])):
        assert [r.standard_value for r in history.valid_at(versions, at(day)).orderBy("activity_id").collect()] == want


def test_current_versions_agree_with_the_current_state(spark, root):
    versions = history.activity_version_history(spark, root).where("is_current").select("activity_id", "standard_value", "source_file")
    state = activities.activity_current_state(spark, root).select(versions.columns)
    assert versions.exceptAll(state).isEmpty() and state.exceptAll(versions).isEmpty()


def test_medians_of_even_odd_and_large_groups(spark):
    draw = random.Random(4)
    rows = [(g, draw.choice((draw.uniform(-1, 1), draw.uniform(-1e6, 1e6), 3.0))) for g in range(60) for _ in range(g + 1)] + [(99, draw.gauss(5, 1)) for _ in range(5000)]
    found = {r.g: r.m for r in exact_medians(spark.createDataFrame(rows, "g long, v double"), ["g"], "v", "m").collect()}
    assert found == {g: median(v for k, v in rows if k == g) for g in {g for g, _ in rows}}


def test_selectivity_and_stereoisomers(spark):
    scores = [("m1", "t1", 8.0), ("m1", "t2", 7.5), ("m1", "t3", 6.0), ("m1", "t4", 7.9), ("m2", "t2", 5.0), ("m3", "t2", 5.0), ("m3", "t1", 5.0), ("m4", "t4", 4.0)]
    scores = spark.createDataFrame(scores, "molecule_chembl_id string, target_chembl_id string, median_pchembl double")
    classes = spark.createDataFrame([("t1", "Enzyme"), ("t2", "Enzyme"), ("t3", "Receptor"), ("t4", None)], "target_chembl_id string, class string")
    found = sorted(map(tuple, potency.selectivity(scores, classes).collect()))
    assert found == [("m1", 4, "t1", "Enzyme", 8.0, 0.1, 2.0), ("m2", 1, "t2", "Enzyme", 5.0, None, None),
                     ("m3", 2, "t1", "Enzyme", 5.0, 0.0, None), ("m4", 1, "t4", None, 4.0, None, None)]
    key = "AAAAAAAAAAAAAA-BBBBBBBBBB-N"
    molecules = frame(spark, "testitem", [{"molecule_chembl_id": m, "standard_inchi_key": k} for m, k in
                                          (("m1", key), ("m2", key.lower()), ("m3", key), ("m3", None), ("m4", None), ("m2", "CCCCCCCCCCCCCC-BBBBBBBBBB-N"))])
    assert sorted(map(tuple, potency.stereoisomer_gaps(scores, molecules).collect())) == [
        ("AAAAAAAAAAAAAA", "t1", 2, "m1", "m3", 8.0, 5.0, 3.0), ("AAAAAAAAAAAAAA", "t2", 3, "m1", "m3", 7.5, 5.0, 2.5)]
