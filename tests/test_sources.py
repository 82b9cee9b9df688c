"""Delimited scans and sinks, charset fallback, header repair, landed pages and snapshots.

Every file is written by the test into its own new folder.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql.types import StructType
from chemtidy.sources import landed
from chemtidy.sources.snapshots import locate_snapshot


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="chemtidy-src-")


RECORD = StructType().add("id", "string").add("n", "long")


def test_landed_pages_use_fallback_items(spark, folder):
    # Made-up landed pages.
    pages = [{"assays": [{"id": "a", "n": 1}, {"id": "b", "n": 2}]},
             {"assays": [], "items": [{"id": "c", "n": 3}]},
             {"items": [{"id": "d", "n": 4}]},
             {"assays": None, "items": None}]
    with open(f"{folder}/pages.json", "w") as fh:
        fh.write("\n".join(json.dumps(p) for p in pages))
    got = landed.read_landed_pages(spark, folder, "assays", RECORD)
    assert sorted((r.id, r.n) for r in got.collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]


def test_snapshot_choice(spark, folder):
    os.makedirs(f"{folder}/fb")
    for d in ("20240115", "20240601", "20250101"):
        open(f"{folder}/output.activity_{d}.csv", "w").write("a\n1\n")
    open(f"{folder}/fb/output.activity_20240301.csv", "w").write("a\n1\n")

    def pick(as_of, fb=None):
        return os.path.basename(locate_snapshot(spark, folder, "output.activity", as_of,
                                                fallback_folder=fb))

    assert pick("20240601") == "output.activity_20240601.csv"
    assert pick("20240301", f"{folder}/fb") == "output.activity_20240301.csv"
    assert pick("20240701") == "output.activity_20240601.csv"
    assert pick("20200101") == "output.activity_20250101.csv"


def test_read_snapshot(spark, folder):
    from chemtidy.sources.snapshots import read_snapshot
    for d, v in (("20240115", "old"), ("20240601", "new")):
        with open(f"{folder}/output.activity_{d}.csv", "w") as fh:
            fh.write(f"a\n{v}\n")
    assert [r.a for r in read_snapshot(spark, folder, "output.activity", "20240301").collect()] == ["old"]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, folder, "output.assay", "20240301")
