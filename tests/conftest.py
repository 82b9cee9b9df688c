"""Shared fixtures: one local SparkSession and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ["activity", "document_sources", "document_reference", "citation_fraction",
          "testitem", "testitem_reference", "assay", "protein_target"]


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from chemtidy.session import build_session
    spark = build_session("local[4]", "chemtidy-tests", shuffle_partitions=4,
                          extra={"spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chemtidy-test-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_views(folder: str, ordered: bool = False):
    """A DuckDB connection with one view per table; ``ordered`` adds ``file_row_number``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    opt = ", file_row_number = true" if ordered else ""
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet'{opt})")
    return con


@pytest.fixture(scope="session")
def duck(root):
    con = duck_views(root)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_ordered(root):
    con = duck_views(root, ordered=True)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    con = duck_views(odd_root, ordered=True)
    yield con
    con.close()


def frame(spark, table: str, rows: list):
    """A DataFrame with ``table``'s declared schema from dicts (absent keys are null).

    Adds the table-order ordinal ``_ord`` from the list position, as a file
    scan would.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType
    from chemtidy.sources.tables import SCHEMAS
    schema = StructType.fromDDL(SCHEMAS[table])
    data = [tuple(r.get(f.name) for f in schema.fields) + (i,) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, schema.add("_pos", "long"))
    return df.withColumn("_ord", F.struct(F.lit("f").alias("file"), F.col("_pos").alias("row"))) \
        .drop("_pos")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or 0) if v.utcoffset() else v.replace(tzinfo=None)
        return (1, v.isoformat())
    return (1, v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    """The Spark result equals the SQL result as a multiset of rows, with equal column names."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
