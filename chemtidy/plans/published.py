"""Jobs that write their table and return it as written.

Each run writes to a new folder in the shared folder of the session, so readers of
an earlier run keep theirs. To replace a table at a path of your own, call the
``write_`` function next to the job or use the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from . import activities, assays, molecules


def typed_activity_table(spark: SparkSession, root: str) -> DataFrame:
    """All activity rows with their declared types."""
    path = scratch_path(spark, "typed-activity")
    activities.write_typed_activity(activities.activity_conform(spark, root), path)
    return spark.read.parquet(path)


def current_activity_table(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each activity id, with all rows of an id's hash in one file."""
    path = scratch_path(spark, "current-activity")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    activities.write_current_state(activities.activity_current_state(spark, root), path, files)
    return spark.read.parquet(path)


def curated_assay_table(spark: SparkSession, root: str) -> DataFrame:
    """The 27 curated columns of every assay."""
    path = scratch_path(spark, "curated-assays")
    assays.write_curated_assays(assays.assay_curation(spark, root), path)
    return spark.read.parquet(path)


def curated_molecule_table(spark: SparkSession, root: str) -> DataFrame:
    """The eight curated columns of every molecule."""
    path = scratch_path(spark, "curated-molecules")
    molecules.write_curated_molecules(molecules.molecule_curation(spark, root), path)
    return spark.read.parquet(path)
