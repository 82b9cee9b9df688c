"""Incremental activity jobs on Structured Streaming.

Both jobs read activity exports as a file stream and commit each micro-batch
to a table folder with an idempotent write: batch ``n`` always lands in
``<table>/batch_id=<n>`` and overwrites whatever a failed attempt left
there. The stream's checkpoint records which files each batch consumed, so
after a restart Spark replays an uncommitted batch with the same files and
the overwrite makes the replay harmless; committed batches are never re-run.

* ``start_current_state_upsert`` keeps the current row per ``activity_id``
  in a table that is dealt into buckets by a hash of the id. A batch rewrites
  the buckets that its ids fall into, as new versions in its own folder, and
  leaves the others alone; readers take each bucket's latest version, which
  has one row per id. A replayed batch starts from the versions before it, so
  it writes the same again. ``compact`` copies the latest versions to a new
  table when old ones pile up.
* ``start_citation_counts`` keeps running activity and citation counts per
  publication in the streaming state store (checkpointed with the query);
  each batch writes the publications whose counts changed, and readers take
  each publication's row from its latest batch.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import is_true_flag
from ..operators.dedupe import last_per_key
from ..plans.activities import ACTIVITY_COLUMNS, WINNER_ORDER
from ..sources.tables import ACTIVITY_SCHEMA

BATCH_COL = "batch_id"
BUCKET_COL = "bucket"
# Rows of a bucket on average, at most; a task sorts a few buckets in memory.
BUCKET_ROWS = 200_000


def read_activity_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Activity exports as a stream with the declared schema.

    ``path`` is a folder of export files, or one file, which is then watched
    in its folder under a file-name filter (a stream source must be a folder).
    """
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def batch_winners(rows: DataFrame, buckets: int) -> DataFrame:
    """The current-state winner of every activity id, with its bucket.

    Rows are dealt by bucket first and merged there, so they are shuffled once
    and a task holds no more than its buckets, however large the batch.
    """
    dealt = rows.select(*ACTIVITY_COLUMNS, _bucket(buckets).alias(BUCKET_COL)).repartition(buckets, BUCKET_COL)
    return last_per_key(dealt, [BUCKET_COL, "activity_id"], WINNER_ORDER)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COL}={batch_id}")


def buckets_for(rows: int) -> int:
    """A number of buckets for a table that is built from ``rows`` activity rows."""
    return max(16, -(-rows // BUCKET_ROWS))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("activity_id"), F.lit(buckets)).cast("int")


def latest_buckets(spark: SparkSession, table: str, before: Optional[int] = None,
                   only: Optional[set[int]] = None) -> DataFrame:
    """The stored rows of each bucket's latest version, with its number.

    ``before`` leaves out the versions of that batch and later ones; ``only``
    names the buckets to read. The list of versions has one entry per bucket.
    """
    schema = f"{ACTIVITY_SCHEMA}, {BATCH_COL} BIGINT, {BUCKET_COL} INT"
    stored = spark.read.schema(schema).parquet(table)
    versions = stored if before is None else stored.filter(F.col(BATCH_COL) < before)
    latest = versions.groupBy(BUCKET_COL).agg(F.max(BATCH_COL).alias(BATCH_COL)).collect()
    paths = [f"{table.rstrip('/')}/{BATCH_COL}={r[BATCH_COL]}/{BUCKET_COL}={r[BUCKET_COL]}"
             for r in latest if only is None or r[BUCKET_COL] in only]
    rows = spark.read.schema(schema).option("basePath", table).parquet(*paths) if paths else stored.limit(0)
    return rows.select(*ACTIVITY_COLUMNS, BUCKET_COL)


def _write_buckets(rows: DataFrame, table: str, batch_id: int) -> None:
    """One file per bucket, so that readers see either all of a new version or none.

    All ``rows`` of a bucket lie in one partition.
    """
    (rows.write.mode("overwrite").partitionBy(BUCKET_COL)
     .parquet(f"{table.rstrip('/')}/{BATCH_COL}={batch_id}"))


def start_current_state_upsert(stream: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Merge each batch into the keyed current-state table at ``table``.

    ``buckets`` must stay the same for as long as the table is used. Choose it so that
    a bucket fits into one task (``buckets_for``).
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ACTIVITY_COLUMNS)
        if batch_id > 0:
            touched = {r[0] for r in rows.select(_bucket(buckets)).distinct().collect()}
            stored = latest_buckets(batch.sparkSession, table, batch_id, touched)
            rows = rows.unionByName(stored.drop(BUCKET_COL))
        _write_buckets(batch_winners(rows, buckets), table, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """The current row per activity id after all committed batches."""
    return latest_buckets(spark, table).drop(BUCKET_COL)


def compact(spark: SparkSession, table: str, out: str, buckets: int = 16) -> None:
    """Copy the latest version of every bucket of ``table`` to a new table at ``out``."""
    _write_buckets(latest_buckets(spark, table).repartition(buckets, BUCKET_COL), out, 0)


def start_citation_counts(stream: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running per-publication counts, written to ``table`` after each batch.

    ``n_activity`` counts every row with a non-null publication id, repeats
    included; ``citations`` the rows whose flag is leniently true.
    """
    counts = (stream.filter(F.col("document_chembl_id").isNotNull())
              .groupBy("document_chembl_id")
              .agg(F.count(F.lit(1)).alias("n_activity"),
                   F.count_if(is_true_flag(F.col("is_citation"))).alias("citations")))

    def commit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(commit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_citation_counts(spark: SparkSession, table: str) -> DataFrame:
    """Each publication's counts from the latest batch that updated it."""
    stored = spark.read.schema(
        f"document_chembl_id STRING, n_activity BIGINT, citations BIGINT, {BATCH_COL} BIGINT"
    ).parquet(table)
    latest = F.max_by(F.struct("n_activity", "citations"), F.col(BATCH_COL))
    return (stored.groupBy("document_chembl_id").agg(latest.alias("_c"))
            .select("document_chembl_id", F.col("_c.n_activity").cast("bigint").alias("n_activity"),
                    F.col("_c.citations").cast("bigint").alias("citations")))


def run_to_end(query: StreamingQuery, timeout_s: Optional[float] = None) -> None:
    """Wait for an available-now query and re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
