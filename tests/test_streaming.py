"""Streaming activity jobs: equal to their batch versions across stops, restarts and replays.

The activity table is split by the test into four export files in a new
folder; two arrive before the first run, two before the restart.
"""

import os
import tempfile

from pyspark.sql import functions as F

from chemtidy.plans import activities as A
from chemtidy.streaming import activity as S


def _exports(spark, root, folder, parts):
    act = spark.read.parquet(f"{root}/activity.parquet")
    part = F.pmod(F.hash("activity_id", "source_file"), F.lit(4))
    for i in parts:
        act.filter(part == i).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        name = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{name}", f"{folder}/in/export_{i}.parquet")


def _run(spark, start, source, table, ckpt):
    S.run_to_end(start(S.read_activity_stream(spark, source, max_files_per_trigger=1), table, ckpt))


def _replay_last_batch(ckpt):
    """Forget the last batch's commit, as if the job stopped before committing it."""
    commits = sorted((int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit()))
    last = commits[-1]
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_survives_restart_and_replay(spark, root):
    folder = tempfile.mkdtemp(prefix="chemtidy-stream-")
    os.makedirs(f"{folder}/in")
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    _exports(spark, root, folder, [0, 1])
    _run(spark, S.start_current_state_upsert, f"{folder}/in", table, ckpt)
    _exports(spark, root, folder, [2, 3])
    _run(spark, S.start_current_state_upsert, f"{folder}/in", table, ckpt)
    assert _same(S.read_current_state(spark, table), A.activity_current_state(spark, root))
    _replay_last_batch(ckpt)
    _run(spark, S.start_current_state_upsert, f"{folder}/in", table, ckpt)
    assert _same(S.read_current_state(spark, table), A.activity_current_state(spark, root))
    S.compact(spark, table, f"{folder}/compacted")
    assert _same(S.read_current_state(spark, f"{folder}/compacted"), A.activity_current_state(spark, root))


def test_batch_rewrites_only_the_buckets_of_its_ids(spark, root):
    folder = tempfile.mkdtemp(prefix="chemtidy-stream-")
    os.makedirs(f"{folder}/in")
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    _exports(spark, root, folder, [0])
    _run(spark, S.start_current_state_upsert, f"{folder}/in", table, ckpt)
    before = S.read_current_state(spark, table)
    # One made-up later export of a single known activity.
    changed = before.limit(1).withColumn("standard_value", F.lit("42")).withColumn("extracted_at", F.lit("2100-01-01").cast("timestamp"))
    key = changed.first()["activity_id"]
    changed.coalesce(1).write.parquet(f"{folder}/late")
    name = [f for f in os.listdir(f"{folder}/late") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/late/{name}", f"{folder}/in/late.parquet")
    _run(spark, S.start_current_state_upsert, f"{folder}/in", table, ckpt)
    assert len([f for f in os.listdir(f"{table}/batch_id=0") if f.startswith("bucket=")]) == 16
    assert len([f for f in os.listdir(f"{table}/batch_id=1") if f.startswith("bucket=")]) == 1
    after = S.read_current_state(spark, table)
    assert after.count() == after.select("activity_id").distinct().count() == before.count()
    assert [r.standard_value for r in after.where(F.col("activity_id") == key).collect()] == ["42"]


def test_counts_survive_restart_and_replay(spark, root):
    folder = tempfile.mkdtemp(prefix="chemtidy-stream-")
    os.makedirs(f"{folder}/in")
    table, ckpt = f"{folder}/table", f"{folder}/ckpt"
    want = A.activity_count_per_document(spark, root).join(
        A.citation_count_per_document(spark, root), "document_chembl_id")
    _exports(spark, root, folder, [0, 1, 2])
    _run(spark, S.start_citation_counts, f"{folder}/in", table, ckpt)
    _exports(spark, root, folder, [3])
    _replay_last_batch(ckpt)
    _run(spark, S.start_citation_counts, f"{folder}/in", table, ckpt)
    assert _same(S.read_citation_counts(spark, table), want)


def test_buckets_grow_with_the_table_and_rows_are_shuffled_once(spark, root):
    assert S.buckets_for(1000) == 16
    assert S.buckets_for(100_000_000) * S.BUCKET_ROWS >= 100_000_000
    rows = spark.read.parquet(f"{root}/activity.parquet")
    winners = S.batch_winners(rows, 40)
    assert winners._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    held = winners.select("bucket", F.spark_partition_id().alias("p")).distinct().groupBy("bucket").count()
    assert held.count() == 40 and held.where("count > 1").count() == 0
