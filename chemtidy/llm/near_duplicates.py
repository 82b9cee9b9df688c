"""Near-duplicate documents by bottom-k sketches, verified on full shingle sets.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``percent`` per cent; a component holds all documents that links
connect. Texts with equal sets are one class and are compared once.

* One hash function serves all: a sketch keeps the ``SKETCH`` smallest hashes of a
  set, and the inverted lists of kept values bring candidates together.
* Two sets as similar as asked share most of their sketches, so they meet
  several times among each sketch's rarest values. This keeps common word pairs and
  passages from bringing everything together, and drops most texts at once.
* A long list isn't paired out. Its members are compared with one of them, the found
  components are joined, and only members of different components are compared
  further, in blocks.
* The union of two sketches estimates the similarity; candidates near or above the
  threshold are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.components import linked_items, met_members, seated
from chemtidy.llm.tables import saved, sized
from chemtidy.sources.tables import read_table

SKETCH = 96
# In how many of their rarest values two similar sketches meet at least.
MEETINGS = 2
# Lists with more components are compared in blocks instead of pairing them out.
CROWD = 32


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of each text, by block; letters A-Z count as a-z."""
    for block in blocks.text_blocks(texts):
        starts, ends, bounds = blocks.words(block)
        value, text = blocks.shingles(blocks.hashes(blocks.LOWER[block.data], starts, ends), bounds, words)
        at = np.searchsorted(text, np.arange(len(block) + 1))
        value >>= np.uint64(1)  # the same order as signed numbers
        yield block.first, [np.unique(value[a:b]) for a, b in zip(at[:-1], at[1:])]


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, size and two checksums of the shingle set, and its smallest hashes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                kept = [s[:SKETCH].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(blocks.mixed(s), initial=0) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)]).astype(np.int32), np.concatenate(kept)),
                ], ["doc_id", "n_shingles", "_sum", "_xor", "_sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_shingles long, _sum long, _xor long, _sketch array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and all hashes of the shingle set."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sets)),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64)),
                ], ["doc_id", "hashes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, hashes array<long>")


def needed_overlap(percent: int, kept: Column, union: Column) -> Column:
    """How many of ``kept`` smallest hashes of a union of ``union`` similar sets lie in both sets at least.

    They are a random sample of the union. 4.5 deviations are left as a margin,
    and none where the sample is the whole.
    """
    share = percent / 100
    spread = F.sqrt(kept * share * (1 - share) * F.greatest(1 - kept / union, F.lit(0.0)))
    return F.ceil(kept * share - 4.5 * spread - 1e-9)


def posted(classes: DataFrame, percent: int) -> DataFrame:
    """The inverted lists: each class under its rarest kept values.

    Sketches that share ``k`` of their values meet at least ``MEETINGS`` times among
    the rarest ``size - k + MEETINGS`` of each. Values that only one class keeps are
    left out, and so are the classes whose rarest values nobody shares.
    ``weight`` is the share of a class's kept values that others keep too.
    """
    # Dealt by value once, for the counts and for the join with them.
    values = classes.select("doc_id", F.col("n_shingles").alias("n"), F.explode("_sketch").alias("value")).repartition("value")
    common = values.groupBy("value").agg(F.count("*").alias("_df")).where("_df > 1")
    size, n = F.least("n", F.lit(SKETCH)), F.col("n")
    # Unions hold at most 100 / percent times as many shingles as either set.
    needed = needed_overlap(percent, size, F.when(100 * n < percent * SKETCH, size).otherwise(n * 100 / percent))
    own = (values.join(common, "value").groupBy("doc_id", "n")
           .agg(F.sort_array(F.collect_list(F.struct("_df", "value"))).alias("_values")))  # at most SKETCH values
    held = F.size("_values")
    room = F.when(held >= needed, held - needed + MEETINGS).otherwise(0).cast("int")
    return own.select("doc_id", "n", (held / size).alias("weight"), F.explode(F.slice("_values", F.lit(1), room)).alias("_v")).select("_v.value", "doc_id", "n", "weight")


def verified(pairs: DataFrame, found: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar, after an estimate from their sketches.

    Full sets are made for the documents that pass the estimate only.
    """
    pairs = saved(pairs, "candidates")
    kept = found.join(sized(_ids(pairs)), "doc_id", "left_semi").select("doc_id", "n_shingles", "_sketch")
    near = (pairs.join(kept.toDF("a", "_na", "_sa"), "a").join(kept.toDF("b", "_nb", "_sb"), "b")
            .withColumn("_u", F.slice(F.sort_array(F.array_union("_sa", "_sb")), 1, SKETCH))
            .where(F.size(F.array_intersect("_u", F.array_intersect("_sa", "_sb"))) >= needed_overlap(
                percent, F.size("_u"), F.when(F.size("_u") < SKETCH, F.size("_u")).otherwise((F.col("_na") + F.col("_nb")) * 100 / (100 + percent))))
            .select("a", "b").distinct())
    near = saved(near, "near-candidates")
    sets = saved(full_sets(docs.join(sized(_ids(near)), "doc_id", "left_semi"), words), "shingle-sets")
    both = near.join(sets.toDF("a", "_xa"), "a").join(sets.toDF("b", "_xb"), "b")
    shared = F.size(F.array_intersect("_xa", "_xb"))
    return both.where(100 * shared >= percent * (F.size("_xa") + F.size("_xb") - shared)).select("a", "b")


def met_components(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``doc_id``, ``comp``, ``group``): classes and other components that they meet often enough; and the strays of crowded lists.

    Of two components the smaller one's members look for the larger one. In lists with
    over ``CROWD`` components they look for the largest only, and the others there are
    returned to be compared with each other, in groups of their own.
    """
    size = known.select("doc_id", "comp").distinct().groupBy("comp").agg(F.struct(F.count("*").alias("size"), F.col("comp").alias("id")).alias("_rank"))
    ranked = known.join(size, "comp")
    held = saved(ranked.select("value", "comp", "_rank").distinct(), "components-in-lists")
    main = held.groupBy("value").agg(F.max("_rank").alias("_main"), F.count("*").alias("_k")).where("_k > 1")
    own = saved(ranked.join(main, "value").where("_rank < _main").select("value", "doc_id", "comp", F.col("_rank").alias("_own"), "_main", "_k"), "strays")
    few = own.where(F.col("_k") <= CROWD).join(held.select("value", F.col("comp").alias("group"), "_rank"), "value").where("_own < _rank")
    pairs = few.select("doc_id", "comp", "group").union(own.where(F.col("_k") > CROWD).select("doc_id", "comp", "_main.id"))
    crowds = own.where(F.col("_k") > CROWD).select(F.xxhash64("value", F.lit("list")).alias("group"), "doc_id", "comp")
    return pairs.groupBy("doc_id", "comp", "group").count().where(F.col("count") >= MEETINGS).drop("count"), crowds


def similar_sets(percent: int, sketched: bool) -> Callable[[list[dict]], Callable[[dict], np.ndarray]]:
    """Finds the members of a block whose sets are similar to another one, or may be, by their sketches."""
    def finder(members: list[dict]) -> Callable[[dict], np.ndarray]:
        value = np.concatenate([m["hashes"] for m in members])
        owner = np.repeat(np.arange(len(members)), [len(m["hashes"]) for m in members])
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        sizes = np.array([m["n_shingles"] for m in members])
        table = _padded([m["hashes"] for m in members]) if sketched else None

        def alike(row: dict) -> np.ndarray:
            own, n = row["hashes"], row["n_shingles"]
            # A visitor looks up its own hashes only, not those of all members.
            first = np.searchsorted(value, own)
            times = np.searchsorted(value, own, "right") - first
            places = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            shared = np.bincount(owner[places], minlength=len(members))
            if sketched:
                near = np.flatnonzero(shared * 2 >= min(len(own), SKETCH * percent // 100))
                return near[_likely(_padded([own]), table[near], n, sizes[near], percent)]
            return np.flatnonzero(100 * shared >= percent * (n + sizes - shared))

        return alike

    return finder


def _padded(sketches_: list[np.ndarray]) -> np.ndarray:
    """Sketches as rows of one length."""
    table = np.full((len(sketches_), SKETCH), np.iinfo(np.int64).max)
    for row, sketch in zip(table, sketches_):
        row[:len(sketch)] = sketch
    return table


def _likely(own: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sketches can belong to similar sets, by the smallest hashes of each union."""
    both = np.sort(np.hstack((others, np.repeat(own, len(others), 0))), 1)
    real = both != np.iinfo(np.int64).max
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, 1)
    common, union = (again & (rank <= SKETCH)).sum(1), np.minimum(rank[:, -1], SKETCH)
    share = percent / 100
    size = np.maximum(union, (n + sizes) / (1 + share))
    margin = np.where(union < SKETCH, 0, 4.5 * np.sqrt(union * share * (1 - share) * np.maximum(1 - union / size, 0)))
    return common >= union * share - margin - 1e-9


def links_of_strays(known: DataFrame, found: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between all components with similar members, first by sketches, then by full sets."""
    pairs, crowds = met_components(known)
    pairs = saved(pairs, "met-components")
    members = known.select("doc_id", "comp").distinct().join(pairs.select(F.col("group").alias("comp")).distinct(), "comp")
    seats, visits = seated(members.select(F.col("comp").alias("group"), "doc_id", "comp").union(crowds), pairs.select("group", "doc_id", "comp").union(crowds))
    seats = saved(seats, "seats")
    sketches_ = found.select("doc_id", "n_shingles", F.col("_sketch").alias("hashes"))
    likely = saved(met_members(seats, visits, sketches_, similar_sets(percent, True), linking=False).select("group", "block", F.col("a").alias("doc_id"), "comp"), "likely-visits")
    seats = saved(seats.join(likely.select("group", "block").distinct(), ["group", "block"]), "likely-seats")
    needed = saved(likely.select("doc_id").union(seats.select("doc_id")).distinct(), "compared")
    sets = full_sets(docs.join(sized(needed), "doc_id", "left_semi"), words)
    return met_members(seats, likely, sets.select("doc_id", F.size("hashes").cast("long").alias("n_shingles"), "hashes"), similar_sets(percent, False)).select("a", "b")


def _ids(pairs: DataFrame) -> DataFrame:
    return saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its component.

    ``n_shingles``: size of the set of ``words``-word shingles; ``component_id``: the
    smallest ``doc_id`` that links of ``percent`` or more reach; ``kept``: whether
    the document is that one. Null and blank texts have no shingles and no links.
    A row without ``doc_id`` takes no part and gets no component; rows that repeat
    a ``doc_id`` share theirs.
    """
    found = saved(sketches(docs, words), "sketches")
    key = ["n_shingles", "_sum", "_xor"]
    groups = found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(key).agg(F.min("doc_id").alias("_class"))
    classes = groups.join(found, key).where("doc_id = _class").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "_sketch")
    posts = saved(posted(classes, percent), "inverted-lists")
    joined = linked_items(
        posts, lambda pairs: verified(pairs, found, docs, words, percent),
        lambda known: links_of_strays(known, found, docs, words, percent), MEETINGS).toDF("_class", "_component")

    of_class = groups.join(joined, "_class", "left").select(*key, F.coalesce("_component", "_class").alias("_component"))
    return (found.drop("_sketch").join(of_class, key, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, root, "documents"), words=2)
