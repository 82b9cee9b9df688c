"""Groups of alike items: inverted lists, compared without pairing them out, and connected components.

Inverted lists have the columns ``value``, ``doc_id`` (the item), ``n`` (its size) and ``weight``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved
from chemtidy.operators.groups import connected_components

# Members of a list or component that visitors are compared with at once.
BLOCK_ROWS = 256


def with_components(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``comp``, the component that each posted item is known to belong to."""
    known = connected_components(links).toDF("doc_id", "_c")
    return posts.join(known, "doc_id", "left").withColumn("comp", F.coalesce("_c", "doc_id")).drop("_c")


def pivot_pairs(posts: DataFrame, seed: int, shared: int, fits: Callable[[Column, Column], Column]) -> DataFrame:
    """Each item with one fitting member of its lists, the one that it meets most often; linear in the lists."""
    # First the member with the fewest changes of its own, as most others are close to it; then random ones.
    order = [-F.col("weight")] if seed == 0 else []
    order = F.struct(*order, F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id").alias("b"), F.col("comp").alias("d"), F.col("n").alias("m"))
    pivots = posts.groupBy("value").agg(F.min(order).alias("_p")).select("value", "_p.b", "_p.d", "_p.m")
    met = posts.join(pivots, "value").where((F.col("comp") != F.col("d")) & fits(F.col("n"), F.col("m"))).groupBy(F.col("doc_id").alias("a"), "b").count().where(F.col("count") >= shared)
    return met.groupBy("a").agg(F.max(F.struct("count", "b")).alias("_p")).select("a", "_p.b")


def seated(members: DataFrame, visitors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal the members of each group into blocks, and send each visitor to all blocks of its groups.

    Both have ``group``, ``doc_id`` and ``comp``, and get ``block``. Rows grow with members and
    visitors, not with their product, and no task gets a whole group.
    """
    blocks = members.groupBy("group").count().select("group", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("_blocks"))
    seats = members.join(blocks, "group").select("group", F.pmod(F.xxhash64("doc_id"), "_blocks").cast("int").alias("block"), "doc_id", "comp")
    visits = visitors.join(blocks, "group").select("group", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"), "doc_id", "comp")
    return seats, visits


def met_members(seats: DataFrame, visits: DataFrame, items: DataFrame, finder: Callable[[list[dict]], Callable[[dict], np.ndarray]], linking: bool = True) -> DataFrame:
    """Visitors (``a``) with members (``b``) of the block that are alike but known to belong to another component.

    ``items``: ``doc_id`` and what ``finder`` compares. It gets the members of a block and returns a
    function that tells which of them are like a visitor. With ``linking``, the links
    of a block connect all components with alike items and are no more than
    it has rows. Otherwise each visitor gets one row at most, also with ``group``, ``block`` and ``comp``.
    """
    rows = seats.withColumn("role", F.lit(0)).union(visits.withColumn("role", F.lit(1))).join(items, "doc_id")
    # With a given number of tasks: comparing takes long for few bytes, so Spark would put too many blocks into one.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "group", "block").sortWithinPartitions("group", "block", "role")
    schema = "group long, block int, a long, comp long, b long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members, alike, parent = None, [], None, {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                x = parent[x]
            return x

        for batch in batches:
            found = []
            own = [c for c in batch.schema.names if c not in ("group", "block", "role")]
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "block", "role")))
            columns = [batch.column(c) for c in own]
            plain = [None if pa.types.is_list(c.type) else c.to_pylist() for c in columns]
            for i, (group, block, role) in enumerate(keys):
                row = {c: column[i].values.to_numpy() if values is None else values[i] for c, column, values in zip(own, columns, plain)}
                if (group, block) != place:
                    place, members, alike, parent = (group, block), [], None, {}
                if role == 0:
                    members.append(row)
                    continue
                if not members:
                    continue
                alike = alike or finder(members)
                for k in alike(row):
                    other = members[k]
                    if other["comp"] == row["comp"] or linking and root(other["comp"]) == root(row["comp"]):
                        continue
                    found.append((group, block, row["doc_id"], row["comp"], other["doc_id"]))
                    if not linking:
                        break
                    parent[root(other["comp"])] = root(row["comp"])
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in found], t) for j, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["group", "block", "a", "comp", "b"])

    return rows.mapInArrow(compare, schema)


def linked_items(posts: DataFrame, verified: Callable[[DataFrame], DataFrame], strays: Callable[[DataFrame], DataFrame], shared: int = 1, rounds: int = 2,
                 fits: Callable[[Column, Column], Column] = lambda n, m: F.lit(True)) -> DataFrame:
    """Components of all items that meet in at least ``shared`` lists of ``posts`` (a stored table) and are alike.

    ``rounds`` rounds compare each item with one other only: ``verified`` keeps the
    pairs (``a``, ``b``) that are alike. Then ``strays`` gets the lists with what is
    known of the components (``comp``) and returns links for all components that have
    alike members, so none is missed. ``weight`` in ``posts`` is higher for items that
    others are likely to be close to; ``fits`` tells from ``n`` whether two items can be
    alike at all.
    """
    links = posts.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    known = posts.withColumn("comp", F.col("doc_id"))
    for seed in range(rounds):
        links = saved(links.union(verified(pivot_pairs(known, seed, shared, fits))), "links")
        known = saved(with_components(posts, links), "joined-lists")
    return connected_components(links.union(saved(strays(known), "links")))
