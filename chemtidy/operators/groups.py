"""Connected components of links between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``): the smallest node reachable.

    Large and small stars in turn: each node hands its larger, then its smaller
    neighbours to the smallest node that it knows. Every pass keeps components
    together and shortens paths, so passes grow with the logarithm of the longest
    path. Nodes with many links are aggregated before the shuffle. A node linked
    with itself only is left out.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).union(
            stars.join(least, "a").select("a", F.col("_m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("_m").alias("b")), F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))).alias("_l")).select("_l.*")
        stars = stored(small.where("a > b").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def linked_by_keys(items: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all items of each key, for ``items`` (``key``, ``item``).

    Each item is linked with the smallest one of its key, so a key that many items
    share gives one link for each and no pairs.
    """
    first = items.groupBy("key").agg(F.min("item").alias("b"), F.max("item").alias("_last")).where("b <> _last").drop("_last")
    return items.join(first, "key").select(F.col("item").alias("a"), "b").distinct()
