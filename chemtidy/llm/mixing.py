"""Mixing a corpus to target weights down a tree of domains, languages and sources.

A token budget goes down the tree. Each node divides what it gets among its
children by weight; what a child can't fill goes to its siblings first, and only
what all of them together can't fill was never given to their parent. A leaf then
reads its documents epoch by epoch in a seeded order until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved, sized
from chemtidy.sources.tables import read_table

# The part of its parent's tokens that each named node should have; unnamed
# siblings share the rest in proportion to their tokens.
WEIGHTS = {"domain": {"note": 0.05}, "lang": {"en": 0.55}}
# On these levels they share it by a power of the tokens that each name has in the
# whole corpus: below 1, large sources give way to small ones.
POWERS = {"source": 0.5}
EPOCHS = 2


def tree(docs: DataFrame) -> dict[str, Column]:
    """The levels of the tree: texts by length (note, article or book), language and source; null counts as ''."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return {"domain": F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book"),
            "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "source": F.coalesce(F.col("source").cast("string"), F.lit(""))}


def tokens(text: Column) -> Column:
    """The number of words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def divided(children: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``budget``: the parent's ``given`` tokens by ``weight``, but nobody gets more than its ``room``.

    Children fill up in order of room for their weight. Those that fill up leave
    the rest to the others, whose shares keep their proportions.
    """
    family = Window.partitionBy(*parents)
    before = family.orderBy(F.col("room") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0))
    heavy = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = children.withColumn("_full", F.col("room") * heavy <= F.col("weight") * rest * (1 + 1e-12))
    left = F.col("given") - F.sum(F.when(F.col("_full"), F.col("room")).otherwise(0)).over(family)
    open_ = F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0)).over(family)
    return full.withColumn("budget", F.when(F.col("_full"), F.col("room")).otherwise(F.col("weight") * left / open_)).drop("_full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], powers: dict[str, float], total: float, epochs: int) -> DataFrame:
    """``budget`` for each leaf of a stored table of ``levels`` and ``supply`` (tokens, above 0)."""
    given = leaves.groupBy().agg(F.least(F.lit(float(total)), F.sum("supply") * epochs).alias("given")).withColumn("_root", F.lit(0))
    parents = ["_root"]
    for level in levels:
        nodes = leaves.withColumn("_root", F.lit(0)).groupBy(*parents, level).agg(F.sum("supply").cast("double").alias("supply"))
        family = Window.partitionBy(*parents)
        wanted = F.lit(None).cast("double")
        for name, weight in weights.get(level, {}).items():
            wanted = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(wanted)
        nodes = nodes.withColumn("_wanted", wanted)
        share = F.col("supply")
        if level in powers:
            nodes = nodes.join(leaves.groupBy(level).agg(F.sum("supply").alias("_everywhere")), level)
            share = F.pow("_everywhere", F.lit(powers[level]))
        unnamed = F.when(F.col("_wanted").isNull(), share)
        rest = F.greatest(1 - F.coalesce(F.sum("_wanted").over(family), F.lit(0.0)), F.lit(1e-9))
        nodes = nodes.withColumn("weight", F.coalesce("_wanted", rest * unnamed / F.sum(unnamed).over(family)))
        nodes = nodes.join(given, parents).withColumn("room", F.col("supply") * epochs).withColumn("node", F.col(level))
        given = divided(nodes, parents).select(*parents, level, F.col("budget").alias("given"))
        parents = [*parents, level]
    return given.drop("_root").withColumnRenamed("given", "budget")


def mixed(docs: DataFrame, weights: dict[str, dict[str, float]] = WEIGHTS, total: float | None = None, epochs: int = EPOCHS, seed: int = 17,
          powers: dict[str, float] = POWERS) -> DataFrame:
    """``docs`` in the target mix: each row as often as its leaf reads it, at most ``epochs`` times.

    ``total``: tokens (words) to select, by default as many as there are. A leaf's
    last epoch is a prefix in an order drawn from ``seed``; the document at its end
    is in if more than half of it fits. Rows that repeat a ``doc_id`` are in or out
    together. Texts without words cost nothing and stay as they are, once.
    """
    levels = tree(docs)
    names = [f"_{x}" for x in levels]
    row = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), "text", *(c.alias(n) for n, c in zip(names, levels.values())))
    sizes = saved(row.select("_id", *names, tokens(F.col("text")).alias("_tokens")).where("_tokens > 0"), "document-tokens")
    leaves = saved(sizes.groupBy(*names).agg(F.sum("_tokens").alias("supply")), "leaves")
    if total is None:
        total = leaves.agg(F.sum("supply")).first()[0] or 0
    plan = leaf_budgets(leaves, names, {f"_{k}": v for k, v in weights.items()}, {f"_{k}": v for k, v in powers.items()}, total, epochs).join(leaves, names)
    plan = saved(plan.withColumn("_whole", F.floor(F.col("budget") / F.col("supply") + 1e-9)).withColumn(
        "_rest", F.greatest(F.col("budget") - F.col("_whole") * F.col("supply"), F.lit(0.0))).select(*names, "_whole", "_rest"), "leaf-budgets")

    # Where each leaf's prefix ends: first the part of the order, then the place in it.
    place = F.xxhash64(F.lit(seed), "_whole", "_id")
    part = F.shiftright("_place", 54)
    ordered = sizes.join(sized(plan), names).withColumn("_place", place).withColumn("_part", part)
    before = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*names, "_part", "_rest").agg(F.sum("_tokens").alias("_n"))  # at most 1024 rows a leaf
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("_before <= _rest AND _before + _n > _rest"))
    own = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = ordered.join(sized(saved(parts.select(*names, "_part", "_before"), "last-parts")), [*names, "_part"]).withColumn("_sum", F.col("_before") + F.sum("_tokens").over(own))
    ends = last.groupBy(*names).agg(F.max(F.when(F.col("_sum") - F.col("_tokens") / 2 <= F.col("_rest"), F.col("_place"))).alias("_in"),
                                    F.min("_place").alias("_first"))
    plan = saved(plan.join(ends, names, "left").select(*names, "_whole", F.coalesce("_in", F.col("_first") - 1).alias("_end")), "mix")
    times = F.col("_whole") + F.when(F.coalesce(place <= F.col("_end"), F.lit(False)), 1).otherwise(0)
    times = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), times).otherwise(1)
    return row.join(sized(plan), names, "left").withColumn("_times", times.cast("int")).where("_times > 0").select(
        "_row", F.explode(F.sequence(F.lit(1), "_times")).alias("_epoch")).select("_row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed to the target weights."""
    return mixed(read_table(spark, root, "documents"))
