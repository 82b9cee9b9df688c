"""How potent molecules are against targets, over all current measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..operators.dedupe import first_per_key
from ..operators.medians import exact_medians
from ..sources.tables import ORDER_COL, read_table
from .activities import current_state
from .molecules import with_structure_keys
from .targets import curate_targets

PAIR = ["molecule_chembl_id", "target_chembl_id"]


def target_potency(activity: DataFrame) -> DataFrame:
    """One row per molecule and target measured: numbers of activities and publications, exact median and extremes.

    Superseded values and repeats don't count, nor do rows without molecule, target or
    finite ``pchembl_value``.
    """
    value = F.col("pchembl_value")
    used = current_state(activity).select("activity_id", *PAIR, "document_chembl_id", "pchembl_value").where(
        F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull() & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    measured = used.groupBy(*PAIR).agg(F.count("*").alias("n_activities"), F.countDistinct("document_chembl_id").alias("n_documents"),
                                       F.min(value).alias("min_pchembl"), F.max(value).alias("max_pchembl"))
    return measured.join(exact_medians(used, PAIR, "pchembl_value", "median_pchembl"), PAIR).select(
        *PAIR, "n_activities", "n_documents", "median_pchembl", "min_pchembl", "max_pchembl")


def compound_target_potency(spark: SparkSession, root: str) -> DataFrame:
    return target_potency(read_table(spark, root, "activity"))


def _rounded(value: Column) -> Column:
    return F.round(value, 6)


def selectivity(potency: DataFrame, classes: DataFrame) -> DataFrame:
    """Per molecule its most potent target, and how much weaker it is on others and on other classes.

    ``classes``: ``target_chembl_id`` and ``class``, one row per target. Ties go to the first
    id. Targets without a class count for ``target_gap`` only.
    """
    seen = potency.select(*PAIR, _rounded(F.col("median_pchembl")).alias("_p")).join(classes, "target_chembl_id", "left")
    best = seen.groupBy("molecule_chembl_id").agg(F.count("*").alias("n_targets"), F.min(F.struct((-F.col("_p")).alias("_np"), "target_chembl_id", "class", "_p")).alias("_b")).select(
        "molecule_chembl_id", "n_targets", F.col("_b.target_chembl_id").alias("best_target"), F.col("_b.class").alias("best_class"), F.col("_b._p").alias("best_pchembl"))
    next_target = F.max(F.when(F.col("target_chembl_id") != F.col("best_target"), F.col("_p")))
    next_class = F.max(F.when(F.col("class") != F.col("best_class"), F.col("_p")))
    columns = ["molecule_chembl_id", "n_targets", "best_target", "best_class", "best_pchembl"]
    return seen.join(best, "molecule_chembl_id").groupBy(*columns).agg(
        _rounded(F.col("best_pchembl") - next_target).alias("target_gap"), _rounded(F.col("best_pchembl") - next_class).alias("class_gap"))


def molecule_selectivity(spark: SparkSession, root: str) -> DataFrame:
    targets = curate_targets(read_table(spark, root, "protein_target", with_order=True))
    classes = targets.select("target_chembl_id", L.format_label("protein_class_pred_L1").alias("class"))
    return selectivity(compound_target_potency(spark, root), classes.withColumn("class", F.nullif("class", F.lit(""))))


def stereoisomer_gaps(potency: DataFrame, molecules: DataFrame) -> DataFrame:
    """Per structure skeleton and target the strongest and the weakest of at least two stereoisomers.

    ``molecules`` must carry the table order; a molecule's first row counts. Ties go to the
    first id for the strongest and to the last one for the weakest.
    """
    first = first_per_key(molecules, ["molecule_chembl_id"], [ORDER_COL])
    skeletons = with_structure_keys(first).select("molecule_chembl_id", F.upper("skeleton_inchi_key").alias("skeleton_inchi_key")).where(F.col("skeleton_inchi_key") != "")
    rank = F.struct((-_rounded(F.col("median_pchembl"))).alias("p"), F.col("molecule_chembl_id").alias("id"))
    ends = potency.join(skeletons, "molecule_chembl_id").groupBy("skeleton_inchi_key", "target_chembl_id").agg(
        F.count("*").alias("n_isomers"), F.min(rank).alias("_s"), F.max(rank).alias("_w")).where("n_isomers > 1")
    return ends.select("skeleton_inchi_key", "target_chembl_id", "n_isomers", F.col("_s.id").alias("strongest"), F.col("_w.id").alias("weakest"),
                       (-F.col("_s.p")).alias("strongest_pchembl"), (-F.col("_w.p")).alias("weakest_pchembl"), _rounded(F.col("_w.p") - F.col("_s.p")).alias("gap"))


def stereoisomer_potency_gaps(spark: SparkSession, root: str) -> DataFrame:
    return stereoisomer_gaps(compound_target_potency(spark, root), read_table(spark, root, "testitem", with_order=True))
