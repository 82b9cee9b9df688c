"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of input tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from chemtidy.llm.tables import saved, sized
from chemtidy.sources.tables import read_table


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; rows without ``doc_id`` can't be judged and go."""
    kept = saved(quality_rules.judge(docs).where("kept").select("doc_id").distinct(), "good-documents")
    return docs.join(sized(kept), "doc_id", "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``."""
    copies = saved(near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "copies")
    return docs.join(sized(copies), "doc_id", "left_anti")


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mix; some occur in two epochs and so twice."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", of_quality),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_copies),
    ("mixing", in_target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
