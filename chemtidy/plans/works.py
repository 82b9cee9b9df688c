"""Publications on their way in: aligned from separate sources, grouped by the work they are, taken into the stock."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqlexpr as Q
from ..operators.dedupe import first_per_key
from ..operators.groups import connected_components, linked_by_keys
from ..sources.tables import DOCUMENT_SOURCES_COLUMNS, ORDER_COL, read_table, stored
from .publications import KEY, pmid_digits, reconcile, with_prior_and_vote

# Each source's table with its PubMed id column. The first one leads.
HARVESTS = {"harvest_pubmed": "PubMed_PMID", "harvest_chembl": "ChEMBL_pubmed_id", "harvest_openalex": "OpenAlex_PMID",
            "harvest_crossref": "crossref_PMID", "harvest_scholar": "scholar_PMID"}


def align_sources(tables: Mapping[str, DataFrame], id_columns: Mapping[str, str] = HARVESTS) -> DataFrame:
    """One wide row per publication of the first source, with what the others know of it.

    Ids are compared as whole numbers; rows without a digit match nothing. If a source
    repeats an id, its first row in table order (``_ord``) is taken whole; registered
    documents count apart, so a publication has a row for each. Columns that no source has are null.
    """
    wide = None
    for name, table in tables.items():
        number = pmid_digits(F.col(id_columns[name])).try_cast("bigint")
        keyed = table.withColumn("_number", number).where("_number IS NOT NULL")
        keys = ["_number", KEY] if KEY in table.columns else ["_number"]
        own = first_per_key(keyed, keys, [ORDER_COL]).drop(ORDER_COL)
        wide = own if wide is None else wide.join(own, "_number", "left")
    wide = wide.drop("PMID").withColumn("PMID", F.col("_number").cast("string"))
    have = set(wide.columns)
    return wide.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in DOCUMENT_SOURCES_COLUMNS])


def aligned_harvest(spark: SparkSession, root: str) -> DataFrame:
    return align_sources({name: read_table(spark, root, name, with_order=True) for name in HARVESTS})


def publication_harvest_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Write the newly harvested publications in the layout that curation starts from, and return them."""
    return stored(aligned_harvest(spark, root), "aligned-harvest")


def identity_groups(stock: DataFrame, harvest: DataFrame) -> DataFrame:
    """Documents that are the same work as another one, with their group and whether ``stock`` has them.

    Documents with a common PubMed number or DOI are the same work, and so is
    whatever they connect, however long the chain. The group is named after its
    smallest document id.
    """
    columns = [KEY, "ChEMBL_pubmed_id", "ChEMBL_doi"]
    rows = stock.select(*columns, F.lit(True).alias("_stock")).union(harvest.select(*columns, F.lit(False)))
    rows = Q.with_sql(rows.where(F.col(KEY).isNotNull()), {"_doi_c": Q.doi_candidate("ChEMBL_doi")})
    rows = Q.with_sql(rows, {"_doi": Q.doi_if_valid("_doi_c"), "_number": f"try_cast({Q.digits_key('ChEMBL_pubmed_id')} AS BIGINT)"})
    keys = F.array(F.concat(F.lit("p"), F.col("_number").cast("string")), F.concat(F.lit("d"), "_doi"))
    held = rows.select(F.col(KEY).alias("item"), F.explode(keys).alias("key")).where("key IS NOT NULL").distinct()
    groups = connected_components(linked_by_keys(held)).toDF("document_chembl_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_documents"))
    known = rows.groupBy(F.col(KEY).alias("document_chembl_id")).agg(F.bool_or("_stock").alias("in_stock"))
    return groups.join(sizes, "group_id").join(known, "document_chembl_id").select("document_chembl_id", "group_id", "n_documents", "in_stock")


def publication_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity_groups(read_table(spark, root, "document_sources"), read_table(spark, root, "harvest_chembl"))


def with_status(aligned: DataFrame, stock: DataFrame, groups: DataFrame) -> DataFrame:
    """``aligned`` with ``status`` and ``registered_as``: whether each row is new, and as what it is known if not."""
    own = aligned.select(F.col(KEY).alias("_doc")).where("_doc IS NOT NULL").distinct()
    members = groups.join(own.withColumn("_aligned", F.lit(True)), F.col("document_chembl_id") == F.col("_doc"), "left")
    firsts = members.groupBy("group_id").agg(F.min(F.when(F.col("in_stock"), F.col("document_chembl_id"))).alias("_in_stock"),
                                             F.min(F.when(F.col("_aligned"), F.col("document_chembl_id"))).alias("_first"))
    works = groups.join(firsts, "group_id").select(F.col("document_chembl_id").alias("_work"), "_in_stock", "_first")
    known = stock.select(F.col(KEY).alias("_known")).distinct()
    marked = aligned.join(known, F.col(KEY) == F.col("_known"), "left").join(works, F.col(KEY) == F.col("_work"), "left")
    status = (F.when(F.col(KEY).isNull(), "no_document").when(F.col("_known").isNotNull(), "known_document")
              .when(F.col("_in_stock").isNotNull(), "known_work").when(F.col("_first") < F.col(KEY), "repeated_work").otherwise("new"))
    marked = marked.withColumn("status", status)
    registered = F.when(F.col("status") == "known_work", F.col("_in_stock")).when(F.col("status") == "repeated_work", F.col("_first"))
    return marked.select(*aligned.columns, "status", registered.alias("registered_as"))


INTAKE_VALUES = {"doi": "string", "title": "string", "completed": "string", "review": "boolean", "invalid_record": "boolean"}


def take_in(marked: DataFrame, stock: DataFrame, reference: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The enlarged stock, the rows set aside, and a report of all rows with the new ones curated.

    ``marked``: the stored result of ``with_status``; ``reference``: curated overrides in table order.
    """
    new, aside = marked.where("status = 'new'"), marked.where("status <> 'new'")
    names = [F.col("PMID"), F.col(KEY).alias("document_chembl_id"), F.col("status"), F.col("registered_as")]
    curated = with_prior_and_vote(reconcile(new), reference).select(
        *names, F.col("selected_doi").alias("doi"), F.coalesce("title", F.lit("")).alias("title"), "completed", "review", "invalid_record")
    report = curated.union(aside.select(*names, *[F.lit(None).cast(t).alias(c) for c, t in INTAKE_VALUES.items()]))
    return stock.select(*DOCUMENT_SOURCES_COLUMNS).union(new.select(*DOCUMENT_SOURCES_COLUMNS)), aside, report


def publication_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take the harvest into the stock: write the enlarged publication table and the rows set aside, return the report."""
    stock = read_table(spark, root, "document_sources")
    marked = stored(with_status(publication_harvest_alignment(spark, root), stock, publication_identity_groups(spark, root)), "harvest-status")
    enlarged, aside, report = take_in(marked, stock, read_table(spark, root, "document_reference", with_order=True))
    stored(enlarged, "publications")
    stored(aside, "publications-set-aside")
    return report
