"""Lists that curators work through before they change a rule or a record."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions import sqlexpr as Q
from ..functions.text import blank_to_null, clean_page, page_range
from ..operators.vote import weighted_vote
from ..sources.tables import read_table
from .publications import KEY, TYPE_RULES, ReviewVote, apply_document_overrides, with_clean_types, with_pmid


def drop_list_impact(docs: DataFrame, reference: DataFrame, more: list[str] = L.FUNDING_TYPES, vote: ReviewVote = ReviewVote()) -> DataFrame:
    """Publications whose number of votes falls if ``more`` PubMed types are dropped, with both review decisions.

    Only those are affected that have no other PubMed type. ``docs`` may repeat rows; all stay.
    """
    longer = replace(TYPE_RULES[0], output="_longer_type", drop=[*TYPE_RULES[0].drop, *more])
    typed = apply_document_overrides(with_clean_types(with_pmid(docs), [*TYPE_RULES, longer]), reference)
    out = {}
    for suffix, name in (("", TYPE_RULES[0].output), ("_long", longer.output)):
        n, decision = weighted_vote([F.col(name)], [F.col(c) for c in vote.equals], F.col("review"), vote.label, vote.weight, vote.threshold)
        out |= {f"_n{suffix}": n, f"_review{suffix}": decision}
    return typed.withColumns(out).where("_n <> _n_long").select(
        F.col(KEY).alias("document_chembl_id"), F.col("_n").alias("n_responces"), F.col("_review").alias("review"),
        F.col("_n_long").alias("n_responces_long"), F.col("_review_long").alias("review_long"))


def review_drop_list_impact(spark: SparkSession, root: str) -> DataFrame:
    return drop_list_impact(read_table(spark, root, "document_sources"), read_table(spark, root, "document_reference", with_order=True))


def field_conflicts(docs: DataFrame) -> DataFrame:
    """A row for each publication and field in which sources disagree or a number can't be read.

    Values are compared as curation cleans them, titles and abstracts regardless of
    case. ``same_count``: how many other sources agree with PubMed.
    """
    text = {"_pt": "PubMed_ArticleTitle", "_rt": "crossref_title", "_ct": "ChEMBL_title", "_pa": "PubMed_Abstract", "_ca": "ChEMBL_abstract"}
    numbers = {"_pv": "PubMed_Volume", "_cv": "ChEMBL_volume", "_pi": "PubMed_Issue", "_ci": "ChEMBL_issue"}
    staged = Q.with_sql(docs, {**{k: f"lower({Q.clean_or_null(c)})" for k, c in text.items()},
                               **{k: f"CAST({Q.parse_int(c)} AS STRING)" for k, c in numbers.items()},
                               **{f"{k}_said": f"{Q.clean_text(c)} <> ''" for k, c in numbers.items()}})
    staged = staged.withColumns({"_pp": page_range(F.col("PubMed_StartPage"), F.col("PubMed_EndPage")), "_cp": blank_to_null(clean_page(F.col("ChEMBL_page")))})
    none = F.lit(None).cast("string")

    def unread(*names: str) -> Column:
        found = [F.col(f"{n}_said") & F.col(n).isNull() for n in names]
        return F.coalesce(found[0] | found[1], F.lit(False))

    fields = [("title", "_pt", F.col("_rt"), "_ct", F.lit(False)), ("abstract", "_pa", none, "_ca", F.lit(False)), ("page", "_pp", none, "_cp", F.lit(False)),
              ("volume", "_pv", none, "_cv", unread("_pv", "_cv")), ("issue", "_pi", none, "_ci", unread("_pi", "_ci"))]
    rows = staged.select(F.col(KEY).alias("document_chembl_id"), F.inline(F.array(*[F.struct(
        F.lit(name).alias("field"), F.col(a).alias("pubmed_value"), b.alias("crossref_value"), F.col(c).alias("chembl_value"), odd.alias("unparsed"))
        for name, a, b, c, odd in fields])))
    pubmed, crossref, chembl = F.col("pubmed_value"), F.col("crossref_value"), F.col("chembl_value")
    differ = F.coalesce(pubmed != crossref, F.lit(False)) | F.coalesce(pubmed != chembl, F.lit(False)) | F.coalesce(crossref != chembl, F.lit(False))
    same = F.coalesce((pubmed == crossref).cast("bigint"), F.lit(0)) + F.coalesce((pubmed == chembl).cast("bigint"), F.lit(0))
    return rows.where(differ | F.col("unparsed")).select("document_chembl_id", "field", "pubmed_value", "crossref_value", "chembl_value", same.cast("bigint").alias("same_count"), "unparsed")


def publication_field_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return field_conflicts(read_table(spark, root, "document_sources"))
