"""Protein target jobs: names, synonyms, enzyme codes, lineage, class prediction, taxonomy.

Two target jobs exist and run in opposite directions:

* ``curate_targets`` (class prediction) fills the three predicted class
  levels from the taxonomy fields, the classification JSON or the enzyme
  codes, first rule wins, recording rule, evidence and confidence;
* ``backfill_taxonomy`` fills the taxonomy class, subclass and chain from
  the predictions and enzyme majors through a fixed 15-row lookup, in four
  tiers plus a catch-all.

Everything per target is row-local. The only shuffles are the final
first-row-per-target de-duplication (a map-side-combined ``min`` over the
table-order ordinal) and, for isoform aliases, one aggregation. Lookup
tables (labels, overrides, the 15-row taxonomy lookup) are literal maps
inside expressions, so they never grow with the data and need no join.
The rule stages are written as Spark SQL text and applied with
``selectExpr``, one call per stage.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions import sqlexpr as Q
from ..functions.jsontext import component_descriptions
from ..functions.lists import clean_pipe, code_majors, hierarchy_tokens, split_pipe
from ..functions.text import first_non_blank_trimmed, normalize_key, trim_ws
from ..operators.dedupe import first_per_key
from ..operators.schema import OutputContract, col, conform
from ..sources.tables import ORDER_COL, read_table, stored

PRED = ["protein_class_pred_L1", "protein_class_pred_L2", "protein_class_pred_L3",
        "protein_class_pred_rule_id", "protein_class_pred_evidence",
        "protein_class_pred_confidence"]
RULE_FIELDS = ["L1", "L2", "L3", "rule_id", "evidence", "confidence"]


def _present(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else F.lit(None).cast("string")


def _blank(c: Column) -> Column:
    """Null or only white space."""
    return F.coalesce(trim_ws(c.cast("string")) == "", F.lit(True))


def _null_str() -> Column:
    return F.lit(None).cast("string")


# ----------------------------------------------------------------------- names

def recommended_name(df: DataFrame) -> Column:
    """Trimmed first non-blank of the four name columns, case kept."""
    return first_non_blank_trimmed(*[_present(df, c) for c in
                                     ("recommended_name", "recommendedName", "pref_name",
                                      "protein_name_canonical")])


def gene_name(df: DataFrame) -> Column:
    """Trimmed first non-blank of the gene name columns and the first gene symbol, lower-cased."""
    symbols = split_pipe(F.translate(_present(df, "gene_symbol_list"), "[]", ""),
                         strip_brackets=False)
    return F.lower(first_non_blank_trimmed(_present(df, "gene_name"), _present(df, "geneName"),
                                           F.get(symbols, 0)))


def synonyms(df: DataFrame) -> Column:
    """Ordered, de-duplicated synonyms from names, gene symbols and component descriptions.

    Each source is split on ``|`` (one enclosing ``[...]`` removed; gene
    symbols lose every bracket), component descriptions are read from the
    components JSON by pattern; then every token is cleaned, lower-cased and
    de-duplicated keeping its first position. Nothing left gives ``""``.
    """
    parts = [split_pipe(_present(df, c)) for c in
             ("protein_name_canonical", "pref_name", "protein_name_alt")]
    parts.append(split_pipe(F.translate(_present(df, "gene_symbol_list"), "[]", ""),
                            strip_brackets=False))
    parts.append(component_descriptions(_present(df, "target_components")))
    return clean_pipe(F.array_join(F.concat(*parts), "|"), sort=False)


def target_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id", recommended_name(t).alias("recommended_name"),
                    gene_name(t).alias("gene_name"))


def target_synonyms(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id", synonyms(t).alias("synonyms"))


# ---------------------------------------------------------------- enzyme codes

def ec_tokens(c: Column) -> Column:
    """Trimmed, non-blank enzyme codes, repeats dropped keeping first position."""
    return F.array_distinct(split_pipe(c, strip_brackets=False))


def target_ec_annotations(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    t = t.withColumn("_ec", ec_tokens(F.col("reaction_ec_numbers")))
    return t.select("target_chembl_id", F.array_join("_ec", "|").alias("reaction_ec_numbers"),
                    F.when(F.size(code_majors(F.col("_ec"))) > 1, F.lit("true"))
                    .otherwise(F.lit("false")).alias("multifunctional_enzyme"))


def ec_major_counts(spark: SparkSession, root: str) -> DataFrame:
    """Targets per enzyme major; (major, target) pairs are de-duplicated before counting."""
    t = read_table(spark, root, "protein_target")
    pairs = t.select(F.explode(code_majors(split_pipe(F.col("reaction_ec_numbers"),
                                                      strip_brackets=False))).alias("ec_major"),
                     "target_chembl_id")
    return (pairs.distinct().groupBy("ec_major")
            .agg(F.count(F.lit(1)).alias("n_targets")))


# ------------------------------------------------------------------ cellularity

def cellularity(df: DataFrame) -> Column:
    """Acellular, unicellular, multicellular or ambiguous from the lineage ranks.

    Viruses are acellular; bacteria and archaea unicellular. For eukaryotes
    the first non-blank of phylum, then class, that appears in a phylum list
    decides; both blank means unicellular; no decision is ambiguous. Any other
    superkingdom is ambiguous.
    """
    sk = F.lower(trim_ws(F.coalesce(_present(df, "lineage_superkingdom"), F.lit(""))))
    ranks = [F.lower(trim_ws(F.coalesce(_present(df, c), F.lit(""))))
             for c in ("lineage_phylum", "lineage_class")]

    unicellular = L.literal_array(L.UNICELLULAR_PHYLA)
    multicellular = L.literal_array(L.MULTICELLULAR_PHYLA)

    def decide(r: Column) -> Column:
        return (F.when(F.array_contains(unicellular, r), F.lit("unicellular"))
                .when(F.array_contains(multicellular, r), F.lit("multicellular")))

    eukaryote = F.when((ranks[0] == "") & (ranks[1] == ""), F.lit("unicellular")) \
        .otherwise(F.coalesce(decide(ranks[0]), decide(ranks[1]), F.lit("ambiguous")))
    return (F.when(sk == "viruses", F.lit("acellular (virus)"))
            .when(sk.isin("bacteria", "archaea"), F.lit("unicellular"))
            .when(sk == "eukaryota", eukaryote)
            .otherwise(F.lit("ambiguous")))


def target_cellularity(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id", cellularity(t).alias("cellularity"))


# ------------------------------------------------------------------ class rules

_SEP = "\u0001"


def _with(df: DataFrame, exprs: dict) -> DataFrame:
    """Add or replace columns given as Spark SQL text, in one ``selectExpr`` call."""
    return Q.with_sql(df, exprs)


def _col_or_null(df: DataFrame, name: str) -> str:
    return Q.ident(name) if name in df.columns else "CAST(NULL AS STRING)"


def with_taxonomy_keys(df: DataFrame) -> DataFrame:
    """Lower-cased taxonomy keys (``n/a`` and ``na`` blank) used by the label overrides."""
    return _with(df, {f"_k_{c}": Q.normalize_key(_col_or_null(df, f"iuphar_{c}"))
                      for c in ("type", "class", "subclass", "chain")})


# The taxonomy rules in order: column prefix, rule id, evidence column, confidence.
IUPHAR_RULES = [("_ty", "IUPHAR_TYPE", "iuphar_type", "1.0"),
                ("_cl", "IUPHAR_CLASS", "iuphar_class", "0.9"),
                ("_pa", "IUPHAR_PATH", "iuphar_full_name_path", "0.8")]


def _override(n1: str, n2: str) -> str:
    """The label override of a rule: by (type, chain), by type, by the canonical (L1, L2) pair."""
    by_type_chain = (f"try_element_at({Q.struct_map({_SEP.join(k): v for k, v in L.TYPE_CHAIN_OVERRIDES.items()}, ('L1', 'L2'))}, "
                     f"concat(_k_type, '{_SEP}', _k_chain))")
    by_type = f"try_element_at({Q.struct_map(L.TYPE_OVERRIDES, ('L1', 'L2'))}, _k_type)"
    by_pair = (f"try_element_at({Q.struct_map({_SEP.join(k): v for k, v in L.PAIR_OVERRIDES.items()}, ('L1', 'L2'))}, "
               f"concat(lower(coalesce({n1}, '')), '{_SEP}', lower(coalesce({n2}, ''))))")
    return (f"CASE WHEN _k_type <> '' AND _k_chain <> '' AND {by_type_chain} IS NOT NULL THEN {by_type_chain} "
            f"WHEN _k_type <> '' AND {by_type} IS NOT NULL THEN {by_type} ELSE {by_pair} END")


def with_iuphar_prediction(df: DataFrame) -> DataFrame:
    """Add ``_iuphar``: the first taxonomy rule (type, class, path) that yields a label.

    Each rule's raw levels are canonicalised, then overridden (first that
    matches: by (type, chain), by type, by the canonical (L1, L2) pair; an
    override clears L3); an empty L3 then takes the canonical form of the
    lower-cased chain. A rule whose three levels end empty gives nothing.
    The three rules advance together, one projection per stage, each stage
    written as SQL text.
    """
    staged = with_taxonomy_keys(df)
    staged = _with(staged, {"_tt": Q.hierarchy_tokens(_col_or_null(df, "iuphar_type")),
                            "_tp": Q.hierarchy_tokens(_col_or_null(df, "iuphar_full_name_path"))})
    sub, chain = _col_or_null(df, "iuphar_subclass"), _col_or_null(df, "iuphar_chain")
    cls = _col_or_null(df, "iuphar_class")
    stage = {
        "_ty1": "get(_tt, 0)",
        "_ty2": f"CASE WHEN size(_tt) > 1 THEN get(_tt, 1) ELSE {sub} END",
        "_ty3": f"CASE WHEN size(_tt) > 2 THEN get(_tt, 2) ELSE {chain} END",
        "_cl1": cls, "_cl2": sub, "_cl3": chain,
        "_pa1": "get(_tp, 0)", "_pa2": "get(_tp, 1)", "_pa3": "get(_tp, 2)",
        "_tyapp": "size(_tt) > 0",
        "_clapp": f"NOT ({Q.blank(cls)} AND {Q.blank(sub)} AND {Q.blank(chain)})",
        "_paapp": "size(_tp) > 0",
    }
    staged = _with(staged, stage)
    stage = {f"{p}n{i}": Q.format_label(f"{p}{i}") for p, *_ in IUPHAR_RULES for i in (1, 2, 3)}
    stage["_chain_label"] = (f"CASE WHEN _k_chain NOT IN ('', 'n/a', 'na') "
                             f"THEN {Q.format_label('_k_chain')} END")
    staged = _with(staged, stage)
    staged = _with(staged, {f"{p}ov": _override(f"{p}n1", f"{p}n2") for p, *_ in IUPHAR_RULES})
    levels = {}
    for p, *_ in IUPHAR_RULES:
        levels[f"{p}o1"] = f"CASE WHEN {p}ov IS NOT NULL THEN {p}ov.L1 ELSE {p}n1 END"
        levels[f"{p}o2"] = f"CASE WHEN {p}ov IS NOT NULL THEN {p}ov.L2 ELSE {p}n2 END"
        o3 = f"(CASE WHEN {p}ov IS NOT NULL THEN CAST(NULL AS STRING) ELSE {p}n3 END)"
        levels[f"{p}o3"] = f"CASE WHEN {Q.blank(o3)} THEN _chain_label ELSE {o3} END"
    staged = _with(staged, levels)
    rules = []
    for p, rule_id, evidence, confidence in IUPHAR_RULES:
        any_label = f"NOT ({Q.blank(p + 'o1')} AND {Q.blank(p + 'o2')} AND {Q.blank(p + 'o3')})"
        rules.append(Q.prediction(f"{p}o1", f"{p}o2", f"{p}o3", rule_id, evidence, confidence,
                                  f"{p}app AND {any_label}"))
    staged = _with(staged, {"_iuphar": f"coalesce({', '.join(rules)})"})
    temp = {"_tt", "_tp", "_k_type", "_k_class", "_k_subclass", "_k_chain", "_chain_label"}
    temp |= {f"{p}{sfx}" for p, *_ in IUPHAR_RULES
             for sfx in ("1", "2", "3", "n1", "n2", "n3", "app", "ov", "o1", "o2", "o3")}
    return staged.select(*[col(c) for c in staged.columns if c not in temp])


def json_prediction_sql(df: DataFrame) -> str:
    """First three canonical labels of the classification JSON; rule PROTEIN_CLASSIFICATION."""
    from ..functions.jsontext import PROTEIN_CLASSIFICATION_RE
    source = _col_or_null(df, "protein_classifications")
    labels = (f"filter(transform(regexp_extract_all(coalesce({source}, ''), "
              f"r'{PROTEIN_CLASSIFICATION_RE}', 1), x -> {Q.format_label('x')}), x -> x IS NOT NULL)")
    return (f"CASE WHEN size({labels}) > 0 THEN named_struct("
            f"'L1', get({labels}, 0), 'L2', get({labels}, 1), 'L3', get({labels}, 2), "
            f"'rule_id', 'PROTEIN_CLASSIFICATION', 'evidence', 'protein_classifications', "
            f"'confidence', '0.7') END")


def json_prediction(df: DataFrame) -> Column:
    return F.expr(json_prediction_sql(df))


def ec_prediction_sql(df: DataFrame, cellularity_name: str) -> str:
    """Enzyme class from code majors, for multicellular targets without a taxonomy family.

    Major 3 is ignored. Several majors: Multifunctional (EC_MAJOR_MULTI);
    one known major: its class (EC_MAJOR); one unknown: Other Protein Target
    (EC_MAJOR_FALLBACK).
    """
    codes = _col_or_null(df, "reaction_ec_numbers")
    t = Q.trim_ws(f"coalesce({codes}, '')")
    inner = (f"CASE WHEN startswith({t}, '[') AND endswith({t}, ']') AND length({t}) >= 2 "
             f"THEN substring({t}, 2, length({t}) - 2) ELSE {t} END")
    toks = f"filter(transform(split({inner}, '[|]'), tok -> {Q.trim_ws('tok')}), tok -> tok <> '')"
    majors = (f"array_remove(array_distinct(filter(transform({toks}, tok -> substring_index(tok, '.', 1)), "
              f"m -> m <> '')), '3')")
    applies = (f"{Q.normalize_key(_col_or_null(df, 'iuphar_family_id'))} = '' "
               f"AND {Q.ident(cellularity_name)} = 'multicellular'")
    one = f"try_element_at({Q.struct_map(L.EC_MAJOR_CLASSES, ('L1', 'L2', 'L3'))}, get({majors}, 0))"
    multi, fallback = L.EC_MULTIFUNCTIONAL_CLASS, L.EC_FALLBACK_CLASS
    ev = "reaction_ec_numbers"

    def pred(l1, l2, l3, rule, conf):
        return Q.prediction(l1, l2, l3, rule, ev, conf, "true")

    return (f"CASE WHEN NOT ({applies}) OR size({majors}) = 0 THEN NULL "
            f"WHEN size({majors}) > 1 THEN "
            f"{pred(repr(multi[0]), repr(multi[1]), repr(multi[2]), 'EC_MAJOR_MULTI', '0.6')} "
            f"WHEN {one} IS NOT NULL THEN {pred(one + '.L1', one + '.L2', one + '.L3', 'EC_MAJOR', '0.6')} "
            f"ELSE {pred(repr(fallback[0]), repr(fallback[1]), 'CAST(NULL AS STRING)', 'EC_MAJOR_FALLBACK', '0.5')} END")


def ec_prediction(df: DataFrame, cellularity_name: str) -> Column:
    return F.expr(ec_prediction_sql(df, cellularity_name))


def _expand(rule: str) -> list:
    return [F.col(rule)[f].alias(f) for f in RULE_FIELDS]


def target_class_from_json(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id", json_prediction(t).alias("_r")) \
        .select("target_chembl_id", *_expand("_r"))


def target_class_from_ec(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    t = t.withColumn("_cell", cellularity(t))
    out = t.select("target_chembl_id", ec_prediction(t, "_cell").alias("_r"))
    return out.select("target_chembl_id",
                      *[F.col("_r")[f].alias(f) for f in RULE_FIELDS if f != "evidence"])


def target_class_from_iuphar(spark: SparkSession, root: str) -> DataFrame:
    """The taxonomy-field rule alone: type, then class, then name path, with label overrides."""
    t = with_iuphar_prediction(read_table(spark, root, "protein_target"))
    return t.select("target_chembl_id", *_expand("_iuphar"))


def with_class_cascade(df: DataFrame, cellularity_name: Optional[str] = None) -> DataFrame:
    """Fill the six prediction fields from the first rule with a label, only where blank.

    Rules in order: taxonomy fields, classification JSON, enzyme codes. A row
    can therefore mix its own values with the winner's. ``cellularity_name``
    names a column holding the organism's cellularity; without it the
    cellularity is derived from the lineage.
    """
    staged = with_iuphar_prediction(df)
    cell = cellularity_name
    if cell is None:
        staged, cell = staged.withColumn("_cell", cellularity(staged)), "_cell"
    win = (f"coalesce(_iuphar, {json_prediction_sql(staged)}, "
           f"{ec_prediction_sql(staged, cell)})")
    staged = _with(staged, {"_win": win})
    filled = {}
    for out, field in zip(PRED, RULE_FIELDS):
        own = _col_or_null(staged, out)
        filled[out] = (f"CASE WHEN {Q.blank(own)} AND NOT {Q.blank('_win.' + field)} "
                       f"THEN _win.{field} ELSE {own} END")
    staged = _with(staged, filled)
    return staged.select(*[col(c) for c in staged.columns if c not in ("_iuphar", "_win", "_cell")])


def target_class_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = with_class_cascade(read_table(spark, root, "protein_target"))
    return t.select("target_chembl_id", *PRED)


def canonical_class_labels(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id", L.format_label("protein_class_pred_L1").alias("label"))


def hierarchy_path_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id",
                    F.posexplode(hierarchy_tokens(F.col("iuphar_full_name_path")))) \
        .select("target_chembl_id", (F.col("pos") + 1).cast("bigint").alias("level"),
                F.col("col").alias("token"))


def target_component_descriptions(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target")
    return t.select("target_chembl_id",
                    F.posexplode(component_descriptions(F.col("target_components")))) \
        .select("target_chembl_id", (F.col("pos") + 1).cast("bigint").alias("position"),
                F.col("col").alias("description"))


# ------------------------------------------------------------ the target job

TARGET_OUTPUT = [
    "target_chembl_id", "uniprot_id_primary", "recommended_name", "gene_name", "synonyms",
    *PRED, "taxon_id", "lineage_superkingdom", "lineage_phylum", "lineage_class",
    "reaction_ec_numbers", "cellularity", "multifunctional_enzyme", "iuphar_name",
    "iuphar_target_id", "iuphar_family_id", "iuphar_type", "iuphar_class", "iuphar_subclass",
    "iuphar_chain", "iuphar_full_id_path", "iuphar_full_name_path"]

TARGET_CONTRACT = OutputContract(order=TARGET_OUTPUT, types={"taxon_id": "bigint"})


def enrich_targets(df: DataFrame) -> DataFrame:
    """Names, synonyms, de-duplicated enzyme codes, cellularity and the class cascade."""
    staged = df.withColumns({
        "recommended_name": recommended_name(df),
        "gene_name": gene_name(df),
        "synonyms": synonyms(df),
        "_ec": ec_tokens(_present(df, "reaction_ec_numbers")),
        "cellularity": cellularity(df),
    })
    staged = staged.withColumns({
        "reaction_ec_numbers": F.array_join("_ec", "|"),
        "multifunctional_enzyme": F.when(F.size(code_majors(F.col("_ec"))) > 1, F.lit("true"))
        .otherwise(F.lit("false")),
    }).drop("_ec")
    return with_class_cascade(staged, "cellularity")


def curate_targets(targets: DataFrame) -> DataFrame:
    """The class-prediction target job: enrich, conform to 27 columns, first row per target.

    ``targets`` must carry the table-order ordinal (``with_order=True``).
    Enrichment is row-local and deterministic, so the first row per target is
    taken on the raw rows: the shuffle carries input columns only and each
    target is enriched once.
    """
    first = first_per_key(targets, ["target_chembl_id"], [ORDER_COL])
    return conform(enrich_targets(first), TARGET_CONTRACT)


def target_class_prediction(spark: SparkSession, root: str) -> DataFrame:
    return curate_targets(read_table(spark, root, "protein_target", with_order=True))


def write_curated_targets(df: DataFrame, path: str) -> None:
    """Write the curated target table as Parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


FIRST_PER_KEY_COLUMNS = ["target_chembl_id", "uniprot_id_primary", "pref_name",
                         "reaction_ec_numbers", "iuphar_family_id", "iuphar_type"]


def target_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target", with_order=True)
    return first_per_key(t.select(*FIRST_PER_KEY_COLUMNS, ORDER_COL), ["target_chembl_id"],
                         [ORDER_COL]).select(*FIRST_PER_KEY_COLUMNS)


# ------------------------------------------------------------- isoform aliases

def isoform_aliases(targets: DataFrame) -> DataFrame:
    """Alias table ``(isoform_id, uniprot_id_primary, target_chembl_id, name)``.

    Names, ids and synonyms are zipped by position (shorter lists padded with
    null). Each pair gives its name and, for each ``:`` token of its synonym,
    the token and the token without ``pde`` or ``pld``. Per (id, name), null
    ids equal, the smallest accession and its target win; that is one
    aggregation, combined map-side.
    """
    def tokens(c: str, lower: bool) -> Column:
        arr = split_pipe(_present(targets, c), strip_brackets=False)
        return F.transform(arr, lambda t: F.lower(t)) if lower else arr

    staged = targets.select(
        "uniprot_id_primary", "target_chembl_id",
        F.arrays_zip(tokens("isoform_names", True).alias("name"),
                     tokens("isoform_ids", False).alias("id"),
                     tokens("isoform_synonyms", True).alias("syn")).alias("_z"))
    pairs = staged.select("uniprot_id_primary", "target_chembl_id", F.inline("_z"))
    variants = F.flatten(F.transform(F.split(F.coalesce(F.col("syn"), F.lit("")), ":"),
                                     lambda t: F.array(t, F.replace(t, F.lit("pde"), F.lit("")),
                                                       F.replace(t, F.lit("pld"), F.lit("")))))
    aliases = F.when(F.col("syn").isNull(), F.array(F.col("name"))) \
        .otherwise(F.concat(F.array(F.col("name")), variants))
    rows = pairs.select(F.col("id").alias("isoform_id"), "uniprot_id_primary", "target_chembl_id",
                        F.explode(F.array_distinct(aliases)).alias("name"))
    rows = rows.filter(F.col("name").isNotNull() & ~F.col("name").isin("", "n/a", "none"))
    best = F.min(F.struct(F.col("uniprot_id_primary").isNull().alias("_n"),
                          F.col("uniprot_id_primary").alias("u"),
                          F.col("target_chembl_id").alias("t")))
    return (rows.groupBy("isoform_id", "name").agg(best.alias("_b"))
            .select("isoform_id", F.col("_b.u").alias("uniprot_id_primary"),
                    F.col("_b.t").alias("target_chembl_id"), "name"))


def target_isoform_aliases(spark: SparkSession, root: str) -> DataFrame:
    return isoform_aliases(read_table(spark, root, "protein_target"))


# ------------------------------------------------------------ modification sites

SITE_RE = r"^([^\[\]]*)(?:\[([^\[\]]*)\])?$"


def modification_sites(df: DataFrame, column: str = "phosphorylation") -> DataFrame:
    """Per non-blank site list: the number of sites and their short codes (``pS15``).

    Names map case-insensitively to residue codes (unknown names stay as
    written, and so does text that is no name with at most one position);
    a bracketed position is appended. Order and repeats are kept.
    Map-only.
    """
    toks = split_pipe(_present(df, column), strip_brackets=False)
    codes = F.transform(toks, lambda t: F.when(t.rlike(SITE_RE), F.concat(
        L.residue_code(trim_ws(F.regexp_extract(t, SITE_RE, 1))),
        trim_ws(F.regexp_extract(t, SITE_RE, 2)))).otherwise(t))
    return (df.filter(~_blank(_present(df, column)))
            .select("target_chembl_id", F.size(toks).cast("bigint").alias("site_count"),
                    F.array_join(codes, "|").alias("aa_list")))


def target_modification_sites(spark: SparkSession, root: str) -> DataFrame:
    return modification_sites(read_table(spark, root, "protein_target"))


# ------------------------------------------------------------- taxonomy back-fill

# The fixed taxonomy lookup, in order: enzyme major (100 for the catch-all),
# class, subclass, chain and the L2 key matched against predicted L2 labels.
# Target id, family id and both paths read "n/a"; the type is class.subclass.
TAXONOMY_LOOKUP_ROWS = [
    (3, "Enzyme", "Multifunctional", "0690-3>0690", "Multifunctional"),
    (1, "Enzyme", "Oxidoreductase", "0690-1>0690", "Oxidoreductase"),
    (4, "Enzyme", "Hydrolase", "0690-4>0690", "Protease"),
    (2, "Enzyme", "Transferase", "0690-2>0690", "Kinase"),
    (6, "Enzyme", "Lyase", "0690-6>0690", "Lyase"),
    (5, "Enzyme", "Isomerase", "0690-5>0690", "Isomerase"),
    (None, "Transporter", "ATPase", "0865>0690", "Transporter: Other"),
    (None, "Transporter", "SLC superfamily of solute carrier", "0863>0691", "SLC"),
    (None, "Transporter", "ATP-binding cassette transporter", "0863>0691", "ABC"),
    (None, "Ion Channel", "Voltage-gated ion channel", "0696>0689", "Voltage-gated"),
    (None, "Ion Channel", "Ligand-gated ion channel", "0697>0689", "Ligand-gated"),
    (None, "Receptor", "Nuclear Hormone Receptor", "0695>0688", "TF: Other"),
    (None, "Receptor", "G protein-coupled receptor", "0694>0688", None),
    (100, "Other Protein Target", "Other Protein Target", "0864-1>0864", "-"),
    (None, "Receptor", "Nuclear Hormone Receptor", "0695>0688", "Zinc finger"),
]
CATCH_ALL_EC = 100
TAXONOMY_FIELDS = ["iuphar_target_id", "iuphar_family_id", "iuphar_type", "iuphar_class",
                   "iuphar_subclass", "iuphar_chain", "iuphar_full_id_path",
                   "iuphar_full_name_path"]


def _lookup_map(rows, key_index: int) -> Column:
    """Literal map from a lookup key to its row's taxonomy fields; the first row per key wins."""
    seen = {}
    for ec, c, s, ch, l2 in rows:
        key = (ec, c, s, ch, l2)[key_index]
        if key is not None and key not in seen:
            seen[key] = ("n/a", "n/a", f"{c}.{s}", c, s, ch, "n/a", "n/a")
    return L.struct_map(seen, TAXONOMY_FIELDS)


TIERS = ["own", "ec_major", "class", "l2", "catch_all"]


def with_taxonomy_tiers(enriched: DataFrame, rows=TAXONOMY_LOOKUP_ROWS) -> DataFrame:
    """Assign each target its taxonomy tier and back-filled fields.

    Tiers, first that applies: (1) ``own`` when the family id is not ``N/A``
    or the organism is unicellular; (2) ``ec_major`` for ``N/A``,
    multicellular targets with an enzyme code whose first major is not 3,
    looked up by that major (a miss still claims the row); (3) ``class`` when
    the id path is blank and the predicted L1 is a lookup class with an L2
    key; (4) ``l2`` when the id path is blank and the predicted L2 is an L2
    key; otherwise ``catch_all`` (Other Protein Target) for targets with an
    enzyme code. Targets with none of these get a null tier.

    ``enriched`` must hold ``cellularity`` and the predictions. The lookup is
    a fixed list of rows turned into literal maps (first row per key), so
    the back-fill is a projection: no join, no shuffle.
    """
    by_ec = _lookup_map(rows, 0)
    by_class = _lookup_map([r for r in rows if r[4] is not None], 1)
    by_l2 = _lookup_map(rows, 4)
    catch_all = F.element_at(_lookup_map([r for r in rows if r[0] == CATCH_ALL_EC], 0),
                             F.lit(CATCH_ALL_EC))

    ec_text = F.coalesce(_present(enriched, "reaction_ec_numbers"), F.lit(""))
    staged = enriched.withColumns({
        "_family": trim_ws(F.coalesce(_present(enriched, "iuphar_family_id"), F.lit(""))),
        "_has_ec": ec_text != "",
        "_major": trim_ws(F.substring_index(ec_text, ".", 1)).try_cast("bigint"),
        "_idpath_blank": _blank(_present(enriched, "iuphar_full_id_path")),
    })
    staged = staged.withColumns({
        "_erow": F.try_element_at(by_ec, F.col("_major")),
        "_crow": F.try_element_at(by_class, F.col("protein_class_pred_L1")),
        "_lrow": F.try_element_at(by_l2, F.col("protein_class_pred_L2")),
    })
    fam, cell = F.col("_family"), F.col("cellularity")
    tier = (F.when((fam != "N/A") | (cell == "unicellular"), F.lit("own"))
            .when((fam == "N/A") & (cell == "multicellular") & F.col("_has_ec")
                  & ~F.coalesce(F.col("_major") == 3, F.lit(False)), F.lit("ec_major"))
            .when(F.col("_idpath_blank") & F.col("_crow").isNotNull(), F.lit("class"))
            .when(F.col("_idpath_blank") & F.col("_lrow").isNotNull(), F.lit("l2"))
            .when(F.col("_has_ec"), F.lit("catch_all")))
    staged = staged.withColumn("taxonomy_tier", tier)
    t = F.col("taxonomy_tier")
    staged = staged.withColumn("_fill", F.when(t == "ec_major", F.col("_erow"))
                               .when(t == "class", F.col("_crow"))
                               .when(t == "l2", F.col("_lrow"))
                               .when(t == "catch_all", catch_all))
    keep_own = t.isNull() | (t == "own")
    filled = {f: F.when(keep_own, _present(staged, f)).otherwise(F.col("_fill")[f])
              for f in TAXONOMY_FIELDS}
    return staged.withColumns(filled).drop("_family", "_has_ec", "_major", "_idpath_blank",
                                           "_erow", "_crow", "_lrow", "_fill")


def enriched_first_rows(targets: DataFrame) -> DataFrame:
    """The first row of each target, enriched and stored, so that rules on top don't repeat the enriching expressions."""
    return stored(enrich_targets(first_per_key(targets, ["target_chembl_id"], [ORDER_COL])), "enriched-targets")


def target_taxonomy_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "protein_target", with_order=True)
    tiers = with_taxonomy_tiers(enriched_first_rows(t))
    return tiers.filter(F.col("taxonomy_tier").isNotNull()).select(
        "target_chembl_id", "uniprot_id_primary", "taxonomy_tier", "iuphar_type", "iuphar_class",
        "iuphar_subclass", "iuphar_chain")


def backfill_taxonomy(targets: DataFrame, rows=TAXONOMY_LOOKUP_ROWS) -> DataFrame:
    """The taxonomy back-fill job: first row per target, tiers, the 27 published columns.

    Targets that neither fall in a tier nor carry an enzyme code are left
    out. The predictions are kept alongside the back-filled taxonomy.
    """
    tiers = with_taxonomy_tiers(enriched_first_rows(targets), rows).filter(F.col("taxonomy_tier").isNotNull())
    return conform(tiers, TARGET_CONTRACT)


def target_taxonomy_backfill(spark: SparkSession, root: str) -> DataFrame:
    return backfill_taxonomy(read_table(spark, root, "protein_target", with_order=True))


# ---------------------------------------------------------------- subject views

VIEW_SPECS = {
    "crossref": ["uniprot_id_primary", "target_type"],
    "enzyme": ["target_chembl_id", "uniprot_id_primary", "reaction_ec_numbers"],
    "versions": ["target_chembl_id", "uniprot_id_primary"],
    "organism": ["target_chembl_id", "organism", "taxon_id", "lineage_superkingdom",
                 "lineage_phylum", "lineage_class", "cellularity", "multifunctional_enzyme"],
    "main": ["target_chembl_id", "uniprot_id_primary", "recommended_name", "gene_name",
             "synonyms", "iuphar_class", "iuphar_subclass", "iuphar_chain", "target_type"],
    "predictions": ["target_chembl_id", "uniprot_id_primary", *PRED, *TAXONOMY_FIELDS],
}

# Version-stamp columns an export may carry; the versions view keeps those present.
VERSION_COLUMNS = ["chembl_release", "uniprot_version", "iuphar_version", "last_update"]


def subject_views(targets: DataFrame) -> dict:
    """Six projections of one enriched target table, keyed by view name.

    ``enzyme`` keeps only targets with an enzyme code; ``organism`` holds the
    lower-cased lineage with cellularity and the multifunctional flag. All
    six read the same projection, so Spark scans the table once per action.
    """
    e = enrich_targets(targets)
    e = e.withColumns({c: F.lower(trim_ws(col(c)))
                       for c in ("lineage_superkingdom", "lineage_phylum", "lineage_class")})
    views = {}
    for name, cols in VIEW_SPECS.items():
        extra = [c for c in VERSION_COLUMNS if c in e.columns] if name == "versions" else []
        v = e.select(*[_present(e, c).alias(c) for c in cols + extra])
        if name == "enzyme":
            v = v.filter(F.coalesce(F.col("reaction_ec_numbers") != "", F.lit(False)))
        views[name] = v
    return views


def target_subject_views(spark: SparkSession, root: str) -> DataFrame:
    """All six views in one pass, with a ``view`` column naming each row's view.

    The targets are enriched once; each enriched row emits its rows of the six
    views through one ``inline`` of an array of structs (the enzyme view only
    for targets with an enzyme code), so the table is read and enriched once,
    not once per view.
    """
    e = enrich_targets(read_table(spark, root, "protein_target"))
    e = e.withColumns({c: F.lower(trim_ws(col(c)))
                       for c in ("lineage_superkingdom", "lineage_phylum", "lineage_class")})
    names = list(dict.fromkeys(c for cols in VIEW_SPECS.values() for c in cols))
    types = dict(e.dtypes)
    has_ec = F.coalesce(F.col("reaction_ec_numbers") != "", F.lit(False))
    rows = []
    for view, cols in VIEW_SPECS.items():
        fields = [F.lit(view).alias("view")] + [
            (_present(e, c) if c in cols else F.lit(None).cast(types.get(c, "string"))).alias(c)
            for c in names]
        row = F.struct(*fields)
        rows.append(F.when(has_ec, row) if view == "enzyme" else row)
    return e.select(F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull())))
