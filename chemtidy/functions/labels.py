"""Controlled vocabularies: protein class labels, lineages, residues and publication types."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITE_SPACE, _c, trim_ws

# Canonical protein class labels; lookups match them case-insensitively.
CANONICAL_LABELS = [
    "Enzyme", "Oxidoreductase", "Hydrolase", "Transferase", "Ligase", "Lyase",
    "Isomerase", "Kinase", "Protease", "Multifunctional", "Ion Channel",
    "Voltage-gated ion channel", "Voltage-gated", "Ligand-gated ion channel",
    "Ligand-gated", "Transporter", "ATPase", "ATP-binding cassette transporter",
    "SLC superfamily of solute carrier", "Receptor", "G protein-coupled receptor",
    "Transcription factor", "TF: Other", "Zinc finger", "Other Protein Target",
]

# Enzyme major (first EC segment) -> (L1, L2, L3) predicted class.
EC_MAJOR_CLASSES = {
    "1": ("Enzyme", "Oxidoreductase", "Oxidoreductase"),
    "2": ("Enzyme", "Transferase", "Kinase"),
    "3": ("Enzyme", "Hydrolase", "Protease"),
    "4": ("Enzyme", "Lyase", "Lyase"),
    "5": ("Enzyme", "Isomerase", "Isomerase"),
    "6": ("Enzyme", "Ligase", "Ligase"),
}
# Class for codes spanning several majors, and for one unknown major.
EC_MULTIFUNCTIONAL_CLASS = ("Enzyme", "Multifunctional", "Multifunctional")
EC_FALLBACK_CLASS = ("Other Protein Target", "Other Protein Target", None)

# Lower-cased taxonomy type (class.subclass) -> canonical (L1, L2); L3 is cleared.
TYPE_OVERRIDES = {
    "enzyme.multifunctional": ("Enzyme", "Multifunctional"),
    "enzyme.oxidoreductase": ("Enzyme", "Oxidoreductase"),
    "enzyme.hydrolase": ("Enzyme", "Hydrolase"),
    "enzyme.transferase": ("Enzyme", "Transferase"),
    "enzyme.isomerase": ("Enzyme", "Isomerase"),
    "enzyme.ligase": ("Enzyme", "Ligase"),
    "enzyme.lyase": ("Enzyme", "Lyase"),
    "transporter.atpase": ("Transporter", "ATPase"),
    "transporter.atp-binding cassette transporter": ("Transporter", "ATP-binding cassette transporter"),
    "transporter.slc superfamily of solute carrier": ("Transporter", "SLC superfamily of solute carrier"),
    "ion channel.voltage-gated ion channel": ("Ion Channel", "Voltage-gated ion channel"),
    "ion channel.ligand-gated ion channel": ("Ion Channel", "Ligand-gated ion channel"),
    "receptor.g protein-coupled receptor": ("Receptor", "G protein-coupled receptor"),
    "other protein target.other protein target": ("Other Protein Target", "Other Protein Target"),
}
# (lower-cased type, lower-cased chain) -> canonical (L1, L2); L3 is cleared.
TYPE_CHAIN_OVERRIDES = {
    ("receptor.nuclear hormone receptor", "zinc finger"): ("Transcription factor", "Zinc finger"),
}
# Lower-cased (L1, L2) pair -> canonical (L1, L2); L3 is cleared.
PAIR_OVERRIDES = {
    ("receptor", "nuclear hormone receptor"): ("Transcription factor", "TF: Other"),
    ("ion channel", "voltage-gated ion channel"): ("Ion Channel", "Voltage-gated ion channel"),
    ("ion channel", "ligand-gated ion channel"): ("Ion Channel", "Ligand-gated ion channel"),
    ("transporter", "atp-binding cassette transporter"): ("Transporter", "ATP-binding cassette transporter"),
    ("transporter", "slc superfamily of solute carrier"): ("Transporter", "SLC superfamily of solute carrier"),
    ("transporter", "atpase"): ("Transporter", "ATPase"),
    ("other protein target", "other protein target"): ("Other Protein Target", "Other Protein Target"),
    ("receptor", "g protein-coupled receptor"): ("Receptor", "G protein-coupled receptor"),
}

# Eukaryote phyla and classes that decide cellularity.
UNICELLULAR_PHYLA = [
    "alveolata", "apicomplexa", "bacillariophyta", "chlorophyta", "choanoflagellata",
    "ciliophora", "dinoflagellata", "euglenozoa", "metamonada", "parabasalia",
]
MULTICELLULAR_PHYLA = [
    "annelida", "arthropoda", "ascomycota", "basidiomycota", "brachiopoda", "bryophyta",
    "bryozoa", "chordata", "chytridiomycota", "cnidaria", "ctenophora", "dikarya",
    "ecdysozoa", "echinodermata", "gastrotricha", "hemichordata", "kinorhyncha",
    "loricifera", "marchantiophyta", "microsporidia", "mollusca", "mucoromycota",
    "nematoda", "nemertea", "onychophora", "platyhelminthes", "porifera", "priapulida",
    "rhodophyta", "rotifera", "sipuncula", "spiralia", "streptophyta", "tardigrada",
    "tracheophyta",
]

# Modification-site residue names -> short codes. Phosphorylated residues get
# p-codes; amino acids their one-letter codes (leucine, isoleucine and
# phenylalanine are not listed and pass through).
RESIDUE_CODES = {
    "phosphoserine": "pS", "phosphothreonine": "pT", "phosphotyrosine": "pY",
    "valine": "V", "alanine": "A", "threonine": "T", "serine": "S", "lysine": "K",
    "tyrosine": "Y", "arginine": "R", "tryptophan": "W", "methionine": "M",
    "glycine": "G", "cysteine": "C", "glutamate": "E", "glutamic_acid": "E",
    "aspartate": "D", "aspartic_acid": "D", "histidine": "H", "asparagine": "N",
    "glutamine": "Q", "proline": "P",
}

# Publication-type vocabularies per source column: aliases (applied once) and
# tokens that are dropped. Tokens are matched after lower-casing.
PUBMED_TYPE_ALIASES = {
    "clinical trial, phase i": "clinical trial",
    "clinical trial, phase ii": "clinical trial",
    "historical article": "review",
    "lecture": "review",
    "address": "review",
}
PUBMED_TYPE_DROP = ["journal-article", "journal article", "article", "journal"]
# PubMed types that name who paid for the research, not what kind of text it is.
FUNDING_TYPES = [
    "research support, american recovery and reinvestment act",
    "research support, n.i.h., extramural",
    "research support, n.i.h., intramural",
    "research support, non-u.s. gov't",
    "research support, u.s. gov't, non-p.h.s.",
    "research support, u.s. gov't, p.h.s.",
]
SCHOLAR_TYPE_DROP = ["journalarticle", "study"]
OPENALEX_TYPE_ALIASES = {"component": "paratext"}
OPENALEX_TYPE_DROP = PUBMED_TYPE_DROP + ["0"]
CROSSREF_TYPE_DROP = ["journal-article", "article"]
OPENALEX_GENRE_DROP = ["0", "article"]


def sql_literal(value) -> str:
    """A Python string, number or None as a Spark SQL literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_map(mapping: dict) -> Column:
    """A constant map column built by one SQL expression (one call into the JVM)."""
    body = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items())
    return F.expr(f"map({body})")


def literal_array(values) -> Column:
    """A constant array column built by one SQL expression."""
    return F.expr(f"array({', '.join(sql_literal(v) for v in values)})")


def struct_map(mapping: dict, fields) -> Column:
    """A constant map from keys to structs of the named ``fields`` (one SQL expression)."""
    def struct(values):
        return "named_struct(" + ", ".join(f"'{f}', {sql_literal(v)}"
                                           for f, v in zip(fields, values)) + ")"
    body = ", ".join(f"{sql_literal(k)}, {struct(v)}" for k, v in mapping.items())
    return F.expr(f"map({body})")


# Known labels in front of a further one, each with its colon.
_SPACE = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITE_SPACE) + "]*"
KNOWN_PREFIXES_RE = (rf"(?i)^(?:{_SPACE}(?:{'|'.join(re.escape(label) for label in CANONICAL_LABELS)}){_SPACE}:)+"
                     rf"{_SPACE}(?={_SPACE.replace('[', '[^', 1)[:-1]})")
NO_LABEL_RE = r"(?i)^(?:n/a|na)\z"


def format_label(c) -> Column:
    """Canonical class label of a column (given by name) or of a Column.

    Blank, ``n/a`` and ``na`` give null; a known label (any case) gets its
    canonical spelling; ``Known: suffix`` gives the canonicalised suffix, also
    behind several known labels; anything else is returned trimmed, inner
    characters unchanged. A canonical label stays as it is.
    """
    from . import sqlexpr
    if isinstance(c, str):
        return F.expr(sqlexpr.format_label(sqlexpr.ident(c)))
    m = F.expr(sqlexpr.literal_map({label.lower(): label for label in CANONICAL_LABELS}))
    t = F.regexp_replace(trim_ws(c.cast("string")), KNOWN_PREFIXES_RE, "")
    t = F.nullif(F.regexp_replace(t, NO_LABEL_RE, ""), F.lit(""))
    return F.coalesce(F.try_element_at(m, F.lower(t)), t)


def residue_code(name) -> Column:
    """Short code of a residue name (case-insensitive); unknown names pass through."""
    m = literal_map(RESIDUE_CODES)
    n = _c(name)
    return F.coalesce(F.try_element_at(m, F.lower(n)), n)
