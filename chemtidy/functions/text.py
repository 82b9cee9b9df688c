"""Text cleaning, identifiers, page ranges, dates and padding."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode "Other" characters: controls (tabs, newlines), format, private use,
# unassigned and surrogates. Cleaned text deletes them.
CONTROL_RE = r"\p{C}"
# Unicode white space plus the four ASCII separators that Python also strips.
_WS = r"[\s\x{1c}-\x{1f}]"
EDGE_WS_RE = rf"(?U)^{_WS}+|{_WS}+$"
INNER_WS_RE = rf"(?U){_WS}+"
ALL_WS_RE = rf"(?U){_WS}"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c) -> Column:
    return F.regexp_replace(_c(c), CONTROL_RE, "")


# The characters ``trim_ws`` strips: Unicode white space and the four ASCII
# separators (the same set as EDGE_WS_RE).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003"
               "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only strips spaces).

    A character-set trim, not a regular expression, so it stays cheap per row.
    """
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Null becomes ``""``; control characters are deleted; ends are trimmed. Case is kept."""
    return trim_ws(strip_controls(F.coalesce(_c(c).cast("string"), F.lit(""))))


def blank_to_null(c) -> Column:
    return F.nullif(_c(c), F.lit(""))


def clean_or_null(c) -> Column:
    """``clean_text`` with an empty result as null."""
    return blank_to_null(clean_text(c))


def normalize_lower(c) -> Column:
    """Trim, lower-case, empty gives null. Inner control characters stay."""
    return F.nullif(F.lower(trim_ws(_c(c))), F.lit(""))


def normalize_token(c) -> Column:
    """Clean, collapse inner white space to one space, lower-case; empty gives null."""
    return F.nullif(F.lower(F.regexp_replace(clean_text(c), INNER_WS_RE, " ")), F.lit(""))


def is_blank(c) -> Column:
    """Null or only white space / control characters."""
    return clean_text(c) == F.lit("")


def first_non_blank(*cols) -> Column:
    """Priority coalesce that skips blanks; values are cleaned (trimmed, controls removed)."""
    return F.coalesce(*[clean_or_null(c) for c in cols])


def first_non_blank_trimmed(*cols) -> Column:
    """Priority coalesce of the trimmed values, skipping null and white-space-only ones."""
    return F.coalesce(*[F.nullif(trim_ws(_c(c)), F.lit("")) for c in cols])


def normalize_key(c) -> Column:
    """Lower-cased cleaned key where ``n/a`` and ``na`` count as blank ("" when blank)."""
    low = F.lower(clean_text(c))
    return F.when(low.isin("n/a", "na"), F.lit("")).otherwise(low)


# ---------------------------------------------------------------- identifiers

def digits_only(c) -> Column:
    """Every character that is not an ASCII digit removed."""
    return F.regexp_replace(_c(c), "[^0-9]", "")


def pmid_text(c) -> Column:
    """Digits-only PubMed id: trimmed, a trailing ``.0`` dropped, non-digits removed.

    Null when no digit is left.
    """
    base = F.regexp_replace(clean_text(c), r"\.0$", "")
    return F.nullif(digits_only(base), F.lit(""))


def pmid_number(c) -> Column:
    """``pmid_text`` as a whole number (leading zeros vanish)."""
    return pmid_text(c).try_cast("bigint")


# DOI spellings: the first matching prefix is removed, then the edge characters.
DOI_PREFIXES = ("doi:", "https://doi.org/", "http://doi.org/", "https://dx.doi.org/",
                "http://dx.doi.org/", "doi.org/", "dx.doi.org/")
# Characters stripped from both ends of a DOI.
DOI_EDGE_CHARS = " .;,:)]}>\"'"


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def doi_candidate(c) -> Column:
    """The DOI spelling reduced to its canonical form, before the validity check.

    Controls removed, trimmed, lower-cased; one leading prefix stripped; edge
    punctuation stripped; spaces removed; ``%2f`` becomes ``/``.
    """
    low = F.lower(clean_text(c))
    prefix_re = "^(?:" + "|".join(_regex_quote(p) for p in DOI_PREFIXES) + ")"
    no_prefix = F.regexp_replace(low, prefix_re, "")
    edge = "[" + "".join("\\" + ch for ch in DOI_EDGE_CHARS) + "]"
    stripped = F.regexp_replace(no_prefix, f"^{edge}+|{edge}+$", "")
    return F.replace(F.replace(stripped, F.lit(" "), F.lit("")), F.lit("%2f"), F.lit("/"))


def doi_if_valid(candidate: Column) -> Column:
    """The candidate when it starts with ``10.``, contains ``/`` and is 5 to 300 long; else null.

    Pass a column reference: the candidate is read four times.
    """
    valid = (candidate.startswith("10.") & candidate.contains("/")
             & F.length(candidate).between(5, 300))
    return F.when(valid, candidate)


def normalize_doi(c) -> Column:
    """Canonical DOI, or null when the text is not a DOI (``doi_candidate`` then ``doi_if_valid``)."""
    return doi_if_valid(doi_candidate(c))


# ------------------------------------------------------------------ pages

def clean_page(c) -> Column:
    """Controls removed, en/em dashes to ``-``, white space removed, edge dashes stripped."""
    t = F.translate(strip_controls(F.coalesce(_c(c), F.lit(""))), "–—", "--")
    t = F.regexp_replace(t, ALL_WS_RE, "")
    return F.regexp_replace(t, "^-+|-+$", "")


def page_range(start, end, fallback=None) -> Column:
    """``start-end`` of the non-blank cleaned ends, else the cleaned fallback; empty gives null."""
    s = blank_to_null(clean_page(start))
    e = blank_to_null(clean_page(end))
    joined = F.concat_ws("-", s, e)
    out = blank_to_null(joined)
    if fallback is not None:
        out = F.coalesce(out, blank_to_null(clean_page(fallback)))
    return out


# --------------------------------------------------------------- numbers

INT_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(c) -> Column:
    """Whole number from trimmed text after dropping a trailing ``.0``; null otherwise."""
    t = F.regexp_replace(trim_ws(_c(c).cast("string")), r"\.0$", "")
    return F.when(t.rlike(INT_RE), t.try_cast("bigint"))


def int_parse_failed(c) -> Column:
    """True when the value is non-blank but does not parse as a whole number."""
    return (~is_blank(c)) & parse_int(c).isNull()


def parse_decimal(c) -> Column:
    """Double from trimmed plain decimal text (sign, digits, fraction, exponent); else null."""
    t = trim_ws(_c(c))
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def parse_flag(c) -> Column:
    """Lenient boolean: trimmed ``true``/``1`` true, ``false``/``0`` false (any case), else null."""
    t = F.lower(trim_ws(_c(c).cast("string")))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def is_true_flag(c) -> Column:
    """True only for a lenient-true flag; null and anything else are false."""
    return F.coalesce(parse_flag(c), F.lit(False))


# ------------------------------------------------------------- formatting

def zero_pad(c, width: int) -> Column:
    """Left-pad with zeros to ``width`` without truncating; null and ``""`` give ``""``."""
    t = F.coalesce(_c(c).cast("string"), F.lit(""))
    return F.when(t == "", F.lit("")).otherwise(
        F.lpad(t, F.greatest(F.length(t), F.lit(width)), "0"))


def text_prefix(c, n: int) -> Column:
    """First ``n`` characters of the trimmed text; blank gives null."""
    t = F.nullif(trim_ws(_c(c)), F.lit(""))
    return F.substring(t, 1, n)


def date_part_text(c) -> Column:
    """A partial-date part before padding: trimmed; ``<NA>`` blank; ``.0`` fractions dropped."""
    t = F.regexp_replace(clean_text(c), r"^<NA>$", "")
    return F.regexp_replace(t, r"\.0+$", "")


def pad_part(text: Column, width: int) -> Column:
    """A part's text padded to ``width``; blank counts as zero. Pass a column reference."""
    t = F.when(text == "", F.lit("0")).otherwise(text)
    return F.lpad(t, F.greatest(F.length(t), F.lit(width)), "0")


def date_part(c, width: int) -> Column:
    """A partial-date part: trimmed; blank, null or ``<NA>`` is zero; ``.0`` fractions dropped; padded."""
    return pad_part(date_part_text(c), width)


def _is_zero_part(p: Column) -> Column:
    return p.rlike("^0+$")


def _none_zero(parts) -> Column:
    return ~(_is_zero_part(parts[0]) | _is_zero_part(parts[1]) | _is_zero_part(parts[2]))


def completed_from_parts(cy, cm, cd, ry, rm, rd, year) -> Column:
    """Completed Y-M-D if no part is zero, else revised, else ``year-00-00``, else ``0000-00-00``.

    Takes padded parts (column references).
    """
    c, r = [cy, cm, cd], [ry, rm, rd]
    return (F.when(_none_zero(c), F.concat_ws("-", *c))
            .when(_none_zero(r), F.concat_ws("-", *r))
            .when(~_is_zero_part(year), F.concat(year, F.lit("-00-00")))
            .otherwise(F.lit("0000-00-00")))


def completed_date(cy, cm, cd, ry, rm, rd, year) -> Column:
    """``completed_from_parts`` over raw part texts."""
    widths = [4, 2, 2, 4, 2, 2, 4]
    return completed_from_parts(*[date_part(c, w) for c, w in zip((cy, cm, cd, ry, rm, rd, year), widths)])


def sort_key(issn, completed: Column, pmid: Column) -> Column:
    """``ISSN:completed:pmid`` with ``unknown`` for a blank ISSN and the PMID padded to 8."""
    i = clean_text(issn)
    i = F.when(i == "", F.lit("unknown")).otherwise(i)
    p = F.coalesce(pmid.cast("string"), F.lit(""))
    p = F.when(p == "", F.lit("00000000")).otherwise(F.lpad(p, F.greatest(F.length(p), F.lit(8)), "0"))
    return F.concat_ws(":", i, completed, p)


def replace_all(c, pairs: Iterable[tuple[str, str]]) -> Column:
    """Ordered literal substring replacements."""
    out = _c(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
