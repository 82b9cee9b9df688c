"""Spark SQL text for the column rules that jobs apply in bulk.

A stage written as SQL expression text goes to the JVM in one
``selectExpr`` call and is parsed there, where the same expressions built
node by node from Python cost one call per node. The rules are the same as
those of the Column helpers in this package.
"""

from __future__ import annotations

from .labels import CANONICAL_LABELS, KNOWN_PREFIXES_RE, NO_LABEL_RE, sql_literal
from .text import WHITE_SPACE

# The white-space set of ``text.trim_ws`` as a Spark SQL literal.
WS_LITERAL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trim_ws(x: str) -> str:
    return f"btrim({x}, {WS_LITERAL})"


def blank(x: str) -> str:
    """Null or only white space."""
    return f"coalesce({trim_ws(f'CAST({x} AS STRING)')} = '', true)"


def clean_text(x: str) -> str:
    """Null gives ''; control characters deleted; ends trimmed."""
    return trim_ws(f"regexp_replace(coalesce(CAST({x} AS STRING), ''), '\\\\p{{C}}', '')")


def normalize_key(x: str) -> str:
    """Lower-cased cleaned key; ``n/a`` and ``na`` count as blank ('')."""
    low = f"lower({clean_text(x)})"
    return f"CASE WHEN {low} IN ('n/a', 'na') THEN '' ELSE {low} END"


def hierarchy_tokens(x: str) -> str:
    """Path split on '.', ':' or '>', tokens trimmed, blanks dropped."""
    return (f"filter(transform(split(coalesce({x}, ''), '[.:>]'), tok -> {trim_ws('tok')}), "
            f"tok -> tok <> '')")


def literal_map(mapping: dict) -> str:
    return "map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items()) + ")"


def struct_map(mapping: dict, fields) -> str:
    def struct(values):
        return "named_struct(" + ", ".join(f"'{f}', {sql_literal(v)}"
                                           for f, v in zip(fields, values)) + ")"
    return "map(" + ", ".join(f"{sql_literal(k)}, {struct(v)}" for k, v in mapping.items()) + ")"


def format_label(x: str) -> str:
    """Canonical class label of the SQL expression ``x``."""
    m = literal_map({label.lower(): label for label in CANONICAL_LABELS})
    t = f"regexp_replace({trim_ws(f'CAST({x} AS STRING)')}, {regex(KNOWN_PREFIXES_RE)}, '')"
    t = f"nullif(regexp_replace({t}, {regex(NO_LABEL_RE)}, ''), '')"
    return f"coalesce(try_element_at({m}, lower({t})), {t})"


def prediction(l1: str, l2: str, l3: str, rule_id: str, evidence: str, confidence: str,
               when: str) -> str:
    """A rule's result as ``named_struct(L1, L2, L3, rule_id, evidence, confidence)`` or null."""
    return (f"CASE WHEN {when} THEN named_struct('L1', {l1}, 'L2', {l2}, 'L3', {l3}, "
            f"'rule_id', '{rule_id}', 'evidence', '{evidence}', 'confidence', '{confidence}') END")


def with_sql(df, exprs: dict):
    """Add or replace columns given as Spark SQL text, in one ``selectExpr`` call.

    Names match case-insensitively, as Spark resolves them.
    """
    new = {n.lower() for n in exprs}
    keep = [ident(c) for c in df.columns if c.lower() not in new]
    return df.selectExpr(*keep, *[f"{e} AS {ident(n)}" for n, e in exprs.items()])


def regex(pattern: str) -> str:
    """A regular expression as a Spark SQL string literal."""
    return sql_literal(pattern)


def clean_or_null(x: str) -> str:
    return f"nullif({clean_text(x)}, '')"


def normalize_token(x: str) -> str:
    """Clean, collapse inner white space to one space, lower-case; empty gives null."""
    from .text import INNER_WS_RE
    return f"nullif(lower(regexp_replace({clean_text(x)}, {regex(INNER_WS_RE)}, ' ')), '')"


def digits_key(x: str) -> str:
    """A trailing '.0' dropped, then every non-ASCII-digit removed; null when nothing is left."""
    return (f"nullif(regexp_replace(regexp_replace({x}, {regex(r'\.0\z')}, ''), '[^0-9]', ''), '')")


def parse_int(x: str) -> str:
    """Whole number from trimmed text after dropping a trailing '.0'; null otherwise."""
    from .text import INT_RE
    t = f"regexp_replace({trim_ws(f'CAST({x} AS STRING)')}, {regex(r'\.0$')}, '')"
    return f"CASE WHEN {t} RLIKE {regex(INT_RE)} THEN try_cast({t} AS BIGINT) END"


def doi_candidate(x: str) -> str:
    """The DOI spelling reduced to its canonical form, before the validity check."""
    from .text import DOI_EDGE_CHARS, DOI_PREFIXES, _regex_quote
    prefix_re = "^(?:" + "|".join(_regex_quote(p) for p in DOI_PREFIXES) + ")"
    edge = "[" + "".join("\\" + ch for ch in DOI_EDGE_CHARS) + "]"
    t = f"regexp_replace(lower({clean_text(x)}), {regex(prefix_re)}, '')"
    t = f"regexp_replace({t}, {regex(f'^{edge}+|{edge}+$')}, '')"
    return f"replace(replace({t}, ' ', ''), '%2f', '/')"


def doi_if_valid(c: str) -> str:
    return (f"CASE WHEN startswith({c}, '10.') AND contains({c}, '/') "
            f"AND length({c}) BETWEEN 5 AND 300 THEN {c} END")


def page_clean(x: str) -> str:
    from .text import ALL_WS_RE
    t = f"translate(regexp_replace(coalesce({x}, ''), {regex(r'\p{C}')}, ''), '–—', '--')"
    t = f"regexp_replace({t}, {regex(ALL_WS_RE)}, '')"
    return f"nullif(regexp_replace({t}, '^-+|-+$', ''), '')"


def page_range(start: str, end: str, fallback: str) -> str:
    return (f"coalesce(nullif(concat_ws('-', {page_clean(start)}, {page_clean(end)}), ''), "
            f"{page_clean(fallback)})")


def date_part_text(x: str) -> str:
    t = f"regexp_replace({clean_text(x)}, '^<NA>$', '')"
    return f"regexp_replace({t}, {regex(r'\.0+$')}, '')"


def pad_part(c: str, width: int) -> str:
    t = f"(CASE WHEN {c} = '' THEN '0' ELSE {c} END)"
    return f"lpad({t}, greatest(length({t}), {width}), '0')"


def completed_from_parts(cy, cm, cd, ry, rm, rd, year) -> str:
    def none_zero(parts):
        return "NOT (" + " OR ".join(f"{p} RLIKE '^0+$'" for p in parts) + ")"
    return (f"CASE WHEN {none_zero([cy, cm, cd])} THEN concat_ws('-', {cy}, {cm}, {cd}) "
            f"WHEN {none_zero([ry, rm, rd])} THEN concat_ws('-', {ry}, {rm}, {rd}) "
            f"WHEN NOT ({year} RLIKE '^0+$') THEN concat({year}, '-00-00') "
            f"ELSE '0000-00-00' END")


def clean_pipe(x: str, aliases=None, drop=(), sort: bool = False) -> str:
    """Pipe-list cleaning, joined with '|'; nothing left gives ''."""
    from .lists import _prepare_aliases, _prepare_drops
    toks = (f"filter(transform(split({clean_text(x)}, '[|]'), tok -> {normalize_token('tok')}), "
            f"tok -> tok IS NOT NULL)")
    amap = _prepare_aliases(aliases)
    if amap:
        m = literal_map(amap)
        toks = (f"filter(transform({toks}, tok -> CASE WHEN map_contains_key({m}, tok) "
                f"THEN element_at({m}, tok) ELSE tok END), tok -> tok IS NOT NULL)")
    drops = _prepare_drops(drop)
    if drops:
        toks = f"filter({toks}, tok -> NOT array_contains(array({', '.join(sql_literal(d) for d in drops)}), tok))"
    toks = f"array_distinct({toks})"
    if sort:
        toks = f"array_sort({toks})"
    return f"array_join({toks}, '|')"
