"""Pipe lists: multi-valued fields stored as ``|``-delimited text.

Inside a job a pipe list is an ``array<string>``; it is joined back to text
only on output.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

from .labels import literal_array, literal_map
from .text import _c, clean_text, normalize_token, trim_ws

PIPE_RE = r"\|"


def split_pipe(c, strip_brackets: bool = True) -> Column:
    """Trimmed, non-blank tokens; one enclosing ``[...]`` removed first. Null gives ``[]``."""
    t = trim_ws(F.coalesce(_c(c), F.lit("")))
    if strip_brackets:
        enclosed = t.startswith("[") & t.endswith("]") & (F.length(t) >= 2)
        t = F.when(enclosed, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)
    parts = F.transform(F.split(t, PIPE_RE), lambda x: trim_ws(x))
    return F.filter(parts, lambda x: x != "")


def first_token(c, strip_brackets: bool = True) -> Column:
    return F.get(split_pipe(c, strip_brackets), 0)


def _prepare_aliases(aliases: Optional[Mapping[str, Optional[str]]]) -> dict:
    """Normalise alias keys and values like tokens (lower-case, single spaces)."""
    out = {}
    for k, v in (aliases or {}).items():
        key = " ".join(k.split()).lower()
        out[key] = None if v is None else " ".join(v.split()).lower()
    return out


def _prepare_drops(drop: Optional[Iterable[str]]) -> list:
    return sorted({" ".join(d.split()).lower() for d in (drop or []) if d.strip()})


def clean_tokens(c, aliases: Optional[Mapping[str, Optional[str]]] = None,
                 drop: Optional[Iterable[str]] = None, sort: bool = False) -> Column:
    """Array form of ``clean_pipe``: normalised, aliased, filtered, de-duplicated tokens."""
    toks = F.transform(F.split(clean_text(c), PIPE_RE), lambda t: normalize_token(t))
    toks = F.filter(toks, lambda t: t.isNotNull())
    amap = _prepare_aliases(aliases)
    if amap:
        m = literal_map(amap)
        toks = F.transform(toks, lambda t: F.when(F.map_contains_key(m, t), F.element_at(m, t))
                           .otherwise(t))
        toks = F.filter(toks, lambda t: t.isNotNull())
    drops = _prepare_drops(drop)
    if drops:
        d = literal_array(drops)
        toks = F.filter(toks, lambda t: ~F.array_contains(d, t))
    toks = F.array_distinct(toks)
    if sort:
        toks = F.array_sort(toks)
    return toks


def clean_pipe(c, aliases=None, drop=None, sort: bool = True) -> Column:
    """Normalise a pipe list; nothing left gives ``""``.

    Per token: controls removed, trimmed, inner white space collapsed,
    lower-cased; blanks drop; an alias applies once (a null alias deletes);
    listed tokens drop; repeats drop keeping first order; optional sort by
    code point; joined with ``|``.
    """
    return F.array_join(clean_tokens(c, aliases, drop, sort), "|")


def normalize_pipe(c, aliases=None, drop=None, sort: bool = True) -> Column:
    """As ``clean_pipe`` but nothing left gives null."""
    return F.nullif(clean_pipe(c, aliases, drop, sort), F.lit(""))


def merge_token_lists(*arrays: Column) -> Column:
    """Concatenate token arrays and drop repeats, keeping first order and case."""
    return F.array_distinct(F.concat(*[F.coalesce(a, F.array().cast("array<string>"))
                                       for a in arrays]))


def hierarchy_tokens(c) -> Column:
    """Split a class path on ``.``, ``:`` or ``>``; tokens trimmed, blanks dropped."""
    parts = F.transform(F.split(F.coalesce(_c(c), F.lit("")), r"[.:>]"), lambda x: trim_ws(x))
    return F.filter(parts, lambda x: x != "")


def code_majors(tokens: Column) -> Column:
    """Distinct first segments (text before the first ``.``) of dotted codes."""
    majors = F.transform(tokens, lambda t: F.substring_index(t, ".", 1))
    return F.array_distinct(F.filter(majors, lambda m: m != ""))
