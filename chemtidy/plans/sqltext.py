"""SQL (DuckDB dialect) spellings of the library's text rules, for the reference statements.

They restate the column helpers of ``chemtidy.functions`` in plain SQL so that
the reference statements of each job read the same rules.
"""

# Unicode white space, plus the four ASCII separators that also count as white space.
WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    """Null gives ''; Unicode control characters deleted; ends trimmed."""
    return trim_ws(f"regexp_replace(coalesce({x}, ''), '\\p{{C}}', '', 'g')")


def clean_or_null(x: str) -> str:
    return f"nullif({clean(x)}, '')"


def digits_key(x: str) -> str:
    """A trailing '.0' dropped, non-ASCII-digits removed; null when nothing is left."""
    return f"nullif(regexp_replace(regexp_replace({x}, '\\.0$', ''), '[^0-9]', '', 'g'), '')"


def pad(x: str, width: int) -> str:
    """Left-pad with zeros to ``width`` without truncating."""
    return f"(CASE WHEN length({x}) >= {width} THEN {x} ELSE lpad({x}, {width}, '0') END)"


def ordered_distinct(lst: str) -> str:
    """Drop repeated list elements keeping the first position."""
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


def split_pipe(x: str) -> str:
    """Trimmed, non-blank '|' tokens (no bracket handling)."""
    return (f"list_filter(list_transform(string_split({trim_ws(f'coalesce({x}, {chr(39)}{chr(39)})')}, '|'), "
            f"lambda t: {trim_ws('t')}), lambda t: t <> '')")


def normalize_token(x: str) -> str:
    """Clean, collapse inner white space to one space, lower-case; empty gives null."""
    return f"nullif(lower(regexp_replace({clean(x)}, '{WS}+', ' ', 'g')), '')"


def clean_pipe(x: str, aliases: dict | None = None, drop=(), sort: bool = False) -> str:
    """Pipe-list cleaning as a list expression (before joining with '|')."""
    toks = (f"list_filter(list_transform(string_split({clean(x)}, '|'), "
            f"lambda t: {normalize_token('t')}), lambda t: t IS NOT NULL)")
    if aliases:
        keys = {" ".join(k.split()).lower(): (None if v is None else " ".join(v.split()).lower())
                for k, v in aliases.items()}
        case = " ".join(f"WHEN t = {_q(k)} THEN {_q(v)}" for k, v in keys.items())
        toks = f"list_filter(list_transform({toks}, lambda t: CASE {case} ELSE t END), lambda t: t IS NOT NULL)"
    drops = sorted({" ".join(d.split()).lower() for d in drop if d.strip()})
    if drops:
        toks = f"list_filter({toks}, lambda t: t NOT IN ({', '.join(_q(d) for d in drops)}))"
    toks = ordered_distinct(toks)
    if sort:
        toks = f"list_sort({toks})"
    return toks


def _q(v) -> str:
    if v is None:
        return "NULL"
    return "'" + str(v).replace("'", "''") + "'"


def label_case(x: str) -> str:
    """Canonical class label of ``x`` (text), as in the label helper."""
    from ..functions.labels import CANONICAL_LABELS
    t = trim_ws(f"coalesce(CAST({x} AS VARCHAR), '')")
    canon = " ".join(f"WHEN {_q(label.lower())} THEN {_q(label)}" for label in CANONICAL_LABELS)
    known = ", ".join(_q(label.lower()) for label in CANONICAL_LABELS)
    prefix = trim_ws(f"split_part({t}, ':', 1)")
    suffix = trim_ws(f"CASE WHEN strpos({t}, ':') > 0 THEN substr({t}, strpos({t}, ':') + 1) ELSE '' END")
    return (f"(CASE WHEN {t} = '' THEN NULL WHEN lower({t}) IN ('n/a', 'na') THEN NULL "
            f"WHEN lower({t}) IN ({known}) THEN (CASE lower({t}) {canon} END) "
            f"WHEN strpos({t}, ':') > 0 AND {suffix} <> '' AND lower({prefix}) IN ({known}) "
            f"THEN coalesce((CASE lower({suffix}) {canon} END), {suffix}) "
            f"ELSE {t} END)")
