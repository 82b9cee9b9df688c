"""Schema conformance: tolerant selects, renames, lenient casts and output contracts.

All of these work from ``df.columns`` while building the plan; none starts a job.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_flag, trim_ws


def q(name: str) -> str:
    """Back-quote a column name (names may contain dots)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


# Type names accepted in specs, mapped to Spark SQL types.
TYPE_ALIASES = {
    "string": "string", "text": "string", "str": "string",
    "int": "bigint", "int64": "bigint", "long": "bigint", "bigint": "bigint",
    "float": "double", "double": "double", "number": "double",
    "bool": "boolean", "boolean": "boolean", "logical": "boolean",
}


def spark_type(name: str) -> str:
    return TYPE_ALIASES.get(name.lower(), name)


def lenient_cast_column(c: Column, type_name: str) -> Column:
    """Cast that gives null instead of failing.

    Integers accept whole numbers written as decimals (``5.0``) and reject
    fractions; decimals are digits with an optional point and exponent; booleans accept true/false/1/0 in any case and nothing else.
    """
    t = spark_type(type_name)
    if t in ("bigint", "int", "smallint", "tinyint"):
        text, number = trim_ws(c.cast("string")), c.try_cast("double")
        whole = F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_extract(text, r"^[^.]*", 0).try_cast(t))
        # Large floating-point numbers would be written with an exponent.
        return F.when(F.typeof(c).isin("double", "float"), F.when(number % 1 == 0, number.try_cast(t))).otherwise(whole)
    if t == "boolean":
        return parse_flag(c)
    if t == "double":
        text = trim_ws(c.cast("string"))
        return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    if t == "string":
        return c.cast("string")
    return c.try_cast(t)


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns that exist; others are left alone."""
    present = {n: t for n, t in types.items() if n in df.columns}
    if not present:
        return df
    return df.withColumns({n: lenient_cast_column(col(n), t) for n, t in present.items()})


def ensure_columns(df: DataFrame, columns: Iterable[str],
                   types: Optional[Mapping[str, str]] = None, default=None) -> DataFrame:
    """Add absent columns as typed constants (null by default, string type by default)."""
    types = types or {}
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(default).cast(spark_type(types.get(c, "string")))
                           for c in dict.fromkeys(missing)})


def select_existing(df: DataFrame, columns: Sequence[str], keep_input_if_none=False) -> DataFrame:
    """Keep the listed columns that exist, once each, in the listed order."""
    keep = [c for c in dict.fromkeys(columns) if c in df.columns]
    if not keep and keep_input_if_none:
        return df
    return df.select(*[col(c) for c in keep])


def drop_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def rename_existing(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist, in one projection."""
    if not any(old in df.columns for old in pairs):
        return df
    return df.select(*[col(c).alias(pairs.get(c, c)) for c in df.columns])


def copy_if_absent(df: DataFrame, target: str, alias_of: str) -> DataFrame:
    """Copy ``alias_of`` into ``target`` when the canonical column is absent."""
    if target in df.columns or alias_of not in df.columns:
        return df
    return df.withColumn(target, col(alias_of))


def first_existing(df: DataFrame, candidates: Sequence[str]) -> Optional[str]:
    """The first candidate name present in the schema (chosen by schema, not per row)."""
    for c in candidates:
        if c in df.columns:
            return c
    return None


@dataclass(frozen=True)
class OutputContract:
    """The published shape of a curated table.

    ``renames`` map input names to output names (applied only when the output
    name is absent); ``types`` give Spark or alias type names; ``order`` is the
    published column order. ``missing`` is ``"null"`` to add absent columns as
    typed nulls or ``"error"`` to refuse them.
    """

    order: Sequence[str]
    types: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    missing: str = "null"

    def required(self) -> list:
        return list(self.order)


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str], context: str = ""):
        self.missing = list(missing)
        where = f" in {context}" if context else ""
        super().__init__(f"missing required columns{where}: {', '.join(self.missing)}")


def missing_for_contract(columns: Sequence[str], contract: OutputContract) -> list:
    """Required output columns that neither exist nor can be renamed into place."""
    have = set(columns)
    sources = {}
    for src, dst in contract.renames.items():
        sources.setdefault(dst, []).append(src)
    return [c for c in contract.order
            if c not in have and not any(s in have for s in sources.get(c, []))]


def conform(df: DataFrame, contract: OutputContract) -> DataFrame:
    """Rename, add missing, cast and order columns in one projection."""
    missing = missing_for_contract(df.columns, contract)
    if missing and contract.missing == "error":
        raise MissingColumnsError(missing, "output contract")
    by_target = {}
    for src, dst in contract.renames.items():
        if src in df.columns:
            by_target.setdefault(dst, src)
    out = []
    for name in contract.order:
        if name in df.columns:
            source = col(name)
        elif name in by_target:
            source = col(by_target[name])
        else:
            source = F.lit(None)
        t = contract.types.get(name)
        if t is None:
            c = source.cast("string") if name not in df.columns and name not in by_target else source
        else:
            c = lenient_cast_column(source, t)
        out.append(c.alias(name))
    return df.select(*out)


def assert_columns(df: DataFrame, expected: Iterable[str], context: str = "") -> None:
    """Raise naming every expected column the frame lacks."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, context)
