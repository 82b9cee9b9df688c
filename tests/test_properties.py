"""Column helpers against plain-Python versions of the same rules, on random messy text.

Each example is a batch of strings evaluated in one Spark job.
"""

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chemtidy.functions import lists, text

# Characters that exercise the rules: white space of several kinds, controls,
# separators, brackets, dashes, letters in both cases and digits.
ALPHABET = list(" \t\n\r\x0b\x1c  　\x07|[]:.;,)>'\"-–—%2fABcdxyz019/")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=20,
                 max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

WS = "".join(ch for ch in map(chr, range(0x3100)) if ch.isspace()) + "\x1c\x1d\x1e\x1f"


def py_clean(v):
    if v is None:
        return ""
    v = "".join(ch for ch in v if unicodedata.category(ch)[0] != "C")
    return v.strip(WS)


def py_token(v):
    t = " ".join(py_clean(v).split()).lower()
    return t or None


def py_clean_pipe(v, sort):
    toks = [py_token(t) for t in py_clean(v).split("|")]
    out = list(dict.fromkeys(t for t in toks if t))
    return "|".join(sorted(out) if sort else out)


def py_doi(v):
    t = py_clean(v).lower()
    for p in text.DOI_PREFIXES:
        if t.startswith(p):
            t = t[len(p):]
            break
    t = t.strip(text.DOI_EDGE_CHARS).replace(" ", "").replace("%2f", "/")
    return t if t.startswith("10.") and "/" in t and 5 <= len(t) <= 300 else None


def py_page(start, end, fallback):
    def clean(v):
        v = "".join(ch for ch in (v or "") if unicodedata.category(ch)[0] != "C")
        v = v.replace("–", "-").replace("—", "-")
        v = "".join(ch for ch in v if ch not in WS)
        return v.strip("-")
    joined = "-".join(x for x in (clean(start), clean(end)) if x)
    return joined or clean(fallback) or None


def py_int(v):
    t = re.sub(r"\.0$", "", py_clean(v))
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and abs(int(t)) < 2 ** 63 else None


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[e(F.col("v")).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


@SETTINGS
@given(values=TEXTS)
def test_clean_and_tokens(spark, values):
    rows = _eval(spark, values, text.clean_text, text.normalize_token, text.trim_ws)
    for v, r in zip(values, rows):
        assert r.c0 == py_clean(v)
        assert r.c1 == py_token(v)
        assert r.c2 == (None if v is None else v.strip(WS))


@SETTINGS
@given(values=TEXTS)
def test_clean_pipe(spark, values):
    rows = _eval(spark, values, lambda c: lists.clean_pipe(c, sort=False),
                 lambda c: lists.normalize_pipe(c, sort=True))
    for v, r in zip(values, rows):
        assert r.c0 == py_clean_pipe(v, False)
        assert r.c1 == (py_clean_pipe(v, True) or None)


@SETTINGS
@given(values=TEXTS)
def test_doi_and_idempotence(spark, values):
    rows = _eval(spark, values, text.normalize_doi,
                 lambda c: text.normalize_doi(text.normalize_doi(c)))
    for v, r in zip(values, rows):
        assert r.c0 == py_doi(v)
        assert r.c1 == r.c0


@SETTINGS
@given(values=TEXTS)
def test_integers(spark, values):
    rows = _eval(spark, values, text.parse_int)
    for v, r in zip(values, rows):
        assert r.c0 == py_int(v)


@SETTINGS
@given(triples=st.lists(st.tuples(*[st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))] * 3),
                        min_size=20, max_size=40))
def test_page_range(spark, triples):
    df = spark.createDataFrame(triples, "s string, e string, f string")
    got = df.select(text.page_range(F.col("s"), F.col("e"), F.col("f")).alias("p")).collect()
    for t, r in zip(triples, got):
        assert r.p == py_page(*t)
