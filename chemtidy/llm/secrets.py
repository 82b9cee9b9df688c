"""Credentials left in texts: fixed patterns, and values by a credential's name that are hard to guess.

What a value costs to guess decides whether it is a secret or only a word, as in
``password: required``. The cheapest way to put it together from common words, dates,
repeats, keyboard walks and characters tried one by one is found by dynamic
programming. Which words are common is counted in the corpus itself.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtidy.llm import blocks
from chemtidy.llm.tables import saved
from chemtidy.sources.tables import read_table

# Each kind with the group that must have the least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Texts without any of these hold no match of the pattern.
_SIGNS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ("",)}

_NEARBY = re.compile(r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_\x20-]?key)["']?"""
                     r"""(?:\x20*(?:=>|:=|[:=])\x20*|\x20is\x20+)["']?([^\s"'`<>(){}\[\],;]{6,})""", re.I | re.A)
_NEARBY_SIGNS = ("pass", "pwd", "secret", "token", "credential", "key")

LONGEST = 64  # characters of one segment
_KEYS = ("`1234567890-=", "\tqwertyuiop[]\\", "\tasdfghjkl;'", "\tzxcvbnm,./")
_SHIFTED = ("~!@#$%^&*()_+", "\tQWERTYUIOP{}|", '\tASDFGHJKL:"', "\tZXCVBNM<>?")
_PLACE = {key: (row, column) for keys in (_KEYS, _SHIFTED) for row, line in enumerate(keys) for column, key in enumerate(line) if key != "\t"}
_LEET = str.maketrans("013457@$!", "oleastasi")
_DATE = re.compile(r"(?:(?:19|20)\d\d|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\1(?:19|20)?\d\d|(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\2(?:0?[1-9]|[12]\d|3[01]))")


def _single(letter: str) -> float:
    return math.log10(10 if letter.isdigit() else 26 if letter.isascii() and letter.isalpha() else 33 if letter.isascii() else 1000)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The way from one key to a neighbouring one, or to the next letter of the alphabet."""
    if a in _PLACE and b in _PLACE:
        way = _PLACE[b][0] - _PLACE[a][0], _PLACE[b][1] - _PLACE[a][1]
        if max(map(abs, way)) <= 1:
            return way
    return (9, ord(b) - ord(a)) if a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1 else None


def guess_cost(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """The power of ten of guesses that the cheapest segmentation of ``value`` needs.

    ``ranks`` has common lower-case words, the most common one at 1. Stops as soon as no
    segmentation can stay below ``enough``, so long random values cost no more
    than short ones.
    """
    cost = [0.0] + [math.inf] * len(value)
    tried = [math.inf] * (len(value) + 1)  # where the last segment is tried character by character
    lower, new = value.lower(), math.log10(2)
    plain = lower.translate(_LEET)
    if len(lower) != len(value):
        lower = plain = value
    walk: tuple[int, int] | None
    for i, letter in enumerate(value):
        tried[i + 1] = min(tried[i], cost[i] + new) + _single(letter)
        cost[i + 1] = min(cost[i + 1], tried[i + 1])
        base = cost[i] + new

        def reach(end: int, price: float, base: float = base) -> None:
            cost[end] = min(cost[end], base + price)

        for end in range(i + 3, min(i + 24, len(value)) + 1):
            rank = ranks.get(lower[i:end])
            if rank:
                reach(end, math.log10(rank + 1) + new * (not value[i:end].islower()))
            elif plain[i:end] != lower[i:end] and plain[i:end] in ranks:
                reach(end, math.log10(ranks[plain[i:end]] + 1) + 2 * new)
        if letter.isdigit():
            for end in range(i + 4, min(i + 10, len(value)) + 1):
                if _DATE.fullmatch(value, i, end):
                    reach(end, math.log10(200 if end == i + 4 else 200 * 365))
        for unit in range(1, 9):
            end = i + unit
            while end < min(i + LONGEST, len(value)) and value[end] == value[end - unit]:
                end += 1
            times = (end - i) // unit
            if times > 1:
                price = sum(map(_single, value[i:i + unit]))
                for k in range(2, times + 1):
                    reach(i + k * unit, price + math.log10(k))
        walk, turns = None, 0
        for end in range(i + 1, min(i + LONGEST, len(value))):
            way = _step(value[end - 1], value[end])
            if way is None or way == (0, 0):
                break
            turns, walk = turns + (way != walk), way
            if end >= i + 2:
                reach(end + 1, math.log10(94 * (end + 1 - i)) + turns * math.log10(8))
        if min(cost[max(0, i + 2 - LONGEST):i + 2]) >= enough:
            return enough
    return cost[-1]


def common_words(docs: DataFrame, most: int = 30_000) -> dict[str, int]:
    """The ``most`` frequent words of 3 to 24 letters in all texts, with their ranks."""
    letters = np.zeros(256, bool)
    letters[97:123] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text"), 2 * blocks.BLOCK_BYTES):
                data = blocks.LOWER[block.data]
                starts, ends = blocks.ranges(letters[data], block.offsets)
                fit = (ends - starts >= 3) & (ends - starts <= 24)
                starts, ends = starts[fit], ends[fit]
                _, first, times = np.unique(blocks.hashes(data, starts, ends), return_index=True, return_counts=True)
                words = [data[a:b].tobytes().decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times)], ["word", "n"])

    found = saved(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # How many words are how frequent, in steps of a tenth, tells which ones to sort.
    step = F.floor(F.log("n") * 10)
    least, held = 0, 0
    for row in found.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # some hundred at most
        least, held = row["step"], held + row["count"]
        if held >= most:
            break
    found = found.where(step >= least)
    return {r["word"]: i for i, r in enumerate(found.orderBy(F.desc("n"), "word").limit(most).collect(), 1)}


def secret_spans(text: str, ranks: dict[str, int], enough: float) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, kind) of all secrets of a text, sorted.

    A value by a credential's name that needs 10 to the power of ``enough`` guesses
    is of the kind ``guess``, unless a pattern has found it already.
    """
    lower, found = text.lower(), []
    for number, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if any(sign in lower for sign in _SIGNS[kind]):
            found += [(m.start(), number, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    if any(sign in lower for sign in _NEARBY_SIGNS):
        for m in _NEARBY.finditer(text):
            value = m[1].rstrip(".:!?")
            start, end = m.start(1), m.start(1) + len(value)
            if "://" not in value and not any(a <= start and end <= b for a, _, b, _ in found) and guess_cost(value, ranks, enough) >= enough:
                found.append((start, len(PATTERNS), end, "guess"))
    return sorted(found)


def scanned(docs: DataFrame, ranks: dict[str, int], enough: float = 10) -> DataFrame:
    """``doc_id``, the number of secrets of each pattern and the places of all, for each row's whole text.

    ``spans`` lists ``kind:start:end`` in code points, end excluded, by start; ``base_sha256`` is
    the hash of such a list with the patterns' own finds only. Null and empty texts
    have none. Rows that repeat a ``doc_id`` are scanned each by itself.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                found = secret_spans(text.as_py() or "", ranks, enough)
                said = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
                base = ",".join(x for x in said if not x.startswith("guess"))
                out.append((*(sum(k == kind for *_, k in found) for kind in PATTERNS), hashlib.sha256(base.encode()).hexdigest(), ",".join(said)))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[j] for x in out], t) for j, t in enumerate(kinds))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    docs = read_table(spark, root, "documents")
    return scanned(docs, common_words(docs))
