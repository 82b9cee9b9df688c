"""Phrases and importance resampling against plain versions on small tables. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chemtidy.llm import phrases, radix, resampling

SCHEMA = "doc_id long, text string, lang string, rank long, n long"
SYLLABLES = ["ka", "Lo", "mi", "re", "tu", "é", "x\x00y", "9"]


def made_texts(count, seed):
    draw = random.Random(seed)
    for _ in range(count):
        yield "".join(draw.choice(SYLLABLES) * draw.choice((1, 1, 2)) + draw.choice((" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b")) for _ in range(draw.randint(0, 90)))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], 1, 1) for i, t in enumerate(made_texts(200, 1))]
    rows += [(300, None, "en", 1, 1), (301, "", "en", 1, 1), (302, " \t\n.", "", 1, 1), (303, "lo " * 30_000, "en", 1, 1), (304, "w" * 5000 + " mi", "en", 1, 1), (5, rows[5][1], "fr", 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_phrases(rows, support, cover, best):
    count, total = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in r.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if a >= support and " " in p}
        held = []
        for p, a in found.items():
            if any(len(q) > len(p) and f" {p} " in f" {q} " and 100 * b >= cover * a for q, b in found.items()):
                continue
            w = p.split(" ")
            cuts = [(2_000_000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            held.append((-score, -a, p.encode(), p, f[" ".join(w[:k])], f[" ".join(w[k:])]))
        out += [(lang, i, p, -a, left, right, total[lang], -s) for i, (s, a, _, p, left, right) in enumerate(sorted(held)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards, bits", [(3, 1 << 20), (1, 1 << 20), (7, 1 << 15)])
def test_phrases_against_plain_counts(docs, shards, bits):
    found = phrases.collocations(docs, support=8, best=60, shards=shards, filter_bits=bits)
    want = plain_phrases(docs.collect(), 8, 80, 60)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == want


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA), filter_bits=1 << 15).count() == 0


def plain_draw(rows, target, percent, least, longest, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    own = [(r.doc_id, *features(r.text)) for r in rows]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for x in target for b in features(x.text)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    out = []
    for doc, words, f in own:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    fit = sorted((x for x in out if x[4] >= least), key=lambda x: (-x[3], x[0]))
    rank = {id(x): i for i, x in enumerate(fit[:len(fit) * percent // 100], 1)}
    return sorted((*x[:4], rank.get(id(x), 0)) for x in out)


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 55), (1, 0), (1, 100)])
def test_resampling_against_plain_scores(spark, docs, longest, percent):
    target = spark.createDataFrame([(i, t) for i, t in enumerate(made_texts(9, 2))] + [(9, None)], "item_id long, text string")
    found = resampling.resampled(docs, target, percent, longest=longest, buckets=500)
    assert sorted((*r[:4], r["rank"] or 0) for r in found.collect()) == plain_draw(docs.collect(), target.collect(), percent, 20, longest, 500)


def test_resampling_without_rows_or_ids(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(none, none).count() == 0
    lost = spark.createDataFrame([(None, "mi " * 30, "en", 1, 1)], SCHEMA)
    assert [(r.score, r["rank"]) for r in resampling.resampled(lost, docs, 100).collect()] == [(None, None)]


def test_crc32_of_short_and_long_ranges():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    starts = np.array([0, 3, 3, 100, 200, 900, 964])
    ends = np.array([1, 3, 9, 163, 264, 965, 5000])
    assert resampling.crc32s(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def test_ranks_of_keys_over_the_whole_range(spark):
    draw = random.Random(3)
    rows = [(draw.choice((-5, 0, 7)), draw.choice((-(1 << 63), (1 << 63) - 1, draw.randint(-(1 << 62), 1 << 62))), i) for i in range(500)]
    found = radix.ranked(spark.createDataFrame(rows, "a long, b long, i long").repartition(7), ["a", "b"], part_rows=40).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 501))
    assert [(r.a, r.b) for r in found] == sorted(r[:2] for r in rows)
    assert {r.i for r in found} == set(range(500))


def test_only_frequent_phrases_are_counted_by_text(spark, monkeypatch):
    seen = []
    counted = phrases.counted

    def kept(*args):
        seen.append(counted(*args))
        return seen[0]

    monkeypatch.setattr(phrases, "counted", kept)
    text = "ka mi. " * 40 + "lo re. " * 20  # 20 is over half of the support, but below it
    found = phrases.collocations(spark.createDataFrame([(1, text, "en", 1, 1)], SCHEMA))
    assert [r.phrase for r in found.collect()] == ["ka mi"]
    assert {r.phrase for r in seen[0].collect()} == {"", "ka", "mi", "ka mi"}
