"""Operators on documents, on small tables with odd rows, against plain versions. All texts are made up."""

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from chemtidy.llm import components, line_dedup, mixing, near_duplicates, packing, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, length int"
WORDS = [a + b + "ing" for a in "bcdfghjklmnprstvwxyz" for b in ("a", "e", "i", "o", "u", "ai", "ou", "ee")]
PROSE = [" ".join(random.Random(i).choices(WORDS, k=120)) for i in range(12)]
ODD = [(100, None, None, None, 1), (101, "", "en", "a", 1), (102, " \n\t", "en", "a", 1), (103, "one", "en", None, 1), (104, "é" * 70_000, "fr", "b", 1), (104, "again", "fr", "b", 1), (None, "no id here", "fr", "b", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(PROSE)] + [(20, PROSE[0], "de", "b", 1), (21, PROSE[0] + " more", "en", "b", 1)]
    return spark.createDataFrame(rows + ODD, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_known_words_take_little_memory():
    import pyarrow as pa
    words = [f"{a}{b}{c}" for a in WORDS for b in WORDS for c in "xz"]
    encoder = packing.WordTokens(packing.tokenizer_file())
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(pa.array([" ".join(words)], pa.large_string()))
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 150 * len(words)


def test_encoding_needs_little_memory_besides_the_ids():
    import pyarrow as pa
    encoder = packing.WordTokens(packing.tokenizer_file())
    texts = pa.array(["one more word " * 100_000] * 2, pa.large_string())
    expected = encoder.tokenizer.encode("one more word", add_special_tokens=False).ids
    encoder.encode(texts)
    tracemalloc.start()
    ids, bounds = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == 2 * (100_000 * expected + [packing.END_ID]) and bounds.tolist() == [0, len(ids) // 2, len(ids)]
    assert peak < 8 * ids.nbytes


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    want = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        want.update((row.doc_id, k, k * 64, np.array(ids[k * 64:k * 64 + 64], "<u4").tobytes()) for k in range(-(-len(ids) // 64)))
    pieces = packing.token_pieces(docs, packing.tokenizer_file(), 64)
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in pieces.collect()) == want
    placed = packing.pack_documents(docs, packing.tokenizer_file(), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == sum(want.values())
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(empty(spark), packing.tokenizer_file()).count() == 0


def test_plan_is_near_the_lower_bound():
    draw = np.random.default_rng(1)
    sizes = Counter(np.minimum(draw.lognormal(6, 1, 20_000).astype(int) + 1, 4096).tolist())
    plan = packing.packing_plan(sizes)
    sequences = (plan[:, 3] + -(-plan[:, 5] // plan[:, 2])).max()
    assert sequences <= 1.01 * sum(k * v for k, v in sizes.items()) / 4096 + 1
    assert Counter({n: int(plan[plan[:, 0] == n, 5].sum()) for n in sizes}) == sizes


def test_near_duplicates_against_all_pairs(spark, docs):
    rows = docs.where("doc_id IS NOT NULL AND doc_id <> 104").collect()
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, words=2).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id in sets} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert component[20] == component[21] == 0
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(draw.randrange(6)):
            words[draw.randrange(150)] = f"x{draw.random()}"
        rows.append((i, " ".join(words), None, None, 1))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2)
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_and_segments(edits):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]
    draw = random.Random(edits)
    left = [bytes(draw.choices(b"abc", k=draw.randrange(14))) for _ in range(2000)]
    right = [bytes(x for x in a if draw.random() > 0.1) + bytes(draw.choices(b"abc", k=draw.randrange(3))) for a in left]
    want = [distance(a, b) <= edits for a, b in zip(left, right)]
    assert line_dedup.within_edits(left, right, edits).tolist() == want
    for a, b, close in zip(left, right, want):
        if close and min(len(a), len(b)) > edits:
            ends = np.array([len(a), len(a) + len(b)])
            keys = line_dedup.segment_keys(line_dedup.Substrings(np.frombuffer(a + b, np.uint8)), np.array([0, len(a)]), ends, edits)
            assert set(keys[0]) & set(keys[1])


def test_long_lines_are_compared_quickly():
    line = bytes(random.Random(1).choices(b"abcdefgh ", k=20_000))
    left, right = [line] * 3, [line[:9_000] + b"x" + line[9_001:-1], line[1:] + b"xy", line[:5_000] + b"xyz" + line[5_000:-3]]
    began = time.process_time()
    for _ in range(50):
        assert line_dedup.within_edits(left, right, 2).tolist() == [True, False, False]
    assert time.process_time() - began < 5


def test_repeated_lines_go_and_copies_stay(spark, docs):
    line = "this very line stands in many places of the corpus"
    rows = [(i, f"{PROSE[i]}\n{line if i != 3 else line.replace('very', 'verx')}\nshort line\nshort line", "en", "a", 1) for i in range(5)]
    rows += [(50, rows[0][1], "en", "a", 1)] + ODD
    found = {(r.doc_id, r.length): r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 100").collect()}
    assert found[0, 1] == rows[0][1] and found[50, 1] == rows[0][1]
    assert all(found[i, 1] == f"{PROSE[i]}\nshort line\nshort line" for i in range(1, 5))
    assert line_dedup.without_repeated_lines(empty(spark)).count() == 0


def test_only_near_duplicates_keep_repeated_lines(spark):
    own = "only this document has these six words"
    rows = [(1, f"{PROSE[1]}\n{PROSE[2]}\n{PROSE[3]}"), (2, f"{PROSE[4]}\n{PROSE[5]}\n{PROSE[6]}\n{PROSE[1]}"),
            (3, f"{PROSE[2]}\n{own}"),  # one long passage of a longer document
            (4, f"{PROSE[4]}\n{PROSE[5]}\n{PROSE[6]}\n{PROSE[1]}\n{own} too"), (5, f"{PROSE[3]}\n{PROSE[5]}\nend")]
    table = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA)
    first = {1: rows[0][1], 2: f"{PROSE[4]}\n{PROSE[5]}\n{PROSE[6]}", 3: own, 5: "end"}
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert found == first | {4: f"{PROSE[4]}\n{PROSE[5]}\n{PROSE[6]}\n{own} too"}
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table, spare_copies=False).collect()}
    assert found == first | {4: f"{own} too"}


def test_short_headers_and_footers_go(spark):
    rows = [(i, f"{t}\nYes.\n{i} more", "en", "a", 1) for i, t in enumerate(PROSE)]
    table = spark.createDataFrame([(i, f"{t}\nAll rights reserved.", *rest) for i, t, *rest in rows], SCHEMA)
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table, spare_copies=False).collect()}
    assert found == {i: t + "\nAll rights reserved." * (i == 0) for i, t, *_ in rows}


def test_quality_measures_and_verdict(spark, docs):
    junk = [(200 + i, " ".join(f"{w}###" for w in t.split()), "en", "a", 1) for i, t in enumerate(PROSE[:3])]
    rows = docs.union(spark.createDataFrame(junk, SCHEMA))
    found = quality_rules.judge(rows).collect()
    assert len(found) == rows.count()
    kept = {r.doc_id for r in found if r.kept}
    assert kept >= set(range(12)) and not kept & {100, 101, 102, 103, 200, 201, 202}
    assert {r.n_words for r in found if r.doc_id in (100, 101, 102)} == {0}
    assert quality_rules.judge(empty(spark)).count() == 0


def test_classifier_on_held_out_rows(spark):
    rows = [(i, (PROSE[i % 12] if i % 4 else " ".join(f"{w.upper()}!!" for w in PROSE[i % 12].split())), "en", "a", 1) for i in range(400)]
    table, labels = spark.createDataFrame(rows + ODD, SCHEMA), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    found = quality_classifier.classified(table, labels).collect()
    assert len(found) == 400 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 100 or r.held_out and 110 < r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.95
    # Labels of bad documents aren't needed, and without good ones nothing is known.
    assert quality_classifier.classified(table, labels.where("quality = 1")).where("held_out AND doc_id < 100 AND predicted != int(doc_id % 4 > 0)").count() == 0
    assert {r.score for r in quality_classifier.classified(table, labels.where("quality = 0")).collect()} == {0.5}
    assert quality_classifier.classified(empty(spark), labels).count() == 0


def test_share_of_good_texts_and_least_risk_use_all_rows(spark):
    random = np.random.default_rng(5)
    good, bad = random.normal(0.6, 0.1, (12_000, quality_classifier.FEATURES)), random.normal(0.5, 0.1, (4000, quality_classifier.FEATURES))
    rows = np.vstack((good[:8000], bad)).astype(np.float16)
    table = spark.createDataFrame([(x.tobytes(),) for x in rows], "x binary").repartition(5)
    prior = quality_classifier.class_prior(good[8000:], rows.astype(float), table)
    assert prior == pytest.approx(2 / 3, abs=0.05)
    few = quality_classifier.fit(good[8000:], rows[::10].astype(float), prior)
    got = quality_classifier.refined(few, good[8000:], rows[::10].astype(float), table, prior)

    def risk(weights):
        on_all, on_good = (x.astype(float) @ weights[:-1] + weights[-1] for x in (rows, good[8000:]))
        as_bad = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        return max(as_bad, 0) + prior * np.logaddexp(0, -on_good).mean() + quality_classifier.RIDGE / 2 * weights @ weights

    assert risk(got) < 0.5 * risk(few)


def test_mix_meets_its_weights(spark):
    rows = [(i, " ".join(["w"] * 20), "en" if i % 4 else "de", f"s{i % 3}", 1) for i in range(1200)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixed(table, {"lang": {"en": 0.5, "de": 0.5}}, total=12_000, epochs=2).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in got} == {"en": pytest.approx(300, abs=4), "de": pytest.approx(300, abs=4)}
    # The smaller language fills up at two epochs; its sibling takes over the rest.
    got = mixing.mixed(table, {"lang": {"en": 0.1, "de": 0.9}}, total=20_000, epochs=2).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in got} == {"en": pytest.approx(400, abs=4), "de": 600}
    odd = spark.createDataFrame(ODD, SCHEMA)
    assert mixing.mixed(odd).columns == odd.columns and mixing.mixed(empty(spark)).count() == 0


def test_large_sources_give_way_to_small_ones(spark):
    rows = [(i, " ".join(["w"] * 20), "en", "large" if i < 900 else f"small{i % 2}", 1) for i in range(1100)]
    table = spark.createDataFrame(rows, SCHEMA)
    # Token counts of 9 : 1 : 1 give target weights of 3 : 1 : 1.
    got = {r["source"]: r["count"] for r in mixing.mixed(table, total=4000).groupBy("source").count().collect()}
    assert got == {"large": pytest.approx(120, abs=2), "small0": pytest.approx(40, abs=2), "small1": pytest.approx(40, abs=2)}
    # The small ones fill up at two epochs; the large one takes over the rest.
    got = {r["source"]: r["count"] for r in mixing.mixed(table, total=24_000).groupBy("source").count().collect()}
    assert got == {"large": pytest.approx(800, abs=2), "small0": 200, "small1": 200}


def test_repeated_lines_of_rows_that_share_an_id(spark):
    line, other = " ".join(WORDS[:8]), " ".join(WORDS[20:28])
    rows = [(1, f"{line}\n{PROSE[3]}"), (5, f"{other}\n{line}"), (5, f"{PROSE[4]}\n{PROSE[5]}\n{line}x"), (5, f"{other}\n{line}")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), spare_copies=False)
    assert sorted(map(tuple, found.collect())) == sorted([(1, rows[0][1]), (5, other), (5, f"{PROSE[4]}\n{PROSE[5]}"), (5, other)])


@pytest.mark.parametrize("sketched", [True, False])
def test_alike_members_against_plain_sets(sketched):
    draw = np.random.default_rng(5)
    base = [np.unique(draw.integers(0, 1 << 40, 90)) for _ in range(4)]
    sets = [np.unique(np.concatenate((b[k:], draw.integers(0, 1 << 40, k)))) for b in base for k in (0, 3, 9, 20, 60)]
    members = [{"hashes": s, "n_shingles": len(s)} for s in sets]
    alike = near_duplicates.similar_sets(80, sketched)(members)
    for own in members:
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, own["hashes"])) >= 80 * len(np.union1d(s, own["hashes"]))]
        assert list(alike(own)) == want


def test_blocks_are_compared_in_many_tasks(spark):
    rows = spark.createDataFrame([(1, 0, 7, 7)], "group long, block int, doc_id long, comp long")
    items = spark.createDataFrame([(7, [1], 1)], "doc_id long, hashes array<long>, n_shingles long")
    plan = components.met_members(rows, rows, items, near_duplicates.similar_sets(80, False))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # Spark merges the tasks of other shuffles by their bytes
