"""Vectors, archives, URLs and chat messages, on small made-up tables with odd rows."""

import base64
import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemtidy.llm import chat, neighbours, url_filter, warc
from chemtidy.session import scratch_path


def test_neighbours_against_all_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=16).tolist()) for i in range(1500)]
    rows += [(5000 + i, rows[0][1]) for i in range(60)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    ids, data = np.array([r[0] for r in rows[:1560]]), np.array([r[1] for r in rows[:1560]])
    hits = []
    for query, own in found.groupby("query_id"):
        score = np.where(ids == query, -np.inf, data @ data[ids == query][0])
        best = ids[np.lexsort((ids, -np.round(score, 9)))[:20]]
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        hits.append(len(set(best) & set(own.vec_id)) / 20)
    assert len(hits) == sum(ids % 20 == 0) and np.mean(hits) >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0, 0.5])
def test_recall_on_a_full_shard(spread):
    draw = np.random.default_rng(1)
    data = draw.normal(size=(neighbours.SHARD_ROWS, 64))
    data *= (draw.lognormal(0, spread, len(data)) / np.linalg.norm(data, axis=1) ** (spread == 0))[:, None]
    queries = data[:200]
    data = data[neighbours.entry_order(data)]
    found = neighbours.search(data, neighbours.build(data), queries)
    best = np.argpartition(-(queries @ data.T), 19, 1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found.tolist(), best.tolist())]) >= 0.9


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\nx", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 300_000), (6, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = f"file://{scratch_path(spark, 'archives').removeprefix('file:')}"
    found = {r.page_id: r for r in warc.read_records(warc.write_archives(warc.with_originals(pages), folder), folder).collect()}
    for page, _, html in rows:
        data, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.refers_to == {1: 2, 3: 4}.get(page) and row.record_type == ("revisit" if page in (1, 3) else "response")
        assert row.payload == (None if page in (1, 3) else data)


def test_rules_and_reputation(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://b.com", "http://b.com/", "http://x.net/es/1", "http://bad.org/1", "http://good.org/", None, "no host", "x://h"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", True)] * 40 + [("good.org", False)] * 40 + [("rare.org", True), (None, True)], "host string, bad boolean")
    found = [tuple(r)[1:] for r in url_filter.judged_urls(pages, outcomes).orderBy("page_id").collect()]
    assert found == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"), ("b.com", "", None, "allow"),
                     ("b.com", "/", "com/", "allow"), ("x.net", "/es/1", "net/es/", "block"), ("bad.org", "/1", None, "block"), ("good.org", "/", None, "allow"),
                     ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow")]
    assert url_filter.judged_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_junk_spread_over_subdomains_counts_against_their_domain(spark):
    # Made-up hosts: one bad page on each subdomain, under a suffix with many good domains.
    bad, good = [f"p{i}.bad.co.uk" for i in range(40)], [f"www.good{i}.co.uk" for i in range(40)]
    outcomes = spark.createDataFrame([(h, True) for h in bad] + [(h, False) for h in good * 10], "host string, bad boolean")
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(bad + good)], "page_id long, url string")
    found = {r.host: r.verdict for r in url_filter.judged_urls(pages, outcomes).collect()}
    assert found == dict.fromkeys(bad, "block") | dict.fromkeys(good, "allow")
    hosts = spark.createDataFrame([("a.b.com",), ("a.b.co.uk",), ("co.uk",), ("h",)], "host string")
    assert [tuple(r) for r in hosts.select(*url_filter.suffix_and_domain(F.col("host"))).collect()] == [
        ("com", "b.com"), ("co.uk", "b.co.uk"), ("co.uk", "co.uk"), ("h", "h")]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda turn, name, arguments, after=(), text=None: (1, turn, "assistant", text, name, "f", arguments, list(after))
    result = lambda turn, name: (1, turn, "tool", "r", name, None, None, None)
    rows = [(1, 0, "user", "hi", None, None, None, None), call(1, "b", '{"y":2, "x":"é"}', ["a"]), call(1, "a", '{"x":"1"}'), result(1, "b"), result(1, "a"), call(2, "c", '{"x":1}'), result(2, "c"),
            call(3, "d", "not json"), result(4, "z"), call(5, "e", '{"x":"1"}', ["f"]), call(5, "f", '{"x":"1"}', ["e"]), result(5, "e"), result(5, "f"), (None, None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, after array<string>")
    tools = {"f": {"properties": {"x": {"type": "string"}, "y": {"type": "integer"}}, "required": ["x"]}}
    found = chat.formatted(messages, tools).where("conv_id = 1").orderBy("step", F.col("depth").asc_nulls_last(), "call_id", "part").collect()
    assert [r.call_id for r in found[:5]] == [None, "a", "a", "b", "b"]
    by = {(r.call_id, r.part): r for r in found}
    assert '"arguments":{"x":"é","y":2}' in by["b", 0].message and json.loads(by["b", 0].message)["name"] == "f"
    assert {k[0]: r.problem for k, r in by.items() if k[0] and k[1] == 0} == {"a": None, "b": None, "c": "x is not string", "d": "not an object", "e": "circular", "f": "circular"}
    assert by["z", 1].problem == "no call"


def test_arguments_that_are_hard_to_read(spark):
    """All calls are made up."""
    tools = {"find": {"properties": {"any": {}, "many": {"type": ["array", "null"], "items": {"type": "integer"}}, "mode": {"enum": ["a", 1]},
                                     "deep": {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x"]}}}}
    calls = ['{"any": "\\ud800"}', '{"any": ' + "[" * 100_000 + "]" * 100_000 + "}", '{"many": [1, "2"]}', '{"many": null}', '{"mode": "b"}', '{"deep": {}}', '{"deep": {"x": true}}', '{"any": 1, "mode": 1}', '{"so": 1}']
    rows = [(1, i, role, "", f"c{i}", "find", text, None) for i, text in enumerate(calls) for role in ("assistant", "tool")]
    found = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, after array<string>"), tools)
    assert [r.problem for r in found.where("role = 'assistant'").orderBy("turn").collect()] == [
        "not an object", "not an object", "many[] is not integer", None, "mode is not allowed", "missing deep.x", "deep.x is not number", None, "unknown so"]


def test_neighbours_of_repeated_vectors(spark):
    rows = [(i, [float(i % 7), 1.0, float(i)]) for i in range(30)] * 3 + [(None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 3"), 5).collect()
    own = np.array([3.0, 1.0, 3.0])
    want = sorted(((-float(np.dot(own, v)), i) for i, v in rows[:30] if i != 3))[:5]
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(k, i, -s) for k, (s, i) in enumerate(want, 1)]
