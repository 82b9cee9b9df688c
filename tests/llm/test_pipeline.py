"""Each stage of the corpus pipeline, on small made-up documents with odd rows."""

import random
import tempfile
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chemtidy.llm import packing

# Two columns have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, n long"
WORDS = [a + b + "ing" for a in "bcdfghjklmnprstvwxyz" for b in ("a", "e", "i", "o", "u", "ai", "ou", "ee")]
PROSE = ["\n".join(" ".join(random.Random(10 * i + k).choices(WORDS, k=30)) for k in range(4)) for i in range(12)]
LINE = "this very line stands in many places of the corpus"
ODD = [(100, None, None, None), (101, "", "en", "a"), (102, " \n\t", "en", "a"), (None, PROSE[3], "fr", "b")]


def table(spark, rows):
    return spark.createDataFrame([(*r, None, 1) for r in rows], SCHEMA).repartition(3)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def good_rows():
    return [(i, t, "en" if i % 3 else "de", "ab"[i % 2]) for i, t in enumerate(PROSE)]


def test_quality_stage_drops_junk_and_keeps_prose(spark):
    junk = [(200 + i, " ".join(f"{w}###" for w in t.split()), "en", "a") for i, t in enumerate(PROSE[:3])]
    docs = table(spark, good_rows() + junk + ODD)
    found = stage("quality rules")(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in found.collect()) == list(enumerate(PROSE))


def test_line_stage_keeps_every_document(spark):
    docs = table(spark, [(i, f"{t}\n{LINE}", *rest) for i, t, *rest in good_rows()] + ODD[:3])
    found = stage("line deduplication")(spark, docs, "")
    assert found.columns == docs.columns
    want = {i: t + f"\n{LINE}" * (i == 0) for i, t in enumerate(PROSE)}
    assert {r.doc_id: r.text for r in found.where("doc_id < 100").collect()} == want
    assert found.count() == docs.count()


def test_copy_stage_keeps_one_document_of_each_group(spark):
    near = PROSE[5].replace(PROSE[5].split()[60], "other", 1)
    docs = table(spark, good_rows() + [(20, PROSE[4], "fr", "b"), (21, near, "en", "a"), (-1, PROSE[7] + " more", "en", "a")] + ODD)
    found = stage("near-duplicate removal")(spark, docs, "")
    assert found.columns == docs.columns
    left = {r.doc_id for r in found.where("doc_id IS NOT NULL").collect()}
    assert left == (set(range(12)) | {-1, 100, 101, 102}) - {7}


def test_mix_stage_reads_documents_at_most_twice(spark):
    docs = table(spark, good_rows() + ODD[:3])
    found = stage("mixing")(spark, docs, "")
    assert found.columns == docs.columns
    times = Counter(r.doc_id for r in found.collect())
    assert set(times) <= set(range(12)) | {100, 101, 102} and max(times.values()) <= 2
    assert [times[i] for i in (100, 101, 102)] == [1, 1, 1]


def test_packing_stage_places_every_token(spark):
    docs = table(spark, good_rows() + ODD[:3] + [(103, PROSE[0] * 40, "en", "a")])
    found = stage("packing")(spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert found.groupby("doc_id").length.sum().to_dict() == want
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    assert found.groupby("sequence_id").length.sum().max() <= 4096


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, name):
    docs = table(spark, good_rows()).where("doc_id < 0")
    found = stage(name)(spark, docs, "")
    assert found.count() == 0 and (name == "packing" or found.columns == docs.columns)


def test_all_stages_in_a_row(spark):
    folder = tempfile.mkdtemp(prefix="chemtidy-pipeline-")
    junk = [(200 + i, " ".join(f"{w}###" for w in t.split()), "en", "a") for i, t in enumerate(PROSE[:3])]
    table(spark, good_rows() + [(20, PROSE[4], "fr", "b")] + junk + ODD).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found and found <= set(range(12))
