"""Every stage of the corpus pipeline on rows made up for the test, with missing and repeated ids."""

import random

import pytest

import corpus_pipeline
from tidemark.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def prose(seed: int, n: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 1 - i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "kept") for i, t in rows], SCHEMA)


def left(stage, spark, base, rows):
    docs = table(spark, rows)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, base)
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def test_poor_rows_go_whatever_their_id(spark, base):
    junk = lambda k: " ".join([prose(k, 1)] * 100)
    good = [(i, prose(i)) for i in range(0, 200, 2)] + [(None, prose(5000)), (301, prose(5001))]
    poor = [(i, junk(i)) for i in range(1, 200, 2)] + [(None, junk(5002)), (301, junk(5003))]
    assert left("quality", spark, base, good + poor) == sorted(good, key=repr)


def test_one_text_of_each_class_stays(spark, base):
    text, other = prose(1), prose(2)
    near = text.rsplit(" ", 1)[0] + " changed"
    rows = [(9, text), (4, near), (None, text), (4, other), (7, other + " more"), (5, prose(3)), (5, prose(3)), (None, prose(4)), (None, prose(6))]
    want = [(4, near), (4, other), (5, prose(3)), (None, prose(4)), (None, prose(6))]
    assert left("near duplicates", spark, base, rows) == sorted(want, key=repr)


def test_leaks_go_and_their_namesakes_stay(spark, base):
    leak = f"{prose(10)} {prose(900, 40)} {prose(11)}"
    rows = [(1, leak), (1, prose(12)), (None, leak), (None, prose(13)), (2, None), (3, "")]
    assert left("benchmark leaks", spark, base, rows) == sorted([(1, prose(12)), (None, prose(13)), (2, None), (3, "")], key=repr)


def test_the_whole_pipeline_and_empty_tables(spark, base):
    docs = table(spark, [(i, prose(i)) for i in range(0, 60, 2)] + [(None, None)])
    docs.write.parquet(f"{base}/documents.parquet")
    pieces = corpus_pipeline.run(spark, base)
    assert {r["doc_id"] for r in pieces.collect()} >= set(range(0, 60, 2)) and "sequence_id" in pieces.columns
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0, name
    assert packing.CAPACITY == 2048
