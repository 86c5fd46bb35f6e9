"""The stages of the corpus pipeline on odd tables.  All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _stage string, id long, sha string"
LONG = "the quick brown fox jumps over the lazy dog while the band plays on and on near the old river bank " * 6
ROWS = [(1, "a common line of text", "en"), (5, "a common line of text", "en"), (5, "b is another text here", "en"),
        (None, "a common  line of text", None), (None, "no id but a text", "en"), (None, "no id but a text", "en"), (7, None, "en"),
        (8, "", None), (9, "12345 !", "en"), (10, "twice the same row", "en"), (10, "twice the same row", "en"),
        (11, LONG, "en"), (12, LONG + "x", None), (11, "das ist ein ganz anderer Text auf Deutsch", "de")]


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, "s", None if t is None else len(t), "kept", 0, "own") for i, t, lang in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def pairs(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert {(r["_stage"], r["id"], r["sha"]) for r in rows} <= {("kept", 0, "own")}
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_languages(spark, docs):
    found = stage("language identification")(spark, docs, "")
    assert pairs(found) == sorted(((i, t) for i, t, _ in ROWS if t and any(map(str.isalpha, t))), key=str)
    assert {r["lang"] for r in found.collect()} == {"en", "de"}


def test_exact_duplicates_lose_no_text(spark, docs):
    found = pairs(stage("exact deduplication")(spark, docs, ""))
    assert found == sorted([(1, "a common line of text"), (5, "b is another text here"), (None, "no id but a text"), (7, None),
                            (9, "12345 !"), (10, "twice the same row"), (11, LONG), (12, LONG + "x"), (11, ROWS[-1][1])], key=str)


def test_near_duplicates_lose_no_text(spark, docs):
    found = pairs(stage("near deduplication")(spark, stage("exact deduplication")(spark, docs, ""), ""))
    texts = [t for _, t in found]
    assert len(texts) == 8 and sum((t or "").startswith(LONG) for t in texts) == 1 and ROWS[-1][1] in texts


def test_secrets_are_replaced_in_place(spark, docs):
    found = stage("secret redaction")(spark, docs, "")
    assert pairs(found) == sorted(((i, t) for i, t, _ in ROWS), key=str)


def test_every_row_is_packed(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert stage("packing")(spark, docs, "").where("start = 0").count() == len(ROWS)


def test_empty_tables(spark, docs):
    for name, run in corpus_pipeline.STAGES[:4]:
        assert run(spark, docs.limit(0), "").count() == 0, name
