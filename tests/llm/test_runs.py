"""Runs of words against a search by definition.  All texts are made up."""

from __future__ import annotations

import random

from urnaflow.llm import runs

SCHEMA = "doc_id long, text string, runs int, digest string"  # two columns clash with names in use


def runs_of(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period on the whole text."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def text(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(0, 12)):
        block = rng.choices("abcd", k=rng.randint(1, 25))
        words += (block * rng.randint(1, 12))[:rng.randint(1, 150)]
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_runs_equal_a_search_by_definition(spark):
    rng = random.Random(3)
    texts = [text(rng) for _ in range(400)] + ["a " * 3000, "é b " * 9, "x", "", " \n", None, "p q " * 700 + "p"]
    rows = [(k, t, 0, "x") for k, t in enumerate(texts)]
    found = runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (texts[r["doc_id"]] or "").encode().split()
        want = runs_of(words)
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == want and r["n_words"] == len(words)
        assert r["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_other_limits_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b a b a b c", 0, "x"), (1, "a b a b a b c", 0, "x"), (1, "z", 0, "x"), (None, "a b a b a b", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = runs.collapse_runs(docs, min_words=4, min_periods=3).collect()
    assert sorted(r["collapsed"] for r in found) == ["a b", "a b c", "a b c", "z"]
    assert runs.collapse_runs(docs.limit(0)).count() == 0
