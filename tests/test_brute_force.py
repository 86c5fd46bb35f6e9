"""Jobs without reference SQL, checked against brute-force Python, exact
answers or round trips on the small tables."""

from __future__ import annotations

import csv
import math
import os
import tempfile

from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text
from urnaflow.operators import fuzzy, star
from urnaflow.plans import  report_jobs, source_jobs
from urnaflow.plans.star_inputs import star_frames


def test_approximate_queries_meet_their_tolerances(spark, sf_small):
    sf = star_frames(spark, sf_small)
    lines = sf.lines
    exact = {(r[0], r[1], r[2]): r[3] for r in lines.groupBy(
        strip_text(F.col("municipio")), "ano_eleicao", strip_text(F.col("cargo"))).agg(
        F.countDistinct(strip_text(F.col("candidato")))).collect()}
    est = {(r[0], r[1], r[2]): r[3] for r in report_jobs.approx_distinct_candidates(spark, sf_small).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(est[k] == exact[k] for k in exact if exact[k] < 20)

    totals = sf.votes.groupBy("election_year", strip_text(F.col("office")).alias("office"),
                              strip_text(F.col("candidate")).alias("candidate")).agg(F.sum("votes").alias("v"))
    groups = {}
    for r in totals.collect():
        groups.setdefault((r.election_year, r.office), []).append((r.candidate, r.v or 0))
    top = {(r.election_year, r.office, r.candidate): r.votes_estimate
           for r in report_jobs.approx_top_candidates(spark, sf_small, k=10).collect()}
    for (y, o), cands in groups.items():
        ranked = sorted(cands, key=lambda c: -c[1])
        kth = ranked[min(9, len(ranked) - 1)][1]
        exact_of = dict(cands)
        returned = {c for (yy, oo, c) in top if (yy, oo) == (y, o)}
        assert len(returned) <= 10
        assert all(abs(top[(y, o, c)] - exact_of[c]) <= 0.01 * abs(exact_of[c]) for c in returned)
        assert all(c in returned for c, v in cands if v > kth * 1.01)

    q = report_jobs.approx_section_vote_quantiles(spark, sf_small).collect()
    per_section = sf.votes.groupBy("place_id", "section", "election_year",
                                   strip_text(F.col("office")).alias("office")).agg(F.sum("votes").alias("t"))
    muni = sf.places.select("place_id", strip_text(F.col("municipality")).alias("m"))
    exact_totals = {}
    for r in per_section.join(muni, "place_id").collect():
        exact_totals.setdefault((r.m, r.election_year, r.office), []).append(r.t)
    for r in q:
        values = sorted(v for v in exact_totals[(r.municipality, r.election_year, r.office)] if v is not None)
        n = len(exact_totals[(r.municipality, r.election_year, r.office)])
        assert r.sections == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            if not values:
                continue
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * len(values)) + 1


def test_fuzzy_suggestions_match_all_pairs_search(spark, sf_small):
    sf = star_frames(spark, sf_small)
    keys = star.place_key_table(sf.places)
    got = {(r.municipality_key, r.place_key): (r.suggested_place_id, r.similarity)
           for r in fuzzy.suggest_places(sf.ballots, sf.places, keys).collect()}
    listed = [(r.place_id, r.municipality_key, r.place_key) for r in keys.collect()]

    def words(k):
        return {fuzzy.ABBREVIATIONS.get(w, w) for w in k.split(" ") if w}

    for (mk, pk), (pid, sim) in got.items():
        best = None
        for place_id, pm, ppk in listed:
            if pm != mk:
                continue
            a, b = words(pk), words(ppk)
            j = len(a & b) / len(a | b) if a | b else 0.0
            if j >= 0.5 and (best is None or (j, -place_id) > (best[1], -best[0])):
                best = (place_id, j)
        assert (pid, sim) == (best if best else (None, None))


def _python_rows(content: bytes, required: list[str]):
    try:
        text = content.decode("utf-8").lstrip("﻿")
    except UnicodeDecodeError:
        text = content.decode("cp1252", errors="replace")
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    while lines and lines[-1] == "":
        lines.pop()
    if not lines or not lines[0]:
        return []
    header = [h.strip().upper() for h in next(csv.reader([lines[0]]))]
    if any(c not in header for c in required):
        return []
    out = []
    for no, line in enumerate(lines[1:], start=2):
        fields = next(csv.reader([line])) if line else [""]
        if len(fields) > len(header):
            continue
        fields = fields + [None] * (len(header) - len(fields))
        out.append((no, tuple((fields[header.index(c)] or None) for c in required)))
    return out


def test_raw_file_rows_match_python_csv(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "source_files.parquet"))
    place_cols = ["NAME", "ZONA", "LOCALIDADE", "ENDERECO", "BAIRRO", "LATITUDE", "LONGITUDE"]
    want = set()
    for r in src.collect():
        if r.path.startswith("entrada/urnas/") and "\x00" not in bytes(r.content).decode("latin-1"):
            want |= {(r.path, no, *vals) for no, vals in _python_rows(bytes(r.content), place_cols)}
    got = {tuple(r) for r in source_jobs.load_place_files(spark, sf_small).collect()}
    assert want <= got and len(got) >= len(want)
