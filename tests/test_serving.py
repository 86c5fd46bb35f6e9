"""Option lists, summary tables, nearest places, coordinates and charsets."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from urnaflow.functions.geo import hilbert_position
from urnaflow.operators import nearby
from urnaflow.sources import charsets


def test_nearest_places_anywhere_on_the_globe(spark):
    """Poles, the date line, crowded points and lonely places; all made up."""
    rng = random.Random(2)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + [(-5.0, -42.0)] * 40
    points += [(89.9, x) for x in (1.0, 91.0, 179.0, -90.0)] + [(10.0, 179.99), (10.0, -179.99), (10.001, 179.99)]
    points += [(-5 + rng.gauss(0, 0.02), -42 + rng.gauss(0, 0.02)) for _ in range(80)]
    rows = [(k, lat, lng) for k, (lat, lng) in enumerate(points)] + [(900, 0.0, 3.0), (901, None, 3.0), (902, 91.0, 3.0)]
    places = spark.createDataFrame(rows, "place_id long, latitude double, longitude double")

    def km(a, b):
        (p, x), (q, y) = (tuple(map(math.radians, points[i])) for i in (a, b))
        part = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(part)))

    found = {(r["place_id"], r["position"]): r for r in nearby.nearest_places(places, 3).collect()}
    assert len(found) == 3 * len(points)
    for a in range(len(points)):
        for n, (d, b) in enumerate(sorted((km(a, b), b) for b in range(len(points)) if b != a)[:3], 1):
            assert abs(found[a, n]["distance_km"] - d) < 1e-6 and (d > 0 or found[a, n]["neighbor_id"] == b)
    assert nearby.nearest_places(places.where("place_id < 3"), 5).count() == 6
    assert nearby.nearest_places(places.limit(0), 5).count() == 0


def test_exchanged_and_unsigned_coordinates_are_restored(spark):
    rng = random.Random(4)
    rows = [(k, "Made-up Town", -5 + rng.gauss(0, 0.03), -42 + rng.gauss(0, 0.03)) for k in range(40)]
    wrong = {50: (-42.01, -5.01), 51: (5.02, -42.02), 52: (-5.03, 42.03), 53: (60.0, 60.0)}
    rows += [(k, "MADE-UP  TOWN", *point) for k, point in wrong.items()]
    found = nearby.misplaced_places(spark.createDataFrame(rows, "place_id long, municipality string, latitude double, longitude double"))
    found = {r["place_id"]: r for r in found.collect()}
    assert {k for k, r in found.items() if r["misplaced"]} == set(wrong)
    assert [(found[k]["suggested_latitude"], found[k]["suggested_longitude"]) for k in wrong] == [
        (-5.01, -42.01), (-5.02, -42.02), (-5.03, -42.03), (None, None)]


def test_hilbert_curve_passes_every_cell_step_by_step(spark):
    cells = spark.range(16).select(F.col("id").alias("x")).crossJoin(spark.range(16).select(F.col("id").alias("y")))
    way = [(r["x"], r["y"]) for r in cells.orderBy(hilbert_position(F.col("x"), F.col("y"), 4)).collect()]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(way, way[1:]))


@pytest.mark.parametrize("text", ["SÃO JOÃO DO PIAUÍ", "Escola José Gonçalves, 2º andar", "CONCEIÇÃO", "praça da união", "AÇUDE", "Olho d'Água"])
@pytest.mark.parametrize("charset", ["windows-1252", "ibm850", "utf-8"])
def test_charset_is_found_in_few_letters(text, charset):
    assert charsets.charset_of(text.encode(charset)) == charset


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40))
def test_any_bytes_have_a_charset(content):
    found = charsets.charset_of(content)
    assert found in ("utf-8", *charsets.SINGLE_BYTE) and charsets.charset_of(content * 2) in ("utf-8", *charsets.SINGLE_BYTE)
    assert charsets.same_text(content, found.upper(), found, ("utf-8", *charsets.SINGLE_BYTE))


def test_declared_charsets_are_audited(spark):
    rows = [("a", "São".encode("cp850"), "IBM850"), ("b", "São".encode("cp850"), "Windows-1252"), ("c", b"plain", "IBM850"),
            ("d", "\ufeffSão".encode(), "utf-8"), ("e", b"", None), ("f", b"x", "koi8-r")]
    files = spark.createDataFrame([(p, bytearray(b), c) for p, b, c in rows], "path string, content binary, charset string")
    found = {r["path"]: (r["charset"], r["agrees"]) for r in charsets.audit_declared(files).collect()}
    assert found == {"a": ("ibm850", True), "b": ("ibm850", False), "c": ("utf-8", True), "d": ("utf-8", True), "e": ("utf-8", None),
                     "f": ("utf-8", None)}
    delivered = charsets.audit_declared(spark.read.parquet(os.path.join(data_root(), "sf0.01", "delivered_files.parquet")))
    declared = delivered.where("lower(declared) in ('ibm850', 'windows-1252')")
    assert declared.where("agrees").count() >= 0.95 * declared.count() > 0
