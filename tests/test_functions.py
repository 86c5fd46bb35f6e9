"""Column functions: match keys, stripping, numbers, coordinates, slugs."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urnaflow.functions.text import normalize_key, parse_coordinate, slug, strip_text, whole_number


def python_key(s):
    """The key as plain Python computes it: strip, upper, drop marks after
    NFD, collapse whitespace."""
    if s is None:
        return ""
    s = s.strip().upper()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
    return " ".join(s.split())


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_key_examples(spark):
    got = _apply(spark, normalize_key, ["  Colégio   São João ", None, "1º", "straße", "Olho D'Água\t do  Côco"])
    assert got == ["COLEGIO SAO JOAO", "", "1º", "STRASSE", "OLHO D'AGUA DO COCO"]


LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F,
                                       blacklist_categories=("Cs", "Cc")), max_size=30)
SPACES = st.sampled_from([" ", "  ", "\t", " ", "　", "\n"])


def python_fold(s):
    """Accent folding and whitespace collapsing as plain Python does them."""
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
    return " ".join(s.split())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(LATIN, SPACES), max_size=5))
def test_key_matches_python_and_is_idempotent(spark, parts):
    text = "".join(a + b for a, b in parts)
    got = _apply(spark, normalize_key, [text])[0]
    # Upper-casing follows the JVM's Unicode tables, which can be newer than
    # Python's (for example for U+019B); fold Spark's own upper-cased text.
    upper = _apply(spark, F.upper, [text])[0]
    assert got == python_fold(upper)
    if text.upper() == upper:
        assert got == python_key(text)
    again = _apply(spark, normalize_key, [got])[0]
    assert again == got


def test_strip_text_unicode_whitespace(spark):
    got = _apply(spark, strip_text, ["  Centro\t", "  ", None, "a b"])
    assert got == ["Centro", "", None, "a b"]


def test_whole_number(spark):
    got = _apply(spark, whole_number, ["24.0", "24", "24.5", "abc", None, " 7 ", "NaN"])
    assert got == [24, 24, None, None, None, 7, None]


def test_parse_coordinate(spark):
    got = _apply(spark, parse_coordinate, ["-4,5", "-4.5abc", "abc", "0", "0.0", "-5,4732103", None, "-4,5,6"])
    assert got == [-4.5, -4.5, None, 0.0, 0.0, -5.4732103, None, -4.5]


def test_slug(spark):
    got = _apply(spark, slug, ["SÃO LOURÊNCIO DO MARAPUTÁ", "Olho D'Água", "  ", None])
    assert got == ["sao_lourencio_do_maraputa", "olho_d_agua", "", ""]


def test_labels(spark):
    from urnaflow.functions.text import section_label, zone_label
    assert _apply(spark, zone_label, [24, None], "int") == ["Zona 24", None]
    assert _apply(spark, section_label, [53], "int") == ["Seção 53"]


def test_point_geometry_and_wkb(spark):
    import struct

    from urnaflow.functions.text import point_geometry, point_wkb
    df = spark.createDataFrame([(-42.5, -4.25), (None, -4.0), (0.0, 0.0)], "lng double, lat double")
    rows = df.select(point_geometry(F.col("lng"), F.col("lat")).alias("g"),
                     point_wkb(F.col("lng"), F.col("lat")).alias("w")).collect()
    assert (rows[0].g.x, rows[0].g.y, rows[0].g.srid) == (-42.5, -4.25, 4326)
    assert bytes(rows[0].w) == b"\x00" + struct.pack(">I", 1) + struct.pack(">dd", -42.5, -4.25)
    assert rows[1].g is None and rows[1].w is None
    assert rows[2].g is not None


def test_composite_label_keeps_separators_in_values(spark):
    from urnaflow.functions.text import composite_label
    df = spark.createDataFrame([(2024, "ANA|B", None)], "y int, c string, z string")
    assert df.select(composite_label(F.col("y"), F.col("c"), F.col("z")).alias("k")).first().k == "2024 | ANA|B | "
