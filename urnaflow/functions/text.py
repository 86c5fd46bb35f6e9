"""Column expressions for names, numbers and coordinates.

All functions map ``Column -> Column`` and stay inside the JVM (no Python UDF),
so they run inside whole-stage code generation on every executor.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.split()`` / ``str.strip()`` treat as whitespace:
# ASCII tab..CR, the information separators 0x1C-0x1F, space, NEL, no-break
# space, Ogham space, U+2000..U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """``translate`` arguments that fold a string for matching.

    Built from ``unicodedata`` by rule over the Basic Multilingual Plane:
    whitespace becomes a space; a character whose canonical decomposition
    without combining marks (category Mn) is one other character becomes that
    character; combining marks themselves are deleted (they sit past the end
    of the replacement string)."""
    src, dst, marks = list(WHITESPACE_CHARS), [" "] * len(WHITESPACE_CHARS), []
    seen = set(src)
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if ch in seen or 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.category(ch) == "Mn":
            marks.append(ch)
            continue
        folded = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src) + "".join(marks), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Remove accents (and turn whitespace into spaces) in one ``translate``."""
    src, dst = _fold_table()
    return F.translate(c, src, dst)


def strip_text(c: Column) -> Column:
    """Cast to text and strip surrounding Unicode whitespace (like ``str.strip``).

    Case and accents stay.  Plain ``trim`` removes only the space character."""
    return F.call_function("btrim", c.cast("string"), F.lit(WHITESPACE_CHARS))


def normalize_key(c: Column) -> Column:
    """Accent-insensitive match key.

    Null becomes ``''``; the text is upper-cased (``ß`` becomes ``SS``),
    accents are removed, runs of whitespace become one space and the ends are
    trimmed.  Punctuation, ``º`` and ``ª`` stay.  Upper-casing follows the
    JVM's Unicode tables, which for a few rare letters (such as U+019B) are
    newer than those of a given Python release.
    """
    upper = F.upper(F.coalesce(c.cast("string"), F.lit("")))
    collapsed = F.regexp_replace(strip_accents(upper), "  +", " ")
    return F.call_function("btrim", collapsed, F.lit(" "))


def whole_number(c: Column) -> Column:
    """Read text as a number and keep it as an int only when it is whole.

    ``'24.0'`` and ``'24'`` give 24; ``'24.5'``, ``'abc'`` and null give null.
    """
    d = c.cast("string").try_cast("double")
    whole = d.isNotNull() & ((d % F.lit(1.0)) == F.lit(0.0)) & (d >= F.lit(-2147483648.0)) & (d <= F.lit(2147483647.0))
    return F.when(whole, d.cast("int"))


def integer_text(c: Column) -> Column:
    """Parse text holding an integer literal (optional sign, digits, spaces
    around); anything else is null.  Used for filter values and raw CSV
    number fields."""
    s = strip_text(c)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("long"))


_NUMBER_PREFIX = "^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)"


def parse_coordinate(c: Column) -> Column:
    """Parse coordinate text: the first comma becomes a point, then the leading
    decimal number is read.  ``'-4,5abc'`` gives -4.5; nothing readable gives
    null; ``'0'`` gives 0.0."""
    dotted = F.regexp_replace(c.cast("string"), "^([^,]*),", "$1.")
    number = F.regexp_extract(dotted, _NUMBER_PREFIX, 1)
    return F.when(number != "", number.try_cast("double"))


def point_geometry(lng: Column, lat: Column) -> Column:
    """SRID 4326 point, longitude first; null unless both are present."""
    return F.when(
        lng.isNotNull() & lat.isNotNull(),
        F.struct(lng.alias("x"), lat.alias("y"), F.lit(4326).alias("srid")),
    )


def point_wkb(lng: Column, lat: Column) -> Column:
    """Big-endian WKB of the point, null unless both coordinates are present."""
    def hex16(x: Column) -> Column:
        bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x)
        return F.lpad(F.hex(bits.cast("long")), 16, "0")
    return F.when(lng.isNotNull() & lat.isNotNull(), F.unhex(F.concat(F.lit("0000000001"), hex16(lng), hex16(lat))))


def is_plottable(lat: Column, lng: Column) -> Column:
    """Both coordinates present, not NaN and not zero."""
    def ok(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (x != F.lit(0.0))
    return ok(lat) & ok(lng)


def slug(c: Column) -> Column:
    """File-name slug: the match key lower-cased, each run of characters
    outside a-z and 0-9 replaced by ``_``, leading and trailing ``_`` removed."""
    s = F.regexp_replace(F.lower(normalize_key(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def blank_to_null(c: Column) -> Column:
    """Null when the stripped text is empty."""
    s = strip_text(c)
    return F.when(s != "", s)


def zone_label(zone: Column) -> Column:
    """Display label of a zone option, ``Zona 24``; null for no zone."""
    return F.when(zone.isNotNull(), F.concat(F.lit("Zona "), zone.cast("string")))


def section_label(section: Column) -> Column:
    """Display label of a section option, ``Seção 53``; null for no section."""
    return F.when(section.isNotNull(), F.concat(F.lit("Seção "), section.cast("string")))


def composite_label(*cols: Column, sep: str = " | ") -> Column:
    """Several key columns joined into one display string.

    Only for display: grouping and joining use the columns themselves (or a
    struct), since joined strings can collide when a value holds ``sep``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
