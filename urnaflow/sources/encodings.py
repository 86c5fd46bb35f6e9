"""Charset detection for raw files, from a bounded prefix of each file.

The guess uses the first 512 KiB only and runs as built-in expressions on
the executors: a UTF-8 byte-order mark, then UTF-8 validity (allowing a
multi-byte character cut by the prefix end), then Windows-1252 when the
C1 range 0x80-0x9F is used (those bytes are control codes in ISO-8859-1),
else ISO-8859-1.  Content that looks binary (NUL or many control bytes) is
reported as undetected.  The confidence is the share of decoded characters
that are letters, digits, punctuation, symbols or spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.sources.csv_files import high_half

SAMPLE_BYTES = 512 * 1024


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _utf8_part(prefix: Column, full_length: Column, size: int) -> Column:
    """The prefix if it is UTF-8, without a character that its end cuts; else null."""
    shorter = [F.substring(prefix, 1, size - k) for k in (1, 2, 3)]
    return F.coalesce(F.when(F.is_valid_utf8(prefix), prefix),
                      *[F.when((full_length > F.lit(size)) & F.is_valid_utf8(s), s) for s in shorter])


def detect_encodings(files: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """(path, sample_bytes, charset, confidence) per file; charset is null
    when nothing plausible is found."""
    prefix = F.substring(F.col("content"), 1, sample_bytes)
    latin = F.decode(F.col("_prefix"), "ISO-8859-1")
    hi_latin, hi_cp = high_half("windows-1252")
    staged = files.select("path", prefix.alias("_prefix"), F.length("content").alias("_len")).select(
        "path", "_prefix", latin.alias("_latin"), _utf8_part(F.col("_prefix"), F.col("_len"), sample_bytes).alias("_utf8"))
    n = F.greatest(F.length("_latin"), F.lit(1))
    binary = (F.col("_latin").contains("\x00")
              | (_count(F.col("_latin"), "[\\x01-\\x08\\x0E-\\x1F]") * 20 > n))
    has_bom = F.col("_latin").startswith("\u00ef\u00bb\u00bf")
    utf8 = F.col("_utf8").isNotNull()
    c1 = _count(F.col("_latin"), "[\\x80-\\x9F]") > 0
    charset = (F.when(F.length("_prefix") == 0, F.lit("utf-8"))
               .when(binary, F.lit(None))
               .when(has_bom & utf8, F.lit("utf-8-sig"))
               .when(utf8, F.lit("utf-8"))
               .when(c1, F.lit("windows-1252"))
               .otherwise(F.lit("iso-8859-1")))
    text = (F.when(charset.startswith("utf-8"), F.decode(F.col("_utf8"), "UTF-8"))
            .when(charset == "windows-1252", F.translate(F.col("_latin"), hi_latin, hi_cp))
            .otherwise(F.col("_latin")))
    plain = _count(text, "[\\p{L}\\p{N}\\p{P}\\p{S}\\p{Zs}\\t\\r\\n]")
    confidence = F.when(charset.isNull(), F.lit(0.0)).when(F.length(text) == 0, F.lit(1.0)).otherwise(
        plain / F.greatest(F.length(text), F.lit(1)))
    return staged.select("path", F.length("_prefix").cast("long").alias("sample_bytes"),
                         charset.alias("charset"), F.round(confidence, 4).alias("confidence"))
