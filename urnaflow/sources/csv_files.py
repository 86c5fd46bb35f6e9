"""Raw CSV files held as bytes: decoding, line splitting and field parsing.

The incoming folder is a table with one row per file (path, time, length,
content bytes).  Everything here is built-in Spark expressions, so files are
spread over the cluster one row each and no bytes pass through Python:

* decoding: a file whose ``charset`` column declares IBM850 or Windows-1252 is
  read as that; else valid UTF-8 is read as UTF-8 (a leading byte-order mark
  dropped) and anything else as Windows-1252.  Undefined bytes become U+FFFD;
* lines: CRLF, CR and LF each end a line; line 1 is the header;
* fields: comma-separated, double-quoted fields may hold commas and doubled
  quotes, empty fields are null;
* headers are matched case-insensitively, each file with its own order.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import integer_text, strip_text

#: Folders of place listings and of vote counts: single files as they come in, and whole deliveries.
PLACE_PREFIXES = ("entrada/urnas/", "entregas/urnas/")
VOTE_PREFIXES = ("entrada/votacao/", "entregas/votacao/")
PLACE_REQUIRED = ["NAME", "ZONA", "LOCALIDADE", "ENDERECO", "BAIRRO", "LATITUDE", "LONGITUDE"]
VOTE_REQUIRED = ["ANO_ELEICAO", "NR_TURNO", "NR_SECAO", "DS_CARGO", "NR_VOTAVEL", "NM_VOTAVEL", "QT_VOTOS",
                 "NM_LOCAL_VOTACAO", "NM_MUNICIPIO"]
VOTE_INTEGER_COLUMNS = {"ANO_ELEICAO": "int", "NR_TURNO": "int", "NR_SECAO": "int", "NR_VOTAVEL": "int",
                        "QT_VOTOS": "long"}

# A field with the comma before it: quoted, with doubled quotes inside, or anything up to the next comma.  The
# possessive loops run without recursion, however long the field is.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_LINE_END = "\r\n|\r|\n"


#: Single-byte charsets that a file may declare, in lower case.
DECLARABLE = ("ibm850", "windows-1252")


@lru_cache(maxsize=len(DECLARABLE))
def high_half(charset: str) -> tuple[str, str]:
    """Bytes 0x80-0xFF read as ISO-8859-1, and the same bytes in ``charset``
    (from Python's codec; undefined bytes become U+FFFD)."""
    raw = bytes(range(0x80, 0x100))
    return raw.decode("latin-1"), raw.decode(charset, errors="replace")


def charset_of(files: DataFrame) -> Column:
    """The declared charset where the files have one that can be declared;
    else 'utf-8' for valid UTF-8 (including empty content) or 'windows-1252'."""
    found = F.when(F.is_valid_utf8("content"), F.lit("utf-8")).otherwise(F.lit("windows-1252"))
    if "charset" not in files.columns:
        return found
    declared = F.lower("charset")
    return F.when(declared.isin(*DECLARABLE), declared).otherwise(found)


def decode_content(content: Column, charset: Column) -> Column:
    """Decode file bytes of a charset that ``charset_of`` names."""
    text = F.when(charset == "utf-8", F.regexp_replace(F.decode(content, "UTF-8"), "^\\x{FEFF}", ""))
    for name in DECLARABLE:
        text = text.when(charset == name, F.translate(F.decode(content, "ISO-8859-1"), *high_half(name)))
    return text


def normalize_line_ends(text: Column) -> Column:
    """Turn CRLF and CR line ends into LF."""
    return F.regexp_replace(text, _LINE_END, "\n")


def _raw_fields(line: Column) -> Column:
    """The fields of a CSV line as written.  A quote inside a field that does
    not start with one is an ordinary character."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def parse_fields(line: Column) -> Column:
    """A CSV line as array<string>: quotes removed, doubled quotes unescaped,
    empty fields null."""
    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value != "", value)
    return F.transform(_raw_fields(line), unquote)


def decoded_files(files: DataFrame) -> DataFrame:
    """(path, charset, text) with line ends kept as found."""
    known = files.select("path", "content", charset_of(files).alias("charset"))
    return known.select("path", "charset", decode_content(F.col("content"), F.col("charset")).alias("text"))


def _line_arrays(files: DataFrame) -> DataFrame:
    """Per file: its lines as an array and the number of lines up to the last
    non-blank one (trailing blank lines, including the empty piece after a
    final line end, are not lines).  Computed inside the file's row, so no
    line is shuffled."""
    dec = decoded_files(files)
    arr = F.split(F.col("text"), _LINE_END)
    from_end = F.array_position(F.transform(F.reverse(arr), lambda x: x != ""), F.lit(True))
    last = F.when(from_end > 0, F.size(arr) - from_end + 1).otherwise(F.lit(0))
    return dec.select("path", arr.alias("lines"), last.cast("int").alias("n_lines"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: (path, line_no from 1, line).  Trailing blank lines
    (including the empty piece after a final line end) are dropped."""
    arrays = _line_arrays(files)
    lines = arrays.select("path", "n_lines", F.posexplode("lines").alias("pos", "line"))
    return lines.where(F.col("pos") < F.col("n_lines")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def file_kind(path: Column) -> Column:
    """'place' or 'vote' by the file's incoming folder, else null."""
    def below(prefixes: tuple[str, ...]) -> Column:
        return reduce(or_, [path.startswith(prefix) for prefix in prefixes])
    return F.when(below(PLACE_PREFIXES), F.lit("place")).when(below(VOTE_PREFIXES), F.lit("vote"))


def headers(files: DataFrame) -> DataFrame:
    """(path, kind, header) with header names stripped and upper-cased;
    header is null for a file with no non-blank first line."""
    first = decoded_files(files).select(
        "path", F.split(F.col("text"), _LINE_END)[0].alias("line"))
    names = F.transform(parse_fields(F.col("line")), lambda x: F.upper(strip_text(F.coalesce(x, F.lit("")))))
    return first.select("path", file_kind(F.col("path")).alias("kind"),
                        F.when(F.coalesce(F.col("line"), F.lit("")) != "", names).alias("header"))


def check_required_columns(files: DataFrame) -> DataFrame:
    """Per file: its kind, the required names its header lacks (sorted) and ok."""
    h = headers(files)
    place_req = F.array(*[F.lit(c) for c in PLACE_REQUIRED])
    vote_req = F.array(*[F.lit(c) for c in VOTE_REQUIRED])
    required = (F.when(F.col("kind") == "place", place_req).when(F.col("kind") == "vote", vote_req)
                .otherwise(F.array().cast("array<string>")))
    present = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(required, present))
    return h.select("path", "kind", missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def field_counts(line: Column) -> Column:
    """Number of fields of a line, quoted commas counted as text."""
    return F.size(_raw_fields(line))


def data_lines(files: DataFrame) -> DataFrame:
    """Data lines with their file's header: (path, kind, header, line_no,
    line, n_fields, n_header).  Files without a header line give no rows.

    The header is taken from the file's own row before its lines are
    exploded, so there is no join back on the path (a file holding most of
    the lines would make that join skewed)."""
    arrays = _line_arrays(files)
    first = F.col("lines")[0]
    names = F.transform(parse_fields(first), lambda x: F.upper(strip_text(F.coalesce(x, F.lit("")))))
    with_header = arrays.select(
        "path", file_kind(F.col("path")).alias("kind"), "lines", "n_lines",
        F.when(F.coalesce(first, F.lit("")) != "", names).alias("header"))
    lines = with_header.where(F.col("header").isNotNull()).select(
        "path", "kind", "header", "n_lines", F.posexplode("lines").alias("pos", "line"))
    lines = lines.where((F.col("pos") >= 1) & (F.col("pos") < F.col("n_lines"))).select(
        "path", "kind", "header", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return lines.withColumn("n_fields", field_counts(F.col("line"))).withColumn("n_header", F.size("header"))


def bad_line_counts(files: DataFrame) -> DataFrame:
    """Per file with a header: data lines, over-long lines (dropped), short
    lines (padded) and kept lines."""
    h = headers(files).where(F.col("header").isNotNull()).select("path")
    d = data_lines(files)
    counts = d.groupBy("path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("n_fields") > F.col("n_header"), True)).alias("too_long"),
        F.count(F.when(F.col("n_fields") < F.col("n_header"), True)).alias("too_short"))
    out = h.join(counts, "path", "left").fillna(0, ["data_lines", "too_long", "too_short"])
    return out.select("path", F.col("data_lines").cast("long"), F.col("too_long").cast("long"),
                      F.col("too_short").cast("long"),
                      (F.col("data_lines") - F.col("too_long")).cast("long").alias("kept"))


def dropped_lines(files: DataFrame) -> DataFrame:
    """Over-long lines with their file and line number, for inspection."""
    d = data_lines(files)
    return d.where(F.col("n_fields") > F.col("n_header")).select("path", "line_no", "line", "n_fields", "n_header")


def _rows_of_kind(lines: DataFrame, kind: str, required: list[str]) -> DataFrame:
    d = lines.where((F.col("kind") == kind) & (F.col("n_fields") <= F.col("n_header")))
    ok = F.lit(True)
    for name in required:
        ok = ok & F.array_contains(F.col("header"), F.lit(name))
    d = d.where(ok).withColumn("fields", parse_fields(F.col("line")))
    cols = []
    for name in required:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        cols.append(F.get(F.col("fields"), idx - 1).alias(name.lower()))
    return d.select("path", F.col("line_no").alias("source_line"), *cols)


def place_file_rows(files: DataFrame) -> DataFrame:
    """Rows of the place-listing files whose header has every required column; values stay text."""
    return place_rows(data_lines(files))


def place_rows(lines: DataFrame) -> DataFrame:
    """``place_file_rows`` from data lines with their header."""
    rows = _rows_of_kind(lines, "place", PLACE_REQUIRED)
    return rows.select("path", "source_line", "name", "zona", "localidade", "endereco", "bairro",
                       "latitude", "longitude")


def vote_file_rows(files: DataFrame) -> DataFrame:
    """Rows of the vote-count files whose header has every required column; number columns hold the integer written, else null."""
    return vote_rows(data_lines(files))


def vote_rows(lines: DataFrame) -> DataFrame:
    """``vote_file_rows`` from data lines with their header."""
    rows = _rows_of_kind(lines, "vote", VOTE_REQUIRED)
    cols = []
    for name in VOTE_REQUIRED:
        c = F.col(name.lower())
        cols.append(integer_text(c).try_cast(VOTE_INTEGER_COLUMNS[name]).alias(name.lower())
                    if name in VOTE_INTEGER_COLUMNS else c)
    out = rows.select("path", "source_line", *cols)
    return out.select("path", "source_line", "ano_eleicao", "nr_turno", "nr_secao", "ds_cargo", "nr_votavel",
                      "nm_votavel", "qt_votos", "nm_local_votacao", "nm_municipio")


def rejected_files(files: DataFrame, kind: str) -> DataFrame:
    """Files of ``kind`` rejected for missing required columns."""
    return check_required_columns(files).where((F.col("kind") == kind) & ~F.col("ok"))


def transcoded(files: DataFrame) -> DataFrame:
    """(path, charset, text, lines): decoded text with every line end as LF."""
    dec = decoded_files(files).withColumn("text", normalize_line_ends(F.col("text")))
    lines = (F.length(F.col("text")) - F.length(F.regexp_replace(F.col("text"), "\n", ""))).cast("long")
    return dec.select("path", "charset", "text", lines.alias("lines"))
