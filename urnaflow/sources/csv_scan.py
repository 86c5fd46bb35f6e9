"""Reading a folder of CSV files with Spark's CSV reader.

Spark applies one header, by position, to every file of a read, which would
silently swap columns of files whose headers are ordered differently.  The
scan therefore reads each file's first line, groups the files by header, and
runs one ``spark.read.csv`` per group, so large files still split across
tasks.  Columns are matched case-insensitively, the required ones selected,
and the groups stacked by name.  Lines with more fields than the header are
dropped; shorter lines are padded with nulls.  The scan switches the
session's CSV parser column pruning off, which that rule needs.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.sources.csv_files import field_counts


class MissingColumnError(ValueError):
    pass


def list_csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> list[str]:
    """Paths of the CSV files directly in ``folder`` (file listing only; the
    contents are not read)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "false").load(folder).select("path")
    return sorted(r.path for r in listing.collect())


# Charsets Spark's CSV reader accepts without legacy settings.
SPARK_CHARSETS = {"utf-8", "iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _header(spark: SparkSession, path: str, encoding: str) -> tuple[str, ...]:
    """The whole first line of a file, however long it is."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine() or ""
    finally:
        stream.close()
    line = line.lstrip("\ufeff")
    if not line:
        return ()
    return tuple(f.strip() for f in next(csv.reader([line])))


def headers_of(spark: SparkSession, paths: list[str], encoding: str, threads: int = 16) -> dict[str, tuple]:
    """Headers of many files, read concurrently from the driver (only
    the first line of each file)."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(zip(paths, pool.map(lambda p: _header(spark, p, encoding), paths)))


def csv_folder_scan(spark: SparkSession, folder: str, required: list[str], encoding: str = "UTF-8",
                    glob: str = "*.csv") -> DataFrame:
    """Rows of every CSV file in ``folder`` with the ``required`` columns
    (lower-cased names, text values) plus ``source_file`` and
    ``source_order``, which increases with the line order inside a file, so
    (source_file, source_order) orders rows as the files list them.

    Fails when there is no file, or when a file lacks a required column."""
    if encoding.lower() not in SPARK_CHARSETS and spark.conf.get("spark.sql.legacy.javaCharsets", "false") != "true":
        raise ValueError(f"Spark's CSV reader does not read {encoding}; convert the files to UTF-8 first "
                         "(see transcode_source_files) or enable spark.sql.legacy.javaCharsets")
    # With parser column pruning, a line with too many fields is only seen
    # as malformed when every column is parsed; the drop rule needs that.
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    files = list_csv_files(spark, folder, glob)
    if not files:
        raise FileNotFoundError(f"no {glob} files in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers_of(spark, files, encoding).items():
        groups.setdefault(header, []).append(path)
    frames = []
    for header, paths in groups.items():
        upper = [h.upper() for h in header]
        missing = [c for c in required if c.upper() not in upper]
        if missing:
            raise MissingColumnError(f"{paths[0]} lacks {', '.join(missing)}")
        names = [f"c{i}" for i in range(len(header))]
        schema = ", ".join(f"`{n}` string" for n in names) + ", `_corrupt` string"
        df = (spark.read.schema(schema).option("header", "true").option("escape", '"')
              .option("encoding", encoding).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt").csv(paths))
        # Over-long lines land in _corrupt; keep short ones (padded with nulls).
        long_line = F.col("_corrupt").isNotNull() & (field_counts(F.col("_corrupt")) > F.lit(len(header)))
        cols = [F.col(names[upper.index(c.upper())]).alias(c.lower()) for c in required]
        frames.append(df.where(~long_line).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.monotonically_increasing_id().alias("source_order"), *cols))
    return reduce(lambda a, b: a.unionByName(b), frames)
