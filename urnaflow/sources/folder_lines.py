"""Lines of raw CSV files in a folder, however large a file is.

Spark cuts large files into byte ranges and reads them in several tasks, each up to
the line end after its range.  What needs a whole file (its charset, the numbers of
its lines, its header) comes from a few values for each range, so no task ever holds
a file.  The lines come out as ``csv_files.data_lines`` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize
from urnaflow.sources import csv_files


def _raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path below the folder, start of the byte range, rising row number, bytes)."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.substr(file, F.instr(file, root) + len(root)).alias("path"),
                        F.col("_metadata.file_block_start").alias("range"), F.monotonically_increasing_id().alias("row"),
                        F.col("value").cast("binary").alias("content"))


def folder_data_lines(spark: SparkSession, folder: str, charsets: DataFrame | None = None) -> DataFrame:
    """Data lines of all files below ``folder`` with their file's header.

    ``charsets`` (path, charset) may declare some files' charsets; the others are
    found as for files held in a table.  The lines are stored once, as their numbers
    must come from the same ranges as the lines themselves."""
    raw = materialize(_raw_lines(spark, folder))
    in_file = Window.partitionBy("path").orderBy("range")
    ranges = raw.groupBy("path", "range").agg(
        F.min("row").alias("first"), F.count("*").alias("n"), F.every(F.is_valid_utf8("content")).alias("utf8"),
        F.max(F.when(F.octet_length("content") > 0, F.col("row"))).alias("last"))
    before = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.withColumn("shift", before - F.col("first") + 1)
    files = ranges.groupBy("path").agg(F.every("utf8").alias("utf8"), F.max(F.col("last") + F.col("shift")).alias("n_lines"))
    if charsets is not None:
        files = files.join(charsets.select("path", F.lower("charset").alias("declared")), "path", "left")
    else:
        files = files.withColumn("declared", F.lit(None).cast("string"))
    found = (F.when(F.col("declared").isin(*csv_files.DECLARABLE), F.col("declared")).when(F.col("utf8"), "utf-8")
             .otherwise("windows-1252"))
    known = ranges.select("path", "range", "shift").join(files.select("path", "n_lines", found.alias("charset")), "path")
    lines = raw.join(broadcast_if_small(known), ["path", "range"]).select(
        "path", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "n_lines",
        csv_files.decode_content(F.col("content"), F.col("charset")).alias("line"))
    names = F.transform(csv_files.parse_fields(F.col("line")), lambda x: F.upper(strip_text(F.coalesce(x, F.lit("")))))
    headers = lines.where((F.col("line_no") == 1) & (F.col("line") != "")).select("path", names.alias("header"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line_no") <= F.col("n_lines")))
    return data.join(broadcast_if_small(headers), "path").select(
        "path", csv_files.file_kind(F.col("path")).alias("kind"), "header", "line_no", "line",
        csv_files.field_counts(F.col("line")).alias("n_fields"), F.size("header").alias("n_header"))
