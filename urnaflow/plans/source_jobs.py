"""Jobs over the incoming raw CSV files (the ``source_files`` table)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.session import materialize, scratch_path
from urnaflow.sinks import files as file_sink
from urnaflow.sinks.tables import replace_table
from urnaflow.sources import charsets, csv_files, encodings, tables


def detect_file_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charset guess and confidence per raw file, from its first 512 KiB."""
    return encodings.detect_encodings(tables.source_files(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns missing from each raw file's header."""
    return csv_files.check_required_columns(tables.source_files(spark, tables_dir))


def skip_bad_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file line counts; the dropped over-long lines are written to
    ``out_dir/dropped_lines`` for inspection."""
    out_dir = out_dir or scratch_path(spark, "csv")
    src = tables.source_files(spark, tables_dir)
    replace_table(csv_files.dropped_lines(src), f"{out_dir}/dropped_lines")
    return csv_files.bad_line_counts(src)


def load_place_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place rows of the raw listing files; files lacking a required column
    are written to ``out_dir/rejected_files``."""
    out_dir = out_dir or scratch_path(spark, "csv")
    src = tables.source_files(spark, tables_dir)
    replace_table(csv_files.rejected_files(src, "place"), f"{out_dir}/rejected_files")
    return csv_files.place_file_rows(src)


def load_vote_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed vote rows of the raw vote files; files lacking a required column
    are written to ``out_dir/rejected_files``."""
    out_dir = out_dir or scratch_path(spark, "csv")
    src = tables.source_files(spark, tables_dir)
    replace_table(csv_files.rejected_files(src, "vote"), f"{out_dir}/rejected_files")
    return csv_files.vote_file_rows(src)


HISTORY_COLUMNS = ["source_file", "source_line", "ano_eleicao", "nr_turno", "nr_secao", "ds_cargo", "nr_votavel",
                   "nm_votavel", "qt_votos", "nm_local_votacao", "nm_municipio"]


def union_history(frames: list[DataFrame]) -> DataFrame:
    """Stack vote-line frames by column name, keeping every line."""
    if not frames:
        raise ValueError("no vote files to stack")
    return reduce(lambda a, b: a.unionByName(b), [f.select(*HISTORY_COLUMNS) for f in frames])


def union_vote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote-line history plus the lines of newly arrived raw vote files.  With
    neither a history nor a vote file there is nothing to stack, and the job fails."""
    history = tables.ballot_counts(spark, tables_dir)
    files = tables.source_files(spark, tables_dir)
    if history.isEmpty() and files.where(csv_files.file_kind(F.col("path")) == "vote").isEmpty():
        raise ValueError("no vote files to stack")
    new = csv_files.vote_file_rows(files).withColumnRenamed("path", "source_file")
    return union_history([history, new])


def transcode_source_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every raw file to UTF-8 with LF line ends, written as
    ``<stem>_utf8<ext>`` under ``out_dir`` (a folder separate from the
    sources, mirroring their sub-folders); return (path, charset, text, lines).

    Each file is decoded once.  Files go through Spark's committed writer
    (temporary names until the task commits), so a retried task leaves no partial
    file; each written file's bytes are the UTF-8 encoding of ``text``."""
    out_dir = out_dir or scratch_path(spark, "utf8")
    converted = materialize(csv_files.transcoded(tables.source_files(spark, tables_dir)))
    target = F.regexp_replace(F.col("path"), r"^(.*?)(\.[^./]*)?$", "$1_utf8$2")
    file_sink.write_named_texts(converted.select(target.alias("target"), F.col("text").alias("value")), out_dir)
    return converted


def audit_declared_charsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charset that each delivered file's bytes suggest, beside the declared one."""
    return charsets.audit_declared(tables.delivered_files(spark, tables_dir))
