"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import urnaflow


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@cache
def _archive() -> str:
    """A zip file of this package's code, in a folder of its own."""
    package = Path(urnaflow.__file__).parent
    target = Path(tempfile.mkdtemp(prefix="urnaflow-code-")) / "urnaflow.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for file in package.rglob("*.py"):
            archive.write(file, file.relative_to(package.parent))
    return str(target)


_SENT_TO: set[str] = set()


def send_code() -> None:
    """Let Spark hand this package to its Python workers, once for each
    application, so that they need no installation of it."""
    context = SparkSession.active().sparkContext
    if context.applicationId not in _SENT_TO:
        context.addPyFile(_archive())
        _SENT_TO.add(context.applicationId)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``, so
    that other columns are pruned and their names cannot clash."""
    send_code()
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def map_texts(docs: DataFrame, row: Callable[[str | None], tuple], schema: str) -> DataFrame:
    """Apply ``row`` to every text of (doc_id, text) rows; ``schema`` names the
    values that it returns, which follow doc_id."""
    target = StructType.fromDDL("doc_id bigint, " + schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*(row(text.as_py()) for text in batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(values, arrow.field(k).type)
                                               for k, values in enumerate(found, 1))], schema=arrow)

    return docs.mapInArrow(run, target)


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
