"""Remove passages that repeat lines seen before, in any document.

Each run of three lines is a window, and so is the whole of a shorter text.  A
window that occurs more than once keeps its first occurrence, by document id and
line, and all lines that a later occurrence covers are removed.  Overlapping
windows merge, so a long repeated passage goes as a whole, while a single line
that happens to recur in longer texts stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from urnaflow.llm.shared import id_and_text
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

WINDOW = 3


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """The texts without the lines whose numbers are listed."""
    def cut(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([cut(t, n) for t, n in zip(texts, removed)], dtype=object)


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, text without the lines removed,
    n_lines, and ``removed``, their numbers from 0 in rising order.

    No line vanishes from the collection: what is removed has an earlier
    occurrence, and the earliest stays.  Windows of white space only are left
    alone.  A text with fewer lines than a window goes if an earlier text is
    equal.  A null text stays null and has no lines.  Rows that repeat an id and
    text are taken for one document: all of them keep the same lines."""
    docs = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    content = F.array_join(F.slice("lines", F.col("start") + 1, window), "\n")
    last_start = F.greatest(F.size("lines") - window, F.lit(0))
    size = F.least(F.size("lines"), F.lit(window))
    # Two hashes: one of 64 bits alone would meet by chance among some billions of windows.
    windows = materialize(
        docs.select("doc_id", "digest", F.split("text", "\n", -1).alias("lines")).where("lines is not null")
        .select("doc_id", "digest", "lines", F.explode(F.sequence(F.lit(0), last_start)).alias("start"))
        .select("doc_id", "digest", "start", size.alias("size"), content.alias("content"))
        .where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "digest", "start", "size", F.xxhash64("content").alias("h1"),
                F.xxhash64(F.lit("second"), "content").alias("h2")))
    place = F.struct("doc_id", "digest", "start")
    repeated = broadcast_if_small(windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                                  .where("first != last").drop("last"))
    covered = (windows.join(repeated, ["h1", "h2"]).where(place != F.col("first"))
               .select("doc_id", "digest", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("line"))
               .groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("same"))
               .agg(F.array_sort(F.collect_set("line")).alias("removed")))
    here = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same"))
    return docs.join(broadcast_if_small(covered), here, "left").select(
        "doc_id", _without("text", "removed").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
