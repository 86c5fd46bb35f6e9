"""Find and collapse runs: stretches of words that repeat with a fixed period.

Periods are searched in octaves, 1, 2-3, 4-7 and so on.  For each octave a text
is laid out in overlapping tiles as long as a few of its longest periods, and
each tile is solved by itself: Z-functions on both sides of a boundary in it tell
how far every shift of the octave matches, forwards and backwards.  A tile sees at
most a part of a long run, so the fragments are shuffled by document and period
and joined to whole runs where they share a full period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urnaflow.llm.shared import id_and_text
from urnaflow.operators.star import broadcast_if_small

#: Words that must match before a tile's Z-functions are computed.
SEED = 8
#: Words after a boundary that a tile has at least.
TILE = 128
#: Texts that a task takes at once.
TEXTS = 1000


def z_function(values: list) -> list[int]:
    """How many values from each position on equal those from the start on."""
    n = len(values)
    z = [0] * n
    left = right = 0
    for k in range(1, n):
        size = min(z[k - left], right - k) if k < right else 0
        while k + size < n and values[size] == values[k + size]:
            size += 1
        z[k] = size
        if k + size > right:
            left, right = k, k + size
    return z


def solve_tile(tile: np.ndarray, boundary: int, shifts: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
    """(period, start, end) in the tile of the stretch around ``boundary`` that has
    each of ``shifts`` as a period, and whether that is its smallest one."""
    after = tile[boundary:].tolist()
    forward = np.array(z_function(after))
    before = tile[:boundary].tolist()[::-1]
    top = int(shifts[-1])
    back = z_function([*before, None, *tile[:boundary + top].tolist()[::-1]])
    # The first shift that reaches a position is the smallest period of the words up to there.
    reach = np.maximum.accumulate((np.arange(len(after)) + forward)[1:])
    smallest = np.searchsorted(reach, shifts) + 1
    for q, least in zip(shifts.tolist(), smallest.tolist()):
        behind = min(back[boundary + 1 + top - q], boundary)
        yield q, boundary - behind, boundary + q + int(forward[q]), least == q or q % least > 0


def fragments(words: np.ndarray, ends: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of parts of runs in texts laid end to end.

    ``ends`` are the positions after each text, whose last value occurs nowhere
    else.  Parts that end inside their tile and are too short for a run are left
    out; of a long run, neighbouring parts share at least one period."""
    sizes = np.diff(ends, prepend=0)
    octave = 1
    while len(sizes) and octave * min_periods < sizes.max():
        stride, n = (min_periods - 2) * octave, len(words)
        long_enough = np.repeat(sizes > octave * min_periods, sizes)
        boundaries = np.arange(0, n, stride)
        boundaries = boundaries[long_enough[boundaries]]
        seed = min(octave, SEED)
        found = []
        for at in np.array_split(boundaries, len(boundaries) * octave // 500_000 + 1):
            at, shift = np.repeat(at, octave), np.tile(np.arange(octave, 2 * octave), len(at))
            for k in range(seed):
                inside = at + shift + k < n
                at, shift = at[inside], shift[inside]
                same = words[at + k] == words[at + shift + k]
                at, shift = at[same], shift[same]
            found.append((at, shift))
        at, shift = (np.concatenate(column) for column in zip(*found))
        text = np.searchsorted(ends, at, side="right")
        inside = at + shift < ends[text]
        at, shift, text = at[inside], shift[inside], text[inside]
        tiles, first = np.unique(at, return_index=True)
        covered = np.zeros(2 * octave, np.int64)  # how far each period is followed already
        for boundary, shifts, stop, size in zip(tiles.tolist(), np.split(shift, first[1:]), ends[text[first]].tolist(),
                                                sizes[text[first]].tolist()):
            shifts = shifts[boundary + stride + shifts + seed > covered[shifts]]
            if not len(shifts):
                continue
            low, high = max(boundary - stride, stop - size), min(boundary + max(5 * stride, TILE), stop)
            for q, start, end, smallest in solve_tile(words[low:high], boundary - low, shifts):
                covered[q] = low + end
                cut = start == 0 or end == high - low
                if smallest and (cut or end - start >= max(min_words, min_periods * q)):
                    yield q, low + start, low + end
        octave *= 2


def _numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, equal for equal words, each text closed
    by a number of its own; and the positions after each text."""
    numbers: dict[bytes, int] = {}
    words: list[int] = []
    ends = []
    for text in texts:
        split = text.split()  # of bytes: only at the six ASCII blanks
        for word in set(split).difference(numbers):
            numbers[word] = len(numbers)
        words += map(numbers.__getitem__, split)
        words.append(-1 - len(ends))
        ends.append(len(words))
    return np.array(words, np.int64), np.array(ends, np.int64)


def _fragments_of_texts(min_words: int, min_periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                words, ends = _numbered_words(part.column("text").cast(pa.binary()).fill_null(b"").to_pylist())
                found = np.array(list(fragments(words, ends, min_words, min_periods)), np.int64).reshape(-1, 3)
                text = np.searchsorted(ends, found[:, 1], side="right")
                offset = np.concatenate(([0], ends))[text]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), part.column("digest").take(pa.array(text)),
                     pa.array(found[:, 0]), pa.array(found[:, 1] - offset), pa.array(found[:, 2] - offset)],
                    ["doc_id", "digest", "period", "start", "end"])

    return run


@F.pandas_udf(StructType().add("text", "string").add("n_words", "long"))
def _collapsed(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    """The words outside the ``repeated`` ranges (start and end in turn), joined by
    single spaces, and the number of all words."""
    def collapse(text: str | None, ranges: np.ndarray | None) -> tuple[str, int]:
        words = [] if text is None else text.encode().split()
        size = len(words)
        if ranges is not None:
            keep = np.ones(size, bool)
            for start, end in ranges.reshape(-1, 2):
                keep[start:end] = False
            words = [words[k] for k in np.flatnonzero(keep)]
        return b" ".join(words).decode(), size

    return pd.DataFrame([collapse(t, r) for t, r in zip(texts, repeated)], columns=["text", "n_words"])


def collapse_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_words, ``runs``, and ``collapsed``,
    the text in which each run is cut to its first period.

    Words are parted by ASCII white space.  A run (start, length, period, in
    words) has its period as smallest one, ``min_periods`` periods and
    ``min_words`` words at least, and no neighbouring word extends it.  Runs are
    ordered by start, then period.  A null or blank text has no words and no
    runs, and collapses to the empty text.  Rows that repeat an id and text get
    equal results, as do those without an id."""
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    docs = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    parts = docs.mapInArrow(_fragments_of_texts(min_words, min_periods),
                            "doc_id long, digest long, period long, start long, end long")
    # Two runs of one period share less than a period; two parts of one run share more.
    same = Window.partitionBy("doc_id", "digest", "period").orderBy("start", "end")
    reached = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    runs = (parts.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(same))
            .groupBy("doc_id", "digest", "period", "run").agg(F.min("start").alias("start"),
                                                              (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(min_words), F.col("period") * min_periods)))
    of_text = (runs.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length")))
                                                    .alias("found"))
               .select(F.col("doc_id").alias("run_id"), F.col("digest").alias("run_digest"),
                       F.transform("found", lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs")))
    joined = docs.join(broadcast_if_small(of_text), F.col("doc_id").eqNullSafe(F.col("run_id"))
                       & (F.col("digest") == F.col("run_digest")), "left")
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    repeated = F.flatten(F.transform("runs", lambda r: F.array(r["start"] + r["period"], r["start"] + r["length"])))
    return (joined.withColumn("kept", _collapsed("text", repeated))
            .select("doc_id", "kept.n_words", F.coalesce("runs", none).alias("runs"), F.col("kept.text").alias("collapsed")))
