"""Find documents whose text is equal but for white space.

Only fingerprints travel at first.  Each batch of documents sends its sorted
fingerprints, Golomb-coded, to the owners of their hash ranges.  An owner
answers each message with a bitmap of the fingerprints that others have too.
The documents so marked are the suspects, and only their texts are shuffled and
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.shared import id_and_text, map_texts
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

#: Fingerprints that one owner is to hold, about; the number of owners follows the documents'.
PER_OWNER = 500_000
#: Documents whose fingerprints go into one exchange of messages, as a power of two.
BATCH_BITS = 16


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with each run of ASCII white space as one space; null
    as empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return data and b" "
    return b" " * data[:1].isspace() + b" ".join(words) + b" " * data[-1:].isspace()


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct numbers by their gaps, with a power of two as the
    divisor (Rice's form): remainders of ``width`` bits, and quotients in
    unary.  The two parts are kept apart, so decoding needs no loop."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1.0, float(values[-1]) / len(values)) if len(values) else 1.0
    width = min(63, max(0, int(np.log2(mean))))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    remainders = np.unpackbits(gaps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little",
                               count=width)
    return width, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    low = np.zeros((count, 64), np.uint8)
    low[:, :width] = bits
    low = np.packbits(low, axis=1, bitorder="little").view("<u8").ravel()
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def _sorted_by_owner(shas: pd.Series, owners: int) -> tuple[np.ndarray, ...]:
    """The distinct 64-bit fingerprints in order, each document's place among
    them, how many documents have each, and where each owner's range starts."""
    prints = np.array([int(s[:16], 16) for s in shas], np.uint64)
    distinct, place, counts = np.unique(prints, return_inverse=True, return_counts=True)
    owner = (distinct >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
    return distinct, place, counts, np.searchsorted(owner, np.arange(owners + 1))


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup rows in order, so that each frame holds one whole batch."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for batch, part in frame.groupby("batch"):
            if held and held[0]["batch"].iloc[0] != batch:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)


def _messages(owners: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _batches(frames):
            distinct, _, counts, starts = _sorted_by_owner(frame["sha"], owners)
            rows = []
            for k in np.flatnonzero(np.diff(starts)):
                mine = slice(starts[k], starts[k + 1])
                rows.append((k, frame["batch"].iloc[0], starts[k + 1] - starts[k], *golomb_encode(distinct[mine]),
                             np.packbits(counts[mine] > 1).tobytes()))
            yield pd.DataFrame(rows, columns=["owner", "batch", "n", "width", "unary", "remainders", "repeated"])

    return run


_PLACES = "doc_id string, row long, batch long, sha string, owner int, place int"


def _places(owners: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _batches(frames):
            _, place, _, starts = _sorted_by_owner(frame["sha"], owners)
            owner = np.searchsorted(starts, place, side="right") - 1
            yield frame.assign(owner=owner, place=place - starts[owner])[["doc_id", "row", "batch", "sha", "owner", "place"]]

    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply to each of its messages: bit k is set if another
    message, or another document of the same batch, has fingerprint k."""
    prints = [golomb_decode(*m) for m in zip(messages["n"], messages["width"], messages["unary"],
                                             messages["remainders"])]
    _, inverse, counts = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum([len(p) for p in prints])[:-1])
    replies = [np.packbits(s | np.unpackbits(np.frombuffer(own, np.uint8), count=len(s)).astype(bool)).tobytes()
               for s, own in zip(shared, messages["repeated"])]
    return pd.DataFrame({"owner": messages["owner"], "batch": messages["batch"], "bitmap": replies})


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, keep_id (the smallest id of the
    documents with its text), group_size, kept, text_sha256.

    A null text counts as empty.  One document of each group is kept, also if
    rows repeat its id.  One without an id is kept only if none of its group
    has an id; keep_id is then null."""
    docs = id_and_text(docs, id_col, text_col)
    signed = (map_texts(docs, lambda text: (sha256(normalised(text)).hexdigest(),), "sha string")
              .withColumn("row", F.monotonically_increasing_id()))
    signed = materialize(signed.withColumn("batch", F.shiftright("row", BATCH_BITS)))
    owners = max(1, -(-signed.count() // PER_OWNER))
    prints = signed.select("row", "batch", "sha")
    replies = (prints.mapInPandas(_messages(owners), "owner int, batch long, n int, width int, unary binary, "
                                                     "remainders binary, repeated binary")
               .groupBy("owner").applyInPandas(_answer, "owner int, batch long, bitmap binary"))
    # A bit for each document; its byte is cut out of the reply to the document's batch.
    byte = F.conv(F.hex(F.expr("substring(bitmap, place div 8 + 1, 1)")), 16, 10).cast("int")
    # The id travels as text, because pandas has no integers with nulls.
    marked = (signed.select(F.col("doc_id").cast("string"), *prints.columns)
              .mapInPandas(_places(owners), _PLACES)
              .join(broadcast_if_small(replies), ["owner", "batch"])
              .where(byte.bitwiseAND(F.expr("shiftleft(1, 7 - place % 8)")) != 0))
    suspects = broadcast_if_small(marked.select(F.col("doc_id").cast("long"), "row", "sha"))
    # Only the suspects' texts are read on.  They are combined within each task before they are shuffled; equal bytes
    # make a group.  Rows that merely share a suspect's id fall out as groups of one.
    same = docs.join(suspects.select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sizes = (map_texts(same, lambda text: (data := normalised(text), sha256(data).hexdigest()), "same binary, sha string")
             .groupBy("same", "sha").agg(F.count("*").alias("group_size")).where("group_size > 1").drop("same"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = (suspects.groupBy("sha").agg(first)
              .join(sizes, "sha").select("sha", "first.doc_id", "first.row", "group_size"))
    groups = broadcast_if_small(groups.toDF("sha", "keep_id", "keep_row", "group_size"))
    alone = F.col("group_size").isNull()
    return signed.join(groups, "sha", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), F.col("sha").alias("text_sha256"))
