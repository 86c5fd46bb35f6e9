"""Find near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits.  To
find the links without comparing all pairs, the fingerprint is cut into parts;
a pair within the allowed distance is within a smaller one in some part.  The
points of a covering code are the anchors of a part: every fingerprint has an
anchor within the code's covering radius, its home.  A fingerprint also visits
each anchor within that radius plus the part's distance, and so meets the home
of every fingerprint that close.  Visitors are compared with residents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.components import components
from urnaflow.llm.shared import id_and_text, map_texts
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

#: Lowest bit and width of each part of a fingerprint.
PARTS = ((0, 21), (21, 21), (42, 22))
#: Residents that are held in memory at once for an anchor; more are dealt into several groups.
RESIDENTS = 20_000
#: Fingerprint pairs compared in one step, which bounds memory.
PAIRS = 2_000_000
#: The anchors of a part are the code words of the Hamming code of length 15 in its low bits, with any high bits:
#: a perfect code, so its covering radius is 1.
_CODE_BITS, _RADIUS = 15, 1


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles, as an unsigned 64-bit number.

    Words are split at ASCII white space after A to Z are lower-cased.  A bit
    is set if more than half of the shingles' XXH64 values (seed 42) have it.
    Shorter texts have one shingle of all words; without words it is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                       for a, b in zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@cache
def _syndromes() -> np.ndarray:
    """For each value of the coded bits, the bit (from 1) whose flip leads to
    the nearest code word, or 0 for a code word."""
    found = np.zeros(1 << _CODE_BITS, np.uint64)
    for bit in range(_CODE_BITS):
        found[(np.arange(1 << _CODE_BITS) >> bit) & 1 == 1] ^= np.uint64(bit + 1)
    return found


@cache
def _visits(width: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the flips of up to ``reach`` bits that end in an anchor."""
    flips: list[list[int]] = [[] for _ in range(1 << 4)]
    for weight in range(reach + 1):
        for bits in combinations(range(width), weight):
            flip = sum(1 << b for b in bits)
            flips[int(_syndromes()[flip & ((1 << _CODE_BITS) - 1)])].append(flip)
    return [np.array(f, np.uint64) for f in flips]


def anchors(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, fingerprint, resident) rows: each fingerprint at its home in
    each part, and as a visitor at every anchor in reach."""
    found = []
    for part, (low, width) in enumerate(PARTS):
        values = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        syndromes = _syndromes()[values & np.uint64((1 << _CODE_BITS) - 1)]
        name = np.uint64(part << 32)
        home = values ^ np.where(syndromes > 0, np.uint64(1) << (np.maximum(syndromes, 1) - np.uint64(1)),
                                 np.uint64(0))
        found.append((home | name, prints, np.ones(len(prints), bool)))
        for syndrome, flips in enumerate(_visits(width, _RADIUS + max_distance // len(PARTS))):
            here = syndromes == syndrome
            at = (values[here][:, None] ^ flips[None, :]) | name
            found.append((at.ravel(), np.repeat(prints[here], len(flips)), np.zeros(at.size, bool)))
    return tuple(np.concatenate(column) for column in zip(*found))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that connect the same nodes: one from each node
    to the smallest node it can reach."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (differ := root[u] != root[v]).any():
        u, v = u[differ], v[differ]
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _compare(max_distance: int):
    """Compare visitors with residents in rows sorted by anchor, residents
    first; what one batch leaves of its last anchor's residents is carried on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.int64)
        for batch in batches:
            key, value = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "print"))
            visitor = batch.column("visitor").to_numpy(zero_copy_only=False)
            residents = np.concatenate((kept, np.stack((key[~visitor], value[~visitor]))), axis=1)
            keys, values = key[visitor], value[visitor]
            first, last = np.searchsorted(residents[0], keys), np.searchsorted(residents[0], keys, side="right")
            links = []
            upto = np.cumsum(last - first)
            done = 0
            while done < len(keys):
                until = max(done + 1, int(np.searchsorted(upto, (upto[done - 1] if done else 0) + PAIRS, side="right")))
                sizes = (last - first)[done:until]
                offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                other = residents[1][np.repeat(first[done:until], sizes) + offsets]
                own = np.repeat(values[done:until], sizes)
                near = (np.bitwise_count((own ^ other).view(np.uint64)) <= max_distance) & (own != other)
                links.append(forest(own[near], other[near]))
                done = until
            kept = residents[:, residents[0] == key[-1]] if len(key) else kept
            if links:
                u, v = forest(*map(np.concatenate, zip(*links)))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return run


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (``print``) within
    ``max_distance`` bits of each other, without listing all pairs.

    An anchor with more residents than fit in memory is dealt into groups, and
    its visitors go to each of them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for first in range(0, len(values), 4096):
                at, value, resident = anchors(values[first:first + 4096], max_distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at.view(np.int64)), pa.array(value.view(np.int64)), pa.array(~resident)],
                    ["anchor", "print", "visitor"])

    placed = prints.mapInArrow(place, "anchor long, print long, visitor boolean")
    crowded = (placed.where("not visitor").groupBy("anchor").count().where(F.col("count") > RESIDENTS)
               .select("anchor", F.ceil(F.col("count") / RESIDENTS).cast("int").alias("groups")))
    groups = F.coalesce("groups", F.lit(1))
    dealt = placed.join(broadcast_if_small(crowded), "anchor", "left").select(
        "print", "visitor", "anchor",
        F.explode(F.when(F.col("visitor"), F.sequence(F.lit(0), groups - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("print"), groups).cast("int")))).alias("group"))
    dealt = dealt.select(F.col("anchor").bitwiseOR(F.shiftleft(F.col("group").cast("long"), 34)).alias("place"),
                         "print", "visitor")
    return (dealt.repartition("place").sortWithinPartitions("place", "visitor")
            .mapInArrow(_compare(max_distance), "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.  Texts without words, null ones too, share the
    fingerprint zero.  Copies share a fingerprint and are compared once."""
    if not 0 <= max_distance < 3 * len(PARTS):
        raise ValueError(f"max_distance must be from 0 to {3 * len(PARTS) - 1}")

    def row(text: str | None) -> tuple[int]:
        value = fingerprint(text, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    marked = materialize(map_texts(id_and_text(docs, id_col, text_col), row, "print long"))
    distinct = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("low")))
    found = components(near_links(distinct.select("print"), max_distance))
    # Only fingerprints with a link are in the components; all others stand alone.
    named = distinct.join(found, distinct["print"] == found["node"], "left").select(
        "print", "low", F.coalesce("component", "print").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    names = broadcast_if_small(named.join(lowest, "component").select("print", "component_id"))
    return marked.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
