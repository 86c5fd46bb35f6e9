"""Pack tokenised documents into training sequences of one length.

Documents are gathered until they fill a set of windows, and the set is divided
by Karmarkar-Karp differencing: each document starts as a partition of its own
with one filled window, and the two partitions with the largest imbalance are
merged so that full windows of one meet empty windows of the other.  That gives
windows of nearly equal length.  If one exceeds the capacity all the same, the
set is divided again into one more window.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from urnaflow.llm.shared import id_and_text

CAPACITY = 4096
#: Windows that are filled together, and tokens left free in each of them for what imbalance remains.
WINDOWS = 128
SLACK = 48
_LATIN_END = "\u0250"
#: Byte-level vocabularies write a byte as a printable character: itself where it has one, else from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Words whose ids a worker remembers, and the longest such word in bytes; longer ones are encoded each time.
CACHED_WORDS, CACHED_BYTES = 200_000, 48
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class _WordIds(dict):
    """Ids of lower-case words, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # punctuation is split off a letter
            return self[word[:-1]] + self[word[-1:]]
        text = word.decode()
        if word.isalpha():  # ASCII letters only
            ids = [t.id for t in self.tokenizer.model.tokenize(text)]
        elif text.isalpha() and max(text) < _LATIN_END and "\u0130" not in text:
            ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(_BYTE_NAMES.__getitem__,
                                                                           text.lower().encode())))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= CACHED_BYTES:
            self[word] = found
        return found


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit numbers.

    A text's ids are those of its words in a row if the tokenizer drops white
    space, ignores the case of letters, and keeps letters apart from
    punctuation, as the word-level BPE vocabularies with word ends do.  So each
    frequent word is encoded once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known = _WordIds(self.tokenizer)

    def encode(self, text: str | None, end: int) -> bytes:
        """The ids of a text, followed by the id ``end``."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        last = np.array([end], "<u4").tobytes()
        data = (text or "").encode()
        if b"<|" in data:  # special tokens are matched as they are written
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + last
        return b"".join([*map(self.known.__getitem__, data.lower().split()), last])


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def divide(lengths: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp differencing: indexes of ``lengths`` in up to ``windows``
    sets with nearly equal sums."""
    sets = [[k] for k in range(len(lengths))]
    # Partial partitions by imbalance; each lists (sum, set) of its filled windows in rising order.
    heap = [(-length, k, [(length, k)]) for k, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, large = heapq.heappop(heap)
        _, _, small = heapq.heappop(heap)
        if len(large) < len(small):
            large, small = small, large
        empty = windows - len(large)
        merged = small[-empty:] if empty else []  # the fullest windows meet empty ones, the others the least full
        for (a, k), (b, other) in zip(large, reversed(small[:len(small) - len(merged)])):
            sets[k] += sets[other]
            merged.append((a + b, k))
        merged = sorted(merged + large[len(small) - min(empty, len(small)):])
        least = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[-1][0], order, merged))
    return [sets[k] for _, k in heap[0][2]] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Divide pieces into as few windows as near-equal sums allow within the
    capacity; the number of windows rises until none exceeds it."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        sets = divide(lengths, windows)
        if max(sum(lengths[k] for k in s) for s in sets) <= capacity:
            return sets
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = 2, windows: int = WINDOWS,
                   keep_encoder: bool = True) -> DataFrame:
    """One row for each piece of a document: where it starts in its document,
    its length and ids (``tokens``, unsigned 32-bit little-endian), and its
    sequence and offset there.

    Every document ends with ``end_id``, so a null or empty text still has one
    token.  Only documents longer than the capacity are cut, and the one with
    which a set of windows is full.  Documents are packed where they lie,
    without a shuffle; each partition leaves at most one window partly empty.
    Rows that repeat are packed each time.

    Workers keep the tokenizer and the words they know for their next partition.
    Without ``keep_encoder`` they drop them after each, which takes more time but
    leaves the memory to what the application does next."""
    target = max(1, windows * (capacity - min(SLACK, capacity // 16)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, ids, tokens of the document)
        held = 0

        def place(sets: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in sets:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, len(ids) // 4, total, sequence, offset, ids))
                    offset += len(ids) // 4
                sequence += 1
            names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens")
            return pa.RecordBatch.from_arrays(
                [pa.array(v, pa.binary() if n == "tokens" else pa.int64()) for n, v in zip(names, zip(*rows))], names)

        def packed() -> pa.RecordBatch:
            sets = fill_windows([len(p[2]) // 4 for p in waiting], capacity)
            return place([[waiting[k] for k in s] for s in sets])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = _encoder(tokenizer_path).encode(text.as_py(), end_id)
                total, start = len(ids) // 4, 0
                while total - start >= capacity:  # a full sequence of one document
                    yield place([[(doc_id, start, ids[4 * start:4 * (start + capacity)], total)]])
                    start += capacity
                while start < total:
                    taken = min(total - start, target - held)
                    waiting.append((doc_id, start, ids[4 * start:4 * (start + taken)], total))
                    start, held = start + taken, held + taken
                    if held == target:
                        yield packed()
                        waiting, held = [], 0
        if waiting:
            yield packed()
        if not keep_encoder:
            _encoder.cache_clear()

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)
