"""Reject repetitive and incompressible text by its compression ratio.

Natural text shrinks by a factor that depends mostly on its length, because a
longer text gives the compressor more to refer back to.  A document far above
that factor repeats itself; one far below it is random data or its base64 form.
Equal chunks are measured too, so that a bad half is not hidden by a good one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from urnaflow.llm.shared import id_and_text, map_texts

#: (bytes from which the band holds, lowest ratio, highest ratio) of raw to compressed size.  Texts shorter than
#: the first band are not judged: the frame header dominates there.  From 1 KB, the lowest ratio lies between that of
#: base64 (1.26 at 1 KB, up to 1.33) and that of dense prose: Chinese has 1.31 at 1 KB, Latin scripts 1.6 and more.
BANDS = ((256, 1.05, 3.0), (1024, 1.29, 4.0), (1536, 1.33, 4.0), (2048, 1.38, 4.0), (4096, 1.4, 5.0), (32768, 1.4, 6.0))
#: Longest chunk.  In texts under 2 KB chunks are shorter than 1 KB, where base64 cannot be told from dense prose, so
#: there only repetition and random bytes show.
CHUNK_BYTES = 2048
#: Share of the chunks outside their band from which a document is rejected.
BAD_CHUNKS = 0.5
SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\v\f\r"
WINDOW = 8


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def _ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def _band(size: int) -> tuple[int, float, float] | None:
    return next((b for b in reversed(BANDS) if size >= b[0]), None)


def _chunks(data: bytes) -> list[bytes]:
    """The whole of a text in equal chunks; none if they would be too short to
    judge.  Their number is even, so that no chunk lies across the middle."""
    count = 2 * -(-len(data) // (2 * CHUNK_BYTES)) if len(data) >= 2 * BANDS[0][0] else 0
    return [data[len(data) * k // count:len(data) * (k + 1) // count] for k in range(count)]


def compression_verdict(data: bytes) -> tuple[float | None, float, str | None]:
    """(ratio of the whole, share of chunks outside their band, reason to
    reject or null)."""
    band = _band(len(data))
    if band is None:
        return None, 0.0, None
    ratio = _ratio(data)
    chunks = [(_ratio(chunk), *_band(len(chunk))[1:]) for chunk in _chunks(data)]
    repetitive = sum(r > highest for r, _, highest in chunks) / max(1, len(chunks))
    random = sum(r < lowest for r, lowest, _ in chunks) / max(1, len(chunks))
    reason = None
    if ratio > band[2] or repetitive >= BAD_CHUNKS:
        reason = "repetitive"
    elif ratio < band[1] or random >= BAD_CHUNKS:
        reason = "incompressible"
    return ratio, repetitive + random, reason


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` (a power of two) words which
    occurs at least twice in the list; all occurrences count."""
    if len(words) <= window:
        return 0
    names = dict(zip(dict.fromkeys(words), range(len(words))))
    if len(names) == len(words):
        return 0
    rank = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    mixed = (rank + 1).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    size = 1
    while size < window:  # a quick look: hashes of whole windows that all differ rule out any repeat
        mixed = mixed[:-size] * np.uint64(0xBF58476D1CE4E5B9) + mixed[size:]
        size *= 2
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    size = 1
    while size < window:  # number the runs of 2, 4, 8 words by pairs of shorter runs
        pairs = rank[:-size] * (int(rank.max()) + 1) + rank[size:]
        distinct, rank, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
        size *= 2
    starts = np.flatnonzero(counts[rank] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def _measure(text: str | None) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes are split at the six ASCII whitespace characters only
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(WHITESPACE):
            repeated_lines += line in seen
            seen.add(line)
    repeated_words = repeated_window_words(words)
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    ratio, bad_chunks, reason = compression_verdict(data)
    return (len(words), len(text) - sum(map(text.count, WHITESPACE)), sum(map(text.count, SYMBOLS)), repeated_lines,
            repeated_words, failed, not failed and reason is None, ratio, bad_chunks, reason)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with its counts and the verdict ``kept``.

    A document fails at once (``base_failed``) with fewer than 20 words or with
    more than 30 % of its words in repeated runs of eight; else its compression
    ratios decide, and ``reason`` says why it was rejected.  A null text counts
    as empty and fails.  Rows that repeat are judged like any other."""
    return map_texts(id_and_text(docs, id_col, text_col), _measure,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, kept boolean, compression_ratio double, bad_chunk_share double, "
                     "reason string")
