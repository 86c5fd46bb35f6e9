"""Encode text as randomly sampled SentencePiece segmentations, and decode it.

A word can be cut into vocabulary pieces in many ways, and training on varied
cuts makes a model robust.  The ways form a lattice whose nodes are positions in
the word.  Forward filtering sums the weight of all paths up to each node, and
backward sampling then walks from the word's end, choosing each piece by its
share of that sum.  So a segmentation is drawn with exactly its probability.
The random numbers depend on the row's key and the position in its text only,
so each run gives the same pieces however the rows are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from urnaflow.llm.shared import id_and_text, send_code

#: Words whose lattices a worker remembers, at some hundred bytes each, and the length from which a word, the
#: whole text where there are no blanks, is forgotten after use.
CACHED_WORDS, LONG_WORD = 250_000, 64
#: Rows that are sampled together.
ROWS = 1024
BLANK = "▁"


class PieceSampler:
    """Samples segmentations with the pieces of a SentencePiece model.

    Models that hold log-probabilities are used as they are.  BPE models hold
    only the pieces' ranks, so a piece weighs as much as Zipf's law gives its
    rank.  ``temperature`` above 1 evens the weights out; towards 0 the best
    segmentation is always taken."""

    def __init__(self, path: str, temperature: float = 0.5) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)
                                                or model.is_unused(k))]
        scores = np.array([model.get_score(k) for k in plain])
        usable = scores > -1e8  # runs of blanks that the user defined have no score
        if (scores[usable] == np.round(scores[usable])).all():
            scores = -np.log(2.7 - np.minimum(scores, 0))
        self.texts = [b""] * size
        self.size = size
        prefixes: dict[str, tuple[int, float]] = {}  # of all pieces, with the piece's id where one ends
        for k, score, use in zip(plain, scores, usable):
            text = model.id_to_piece(k).replace(BLANK, " ")
            self.texts[k] = text.encode()
            if use:
                for end in range(1, len(text)):
                    prefixes.setdefault(text[:end], (-1, 0.0))
                prefixes[text] = (k, score / temperature)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        for b, k in enumerate(self.bytes.tolist()):
            self.texts[k] = bytes([b])
        hashes = np.empty(len(prefixes), np.uint64)
        for row, text in enumerate(prefixes):
            value = np.zeros(1, np.uint64)
            for letter in text:
                value = _extend(value, np.array([ord(letter)], np.uint64))
            hashes[row] = value[0]
        order = np.argsort(hashes)
        self.prefixes = hashes[order]
        self.ids, self.weights = (np.array(c)[order] for c in zip(*prefixes.values()))
        self._forget()

    def _forget(self) -> None:
        #: Number of each known word; a word in a tuple has no blank before it.
        self.words: dict[str | tuple[str], int] = {}
        self.first, self.last = np.empty((2, 0), np.int64)  # a word's first and last node
        self.arcs = np.empty(0, np.int64)  # a node's first arc
        # For each arc into a node: the share of the arcs up to it, its length in characters, and its piece.
        self.shares, self.lengths, self.pieces = np.empty(0, np.float32), np.empty(0, np.uint8), np.empty(0, np.int32)

    def _learn(self, new: list[str | tuple[str]]) -> None:
        """Forward filtering: add the lattices of words, all at once."""
        texts = [w[0] if isinstance(w, tuple) else " " + w for w in new]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        word = np.repeat(np.arange(len(texts)), sizes)
        until = np.cumsum(sizes)[word]
        # Arcs are found by extending each start as long as it begins a piece.
        start, value, length, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), 0, []
        while len(start):
            value = _extend(value, letters[start + length])
            length += 1
            at = np.minimum(np.searchsorted(self.prefixes, value), len(self.prefixes) - 1)
            known = self.prefixes[at] == value
            piece = np.where(known, self.ids[at], -1)
            weight = self.weights[at]
            if length == 1:  # a character outside the vocabulary is spelled in bytes
                weight = np.where(piece < 0, -20.0, weight)
                piece = np.where(piece < 0, self.size + letters[start].astype(np.int64), piece)
            ends = piece >= 0
            found.append((start[ends], np.full(ends.sum(), length), piece[ends], weight[ends]))
            more = known & (start + length < until[start])
            start, value = start[more], value[more]
        start, length, piece, weight = map(np.concatenate, zip(*found))
        origin = start + word[start]  # a word of n characters has n + 1 nodes
        node = origin + length
        position = node - (until - sizes[word] + word)[start]
        order = np.lexsort((node, position))
        steps = np.searchsorted(position[order], np.arange(1, sizes.max(initial=0) + 2))
        sums, shares = np.zeros(len(letters) + len(texts)), np.empty(len(order))
        for a, b in zip(steps, steps[1:]):  # all words' nodes at one position
            arcs = order[a:b]
            groups = np.flatnonzero(np.diff(node[arcs], prepend=-1))
            size = np.diff(groups, append=len(arcs))
            value = sums[origin[arcs]] + weight[arcs]
            highest = np.maximum.reduceat(value, groups)
            value = np.exp(value - np.repeat(highest, size))
            total = np.add.reduceat(value, groups)
            running = np.cumsum(value / np.repeat(total, size))
            shares[arcs] = running - np.repeat(np.arange(len(groups)), size)
            sums[node[arcs[groups]]] = highest + np.log(total)
        order = np.lexsort((shares, node))
        nodes = len(self.arcs)
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        last = nodes + np.cumsum(sizes + 1) - 1
        self.first, self.last = np.append(self.first, last - sizes), np.append(self.last, last)
        self.arcs = np.append(self.arcs, len(self.shares) + np.searchsorted(node[order], np.arange(len(sums))))
        closing = np.append(np.diff(node[order]) > 0, True)  # the last arc takes whatever rounding leaves
        self.shares = np.append(self.shares, np.where(closing, 2, shares[order]).astype(np.float32))
        self.lengths = np.append(self.lengths, length[order].astype(np.uint8))
        self.pieces = np.append(self.pieces, piece[order].astype(np.int32))

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, sampled with the seed of its row."""
        words: list[str | tuple[str]] = []
        sizes = []
        for text in texts:
            parts = text.split(" ")
            if parts[0]:
                words.append((parts[0],))
            words += parts[1:]
            sizes.append(len(parts) - (not parts[0]))
        if len(self.words) > CACHED_WORDS:
            self._forget()
        number = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(number < 0)
        long: list[str | tuple[str]] = []
        if len(unknown):
            short = []
            for word in dict.fromkeys(words[k] for k in unknown):
                (short if len(word[0] if isinstance(word, tuple) else word) < LONG_WORD else long).append(word)
            if short:
                self._learn(short)
            remembered = self.first, self.last, self.arcs, self.shares, self.lengths, self.pieces
            if long:
                self._learn(long)
            number[unknown] = [self.words[words[k]] for k in unknown]
        within = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        state = _mix(np.repeat(seeds.astype(np.uint64), sizes) + _mix(within.astype(np.uint64)))
        # Backward sampling, a step for all words at once.
        node, first, active, steps = self.last[number], self.first[number], np.arange(len(words)), []
        count = np.zeros(len(words), np.int64)
        while len(active):
            state = _mix(state)
            draw = (state >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            arc = self.arcs[node]
            beyond = np.flatnonzero(draw >= self.shares[arc])
            while len(beyond):
                arc[beyond] += 1
                beyond = beyond[draw[beyond] >= self.shares[arc[beyond]]]
            steps.append((active, self.pieces[arc]))
            count[active] += 1
            node = node - self.lengths[arc]
            more = node > first
            node, first, active, state = node[more], first[more], active[more], state[more]
        if long:
            self.first, self.last, self.arcs, self.shares, self.lengths, self.pieces = remembered
            for word in long:
                del self.words[word]
        ends = np.cumsum(count)
        ids = np.empty(int(count.sum()), np.int64)
        for step, (where, pieces) in enumerate(steps):
            ids[ends[where] - 1 - step] = pieces
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
        return [self._spell(ids[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters outside the vocabulary by the pieces of their bytes."""
        unknown = np.flatnonzero(ids >= self.size)
        if not len(unknown):
            return ids
        spelled = [self.bytes[list(chr(ids[k] - self.size).encode())] for k in unknown]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(s) for s in spelled]
        ids = np.repeat(ids, counts)
        ids[ids >= self.size] = np.concatenate(spelled)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode()


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more letter each."""
    hashes = (hashes ^ (letters + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _sampler(path: str, temperature: float) -> PieceSampler:
    return PieceSampler(path, temperature)


def sample_pieces(docs: DataFrame, model_path: str, seed: int = 0, temperature: float = 0.5, check: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, pieces) for each document: the ids of a segmentation
    sampled with the document's id and ``seed``.

    Nothing of the text is changed or dropped, so decoding gives it back;
    ``check`` adds ``lossless``, which says so for each row.  A null text has
    null pieces, an empty one none.  Rows that repeat an id and text get the
    same pieces; a null id counts as zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, temperature)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = part.column("text").to_pylist()
                keys = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
                found = sampler.encode([t or "" for t in texts], _mix(keys ^ np.uint64(seed)))
                columns = {"doc_id": part.column("doc_id"), "pieces": pa.array(
                    [None if t is None else ids.astype(np.int32) for t, ids in zip(texts, found)], pa.list_(pa.int32()))}
                if check:
                    columns["lossless"] = pa.array([sampler.decode(ids) == (t or "") for t, ids in zip(texts, found)])
                yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, pieces array<int>" + ", lossless boolean" * check)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, 0.5)
        for batch in batches:
            texts = [sampler.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    send_code()
    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")
