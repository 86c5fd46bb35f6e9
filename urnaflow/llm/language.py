"""Tell which languages a document is written in.

A document is seen as a mixture: each of its letter trigrams comes from one of
the known languages.  Expectation-maximisation finds the languages' shares from
the trigrams' likelihoods, and the set of languages is the one whose likelihood,
less a penalty for each further language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from urnaflow.llm.shared import send_code

#: Trigrams are hashed into this many buckets, which bounds the profiles' size.
BUCKETS = 1 << 14
#: Labelled documents that are read for each language; with more, a sample drawn by their id's hash.
SAMPLE_PER_LANGUAGE = 10_000
UNDETERMINED = "und"
ROUNDS = 30
PREDICTION = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-likelihood of each trigram bucket (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of each trigram of lower-cased letters, runs of other
    characters counting as one blank."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points = np.where(letter, points, 32).astype(np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first character after a word stands for the whole gap
    keep[np.argmax(letter) - 1] = True
    points = points[keep]
    mixed = (points[:-2] * 0x9E3779B1 + points[1:-1]) * 0x85EBCA77 + points[2:]
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(50)).astype(np.int64)


def train_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                   sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageProfiles:
    """Count the trigrams of documents whose language is known.

    Rows without a language or text are left out.  Of languages with more than
    ``sample_per_language`` documents a sample of about that size is read,
    drawn by the id's hash, so the work and the profiles stay bounded."""
    labelled = labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                               F.col(text_col).alias("text")).where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return LanguageProfiles((), np.empty((0, BUCKETS)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    taken = F.lit(False)
    for lang, size in sizes.items():
        taken = taken | ((F.col("lang") == lang) & (draw < int(1_000_000 * min(1.0, sample_per_language / size)) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = np.bincount(trigram_buckets(text.as_py() or ""), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            buckets = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(buckets), pa.string()),
                                              "bucket": buckets, "n": found[buckets]})

    send_code()
    counts = (labelled.where(taken).select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most languages x BUCKETS rows
    languages = tuple(sorted(sizes))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else [],
          counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    return LanguageProfiles(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def mixture(counts: np.ndarray, likelihood: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``likelihood``) that best explain the
    trigram ``counts``, by expectation-maximisation, and the log-likelihood."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(rounds):
        update = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        moved = np.abs(update - shares).max()
        shares = update
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def identify(text: str | None, profiles: LanguageProfiles) -> tuple[str, float, list[tuple[str, float]]]:
    """(main language, score, languages with their shares) of one text.

    The score is the main language's share, times its probability against the
    next best language where the text is in one language only."""
    buckets = trigram_buckets(text or "")
    if not len(buckets) or not profiles.languages:
        return UNDETERMINED, 0.0, []
    found = np.bincount(buckets, minlength=BUCKETS)
    present = np.flatnonzero(found)
    counts, logs = found[present].astype(float), profiles.log_likelihood[:, present]
    likelihood = np.exp(logs - logs.max(axis=0))  # scaled by trigram, which leaves the shares as they are
    alone = np.log(likelihood) @ counts
    order = np.argsort(-alone, kind="stable")
    best, best_shares, best_value = order[:1], np.ones(1), float(alone[order[0]])
    if len(order) > 1:
        shares, _ = mixture(counts, likelihood)
        ranked = np.argsort(-shares, kind="stable")
        penalty = 2 * np.log(counts.sum() + 1)  # for each further language: its share and its place in the set
        for size in range(2, int((shares > 0.02).sum()) + 1):
            some, value = mixture(counts, likelihood[ranked[:size]])
            if value - penalty * (size - 1) <= best_value:
                break
            best, best_shares, best_value = ranked[:size], some, value - penalty * (size - 1)
    score = float(best_shares.max())
    if len(best) == 1 and len(order) > 1:
        score = float(1 / (1 + np.exp(min(0.0, alone[order[1]] - alone[order[0]]))))
    main = profiles.languages[best[int(best_shares.argmax())]]
    return main, min(1.0, score), [(profiles.languages[k], float(s)) for k, s in zip(best, best_shares)]


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct (lang, score, languages) for each text.  ``lang`` is ``und``
    for a null text, one without letters, and when no language was learned."""
    send_code()
    arrow = to_arrow_schema(StructType.fromDDL(f"found {PREDICTION}")).field("found").type

    @F.arrow_udf(PREDICTION)
    def run(texts: pa.Array) -> pa.Array:
        found = (identify(t.as_py(), profiles) for t in texts)  # one text at a time, which bounds memory
        return pa.array([{"lang": lang, "score": score, "languages": [{"lang": k, "share": s} for k, s in some]}
                         for lang, score, some in found], arrow)

    return run(text)
