"""Find licence notices in documents.

Known notices are indexed by the places of their rarest words.  All indexed
words of a document are looked up.  Where a notice is quoted, they lie at the
same distance from their places in the notice, so each occurrence votes for a
shift, and the best shift's share of the words is the score.  A notice counts
only if the document also has its key phrase.

Everything is a DataFrame expression, so texts never leave the JVM.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.shared import ascii_lower
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, notice, key phrase) of common licences; notices are matched by their words in lower case.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "Released under the MIT License", "under the mit license"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License", "licensed under the apache license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License", "you can redistribute it and or modify it"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("cc-by", "Licensed under CC BY 4.0", "under cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "under cc by sa 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "under cc by nc 4 0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License",
     "creative commons attribution noncommercial"),
)
#: Words of each notice that are indexed, the rarest ones.
INDEXED = 6
#: Share of a notice's indexed words, by weight, that must agree on one shift.
AGREEMENT = 0.5
PLACE = "struct<start:bigint,label:string>"


def words_of(notice: str) -> list[str]:
    return re.findall("[0-9a-z]+", notice.lower())


def _line(text: Column) -> Column:
    """The text's words in lower case, with one blank before and after each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(
        ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def word_weights(lines: DataFrame) -> dict[str, float]:
    """The inverse document frequency of each word in the notices, rarest
    first.  What is collected is bounded by the notices' words."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in words_of(notice)})
    counts = dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in lines.select(
        F.explode(F.array_intersect(_array(vocabulary), F.split("line", " "))).alias("word"))
        .groupBy("word").count().collect()}
    total = lines.count()
    return {w: log((total + 2) / (n + 1)) for w, n in sorted(counts.items(), key=lambda x: x[1])}


def index_notices(weights: dict[str, float]) -> list[tuple[str, str, str, int, float]]:
    """Postings (label, key phrase, word, place in the notice, the word's share
    of the indexed words' weight) of each notice's rarest words."""
    order = {word: k for k, word in enumerate(weights)}
    postings = []
    for label, notice, key in NOTICES:
        words = words_of(notice)
        rarest = sorted(set(words), key=order.__getitem__)[:INDEXED]
        whole = sum(weights[w] for w in rarest)
        postings += [(label, key, w, place, weights[w] / whole) for place, w in enumerate(words) if w in rarest]
    return postings


def _phrase_places(phrase: str, label: str) -> Column:
    size = len(phrase.split())
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - size),
                      lambda k: F.array_join(F.slice("words", k + 1, size), " ") == phrase)
    found = F.transform(starts, lambda k: F.struct(k.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.contains("line", F.lit(f" {phrase} ")), found).otherwise(F.array().cast(f"array<{PLACE}>"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_words, ``places`` (first word and
    label of each phrase found, in the text's order), and ``notices`` (label
    and score of each licence whose notice is quoted).

    A null text counts as empty and has no words.  Rows that repeat are looked
    at each time."""
    lines = docs.select(F.col(id_col).alias("doc_id"), _line(F.col(text_col)).alias("line"))
    postings = index_notices(word_weights(lines))
    indexed = list(dict.fromkeys(w for *_, w, _, _ in postings))

    keys = F.array_compact(F.array(*(F.when(F.contains("line", F.lit(f" {key} ")), F.lit(key))
                                     for _, _, key in NOTICES)))
    hits = F.filter(F.transform("words", lambda w, k: F.struct(w.alias("word"), k.alias("at"))),
                    lambda hit: F.array_contains("rare", hit["word"]))
    scanned = (
        lines.withColumn("words", F.split(F.trim("line"), " "))
        .withColumn("rare", F.array_intersect(_array(indexed), "words"))
        .withColumn("keys", F.when(F.size("rare") > 1, keys))
        .select("doc_id", F.when(F.trim("line") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
                F.array_sort(F.concat(*(_phrase_places(*p) for p in PHRASES.items()))).alias("places"),
                "keys", F.when(F.size("keys") > 0, hits).alias("hits"), F.monotonically_increasing_id().alias("row")))
    scanned = materialize(scanned)
    index = docs.sparkSession.createDataFrame(postings, "label string, key string, word string, place int, share double")
    notices = (
        scanned.where("hits is not null").select("row", "keys", F.explode("hits").alias("hit"))
        .join(F.broadcast(index), F.col("hit.word") == F.col("word"))  # a few words of each notice
        .where(F.array_contains("keys", F.col("key")))
        .groupBy("row", "label", "key", (F.col("hit.at") - F.col("place")).alias("shift")).agg(F.sum("share").alias("score"))
        .where(F.col("score") >= AGREEMENT).groupBy("row", "label").agg(F.max("score").alias("score"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "score"))).alias("notices")))  # one for each label
    return scanned.join(broadcast_if_small(notices), "row", "left").select(
        "doc_id", "n_words", "places",
        F.coalesce("notices", F.array().cast("array<struct<label:string,score:double>>")).alias("notices"))
