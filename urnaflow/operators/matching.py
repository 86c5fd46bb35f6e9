"""Other ways to find a vote line's place than by its exact names.

Each gives a table of spellings, (place_key, municipality_key, place_id), that
takes the part of the places' own keys when vote lines are resolved.  Spellings
are few however many vote lines repeat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import normalize_key
from urnaflow.operators.star import broadcast_if_small, keyed_ballots, place_key_table

SPELLING = ["place_key", "municipality_key"]
#: Abbreviations in place names (as patterns) and the words they stand for.
ABBREVIATIONS = {r"ESC\.": "ESCOLA ", r"MUN\.": "MUNICIPAL ", r"U\. ?E\.": "UNIDADE ESCOLAR "}


def expand_abbreviations(key: Column) -> Column:
    """A match key with its abbreviations written out and a final
    ``(ANEXO)`` dropped."""
    for short, word in ABBREVIATIONS.items():
        key = F.regexp_replace(key, rf"(?<![\p{{L}}\p{{N}}]){short}", word)
    return F.trim(F.regexp_replace(F.regexp_replace(key, r"\(ANEXO\)$", ""), "  +", " "))


def expanded_matches(ballots: DataFrame, places: DataFrame) -> DataFrame:
    """Every spelling of the vote lines with its place and how it was found:
    by its exact keys, else by its expanded name (the lowest place id of those
    that share it), else not at all."""
    spelled = ballots.groupBy("nm_local_votacao", "nm_municipio").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qt_votos").alias("votes"))
    spellings = keyed_ballots(spelled).groupBy(*SPELLING).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("votes"), F.lit(0)).alias("votes")).withColumn(
        "long_key", expand_abbreviations(F.col("place_key")))
    keys = place_key_table(places)
    expanded = keys.groupBy("municipality_key", expand_abbreviations(F.col("place_key")).alias("long_key")).agg(
        F.min("place_id").alias("_expanded"))
    found = spellings.join(keys.withColumnRenamed("place_id", "_exact"), SPELLING, "left").join(
        expanded, ["municipality_key", "long_key"], "left")
    how = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_expanded").isNotNull(), "expanded")
    return found.select("municipality_key", "place_key", "long_key",
                        F.coalesce("_exact", "_expanded").alias("place_id"), how.otherwise("none").alias("match"),
                        "lines", "votes")


def deciding_reviews(reviews: DataFrame) -> DataFrame:
    """The review that decides on each spelling: the latest one that accepts
    or refuses, of several at that time the one with the highest id.

    Returns the spelling's keys, ``accepted``, and the keys of the suggested
    place."""
    decided = reviews.where(F.col("reviewed_at").isNotNull() & F.col("decisao").isin("ACEITA", "RECUSADA"))
    last = F.max_by(F.struct("review_id", (F.col("decisao") == "ACEITA").alias("accepted"),
                             normalize_key(F.col("name")).alias("suggested_place"),
                             normalize_key(F.col("localidade")).alias("suggested_municipality")),
                    F.struct("reviewed_at", "review_id"))
    return keyed_ballots(decided).groupBy(*SPELLING).agg(last.alias("_last")).select(*SPELLING, "_last.*")


def reviewed_spellings(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Spellings whose deciding review accepts a place, with that place's id
    (null when no listing has it)."""
    keys = place_key_table(places).select(F.col("place_key").alias("suggested_place"),
                                          F.col("municipality_key").alias("suggested_municipality"), "place_id")
    return deciding_reviews(reviews).where("accepted").join(
        keys, ["suggested_place", "suggested_municipality"], "left").drop("accepted")


def with_reviewed_spellings(places: DataFrame, spellings: DataFrame) -> DataFrame:
    """The places' own keys and, marked ``corrected``, the reviewed spellings
    that are no place's own."""
    keys = place_key_table(places)
    added = spellings.where(F.col("place_id").isNotNull()).join(keys.select(*SPELLING), SPELLING, "left_anti")
    return keys.withColumn("corrected", F.lit(False)).unionByName(
        added.select(*SPELLING, "place_id").withColumn("corrected", F.lit(True)))


def resolve_within_zones(ballots: DataFrame, places: DataFrame) -> DataFrame:
    """Vote lines with the id of the place that has their names and their
    electoral zone, null when there is none.  A place without a zone matches
    no line."""
    keys = places.where(F.col("zone").isNotNull()).select(
        normalize_key(F.col("place_name")).alias("place_key"),
        normalize_key(F.col("municipality")).alias("municipality_key"), F.col("zone").alias("nr_zona"), "place_id")
    spelled = ["nm_local_votacao", "nm_municipio", "nr_zona"]
    found = keyed_ballots(ballots.select(*spelled).distinct()).join(keys, [*SPELLING, "nr_zona"], "left")
    index = broadcast_if_small(found.select(*[F.col(c).alias(f"_{c}") for c in spelled], "place_id"))
    return ballots.join(index, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spelled], "left").drop(
        *[f"_{c}" for c in spelled])
