"""Suggest listed places for vote-line spellings that match no listing.

Each unmatched spelling (its place key, within its municipality key) is
compared with the listed places of the same municipality by the Jaccard
similarity of their word sets.  To avoid comparing every pair in a
municipality, candidates come from prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006; Bayardo, Ma and Srikant, WWW 2007): words are ordered by
how rare they are, and two word sets with Jaccard >= t must share one of the
first ``|s| - ceil(t*|s|) + 1`` words of each set.  The candidate join is on
(municipality, rare word), so a common word such as ``ESCOLA`` rarely pairs
records, yet every pair reaching the threshold is found and scored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.operators.star import keyed_ballots, name_pair_index


# Abbreviations common in polling-place names, expanded before comparing.
ABBREVIATIONS = {
    "ESC.": "ESCOLA", "MUN.": "MUNICIPAL", "EST.": "ESTADUAL", "COL.": "COLEGIO", "UNID.": "UNIDADE",
    "ESCOL.": "ESCOLAR", "CENT.": "CENTRO", "EDUC.": "EDUCACIONAL", "ASSOC.": "ASSOCIACAO",
}


def _words(key: Column) -> Column:
    expand = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    words = F.transform(F.split(key, " "), lambda w: F.coalesce(F.element_at(expand, w), w))
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def _prefix(df: DataFrame, threshold: float, freq: DataFrame) -> DataFrame:
    """Rows (rid, municipality_key, word) for the prefix words of each record."""
    exploded = df.select("rid", "municipality_key", F.explode("words").alias("word"), F.size("words").alias("n"))
    ranked = exploded.join(freq, ["municipality_key", "word"])
    keep = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    ordered = ranked.groupBy("rid", "municipality_key", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ws"))
    return ordered.select("rid", "municipality_key",
                          F.explode(F.slice("ws", 1, keep.cast("int"))).alias("w")).select(
        "rid", "municipality_key", F.col("w.word").alias("word"))


def suggest_places(ballots: DataFrame, places: DataFrame, keys: DataFrame,
                   threshold: float = 0.5) -> DataFrame:
    """One row per unmatched (place, municipality) spelling pair with its
    lines and votes, and the most similar listed place of the same
    municipality key (null when none reaches ``threshold``)."""
    index = name_pair_index(ballots, keys).where(F.col("place_id").isNull())
    unmatched = index.select(F.col("_pair_place").alias("nm_local_votacao"),
                             F.col("_pair_muni").alias("nm_municipio"))
    usage = ballots.groupBy("nm_local_votacao", "nm_municipio").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qt_votos").alias("votes"))
    u = keyed_ballots(unmatched).join(usage, (unmatched["nm_local_votacao"].eqNullSafe(usage["nm_local_votacao"]))
                                      & (unmatched["nm_municipio"].eqNullSafe(usage["nm_municipio"])), "left").select(
        unmatched["nm_local_votacao"], unmatched["nm_municipio"], "place_key", "municipality_key", "lines", "votes")
    u = u.withColumn("rid", F.concat(F.lit("u|"), F.col("municipality_key"), F.lit("|"), F.col("place_key")))
    u = u.withColumn("words", _words(F.col("place_key")))
    p = keys.withColumn("rid", F.concat(F.lit("p|"), F.col("place_id").cast("string"))).withColumn(
        "words", _words(F.col("place_key")))
    # One record per key pair: several raw spellings can share one.
    records = u.select("rid", "municipality_key", "words").unionByName(
        p.select("rid", "municipality_key", "words")).dropDuplicates(["rid"])
    freq = records.select("municipality_key", F.explode("words").alias("word")).groupBy(
        "municipality_key", "word").agg(F.count(F.lit(1)).alias("df"))
    pre = _prefix(records, threshold, freq)
    up = pre.where(F.col("rid").startswith("u|")).withColumnRenamed("rid", "urid")
    pp = pre.where(F.col("rid").startswith("p|")).withColumnRenamed("rid", "prid")
    pairs = up.join(pp, ["municipality_key", "word"]).select("urid", "prid").distinct()
    uw = u.select(F.col("rid").alias("urid"), F.col("words").alias("uw")).dropDuplicates(["urid"])
    pw = p.select(F.col("rid").alias("prid"), F.col("words").alias("pw"), "place_id")
    scored = pairs.join(uw, "urid").join(pw, "prid").withColumn(
        "similarity", F.size(F.array_intersect("uw", "pw")) / F.size(F.array_union("uw", "pw")))
    best = scored.where(F.col("similarity") >= threshold).groupBy("urid").agg(
        F.max_by(F.struct("similarity", (-F.col("place_id")).alias("neg_id"), "place_id"),
                 F.struct("similarity", (-F.col("place_id")).alias("neg_id"))).alias("b"))
    names = places.select("place_id", F.col("place_name").alias("suggested_place_name"))
    out = u.join(best, u["rid"] == best["urid"], "left").select(
        "nm_municipio", "nm_local_votacao", "municipality_key", "place_key", "lines", "votes",
        F.col("b.place_id").alias("suggested_place_id"), F.col("b.similarity").alias("similarity"))
    return out.join(names, out["suggested_place_id"] == names["place_id"], "left").drop("place_id")

