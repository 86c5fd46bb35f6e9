"""Data-quality reports on the raw listings and vote lines.

They expose what the star build resolves silently: conflicting listing rows,
merged namesakes, damaged coordinates, repeated lines, late sections and any
lines lost in the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import normalize_key, parse_coordinate, strip_text, whole_number
from urnaflow.operators.star import (broadcast_if_small, keyed_listings, resolve_place_ids,
                                     resolved_with_municipality_key)


#: Hashes of vote lines that one task counts.
HASHES_PER_TASK = 1_000_000


def coordinate_quality(listings: DataFrame) -> DataFrame:
    """Parsed coordinates of every listing row with missing, zero and
    decimal-comma flags."""
    lat = parse_coordinate(F.col("latitude"))
    lng = parse_coordinate(F.col("longitude"))
    out = listings.select("source_file", "source_line", lat.alias("lat"), lng.alias("lng"),
                          F.col("latitude").alias("lat_text"), F.col("longitude").alias("lng_text"))
    missing = F.col("lat").isNull() | F.col("lng").isNull()
    zero = F.coalesce(F.col("lat") == 0, F.lit(False)) | F.coalesce(F.col("lng") == 0, F.lit(False))
    comma = F.coalesce(F.col("lat_text").contains(","), F.lit(False)) | F.coalesce(
        F.col("lng_text").contains(","), F.lit(False))
    return out.select("source_file", "source_line", F.col("lat").alias("latitude"),
                      F.col("lng").alias("longitude"), missing.alias("missing"), zero.alias("zero"),
                      comma.alias("comma"), (~missing & ~zero).alias("plottable"))


def _recap_value(description: Column, key: str) -> Column:
    """The trimmed value of the first ``KEY: value`` part of a description
    whose parts are separated by ``<br>``; null without such a part."""
    parts = F.filter(F.split(description, "<br>"), lambda part: part.startswith(f"{key}:"))
    return strip_text(F.substr(F.get(parts, F.lit(0)), F.lit(len(key) + 2)))


def repaired_listings(listings: DataFrame) -> DataFrame:
    """Every listing row with its zone and eligible voters, taken from the
    recap in its description where the row's own value is missing or damaged.

    ``qtd_aptos`` alone is trusted only when written like ``'235.0'``: counts
    of 1,000 and more may have lost digits (``'2'`` for 2,000)."""
    own = whole_number(F.col("zona"))
    recap = whole_number(_recap_value(F.col("description"), "ZONA"))
    voters = F.translate(_recap_value(F.col("description"), "QTD_APTOS"), ".,", "")
    listed = F.regexp_extract("qtd_aptos", r"^([0-9]+)\.0$", 1)
    return listings.select(
        "*", F.coalesce(own, recap).alias("zone"),
        F.when(voters.rlike("^[0-9]+$"), voters.try_cast("long")).when(listed != "", listed.try_cast("long"))
        .alias("eligible_voters"), (own.isNull() & recap.isNotNull()).alias("zone_restored"))


def listing_rows_with_ids(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Every listing row with its place id (each row's key pair is a place)."""
    return keyed_listings(listings).join(keys, ["place_key", "municipality_key"], "inner")


def _distinct_with_nulls(c):
    # A struct is never null, so a null value still counts as one distinct value.
    return F.countDistinct(F.struct(c.alias("v")))


def place_listing_conflicts(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Places whose listing rows disagree on zone, coordinates, address or
    neighborhood."""
    rows = listing_rows_with_ids(listings, keys).select(
        "place_id", whole_number(F.col("zona")).alias("zone"),
        parse_coordinate(F.col("latitude")).alias("lat"), parse_coordinate(F.col("longitude")).alias("lng"),
        strip_text(F.col("endereco")).alias("address"), strip_text(F.col("bairro")).alias("neighborhood"))
    per = rows.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("rows"), _distinct_with_nulls(F.col("zone")).alias("zones"),
        F.countDistinct(F.struct("lat", "lng")).alias("coordinates"),
        _distinct_with_nulls(F.col("address")).alias("addresses"),
        _distinct_with_nulls(F.col("neighborhood")).alias("neighborhoods"))
    return per.where((F.col("rows") > 1) & (
        (F.col("zones") > 1) | (F.col("coordinates") > 1) | (F.col("addresses") > 1) | (F.col("neighborhoods") > 1)))


def namesake_place_merges(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """(place, file) pairs where one yearly file lists the same key pair with
    different zones or addresses: distinct places merged into one."""
    rows = listing_rows_with_ids(listings, keys).select(
        "place_id", "source_file", whole_number(F.col("zona")).alias("zone"),
        strip_text(F.col("endereco")).alias("address"))
    per = rows.groupBy("place_id", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), _distinct_with_nulls(F.col("zone")).alias("zones"),
        _distinct_with_nulls(F.col("address")).alias("addresses"))
    return per.where((F.col("zones") > 1) | (F.col("addresses") > 1))


def repeated_vote_lines(ballots: DataFrame) -> DataFrame:
    """Groups of lines of one file equal in every column but the line number.

    Only a 64-bit hash of each line is shuffled to find candidate groups; the
    few lines in hash groups of two or more are then grouped on their full
    values, so hash collisions cannot merge different lines.  Hashes are dealt
    out before they are counted: nearly all differ, so a count in every task
    that reads lines would hold all of its hashes and save nothing."""
    cols = [c for c in ballots.columns if c != "source_line"]
    # Each value is wrapped in a struct so that nulls hash distinctly.
    h = F.xxhash64(*[F.struct(F.col(c)) for c in cols]).alias("_h")
    tasks = 1 + ballots.count() // HASHES_PER_TASK
    candidates = ballots.select(h).repartition(tasks, "_h").groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2)
    # Usually few: broadcast after measuring, so the lines are not shuffled for the semi-join.
    candidates = broadcast_if_small(candidates.select("_h"))
    suspects = ballots.withColumn("_h", h).join(candidates, "_h", "left_semi")
    groups = suspects.groupBy(*cols).agg(F.min("source_line").alias("first_line"),
                                         F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("source_file", "first_line", "copies",
                                                     F.col("qt_votos").alias("votes"))


def late_section_arrivals(ballots: DataFrame) -> DataFrame:
    """Sections first delivered at least one day after their municipality's
    main file, with the delay in whole days."""
    keys = ["ano_eleicao", "nm_municipio", "nr_zona", "nr_secao", "nr_turno"]
    first = ballots.groupBy(*keys).agg(F.min("dt_geracao").alias("first_generated"))
    # One row per municipality and year: small, broadcast after measuring it.
    main = broadcast_if_small(
        ballots.groupBy("ano_eleicao", "nm_municipio").agg(F.min("dt_geracao").alias("main_generated")))
    joined = first.join(main, (first.ano_eleicao.eqNullSafe(main.ano_eleicao))
                        & (first.nm_municipio.eqNullSafe(main.nm_municipio))).drop(main.ano_eleicao).drop(
        main.nm_municipio)
    delay_us = F.unix_micros("first_generated") - F.unix_micros("main_generated")
    day_us = 86400 * 1000000
    return joined.where(delay_us >= day_us).select(
        F.col("ano_eleicao").alias("election_year"), F.col("nm_municipio").alias("municipality"),
        F.col("nr_zona").alias("zone"), F.col("nr_secao").alias("section"),
        F.col("nr_turno").alias("election_round"), "first_generated", "main_generated",
        F.floor(delay_us / F.lit(day_us)).cast("int").alias("delay_days"))


def vote_conservation_check(ballots: DataFrame, votes: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per election year: lines and votes of the raw table, of the vote fact
    and of the unmatched lines, each counted in its own table, so that a line
    lost or doubled on the way shows."""
    def totals(df: DataFrame, year: str, value: str, name: str) -> DataFrame:
        return df.groupBy(F.col(year).alias("election_year")).agg(
            F.count(F.lit(1)).alias(f"{name}_lines"), F.coalesce(F.sum(value), F.lit(0)).alias(f"{name}_votes"))

    parts = [totals(ballots, "ano_eleicao", "qt_votos", "input"), totals(votes, "election_year", "votes", "matched"),
             totals(unmatched, "ano_eleicao", "qt_votos", "unmatched")]
    counts = [f"{name}_{what}" for what in ("lines", "votes") for name in ("input", "matched", "unmatched")]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("election_year").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts))
    balanced = (F.col("input_lines") == F.col("matched_lines") + F.col("unmatched_lines")) & (
        F.col("input_votes") == F.col("matched_votes") + F.col("unmatched_votes"))
    return out.withColumn("balanced", balanced)


def normalized_match_keys(listings: DataFrame, ballots: DataFrame) -> DataFrame:
    """Every distinct raw spelling of a place or municipality name with its key.

    Raw values are made distinct (map-side) before the key is computed."""
    raw = (listings.select(F.lit("place").alias("kind"), F.col("name").alias("raw"))
           .unionByName(listings.select(F.lit("municipality").alias("kind"), F.col("localidade").alias("raw")))
           .unionByName(ballots.select(F.lit("place").alias("kind"), F.col("nm_local_votacao").alias("raw")))
           .unionByName(ballots.select(F.lit("municipality").alias("kind"), F.col("nm_municipio").alias("raw"))))
    return raw.distinct().withColumn("key", normalize_key(F.col("raw")))


def match_rate_by_municipality(ballots: DataFrame, keys: DataFrame) -> DataFrame:
    """Per municipality key and election year: vote lines and votes, how many
    resolve to a listed place, and the matched shares.  Low rates point at
    municipalities whose listings are missing or spelled differently."""
    resolved = resolved_with_municipality_key(ballots, keys)
    matched = F.col("place_id").isNotNull()
    zero = F.lit(0).cast("long")
    out = resolved.groupBy("municipality_key", F.col("ano_eleicao").alias("election_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(matched, True)).alias("matched_lines"),
        F.coalesce(F.sum("qt_votos"), zero).alias("votes"),
        F.coalesce(F.sum(F.when(matched, F.col("qt_votos"))), zero).alias("matched_votes"))
    return out.withColumn("line_match_rate", F.col("matched_lines") / F.col("lines")).withColumn(
        "vote_match_rate", F.when(F.col("votes") != 0, F.col("matched_votes") / F.col("votes")))
