"""The star schema: place dimension, vote fact and the vote-detail view.

A polling place is one distinct pair (key(name), key(municipality)) of the
listings, where ``key`` is the accent-insensitive match key.  Its attributes
come from its first listing row by (source_file, source_line) and its id
numbers the places 1..N in that order.  A vote line resolves to the place whose
key pair equals the keys of its own place and municipality names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import normalize_key, parse_coordinate, point_geometry, whole_number
from urnaflow.operators.ranking import global_position
from urnaflow.session import materialize as materialize_frame

PLACE_COLUMNS = ["place_id", "place_name", "zone", "municipality", "address", "neighborhood",
                 "latitude", "longitude", "geom"]
FACT_COLUMNS = ["place_id", "election_year", "election_round", "section", "office",
                "candidate_number", "candidate", "votes"]
DETAIL_COLUMNS = ["place_id", "municipio", "nome_local", "bairro", "zona", "latitude", "longitude",
                  "numero_secao", "ano_eleicao", "cargo", "candidato", "total_votos"]
#: Columns of the detail view that describe its place.
ATTRIBUTE_COLUMNS = DETAIL_COLUMNS[:7]
UNMATCHED_COLUMNS = ["source_file", "source_line", "nm_municipio", "nm_local_votacao",
                     "ano_eleicao", "nr_secao", "qt_votos"]

# Estimated bytes per row of the place key table when deciding to broadcast it.
_KEY_ROW_BYTES = 128
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def keyed_listings(listings: DataFrame) -> DataFrame:
    """Listing rows with their match keys."""
    return listings.withColumn("place_key", normalize_key(F.col("name"))) \
                   .withColumn("municipality_key", normalize_key(F.col("localidade")))


def keep_first(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the ``columns`` of the row that is first by
    ``order`` (which should be unique within a key).

    ``min_by`` is an aggregate with a map-side partial step, so a key that
    holds a large share of the rows is reduced on every task before the
    shuffle; ``dropDuplicates`` would keep an arbitrary row instead."""
    first = F.min_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def first_listing_rows(listings: DataFrame, zone_in_key: bool = False) -> DataFrame:
    """One row per place key: the values of its first row by (source_file, source_line).

    The key is the pair (place_key, municipality_key); with ``zone_in_key`` the
    parsed zone belongs to it too, a missing zone being a value of its own."""
    rows = keyed_listings(listings)
    keys = ["place_key", "municipality_key"]
    if zone_in_key:
        rows, keys = rows.withColumn("zone_key", whole_number(F.col("zona"))), [*keys, "zone_key"]
    return keep_first(rows, keys, ["source_file", "source_line"],
                      ["source_file", "source_line", "name", "zona", "localidade", "endereco", "bairro",
                       "latitude", "longitude"])


def typed_place(df: DataFrame, with_keys: bool = False) -> DataFrame:
    """Cast a first-row frame (raw listing columns plus place_id) to the dimension schema."""
    lat = parse_coordinate(F.col("latitude"))
    lng = parse_coordinate(F.col("longitude"))
    out = df.select(
        F.col("place_id").cast("long").alias("place_id"),
        F.col("name").alias("place_name"),
        whole_number(F.col("zona")).alias("zone"),
        F.col("localidade").alias("municipality"),
        F.col("endereco").alias("address"),
        F.col("bairro").alias("neighborhood"),
        lat.alias("latitude"),
        lng.alias("longitude"),
        *([F.col("place_key"), F.col("municipality_key"), F.col("source_file"), F.col("source_line")]
          if with_keys else []),
    )
    return out.withColumn("geom", point_geometry(F.col("longitude"), F.col("latitude")))


def build_places(listings: DataFrame, with_keys: bool = False, zone_in_key: bool = False) -> DataFrame:
    """The place dimension: one row per place with dense ids 1..N in order of
    first appearance, typed zone and coordinates and a point geometry.
    ``zone_in_key`` keeps namesakes in different zones apart."""
    firsts = first_listing_rows(listings, zone_in_key)
    numbered = global_position(firsts, [F.col("source_file"), F.col("source_line")], "place_id")
    typed = typed_place(numbered, with_keys=True)
    cols = PLACE_COLUMNS + (["place_key", "municipality_key", "source_file", "source_line"] if with_keys else [])
    return typed.select(*cols)


def place_key_table(places: DataFrame) -> DataFrame:
    """(place_key, municipality_key, place_id) recomputed from the dimension.

    The dimension keeps the first row's raw name and municipality, whose keys
    are by definition the place's key pair."""
    return places.select(
        normalize_key(F.col("place_name")).alias("place_key"),
        normalize_key(F.col("municipality")).alias("municipality_key"),
        "place_id",
    )


def measured_bytes(df: DataFrame) -> int:
    """Size of a frame's data: the characters of its text columns plus eight
    bytes per other value and a per-row overhead, computed by one aggregate."""
    text = [c for c, t in df.dtypes if t == "string"]
    other = len(df.columns) - len(text)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.coalesce(F.sum(F.length(c)), F.lit(0)).alias(f"_t{i}") for i, c in enumerate(text)]).first()
    return int(agg["rows"]) * (16 + 8 * other) + sum(int(agg[f"_t{i}"]) for i in range(len(text)))


def broadcast_if_small(df: DataFrame, row_bytes: int = _KEY_ROW_BYTES,
                       limit_bytes: int = DEFAULT_BROADCAST_BYTES, materialize: bool = True) -> DataFrame:
    """Hint a broadcast only after measuring the frame; beyond ``limit_bytes``
    the planner keeps a shuffle join (with adaptive skew splitting).

    With ``materialize`` the frame is first written to the shared checkpoint
    folder (``checkpoint``), so measuring it and broadcasting it do not both
    recompute it, and its lineage is cut.  ``row_bytes`` is kept for callers
    that size tables by rows; the decision uses the measured bytes."""
    if materialize:
        df = materialize_frame(df)
    return F.broadcast(df) if measured_bytes(df) <= limit_bytes else df


def keyed_ballots(ballots: DataFrame) -> DataFrame:
    """Vote lines with the match keys of their place and municipality names."""
    return ballots.withColumn("place_key", normalize_key(F.col("nm_local_votacao"))) \
                  .withColumn("municipality_key", normalize_key(F.col("nm_municipio")))


def name_pair_index(ballots: DataFrame, keys: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct raw (nm_local_votacao, nm_municipio) spelling pair with
    its place id (null when no place matches) and the ``keep`` columns of ``keys``.

    Vote lines repeat a few thousand spellings millions of times, so keys are
    computed once per spelling (the distinct is combined map-side) instead of
    once per line."""
    pairs = ballots.select("nm_local_votacao", "nm_municipio").distinct()
    return keyed_ballots(pairs).join(keys, ["place_key", "municipality_key"], "left").select(
        F.col("nm_local_votacao").alias("_pair_place"), F.col("nm_municipio").alias("_pair_muni"),
        F.col("municipality_key").alias("_pair_muni_key"), "place_id", *keep)


def spelling_index(ballots: DataFrame, keys: DataFrame) -> DataFrame:
    """``name_pair_index`` computed once (materialized) for several uses."""
    return materialize_frame(name_pair_index(ballots, keys))


def resolve_place_ids(ballots: DataFrame, keys: DataFrame, matched: bool | None = None,
                      index: DataFrame | None = None) -> DataFrame:
    """Vote lines with the id of their place (null when none matches).

    ``matched=True`` keeps only matched lines, ``False`` only unmatched ones.
    The spelling index (pass one from ``spelling_index`` to share it) is
    small and broadcast after a size check; null names compare equal, as the
    null key ``''`` does."""
    if index is None:
        index = name_pair_index(ballots, keys)
    if matched is True:
        index = index.where(F.col("place_id").isNotNull())
    elif matched is False:
        index = index.where(F.col("place_id").isNull())
    index = broadcast_if_small(index, row_bytes=160)
    cond = (F.col("nm_local_votacao").eqNullSafe(F.col("_pair_place"))
            & F.col("nm_municipio").eqNullSafe(F.col("_pair_muni")))
    how = "left" if matched is None else "inner"
    return ballots.join(index, cond, how).drop("_pair_place", "_pair_muni")


def resolved_with_municipality_key(ballots: DataFrame, keys: DataFrame) -> DataFrame:
    """``resolve_place_ids`` plus each line's municipality key, taken from the
    spelling index rather than recomputed per line."""
    return resolve_place_ids(ballots, keys).withColumnRenamed("_pair_muni_key", "municipality_key")


def fact_from_resolved(resolved: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fact columns of resolved vote lines (plus any ``keep`` columns)."""
    return resolved.where(F.col("place_id").isNotNull()).select(
        *(keep or []),
        F.col("place_id").cast("long"),
        F.col("ano_eleicao").cast("int").alias("election_year"),
        F.col("nr_turno").cast("int").alias("election_round"),
        F.col("nr_secao").cast("int").alias("section"),
        F.col("ds_cargo").alias("office"),
        F.col("nr_votavel").cast("int").alias("candidate_number"),
        F.col("nm_votavel").alias("candidate"),
        F.col("qt_votos").cast("long").alias("votes"),
    )


def build_votes(ballots: DataFrame, keys: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The vote fact: one row per matched vote line, repeats included."""
    return fact_from_resolved(resolve_place_ids(ballots, keys, matched=True, index=index))


def unmatched_lines(ballots: DataFrame, keys: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Vote lines whose place matches no listing, kept for correction."""
    return resolve_place_ids(ballots, keys, matched=False, index=index).select(*UNMATCHED_COLUMNS)


def matched_lines(ballots: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw vote lines that match a place, with the place id."""
    return resolve_place_ids(ballots, keys, matched=True)


def section_totals(votes: DataFrame) -> DataFrame:
    """Votes summed per place, year, section, office and candidate name.

    Rounds and ballot numbers merge; null keys form their own group.  Lines are
    dealt out before they are summed: few share a group, so sums in every task
    that reads lines would hold nearly all of its lines in memory."""
    keys = ["place_id", "election_year", "section", "office", "candidate"]
    return votes.select(*keys, "votes").repartition(*keys).groupBy(*keys).agg(F.sum("votes").alias("total_votos"))


def place_attributes(places: DataFrame) -> DataFrame:
    """The places' attributes, named as in the detail view."""
    return places.select("place_id", F.col("municipality").alias("municipio"), F.col("place_name").alias("nome_local"),
                         F.col("neighborhood").alias("bairro"), F.col("zone").alias("zona"), "latitude", "longitude")


def vote_detail(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Section totals with the place's municipality, name, neighborhood, zone
    and coordinates attached.  Places without votes have no rows.

    The fact is aggregated before the join, so the join sees one row per
    section total instead of one per vote line."""
    attrs = broadcast_if_small(place_attributes(places), row_bytes=256, materialize=False)
    totals = section_totals(votes)
    return totals.join(attrs, "place_id", "inner").select(
        "place_id", "municipio", "nome_local", "bairro", "zona", "latitude", "longitude",
        F.col("section").alias("numero_secao"), F.col("election_year").alias("ano_eleicao"),
        F.col("office").alias("cargo"), F.col("candidate").alias("candidato"), "total_votos")


def primary_key_violations(places: DataFrame) -> DataFrame:
    """place_id values that are null or occur more than once."""
    counts = places.groupBy("place_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("place_id").isNull() | (F.col("occurrences") > 1))


def place_totals(places: DataFrame, votes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every place with its number of vote lines and their
    votes, 0 for a place without any."""
    totals = votes.groupBy("place_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("votes").alias("votes"))
    return places.select(*columns).join(totals, "place_id", "left").select(
        *columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "votes")])


def foreign_key_violations(votes: DataFrame, places: DataFrame) -> DataFrame:
    """Non-null fact place ids missing from the dimension, with their row counts.

    Fact ids are counted map-side first, so the anti join sees one row per id."""
    ids = votes.where(F.col("place_id").isNotNull()).groupBy("place_id").agg(F.count(F.lit(1)).alias("rows"))
    return ids.join(places.select("place_id"), "place_id", "left_anti")


def line_detail(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Vote lines with place attributes, in the detail view's columns.

    Sums, totals and distinct values over these rows equal those over the
    detail view (which only pre-sums lines per section), so dashboard
    answers read this form and skip the detail's shuffle: the plan is a scan,
    a broadcast join and one partial aggregation."""
    attrs = broadcast_if_small(place_attributes(places), row_bytes=256, materialize=False)
    return votes.join(attrs, "place_id", "inner").select(
        "place_id", "municipio", "nome_local", "bairro", "zona", "latitude", "longitude",
        F.col("section").alias("numero_secao"), F.col("election_year").alias("ano_eleicao"),
        F.col("office").alias("cargo"), F.col("candidate").alias("candidato"), F.col("votes").alias("total_votos"))
