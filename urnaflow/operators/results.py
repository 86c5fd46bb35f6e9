"""Result reports over the star: municipal rankings, shares, maps and summaries.

Aggregations are written so Spark combines on the map side before any
shuffle; rankings use windows partitioned by their natural group (one
municipality, year and office), never a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.functions.text import is_plottable, strip_text
from urnaflow.operators.quality import repaired_listings
from urnaflow.operators.star import broadcast_if_small, keyed_listings


def place_attributes(places: DataFrame) -> DataFrame:
    """Small per-place side table for joins (broadcast when its size allows)."""
    return broadcast_if_small(places.select(
        "place_id", strip_text(F.col("municipality")).alias("municipality"), "latitude", "longitude",
        is_plottable(F.col("latitude"), F.col("longitude")).alias("plottable")), row_bytes=96,
        materialize=False)


def results_by_round(votes: DataFrame, places: DataFrame) -> DataFrame:
    """Municipal totals kept apart by round and ballot number.

    Place attributes join map-side (broadcast), so one aggregation with a
    map-side partial step and a single shuffle produces the result."""
    joined = votes.join(place_attributes(places), "place_id")
    return joined.groupBy(
        "municipality", "election_year", "election_round", strip_text(F.col("office")).alias("office"),
        "candidate_number", strip_text(F.col("candidate")).alias("candidate"),
    ).agg(F.sum("votes").alias("votes"))


def municipal_totals(detail: DataFrame) -> DataFrame:
    """Votes per stripped municipality, year, office and candidate."""
    return detail.groupBy(
        strip_text(F.col("municipio")).alias("municipality"), F.col("ano_eleicao").alias("election_year"),
        strip_text(F.col("cargo")).alias("office"), strip_text(F.col("candidato")).alias("candidate"),
    ).agg(F.sum("total_votos").alias("votes"))


def municipal_results(detail: DataFrame) -> DataFrame:
    """Votes per municipality, year, office and candidate, ranked within each
    (municipality, year, office) by votes descending, then candidate."""
    w = Window.partitionBy("municipality", "election_year", "office").orderBy(
        F.col("votes").desc_nulls_last(), F.col("candidate").asc_nulls_last())
    return municipal_totals(detail).withColumn("position", F.row_number().over(w).cast("int"))


def top_candidates_per_municipality(detail: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest vote-getters per municipality, year and office.

    ``row_number() <= k`` lets Spark apply a per-group limit on each task
    before the shuffle."""
    return municipal_results(detail).where(F.col("position") <= k)


def candidate_vote_share_by_place(detail: DataFrame) -> DataFrame:
    """Each candidate's share of the votes at a place, year and office."""
    per = detail.groupBy(
        "place_id", F.col("ano_eleicao").alias("election_year"), strip_text(F.col("cargo")).alias("office"),
        strip_text(F.col("candidato")).alias("candidate"),
    ).agg(F.sum("total_votos").alias("votes"))
    w = Window.partitionBy("place_id", "election_year", "office")
    denom = F.sum("votes").over(w)
    return per.withColumn("place_office_votes", denom).withColumn(
        "share", F.when(F.col("place_office_votes") != 0, F.col("votes") / F.col("place_office_votes")))


def candidate_map_points(detail: DataFrame, candidate: str, year: int | None = None,
                         office: str | None = None) -> DataFrame:
    """Plottable places where the candidate got votes, with the count."""
    cond = strip_text(F.col("candidato")) == F.lit(candidate)
    if year is not None:
        cond = cond & (F.col("ano_eleicao") == F.lit(int(year)))
    if office is not None:
        cond = cond & (strip_text(F.col("cargo")) == F.lit(office))
    rows = detail.where(cond & is_plottable(F.col("latitude"), F.col("longitude")))
    return rows.groupBy("place_id", "latitude", "longitude").agg(F.sum("total_votos").alias("votes"))


def grid_cells(lat, lng, cell_degrees: float):
    """Map grid cell (x from longitude, y from latitude) of a point."""
    d = F.lit(float(cell_degrees))
    return F.floor(lng / d).cast("long"), F.floor(lat / d).cast("long")


def vote_density_grid(votes: DataFrame, places: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Votes per map grid cell, year and office over plottable places."""
    per_place = votes.groupBy("place_id", "election_year", strip_text(F.col("office")).alias("office")).agg(
        F.sum("votes").alias("votes"))
    attrs = place_attributes(places).where("plottable")
    cx, cy = grid_cells(F.col("latitude"), F.col("longitude"), cell_degrees)
    cells = per_place.join(attrs, "place_id").select(cx.alias("cell_x"), cy.alias("cell_y"), "election_year",
                                                     "office", "votes")
    return cells.groupBy("cell_x", "cell_y", "election_year", "office").agg(
        F.count(F.lit(1)).alias("places"), F.sum("votes").alias("votes"))


def municipality_summary(votes: DataFrame, places: DataFrame) -> DataFrame:
    """Per municipality and year: places, sections, vote lines, votes and
    plottable places.  Counts are built bottom-up (section, then place) so no
    distinct aggregate is needed."""
    per_section = votes.groupBy("place_id", "election_year", "section").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("votes").alias("votes"))
    per_place = per_section.groupBy("place_id", "election_year").agg(
        F.count("section").alias("sections"), F.sum("lines").alias("lines"), F.sum("votes").alias("votes"))
    joined = per_place.join(place_attributes(places), "place_id")
    return joined.groupBy("municipality", "election_year").agg(
        F.count(F.lit(1)).alias("places"), F.sum("sections").alias("sections"),
        F.sum("lines").alias("lines"), F.sum("votes").alias("votes"),
        F.count(F.when(F.col("plottable"), True)).alias("plottable_places"))


def places_without_votes(places: DataFrame, votes: DataFrame) -> DataFrame:
    """Listed places with no matched vote line."""
    # At most one row per place: measured, then broadcast.
    used = broadcast_if_small(votes.select("place_id").distinct())
    return places.join(used, "place_id", "left_anti").select("place_id", "place_name", "municipality")


def shared_section_numbers(votes: DataFrame, places: DataFrame) -> DataFrame:
    """Section numbers used at two or more places of one municipality."""
    per = votes.where(F.col("section").isNotNull()).select("place_id", "section", "election_year").distinct()
    joined = per.join(place_attributes(places), "place_id")
    out = joined.groupBy("municipality", "section").agg(
        F.countDistinct("place_id").alias("places"), F.countDistinct("election_year").alias("years"))
    return out.where(F.col("places") >= 2)


def approx_distinct_candidates(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct candidate names per municipality, year and office
    (HyperLogLog++, exact group keys)."""
    return detail.groupBy(
        strip_text(F.col("municipio")).alias("municipality"), F.col("ano_eleicao").alias("election_year"),
        strip_text(F.col("cargo")).alias("office"),
    ).agg(F.approx_count_distinct(strip_text(F.col("candidato")), rsd).alias("candidates"))


def approx_section_vote_quantiles(votes: DataFrame, places: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of section totals per
    municipality, year and office; the section count is exact."""
    per_section = votes.groupBy("place_id", "section", "election_year",
                                strip_text(F.col("office")).alias("office")).agg(F.sum("votes").alias("total"))
    joined = per_section.join(place_attributes(places), "place_id")
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return joined.groupBy("municipality", "election_year", "office").agg(
        F.count(F.lit(1)).alias("sections"), q.alias("q")).select(
        "municipality", "election_year", "office", "sections",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


def approx_top_candidates(votes: DataFrame, k: int = 10) -> DataFrame:
    """Statewide top-``k`` names per year and office.

    Totals are combined map-side; the per-group ``row_number() <= k`` filter
    is planned as a group limit applied before the shuffle, so no full ranking
    of all names is materialised."""
    totals = votes.groupBy("election_year", strip_text(F.col("office")).alias("office"),
                           strip_text(F.col("candidate")).alias("candidate")).agg(
        F.sum("votes").alias("votes_estimate"))
    w = Window.partitionBy("election_year", "office").orderBy(F.col("votes_estimate").desc_nulls_last(),
                                                             F.col("candidate").asc_nulls_last())
    return totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def turnout_against_eligible(votes: DataFrame, listings: DataFrame, keys: DataFrame) -> DataFrame:
    """First-round votes per place, year and office against the eligible
    voters of the place's listing row of that year, null where its count is
    damaged beyond repair."""
    year = F.regexp_extract(F.col("source_file"), "(19|20)[0-9]{2}", 0)
    eligible = keyed_listings(repaired_listings(listings)).join(keys, ["place_key", "municipality_key"]).select(
        "place_id", F.when(year != "", year.cast("int")).alias("election_year"),
        F.col("eligible_voters").alias("eligible"), "source_line", "source_file")
    per_year = eligible.groupBy("place_id", "election_year").agg(
        F.min_by("eligible", F.struct("source_file", "source_line")).alias("eligible"))
    cast = votes.where(F.col("election_round") == 1).groupBy(
        "place_id", "election_year", strip_text(F.col("office")).alias("office")).agg(
        F.sum("votes").alias("votes"))
    # One row per place and listing year: measured, then broadcast.
    out = cast.join(broadcast_if_small(per_year), ["place_id", "election_year"], "left")
    return out.withColumn("turnout", F.when(F.col("eligible") > 0, F.col("votes") / F.col("eligible")))


def runoff_vote_shift(votes: DataFrame) -> DataFrame:
    """Votes of both rounds per ballot box, office and candidate, for boxes
    and offices that had a second round.

    Only places, years and offices with a runoff are shuffled, once, on the
    ballot box: the sums and the look for a second round share that shuffle."""
    votes = votes.withColumn("office", strip_text(F.col("office"))).withColumn(
        "candidate", strip_text(F.col("candidate")))
    runoffs = votes.where(F.col("election_round") == 2).select(
        F.col("place_id").alias("_place"), F.col("election_year").alias("_year"),
        F.col("office").alias("_office")).distinct()
    held = votes.join(broadcast_if_small(runoffs), [
        F.col("place_id") == F.col("_place"), F.col("election_year") == F.col("_year"),
        F.col("office").eqNullSafe(F.col("_office"))], "left_semi")
    contest = ["place_id", "election_year", "section", "office"]

    def in_round(number: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("election_round") == number, F.col("votes"))), F.lit(0))

    totals = held.repartition(*contest).groupBy(*contest, "candidate_number", "candidate").agg(
        in_round(1).alias("first_round_votes"), in_round(2).alias("second_round_votes"),
        F.max(F.col("election_round") == 2).alias("_second"))
    return (totals.withColumn("_second", F.max("_second").over(Window.partitionBy(*contest))).where("_second")
            .drop("_second").withColumn("change", F.col("second_round_votes") - F.col("first_round_votes")))


def candidate_results_across_years(lines: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Votes per person, year and office, whatever name was on the ballot.

    ``lines`` are matched vote lines; they are summed per candidacy before
    they meet the register.  Blank, spoiled and party votes belong to nobody."""
    per_candidacy = lines.where(F.col("sq_candidato") != -1).groupBy(
        "sq_candidato", F.col("ano_eleicao").alias("election_year"), strip_text(F.col("ds_cargo")).alias("office")).agg(
        F.sum("qt_votos").alias("votes"),
        F.sum(F.when(F.col("nr_turno") == 1, F.col("qt_votos"))).alias("first_round_votes"))
    people = candidacies.select("sq_candidato", F.col("nr_titulo").alias("voter_number"), "nm_candidato")
    return per_candidacy.join(people, "sq_candidato").groupBy("voter_number", "election_year", "office").agg(
        strip_text(F.min_by("nm_candidato", "sq_candidato")).alias("registered_name"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("votes", "first_round_votes")])
