"""Dashboard answers over the vote-detail view.

Every function takes the detail view (see ``star.vote_detail``) and a
``Selection``.  Tallies group by year and the stripped office and candidate
names; rankings order by votes descending, then year, office and candidate,
and are numbered with the distributed ``global_position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import is_plottable, strip_text
from urnaflow.operators.ranking import global_position
from urnaflow.operators.selection import VOTE_FILTERS, Selection, apply_selection

TALLY_KEYS = ["election_year", "office", "candidate"]


def _tally_projection(df: DataFrame, with_place: bool = False) -> DataFrame:
    cols = (["place_id"] if with_place else []) + [
        F.col("ano_eleicao").alias("election_year"),
        strip_text(F.col("cargo")).alias("office"),
        strip_text(F.col("candidato")).alias("candidate"),
        F.col("total_votos").alias("votes"),
    ]
    return df.select(*cols)


def rank_tally(tally: DataFrame, name: str = "position") -> DataFrame:
    """Number tally rows by votes descending, then year, office, candidate."""
    order = [F.col("votes").desc_nulls_last(), F.col("election_year").asc_nulls_last(),
             F.col("office").asc_nulls_last(), F.col("candidate").asc_nulls_last()]
    return global_position(tally, order, name).withColumn(name, F.col(name).cast("int"))


def selection_tally(detail: DataFrame, sel: Selection) -> DataFrame:
    """Votes per (year, office, candidate) for the selection, ranked."""
    tally = _tally_projection(apply_selection(detail, sel)).groupBy(*TALLY_KEYS).agg(
        F.sum("votes").alias("votes"))
    return rank_tally(tally).select(*TALLY_KEYS, "votes", "position")


def selection_total(detail: DataFrame, sel: Selection) -> DataFrame:
    """Exactly one row: the selection's vote total, blank and spoiled votes
    included, 0 when nothing passes."""
    return apply_selection(detail, sel).agg(
        F.coalesce(F.sum("total_votos"), F.lit(0)).cast("long").alias("total_votes"))


def place_tallies(detail: DataFrame, sel: Selection) -> DataFrame:
    """The tally per place, including places that cannot be plotted."""
    return _tally_projection(apply_selection(detail, sel), with_place=True).groupBy(
        "place_id", *TALLY_KEYS).agg(F.sum("votes").alias("votes"))


def place_drilldown(detail: DataFrame, place_id: int, sel: Selection) -> DataFrame:
    """Tally and total of one focused place.  Only the vote filters (section,
    year, office, candidate) apply; place filters are ignored."""
    rows = apply_selection(detail.where(F.col("place_id") == F.lit(int(place_id))), sel.only(*VOTE_FILTERS))
    proj = _tally_projection(rows)
    tally = rank_tally(proj.groupBy(*TALLY_KEYS).agg(F.sum("votes").alias("votes")))
    total = proj.agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes")).select(
        F.lit(None).cast("int").alias("election_year"), F.lit(None).cast("string").alias("office"),
        F.lit(None).cast("string").alias("candidate"), "votes", F.lit(None).cast("int").alias("position"))
    return tally.select(*TALLY_KEYS, "votes", "position").unionByName(total)


def multi_level_tally(detail: DataFrame, sel: Selection) -> DataFrame:
    """Per-place tallies, the selection tally and the grand total from one
    aggregation with grouping sets, labelled by ``level``."""
    proj = _tally_projection(apply_selection(detail, sel), with_place=True)
    sets = proj.groupingSets(
        [["place_id", *TALLY_KEYS], TALLY_KEYS, []], "place_id", *TALLY_KEYS,
    ).agg(F.sum("votes").alias("votes"), F.grouping_id().alias("_gid"))
    levels = sets.where(F.col("_gid") != 15).select(
        F.when(F.col("_gid") == 0, F.lit("place")).otherwise(F.lit("selection")).alias("level"),
        "place_id", *TALLY_KEYS, "votes")
    # Grouping sets give no grand-total row on empty input; the total is 0 then.
    total = sets.where(F.col("_gid") == 15).agg(
        F.coalesce(F.max("votes"), F.lit(0)).cast("long").alias("votes")).select(
        F.lit("total").alias("level"), F.lit(None).cast("long").alias("place_id"),
        F.lit(None).cast("int").alias("election_year"), F.lit(None).cast("string").alias("office"),
        F.lit(None).cast("string").alias("candidate"), "votes")
    return levels.unionByName(total)


def plottable_places(places: DataFrame) -> DataFrame:
    """Places whose latitude and longitude are both present and non-zero."""
    return places.where(is_plottable(F.col("latitude"), F.col("longitude"))).select(
        "place_id", "latitude", "longitude")


def map_markers(detail: DataFrame, sel: Selection) -> DataFrame:
    """One marker per plottable place with at least one passing detail row."""
    rows = apply_selection(detail, sel).where(is_plottable(F.col("latitude"), F.col("longitude")))
    per_place = rows.groupBy("place_id", "latitude", "longitude", "nome_local", "bairro", "municipio", "zona").agg(
        F.sum("total_votos").alias("votes"))
    return per_place.select(
        "place_id", "latitude", "longitude",
        F.coalesce(strip_text(F.col("nome_local")), F.lit("")).alias("label"),
        F.concat(F.coalesce(strip_text(F.col("bairro")), F.lit("")), F.lit(" - "),
                 F.coalesce(strip_text(F.col("municipio")), F.lit(""))).alias("sublabel"),
        "votes",
        F.col("municipio").alias("_municipio"), F.col("bairro").alias("_bairro"), F.col("zona").alias("_zona"),
    )


def map_focus(detail: DataFrame, sel: Selection) -> DataFrame:
    """The first marker in document order; zoom 12 with a municipality
    filter, else 8.  No markers give no row."""
    markers = map_markers(detail, sel)
    order = [strip_text(F.col("_municipio")).asc_nulls_last(), F.col("label").asc_nulls_last(),
             F.coalesce(strip_text(F.col("_bairro")), F.lit("")).asc_nulls_last(),
             F.col("_zona").asc_nulls_last(), F.col("place_id").asc()]
    zoom = 12 if sel.municipality is not None else 8
    return markers.orderBy(*order).limit(1).select(
        "place_id", "latitude", "longitude", F.lit(zoom).cast("int").alias("zoom"))


def markers_public(markers: DataFrame) -> DataFrame:
    """Marker columns shown on the map (drops the ordering helpers)."""
    return markers.select("place_id", "latitude", "longitude", "label", "sublabel", "votes")


def require_selection(detail: DataFrame, sel: Selection) -> DataFrame:
    """The selection tally, or no rows when no filter is set."""
    tally = selection_tally(detail, sel)
    return tally.where(F.lit(False)) if sel.is_empty() else tally


def dashboard(detail: DataFrame, sel: Selection, place_id: int | None = None) -> dict[str, DataFrame]:
    """Everything the dashboard shows for one selection, as named frames.

    A focused place switches the results to its drill-down and hides the
    map focus.  An empty selection gives empty frames.
    """
    guard = (lambda df: df.where(F.lit(False))) if sel.is_empty() else (lambda df: df)
    out = {
        "markers": guard(markers_public(map_markers(detail, sel))),
        "total": guard(selection_total(detail, sel)),
    }
    if place_id is None:
        out["results"] = guard(selection_tally(detail, sel))
        out["focus"] = guard(map_focus(detail, sel))
    else:
        out["results"] = guard(place_drilldown(detail, place_id, sel))
    return out
