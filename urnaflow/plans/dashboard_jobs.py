"""Dashboard jobs over a folder of raw tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  A job
that answers a selection replays one from the dashboard's request log unless
the caller passes its own ``Selection``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.operators import dashboard, facets, star
from urnaflow.operators.selection import Selection
from urnaflow.plans.star_inputs import first_selection, logged_selection, star_frames
from urnaflow.session import materialize
from urnaflow.sources import tables


#: The filters of a selection that vote lines can be tested for before their place is known.
_BALLOT_COLUMN = {"section": ("nr_secao", False), "year": ("ano_eleicao", False), "office": ("ds_cargo", True),
                  "candidate": ("nm_votavel", True)}


def _detail(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Vote lines with the attributes of their place; tallies, totals, markers
    and facets only sum or take distinct values, so no sums per section are
    needed.  Lines that ``sel`` rules out are dropped in the scan, before
    their places are looked up."""
    ballots = tables.ballot_counts(spark, tables_dir)
    return star_frames(spark, tables_dir, ballots=ballots.where((sel or Selection()).predicate(_BALLOT_COLUMN))).lines


def vote_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section totals per candidate with place attributes attached."""
    return star_frames(spark, tables_dir).detail.select(*star.DETAIL_COLUMNS)


def selection_tally(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Ranked votes per year, office and candidate for a selection."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.selection_tally(_detail(spark, tables_dir, sel), sel)


def selection_total(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Vote total of a selection, blank and spoiled votes included."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.selection_total(_detail(spark, tables_dir, sel), sel)


def place_tallies(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Per-place tallies of a selection, shown when a marker is clicked."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.place_tallies(_detail(spark, tables_dir, sel), sel)


def place_drilldown(spark: SparkSession, tables_dir: str, place_id: int = 1,
                    sel: Selection | None = None) -> DataFrame:
    """Drill-down of one place (default: the first listed place, id 1)."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.place_drilldown(_detail(spark, tables_dir, sel), place_id, sel)


def multi_level_tally(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Per-place tallies, selection tally and total in one aggregation."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.multi_level_tally(_detail(spark, tables_dir, sel), sel)


def map_markers(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Markers of plottable places with votes passing a selection."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.markers_public(dashboard.map_markers(_detail(spark, tables_dir, sel), sel))


def map_focus(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Where the map centres for a selection, and its zoom."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.map_focus(_detail(spark, tables_dir, sel), sel)


def require_selection(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """The selection tally, refused (no rows) when no filter is set."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir)
    return dashboard.require_selection(_detail(spark, tables_dir, sel), sel)


def dashboard_answer(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Everything the dashboard shows for a selection, as one table: column
    ``part`` tells the ranked results, the total, the markers and the map's
    focus apart.  Without a selection, the first logged request that sets a filter
    gives it.  No rows without any filter."""
    sel = sel if sel is not None else first_selection(tables.filter_requests(spark, tables_dir))
    frames = dashboard.dashboard(materialize(_detail(spark, tables_dir, sel)), sel)
    parts = [frames["results"].withColumn("part", F.lit("result")),
             frames["total"].select(F.lit("total").alias("part"), F.col("total_votes").alias("votes")),
             frames["markers"].withColumn("part", F.lit("marker")), frames["focus"].withColumn("part", F.lit("focus"))]
    answer = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return answer.select("part", "position", "election_year", "office", "candidate", "votes", "place_id", "latitude",
                         "longitude", "label", "sublabel", "zoom")


def plottable_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose coordinates are present and non-zero."""
    return dashboard.plottable_places(star_frames(spark, tables_dir).places)


def facet_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year options, newest first."""
    return facets.facet_years(_detail(spark, tables_dir))


def facet_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality options, ascending."""
    return facets.facet_municipalities(star_frames(spark, tables_dir).voted_places)


def facet_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office options, ascending, case kept."""
    return facets.facet_offices(_detail(spark, tables_dir))


def facet_zones(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Zones of the municipality of the first logged request that names one."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir, ("municipality",))
    return facets.facet_zones(star_frames(spark, tables_dir).voted_places, sel)


def facet_neighborhoods(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Neighborhood options of the municipality of the first logged request naming one."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir, ("municipality",))
    return facets.facet_neighborhoods(star_frames(spark, tables_dir).voted_places, sel)


def facet_sections(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Section options for that request's municipality, zone and neighborhood."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir, ("municipality",))
    return facets.facet_sections(_detail(spark, tables_dir), sel)


def facet_candidates(spark: SparkSession, tables_dir: str, sel: Selection | None = None) -> DataFrame:
    """Candidate options for that request's municipality, year and office."""
    sel = sel if sel is not None else logged_selection(spark, tables_dir, ("municipality",))
    return facets.facet_candidates(_detail(spark, tables_dir), sel)
