"""Selections, tallies, facets and markers on small hand-made detail rows."""

from __future__ import annotations

from urnaflow.operators import dashboard
from urnaflow.operators.selection import Selection

from tests_support import DETAIL_SCHEMA


def detail(spark):
    # Invented section totals.
    rows = [
        (1, "Vila ", "Escola A", "Centro", 2, -4.5, -42.0, 1, 2024, "Prefeito", "ANA", 10),
        (1, "Vila ", "Escola A", "Centro", 2, -4.5, -42.0, 1, 2024, "Prefeito", "TODOS", 5),
        (1, "Vila ", "Escola A", "Centro", 2, -4.5, -42.0, 2, 2024, "Prefeito", "VOTO NULO", 1),
        (2, "Vila", "Escola B", None, 10, 0.0, -42.0, 1, 2024, "PREFEITO", "BETO", 10),
        (2, "Vila", "Escola B", None, 10, 0.0, -42.0, 3, 2020, "Vereador", "ANA", 0),
        (3, "Outra", "Escola C", "Sul", None, -5.0, -41.0, 1, 2024, "SENADOR", "CIDA", 4),
        (4, "Vila", "Escola D", "Norte", 2, -4.7, -42.2, 53, 2022, "SENADOR", "CIDA", 6),
    ]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def values(df):
    return [r.value for r in df.orderBy("position").collect()]


def test_tally_ranks_and_breaks_ties(spark):
    t = dashboard.selection_tally(detail(spark), Selection(municipality="Vila")).orderBy("position").collect()
    # Ties on votes break by year, then office, then candidate.
    assert [(r.election_year, r.candidate, r.votes) for r in t] == [
        (2024, "BETO", 10), (2024, "ANA", 10), (2022, "CIDA", 6), (2024, "TODOS", 5), (2024, "VOTO NULO", 1),
        (2020, "ANA", 0)]
    assert [r.position for r in t] == [1, 2, 3, 4, 5, 6]


def test_candidate_named_todos_can_be_filtered(spark):
    t = dashboard.selection_tally(detail(spark), Selection(candidate="TODOS")).collect()
    assert [(r.candidate, r.votes) for r in t] == [("TODOS", 5)]


def test_totals_add_up_and_empty_selection_is_guarded(spark):
    d = detail(spark)
    sel = Selection(year=2024)
    total = dashboard.selection_total(d, sel).first().total_votes
    assert total == 30
    assert sum(r.votes for r in dashboard.selection_tally(d, sel).collect()) == total
    assert sum(r.votes for r in dashboard.place_tallies(d, sel).collect()) == total
    levels = {r.level: r.votes for r in dashboard.multi_level_tally(d, sel).where("level = 'total'").collect()}
    assert levels == {"total": 30}
    assert dashboard.require_selection(d, Selection()).count() == 0
    nothing = Selection(municipality="Nowhere")
    assert dashboard.selection_tally(d, nothing).count() == 0
    assert dashboard.selection_total(d, nothing).first().total_votes == 0
    assert dashboard.multi_level_tally(d, nothing).collect()[0].votes == 0


def test_markers_skip_zero_coordinates_but_votes_count(spark):
    d = detail(spark)
    m = {r.place_id: r for r in dashboard.markers_public(dashboard.map_markers(d, Selection(year=2024))).collect()}
    assert set(m) == {1, 3}
    assert m[1].sublabel == "Centro - Vila" and m[1].votes == 16 and m[1].label == "Escola A"
    focus = dashboard.map_focus(d, Selection(year=2024)).collect()
    assert [(f.place_id, f.zoom) for f in focus] == [(3, 8)]


def test_drilldown_ignores_place_filters(spark):
    rows = dashboard.place_drilldown(detail(spark), 4, Selection(municipality="Outra", zone=99, year=2022)).collect()
    assert [(r.candidate, r.votes, r.position) for r in rows if r.position] == [("CIDA", 6, 1)]
    assert [r.votes for r in rows if r.position is None] == [6]


def test_dashboard_bundle(spark):
    d = detail(spark)
    out = dashboard.dashboard(d, Selection(municipality="Vila", year=2024))
    assert out["total"].first().total_votes == 26
    assert [r.place_id for r in out["focus"].collect()] == [1]
    focused = dashboard.dashboard(d, Selection(municipality="Outra"), place_id=1)
    assert "focus" not in focused
    assert [r.votes for r in focused["results"].collect() if r.position is None] == [16]
    empty = dashboard.dashboard(d, Selection())
    assert all(df.count() == 0 for df in empty.values())
