"""The stored fact: folders, files read by each filter, and filtered rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from urnaflow.operators.selection import Selection
from urnaflow.sinks import filter_layout

COLUMNS = ("place_id long, election_year int, election_round int, section int, office string, candidate_number int, "
           "candidate string, votes long, municipality string, zone int, neighborhood string")


@pytest.fixture(scope="module")
def layout(spark):
    """Made-up votes of 40 municipalities, one of them with a third of the rows."""
    rng = random.Random(7)
    rows = []
    for k in range(60_000):
        town = 0 if k % 3 == 0 else rng.randrange(40)
        office = rng.choice(["Prefeito", "Vereador", "", None, "A/B *=+%20~é"])
        rows.append((town * 10 + k % 10, 2020 + k % 2 * 2, 1, k % 50, office, k % 90, f"NAME {rng.randrange(300)}" if k % 17 else None,
                     k % 5, f" TOWN {town:02d}" if town != 5 else None, town * 3 + k % 3, f"PART {town}-{k % 10}"))
    fact = spark.createDataFrame(rows, COLUMNS)
    path = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    filter_layout.write_filter_layout(fact, path, rows_per_file=500)
    return fact, path


def test_all_rows_are_stored_in_folders_of_year_and_office(spark, layout):
    fact, path = layout
    stored = spark.read.parquet(f"{path}/fact")
    assert stored.select(fact.columns).exceptAll(fact).count() == 0 and stored.count() == fact.count()
    pairs = stored.select("election_year", "office", filter_layout.FOLDER).distinct().collect()
    assert len(pairs) == len({(r[0], r[1]) for r in pairs}) == len({(r[0], r[2]) for r in pairs}) == 10


@pytest.mark.parametrize("selection", [
    Selection(municipality="TOWN 07"), Selection(zone=22), Selection(neighborhood="PART 7-3"), Selection(candidate="NAME 12"),
    Selection(year=2022, office="A/B *=+%20~é"), Selection(office=""), Selection(section=4, municipality="TOWN 00"),
    Selection(municipality="TOWN 99")])
def test_filtered_rows_equal_a_scan(spark, layout, selection):
    fact, path = layout
    found = filter_layout.read_filtered(spark, path, selection)
    want = fact.where(selection.predicate(filter_layout.STORED))
    assert found.count() == want.count() and found.select(fact.columns).exceptAll(want).count() == 0


def test_place_filters_read_few_files(spark, layout):
    _, path = layout
    files = spark.read.parquet(f"{path}/files").select("file").distinct().count()
    for selection in (Selection(municipality="TOWN 07"), Selection(zone=22), Selection(neighborhood="PART 7-3")):
        assert filter_layout.files_for(spark, path, selection).select("file").distinct().count() <= files / 4
