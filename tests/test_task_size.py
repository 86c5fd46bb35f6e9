"""What one task has to hold, send or sort does not grow with the tables.  All rows are made up."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from urnaflow.operators import nearby, quality, star
from urnaflow.sinks import tables as sinks


def dealt_out_before(df, partial: str) -> bool:
    """Whether rows are shuffled before the ``partial`` aggregate, not after it."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    at = next(n for n, line in enumerate(lines) if partial in line)
    return "Exchange" not in lines[at - 1] and any("Exchange" in line for line in lines[at + 1:])


def test_hashes_of_vote_lines_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(quality, "broadcast_if_small", lambda df: counted.append(df) or df)
    rows = [("a.csv", 2, "X", 1), ("a.csv", 3, "X", 1), ("a.csv", 4, None, 1), ("b.csv", 2, "X", 1)]
    lines = spark.createDataFrame(rows, "source_file string, source_line int, nm_votavel string, qt_votos long")
    assert [tuple(r) for r in quality.repeated_vote_lines(lines).collect()] == [("a.csv", 2, 2, 1)]
    assert dealt_out_before(counted[0], "partial_count")


def test_vote_lines_are_dealt_out_before_they_are_summed_by_section(spark):
    rows = [(1, 2024, 7, "Prefeito", "ANA", 2), (1, 2024, 7, "Prefeito", "ANA", 3), (1, 2024, None, "Prefeito", "ANA", None)]
    votes = spark.createDataFrame(
        rows, "place_id long, election_year int, section int, office string, candidate string, votes long")
    totals = star.section_totals(votes)
    assert sorted((r.section or 0, r.total_votos) for r in totals.collect()) == [(0, None), (7, 5)]
    assert dealt_out_before(totals, "partial_sum")


def test_one_year_of_the_fact_is_replaced(spark):
    path = tempfile.mkdtemp(prefix="years-", dir="/tmp")
    for year, votes in ((2020, 1), (2024, 2), (2024, 3)):
        sinks.replace_year(spark.createDataFrame([(year, votes)], "election_year int, votes long"), path, year)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("election_year", "votes").collect()) == [(2020, 1), (2024, 3)]


def test_places_in_a_crowd_are_compared_with_near_ones_only(spark, monkeypatch):
    real = nearby.distance_km

    def near_only(lat1, lng1, lat2, lng2):
        return F.when(F.abs(lat1 - lat2) > 0.04, F.raise_error(F.lit("compared with a far place")).cast("double")).otherwise(
            real(lat1, lng1, lat2, lng2))

    monkeypatch.setattr(nearby, "distance_km", near_only)
    places = spark.range(10_000).select(F.col("id").alias("place_id"), (F.floor(F.col("id") / 100) / 2000 - 5).alias("latitude"),
                                      (F.col("id") % 100 / 2000 - 42).alias("longitude"))
    assert nearby.nearest_places(places, 3).count() == 30_000


def codecs(folder: str) -> set[str]:
    """The compression of every column of the Parquet files below ``folder``."""
    found = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    return {m.row_group(g).column(c).compression for m in found for g in range(m.num_row_groups) for c in range(m.num_columns)}
