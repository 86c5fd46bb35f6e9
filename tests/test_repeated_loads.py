"""Loads over what an earlier load left, missing inputs and replayed requests.
All rows are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from urnaflow.operators.selection import Selection
from urnaflow.plans import source_jobs
from urnaflow.plans.star_inputs import NO_NUMBER, first_selection
from urnaflow.sinks import tables as sinks

REQUEST = "request_id long, municipio string, zona string, bairro string, secao string, ano string, cargo string, candidato string"


def request(number: int, **filters: str) -> tuple:
    names = ["municipio", "zona", "bairro", "secao", "ano", "cargo", "candidato"]
    return (number, *[filters.get(n, "TODOS") for n in names])


@pytest.mark.parametrize("zone, number", [("24", 24), ("24.0", NO_NUMBER), ("024", NO_NUMBER), ("+24", NO_NUMBER), (" 24", NO_NUMBER)])
def test_the_first_request_with_a_filter_is_taken(spark, zone, number):
    rows = [request(3, municipio="LATER"), request(1), request(2, zona=zone, cargo="Prefeito"), request(2, zona=zone, cargo="Prefeito")]
    assert first_selection(spark.createDataFrame(rows, REQUEST)) == Selection(zone=number, office="Prefeito")


def test_no_request_with_a_filter(spark):
    assert first_selection(spark.createDataFrame([request(1)], REQUEST)).is_empty()


def test_history_without_any_vote_file_fails(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="none-", dir="/tmp")
    for name in ("ballot_counts", "source_files"):
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="no vote files"):
        source_jobs.union_vote_history(spark, folder)


def test_long_paths_are_converted(spark):
    folder, out = (tempfile.mkdtemp(prefix="long-", dir="/tmp") for _ in range(2))
    paths = {f"entrada/urnas/{'a' * 200}.csv": "São João\r\nx".encode("cp1252"), f"entrada/{'b' * 150}/{'c' * 100}": b""}
    rows = [(p, datetime(2024, 1, 1), len(b), bytearray(b)) for p, b in paths.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").write.parquet(
        f"{folder}/source_files.parquet")
    source_jobs.transcode_source_files(spark, folder, out)
    with open(f"{out}/entrada/urnas/{'a' * 200}_utf8.csv", "rb") as file:
        assert file.read() == "São João\nx".encode()
    assert os.path.getsize(f"{out}/entrada/{'b' * 150}/{'c' * 100}_utf8") == 0


def test_tables_of_both_kinds_make_room_and_keep_their_rows(spark):
    folder = tempfile.mkdtemp(prefix="star-", dir="/tmp")
    spark.range(3).write.parquet(f"{folder}/places")
    spark.catalog.createTable("old_places", f"{folder}/places", "parquet")
    spark.sql("CREATE TABLE old_votes USING parquet AS SELECT 7 AS votes")
    sinks.drop_star_tables(spark, "old_votes", "old_places")
    names = [t.name for t in spark.catalog.listTables()]
    assert "old_votes" not in names and "old_places" not in names and spark.read.parquet(f"{folder}/places").count() == 3
    kept = [n for n in names if n.startswith("old_votes_before_")]
    assert [r["votes"] for n in kept for r in spark.table(n).collect()] == [7]
    spark.sql(f"DROP TABLE `{kept[0]}`")


def test_a_stored_star_is_emptied(spark):
    folder = tempfile.mkdtemp(prefix="star-", dir="/tmp")
    sinks.empty_star(spark, folder)
    for part in ("votes", "places"):
        spark.range(3).write.parquet(f"{folder}/{part}")
    sinks.empty_star(spark, folder)
    assert [spark.read.parquet(f"{folder}/{part}").count() for part in ("votes", "places")] == [0, 0]
