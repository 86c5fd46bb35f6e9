"""Loads that match vote lines to places in other ways than by exact names.

Each writes its tables below ``out_dir`` and returns what a reader checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.operators import matching, star
from urnaflow.plans import build_jobs
from urnaflow.session import materialize, scratch_path
from urnaflow.sinks.tables import replace_table
from urnaflow.sources import tables


def abbreviation_aware_match_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the votes with places found by expanded abbreviations included;
    return every spelling of the vote lines with its place."""
    out_dir = out_dir or scratch_path(spark, "star")
    places = build_jobs.write_places(spark, tables.place_listings(spark, tables_dir), out_dir)
    ballots = tables.ballot_counts(spark, tables_dir)
    replace_table(matching.expanded_matches(ballots, places), f"{out_dir}/spellings")
    spellings = spark.read.parquet(f"{out_dir}/spellings")
    known = spellings.where(F.col("place_id").isNotNull()).select(*matching.SPELLING, "place_id")
    build_jobs.write_votes(spark, ballots, places, out_dir, known)
    return spellings


def place_match_suggestions_review(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the votes with reviewed place names applied, and return them;
    ``corrected`` marks the lines that a review gave their place.

    ``out_dir`` also receives the spellings that reviews assign to a place
    (``overrides``), accepted reviews that name no listed place
    (``unlisted_suggestions``) and the lines that still have no place
    (``unmatched_lines``)."""
    out_dir = out_dir or scratch_path(spark, "star")
    places = build_jobs.write_places(spark, tables.place_listings(spark, tables_dir), out_dir)
    ballots = tables.ballot_counts(spark, tables_dir)
    reviewed = materialize(matching.reviewed_spellings(tables.place_name_reviews(spark, tables_dir), places))
    replace_table(reviewed.where(F.col("place_id").isNotNull()).select(*matching.SPELLING, "place_id"),
                  f"{out_dir}/overrides")
    replace_table(reviewed.where(F.col("place_id").isNull()).drop("place_id"), f"{out_dir}/unlisted_suggestions")
    keys = matching.with_reviewed_spellings(places, spark.read.parquet(f"{out_dir}/overrides"))
    index = materialize(star.name_pair_index(ballots, keys, keep=("corrected",)))
    matched = star.resolve_place_ids(ballots, keys, matched=True, index=index)
    replace_table(star.fact_from_resolved(matched, keep=["corrected"]), f"{out_dir}/votes")
    replace_table(star.unmatched_lines(ballots, keys, index), f"{out_dir}/unmatched_lines")
    return spark.read.parquet(f"{out_dir}/votes").select(*star.FACT_COLUMNS, "corrected")


def build_star_keeping_namesakes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a star whose places are told apart by electoral zone too; return
    each place with its vote lines and votes."""
    out_dir = out_dir or scratch_path(spark, "star")
    replace_table(star.build_places(tables.place_listings(spark, tables_dir), zone_in_key=True), f"{out_dir}/places")
    places = spark.read.parquet(f"{out_dir}/places")
    resolved = matching.resolve_within_zones(tables.ballot_counts(spark, tables_dir), places)
    replace_table(star.fact_from_resolved(resolved), f"{out_dir}/votes")
    replace_table(resolved.where(F.col("place_id").isNull()).select(*star.UNMATCHED_COLUMNS, "nr_zona"),
                  f"{out_dir}/unmatched_lines")
    votes = spark.read.parquet(f"{out_dir}/votes")
    build_jobs.check_star(places, votes)
    return star.place_totals(places, votes, ["place_id", "place_name", "municipality", "zone", "address"])
