"""Report, quality and request-log jobs over a folder of raw tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urnaflow.operators import fuzzy, quality, requests, results, star, yearly
from urnaflow.plans.star_inputs import logged_selection, star_frames
from urnaflow.session import scratch_path
from urnaflow.sinks.tables import replace_table
from urnaflow.sources import tables


def unmatched_vote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote lines whose place matches no listing."""
    return star_frames(spark, tables_dir).unmatched


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated place ids of the built dimension."""
    return star.primary_key_violations(star_frames(spark, tables_dir).places)


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact place ids missing from the dimension."""
    sf = star_frames(spark, tables_dir)
    return star.foreign_key_violations(sf.votes, sf.places)


def results_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal totals kept apart by round and ballot number."""
    sf = star_frames(spark, tables_dir)
    return results.results_by_round(sf.votes, sf.places)


def municipal_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked votes per municipality, year, office and candidate."""
    return results.municipal_results(star_frames(spark, tables_dir).lines)


def top_candidates_per_municipality(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` names per municipality, year and office."""
    return results.top_candidates_per_municipality(star_frames(spark, tables_dir).lines, k)


def candidate_vote_share_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's share of a place's votes per year and office."""
    return results.candidate_vote_share_by_place(star_frames(spark, tables_dir).lines)


def candidate_map_points(spark: SparkSession, tables_dir: str, candidate: str | None = None,
                         year: int | None = None, office: str | None = None) -> DataFrame:
    """Heat-map points of one candidate (default: the candidate, year and
    office of the first logged request that names a candidate)."""
    if candidate is None:
        sel = logged_selection(spark, tables_dir, ("candidate",), keep=("candidate", "year", "office"))
        candidate, year, office = sel.candidate or "", sel.year, sel.office
    return results.candidate_map_points(star_frames(spark, tables_dir).lines, candidate, year, office)


def vote_density_grid(spark: SparkSession, tables_dir: str, cell_degrees: float = 0.1) -> DataFrame:
    """Votes per map grid cell, year and office."""
    sf = star_frames(spark, tables_dir)
    return results.vote_density_grid(sf.votes, sf.places, cell_degrees)


def municipality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places, sections, lines, votes and mappable places per municipality and year."""
    sf = star_frames(spark, tables_dir)
    return results.municipality_summary(sf.votes, sf.places)


def places_without_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed places absent from every published document (no votes)."""
    sf = star_frames(spark, tables_dir)
    return results.places_without_votes(sf.places, sf.votes)


def shared_section_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section numbers used at several places of a municipality."""
    sf = star_frames(spark, tables_dir)
    return results.shared_section_numbers(sf.votes, sf.places)


def approx_distinct_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct candidate names per municipality, year and office."""
    return results.approx_distinct_candidates(star_frames(spark, tables_dir).lines)


def approx_section_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of section totals."""
    sf = star_frames(spark, tables_dir)
    return results.approx_section_vote_quantiles(sf.votes, sf.places)


def approx_top_candidates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Statewide top-``k`` names per year and office."""
    return results.approx_top_candidates(star_frames(spark, tables_dir).votes, k)


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed coordinates of every listing row with quality flags."""
    return quality.coordinate_quality(tables.place_listings(spark, tables_dir))


def place_listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose listing rows disagree across files."""
    sf = star_frames(spark, tables_dir)
    return quality.place_listing_conflicts(sf.listings, sf.keys)


def namesake_place_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct places merged because they share a key within a file."""
    sf = star_frames(spark, tables_dir)
    return quality.namesake_place_merges(sf.listings, sf.keys)


def repeated_vote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote lines repeated verbatim within a file."""
    return quality.repeated_vote_lines(tables.ballot_counts(spark, tables_dir))


def late_section_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections first delivered in a later re-totalization file."""
    return quality.late_section_arrivals(tables.ballot_counts(spark, tables_dir))


def vote_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: input, matched and unmatched lines and votes balance."""
    sf = star_frames(spark, tables_dir)
    index = star.spelling_index(sf.ballots, sf.keys)
    return quality.vote_conservation_check(sf.ballots, star.build_votes(sf.ballots, sf.keys, index),
                                           star.unmatched_lines(sf.ballots, sf.keys, index))


def normalized_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw place or municipality spelling with its match key."""
    return quality.normalized_match_keys(tables.place_listings(spark, tables_dir),
                                         tables.ballot_counts(spark, tables_dir))


def request_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log with one row per request, wildcards as nulls."""
    return requests.request_log_dedup(tables.filter_requests(spark, tables_dir))


def answer_filter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked tallies answering every logged request."""
    return requests.answer_requests(tables.filter_requests(spark, tables_dir), star_frames(spark, tables_dir).lines)


def turnout_against_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes cast per place, year and office (first round) against the
    place's listed eligible voters for that year."""
    sf = star_frames(spark, tables_dir)
    return results.turnout_against_eligible(sf.votes, sf.listings, sf.keys)


def fuzzy_match_unmatched_places(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Most similar listed place (word-set Jaccard >= threshold, same
    municipality key) for each vote-line spelling that matches no listing."""
    sf = star_frames(spark, tables_dir)
    return fuzzy.suggest_places(sf.ballots, sf.places, star.place_key_table(sf.places), threshold)


def match_rate_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vote lines and votes resolving to a listed place, per
    municipality key and year."""
    sf = star_frames(spark, tables_dir)
    return quality.match_rate_by_municipality(sf.ballots, sf.keys)


def runoff_vote_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of both rounds per ballot box and candidate, where a runoff was held."""
    return results.runoff_vote_shift(star_frames(spark, tables_dir).votes)


def candidate_results_across_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's votes per election year and office, across ballot names."""
    return results.candidate_results_across_years(star_frames(spark, tables_dir).matched,
                                                  tables.candidacies(spark, tables_dir))


def repair_listings_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone and eligible voters of every listing row, restored from its description."""
    return quality.repaired_listings(tables.place_listings(spark, tables_dir)).select(
        "source_file", "source_line", "zone", "eligible_voters", "zone_restored")


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, repeats and arrival delays of the request log per day."""
    return requests.latency_report(tables.filter_requests(spark, tables_dir))


def estimate_any_year_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary for each municipality and year in ``out_dir``; candidates and
    section votes of every range of years from them."""
    out_dir = out_dir or scratch_path(spark, "yearly")
    frames = star_frames(spark, tables_dir)
    replace_table(yearly.yearly_summaries(frames.votes, frames.places), f"{out_dir}/yearly_summaries")
    return yearly.estimate_ranges(spark.read.parquet(f"{out_dir}/yearly_summaries"))
