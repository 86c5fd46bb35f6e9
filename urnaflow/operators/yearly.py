"""Estimates for any range of election years from one small summary a year.

Each municipality and year stores a count and two sketches: one of the distinct
candidate names, one of the distribution of votes per section.  Sketches of several
years merge into that of the range, so no range reads the votes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text
from urnaflow.operators.star import broadcast_if_small

#: Sketch sizes: names are estimated within about 1 %, ranks within 0.5 %.
NAMES_LOG2, TOTALS_K = 14, 1000


def yearly_summaries(votes: DataFrame, places: DataFrame) -> DataFrame:
    """(municipality, election_year, sections, names, totals) of the vote fact.

    A section is one (place, section, office) of a year, its total the sum of its
    votes, 0 if none is known.  Lines are summed by section and name first, so both
    sketches see each only once."""
    where = broadcast_if_small(places.select("place_id", strip_text(F.col("municipality")).alias("municipality")),
                               materialize=False)
    section = ["place_id", "election_year", "section", "office"]
    sums = votes.groupBy(*section[:3], strip_text(F.col("office")).alias("office")).agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("total")).join(where, "place_id")
    totals = sums.groupBy("municipality", "election_year").agg(
        F.count("*").alias("sections"), F.kll_sketch_agg_bigint("total", F.lit(TOTALS_K)).alias("totals"))
    names = (votes.select("place_id", "election_year", strip_text(F.col("candidate")).alias("name")).distinct().join(where, "place_id")
             .groupBy(F.col("municipality").alias("m"), F.col("election_year").alias("y"))
             .agg(F.hll_sketch_agg("name", F.lit(NAMES_LOG2)).alias("names")))
    same = F.col("municipality").eqNullSafe(F.col("m")) & (F.col("election_year") == F.col("y"))
    return totals.join(names, same).select("municipality", "election_year", "sections", "names", "totals")


def estimate_ranges(summaries: DataFrame) -> DataFrame:
    """(municipality, from_year, to_year, sections, candidates, p50_votes) for every
    range between two of a municipality's years, from the stored summaries alone."""
    years = summaries.groupBy(F.col("municipality").alias("m")).agg(F.collect_set("election_year").alias("years"))
    ranges = (years.select("m", "years", F.explode("years").alias("from_year"))
              .select("m", "from_year", F.explode("years").alias("to_year")).where("from_year <= to_year"))
    inside = F.col("municipality").eqNullSafe(F.col("m")) & F.col("election_year").between(F.col("from_year"), F.col("to_year"))
    return summaries.join(ranges, inside).groupBy("municipality", "from_year", "to_year").agg(
        F.sum("sections").alias("sections"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("candidates"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("totals"), F.lit(0.5)).alias("p50_votes"))
