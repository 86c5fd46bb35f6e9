"""Load jobs: build the star from the raw tables and write it.

The place dimension is written first and read back, so every later step (the
fact, the checks, the documents) resolves against the same stored ids.  The
fact is one scan of the vote lines and a size-checked broadcast join against
the place keys, written without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.operators import star
from urnaflow.session import scratch_path
from urnaflow.sinks import tables as sinks
from urnaflow.sources import csv_files, folder_lines, tables

PLACE_SOURCE_COLUMNS = ["source_file", "source_line", "name", "zona", "localidade", "endereco", "bairro",
                        "latitude", "longitude"]
BALLOT_SOURCE_COLUMNS = ["source_file", "source_line", "ano_eleicao", "nr_turno", "nr_secao", "ds_cargo",
                         "nr_votavel", "nm_votavel", "qt_votos", "nm_local_votacao", "nm_municipio"]


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail when a required column is absent (matched case-insensitively)."""
    have = {c.lower() for c in df.columns}
    missing = sorted(c for c in columns if c.lower() not in have)
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def write_places(spark: SparkSession, listings: DataFrame, out_dir: str) -> DataFrame:
    """Build and write the place dimension (replacing it); return it read back."""
    require_columns(listings, PLACE_SOURCE_COLUMNS, "place listings")
    sinks.replace_table(star.build_places(listings), f"{out_dir}/places")
    return spark.read.parquet(f"{out_dir}/places")


def write_votes(spark: SparkSession, ballots: DataFrame, places: DataFrame, out_dir: str,
                keys: DataFrame | None = None) -> DataFrame:
    """Resolve vote lines against stored places; write the fact and the
    quarantined unmatched lines (replacing both); return the fact read back.

    ``keys`` (place_key, municipality_key, place_id) says which spellings mean
    which place; by default each place has its own name only."""
    require_columns(ballots, BALLOT_SOURCE_COLUMNS, "vote lines")
    keys = star.broadcast_if_small(star.place_key_table(places) if keys is None else keys, materialize=False)
    index = star.spelling_index(ballots, keys)   # one scan of the spellings for both outputs
    sinks.replace_table(star.build_votes(ballots, keys, index), f"{out_dir}/votes")
    sinks.replace_table(star.unmatched_lines(ballots, keys, index), f"{out_dir}/unmatched_lines")
    return spark.read.parquet(f"{out_dir}/votes")


class StarCheckError(RuntimeError):
    pass


def check_star(places: DataFrame, votes: DataFrame) -> None:
    """Fail when place ids repeat or are null, or a fact id has no place."""
    if star.primary_key_violations(places).limit(1).count():
        raise StarCheckError("place ids are null or repeated")
    if star.foreign_key_violations(votes, places).limit(1).count():
        raise StarCheckError("fact rows reference missing places")


def build_place_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the places table and return it."""
    out_dir = out_dir or scratch_path(spark, "star")
    return write_places(spark, tables.place_listings(spark, tables_dir), out_dir).select(*star.PLACE_COLUMNS)


def build_vote_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write places, then the vote fact and the unmatched lines; return the fact."""
    out_dir = out_dir or scratch_path(spark, "star")
    places = write_places(spark, tables.place_listings(spark, tables_dir), out_dir)
    return write_votes(spark, tables.ballot_counts(spark, tables_dir), places, out_dir)


def unmatched_vote_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star and return the quarantined unmatched vote lines."""
    out_dir = out_dir or scratch_path(spark, "star")
    places = write_places(spark, tables.place_listings(spark, tables_dir), out_dir)
    write_votes(spark, tables.ballot_counts(spark, tables_dir), places, out_dir)
    return spark.read.parquet(f"{out_dir}/unmatched_lines")


def load_star(spark: SparkSession, listings: DataFrame, ballots: DataFrame, out_dir: str) -> DataFrame:
    """Whole load: check columns, write places then votes, check keys, and
    report one summary row computed from the written tables."""
    places = write_places(spark, listings, out_dir)
    votes = write_votes(spark, ballots, places, out_dir)
    check_star(places, votes)
    unmatched = spark.read.parquet(f"{out_dir}/unmatched_lines")
    one = F.lit(1)
    parts = [
        places.agg(F.lit("places").alias("k"), F.count(one).alias("n")),
        listings.agg(F.lit("listing_rows").alias("k"), F.count(one).alias("n")),
        ballots.agg(F.lit("vote_lines").alias("k"), F.count(one).alias("n")),
        votes.agg(F.lit("matched_lines").alias("k"), F.count(one).alias("n")),
        unmatched.agg(F.lit("unmatched_lines").alias("k"), F.count(one).alias("n")),
        votes.agg(F.lit("matched_votes").alias("k"), F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("n")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = ["places", "listing_rows", "vote_lines", "matched_lines", "unmatched_lines", "matched_votes"]
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("n"))).cast("long").alias(n) for n in names])


def build_election_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star from the raw tables and report what was loaded."""
    out_dir = out_dir or scratch_path(spark, "star")
    return load_star(spark, tables.place_listings(spark, tables_dir), tables.ballot_counts(spark, tables_dir),
                     out_dir)


def build_star_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star from delivered raw CSV files; one row per place with its
    vote lines and votes.

    The parsed rows are stored once, since the load reads them several times.
    ``out_dir`` also receives the charset of every file (``charsets``), the
    files that lack a required column (``rejected_files``) and the vote lines
    without a place (``unmatched_lines``)."""
    out_dir = out_dir or scratch_path(spark, "star")
    files = tables.delivered_files(spark, tables_dir)
    sinks.replace_table(csv_files.decoded_files(files).select("path", "charset"), f"{out_dir}/charsets")
    sinks.replace_table(csv_files.check_required_columns(files).where("not ok"), f"{out_dir}/rejected_files")
    return _star_of_parsed(spark, csv_files.place_file_rows(files), csv_files.vote_file_rows(files), out_dir)


def build_star_from_folder(spark: SparkSession, folder: str, charsets: DataFrame | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """``build_star_from_files`` for files that lie in a folder, below the same paths.

    Large files are read in byte ranges by several tasks.  ``charsets`` (path,
    charset) may declare the charsets of some."""
    lines = folder_lines.folder_data_lines(spark, folder, charsets)
    return _star_of_parsed(spark, csv_files.place_rows(lines), csv_files.vote_rows(lines),
                           out_dir or scratch_path(spark, "star"))


def _star_of_parsed(spark: SparkSession, listings: DataFrame, ballots: DataFrame, out_dir: str) -> DataFrame:
    for name, rows in (("listings", listings), ("ballots", ballots)):
        sinks.replace_table(rows.withColumnRenamed("path", "source_file"), f"{out_dir}/parsed_{name}")
    sinks.empty_star(spark, out_dir)
    places = write_places(spark, spark.read.parquet(f"{out_dir}/parsed_listings"), out_dir)
    votes = write_votes(spark, spark.read.parquet(f"{out_dir}/parsed_ballots"), places, out_dir)
    check_star(places, votes)
    return star.place_totals(places, votes, ["place_id", "place_name", "municipality", "zone", "latitude", "longitude"])
