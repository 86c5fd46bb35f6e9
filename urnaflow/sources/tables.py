"""Readers for the raw input tables stored as Parquet in one folder.

``place_listings``
    one row per data line of a yearly polling-place CSV, all fields text.
``ballot_counts``
    one row per line of a section vote-count CSV.
``source_files``
    raw CSV files as found in an incoming folder (path, time, length, bytes).
``filter_requests``
    the dashboard's log of filter selections.
``candidacies``
    registered candidacies with the person's voter number.
``place_name_reviews``
    decisions on suggested places for names in the vote lines.
``delivered_files``
    raw CSV files that belong together, some with a declared charset.

Only the columns a job selects are read: Catalyst prunes the Parquet scan and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLACE_LISTINGS = "place_listings"
BALLOT_COUNTS = "ballot_counts"
SOURCE_FILES = "source_files"
FILTER_REQUESTS = "filter_requests"
CANDIDACIES = "candidacies"
PLACE_NAME_REVIEWS = "place_name_reviews"
DELIVERED_FILES = "delivered_files"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def place_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polling-place listing rows."""
    return read_table(spark, tables_dir, PLACE_LISTINGS)


def ballot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section vote-count lines."""
    return read_table(spark, tables_dir, BALLOT_COUNTS)


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw incoming CSV files."""
    return read_table(spark, tables_dir, SOURCE_FILES)


def filter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's filter-request log."""
    return read_table(spark, tables_dir, FILTER_REQUESTS)


def candidacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered candidacies."""
    return read_table(spark, tables_dir, CANDIDACIES)


def place_name_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewed place-name suggestions."""
    return read_table(spark, tables_dir, PLACE_NAME_REVIEWS)


def delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw CSV files of deliveries."""
    return read_table(spark, tables_dir, DELIVERED_FILES)
