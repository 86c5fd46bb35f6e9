"""Jobs over where places lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urnaflow.operators import nearby, star
from urnaflow.session import materialize
from urnaflow.sources import tables


def nearest_polling_places(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The nearest other places of each place, where its voters can go when it closes."""
    return nearby.nearest_places(materialize(star.build_places(tables.place_listings(spark, tables_dir))), k)


def correct_misplaced_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places far outside their municipality, with the coordinates probably meant."""
    return nearby.misplaced_places(materialize(star.build_places(tables.place_listings(spark, tables_dir))))
