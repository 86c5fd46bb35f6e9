"""Table writers: full replacement, star drop, and read-optimised layouts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.functions.geo import hilbert_position
from urnaflow.session import path_exists


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str | None = None) -> None:
    """Replace the Parquet table at ``path`` in full.  ``compression`` is a Parquet
    codec, the session's by default; published documents take a third of the room with ``zstd``."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_year(votes: DataFrame, path: str, year: int) -> None:
    """Replace one year's part of the fact at ``path``, which is stored by election year.

    ``votes`` holds that year only.  It goes straight to its folder; a write that
    finds the folder of each row would first sort all rows of a task."""
    votes.drop("election_year").write.mode("overwrite").parquet(f"{path}/election_year={year}")


def drop_star_tables(spark: SparkSession, votes_table: str = "votes", places_table: str = "places") -> None:
    """Take away the tables that a previous load registered for the star, the fact
    first (it depends on the dimension).  Safe to repeat.

    No files are deleted: a table whose files lie at a path of their own is dropped,
    which leaves them, and one that Spark manages is renamed."""
    for name in (votes_table, places_table):
        spark.catalog.dropTempView(name)
        if not spark.catalog.tableExists(name):
            continue
        if spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        else:
            spark.sql(f"ALTER TABLE `{name}` RENAME TO `{name}_before_{uuid.uuid4().hex[:12]}`")


def empty_star(spark: SparkSession, star_dir: str) -> None:
    """Empty the stored fact, then the places, so that no vote of an earlier load
    points to a place of the next, should that stop halfway."""
    for part in ("votes", "places"):
        if path_exists(spark, f"{star_dir}/{part}/_SUCCESS"):
            schema = spark.read.parquet(f"{star_dir}/{part}").schema
            replace_table(spark.createDataFrame([], schema), f"{star_dir}/{part}")


def register_star_tables(spark: SparkSession, star_dir: str, votes_table: str, places_table: str) -> None:
    """Make a stored star known to SQL under table names, places first."""
    for name, part in ((places_table, "places"), (votes_table, "votes")):
        spark.catalog.createTable(name, f"{star_dir}/{part}", "parquet")


def write_place_filter_layout(places: DataFrame, path: str) -> None:
    """Store places ordered by municipality, zone and neighborhood so Parquet
    min/max statistics let equality filters skip row groups."""
    n = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places.repartitionByRange(n, "municipality", "zone", "neighborhood").sortWithinPartitions(
        "municipality", "zone", "neighborhood").write.mode("overwrite").parquet(path)


def write_spatial_layout(cells: DataFrame, path: str) -> None:
    """Store places in the order of their grid cells on a Hilbert curve, which keeps
    every file's places in a compact area: a bounding-box filter on the coordinates
    skips files and row groups by their statistics.  Places without a cell come last."""
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = 1 << 19
    x, y = (F.greatest(F.lit(0), F.least(F.col(c) + half, F.lit(2 * half - 1))) for c in ("cell_x", "cell_y"))
    placed = cells.withColumn("_curve", F.when(F.col("cell_x").isNotNull(), hilbert_position(x, y, 20)))
    order = [F.col("_curve").asc_nulls_last(), "cell_y", "cell_x", "latitude", "longitude"]
    placed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_curve").write.mode("overwrite").parquet(path)
