"""Distributed dense numbering.

A window ``row_number()`` without ``partitionBy`` sends every row to a single
task.  ``global_position`` instead range-partitions the rows on the ordering,
numbers rows inside each range, and adds the row counts of all earlier ranges.
Only one small row per range (its count) is combined on one task, so the work
stays spread over the cluster however many rows are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.session import materialize


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order
    (tie-broken on unique columns) so that the numbering is deterministic.

    Rows are range-partitioned on the order and sorted inside each range;
    the index inside a range comes from ``monotonically_increasing_id`` (the
    row's position in its sorted partition), so no extra shuffle is needed."""
    order = list(order)
    if not num_ranges:
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_ranges, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    # Stored before it is used twice: each range shuffle samples its own
    # boundaries, so counts and rows must come from the same one.
    ranged = materialize(ranged.withColumn("_range", pid).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + 1))
    counts = ranged.groupBy("_range").agg(F.max("_local").alias("_n"))
    # One row per range partition: bounded by the partition count, not the data.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )
