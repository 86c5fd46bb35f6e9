"""Column expressions for points on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urnaflow.functions.text import is_plottable

RADIUS_KM = 6371.0


def on_globe(lat: Column, lng: Column) -> Column:
    """Both coordinates present, not zero and within their ranges."""
    return is_plottable(lat, lng) & (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance along a sphere of the Earth's mean radius."""
    up, over = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lng2 - lng1) / 2)
    part = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * over * over
    return F.lit(2 * RADIUS_KM) * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def hilbert_position(x: Column, y: Column, bits: int) -> Column:
    """Position of the cell (x, y) on a Hilbert curve over 2**bits by 2**bits cells.

    Neighbours on the curve are neighbours on the map, so rows in this order lie in
    compact areas wherever they are cut."""
    def finer(state: Column, bit: Column) -> Column:
        right = F.call_function("shiftright", state["x"], bit).bitwiseAND(1)
        above = F.call_function("shiftright", state["y"], bit).bitwiseAND(1)
        turned = (above == 0) & (right == 1)
        a = F.when(turned, F.bitwise_not(state["x"])).otherwise(state["x"])
        b = F.when(turned, F.bitwise_not(state["y"])).otherwise(state["y"])
        return F.struct(F.when(above == 0, b).otherwise(a).alias("x"), F.when(above == 0, a).otherwise(b).alias("y"),
                        (state["at"] * 4 + (right * 3).bitwiseXOR(above)).alias("at"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, finer, lambda state: state["at"])
