"""Nearest places, and places that lie where their municipality does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.functions.geo import RADIUS_KM, distance_km, on_globe
from urnaflow.functions.text import normalize_key
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

#: Halvings of the cube around the globe: 1 leaves cells as wide as the Earth's radius,
#: the last ones are 12 m wide.
FINEST = 20
#: Places that one task searches from.
PLACES_PER_TASK = 10_000


def _in_cube(lat: Column, lng: Column) -> list[Column]:
    """A point's place in a cube around the globe, from 0 to 1 on each axis.  The cube
    has no poles and no date line to mind."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [(axis + 1) / 2 for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def _cell(at: Column, halvings: Column) -> Column:
    """The number of the cell on one axis, after so many halvings of the cube."""
    cells = F.pow(F.lit(2.0), halvings)
    return F.greatest(F.lit(0.0), F.least(F.floor(at * cells), cells - 1)).cast("int")


def nearest_places(places: DataFrame, k: int = 5) -> DataFrame:
    """(place_id, position, neighbor_id, distance_km) for the ``k`` nearest other
    places of each place on the map, equal distances by id; all others if fewer.

    Each point has a smallest cell that holds more than ``k`` places.  None of these is
    farther than the cell's corners are apart, so only places within that distance
    are ranked: few where places are rare, and few in the middle of a city.  Places at
    one point search once, and offer only as many ids as anyone can need."""
    places = places.where(on_globe(F.col("latitude"), F.col("longitude"))).select("place_id", "latitude", "longitude")
    tasks = 1 + places.count() // PLACES_PER_TASK
    at_point = Window.partitionBy("latitude", "longitude").orderBy("place_id")
    lat, lng, cell = F.col("latitude"), F.col("longitude"), ["halvings", "x", "y", "z"]
    points = (places.withColumn("n", F.row_number().over(at_point)).where(F.col("n") <= k + 1)
              .groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list("place_id")).alias("ids")))
    # A number of tasks by the places: every point is about to become many rows.
    points = materialize(points.repartition(tasks, "latitude", "longitude").select(
        "*", *[at.alias(f"at_{a}") for a, at in zip("xyz", _in_cube(lat, lng))]))

    def in_cells(halvings: Column) -> DataFrame:
        return points.withColumn("halvings", F.explode(halvings)).select(
            "latitude", "longitude", "ids", "halvings", *[_cell(F.col(f"at_{a}"), F.col("halvings")).alias(a) for a in "xyz"])

    every = in_cells(F.sequence(F.lit(0), F.lit(FINEST)))
    full = every.groupBy(*cell).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k).select(*cell)
    smallest = every.join(broadcast_if_small(full), cell).groupBy("latitude", "longitude").agg(
        F.max("halvings").alias("halvings"))
    # The distance between a cell's corners, in the cube and along the sphere; a little more, for rounding.
    reach = F.when(F.col("halvings").isNull(), 1.0).otherwise(
        F.least(F.lit(1.0), F.sqrt(F.lit(3.0)) * F.pow(F.lit(0.5), F.col("halvings")) * (1 + 1e-6) + 1e-9))
    asking = points.join(smallest, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", *[f"at_{a}" for a in "xyz"], reach.alias("reach"),
        # In cells four times as wide, what is in reach lies in two at most on each axis.
        F.greatest(F.coalesce("halvings", F.lit(0)) - 2, F.lit(0)).alias("halvings"))
    asking = materialize(asking)
    used = [r["halvings"] for r in asking.select("halvings").distinct().collect()]
    for a in "xyz":
        first, last = (_cell(F.col(f"at_{a}") + way * F.col("reach"), F.col("halvings")) for way in (-1, 1))
        asking = asking.withColumn(a, F.explode(F.sequence(first, last)))
    asking = asking.select("latitude", "longitude", *cell, (F.lit(2 * RADIUS_KM) * F.asin("reach")).alias("reach_km"))
    offered = in_cells(F.array(*map(F.lit, used)).cast("array<int>")).withColumnsRenamed(
        {"latitude": "lat", "longitude": "lng"})
    km = distance_km(lat, lng, F.col("lat"), F.col("lng"))
    nearest = Window.partitionBy("latitude", "longitude").orderBy("km", "neighbor_id")
    near = (asking.repartition(tasks, *cell).join(offered.repartition(tasks, *cell), cell)
            .withColumn("km", km).where(F.col("km") <= F.col("reach_km"))
            .select("latitude", "longitude", "km", F.explode("ids").alias("neighbor_id"))
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
            .groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list(F.struct("km", "neighbor_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda other: other["neighbor_id"] != F.col("place_id")), 1, k)
    return places.join(near, ["latitude", "longitude"]).select("place_id", F.posexplode(others).alias("at", "other")).select(
        "place_id", (F.col("at") + 1).alias("position"), "other.neighbor_id", F.col("other.km").alias("distance_km"))


def misplaced_places(places: DataFrame, times: float = 5, at_least_km: float = 10) -> DataFrame:
    """Places with their distance from the middle of their municipality, and for
    those too far out the coordinates that were probably meant.

    The middle is the median latitude and longitude, which a few wrong points do not
    move.  A place is misplaced if it lies over ``at_least_km`` and ``times`` the
    municipality's median distance away.  Exchanged coordinates and lost signs are
    tried; the nearest variant is suggested unless it is misplaced itself."""
    lat, lng = F.col("latitude"), F.col("longitude")
    rows = places.where(on_globe(lat, lng)).select("place_id", normalize_key(F.col("municipality")).alias("municipality"),
                                                   "latitude", "longitude")
    centres = rows.groupBy("municipality").agg(F.median("latitude").alias("lat"), F.median("longitude").alias("lng"))
    away = rows.join(broadcast_if_small(centres), "municipality").withColumn(
        "distance_km", distance_km(lat, lng, F.col("lat"), F.col("lng")))
    typical = away.groupBy("municipality").agg(F.median("distance_km").alias("typical_km"))
    away = away.join(broadcast_if_small(typical), "municipality")
    limit = F.greatest(F.col("typical_km") * times, F.lit(float(at_least_km)))
    variants = F.array(*[F.struct(distance_km(a * p, b * q, F.col("lat"), F.col("lng")).alias("km"), F.lit(n).alias("n"),
                                  (a * p).alias("lat"), (b * q).alias("lng"))
                         for n, (a, b, p, q) in enumerate((a, b, p, q) for a, b in ((lat, lng), (lng, lat)) for p in (1, -1)
                                                          for q in (1, -1))])
    best = F.when(F.col("distance_km") > limit, F.array_min(variants))
    usable = (F.col("best.km") <= limit) & (F.abs(F.col("best.lat")) <= 90)
    return away.withColumn("best", best).select(
        "place_id", "municipality", "latitude", "longitude", "distance_km", "typical_km",
        (F.col("distance_km") > limit).alias("misplaced"), F.when(usable, F.col("best.lat")).alias("suggested_latitude"),
        F.when(usable, F.col("best.lng")).alias("suggested_longitude"))
