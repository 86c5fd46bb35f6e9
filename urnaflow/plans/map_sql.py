"""Reference SQL (DuckDB dialect) for the jobs over where places lie."""

from urnaflow.plans.star_sql import STAR_CTES


def _km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """DuckDB expression of the distance along a sphere of 6371 km radius."""
    return (f"2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))")


_ON_GLOBE = """
, globe AS (
  SELECT place_id, municipality_key AS municipality, latitude, longitude FROM places
  WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180)
"""

NEAREST_POLLING_PLACES_SQL = STAR_CTES + _ON_GLOBE + f"""
, pairs AS (
  SELECT a.place_id, b.place_id AS neighbor_id, {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM globe a JOIN globe b ON a.place_id <> b.place_id)
SELECT place_id, CAST(row_number() OVER (PARTITION BY place_id ORDER BY distance_km, neighbor_id) AS INTEGER) AS position,
       neighbor_id, distance_km
FROM pairs QUALIFY position <= 5
"""

CORRECT_MISPLACED_COORDINATES_SQL = STAR_CTES + _ON_GLOBE + f"""
, centres AS (SELECT municipality, median(latitude) AS lat, median(longitude) AS lng FROM globe GROUP BY 1)
, away AS (SELECT g.*, lat, lng, {_km('latitude', 'longitude', 'lat', 'lng')} AS distance_km FROM globe g JOIN centres USING (municipality))
, typical AS (SELECT *, median(distance_km) OVER (PARTITION BY municipality) AS typical_km FROM away)
, variants AS (
  SELECT t.place_id, v.a, v.b, {_km('v.a', 'v.b', 'lat', 'lng')} AS km, greatest(5 * typical_km, 10) AS most
  FROM typical t, LATERAL (
    SELECT s.p * x.a AS a, s.q * x.b AS b
    FROM (VALUES (t.latitude, t.longitude), (t.longitude, t.latitude)) x(a, b), (VALUES (1, 1), (1, -1), (-1, 1), (-1, -1)) s(p, q)) v
  QUALIFY row_number() OVER (PARTITION BY t.place_id ORDER BY km) = 1)
SELECT place_id, municipality, latitude, longitude, distance_km, typical_km, distance_km > most AS misplaced,
       CASE WHEN distance_km > most AND km <= most AND abs(a) <= 90 THEN a END AS suggested_latitude,
       CASE WHEN distance_km > most AND km <= most AND abs(a) <= 90 THEN b END AS suggested_longitude
FROM typical JOIN variants USING (place_id)
"""
