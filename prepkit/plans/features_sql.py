"""Expected-result SQL of the fitted trip features, in DuckDB's dialect."""

from prepkit.plans.trips_sql import _DAY, _PICKUP_HASH

_VALID = f"""
SELECT trip_id, pickup_datetime, fare_amount + tolls_amount AS fare_amount, {_DAY} AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       passenger_count AS passengers, 'notneeded' AS key
FROM taxi_trips
WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
  AND fare_amount + tolls_amount >= 2.5 AND NOT isnan(fare_amount + tolls_amount)
  AND pickup_longitude > -78 AND pickup_longitude < -70
  AND dropoff_longitude > -78 AND dropoff_longitude < -70
  AND pickup_latitude > 37 AND pickup_latitude < 45
  AND dropoff_latitude > 37 AND dropoff_latitude < 45
  AND passenger_count > 0
"""

VALID_TRIPS_SQL = f"""
SELECT trip_id, fare_amount, dayofweek, hourofday, pickuplon, pickuplat, dropofflon, dropofflat, passengers
FROM ({_VALID}) v
"""

_SPLIT = f"""
SELECT *, CASE WHEN b < 2 THEN 'train' ELSE 'eval' END AS split
FROM (SELECT *, {_PICKUP_HASH} % 4 AS b FROM ({_VALID}) v) s
WHERE b <= 2
"""

DAY_VOCABULARY_SQL = f"""
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS BIGINT) AS id
FROM (SELECT dayofweek AS value, count(*) AS n FROM ({_SPLIT}) s WHERE split = 'train' GROUP BY 1) c
"""

FEATURE_RANGES_SQL = f"""
WITH t AS (SELECT *, pickuplat - dropofflat AS latdiff, pickuplon - dropofflon AS londiff
           FROM ({_SPLIT}) s WHERE split = 'train')
SELECT 'pickuplon' AS feature, min(pickuplon) AS min, max(pickuplon) AS max, count(*) AS n FROM t
UNION ALL SELECT 'pickuplat', min(pickuplat), max(pickuplat), count(*) FROM t
UNION ALL SELECT 'dropofflon', min(dropofflon), max(dropofflon), count(*) FROM t
UNION ALL SELECT 'dropofflat', min(dropofflat), max(dropofflat), count(*) FROM t
UNION ALL SELECT 'latdiff', min(latdiff), max(latdiff), count(*) FROM t
UNION ALL SELECT 'londiff', min(londiff), max(londiff), count(*) FROM t
"""


def _scale(c: str) -> str:
    return (f"CASE WHEN r.{c}_hi = r.{c}_lo THEN 0.5 ELSE (d.{c} - r.{c}_lo) / (r.{c}_hi - r.{c}_lo) END")


TRIP_FEATURES_SQL = f"""
WITH s AS (SELECT *, pickuplat - dropofflat AS latdiff, pickuplon - dropofflon AS londiff FROM ({_SPLIT}) x),
r AS (SELECT min(pickuplon) pickuplon_lo, max(pickuplon) pickuplon_hi, min(pickuplat) pickuplat_lo,
             max(pickuplat) pickuplat_hi, min(dropofflon) dropofflon_lo, max(dropofflon) dropofflon_hi,
             min(dropofflat) dropofflat_lo, max(dropofflat) dropofflat_hi, min(latdiff) latdiff_lo,
             max(latdiff) latdiff_hi, min(londiff) londiff_lo, max(londiff) londiff_hi
      FROM s WHERE split = 'train'),
v AS ({DAY_VOCABULARY_SQL})
SELECT d.split, d.trip_id, d.fare_amount, coalesce(v.id, -1) AS dayofweek,
       CAST(d.hourofday AS BIGINT) AS hourofday,
       {_scale('pickuplon')} AS pickuplon, {_scale('pickuplat')} AS pickuplat,
       {_scale('dropofflon')} AS dropofflon, {_scale('dropofflat')} AS dropofflat,
       CAST(d.passengers AS DOUBLE) AS passengers, d.key,
       {_scale('latdiff')} AS latdiff, {_scale('londiff')} AS londiff,
       sqrt(d.latdiff ^ 2 + d.londiff ^ 2) AS euclidean
FROM s d CROSS JOIN r LEFT JOIN v ON v.value = d.dayofweek
"""

EVAL_FEATURES_SQL = f"SELECT * FROM ({TRIP_FEATURES_SQL}) f WHERE split = 'eval'"

EVAL_FEATURE_ROWS_SQL = f"SELECT * EXCLUDE (split) FROM ({TRIP_FEATURES_SQL}) f WHERE split = 'train'"

_EVAL_PROJECTED = f"""
SELECT fare_amount + tolls_amount AS fare_amount, CAST(hour(pickup_datetime) AS DOUBLE) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat, dropoff_longitude AS dropofflon,
       dropoff_latitude AS dropofflat, CAST(passenger_count AS DOUBLE) AS passengers
FROM taxi_trips
WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
  AND {_PICKUP_HASH} % 4 = 2
"""


def _profile(c: str) -> str:
    x = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return (f"SELECT '{c}' AS column, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM ({_EVAL_PROJECTED}) e")


EVAL_SPLIT_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(c) for c in ("fare_amount", "hourofday", "pickuplon", "pickuplat", "dropofflon", "dropofflat",
                          "passengers"))
