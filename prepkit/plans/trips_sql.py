"""Expected-result SQL of the trip jobs, in DuckDB's dialect, over tables registered under their names.

Each constant states what a trip query returns; the tests compare the Spark
plans with them.  Weekdays are shifted because DuckDB counts Sunday as 0, NaN
is excluded explicitly because both engines order NaN above every number.
"""

# md5 bucket of the pickup time: first 15 hex digits of the digest, as an integer.
_PICKUP_HASH = "('0x' || substr(md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')), 1, 15))::BIGINT"

_STRICT = """
  trip_distance > 0 AND NOT isnan(trip_distance)
  AND fare_amount >= 2.5 AND NOT isnan(fare_amount)
  AND pickup_longitude > -78 AND pickup_longitude < -70
  AND dropoff_longitude > -78 AND dropoff_longitude < -70
  AND pickup_latitude > 37 AND pickup_latitude < 45
  AND dropoff_latitude > 37 AND dropoff_latitude < 45
  AND passenger_count > 0
"""

_LOOSE = "trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)"


def _six(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '' WHEN isnan({c}) THEN 'NaN' ELSE printf('%.6f', {c}) END"


_KEY = ("strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f') || "
        + " || ".join(_six(c) for c in ("pickup_longitude", "pickup_latitude", "dropoff_latitude",
                                         "dropoff_longitude")))

_DAY = "['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(pickup_datetime) + 1]"

STRICT_TRIPS_SQL = f"""
SELECT trip_id, pickup_datetime, trip_distance, fare_amount, tolls_amount, passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM taxi_trips WHERE {_STRICT}
"""

LOOSE_TRIPS_SQL = f"""
SELECT trip_id, pickup_datetime, trip_distance, fare_amount, tolls_amount, passenger_count
FROM taxi_trips WHERE {_LOOSE}
"""

PROJECTED_TRIPS_SQL = f"""
SELECT trip_id, fare_amount + tolls_amount AS fare_amount,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       CAST(passenger_count AS DOUBLE) AS passengers, {_KEY} AS key
FROM taxi_trips
"""

TRIP_SPLIT_LABELS_SQL = f"""
SELECT trip_id, pickup_datetime, b AS bucket,
       CASE WHEN b < 2 THEN 'train' WHEN b = 2 THEN 'valid' ELSE 'test' END AS split
FROM (SELECT *, {_PICKUP_HASH} % 4 AS b FROM taxi_trips) t
WHERE b < 4
"""

TRIP_SAMPLE_SQL = f"""
SELECT trip_id, pickup_datetime, fare_amount FROM taxi_trips WHERE {_PICKUP_HASH} % 4 = 0
"""

TRIP_TIME_PARTS_SQL = """
SELECT trip_id, pickup_datetime, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday
FROM taxi_trips
"""

TRIP_DAY_NAMES_SQL = f"SELECT trip_id, {_DAY} AS dayofweek FROM taxi_trips"

TRIP_KEYS_SQL = f"SELECT trip_id, {_KEY} AS key FROM taxi_trips"

TRIP_DATASET_SQL = f"""
SELECT trip_id,
       CASE WHEN b < 2 THEN 'train' WHEN b = 2 THEN 'valid' ELSE 'test' END AS split,
       fare_amount + tolls_amount AS fare_amount, {_DAY} AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       CAST(passenger_count AS DOUBLE) AS passengers, {_KEY} AS key
FROM (SELECT *, {_PICKUP_HASH} % 4 AS b FROM taxi_trips WHERE {_STRICT}) t
WHERE b < 4
"""

DAILY_INCOME_SQL = """
WITH once AS (SELECT trip_id, any_value(vendor_id) AS vendor_id, any_value(pickup_datetime) AS pickup_datetime,
                     any_value(total_amount) AS total_amount, any_value(fare_amount) AS fare_amount
              FROM taxi_trips GROUP BY trip_id)
SELECT vendor_id, pickup_datetime::DATE AS day, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS income, avg(fare_amount) AS mean_fare
FROM once GROUP BY ALL HAVING count(*) > 1
"""

SIMPLE_TRIP_EXPORT_SQL = f"""
SELECT trip_id, CASE WHEN b = 1 THEN 'train' ELSE 'valid' END AS split,
       fare_amount + tolls_amount AS fare_amount,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       CAST(passenger_count AS DOUBLE) AS passengers, 'nokeyindata' AS key
FROM (SELECT *, {_PICKUP_HASH} % 4 AS b FROM taxi_trips WHERE {_STRICT}) t
WHERE b IN (1, 2)
"""

TRIP_DISTANCES_SQL = """
SELECT trip_id, pickup_latitude - dropoff_latitude AS latdiff,
       pickup_longitude - dropoff_longitude AS londiff,
       sqrt((pickup_latitude - dropoff_latitude) ^ 2 + (pickup_longitude - dropoff_longitude) ^ 2) AS euclidean
FROM taxi_trips
"""

TRIP_HOUR_IDS_SQL = f"SELECT trip_id, hourofday AS hour_id FROM ({TRIP_DATASET_SQL}) d"

TRIP_EPOCHS_SQL = f"""
SELECT split, CAST(1 AS INTEGER) AS epoch, trip_id FROM ({TRIP_DATASET_SQL}) d WHERE split IN ('train', 'valid')
"""

SCALED_COORDINATES_SQL = f"""
WITH d AS ({TRIP_DATASET_SQL}),
r AS (SELECT min(pickuplon) a0, max(pickuplon) a1, min(pickuplat) b0, max(pickuplat) b1,
             min(dropofflon) c0, max(dropofflon) c1, min(dropofflat) d0, max(dropofflat) d1
      FROM d WHERE split = 'train')
SELECT trip_id,
       CASE WHEN a1 = a0 THEN 0.5 ELSE (pickuplon - a0) / (a1 - a0) END AS pickuplon,
       CASE WHEN b1 = b0 THEN 0.5 ELSE (pickuplat - b0) / (b1 - b0) END AS pickuplat,
       CASE WHEN c1 = c0 THEN 0.5 ELSE (dropofflon - c0) / (c1 - c0) END AS dropofflon,
       CASE WHEN d1 = d0 THEN 0.5 ELSE (dropofflat - d0) / (d1 - d0) END AS dropofflat
FROM d, r WHERE split = 'valid'
"""


def bucket_sql(nbuckets: int = 10) -> str:
    """Bucketed coordinates of the trip dataset with n evenly spaced boundaries."""
    import numpy as np
    lat = [float(b) for b in np.linspace(38.0, 42.0, nbuckets)]
    lon = [float(b) for b in np.linspace(-76.0, -72.0, nbuckets)]

    def count(c: str, bounds: list[float]) -> str:
        terms = " + ".join(f"CAST({c} >= {b!r} AS INTEGER)" for b in bounds)
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE {terms} END"

    return f"""
SELECT trip_id, CAST({count('pickuplat', lat)} AS INTEGER) AS pickup_lat_bucket,
       CAST({count('pickuplon', lon)} AS INTEGER) AS pickup_lon_bucket,
       CAST({count('dropofflat', lat)} AS INTEGER) AS dropoff_lat_bucket,
       CAST({count('dropofflon', lon)} AS INTEGER) AS dropoff_lon_bucket
FROM ({TRIP_DATASET_SQL}) d
"""


TRIP_BUCKETS_SQL = bucket_sql(10)


def _place(*coordinates: str) -> str:
    return " || ' ' || ".join(f"left(printf('%.6f', {c}), -4)" for c in coordinates)


def _ids(category: str) -> str:
    return f"""SELECT {category}, row_number() OVER (ORDER BY count(*) DESC, {category}) - 1 AS id
               FROM d WHERE split = 'train' GROUP BY {category}"""


ROUTE_IDS_SQL = f"""
WITH d AS (SELECT trip_id, split, {_place('pickuplon', 'pickuplat')} AS pickup, {_place('dropofflon', 'dropofflat')} AS dropoff,
                  pickup || ' ' || dropoff AS route FROM ({TRIP_DATASET_SQL}) t)
SELECT trip_id, split, coalesce(p.id, -1) AS pickup_id, coalesce(q.id, -1) AS dropoff_id, coalesce(r.id, -1) AS route_id
FROM d LEFT JOIN ({_ids('pickup')}) p USING (pickup) LEFT JOIN ({_ids('dropoff')}) q USING (dropoff) LEFT JOIN ({_ids('route')}) r USING (route)
"""

_FAILED = """list_sort(list_filter([
  CASE WHEN trip_distance > 0 AND NOT isnan(trip_distance) THEN NULL ELSE 'trip_distance' END,
  CASE WHEN fare_amount >= 2.5 AND NOT isnan(fare_amount) THEN NULL ELSE 'fare_amount' END,
  CASE WHEN pickup_longitude > -78 AND pickup_longitude < -70 THEN NULL ELSE 'pickup_longitude' END,
  CASE WHEN dropoff_longitude > -78 AND dropoff_longitude < -70 THEN NULL ELSE 'dropoff_longitude' END,
  CASE WHEN pickup_latitude > 37 AND pickup_latitude < 45 THEN NULL ELSE 'pickup_latitude' END,
  CASE WHEN dropoff_latitude > 37 AND dropoff_latitude < 45 THEN NULL ELSE 'dropoff_latitude' END,
  CASE WHEN passenger_count > 0 THEN NULL ELSE 'passenger_count' END], lambda x: x IS NOT NULL))"""

INGESTED_TRIPS_SQL = f"""
SELECT DISTINCT t.trip_id, d.split, {_FAILED} AS failed
FROM taxi_trips t LEFT JOIN (SELECT DISTINCT trip_id, split FROM ({TRIP_DATASET_SQL}) x) d USING (trip_id)
"""
