"""Trip dataset jobs: clean, split, project, encode and export raw taxi trips.

Each function takes a Spark session and the folder holding the Parquet tables
and returns a DataFrame.  Jobs with a write step write below a fresh folder of
the shared work area before returning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import DAY_NAMES, day_name, fixed6, trip_key
from prepkit.operators import features as feat
from prepkit.operators import ordering
from prepkit.operators import trips
from prepkit.operators import vocabulary
from prepkit.session import job_dir, table
from prepkit.sources.query import DAILY_INCOME_QUERY, read_query as run_query

RAW_TRIP_COLUMNS = ["trip_id", "pickup_datetime", "trip_distance", "fare_amount", "tolls_amount",
                    "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                    "dropoff_latitude"]


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "taxi_trips")


def filter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips inside the strict bounds on distance, fare, coordinates and passengers."""
    return trips.filter_strict(raw_trips(spark, data_dir)).select(*RAW_TRIP_COLUMNS)


def filter_trips_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with positive distance and positive fare."""
    return trips.filter_loose(raw_trips(spark, data_dir)).select(*RAW_TRIP_COLUMNS[:6])


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip projected to the model's columns, weekday as a number (Sunday = 1)."""
    return trips.project(raw_trips(spark, data_dir), day_names=None)


def hash_split(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """train / valid / test label of each trip by the md5 bucket of its pickup time."""
    return (trips.label_splits(raw_trips(spark, data_dir), n)
            .select("trip_id", "pickup_datetime", "bucket", "split"))


def hash_sample(spark: SparkSession, data_dir: str, n: int = 4, phase: int = 0) -> DataFrame:
    """Repeatable one-in-n sample of trips by pickup-time bucket."""
    return (trips.hash_sample(raw_trips(spark, data_dir), n, phase)
            .select("trip_id", "pickup_datetime", "fare_amount"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Sunday = 1) and hour of each pickup time."""
    ts = F.col("pickup_datetime")
    return raw_trips(spark, data_dir).select(
        "trip_id", "pickup_datetime", F.dayofweek(ts).alias("dayofweek"), F.hour(ts).alias("hourofday"))


def day_name_lookup(spark: SparkSession, data_dir: str, names: tuple[str, ...] = DAY_NAMES) -> DataFrame:
    """Name of each pickup weekday from a Sunday-first list."""
    return raw_trips(spark, data_dir).select(
        "trip_id", day_name(F.col("pickup_datetime"), names).alias("dayofweek"))


def row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text key of each trip from pickup time and the four coordinates."""
    return raw_trips(spark, data_dir).select(
        "trip_id",
        trip_key(F.col("pickup_datetime"), F.col("pickup_longitude"), F.col("pickup_latitude"),
                 F.col("dropoff_latitude"), F.col("dropoff_longitude")).alias("key"))


def trip_dataset_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return trips.trip_rows(raw_trips(spark, data_dir), n)


def trip_dataset(spark: SparkSession, data_dir: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Strict, hash-split trips of nine columns, written as one headerless CSV folder per split."""
    rows = trip_dataset_rows(spark, data_dir, n)
    trips.write_splits(rows, output or job_dir(spark, "trip_dataset"))
    return rows


def write_csv_splits(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Write the split trips as CSV folders and return every written line with its split."""
    path = job_dir(spark, "trip_csv")
    trips.write_splits(trip_dataset_rows(spark, data_dir, n), path)
    return spark.read.text(path).select("split", F.col("value").alias("line"))


def simple_trip_export(spark: SparkSession, data_dir: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Strict trips sampled one in n, written as seven-column headerless CSV, train and valid."""
    rows = trips.simple_export_rows(raw_trips(spark, data_dir), n)
    trips.write_splits(rows, output or job_dir(spark, "simple_trip_export"), trips.SIMPLE_CSV_COLUMNS)
    return rows


def read_query(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Daily trips and income of each vendor, by a parameterised SQL query over the registered raw table."""
    return run_query(spark, {"taxi_trips": raw_trips(spark, data_dir)}, DAILY_INCOME_QUERY, {"least": least})


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed coordinate differences of every raw trip and their Euclidean norm."""
    return raw_trips(spark, data_dir).select(
        "trip_id", *trips.distance_columns(F.col("pickup_latitude"), F.col("dropoff_latitude"),
                                           F.col("pickup_longitude"), F.col("dropoff_longitude")))


def bucketize(spark: SparkSession, data_dir: str, nbuckets: int = 10) -> DataFrame:
    """Bucketed coordinates of the trip dataset rows (n boundaries, n + 1 buckets)."""
    return trip_dataset_rows(spark, data_dir).select("trip_id", *feat.trip_buckets(nbuckets))


def cross_features(spark: SparkSession, data_dir: str, nbuckets: int = 10) -> DataFrame:
    """Hashed pickup cell, dropoff cell, their cross and day-by-hour of each trip row."""
    rows = trip_dataset_rows(spark, data_dir).select(
        "trip_id", "dayofweek", "hourofday", *feat.trip_buckets(nbuckets))
    return rows.select("trip_id", *feat.trip_crosses(nbuckets))


def encode_identity(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Pickup hour as its own category id among n; out-of-range values fail the query."""
    return trip_dataset_rows(spark, data_dir).select(
        "trip_id", feat.identity_id(F.col("hourofday"), n, "hourofday").alias("hour_id"))


COORDINATES = ("pickuplon", "pickuplat", "dropofflon", "dropofflat")


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of valid rows scaled by the minimum and maximum of the train rows."""
    rows = trip_dataset_rows(spark, data_dir)
    ranges = feat.fit_ranges(rows.filter(F.col("split") == "train"), COORDINATES)
    return rows.filter(F.col("split") == "valid").select(
        "trip_id", *[feat.scaled(F.col(c), ranges[c][0], ranges[c][1]).alias(c) for c in COORDINATES])


TRIP_CONTENT = ["trip_id", "fare_amount", "dayofweek", "hourofday", "pickuplon", "pickuplat",
                "dropofflon", "dropofflat", "passengers", "key"]


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 1, epoch: int = 1) -> DataFrame:
    """Train rows in a seeded per-epoch order, with position 1..n."""
    train = trip_dataset_rows(spark, data_dir).filter(F.col("split") == "train")
    return ordering.shuffle_order(train, seed, epoch, TRIP_CONTENT).select("position", "trip_id", "fare_amount")


def repeat_epochs(spark: SparkSession, data_dir: str, epochs: int = 1) -> DataFrame:
    """Train rows once per epoch and valid rows once."""
    rows = trip_dataset_rows(spark, data_dir)
    out = ordering.repeat_epochs(rows.filter(F.col("split") == "train"),
                                 rows.filter(F.col("split") == "valid"), epochs)
    return out.select("split", "epoch", "trip_id")


def assign_batches(spark: SparkSession, data_dir: str, size: int = 512, seed: int = 1, epoch: int = 1) -> DataFrame:
    """Batches of one shuffled epoch: batch = (position - 1) div size."""
    ordered = shuffle_rows(spark, data_dir, seed, epoch)
    return ordering.assign_batches(ordered, size).select("batch", "position", "trip_id")


# Digits cut from coordinates of six decimals: places are rectangles of 0.01 degrees.
CUT_DIGITS = 4


def encode_routes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ids of every trip's pickup place, dropoff place and route, by vocabularies of the train rows.

    Ids run from 0 by falling number of train rows; places that no train row has get -1.
    Saves each vocabulary with its counts, and encodes from the saved tables.
    """
    base = output or job_dir(spark, "encode_routes")

    def place(*coordinates: str) -> Column:
        texts = [fixed6(F.col(c)) for c in coordinates]
        return F.concat_ws(" ", *[F.left(t, F.length(t) - CUT_DIGITS) for t in texts])

    pickup, dropoff = place("pickuplon", "pickuplat"), place("dropofflon", "dropofflat")
    rows = trip_dataset_rows(spark, data_dir).select(
        "trip_id", "split", pickup.alias("pickup"), dropoff.alias("dropoff"), F.concat_ws(" ", pickup, dropoff).alias("route"))
    encoded = rows
    for category in ("pickup", "dropoff", "route"):
        path = f"{base}/vocabularies/{category}"
        feat.vocabulary_counts(rows.filter(F.col("split") == "train"), category).write.parquet(path)
        encoded = vocabulary.encode(encoded, category, spark.read.parquet(path), f"{category}_id")
    return encoded.select("trip_id", "split", "pickup_id", "dropoff_id", "route_id")
