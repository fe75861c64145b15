"""Cleaning, projecting and splitting raw taxi trips.

Every operator is a narrow transformation (filter or projection) over the raw
table, so a whole trip export is one scan with no shuffle, and the bounds reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import DAY_NAMES, above, at_least, day_name, inside, trip_key
from prepkit.functions.hashing import time_bucket

# Validity bounds of a New York trip: longitudes and latitudes (open intervals),
# the minimum fare (inclusive) and the minimum distance and passengers (exclusive).
LON_RANGE = (-78.0, -70.0)
LAT_RANGE = (37.0, 45.0)
MIN_FARE = 2.5


def strict_bounds() -> dict[str, Column]:
    """The strict bound on each raw column; NULL or NaN fails."""
    return {
        "trip_distance": above(F.col("trip_distance"), 0.0),
        "fare_amount": at_least(F.col("fare_amount"), MIN_FARE),
        "pickup_longitude": inside(F.col("pickup_longitude"), *LON_RANGE),
        "dropoff_longitude": inside(F.col("dropoff_longitude"), *LON_RANGE),
        "pickup_latitude": inside(F.col("pickup_latitude"), *LAT_RANGE),
        "dropoff_latitude": inside(F.col("dropoff_latitude"), *LAT_RANGE),
        "passenger_count": F.col("passenger_count") > 0,
    }


def strict_condition() -> Column:
    """Whether a raw trip is inside all strict bounds."""
    return reduce(and_, strict_bounds().values())


def failed_bounds() -> Column:
    """Names of the columns outside their strict bounds, in ascending order."""
    failed = [F.when(~F.coalesce(bound, F.lit(False)), F.lit(name)) for name, bound in sorted(strict_bounds().items())]
    return F.array_compact(F.array(*failed))


def loose_condition() -> Column:
    """Positive distance and positive raw fare; NULL or NaN fails."""
    return above(F.col("trip_distance"), 0.0) & above(F.col("fare_amount"), 0.0)


def filter_strict(raw: DataFrame) -> DataFrame:
    return raw.filter(strict_condition())


def filter_loose(raw: DataFrame) -> DataFrame:
    return raw.filter(loose_condition())


def with_time_bucket(raw: DataFrame, n: int, name: str = "bucket") -> DataFrame:
    """Add b = md5 bucket of the pickup time modulo n."""
    return raw.withColumn(name, time_bucket(F.col("pickup_datetime"), n))


def split_label(bucket: Column) -> Column:
    """train for buckets 0 and 1, valid for 2, test for 3, NULL otherwise."""
    return (
        F.when(bucket < 2, F.lit("train"))
        .when(bucket == 2, F.lit("valid"))
        .when(bucket == 3, F.lit("test"))
    )


def label_splits(raw: DataFrame, n: int = 4) -> DataFrame:
    """Label each trip train, valid or test by its pickup-time bucket; drop buckets >= 4."""
    if n < 4:
        raise ValueError("a three-way hash split needs N >= 4")
    bucketed = with_time_bucket(raw.filter(F.col("pickup_datetime").isNotNull()), n)
    if n > 4:  # of four buckets each has a label, so no row needs its hash just to be kept
        bucketed = bucketed.filter(F.col("bucket") < 4)
    return bucketed.withColumn("split", split_label(F.col("bucket")))


def hash_sample(raw: DataFrame, n: int, phase: int) -> DataFrame:
    """Repeatable one-in-n sample: rows whose pickup-time bucket equals phase."""
    if n < 2 or not 0 <= phase < n:
        raise ValueError("need n >= 2 and 0 <= phase < n")
    return raw.filter(time_bucket(F.col("pickup_datetime"), n) == phase)


def model_columns(day_names: Sequence[str] | None = DAY_NAMES, key: Column | None = None) -> list[Column]:
    """The model's nine columns from raw ones.

    fare_amount is fare plus tolls; dayofweek is a name from ``day_names`` or,
    when it is None, the weekday number (Sunday = 1).
    """
    ts = F.col("pickup_datetime")
    if key is None:
        key = trip_key(ts, F.col("pickup_longitude"), F.col("pickup_latitude"),
                       F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    dow = F.dayofweek(ts) if day_names is None else day_name(ts, day_names)
    return [
        (F.col("fare_amount") + F.col("tolls_amount")).alias("fare_amount"),
        dow.alias("dayofweek"),
        F.hour(ts).alias("hourofday"),
        F.col("pickup_longitude").alias("pickuplon"),
        F.col("pickup_latitude").alias("pickuplat"),
        F.col("dropoff_longitude").alias("dropofflon"),
        F.col("dropoff_latitude").alias("dropofflat"),
        F.col("passenger_count").cast("double").alias("passengers"),
        key.alias("key"),
    ]


def project(raw: DataFrame, day_names: Sequence[str] | None = None) -> DataFrame:
    """Project raw trips to trip_id and the model's columns, no filtering."""
    return raw.select(F.col("trip_id"), *model_columns(day_names))


# Column order of the exported nine-column CSV.
CSV_COLUMNS = ["fare_amount", "dayofweek", "hourofday", "pickuplon", "pickuplat",
               "dropofflon", "dropofflat", "passengers", "key"]
# Column order of the seven-column CSV of the simple model.
SIMPLE_CSV_COLUMNS = ["fare_amount", "pickuplon", "pickuplat", "dropofflon", "dropofflat",
                      "passengers", "key"]


def trip_rows(raw: DataFrame, n: int = 4, day_names: Sequence[str] = DAY_NAMES) -> DataFrame:
    """Strictly filtered trips, hash-split in one scan, as trip_id, split and the nine columns."""
    split = label_splits(filter_strict(raw), n)
    return split.select(F.col("trip_id"), F.col("split"), *model_columns(day_names))


def write_splits(rows: DataFrame, path: str, columns: Sequence[str] = CSV_COLUMNS) -> str:
    """Write one headerless CSV folder per split (``split=<name>``) in a fixed column order."""
    (rows.select(*columns, "split")
     .write.mode("errorifexists")
     .option("header", False)
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("quoteAll", False)
     .partitionBy("split")
     .csv(path))
    return path


def simple_export_rows(raw: DataFrame, n: int = 4) -> DataFrame:
    """Strict trips sampled one in n by pickup-time bucket: train b = 1, valid b = 2."""
    if n < 3:
        raise ValueError("the simple export needs N >= 3")
    b = time_bucket(F.col("pickup_datetime"), n)
    return (
        filter_strict(raw)
        .withColumn("split", F.when(b == 1, F.lit("train")).when(b == 2, F.lit("valid")))
        .filter(F.col("split").isNotNull())
        .select(
            "trip_id", "split",
            (F.col("fare_amount") + F.col("tolls_amount")).alias("fare_amount"),
            F.col("pickup_longitude").alias("pickuplon"),
            F.col("pickup_latitude").alias("pickuplat"),
            F.col("dropoff_longitude").alias("dropofflon"),
            F.col("dropoff_latitude").alias("dropofflat"),
            F.col("passenger_count").cast("double").alias("passengers"),
            F.lit("nokeyindata").alias("key"),
        )
    )


def distance_columns(plat: Column, dlat: Column, plon: Column, dlon: Column) -> list[Column]:
    """Signed latitude and longitude differences and their Euclidean norm, in degrees."""
    latdiff = plat - dlat
    londiff = plon - dlon
    return [
        latdiff.alias("latdiff"),
        londiff.alias("londiff"),
        F.sqrt(latdiff * latdiff + londiff * londiff).alias("euclidean"),
    ]


def validated_rows(raw: DataFrame, key: str = "notneeded") -> DataFrame:
    """Loosely filtered trips projected to the model's columns, keeping only valid rows.

    Valid: fare plus tolls >= 2.5, both longitudes in (-78, -70), both latitudes
    in (37, 45), passengers > 0, day and hour present; NULL or NaN fails.
    ``pickup_datetime`` is carried so the rows can be split afterwards.
    """
    projected = filter_loose(raw).select(
        "trip_id", "pickup_datetime", *model_columns(DAY_NAMES, F.lit(key))
    ).withColumn("passengers", F.col("passengers").cast("bigint"))
    return projected.filter(
        at_least(F.col("fare_amount"), MIN_FARE)
        & inside(F.col("pickuplon"), *LON_RANGE)
        & inside(F.col("dropofflon"), *LON_RANGE)
        & inside(F.col("pickuplat"), *LAT_RANGE)
        & inside(F.col("dropofflat"), *LAT_RANGE)
        & (F.col("passengers") > 0)
        & F.col("dayofweek").isNotNull()
        & F.col("hourofday").isNotNull()
    )


def feature_split(rows: DataFrame, sample: int | None = None) -> DataFrame:
    """train / eval labels of validated rows by pickup-time bucket.

    Without a sample size: N = 4, train b < 2 and eval b = 2.  With a sample
    size N: train b = 1 and eval b = 2.  Other rows are dropped.
    """
    n = 4 if sample is None else sample
    b = time_bucket(F.col("pickup_datetime"), n)
    train = (b < 2) if sample is None else (b == 1)
    return (rows.withColumn("split", F.when(train, F.lit("train")).when(b == 2, F.lit("eval")))
                .filter(F.col("split").isNotNull()))
