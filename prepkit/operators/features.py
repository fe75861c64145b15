"""Feature encodings: buckets, hashed crosses, identity ids, vocabularies and scaling.

Encodings are column expressions (whole-stage codegen).  Fitted statistics are
one aggregate over the training rows; only the fitted numbers reach Spark's driver
and are replayed as literals, so applying them is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.hashing import tuple_slot
from prepkit.operators.ordering import with_position

# Default bucket boundaries of the fare model: latitude and longitude ranges.
LAT_SPAN = (38.0, 42.0)
LON_SPAN = (-76.0, -72.0)
# Whole-degree latitude boundaries of the housing model: 32, 33, ..., 41.
HOUSING_LAT_BOUNDARIES = tuple(float(b) for b in range(32, 42))


def even_boundaries(low: float, high: float, n: int) -> list[float]:
    """n evenly spaced boundaries from low to high inclusive."""
    return [float(b) for b in np.linspace(low, high, n)]


def bucket(x: Column, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= x (n boundaries give buckets 0..n); NULL or NaN gives NULL."""
    count = sum((x >= F.lit(float(b))).cast("int") for b in boundaries)
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int")).otherwise(count).cast("int")


def trip_buckets(nbuckets: int = 10) -> list[Column]:
    """Bucketed pickup and dropoff coordinates of the model's columns."""
    lat = even_boundaries(*LAT_SPAN, nbuckets)
    lon = even_boundaries(*LON_SPAN, nbuckets)
    return [
        bucket(F.col("pickuplat"), lat).alias("pickup_lat_bucket"),
        bucket(F.col("pickuplon"), lon).alias("pickup_lon_bucket"),
        bucket(F.col("dropofflat"), lat).alias("dropoff_lat_bucket"),
        bucket(F.col("dropofflon"), lon).alias("dropoff_lon_bucket"),
    ]


def trip_crosses(nbuckets: int = 10) -> list[Column]:
    """Hashed crosses over bucket columns and day/hour; equal tuples share a slot."""
    n = nbuckets
    plat, plon = F.col("pickup_lat_bucket"), F.col("pickup_lon_bucket")
    dlat, dlon = F.col("dropoff_lat_bucket"), F.col("dropoff_lon_bucket")
    return [
        tuple_slot("pickup_cell", n * n, plat, plon).alias("pickup_cell"),
        tuple_slot("dropoff_cell", n * n, dlat, dlon).alias("dropoff_cell"),
        tuple_slot("trip_cross", n ** 4, plat, plon, dlat, dlon).alias("trip_cross"),
        tuple_slot("day_hour", 24 * 7, F.col("dayofweek"), F.col("hourofday")).alias("day_hour"),
    ]


def identity_id(x: Column, n: int, what: str = "value") -> Column:
    """x itself when it is an integer in [0, n); any other value or NULL fails the query."""
    ok = x.isNotNull() & (x >= 0) & (x < n)
    message = F.concat(F.lit(f"{what} outside [0, {n}): "), F.coalesce(x.cast("string"), F.lit("NULL")))
    return F.when(ok, x.cast("int")).otherwise(F.raise_error(message).cast("int"))


def list_position(x: Column, values: Sequence[str]) -> Column:
    """0-based position of the first entry equal to x, -1 if absent or NULL."""
    found = F.array_position(F.array(*[F.lit(v) for v in values]), x)
    return F.coalesce(found - 1, F.lit(-1)).cast("int")


def fit_ranges(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, int]]:
    """min, max and non-NULL count of each column in one aggregate over the training rows."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    row = train.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__min"], row[f"{c}__max"], row[f"{c}__n"]) for c in columns}


def scaled(x: Column, low: float | None, high: float | None) -> Column:
    """(x - low) / (high - low), unclipped; 0.5 when high = low."""
    if low is None or high is None:
        return F.lit(None).cast("double")
    if high == low:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - F.lit(float(low))) / F.lit(float(high) - float(low))


def vocabulary_counts(train: DataFrame, column: str) -> DataFrame:
    """value, n and id: distinct non-NULL values numbered from 0 by falling count, ties ascending."""
    counts = (train.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    ranked = with_position(counts, [F.col("n").desc(), F.col("value").asc()], "id")
    return ranked.select("value", "n", (F.col("id") - 1).cast("bigint").alias("id"))


def vocabulary_id(x: Column, vocabulary: dict[str, int]) -> Column:
    """Id of x in a fitted vocabulary, -1 when unseen or NULL."""
    if not vocabulary:
        return F.lit(-1).cast("bigint")
    pairs = []
    for value, i in sorted(vocabulary.items(), key=lambda kv: kv[1]):
        pairs += [F.lit(value), F.lit(int(i))]
    return F.coalesce(F.element_at(F.create_map(*pairs), x), F.lit(-1)).cast("bigint")
