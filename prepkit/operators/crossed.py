"""Ridge regression of fares on crossed places and times, fitted without forming its normal matrix.

Every trip has a pickup cell, a dropoff cell, both cells together (its route), its day with
its hour, its day and its hour; each is a category with a weight of its own.  Routes are
by far the most numerous.  For given other weights the best weight of a route follows
from its own trips alone, so routes are solved for and drop out; what remains has about
two weights for each grid cell.  Conjugate gradients solve that system: each step is one
pass over the routes, and only vectors of this bounded size reach Spark's driver.

Trips with the same route, time and passengers are summed first, so even a route with a
third of all trips is one short row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import DAY_NAMES
from prepkit.operators.features import trip_buckets
from prepkit.session import stored

HOURS = 24
# Residual, against the first one, at which the solution is taken.
TOLERANCE = 1e-10
# Weights besides the categories: the constant, which carries no penalty, and the passengers.
FIXED = 2
CATEGORIES = ("pickup", "dropoff", "day_hour", "day", "hour")


def offsets(nbuckets: int) -> np.ndarray:
    """Where each category's weights begin in the vector of all weights, and the vector's length."""
    cells = (nbuckets + 1) ** 2
    return FIXED + np.cumsum([0, cells, cells, len(DAY_NAMES) * HOURS, len(DAY_NAMES), HOURS])


def trip_categories(nbuckets: int) -> list[Column]:
    """Number of each category of a trip row, as places in the vector of all weights, and the passengers."""
    plat, plon, dlat, dlon = trip_buckets(nbuckets)
    day = F.array_position(F.array(*map(F.lit, DAY_NAMES)), F.col("dayofweek")).cast("int") - 1
    numbers = (plat * (nbuckets + 1) + plon, dlat * (nbuckets + 1) + dlon, day * HOURS + F.col("hourofday"), day, F.col("hourofday"))
    return [*((number + int(at)).alias(name) for name, number, at in zip(CATEGORIES, numbers, offsets(nbuckets))), F.col("passengers").cast("double").alias("passengers")]


class _Routes:
    """Summed trips of some routes: ``places`` (trip, category), passengers, n, fares, and the route of each."""

    def __init__(self, batch: pa.RecordBatch):
        lists = batch.column("trips")
        trips = lists.flatten()
        columns = {name: trips.field(name).to_numpy(zero_copy_only=False) for name in ("day_hour", "day", "hour", "passengers", "n", "fares")}
        self.route = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        ends = [batch.column(name).to_numpy()[self.route] for name in ("pickup", "dropoff")]
        self.places = np.stack([*ends, columns["day_hour"], columns["day"], columns["hour"]], axis=1)
        self.passengers, self.n, self.fares = columns["passengers"], columns["n"].astype(float), columns["fares"]
        self.route_trips = np.bincount(self.route, self.n)

    def predicted(self, weights: np.ndarray) -> np.ndarray:
        """What the weights say about each trip, its route left out."""
        return weights[0] + weights[1] * self.passengers + weights[self.places].sum(axis=1)

    def without_routes(self, totals: np.ndarray) -> np.ndarray:
        """Totals of each trip less what its route's own weight explains."""
        return totals - self.n * (np.bincount(self.route, totals) / (self.route_trips + 1))[self.route]

    def to_weights(self, totals: np.ndarray, size: int) -> np.ndarray:
        """Totals added up for each weight."""
        found = np.bincount(self.places.ravel(), np.repeat(totals, len(CATEGORIES)), size)
        found[:FIXED] = totals.sum(), totals @ self.passengers
        return found

    def diagonal(self, size: int) -> np.ndarray:
        """The diagonal of the system that is left without routes."""
        found = np.zeros(size)
        for place, value in [(np.zeros(len(self.n), np.int64), np.ones(len(self.n))), (np.ones(len(self.n), np.int64), self.passengers), *((p, np.ones(len(p))) for p in self.places.T)]:
            found += np.bincount(place, self.n * value ** 2, size)
            keys, group = np.unique(self.route * size + place, return_inverse=True)
            found -= np.bincount(keys % size, np.bincount(group, self.n * value) ** 2 / (self.route_trips[keys // size] + 1), size)
        return found


def _summed(routes: DataFrame, size: int, work: Callable[[_Routes], np.ndarray]) -> np.ndarray:
    """Sum over all routes of the vectors that ``work`` returns."""

    def parts(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += work(_Routes(batch))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "value"])

    sums = routes.mapInArrow(parts, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    found = np.zeros(size)
    found[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return found


@dataclass
class CrossedModel:
    """Weights of all categories but the routes, and the routes' weights as a table (pickup, dropoff, weight)."""

    nbuckets: int
    weights: np.ndarray
    routes: DataFrame

    def save(self, path: str) -> str:
        spark = self.routes.sparkSession
        spark.createDataFrame(pa.table({"place": np.arange(len(self.weights)), "weight": self.weights})).write.parquet(f"{path}/weights")
        self.routes.write.parquet(f"{path}/routes")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str, nbuckets: int) -> "CrossedModel":
        weights = spark.read.parquet(f"{path}/weights").orderBy("place").toArrow().column("weight").to_numpy()
        return CrossedModel(nbuckets, weights, spark.read.parquet(f"{path}/routes"))

    def predict(self, rows: DataFrame, keep: list[str], name: str) -> DataFrame:
        """``keep`` and the predicted fare of trip rows; categories without training trips add nothing."""
        weights = self.weights

        @F.arrow_udf("double")
        def known(passengers: pa.Array, *places: pa.Array) -> pa.Array:
            return pa.array(weights[0] + weights[1] * passengers.to_numpy(zero_copy_only=False) + sum(weights[p.to_numpy(zero_copy_only=False)] for p in places))

        found = rows.select(*keep, *trip_categories(self.nbuckets)).join(self.routes, ["pickup", "dropoff"], "left")
        return found.select(*keep, (known("passengers", *CATEGORIES) + F.coalesce("weight", F.lit(0.0))).alias(name))


def fit(train: DataFrame, label: str, nbuckets: int) -> CrossedModel:
    """Weights with the least sum of squared errors and squared weights; the constant is free."""
    summed = train.select(*trip_categories(nbuckets), F.col(label).alias("fare")).groupBy(*CATEGORIES, "passengers").agg(
        F.count("*").alias("n"), F.sum("fare").alias("fares"))
    trips = F.collect_list(F.struct("day_hour", "day", "hour", "passengers", "n", "fares")).alias("trips")
    routes = stored(summed.groupBy("pickup", "dropoff").agg(trips), "route-trips")
    size = int(offsets(nbuckets)[-1])
    penalty = np.ones(size)
    penalty[0] = 0

    weights = np.zeros(size)
    residual = _summed(routes, size, lambda r: r.to_weights(r.without_routes(r.fares), size))
    scale = _summed(routes, size, lambda r: r.diagonal(size)) + penalty
    scale[scale <= 0] = 1
    direction = residual / scale
    first = left = residual @ direction
    for _ in range(size):
        if left <= first * TOLERANCE ** 2:
            break
        image = _summed(routes, size, lambda r: r.to_weights(r.without_routes(r.n * r.predicted(direction)), size)) + penalty * direction
        step = left / (direction @ image)
        weights, residual = weights + step * direction, residual - step * image
        scaled = residual / scale
        left, before = residual @ scaled, left
        direction = scaled + left / before * direction

    def solved(batches):
        for batch in batches:
            r = _Routes(batch)
            weight = np.bincount(r.route, r.fares - r.n * r.predicted(weights), len(batch)) / (r.route_trips + 1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("pickup"), batch.column("dropoff"), pa.array(weight, pa.float64())], ["pickup", "dropoff", "weight"])

    return CrossedModel(nbuckets, weights, routes.mapInArrow(solved, "pickup int, dropoff int, weight double"))
