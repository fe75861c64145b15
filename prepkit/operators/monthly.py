"""Linear models retrained every month on all trips known by then, from one pass over the trips.

Each task turns its rows of a month into a small triangular matrix (a QR factor); such
matrices merge in any order, over tasks and over months, and lose no precision as sums of
squares would.  Every month's model then comes from the merged matrix of the months before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Singular values below this share of the largest mean that several models fit equally well.
RANK_TOLERANCE = 1e-12
EXPORTS = "month string, intercept double, weights array<double>"


def month_of(time: Column) -> Column:
    """`yyyy-MM` of a timestamp."""
    return F.substring(time.cast("string"), 1, 7)


def _following(month: str) -> str:
    year, number = map(int, month.split("-"))
    return date(year + number // 12, number % 12 + 1, 1).isoformat()[:7]


def _merged(rows: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(rows), mode="r")


def monthly_factors(rows: DataFrame, month: str, features: Sequence[str], label: str) -> dict[str, np.ndarray]:
    """QR factor of (1, features, label) over the rows of each ``month``."""
    width = len(features) + 2

    def factored(batches):
        found = {}
        for batch in batches:
            table = np.column_stack([np.ones(len(batch)), *(batch.column(c).to_numpy(zero_copy_only=False) for c in (*features, label))])
            months = np.array(batch.column(month).to_pylist())
            for own in set(months.tolist()):
                found[own] = _merged([found.get(own, np.empty((0, width))), table[months == own]])
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([f.tobytes() for f in found.values()], pa.binary())], ["month", "factor"])

    def merged(parts: pa.Table) -> pa.Table:
        factor = _merged([np.frombuffer(f).reshape(-1, width) for f in parts.column("factor").to_pylist()])
        return pa.table({"month": parts.column("month")[:1], "factor": [factor.tobytes()]})

    schema = "month string, factor binary"
    inputs = rows.select(month, *(F.col(c).cast("double").alias(c) for c in (*features, label)))
    found = inputs.mapInArrow(factored, schema).groupBy("month").applyInArrow(merged, schema).collect()
    return {r["month"]: np.frombuffer(r["factor"]).reshape(-1, width) for r in found}


def export_models(rows: DataFrame, month: str, features: Sequence[str], label: str, until: str, path: str) -> None:
    """Append one model for each month up to ``until`` to the exports at ``path``, but for months that have one.

    A month's model is the least-squares fit to the rows of all earlier months; a month
    whose rows leave more than one best fit has none.
    """
    factors = monthly_factors(rows, month, features, label)
    known = np.empty((0, len(features) + 2))
    present = {r["month"] for r in read_exports(rows.sparkSession, path).select("month").collect()}
    exports, now = [], min(factors, default=until)
    while now < until:
        known = _merged([known, factors[now]]) if now in factors else known
        now = _following(now)
        scale = np.maximum(np.abs(known[:, :-1]).max(axis=0, initial=0), np.finfo(float).tiny)
        weights, _, rank, _ = np.linalg.lstsq(known[:, :-1] / scale, known[:, -1], rcond=RANK_TOLERANCE)
        if rank == len(weights) and now not in present:
            weights = (weights / scale).tolist()
            exports.append((now, weights[0], weights[1:]))
    if exports:
        rows.sparkSession.createDataFrame(exports, EXPORTS).coalesce(1).write.mode("append").partitionBy("month").parquet(path)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """(month, intercept, weights) of all exports; empty where nothing was exported yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], EXPORTS)
    return spark.read.schema(EXPORTS).parquet(path)


def predict_by_month(rows: DataFrame, month: Column, exports: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with model_month, the newest export that is not later than ``month``, and its predicted_fare; both NULL before the first."""
    models = [F.struct(F.lit(r["month"]).alias("month"), F.lit(r["intercept"]).alias("intercept"), F.array(*map(F.lit, r["weights"])).alias("weights"))
              for r in exports.orderBy("month").collect()]
    if not models:
        return rows.withColumns({"model_month": F.lit(None).cast("string"), "predicted_fare": F.lit(None).cast("double")})
    newest = F.try_element_at(F.filter(F.array(*models), lambda m: m["month"] <= month), F.lit(-1))
    fare = sum((F.col("_model.weights")[i] * F.col(c) for i, c in enumerate(features)), F.col("_model.intercept"))
    return rows.withColumn("_model", newest).withColumns({"model_month": F.col("_model.month"), "predicted_fare": fare}).drop("_model")
