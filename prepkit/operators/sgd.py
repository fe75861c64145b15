"""A linear model trained by mini-batch gradient descent on standardised features.

Feature and label means and deviations come from one aggregate over the
training rows; the per-shard update loop is NumPy inside Spark tasks (see
``training.train_round``); scoring is a single column expression.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Scaler:
    features: list[str]
    label: str
    mean: list[float]
    std: list[float]
    label_mean: float
    label_std: float

    def to_dict(self) -> dict:
        return self.__dict__.copy()

    @staticmethod
    def from_dict(d: dict) -> "Scaler":
        return Scaler(**d)


def fit_scaler(train: DataFrame, features: Sequence[str], label: str) -> Scaler:
    aggs = []
    for c in [*features, label]:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).collect()[0]

    def sd(c):
        v = row[f"{c}__s"]
        return float(v) if v and v > 0 else 1.0
    return Scaler(list(features), label, [float(row[f"{c}__m"]) for c in features], [sd(c) for c in features],
                  float(row[f"{label}__m"]), sd(label))


def linear_steps(vector: np.ndarray, batches: list[pd.DataFrame], first_step: int, scaler: dict,
                 learning_rate: float) -> np.ndarray:
    """Mini-batch gradient descent on squared error with a decaying rate; vector = [weights..., bias]."""
    mean, std = np.asarray(scaler["mean"]), np.asarray(scaler["std"])
    w, b = vector[:-1].copy(), float(vector[-1])
    for i, pdf in enumerate(batches):
        rate = learning_rate / np.sqrt(1.0 + (first_step + i) / 500.0)
        x = (pdf[scaler["features"]].to_numpy(dtype=float) - mean) / std
        y = (pdf[scaler["label"]].to_numpy(dtype=float) - scaler["label_mean"]) / scaler["label_std"]
        err = x @ w + b - y
        w -= rate * (x.T @ err) / len(y)
        b -= rate * float(err.mean())
    return np.concatenate([w, [b]])


def linear_prediction(vector: Sequence[float], scaler: Scaler) -> Column:
    total = F.lit(float(vector[-1]))
    for w, c, m, s in zip(vector[:-1], scaler.features, scaler.mean, scaler.std):
        total = total + F.lit(float(w)) * (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return total * F.lit(scaler.label_std) + F.lit(scaler.label_mean)


def export_linear(df_writer_spark, path: str, vector: Sequence[float], scaler: Scaler, schema_json: str) -> str:
    body = json.dumps({"vector": [float(v) for v in vector], "scaler": scaler.to_dict(), "request_schema": schema_json})
    df_writer_spark.createDataFrame([(body,)], "value string").coalesce(1).write.text(path)
    return path
