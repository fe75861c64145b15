"""Exact least-squares linear regression from distributed sufficient statistics.

Two aggregates over the training rows: the feature means, then the Gram
matrix of centred features and their products with the centred label.  Each
is a partial + final hash aggregate whose result has p(p + 1) / 2 numbers for p
design columns, so Spark's driver only ever solves a small p x p system (minimum
norm, so collinear one-hot blocks are fine).  Scoring is one column
expression, kept inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LinearDesign:
    """Design columns: numeric features plus one indicator per listed category value."""

    numeric: Sequence[str]
    categorical: Mapping[str, Sequence[int | str]] = field(default_factory=dict)

    def names(self) -> list[str]:
        out = list(self.numeric)
        for c, values in self.categorical.items():
            out += [f"{c}={v}" for v in values]
        return out

    def columns(self) -> list[Column]:
        cols = [F.col(c).cast("double") for c in self.numeric]
        for c, values in self.categorical.items():
            cols += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]
        return cols

    def complete(self) -> Column:
        """Rows usable for fitting and scoring: every input present and finite."""
        cond = F.lit(True)
        for c in self.numeric:
            x = F.col(c).cast("double")
            cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        for c in self.categorical:
            cond = cond & F.col(c).isNotNull()
        return cond


@dataclass
class LinearModel:
    design: LinearDesign
    weights: list[float]
    intercept: float
    n: int

    def prediction(self) -> Column:
        total = F.lit(float(self.intercept))
        for w, x in zip(self.weights, self.design.columns()):
            if w != 0.0:
                total = total + F.lit(float(w)) * x
        return total

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    def to_json(self) -> str:
        return json.dumps({"numeric": list(self.design.numeric),
                           "categorical": {k: list(v) for k, v in self.design.categorical.items()},
                           "weights": self.weights, "intercept": self.intercept, "n": self.n})

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        d = json.loads(text)
        return LinearModel(LinearDesign(d["numeric"], d["categorical"]), d["weights"], d["intercept"], d["n"])

    def save(self, spark: SparkSession, path: str) -> str:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.text(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        return LinearModel.from_json(spark.read.text(path).first()[0])


def fit_least_squares(train: DataFrame, design: LinearDesign, label: str) -> LinearModel:
    """The least-squares optimum with intercept and no regularisation."""
    xs = design.columns()
    y = F.col(label).cast("double")
    rows = train.filter(design.complete() & y.isNotNull() & ~F.isnan(y))
    p = len(xs)
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"),
                     *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).collect()[0]
    n = first["n"]
    if n == 0:
        raise ValueError("no complete training rows")
    mu = np.array([first[f"m{i}"] for i in range(p)], dtype=float)
    ybar = float(first["y"])
    cx = [x - F.lit(float(m)) for x, m in zip(xs, mu)]
    cy = y - F.lit(ybar)
    sums = []
    for i in range(p):
        for j in range(i, p):
            sums.append(F.sum(cx[i] * cx[j]).alias(f"g{i}_{j}"))
        sums.append(F.sum(cx[i] * cy).alias(f"b{i}"))
    second = rows.agg(*sums).collect()[0] if p else None
    gram = np.zeros((p, p))
    rhs = np.zeros(p)
    for i in range(p):
        rhs[i] = second[f"b{i}"]
        for j in range(i, p):
            gram[i, j] = gram[j, i] = second[f"g{i}_{j}"]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    g = gram / np.outer(scale, scale)
    w_scaled, *_ = np.linalg.lstsq(g, rhs / scale, rcond=1e-12)
    w = w_scaled / scale
    w[np.diag(gram) <= 0] = 0.0
    intercept = ybar - float(mu @ w) if p else ybar
    return LinearModel(design, [float(v) for v in w], float(intercept), int(n))


def rmse(df: DataFrame, label: str, prediction: str) -> tuple[int, float | None]:
    """Row count and root mean squared error over rows with both values present."""
    e = F.col(prediction) - F.col(label)
    row = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse")).collect()[0]
    return row["n"], (float(np.sqrt(row["mse"])) if row["mse"] is not None else None)
