"""Regression error per model: mean squared error and its root, as one grouped aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(predictions: DataFrame, model: str = "model", label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """model, n, mse, rmse over rows where label and prediction are both present."""
    e = F.col(prediction) - F.col(label)
    scored = predictions.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return (scored.groupBy(model)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def mean_baseline(train: DataFrame, label: str) -> float | None:
    """The train mean of the label: the prediction of the constant baseline model."""
    return train.agg(F.avg(label)).collect()[0][0]
