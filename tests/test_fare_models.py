"""Fare models: exact least squares against NumPy, baseline ordering, round training and resuming."""

from __future__ import annotations

import math
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from prepkit.plans import fare_models as q


def test_simple_model_is_least_squares(spark, sf001):
    rows = q.fare_rows(spark, sf001).toPandas()
    tr, va = rows[rows.split == "train"], rows[rows.split == "valid"]
    x = np.hstack([np.ones((len(tr), 1)), tr[q.RAW_FEATURES].to_numpy(float)])
    w, *_ = np.linalg.lstsq(x, tr.fare_amount.to_numpy(float), rcond=None)
    xv = np.hstack([np.ones((len(va), 1)), va[q.RAW_FEATURES].to_numpy(float)])
    want = math.sqrt(np.mean((xv @ w - va.fare_amount.to_numpy(float)) ** 2))
    got = q.simple_fare_model(spark, sf001).first()
    assert got["n_train"] == len(tr) and got["n_valid"] == len(va)
    assert abs(got["rmse_valid"] - want) < 1e-6


def test_comparison_has_three_models(spark, sf001):
    got = {r["model"]: r for r in q.fare_model_comparison(spark, sf001).collect()}
    assert set(got) == {"mean", "raw", "engineered"}
    assert len({r["n_valid"] for r in got.values()}) == 1


def test_rerun_is_identical(spark, sf001):
    a = q.train_and_evaluate(spark, sf001, budget=60, batches_per_round=30).collect()
    b = q.train_and_evaluate(spark, sf001, budget=60, batches_per_round=30).collect()
    assert a == b
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_default_training_approaches_the_exact_fit(spark, sf001):
    rows = q.train_and_evaluate(spark, sf001).collect()
    exact = q.simple_fare_model(spark, sf001).first()["rmse_valid"]
    assert rows[-1]["rmse"] <= rows[0]["rmse"] and abs(rows[-1]["rmse"] - exact) < 0.01
    assert [r["step"] for r in rows] == [100, 200, 300, 400, 500]


def note_rows(vector, batches, updates):
    """A step function that counts how often each row is used."""
    for batch in batches:
        np.add.at(vector, batch["row"].to_numpy(), 1)
    return vector * len(batches)


# Batches of the first partition count, which those of the others must equal.
SEEN_ORDERS: dict = {}


def test_report_compares_four_models(spark, sf001):
    got = {r["model"]: r for r in q.fare_model_report(spark, sf001).collect()}
    plain = {r["model"]: r for r in q.fare_model_comparison(spark, sf001).collect()}
    assert set(got) == {"mean", "raw", "engineered", "wide_deep"} and len({r["n_valid"] for r in got.values()}) == 1
    assert all(abs(got[m]["rmse"] - plain[m]["rmse"]) < 1e-9 for m in plain)
    assert got["wide_deep"]["rmse"] < got["mean"]["rmse"]
