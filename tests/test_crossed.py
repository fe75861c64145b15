"""The crossed fare model against an exact solution of its normal equations."""

from __future__ import annotations

import numpy as np
import pytest

from prepkit.operators import crossed
from prepkit.plans import fare_models
from prepkit.plans.trips import trip_dataset_rows


def exact_predictions(rows, nbuckets):
    """Every category combination as a column of its own, solved as one dense system."""
    data = rows.select("trip_id", "split", "fare_amount", *crossed.trip_categories(nbuckets)).collect()

    def present(r):
        return [*((name, r[name]) for name in crossed.CATEGORIES), ("route", r.pickup, r.dropoff)]

    train = [r for r in data if r.split == "train"]
    place = {category: i for i, category in enumerate(sorted({c for r in train for c in present(r)}, key=str), 2)}

    def design(some):
        x = np.zeros((len(some), len(place) + 2))
        for i, r in enumerate(some):
            x[i, :2] = 1, r.passengers
            x[i, [place[c] for c in present(r) if c in place]] = 1
        return x

    x, penalty = design(train), np.eye(len(place) + 2)
    penalty[0, 0] = 0
    weights = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r.fare_amount for r in train]))
    valid = [r for r in data if r.split == "valid"]
    return sorted((nbuckets, r.trip_id, r.fare_amount, p) for r, p in zip(valid, design(valid) @ weights))


def test_predictions_of_both_grids(spark, sf0001, tmp_path):
    got = sorted(map(tuple, fare_models.crossed_fare_model(spark, sf0001, output=str(tmp_path / "m")).collect()))
    rows = trip_dataset_rows(spark, sf0001)
    expected = exact_predictions(rows, 10) + exact_predictions(rows, 100)
    assert [r[:3] for r in got] == [r[:3] for r in expected] and got
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], rel=1e-7)
    report = {r.nbuckets: r.rmse for r in spark.read.parquet(str(tmp_path / "m" / "report")).collect()}
    assert report[10] == pytest.approx(np.sqrt(np.mean([(p - f) ** 2 for n, _, f, p in expected if n == 10])))
    model = crossed.CrossedModel.load(spark, str(tmp_path / "m" / "models" / "nbuckets=10"), 10)
    assert len(model.weights) == crossed.offsets(10)[-1]
