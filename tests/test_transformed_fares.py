"""The fare model on transformed trips: better than the mean, the same for trips and requests, resumable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prepkit.operators.transform import FittedTripTransform
from prepkit.plans import features
from prepkit.plans import transformed_fares as q


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("transformed"))
    return model_dir, q.transformed_fare_model(spark, sf001, budget=600, batches_per_round=300, model_dir=model_dir).cache()


def test_beats_the_mean_on_every_eval_row(spark, sf001, trained):
    model_dir, scored = trained
    rows = features.split_feature_rows(spark, sf001)
    mean = rows.filter("split = 'train'").agg(F.avg("fare_amount")).first()[0]
    assert scored.count() == rows.filter("split = 'eval'").count()
    error = F.median(F.abs(F.col("fare_amount") - F.col("predicted_fare")))
    assert scored.agg(error).first()[0] < scored.agg(F.median(F.abs(F.col("fare_amount") - mean))).first()[0]
    assert [r["step"] for r in spark.read.parquet(f"{model_dir}/report").orderBy("step").collect()] == [300, 600]


def test_resumed_training_gives_the_same_fares(spark, sf001, trained, tmp_path):
    folder = str(tmp_path / "model")
    q.transformed_fare_model(spark, sf001, budget=300, batches_per_round=300, model_dir=folder)
    again = q.transformed_fare_model(spark, sf001, budget=600, batches_per_round=300, model_dir=folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, trained[1].collect()))
