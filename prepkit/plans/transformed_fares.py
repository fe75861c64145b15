"""The fare model on transformed trips: train from stored examples, export with the transform, answer requests.

The export holds the weights and the fitted transform, so it takes raw request
fields and needs no training data.  Trips and requests go through the same
column expressions and the same forward pass, and fares are rounded to a
millionth, so equal inputs get equal fares in whatever batch they are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import training
from prepkit.operators import wide_deep as wd
from prepkit.operators.transform import FittedTripTransform
from prepkit.plans import features
from prepkit.plans.wide_deep import latest_export, served_model_dir, train_wide_deep
from prepkit.session import job_dir, table
from prepkit.streaming import scoring

SERVED = "served_transformed_fare_model"


def transformed_fare_model(spark: SparkSession, data_dir: str, nbuckets: int = 10, hidden: tuple[int, ...] = (128, 32, 4),
                           batch_size: int = 512, budget: int = 5000, batches_per_round: int = 500, seed: int = 1,
                           workers: int = training.WORKERS, model_dir: str | None = None) -> DataFrame:
    """Train the wide-and-deep model on stored train examples and predict the fare of every eval example.

    Each call writes step, row count and RMSE of all evaluations below ``{model_dir}/report``.
    A stopped run resumes from its latest checkpoint.  ``model_dir`` defaults to the folder
    from which requests are answered when all parameters have their defaults.
    """
    if model_dir is None:
        settings = (nbuckets, hidden, batch_size, budget, batches_per_round, seed, workers)
        served = settings == transformed_fare_model.__defaults__[:-1]
        model_dir = served_model_dir(spark, data_dir, SERVED) if served else job_dir(spark, "transformed_fare_model")
    examples = job_dir(spark, "trip_examples")
    features.trip_features(spark, data_dir, output=examples)
    schema = FittedTripTransform.load_schema(spark, f"{examples}/transform")
    fitted = FittedTripTransform.load(spark, f"{examples}/transform")
    train, held_out = (features.read_examples_from(spark, f"{examples}/examples", schema, split) for split in ("train", "eval"))
    config = wd.WideDeepConfig(nbuckets=nbuckets, hidden=hidden, seed=seed, transformed=True)
    model, evals = train_wide_deep(spark, train, held_out, model_dir, config, budget, batch_size, batches_per_round, workers,
                                   save_transform=lambda path: fitted.save(spark, path, schema))
    (spark.createDataFrame(evals, "step bigint, n bigint, rmse double").coalesce(1)
     .write.mode("append").parquet(f"{model_dir}/report"))
    scored = model.transform(held_out, ["trip_id", "fare_amount"], "fare")
    return scored.select("trip_id", "fare_amount", F.round("fare", scoring.FARE_DIGITS).alias("predicted_fare"))


def answer_fare_requests(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Answer a stream of fare requests, one row each, with the latest exported model and its transform.

    ``predictions`` has one fare per instance, NULL where a field is missing; a body without
    instances that can be read gets NULL.  A call with the folders of a stopped one goes on
    where that one stopped.  The model is trained first only if no export exists yet.
    """
    model_dir = served_model_dir(spark, data_dir, SERVED)
    if latest_export(spark, model_dir) is None:
        transformed_fare_model(spark, data_dir)
    export = latest_export(spark, model_dir)
    base = job_dir(spark, "fare_answers")
    output, checkpoint = output or f"{base}/answers", checkpoint or f"{base}/checkpoint"
    scoring.answer_requests_stream(
        spark, f"{data_dir.rstrip('/')}/fare_requests.parq[u]et", table(spark, data_dir, "fare_requests").schema,
        wd.WideDeepModel.load(spark, export), FittedTripTransform.load(spark, f"{export}/transform"), output, checkpoint)
    return scoring.read_sink(spark, output).select("request_id", "received_at", "predictions")
