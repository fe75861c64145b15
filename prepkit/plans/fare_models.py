"""Fare models on the trip dataset: exact linear fits, a baseline comparison, and round-based training."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import crossed, training
from prepkit.operators.linear import LinearDesign, fit_least_squares
from prepkit.operators.regression import mean_baseline
from prepkit.operators.sgd import Scaler, export_linear, fit_scaler, linear_prediction, linear_steps
from prepkit.operators.trips import distance_columns
from prepkit.plans import wide_deep
from prepkit.plans.trips import trip_dataset_rows
from prepkit.session import job_dir

RAW_FEATURES = ["pickuplon", "pickuplat", "dropofflon", "dropofflat", "passengers"]
ENGINEERED_FEATURES = RAW_FEATURES + ["latdiff", "londiff", "euclidean"]
LABEL = "fare_amount"


def fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and valid trip rows with the engineered distance features."""
    rows = trip_dataset_rows(spark, data_dir).filter(F.col("split").isin("train", "valid"))
    return rows.select("*", *distance_columns(F.col("pickuplat"), F.col("dropofflat"),
                                              F.col("pickuplon"), F.col("dropofflon")))


def _rmse_by_split(scored: DataFrame) -> dict[str, tuple[int, float]]:
    e = F.col("prediction") - F.col(LABEL)
    rows = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse")).collect()
    return {r["split"]: (r["n"], r["rmse"]) for r in rows}


def simple_fare_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Least-squares fare on coordinates and passengers; train and held-out RMSE; the model is exported."""
    rows = fare_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_least_squares(rows.filter(F.col("split") == "train"), LinearDesign(RAW_FEATURES), LABEL)
    model.save(spark, output or job_dir(spark, "simple_fare_model"))
    got = _rmse_by_split(model.transform(rows))
    rows.unpersist()
    (nt, rt), (nv, rv) = got.get("train", (0, None)), got.get("valid", (0, None))
    return spark.createDataFrame([(nt, nv, rt, rv)], "n_train bigint, n_valid bigint, rmse_train double, "
                                                     "rmse_valid double")


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the train-mean baseline and the raw- and engineered-feature linear fits."""
    rows = fare_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, valid = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "valid")
    mean = mean_baseline(train, LABEL)
    scored = [valid.select(F.lit("mean").alias("model"), LABEL, F.lit(mean).cast("double").alias("prediction"))]
    for name, feats in (("raw", RAW_FEATURES), ("engineered", ENGINEERED_FEATURES)):
        model = fit_least_squares(train, LinearDesign(feats), LABEL)
        scored.append(model.transform(valid).select(F.lit(name).alias("model"), LABEL, "prediction"))
    both = functools.reduce(DataFrame.unionByName, scored)
    e = F.col("prediction") - F.col(LABEL)
    result = both.groupBy("model").agg(F.count(F.lit(1)).alias("n_valid"), F.sqrt(F.avg(e * e)).alias("rmse"))
    out = spark.createDataFrame(result.collect(), "model string, n_valid bigint, rmse double")
    rows.unpersist()
    return out


def crossed_fare_model(spark: SparkSession, data_dir: str, grids: tuple[int, ...] = (10, 100), output: str | None = None) -> DataFrame:
    """Ridge regression of the fare on crossed places and times, one model for each number of grid boundaries.

    Exports the models, scores every held-out trip with each, and saves their held-out errors as a report.
    """
    base = output or job_dir(spark, "crossed_fare_model")
    rows = trip_dataset_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")

    def scored(nbuckets: int) -> DataFrame:
        path = crossed.fit(train, LABEL, nbuckets).save(f"{base}/models/nbuckets={nbuckets}")
        model = crossed.CrossedModel.load(spark, path, nbuckets)
        return model.predict(rows.filter(F.col("split") == "valid"), ["trip_id", LABEL], "predicted_fare").withColumn("nbuckets", F.lit(nbuckets))

    with ThreadPoolExecutor(max_workers=len(grids)) as pool:  # the models are independent chains of small Spark jobs
        functools.reduce(DataFrame.unionByName, pool.map(scored, grids)).write.parquet(f"{base}/predictions")
    predictions = spark.read.parquet(f"{base}/predictions").select("nbuckets", "trip_id", LABEL, "predicted_fare")
    error = F.col("predicted_fare") - F.col(LABEL)
    predictions.groupBy("nbuckets").agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")).coalesce(1).write.parquet(f"{base}/report")
    return predictions


def train_and_evaluate(spark: SparkSession, data_dir: str, budget: int = 500, batch_size: int = 512,
                       batches_per_round: int = 100, learning_rate: float = 0.08, seed: int = 1,
                       workers: int = training.WORKERS, model_dir: str | None = None) -> DataFrame:
    """Linear fare model trained in rounds of mini-batches up to a step budget.

    The untrained model predicts a fare of zero.  After each round every valid row is
    scored and a checkpoint is written; a later call with the same ``model_dir``
    resumes from the newest checkpoint and continues the step count.  The final model
    is exported with its request schema.
    """
    model_dir = model_dir or job_dir(spark, "linear_fare_model")
    rows = fare_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, valid = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "valid")
    checkpoints = training.Checkpoints(spark, model_dir)
    state = checkpoints.latest()
    if state is None:
        scaler = fit_scaler(train, RAW_FEATURES, LABEL)
        vector = np.append(np.zeros(len(RAW_FEATURES)), -scaler.label_mean / scaler.label_std)
        state = {"step": 0, "updates": 0, "evals": [], "scaler": scaler.to_dict()}
    else:
        scaler, vector = Scaler.from_dict(state["scaler"]), state.pop("vector")

    def evaluate(vector: np.ndarray) -> tuple[int, float]:
        e = linear_prediction(vector, scaler) - F.col(LABEL)
        return tuple(valid.agg(F.count(F.lit(1)), F.sqrt(F.avg(e * e))).first())

    batches = training.stage_batches(train.select(*RAW_FEATURES, LABEL, "trip_id"), batch_size, seed)
    step_fn = functools.partial(linear_steps, scaler=scaler.to_dict(), learning_rate=learning_rate)
    vector = training.train(checkpoints, state, vector, batches, step_fn, evaluate, budget, batches_per_round, workers)
    export_linear(spark, f"{model_dir}/export/{checkpoints.run}/step-{state['step']:012d}", vector, scaler,
                  valid.select(*RAW_FEATURES).schema.json())
    rows.unpersist()
    return spark.createDataFrame([tuple(e) for e in state["evals"]], "round int, step bigint, n bigint, rmse double")


def fare_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the mean baseline, both linear fits and the wide-and-deep model on the same rows.

    The wide-and-deep row is the last evaluation of the served fare model, which scored all valid rows.
    """
    last = wide_deep.fare_model(spark, data_dir).orderBy(F.desc("step")).limit(1)
    return fare_model_comparison(spark, data_dir).unionByName(
        last.select(F.lit("wide_deep").alias("model"), F.col("n").alias("n_valid"), "rmse"))
