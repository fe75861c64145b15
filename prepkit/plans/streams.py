"""Streaming entry points: transform trips and score requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import monthly, trips
from prepkit.plans.fare_models import LABEL, RAW_FEATURES
from prepkit.plans.features import FEATURE_COLUMNS, fit
from prepkit.plans.wide_deep import serving_model
from prepkit.session import job_dir, table
from prepkit.sources import requests as rq
from prepkit.streaming import scoring
from prepkit.streaming.batches import read_batches, run_batches


def transform_trip_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw trips read as a stream, validated and transformed with statistics fitted once on train rows.

    ``folder`` keeps the output and the checkpoint: a call with the folder of a stopped
    one goes on where that one stopped.  Without it the stream starts anew.
    """
    _, fitted = fit(spark, data_dir)
    base = folder or job_dir(spark, "trip_stream")
    source = f"{data_dir.rstrip('/')}/taxi_trips.parq[u]et"
    schema = table(spark, data_dir, "taxi_trips").schema
    scoring.transform_stream(spark, source, schema, fitted, f"{base}/out", f"{base}/checkpoint")
    return scoring.read_sink(spark, f"{base}/out").select(*FEATURE_COLUMNS[1:])


def score_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Prediction requests read as a stream and scored with the latest exported fare model.

    ``folder`` works as in ``transform_trip_stream``.
    """
    model = serving_model(spark, data_dir)
    base = folder or job_dir(spark, "request_stream")
    source = f"{data_dir.rstrip('/')}/fare_requests.parq[u]et"
    schema = table(spark, data_dir, "fare_requests").schema
    scoring.score_requests_stream(spark, source, schema, model, f"{base}/out", f"{base}/checkpoint")
    return scoring.read_sink(spark, f"{base}/out").select("request_id", "instance", "received_at", "predicted_fare")


def _arriving(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None) -> DataFrame:
    """One stored table read as a stream of its files."""
    reader = spark.readStream.schema(table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq[u]et")


ANSWERS = "request_id bigint, instance int, model_month string, predicted_fare double"


def answer_with_newest(requests: DataFrame, exports: str, folder: str) -> DataFrame:
    """Answer a stream of fare requests, each instance with the newest exported model of the month of its request.

    The exports are looked up for every batch, so a model that appears while the stream
    runs serves the next one.  ``folder`` keeps the answers and the stream's progress.
    """

    def answer(batch: DataFrame, path: str) -> None:
        instances = rq.complete_instances(rq.parse_instances(batch, keep=("request_id", "received_at")))
        models = monthly.read_exports(batch.sparkSession, exports)
        answered = monthly.predict_by_month(instances, monthly.month_of(F.col("received_at")), models, RAW_FEATURES)
        answered.select("request_id", "instance", "model_month", "predicted_fare").write.parquet(f"{path}/answers")

    run_batches(requests, folder, answer, last="answers")
    return read_batches(requests.sparkSession, folder, "answers", "answers", ANSWERS)


def serve_retrained_fares(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Fare requests answered as they arrive, by a linear model that is retrained every month.

    A month's model is fitted to the valid trips ingested before it began.  ``folder``
    works as in ``transform_trip_stream``.
    """
    base = folder or job_dir(spark, "retrained_fares")
    raw = trips.filter_strict(table(spark, data_dir, "taxi_trips"))
    rows = raw.select(monthly.month_of(F.col("ingested_at")).alias("month"), *trips.model_columns())
    until = table(spark, data_dir, "fare_requests").agg(F.max(monthly.month_of(F.col("received_at")))).first()[0]
    if until:
        monthly.export_models(rows, "month", RAW_FEATURES, LABEL, until, f"{base}/models")
    return answer_with_newest(_arriving(spark, data_dir, "fare_requests", files_per_batch), f"{base}/models", base)


DECISIONS = "trip_id bigint, split string, failed array<string>"


def ingest_trip_stream(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every trip once, as trips arrive: its split, or the bounds that it fails.

    Accepted trips are written as headerless CSV by split, rejected ones unchanged, with
    the names of the bounds they fail, to a quarantine table.  Copies of a trip are
    recognised however late they come; their ids are the stream's state, kept on the
    executors' disks.  ``folder`` works as in ``transform_trip_stream``.
    """
    base = folder or job_dir(spark, "ingested_trips")

    def ingest(batch: DataFrame, path: str) -> None:
        judged = trips.label_splits(batch.withColumn("failed", trips.failed_bounds())).persist()
        accepted = F.size("failed") == 0
        trips.write_splits(judged.filter(accepted).select("split", *trips.model_columns()), f"{path}/trips")
        judged.filter(~accepted).select(*batch.columns, "failed").write.parquet(f"{path}/quarantine")
        judged.select("trip_id", F.when(accepted, F.col("split")).alias("split"), "failed").write.parquet(f"{path}/decisions")
        judged.unpersist()

    with scoring.state_on_disk(spark):
        run_batches(_arriving(spark, data_dir, "taxi_trips", files_per_batch).dropDuplicates(["trip_id"]), base, ingest, last="decisions")
    return read_batches(spark, base, "decisions", "decisions", DECISIONS)
