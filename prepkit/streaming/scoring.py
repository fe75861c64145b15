"""Streaming jobs: frozen transforms and the exported fare model applied to rows as they arrive.

Both are stateless appends: the only state is the source offsets in the
checkpoint, so a stop and restart neither loses nor repeats a row, and the
file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.transform import FittedTripTransform
from prepkit.operators.trips import validated_rows
from prepkit.operators.wide_deep import WideDeepModel, score_lists
from prepkit.sources import requests as rq

# Decimals of answered fares: the last bits of a prediction depend on the batch it is computed in.
FARE_DIGITS = 6


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB instead of in memory, unless the session names a store."""
    named = spark.conf.get(STATE_STORE, None)
    default = named is None or named.endswith("HDFSBackedStateStoreProvider")
    if default:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if default:
            spark.conf.unset(STATE_STORE)


def _run(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
         files_per_trigger: int | None = None) -> None:
    writer = (stream.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def transform_stream(spark: SparkSession, source: str, schema, fitted: FittedTripTransform, output: str,
                     checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Validate and transform raw trips arriving as Parquet files below ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source)
    out = fitted.apply(validated_rows(raw), ("trip_id",))
    _run(out, output, checkpoint)


def score_requests_stream(spark: SparkSession, source: str, schema, model: WideDeepModel, output: str,
                          checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Parse and score complete request instances arriving as Parquet files below ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    requests = reader.parquet(source)
    parsed = rq.complete_instances(rq.parse_instances(requests, keep=("request_id", "received_at")))
    scored = model.transform(parsed, ["request_id", "instance", "received_at"], "predicted_fare")
    _run(scored.select("request_id", "instance", "received_at", "predicted_fare"), output, checkpoint)


def answer_requests_stream(spark: SparkSession, source: str, schema, model: WideDeepModel,
                           fitted: FittedTripTransform, output: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> None:
    """Answer requests arriving as Parquet files below ``source``: one row each, with a list of fares.

    A request's instances stay together in its row, so answering needs no grouping and no state.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    features = F.transform(rq.typed_instances(F.col("body")),
                           lambda x: F.when(x.isNotNull(), F.struct(*fitted.features(lambda c: x[c]))))
    requests = reader.parquet(source).select("request_id", "received_at", features.alias("features"))
    scored = score_lists(requests, "features", model, ["request_id", "received_at"], "fares")
    fares = F.transform("fares", lambda fare: F.when(~F.isnan(fare), F.round(fare, FARE_DIGITS)))
    _run(scored.select("request_id", "received_at", fares.alias("predictions")), output, checkpoint)


def read_sink(spark: SparkSession, output: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(output)
