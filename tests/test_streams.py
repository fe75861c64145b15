"""Streams equal their batch results, including across a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from prepkit.operators.trips import validated_rows
from prepkit.plans import features, streams
from prepkit.streaming import scoring


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trip_stream_equals_batch(spark, sf001):
    got = streams.transform_trip_stream(spark, sf001)
    _, fitted = features.fit(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    want = fitted.apply(validated_rows(raw), ("trip_id",)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_trip_stream_restart_neither_loses_nor_repeats(spark, sf001):
    _, fitted = features.fit(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    parts = raw.withColumn("_p", F.pmod(F.col("trip_id"), F.lit(3)))
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    for p in range(3):
        parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{work}/stage{p}")
    os.makedirs(src)

    def arrive(p):
        [f] = [x for x in os.listdir(f"{work}/stage{p}") if x.endswith(".parquet")]
        shutil.copyfile(f"{work}/stage{p}/{f}", f"{src}/part-{p}.parquet")

    arrive(0)
    arrive(1)
    scoring.transform_stream(spark, src, raw.schema, fitted, out, ckpt, files_per_trigger=1)
    arrive(2)
    scoring.transform_stream(spark, src, raw.schema, fitted, out, ckpt, files_per_trigger=1)
    got = spark.read.parquet(out)
    want = fitted.apply(validated_rows(raw), ("trip_id",)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_scoring_goes_on_where_it_stopped(spark, sf001, tmp_path):
    folder = str(tmp_path / "requests")
    first = streams.score_stream(spark, sf001, folder).count()
    again = streams.score_stream(spark, sf001, folder)
    assert again.count() == first == again.select("request_id", "instance").distinct().count() > 0
