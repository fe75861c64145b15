"""Streams that write batch by batch: monthly retrained fares and trip ingest, with stops and late rows."""

from __future__ import annotations

import numpy as np
import pytest

from prepkit.operators import monthly, trips
from prepkit.plans import fare_models, streams, trips_sql
from prepkit.streaming import batches
from tests.oracle import assert_same, duck


def month_model(rows, month):
    """Weights of the plain least-squares fit to rows of earlier months, or None without a single best one."""
    known = [r for r in rows if r.month < month]
    x = np.array([[1, *(r[c] for c in fare_models.RAW_FEATURES)] for r in known]).reshape(-1, 6)
    if len(known) < 6 or np.linalg.matrix_rank(x - [0, *x.mean(axis=0)[1:]]) < 6:
        return None
    return np.linalg.lstsq(x, np.array([r.fare_amount for r in known]), rcond=None)[0]


def trained(spark, n, slope=2.0, passengers=(1, 2)):
    """Trips made up for the test: the fare follows the first feature."""
    rng = np.random.default_rng(n)
    rows = [("2020-01", *rng.normal(size=4).tolist(), float(passengers[i % 2])) for i in range(n)]
    return spark.createDataFrame([(*r, slope * r[1] + 1) for r in rows], f"month string, {', '.join(f'{c} double' for c in fare_models.RAW_FEATURES)}, fare_amount double")


def test_months_without_a_single_best_fit_export_nothing(spark, tmp_path):
    for i, rows in enumerate([trained(spark, 5), trained(spark, 50, passengers=(1, 1)), trained(spark, 50).limit(0)]):
        monthly.export_models(rows, "month", fare_models.RAW_FEATURES, "fare_amount", "2020-03", str(tmp_path / str(i)))
        assert monthly.read_exports(spark, str(tmp_path / str(i))).count() == 0
    monthly.export_models(trained(spark, 50), "month", fare_models.RAW_FEATURES, "fare_amount", "2021-01", str(tmp_path / "x"))
    found = monthly.read_exports(spark, str(tmp_path / "x")).orderBy("month").collect()
    assert [r.month for r in found] == [f"2020-{m:02d}" for m in range(2, 13)] + ["2021-01"]
    assert all(r.intercept == pytest.approx(1) and r.weights == pytest.approx([2, 0, 0, 0, 0], abs=1e-9) for r in found)


BODY = '{"instances": [{"pickuplon": 3.0, "pickuplat": 0, "dropofflon": 0, "dropofflat": 0, "passengers": 1, "dayofweek": "Sun", "hourofday": 1}]}'


def test_an_export_made_during_the_stream_serves_the_next_batch(spark, tmp_path):
    source, exports, folder = (str(tmp_path / name) for name in ("source", "exports", "out"))

    def arrive(request_id):
        spark.createDataFrame([(request_id, "2020-05-06 07:08:09", BODY)], "request_id bigint, received_at string, body string").coalesce(1).write.mode("append").parquet(source)

    def answers():
        stream = spark.readStream.schema("request_id bigint, received_at string, body string").parquet(source)
        return [(r.request_id, r.model_month, r.predicted_fare and round(r.predicted_fare, 6)) for r in streams.answer_with_newest(stream, exports, folder).orderBy("request_id").collect()]

    arrive(1)
    assert answers() == [(1, None, None)]
    monthly.export_models(trained(spark, 50), "month", fare_models.RAW_FEATURES, "fare_amount", "2020-02", exports)
    arrive(2)
    assert answers() == [(1, None, None), (2, "2020-02", 7)]
    monthly.export_models(trained(spark, 50, slope=3.0), "month", fare_models.RAW_FEATURES, "fare_amount", "2020-06", exports)
    arrive(3)
    assert answers() == answers() == [(1, None, None), (2, "2020-02", 7), (3, "2020-05", 10)]


def test_ingest_matches_expected_sql(spark, sf001, tmp_path):
    got = streams.ingest_trip_stream(spark, sf001, folder=str(tmp_path / "trips"))
    assert assert_same(got, duck(sf001), trips_sql.INGESTED_TRIPS_SQL) > 0
    assert streams.ingest_trip_stream(spark, sf001, folder=str(tmp_path / "trips")).count() == got.count()
    rejected = spark.read.parquet(str(tmp_path / "trips" / "batches" / "*" / "*" / "quarantine"))
    lines = spark.read.text(str(tmp_path / "trips" / "batches" / "*" / "*" / "trips" / "*"))
    assert rejected.count() == got.filter("split IS NULL").count() and lines.count() == got.filter("split IS NOT NULL").count()


def test_a_repeated_batch_counts_once(spark, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "out")
    spark.range(10).coalesce(1).write.parquet(source)
    stopped = []

    def write(batch, path):
        batch.write.parquet(f"{path}/rows")
        if not stopped:
            stopped.append(path)
            raise RuntimeError("stopped in the middle")
        batch.write.parquet(f"{path}/done")

    def run():
        batches.run_batches(spark.readStream.schema("id bigint").parquet(source), folder, write, last="done")

    with pytest.raises(Exception, match="stopped in the middle"):
        run()
    run()
    run()
    assert sorted(r.id for r in batches.read_batches(spark, folder, "rows", "done", "id bigint").collect()) == list(range(10))
