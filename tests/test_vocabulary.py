"""Vocabularies that are far larger than what one task or a literal can hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from prepkit.operators import vocabulary
from prepkit.operators.transform import FittedTripTransform, fit_trip_transform


def test_a_million_values(spark):
    words = spark.range(1_000_000).select(F.concat(F.lit("w"), "id").alias("value"), "id")
    # A third of all rows holds one frequent value, and as many hold none.
    rows = spark.range(90_000).select("id", F.when(F.col("id") % 3 == 0, "w5").when(F.col("id") % 3 == 1, F.concat(F.lit("w"), F.col("id") * 13)).alias("word"))
    got = vocabulary.encode(rows, "word", words, "number")
    assert got.columns == ["id", "word", "number"] and got.count() == 90_000
    expected = F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 3 == 1, F.when(F.col("id") * 13 < 1_000_000, F.col("id") * 13).otherwise(-1)).otherwise(-1)
    assert got.filter(F.col("number") != expected).isEmpty()


def test_spare_slots(spark):
    words = spark.createDataFrame([("a", 0), ("b", 1)], "value string, id bigint")
    rows = spark.createDataFrame([("a",), ("x",), ("x",), (None,), ("b",), *((f"new {i}",) for i in range(50))], "word string")
    got = [(r.word, r.number) for r in vocabulary.encode(rows, "word", words, "number", spare_slots=8).collect()]
    ids = dict(got)
    assert (ids["a"], ids["b"], ids[None]) == (0, 1, -1) and len(got) == 55
    assert {i for word, i in got if word not in ("a", "b", None)} == set(range(2, 10)) and len({i for word, i in got if word == "x"}) == 1


def test_transform_with_a_large_vocabulary(spark, tmp_path):
    place = ", ".join(f"{c} double" for c in ("pickuplon", "pickuplat", "dropofflon", "dropofflat"))
    rows = [(i, 2.5, f"day {i % 12_000}", 3, -74.0, 40.0, -73.9, 40.1, 1, "k") for i in range(15_000)]
    train = spark.createDataFrame(rows, f"trip_id bigint, fare_amount double, dayofweek string, hourofday int, {place}, passengers bigint, key string").coalesce(2)
    fitted = fit_trip_transform(train)
    fitted.save(spark, str(tmp_path / "t"), fitted.apply(train).schema)
    reloaded = FittedTripTransform.load(spark, str(tmp_path / "t"))
    ids = {day: i for i, day in enumerate(sorted({r[2] for r in rows}, key=lambda day: (int(day[4:]) >= 3000, day)))}
    for transform in (fitted, reloaded):
        got = transform.apply(train, ("trip_id",)).select("trip_id", "dayofweek").collect()
        assert len(got) == 15_000 and all(r.dayofweek == ids[rows[r.trip_id][2]] for r in got)
