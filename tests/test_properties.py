"""Property checks on generated rows: softmax laws, split and shard stability, IEEE division."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepkit.functions.hashing import time_bucket, tuple_slot
from prepkit.operators import arrays as ar
from prepkit.operators.trips import split_label

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

finite = st.floats(min_value=-50, max_value=50, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(st.lists(finite, min_size=1, max_size=8), min_size=1, max_size=30),
       st.floats(min_value=-900, max_value=900))
def test_softmax_sums_to_one_and_ignores_shifts(spark, rows, shift):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, x array<double>")
    shifted = df.select("id", F.transform("x", lambda v: v + F.lit(shift)).alias("x"))
    a = {r[0]: r[1] for r in df.select("id", ar.softmax(F.col("x"))).collect()}
    b = {r[0]: r[1] for r in shifted.select("id", ar.softmax(F.col("x"))).collect()}
    for i, probs in a.items():
        assert abs(sum(probs) - 1.0) < 1e-9
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert all(abs(p - q) < 1e-9 for p, q in zip(probs, b[i]))


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(2014, 1, 1), max_value=dt.datetime(2016, 12, 31)),
                min_size=1, max_size=60))
def test_time_splits_are_stable_and_disjoint(spark, times):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, ts timestamp_ntz")
    labelled = df.select("id", "ts", split_label(time_bucket(F.col("ts"), 4)).alias("split"))
    one = {r["id"]: r["split"] for r in labelled.collect()}
    again = {r["id"]: r["split"] for r in labelled.repartition(3, "id").collect()}
    assert one == again
    by_time: dict = {}
    for i, t in enumerate(times):
        by_time.setdefault(t, set()).add(one[i])
    assert all(len(s) == 1 for s in by_time.values())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**6)), min_size=1, max_size=60))
def test_shards_are_deterministic_and_in_range(spark, keys):
    df = spark.createDataFrame(keys, "book_id long, line_no long")
    shard = tuple_slot("line_pair_shard", 100, F.col("book_id"), F.col("line_no"))
    a = sorted(tuple(r) for r in df.select("book_id", "line_no", shard.alias("s")).collect())
    b = sorted(tuple(r) for r in df.repartition(4).select("book_id", "line_no", shard.alias("s")).collect())
    assert a == b and all(0 <= r[2] < 100 for r in a)


@SETTINGS
@given(st.lists(st.tuples(st.floats(allow_nan=True, allow_infinity=True, width=32), st.integers(-3, 3)),
                min_size=1, max_size=40))
def test_ieee_division(spark, pairs):
    df = spark.createDataFrame([(float(x), y) for x, y in pairs], "x double, y int")
    got = [r[0] for r in df.select(ar.ieee_divide(F.col("x"), F.col("y"))).collect()]
    for (x, y), q in zip(pairs, got):
        if y == 0:
            want = math.nan if (x == 0 or math.isnan(x)) else math.copysign(math.inf, x)
        else:
            want = x / y
        assert (math.isnan(q) and math.isnan(want)) or q == want
