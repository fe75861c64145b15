"""Fitted trip features agree with their expected-result SQL; stored and reloaded rows are identical."""

from __future__ import annotations

import pytest

from prepkit.plans import features as q
from prepkit.plans import features_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.validate_rows, sql.VALID_TRIPS_SQL),
    (q.fit_vocabulary, sql.DAY_VOCABULARY_SQL),
    (q.fit_transform, sql.FEATURE_RANGES_SQL),
    (q.trip_features, sql.TRIP_FEATURES_SQL),
    (q.write_examples, sql.TRIP_FEATURES_SQL),
    (q.read_examples, sql.EVAL_FEATURE_ROWS_SQL),
    (q.reload_transform, sql.EVAL_FEATURES_SQL),
    (q.describe_trip_split, sql.EVAL_SPLIT_PROFILE_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql, digits=9) > 0


def test_read_examples_of_listed_shards(spark, sf001, tmp_path):
    import os

    base = str(tmp_path / "features")
    q.trip_features(spark, sf001, output=base)
    files = sorted(f for f in os.listdir(f"{base}/examples/split=train") if f.endswith(".parquet"))
    schema = q.FittedTripTransform.load_schema(spark, f"{base}/transform")
    one = q.read_examples_from(spark, f"{base}/examples", schema, "train", files[:1])
    whole = q.read_examples_from(spark, f"{base}/examples", schema, "train")
    assert 0 < one.count() <= whole.count()
    assert {r["split"] for r in one.select("split").distinct().collect()} == {"train"}
    assert set(map(tuple, one.collect())) <= set(map(tuple, whole.collect()))


def test_approximate_profile_stays_near_the_exact_one(spark, sf001):
    exact = {r["column"]: r for r in q.describe_trip_split(spark, sf001).collect()}
    for r in q.describe_trip_split_approx(spark, sf001).collect():
        same = exact[r["column"]]
        assert (r["count"], r["min"], r["max"]) == (same["count"], same["min"], same["max"])
        assert r["min"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["max"]
