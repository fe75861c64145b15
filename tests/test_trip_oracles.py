"""Trip queries agree with their expected-result SQL, and splits do not depend on partitioning."""

from __future__ import annotations

import pytest

from prepkit.plans import trips as q
from prepkit.plans import trips_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.filter_trips, sql.STRICT_TRIPS_SQL),
    (q.filter_trips_loose, sql.LOOSE_TRIPS_SQL),
    (q.project_trips, sql.PROJECTED_TRIPS_SQL),
    (q.hash_split, sql.TRIP_SPLIT_LABELS_SQL),
    (q.hash_sample, sql.TRIP_SAMPLE_SQL),
    (q.time_parts, sql.TRIP_TIME_PARTS_SQL),
    (q.day_name_lookup, sql.TRIP_DAY_NAMES_SQL),
    (q.row_key, sql.TRIP_KEYS_SQL),
    (q.trip_dataset_rows, sql.TRIP_DATASET_SQL),
    (q.read_query, sql.DAILY_INCOME_SQL),
    (q.distance_features, sql.TRIP_DISTANCES_SQL),
    (q.bucketize, sql.TRIP_BUCKETS_SQL),
    (q.encode_identity, sql.TRIP_HOUR_IDS_SQL),
    (q.scale_min_max, sql.SCALED_COORDINATES_SQL),
    (q.repeat_epochs, sql.TRIP_EPOCHS_SQL),
    (q.encode_routes, sql.ROUTE_IDS_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    n = assert_same(query(spark, sf001), duck(sf001), expected_sql)
    assert n > 0


def test_simple_export_matches_sql(spark, sf001):
    assert_same(q.simple_trip_export(spark, sf001), duck(sf001), sql.SIMPLE_TRIP_EXPORT_SQL)


def test_split_is_independent_of_partitioning(spark, sf001):
    one = q.hash_split(spark, sf001)
    many = one.repartition(7, "trip_id")
    assert sorted(one.collect()) == sorted(many.collect())
