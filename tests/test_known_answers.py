"""Small known answers and edge cases of the column operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from prepkit.functions.columns import DAY_NAMES, DAY_NAMES_LONG, day_name, fixed6
from prepkit.operators import features as feat
from prepkit.operators import ordering
from prepkit.operators import sourcetext as st
from prepkit.operators import trips
from prepkit.operators.transform import fit_trip_transform


def test_distance_example(spark):
    df = spark.createDataFrame([(-73.885262, 40.773008, -73.987232, 40.732403)], "plon double, plat double, "
                                                                                 "dlon double, dlat double")
    row = df.select(*trips.distance_columns(F.col("plat"), F.col("dlat"), F.col("plon"), F.col("dlon"))).first()
    assert (round(row[0], 6), round(row[1], 6), round(row[2], 6)) == (0.040605, 0.10197, 0.109757)


def test_six_decimals_of_any_double(spark):
    values = [-73.885262, 40.7730085, 1e-6, 4e-7, -4e-7, 0.0, -0.0, 99999999.9999999, 1e8, -1.5e20, float("inf"), float("nan"), None]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(fixed6(F.col("x"))).collect()
    assert [r[0] for r in got] == ["-73.885262", "40.773009", "0.000001", "0.000000", "-0.000000", "0.000000", "-0.000000",
                                   "100000000.000000", "100000000.000000", "-150000000000000000000.000000", "Infinity", "NaN", ""]


def test_bucket_examples(spark):
    df = spark.createDataFrame([(v,) for v in (31.9, 32.0, 40.99, 41.0, 50.0, None, float("nan"))], "x double")
    got = [r[0] for r in df.select(feat.bucket(F.col("x"), feat.HOUSING_LAT_BOUNDARIES)).collect()]
    assert got == [0, 1, 9, 10, 10, None, None]
    trip = spark.createDataFrame([(-73.885262, 40.773008, -73.885262, 40.773008)],
                                 "pickuplon double, pickuplat double, dropofflon double, dropofflat double")
    assert tuple(trip.select(*feat.trip_buckets(10)).first()) == (7, 5, 7, 5)
    assert tuple(trip.select(*feat.trip_buckets(16)).first()) == (11, 8, 11, 8)


def test_scaling_fitted_on_train_only(spark):
    train = spark.createDataFrame([(2.0,), (4.0,), (6.0,)], "x double")
    low, high, _ = feat.fit_ranges(train, ["x"])["x"]
    test = spark.createDataFrame([(4.0,), (8.0,)], "x double")
    assert [r[0] for r in test.select(feat.scaled(F.col("x"), low, high)).collect()] == [0.5, 1.5]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    lo, hi, _ = feat.fit_ranges(same, ["x"])["x"]
    assert [r[0] for r in same.select(feat.scaled(F.col("x"), lo, hi)).collect()] == [0.5, 0.5]


def test_vocabulary_by_falling_count(spark):
    train = spark.createDataFrame([(v,) for v in "abccd"], "dayofweek string")
    vocab = {r["value"]: r["id"] for r in feat.vocabulary_counts(train, "dayofweek").collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2, "d": 3}
    apply = spark.createDataFrame([("c",), ("a",), ("z",), (None,)], "dayofweek string")
    assert [r[0] for r in apply.select(feat.vocabulary_id(F.col("dayofweek"), vocab)).collect()] == [0, 1, -1, -1]


def test_day_lists_and_positions(spark):
    tuesday = dt.datetime(2015, 1, 6, 8, 0)
    df = spark.createDataFrame([(tuesday,)], "ts timestamp_ntz")
    assert df.select(day_name(F.col("ts"), DAY_NAMES), day_name(F.col("ts"), DAY_NAMES_LONG)).first() == ("Tue", "Tues")
    names = spark.createDataFrame([("Tue",), ("Tues",), ("thu",), ("Mon ",), ("",), (None,)], "d string")
    got = [r[0] for r in names.select(feat.list_position(F.col("d"), DAY_NAMES)).collect()]
    assert got == [2, -1, -1, -1, -1, -1]
    alt = ["Sun", "Mon", "Tues", "Wed", "Thu", "Fri", "Sat"]
    assert [r[0] for r in names.select(feat.list_position(F.col("d"), alt)).collect()][:2] == [-1, 2]


def test_identity_fails_outside_range(spark):
    ok = spark.createDataFrame([(0,), (23,)], "h int").select(feat.identity_id(F.col("h"), 24)).collect()
    assert [r[0] for r in ok] == [0, 23]
    for bad in (24, -1, None):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "h int").select(feat.identity_id(F.col("h"), 24)).collect()


def _trip(**over):
    base = dict(trip_id=1, pickup_datetime=dt.datetime(2015, 1, 6, 8), trip_distance=1.0, fare_amount=5.0,
                tolls_amount=0.0, passenger_count=1, pickup_longitude=-73.9, pickup_latitude=40.7,
                dropoff_longitude=-73.95, dropoff_latitude=40.75)
    base.update(over)
    return base


SCHEMA = ("trip_id long, pickup_datetime timestamp_ntz, trip_distance double, fare_amount double, "
          "tolls_amount double, passenger_count long, pickup_longitude double, pickup_latitude double, "
          "dropoff_longitude double, dropoff_latitude double")


def test_strict_and_validated_bounds(spark):
    rows = [_trip(trip_id=1, fare_amount=2.5), _trip(trip_id=2, pickup_longitude=-78.0),
            _trip(trip_id=3, fare_amount=2.0, tolls_amount=1.0), _trip(trip_id=4, dropoff_latitude=None),
            _trip(trip_id=5, fare_amount=float("nan")), _trip(trip_id=6, pickup_latitude=37.0)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    strict = {r["trip_id"] for r in trips.filter_strict(df).collect()}
    valid = {r["trip_id"] for r in trips.validated_rows(df).collect()}
    assert strict == {1}
    assert valid == {1, 3}


def test_import_extraction_and_prefixes(spark):
    # Invented source lines for the test.
    lines = ["import a.b.C;", "import static a.B;", "import a.b", "import;", "import ;", "import .a.b;",
             "// import x;", "  import y;", "Import z;", "import a; import b;", "import a..b;"]
    df = spark.createDataFrame([(1, i + 1, s) for i, s in enumerate(lines)], "file_id long, line_no int, line string")
    names = st.extract_imports(df)
    got = {r["line_no"]: r["name"] for r in names.collect()}
    assert got == {1: "a.b.C", 2: "static a.B", 5: "", 6: ".a.b", 10: "a", 11: "a..b"}
    pre = sorted((r["line_no"], r["prefix"]) for r in st.explode_prefixes(names).collect())
    assert pre == [(1, "a"), (1, "a.b"), (1, "a.b.C"), (2, "static a"), (2, "static a.B"), (5, ""),
                   (6, ".a.b"), (10, "a"), (11, "a"), (11, "a."), (11, "a..b")]


def test_grep_prefix_and_contains(spark):
    df = spark.createDataFrame([(1, 1, "import a;"), (1, 2, "// import b;"), (1, 3, "Import c;")],
                               "file_id long, line_no int, line string")
    assert [r["line_no"] for r in df.filter(st.starts_with(F.col("line"), "import")).collect()] == [1]
    assert [r["line_no"] for r in df.filter(st.contains(F.col("line"), "import")).collect()] == [1, 2]


def test_file_lines_split(spark):
    # Invented file contents for the test: CRLF, a missing final newline and an empty file.
    files = spark.createDataFrame([(1, "p", "a\r\nb\n"), (2, "q", "x\n\ny"), (3, "r", "")],
                                  "file_id long, path string, content string")
    got = sorted((r["file_id"], r["line_no"], r["line"]) for r in st.file_lines(files).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "x"), (2, 2, ""), (2, 3, "y")]


def test_glob_segments():
    import re
    rx = re.compile(st.glob_regex("*/src/main/java/**/*.java"))
    assert rx.match("r1/src/main/java/A.java") and rx.match("r1/src/main/java/x/y/A.java")
    assert not rx.match("r1/src/test/java/A.java") and not rx.match("a/b/src/main/java/A.java")


def test_top_k_tie_keeps_smaller_prefix(spark):
    counts = spark.createDataFrame([("p", 17), ("q", 17), ("r", 17), ("s", 17), ("transforms", 6), ("options", 6)],
                                   "prefix string, n long")
    top = ordering.top_rows(counts, st.ranked_order(), 5).orderBy("rank").collect()
    assert [r["prefix"] for r in top] == ["p", "q", "r", "s", "options"]


def test_eval_rows_never_move_the_fit(spark, sf001):
    rows = trips.feature_split(trips.validated_rows(spark.read.parquet(f"{sf001}/taxi_trips.parquet")))
    fitted = fit_trip_transform(rows.filter(F.col("split") == "train"))
    # Invented eval rows far outside the train range, added to the real ones.
    extreme = rows.filter(F.col("split") == "eval").limit(3).withColumn("pickuplon", F.lit(-70.5))
    widened = rows.unionByName(extreme)
    refit = fit_trip_transform(widened.filter(F.col("split") == "train"))
    assert refit.ranges == fitted.ranges and refit.vocabulary == fitted.vocabulary
    some = rows.filter(F.col("split") == "eval").filter(F.pmod(F.col("trip_id"), F.lit(2)) == 0)
    ids = {r["trip_id"] for r in some.select("trip_id").collect()}
    alone = sorted(tuple(r) for r in fitted.apply(some, ("trip_id",)).collect())
    mixed = fitted.apply(some.unionByName(extreme.filter(~F.col("trip_id").isin(*ids))), ("trip_id",))
    assert sorted(tuple(r) for r in mixed.filter(F.col("trip_id").isin(*ids)).collect()) == alone
    scaled = fitted.apply(extreme, ("trip_id",)).collect()
    assert all(r["pickuplon"] > 1.0 for r in scaled)


def test_vocabulary_order(spark):
    train = spark.createDataFrame([(v,) for v in "abccdddd"], "w string")
    ranked = feat.vocabulary_counts(train, "w").orderBy("id").collect()
    assert [tuple(r) for r in ranked] == [("d", 4, 0), ("c", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_nan_over_zero_is_nan(spark):
    from prepkit.operators import arrays as ar

    import math
    df = spark.createDataFrame([(float("nan"), 0), (float("inf"), 0), (-2.0, 0), (0.0, 0)], "x double, y int")
    got = [r[0] for r in df.select(ar.ieee_divide(F.col("x"), F.col("y"))).collect()]
    assert math.isnan(got[0]) and got[1] == float("inf") and got[2] == float("-inf") and math.isnan(got[3])


def test_one_carriage_return_is_removed(spark):
    files = spark.createDataFrame([(1, "a\r\r\nb\r\nc\r")], "file_id bigint, content string")
    assert [r.line for r in st.file_lines(files, keep=("file_id",)).orderBy("line_no").collect()] == ["a\r", "b", "c"]
