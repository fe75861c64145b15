"""Housing queries: SQL-checked projections and profiles, and a least-squares fit checked with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepkit.operators import stats
from prepkit.operators.linear import LinearDesign, fit_least_squares
from prepkit.plans import housing as q
from prepkit.plans import housing_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.describe_columns, sql.COLUMN_PROFILES_SQL),
    (q.head_rows, sql.FIRST_BLOCKS_SQL),
    (q.ratio_features, sql.BLOCK_RATIOS_SQL),
    (q.features_and_label, sql.BLOCK_FEATURES_SQL),
    (q.latitude_buckets, sql.LATITUDE_BUCKETS_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql, digits=6) > 0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "x double")
    row = stats.profile(df, ["x"]).collect()[0]
    assert (row["count"], row["p25"], row["p50"], row["p75"]) == (4, 1.75, 3.0, 5.0)


def test_approx_quartiles_are_column_values_near_rank(spark, sf001):
    approx = {r["column"]: r for r in q.approx_describe_columns(spark, sf001).collect()}
    values = q.blocks(spark, sf001).select("median_income").dropna().toPandas()["median_income"].sort_values().to_numpy()
    n = len(values)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        v = approx["median_income"][name]
        assert v in set(values)
        ranks = np.nonzero(values == v)[0]
        assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_random_split_share_and_stability(spark, sf001):
    one = q.random_split(spark, sf001)
    again = q.random_split(spark, sf001).repartition(5)
    assert sorted(one.collect()) == sorted(again.collect())
    share = one.filter(F.col("split") == "train").count() / one.count()
    assert abs(share - 0.8) < 0.04
    other = {r["block_id"]: r["split"] for r in q.random_split(spark, sf001, seed=2).collect()}
    assert any(other[r["block_id"]] != r["split"] for r in one.collect())


def test_house_price_known_answer(spark):
    rows = [(1000, "house", 500), (2000, "house", 1000), (3000, "house", 1500),
            (1000, "apt", 700), (2000, "apt", 1300), (3000, "apt", 1900)]
    df = spark.createDataFrame(rows, "sq_footage int, type string, price int")
    model = fit_least_squares(df, LinearDesign(["sq_footage"], {"type": ["house", "apt"]}), "price")
    test = spark.createDataFrame([(1500, "house"), (2500, "apt")], "sq_footage int, type string")
    got = [r["prediction"] for r in model.transform(test).collect()]
    assert got == pytest.approx([725.0, 1575.0], abs=1e-6)
    scored = model.transform(df).select(((F.col("prediction") - F.col("price")) ** 2).alias("e"))
    assert np.sqrt(scored.agg(F.avg("e")).first()[0]) == pytest.approx(40.824829, abs=1e-5)


def test_fit_linear_matches_numpy(spark, sf001):
    rows = q.modelling_rows(spark, sf001).toPandas()
    train = rows[rows.split == "train"]
    num = ["housing_median_age", "median_income", "rooms_per_household", "persons_per_room"]
    onehot = np.stack([(train.lat_bucket == b).to_numpy(float) for b in range(11)], axis=1)
    x = np.hstack([np.ones((len(train), 1)), train[num].to_numpy(float), onehot])
    w, *_ = np.linalg.lstsq(x, train.label.to_numpy(float), rcond=None)
    ev = rows[rows.split == "eval"]
    xe = np.hstack([np.ones((len(ev), 1)), ev[num].to_numpy(float),
                    np.stack([(ev.lat_bucket == b).to_numpy(float) for b in range(11)], axis=1)])
    want = dict(zip(ev.block_id, xe @ w))
    got = {r["block_id"]: r["prediction"] for r in q.fit_linear(spark, sf001).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-6


def test_housing_model_reports_both_splits(spark, sf001):
    out = {r["split"]: r for r in q.housing_model(spark, sf001).collect()}
    assert set(out) == {"train", "eval"}
    assert all(r["n"] > 0 and np.isfinite(r["rmse"]) for r in out.values())


def test_exact_quartiles_with_ties_gaps_and_short_columns(spark):
    rng = np.random.default_rng(4)
    columns = {"ties": rng.integers(0, 3, 5000).astype(float), "spread": rng.normal(size=5000), "same": np.full(5000, 7.0),
               "short": np.where(np.arange(5000) < 4, 2.0 ** np.arange(5000).clip(0, 9), np.nan), "none": np.full(5000, np.nan)}
    df = spark.createDataFrame(pd.DataFrame(columns))
    got = {r["column"]: [r["p25"], r["p50"], r["p75"]] for r in stats.profile(df, list(columns)).collect()}
    for name, values in columns.items():
        known = values[~np.isnan(values)]
        assert got[name] == (pytest.approx(list(np.quantile(known, [0.25, 0.5, 0.75])), rel=1e-12) if len(known) else [None] * 3)
    assert got["short"] == [1.75, 3.0, 5.0]


def test_quartiles_missed_by_a_bracket_are_reported_as_missing(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("x"))
    assert stats._values_at_ranks(df, ["x"], {"x": 1000}, {"x": [(0.0, 1.0), (499.0, 500.0), (900.0, 901.0)]}) == {("x", 499): 499.0, ("x", 500): 500.0}
