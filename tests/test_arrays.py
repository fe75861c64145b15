"""Array math: known answers, IEEE edge cases, and agreement with expected-result SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prepkit.operators import arrays as ar
from prepkit.plans import arrays as q
from prepkit.plans import arrays_sql as sql
from tests.oracle import assert_same, duck

INF = float("inf")


def test_softmax_known_answer_and_shift(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.1],), ([1002.0, 1001.0, 1000.1],)], "x array<double>")
    got = [r[0] for r in df.select(ar.softmax(F.col("x"))).collect()]
    for probs in got:
        assert probs == pytest.approx([0.659001, 0.242433, 0.098566], abs=1e-6)


def test_softmax_edge_cases(spark):
    rows = [([1.0, float("nan")],), ([INF, 1.0, INF],), ([-INF, -INF],), ([],), (None,), ([-INF, 0.0],)]
    df = spark.createDataFrame(rows, "x array<double>")
    got = [r[0] for r in df.select(ar.softmax(F.col("x"))).collect()]
    assert all(math.isnan(v) for v in got[0])
    assert got[1] == [0.5, 0.0, 0.5]
    assert all(math.isnan(v) for v in got[2])
    assert got[3] == [] and got[4] is None
    assert got[5] == [0.0, 1.0]


def test_root_gram_known_answer(spark):
    rows = [(0, 1, [5.0, 3.0, 7.1], [2, 0, 5]), (0, 2, [2.3, 4.1, 4.8], [2, 8, 7])]
    df = spark.createDataFrame(rows, "group_id long, row_id long, logits array<double>, divisors array<int>")
    quot = df.withColumn("quotient", ar.divide_arrays(F.col("logits"), F.col("divisors")))
    assert sum(1 for v in quot.first()["quotient"] if math.isinf(v)) == 1
    got = {(r["row_i"], r["row_j"]): r["value"] for r in ar.root_gram(quot, block_rows=1).collect()}
    assert got[(1, 1)] == INF and got[(1, 2)] == INF and got[(2, 1)] == INF
    assert got[(2, 2)] == pytest.approx(1.433653, abs=1e-6)
    audit = ar.audit_nonfinite(quot).collect()
    assert [(r["row_id"], r["pos"], r["kind"]) for r in audit] == [(1, 1, "+inf")]


def test_blocked_gram_equals_unblocked(spark, sf001):
    quot = q.quotients(spark, sf001)
    small = sorted(ar.root_gram(quot, block_rows=7).collect())
    big = sorted(ar.root_gram(quot, block_rows=10_000).collect())
    assert len(small) == len(big) and all(
        a[:3] == b[:3] and (a[3] == b[3] or (math.isnan(a[3]) and math.isnan(b[3]))) for a, b in zip(small, big))


CASES = [
    (q.array_divide, sql.QUOTIENTS_SQL),
    (q.audit_nonfinite, sql.NONFINITE_QUOTIENTS_SQL),
    (q.root_gram_matrix, sql.ROOT_GRAM_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql, digits=9) > 0


def test_softmax_sums_to_one(spark, sf001):
    rows = q.softmax(spark, sf001).collect()
    finite = [r["probs"] for r in rows if r["probs"] and not any(math.isnan(v) for v in r["probs"])]
    assert finite and all(abs(sum(p) - 1.0) < 1e-9 for p in finite)
