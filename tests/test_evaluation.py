"""Decoder metrics against brute-force Python definitions, and tuning reports against SQL."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prepkit.operators.evaluation import LCS_LENGTH
from prepkit.plans import evaluation as q
from prepkit.plans import evaluation_sql as sql
from tests.oracle import assert_same, duck


def _toks(s):
    return (s or "").split()


def _grams(t, n):
    return [" ".join(t[i:i + n]) for i in range(len(t) - n + 1)]


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j in range(1, len(b) + 1):
            cur.append(prev[j - 1] + 1 if x == b[j - 1] else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _f(m, c, r):
    if m == 0 or c == 0 or r == 0:
        return 0.0
    p, rr = m / c, m / r
    return 2 * p * rr / (p + rr)


def brute_force(rows):
    by = defaultdict(list)
    for r in rows:
        by[r["model_name"]].append(r)
    out = {}
    for model, rs in by.items():
        m = [0] * 5
        g = [0] * 5
        c = r_len = 0
        r2 = rl = 0.0
        for r in rs:
            ct, tt = _toks(r["decoded_line"]), _toks(r["target_line"])
            c += len(ct)
            r_len += len(tt)
            for n in range(1, 5):
                cg, tg = Counter(_grams(ct, n)), Counter(_grams(tt, n))
                m[n] += sum(min(v, tg[k]) for k, v in cg.items())
                g[n] += max(len(ct) - n + 1, 0)
            cb, tb = Counter(_grams(ct, 2)), Counter(_grams(tt, 2))
            r2 += _f(sum(min(v, tb[k]) for k, v in cb.items()), max(len(ct) - 1, 0), max(len(tt) - 1, 0))
            rl += _f(_lcs(ct, tt), len(ct), len(tt))
        p = [m[n] / g[n] if g[n] else 0.0 for n in range(1, 5)]
        bp = 1.0 if c > r_len else (math.exp(1 - r_len / c) if c else 0.0)
        bleu = 0.0 if (c == 0 or min(p) == 0) else bp * math.exp(sum(math.log(x) for x in p) / 4)
        out[model] = {"p": p, "bp": bp, "bleu": bleu, "rouge_2": r2 / len(rs), "rouge_l": rl / len(rs),
                      "rows": len(rs)}
    return out


@pytest.fixture(scope="module")
def expected(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/decoded_lines.parquet").collect()
    return brute_force(rows)


def test_bleu_matches_brute_force(spark, sf001, expected):
    got = {r["model_name"]: r for r in q.corpus_bleu(spark, sf001).collect()}
    assert set(got) == set(expected)
    for model, want in expected.items():
        r = got[model]
        assert [r["p1"], r["p2"], r["p3"], r["p4"]] == pytest.approx(want["p"], abs=1e-12)
        assert r["bp"] == pytest.approx(want["bp"], abs=1e-12)
        assert r["bleu"] == pytest.approx(want["bleu"], abs=1e-12)


def test_rouge_matches_brute_force(spark, sf001, expected):
    for r in q.corpus_rouge(spark, sf001).collect():
        want = expected[r["model_name"]]
        assert r["rows"] == want["rows"]
        assert r["rouge_2"] == pytest.approx(want["rouge_2"], abs=1e-12)
        assert r["rouge_l"] == pytest.approx(want["rouge_l"], abs=1e-12)


def test_bleu_and_rouge_small_cases(spark):
    # Invented decoder outputs for the test.
    rows = [("m", "the cat sat on the mat", "the cat sat on the mat", [1], [1], [1], [-0.5]),
            ("m", None, "a b", [1, 2], [1], [1, 9], [-1.0, -2.0]),
            ("z", "x y", "", [], [], [], [])]
    df = spark.createDataFrame(rows, "model_name string, decoded_line string, target_line string, "
                                     "target_ids array<int>, predicted_ids array<int>, target_rank array<int>, "
                                     "target_logprob array<double>")
    from prepkit.operators import evaluation as ev
    got = {r["model_name"]: r for r in ev.per_model(ev.row_statistics(df)).collect()}
    want = brute_force([r.asDict() for r in df.collect()])
    assert got["m"]["bleu"] == pytest.approx(want["m"]["bleu"])
    assert got["m"]["rouge_l"] == pytest.approx(0.5)
    assert got["m"]["accuracy"] == pytest.approx(2 / 3) and got["m"]["accuracy_top5"] == pytest.approx(2 / 3)
    assert got["m"]["accuracy_per_sequence"] == pytest.approx(0.5)
    assert got["z"]["accuracy"] is None and got["z"]["rows"] == 1


CASES = [
    (q.sequence_accuracy, sql.SEQUENCE_ACCURACY_SQL),
    (q.trial_final_reports, sql.TRIAL_FINAL_REPORTS_SQL),
    (q.best_trial_per_study, sql.BEST_TRIALS_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql, digits=9) > 0


def test_report_joins_all_metrics(spark, sf001, expected):
    report = {r["model_name"]: r for r in q.evaluate_next_line_models(spark, sf001).collect()}
    for model, want in expected.items():
        assert report[model]["bleu"] == pytest.approx(want["bleu"], abs=1e-12)
        assert report[model]["rouge_l"] == pytest.approx(want["rouge_l"], abs=1e-12)


def test_common_length_of_long_lines(spark):
    rng = random.Random(1)
    rows = [(rng.choices("abcd", k=rng.choice([0, 1, 7, 90])), rng.choices("abcde", k=rng.randint(0, 90))) for _ in range(60)]
    long = [str(i) for i in range(5000)]
    table = spark.createDataFrame([*rows, (long, long[1000:] + long[:1000])], "c array<string>, t array<string>")
    started = time.monotonic()
    assert [r[0] for r in table.select(F.expr(LCS_LENGTH)).collect()] == [*(_lcs(*row) for row in rows), 4000]
    assert time.monotonic() - started < 60
