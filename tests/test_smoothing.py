"""The smoothed line model against its formulas in plain Python, and its laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prepkit.operators import ngram
from prepkit.operators.smoothing import SmoothedModel
from prepkit.plans import sequences, verse

D = 0.75


def tokens(pair):
    return ["<s>", *pair["inputs"].split(), "<sep>", *pair["targets"].split(), "</s>"]


class Plain:
    def __init__(self, pairs):
        self.c, two = Counter(), set()
        for pair in pairs:
            t = tokens(pair)
            self.c.update(zip(t, t[1:], t[2:]))
            two |= set(zip(t, t[1:]))
        self.a2, self.a1 = Counter(g[1:] for g in self.c), Counter(g[1] for g in two)
        self.after3, self.after2 = defaultdict(list), defaultdict(list)
        for g, n in self.c.items():
            self.after3[g[:2]].append(n)
        for g, n in self.a2.items():
            self.after2[g[0]].append(n)

    def p(self, u, v, w):
        kinds = len(self.a1)
        p = (max(self.a1[w] - D, 0) + D * kinds / (kinds + 1)) / sum(self.a1.values())
        for count, after in ((self.a2[v, w], self.after2.get(v)), (self.c[u, v, w], self.after3.get((u, v)))):
            if after:
                p = (max(count - D, 0) + D * len(after) * p) / sum(after)
        return p


def test_scores_of_held_out_pairs(spark, sf0001, tmp_path):
    rows = verse.line_pair_rows(spark, sf0001).collect()
    plain = Plain([r for r in rows if r.split == "train"])
    got = {(r.book_id, r.line_no): r for r in sequences.smoothed_line_model(spark, sf0001, output=str(tmp_path / "m")).collect()}
    held = [r for r in rows if r.split == "eval"]
    assert set(got) == {(r.book_id, r.line_no) for r in held} and held
    total = positions = 0
    for r in held:
        t = tokens(r)
        start = t.index("<sep>") + 1
        expected = sum(math.log(plain.p(*t[i - 2:i + 1])) for i in range(start, len(t)))
        one = got[r.book_id, r.line_no]
        assert one.positions == len(t) - start and one.log_prob == pytest.approx(expected, rel=1e-9)
        total, positions = total + expected, positions + one.positions
    report = spark.read.parquet(str(tmp_path / "m" / "report")).first()
    assert report.positions == positions and report.mean_log_prob == pytest.approx(total / positions)


def test_probabilities_sum_to_one(spark, tmp_path):
    # Lines made up for the test.
    pairs = spark.createDataFrame([("a b", "b a a"), ("b", "c"), ("a b", "b a a"), ("c c", "a")], "inputs string, targets string")
    SmoothedModel.fit(pairs, str(tmp_path / "m"))
    model = SmoothedModel.load(spark, str(tmp_path / "m"))
    words = model.tokens.select("token").unionByName(spark.createDataFrame([("never seen",)], "token string"))
    contexts = spark.createDataFrame([("a", "b"), ("b", "<sep>"), ("x", "a"), ("x", "y")], "before string, context string")
    sums = model.log_probabilities(contexts.join(words)).groupBy("before", "context").agg(F.sum(F.exp("log_prob")).alias("p")).collect()
    assert len(sums) == 4 and all(r.p == pytest.approx(1) for r in sums)


def test_odd_lines_are_counted_like_any_other(spark, tmp_path):
    # Lines made up for the test: missing and empty texts, a repeated pair, and tokens that look like marks.
    rows = [(None, "a b"), ("a", None), ("", ""), ("a  b ", "c"), ("a  b ", "c"), ("<s> a", "<sep> </s>")]
    pairs = spark.createDataFrame([(1, i, *r) for i, r in enumerate(rows)], "book_id bigint, line_no int, inputs string, targets string")
    plain = Plain([{"inputs": i or "", "targets": t or ""} for i, t in rows])
    model = SmoothedModel.fit(pairs, str(tmp_path / "m"))
    assert {(r.before, r.context, r.token): r.n for r in model.trigrams.collect()} == plain.c
    assert {r.token: r.n for r in model.tokens.collect()} == plain.a1
    assert {r.line_no: r.positions for r in model.score(pairs).collect()} == {0: 3, 1: 1, 2: 1, 3: 2, 4: 2, 5: 3}


def test_a_line_is_split_once_for_all_its_tokens(spark, tmp_path):
    pairs = spark.createDataFrame([(1, 1, "a b", "c")], "book_id bigint, line_no int, inputs string, targets string")
    plan = SmoothedModel.fit(pairs, str(tmp_path / "m")).score(pairs)._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate explode" in line]
    assert len(generators) == 2 and not any("split(" in line for line in generators)


def test_likelier_than_the_bigram_model(spark, sf0001):
    pairs = verse.line_pair_rows(spark, sf0001)
    trial = {"smoothing": 0.1, "unigram_weight": 0.2, "min_count": 1, "order": 2}
    grams = pairs.select("split", F.explode(ngram.adjacent(ngram.pair_sequence(F.col("inputs"), F.col("targets")))).alias("g")).groupBy("split", "g.context", "g.token").agg(F.count("*").alias("n"))
    bigram = sequences.held_out_log_likelihood(grams.filter("split = 'train'").drop("split"), grams.filter("split = 'eval'").drop("split"), trial)
    scores = sequences.smoothed_line_model(spark, sf0001).agg(F.sum("log_prob") / F.sum("positions")).first()[0]
    assert scores > bigram
