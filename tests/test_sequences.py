"""Next-line model, beam search and subword vocabulary: brute-force counts, greedy equivalence, laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from prepkit.operators import ngram
from prepkit.operators import subword as sw
from prepkit.plans import sequences as q


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    return q.train_pairs(spark, sf001).cache()


def test_bigram_table_matches_brute_force(spark, sf001, pairs):
    want = Counter()
    for r in pairs.collect():
        seq = ["<s>", *r["inputs"].split(), "<sep>", *r["targets"].split(), "</s>"]
        want.update(zip(seq, seq[1:]))
    got = {(r["context"], r["token"]): (r["n"], r["prob"]) for r in q.fit_next_line_model(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    totals = Counter()
    for (c, _), (_, p) in got.items():
        totals[c] += p
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def _greedy(table, prompt, max_len):
    best = {}
    for (c, t), p in table.items():
        cur = best.get(c)
        if cur is None or p > cur[1] or (p == cur[1] and t < cur[0]):
            best[c] = (t, p)
    out, last = [], "<sep>"
    link = ngram.LINK + prompt.split()[-1] if prompt.split() else None
    if link in best:
        last = link
    for _ in range(max_len):
        if last not in best:
            break
        t = best[last][0]
        if t == "</s>":
            break
        out.append(t)
        last = t
    return " ".join(out)


def test_width_one_is_greedy(spark, pairs):
    # Invented prompts for the test, including an empty one.
    prompts = spark.createDataFrame([(1, "the river runs"), (2, ""), (3, "and it's still")],
                                    "prompt_id long, prompt string")
    table_df = ngram.bigram_table(pairs)
    linked = ngram.linked_table(pairs)
    # The end of an input line ends a line as well.
    table = Counter()
    for r in table_df.unionByName(linked).collect():
        table[r["context"], "</s>" if r["token"] == "<sep>" else r["token"]] += r["prob"]
    got = {r["prompt_id"]: r["completion"]
           for r in ngram.beam_search(prompts, table_df, width=1, max_len=12, linked=linked).collect()}
    for pid, text in [(1, "the river runs"), (2, ""), (3, "and it's still")]:
        assert got[pid] == _greedy(table, text, 12)


def test_subword_laws(spark, pairs):
    words = sw.marked_words(pairs.select(F.col("inputs").alias("t")).unionByName(
        pairs.select(F.col("targets").alias("t"))), "t")
    corpus = [r["word"] for r in words.collect()]
    tokens = sw.fit_vocabulary(words, target=400)
    assert tokens[:2] == ["<pad>", "<EOS>"] and len(set(tokens)) == len(tokens)
    assert 380 <= len(tokens) <= 400
    chars = {c for w in corpus for c in w}
    assert chars <= set(tokens) and "_" in tokens
    joined = "\n".join(corpus)
    assert all(t in joined for t in tokens[2:])
    enc = sw.encode_texts(pairs, ["book_id", "line_no"], ["inputs", "targets"], tokens)
    back = pairs.join(enc, ["book_id", "line_no"]).collect()
    assert back
    for r in back:
        assert sw.decode(r["inputs_ids"], tokens) == r["inputs"]
        assert sw.decode(r["targets_ids"], tokens) == r["targets"]
        assert r["inputs_ids"][-1] == 1 and all(0 <= i < len(tokens) for i in r["inputs_ids"])


def test_tuning_picks_best_objective(spark, sf001):
    rows = q.tune_hyperparameters(spark, sf001, trials=4).collect()
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["objective"] == max(r["objective"] for r in rows)
    for r in rows:
        assert 1e-3 <= r["smoothing"] <= 1.0 and 0 <= r["unigram_weight"] <= 0.5
        assert r["min_count"] in (1, 2, 3) and r["order"] in (1, 2)


def test_beams_that_go_in_circles_still_end(spark):
    # Lines made up for the test: after "a" comes "b" and after "b" comes "a", nearly always.
    pairs = spark.createDataFrame([("x", " ".join(["a b"] * 30)), ("x", "a b c"), ("y", "only here")], "inputs string, targets string")
    prompts = spark.createDataFrame([(1, "x"), (2, "y"), (3, "unknown")], "prompt_id long, prompt string")
    table, linked = ngram.bigram_table(pairs), ngram.linked_table(pairs)
    got = {r.prompt_id: r.completion.split() for r in ngram.beam_search(prompts, table, width=1, max_len=5, linked=linked).collect()}
    assert got == {1: ["a", "b"] * 3, 2: ["only", "here"], 3: ["a", "b"] * 3}
    ends = {r.context: (r.ending, r.logp) for r in ngram.best_endings(ngram.line_ends(table)).collect()}
    assert ends["a"][0] == ["b", "</s>"] and ends["only"][0] == ["here", "</s>"] and set(ends) == {"<s>", "<sep>", "x", "y", "a", "b", "c", "only", "here"}


def test_every_completion_is_a_finished_line(spark, sf001, pairs):
    follows = {(r["context"], r["token"]) for r in ngram.line_ends(ngram.bigram_table(pairs)).collect()}
    rows = q.complete_lines(spark, sf001).collect()
    assert rows and all((r.completion.split()[-1], "</s>") in follows and "<sep>" not in r.completion for r in rows)


def test_characters_that_the_vocabulary_lacks(spark):
    rows = spark.createDataFrame([(1, "abé ñb"), (2, ""), (3, None)], "id int, t string")
    tokens = ["<pad>", "<EOS>", "_", "a", "b", "ab"]
    got = {r.id: r.t_ids for r in sw.encode_texts(rows, ["id"], ["t"], tokens).collect()}
    assert got[1] == [5, 6 + ord("é"), 2, 6 + ord("ñ"), 4, 2, 1] and got[2] == got[3] == [1]
    assert sw.decode(got[1], tokens) == "abé ñb"


def odd_pairs(spark):
    # Lines made up for the test: missing and empty texts, a repeated pair, ties, a last word that nothing but a mark follows.
    rows = [(None, "a b"), ("a", None), ("", ""), ("a  b ", "b a"), ("a  b ", "b a"), ("a z", "c")]
    return spark.createDataFrame([(1, i, *r) for i, r in enumerate(rows)], "book_id bigint, line_no int, inputs string, targets string")


def test_odd_lines_are_scored_like_any_other(spark):
    pairs = odd_pairs(spark)
    held = pairs.select("book_id", "line_no", "inputs", "targets").union(spark.createDataFrame([(2, 0, "x", "z <sep> unseen b")], pairs.schema))
    got = {(r.book_id, r.line_no): r for r in ngram.score_targets(held, ngram.bigram_table(pairs)).collect()}
    assert len(got) == 7
    assert got[1, 1][2:] == got[1, 2][2:] == (["</s>"], ["</s>"], [1], [2 / 6])
    assert got[1, 0][2:] == (["a", "b", "</s>"], ["</s>", "b", "a"], [3, 1, 2], [1 / 6, 3 / 7, 1 / 5])
    assert got[2, 0][2:] == (["z", "<sep>", "unseen", "b", "</s>"], ["</s>", None, "</s>", None, "a"], [None, None, None, None, 2], [0, 0, 0, 0, 1 / 5])


def test_ranking_counts_word_pairs_once(spark, monkeypatch):
    ranked, with_position = [], ngram.with_position
    monkeypatch.setattr(ngram, "with_position", lambda table, *order: ranked.append(table) or with_position(table, *order))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are used twice
    try:
        ngram.ranked_tokens(ngram.bigram_table(odd_pairs(spark)))
        plan = ranked[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan


def test_a_line_is_split_once_for_all_its_word_pairs(spark):
    plan = ngram.bigram_table(odd_pairs(spark))._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate explode" in line]
    assert generators and not any("split(" in line for line in generators)
