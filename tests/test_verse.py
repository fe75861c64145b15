"""Verse corpus jobs: known answers, expected-result SQL and the write/read round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prepkit.operators import verse as vs
from prepkit.plans import verse as q
from prepkit.plans import verse_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.select_corpus, sql.SELECTED_BOOKS_SQL),
    (q.strip_boilerplate, sql.BOOK_BODIES_SQL),
    (q.split_lines, sql.BOOK_LINES_SQL),
    (q.filter_verse_lines, sql.VERSE_LINES_SQL),
    (q.normalize_lines, sql.CLEANED_LINES_SQL),
    (q.adjacent_line_pairs, sql.LINE_PAIRS_SQL),
    (q.shard_split, sql.PAIR_SHARDS_SQL),
    (q.line_pair_dataset, sql.SHARDED_PAIRS_SQL),
    (q.write_parallel_corpus, sql.PARALLEL_CORPUS_SQL),
    (q.kept_line_ranges, sql.KEPT_LINE_RANGES_SQL),
    (q.every_nth_line, sql.ODD_PROMPT_LINES_SQL),
    (q.normalize_prompts, sql.NORMALIZED_PROMPTS_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql) > 0


def test_pairs_known_answer(spark):
    lines = ["TITLE", "The river runs,", "Under the hill.", "Printed 1850", "Night comes", "And it's still"]
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(lines)], "book_id long, line_no int, line string")
    pairs = vs.adjacent_pairs(vs.cleaned_lines(df)).orderBy("line_no").collect()
    assert [(r["inputs"], r["targets"]) for r in pairs] == [
        ("the river runs", "under the hill"), ("night comes", "and it's still")]


def test_verse_filter_edges(spark):
    df = spark.createDataFrame([("a" * 49,), ("a" * 50,), ("ß",), ("PRINTED",), ("",)], "line string")
    assert [r[0] for r in df.select(vs.is_verse(F.col("line"))).collect()] == [True, False, True, False, False]


def test_normalization_examples(spark):
    df = spark.createDataFrame([("Stop,go!",), ("O’er the hill",)], "line string")
    got = [tuple(r) for r in df.select(vs.normalize_verse(F.col("line")), vs.normalize_prompt(F.col("line"))).collect()]
    assert got == [("stop go ", "stopgo"), ("o er the hill", "oer the hill")]


def test_boilerplate_markers(spark):
    # Invented book texts for the test.
    texts = ["Header\n=== START OF VERSE TEXT ===\n\n body line \n=== END OF VERSE TEXT ===\nfooter",
             "no markers here \n", "Header\r\n=== START OF VERSE TEXT ===\r\nA\r\nB\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(vs.strip_boilerplate(F.col("text"))).collect()] == [
        "body line", "no markers here", "A\r\nB"]
