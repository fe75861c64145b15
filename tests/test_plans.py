"""Physical plans: pushed filters and pruned reads, shuffle counts, and no Python in JVM-only jobs."""

from __future__ import annotations

import re

import pytest
from prepkit.plans import arrays, code, evaluation, trips, verse


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_trip_export_is_one_scan_without_shuffle(spark, sf001):
    text = plan_text(trips.trip_dataset_rows(spark, sf001))
    assert "Exchange" not in text
    assert "GreaterThanOrEqual(fare_amount,2.5)" in text and "LessThan(pickup_longitude,-70.0)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "vendor_id" not in read and "total_amount" not in read


def test_prefix_ranking_has_one_shuffle_and_bounded_top_k(spark, sf001):
    text = plan_text(code.top_k(spark, sf001))
    exchanges = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1
    assert "TakeOrderedAndProject" in text and "HashAggregate" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "modified_at" not in read and "path" not in read


@pytest.mark.parametrize("query", [verse.adjacent_line_pairs, evaluation.corpus_bleu, evaluation.corpus_rouge,
                                   arrays.softmax, arrays.root_gram_matrix, trips.cross_features],
                         ids=["adjacent_line_pairs", "corpus_bleu", "corpus_rouge", "softmax", "root_gram_matrix",
                              "cross_features"])
def test_jvm_only_jobs_have_no_python_udf(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_aligned_text_is_read_back_without_windows(spark, sf001):
    assert "Window" not in plan_text(verse.write_parallel_corpus(spark, sf001))
