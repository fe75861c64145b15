"""The corpus pipeline stage by stage, and as a whole on given, odd and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from prepkit.llm import simhash
from tests.conftest import data_root


def prose(rng, words):
    """Sentences made up for the test."""
    return " ".join(rng.choice(["the", "river", "ran", "under", "a", "quiet", "bridge", "while", "old", "boats", "slept", "and", "children", "sang"])
                    + rng.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture
def tables(spark, documents, tmp_path):
    """Folder with small documents, labels and benchmark tables, and the documents."""
    rng = random.Random(11)
    junk = ["$$$ CLICK!!! http http 99999 ### " * 30 + str(i) for i in range(60)]
    good = [prose(rng, 120) for _ in range(60)]
    item = "How many boats slept under the quiet bridge while the children sang about the old river?"
    passage = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(i, text) for i, text in enumerate(junk + good)]
    rows += [(200, f"{good[0]} "), (60, good[1]), (201, f"{good[2]} {item} {good[3]}"), (202, f"{good[4]}\n{passage}\n{good[5]}"), (203, f"{good[6]}\n{passage}\n{good[7]}"), (204, None), (205, ""), (206, good[8]), (206, good[8])]
    docs = documents(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i >= 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), dict(rows), item, passage


def test_every_stage_takes_effect(spark, tables):
    folder, texts, item, passage = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept[name] = docs.collect()
        assert name == "BPE encoding" or docs.columns == before.columns
    quality, lines, copies, clean, tokens = kept.values()
    assert not {r.doc_id for r in quality} & set(range(60)) - {60} and {r.doc_id for r in quality} >= set(range(61, 120)) | {200, 201, 202, 203, 206}
    cut = {r.doc_id: r for r in lines}
    assert len(lines) == len(quality) and passage in cut[202].text and passage not in cut[203].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines)
    groups = simhash.near_duplicate_groups(spark.createDataFrame([(i, r.text) for i, r in enumerate(copies)], "doc_id bigint, text string"))
    assert max(Counter(r.component_id for r in groups.collect()).values()) == 1
    # Whole copies lost all their lines in the stage before; one of those empty documents is left.
    ids = Counter(r.doc_id for r in copies)
    assert ids[60] == 2 and not {200, 206} & set(ids) and [r.doc_id for r in copies if not r.text] == [61]
    assert {r.doc_id for r in copies} - {r.doc_id for r in clean} == {201}
    assert {(r.doc_id, r.decoded) for r in tokens} == {(r.doc_id, r.text or "") for r in clean}


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_no_near_copy_of_a_kept_document_stays(spark, size):
    rows = corpus_pipeline.run(spark, f"{data_root()}/{size}").select("doc_id", F.col("decoded").alias("text"))
    groups = simhash.near_duplicate_groups(rows)
    assert rows.count() > 50 and groups.groupBy("component_id").count().filter("count > 1").isEmpty()


def test_empty_tables(spark, tables, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").filter("false").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0

