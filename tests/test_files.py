"""Numbered lines of text files: the same rows however the files are split, and aligned text read back."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from prepkit.plans import verse
from prepkit.sources.files import numbered_lines

# Words, white space and line ends made up for the test.
PIECES = ["a", "é", "word ", " ", "\t", "\r", "\n", "\n", "\n\n", "\u2028", "数"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "", "\n\n"])
def test_lines_of_files_in_many_splits(spark, small_splits, end):
    rng, folder = random.Random(1), tempfile.mkdtemp(prefix="lines-")
    texts = {f"f {i}+.txt": "".join(rng.choices(PIECES, k=size)) + end for i, size in enumerate([0, 1, 900, 6000])}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    assert spark.read.text(folder).rdd.getNumPartitions() > 8
    got = {(r.name, r.line_no): r.line for r in numbered_lines(spark, folder).collect()}
    expected = {name: (text.removesuffix("\n") if text else None) for name, text in texts.items()}
    assert got == {(name, i): line for name, text in expected.items() if text is not None for i, line in enumerate(text.split("\n"), 1)}


def test_pairs_of_a_text_file(spark, small_splits):
    rng, folder = random.Random(2), tempfile.mkdtemp(prefix="pairs-")
    text = "".join(rng.choices(PIECES, k=5000))
    with open(f"{folder}/one.txt", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    lines = [line.strip(" \t\r\v\f") for line in text.split("\n")]
    expected = [(i + 1, a, b) for i, (a, b) in enumerate(zip(lines, lines[1:]), 1) if a and b]
    rows = verse.text_file_pairs(spark, f"{folder}/one.txt", output=f"{folder}/out")
    assert sorted(map(tuple, rows.collect())) == expected
    back = verse.read_parallel_text(spark, f"{folder}/out", shard=()).orderBy("k").collect()
    assert [(r.inputs, r.targets) for r in back] == [e[1:] for e in expected]


def test_a_shard_that_many_tasks_write_stays_aligned(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="aligned-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = spark.range(3000).select((F.col("id") % 2 * 7).alias("shard"), F.lit(1).alias("book_id"), F.hash("id").alias("line_no"),
                                         F.col("id").cast("string").alias("inputs"), F.repeat(F.col("id").cast("string"), 3).alias("targets"))
        verse.write_parallel_text(pairs, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.text(f"{folder}/inputs").filter("shard = 7").select("_metadata.file_name").distinct().count() > 1
    rows = verse.read_parallel_text(spark, folder).collect()
    order = {shard: [r.inputs for r in pairs.filter(F.col("shard") == shard).orderBy("line_no").collect()] for shard in (0, 7)}
    assert len(rows) == 3000 and all(r.targets == r.inputs * 3 and order[r.shard][r.k - 1] == r.inputs for r in rows)
