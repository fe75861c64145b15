"""From raw documents to token ids: quality, repeated lines, near copies, benchmark items, encoding.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame``; all but the last
return the columns of ``docs``.  ``run`` stores what each stage keeps before the next
one reads it, so a lost executor never replays more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import bpe, decontamination, line_dedup, quality, simhash
from prepkit.llm.jobs import byte_vocabulary
from prepkit.llm.storage import stored
from prepkit.session import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores below one half.

    Null and empty texts are scored like any other; repeated rows share their fate.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    # Statistics of all documents cost less than a join that would shuffle their texts.
    model = quality.fit(stored(quality.text_statistics(docs), "text-statistics"), labels)
    return docs.filter(quality.score_of(F.col("text"), model) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of lines that occurred before; every document stays, with its length brought up to date.

    Null texts keep a null length, and rows that repeat both id and text are cut alike.
    """
    return line_dedup.without_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null and empty texts are copies of each other; of repeated rows one stays.
    """
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return decontamination.without_items(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; a null text has no tokens."""
    return bpe.round_trip(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
