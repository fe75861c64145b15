"""Corpus jobs: each applies one operator to its whole table.

A job is a function ``(spark, data_dir, **parameters) -> DataFrame``, where
``data_dir`` holds one Parquet file per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import (bpe, decontamination, hard_negatives, language, licences, line_dedup, neighbours, pieces, quality, secrets,
                         sharding, simhash, vector_codes)
from prepkit.llm.storage import stored
from prepkit.session import table


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def _remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``parts``: splits documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled two thirds; the rest is held out."""
    held_out = F.coalesce(_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    labels = table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").cast("double").alias("label"))
    stats = stored(quality.text_statistics(table(spark, data_dir, "documents")), "text-statistics")
    scores = quality.score_statistics(stats, quality.fit(stats, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    ``tokenizer_dir`` holds the vocabulary files and defaults to TOKENIZER_DIR.
    """
    return bpe.round_trip(table(spark, data_dir, "documents"), byte_vocabulary(tokenizer_dir), with_ids=False, digests=True)


def byte_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Content of the byte-level vocabulary file that corpus jobs encode with."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans as text."""
    docs = table(spark, data_dir, "documents")
    found = secrets.scan(docs, secrets.fit(docs))
    joined = {name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for name in ("known", "spans")}
    counts = [F.expr(f"CAST(size(filter(known, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined["known"], 256).alias("base_sha256"), joined["spans"].alias("spans"))


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language.detect(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, up to 8 edits in 100 characters."""
    return decontamination.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by Euclidean distance."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that occurred before in the corpus."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard 0 to 15 and slot of every document; shards hold equally many rows, give or take one."""
    dealt = sharding.assign_shards(table(spark, data_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that make up a whole document, paragraph or line."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector and its five best positives, the ten best rows of other labels at 30 to 90 percent of their score.

    Every seventh row takes the next of the ten labels first, so that labels don't follow the vectors alone.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def tokenize_into_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``tokenize_documents``, with the SentencePiece vocabulary."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return pieces.round_trip(table(spark, data_dir, "documents"), f.read(), with_ids=False, digests=True)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector in 8 parts of 16 entries, the error of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
