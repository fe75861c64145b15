"""Evaluation of next-line decoders and of tuning studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators import evaluation as ev
from prepkit.operators import trials as tr
from prepkit.session import job_dir, table


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.row_statistics(table(spark, data_dir, "decoded_lines"))


def sequence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: token, top-5 and whole-sequence accuracy and negative log perplexity."""
    return ev.per_model(_stats(spark, data_dir)).select(
        "model_name", "rows", "positions", "accuracy", "accuracy_top5", "accuracy_per_sequence",
        "neg_log_perplexity")


def corpus_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: clipped 1- to 4-gram precisions, brevity penalty and corpus BLEU."""
    return ev.per_model(_stats(spark, data_dir)).select("model_name", "p1", "p2", "p3", "p4", "bp", "bleu")


def corpus_rouge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: mean ROUGE-2 and ROUGE-L F-scores."""
    return ev.per_model(_stats(spark, data_dir)).select("model_name", "rows", "rouge_2", "rouge_l")


def evaluate_next_line_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One report row per model with every metric, from a single pass; written as a table."""
    report = ev.per_model(_stats(spark, data_dir)).select(
        "model_name", "rows", "accuracy", "accuracy_top5", "accuracy_per_sequence", "neg_log_perplexity",
        "bleu", "rouge_2", "rouge_l")
    path = output or job_dir(spark, "next_line_report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def trial_final_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final report per tuning trial, duplicates and late arrivals ignored."""
    return tr.final_reports(table(spark, data_dir, "trial_reports")).drop("goal")


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best non-failed trial of each study by its goal, with trial and failure counts."""
    return tr.best_trials(tr.final_reports(table(spark, data_dir, "trial_reports")))
