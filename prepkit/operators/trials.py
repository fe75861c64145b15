"""Tuning reports: one final report per trial, and the best trial of each study.

Both are single grouped aggregates.  The final report is the maximum of a
struct ordered by (step, reported_at, report_id), so duplicates and late
arrivals need no sort and no window, and partial aggregation bounds the work
of a trial with many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAMS = ("learning_rate", "num_hidden_layers", "hidden_size", "attention_dropout")


def final_reports(reports: DataFrame) -> DataFrame:
    """study_id, trial_id, the final step and objective, its params, distinct reports, failed flag."""
    last = F.max(F.struct("step", "reported_at", "report_id", "objective", "params", "goal")).alias("last")
    agg = reports.groupBy("study_id", "trial_id").agg(last, F.countDistinct("report_id").alias("reports"))
    obj = F.col("last.objective")
    return agg.select(
        "study_id", "trial_id", F.col("last.step").alias("step"), obj.alias("objective"),
        *[F.col(f"last.params.{p}").alias(p) for p in PARAMS],
        F.col("reports").cast("bigint"), (obj.isNull() | F.isnan(obj)).alias("failed"),
        F.col("last.goal").alias("goal"))


def best_trials(finals: DataFrame) -> DataFrame:
    """Per study: the best non-failed trial by the study's goal, the trial count and the failed count."""
    score = F.when(F.col("goal") == "MAXIMIZE", F.col("objective")).otherwise(-F.col("objective"))
    trial_number = F.coalesce(F.col("trial_id").try_cast("decimal(38,0)"), F.lit(None))
    candidate = F.when(~F.col("failed"), F.struct(
        score.alias("score"), (-trial_number).alias("tiebreak"), F.col("trial_id"), F.col("step"),
        F.col("objective"), *[F.col(p) for p in PARAMS]))
    agg = finals.groupBy("study_id").agg(
        F.max(candidate).alias("best"), F.count(F.lit(1)).alias("trials"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failed"))
    return agg.select("study_id", F.col("best.trial_id").alias("trial_id"), F.col("best.step").alias("step"),
                      F.col("best.objective").alias("objective"), *[F.col(f"best.{p}").alias(p) for p in PARAMS],
                      F.col("trials").cast("bigint"), F.col("failed").cast("bigint"))
