"""Score-vector jobs: softmax, element-wise division, non-finite audit and per-group root Gram matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import arrays as ar
from prepkit.session import table


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "logit_rows")


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of each row's logits, shifted by the maximum so large values do not overflow."""
    return _logits(spark, data_dir).select("row_id", ar.softmax(F.col("logits")).alias("probs"))


def quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _logits(spark, data_dir)
    return rows.withColumn("quotient", ar.divide_arrays(F.col("logits"), F.col("divisors")))


def array_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """logits / divisors element by element, IEEE results for zero divisors."""
    return quotients(spark, data_dir).select("row_id", "quotient")


def audit_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NaN or infinite quotient with its operands; the quotients themselves are unchanged."""
    return ar.audit_nonfinite(quotients(spark, data_dir))


def root_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """sqrt(q_i . q_j) for every ordered pair of quotient vectors of a group."""
    return ar.root_gram(quotients(spark, data_dir))
