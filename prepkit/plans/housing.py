"""Housing jobs: profile blocks, split them, derive ratios and buckets, fit and evaluate a linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepkit.functions.columns import ratio
from prepkit.functions.hashing import tuple_fraction
from prepkit.operators import stats
from prepkit.operators.features import HOUSING_LAT_BOUNDARIES, bucket
from prepkit.operators.linear import LinearDesign, fit_least_squares
from prepkit.session import job_dir, table

NUMERIC_COLUMNS = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
                   "population", "households", "median_income", "median_house_value"]
# House values are modelled in hundreds of thousands of dollars.
LABEL_SCALE = 100_000.0


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "housing_blocks")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max of each numeric column."""
    return stats.profile(blocks(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def approx_describe_columns(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The same profile with sketch quartiles (rank error about 1 / accuracy), one pass."""
    return stats.profile(blocks(spark, data_dir), NUMERIC_COLUMNS, exact=False, accuracy=accuracy)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n blocks with the smallest block_id, in order, with position 1..n."""
    top = blocks(spark, data_dir).orderBy("block_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("block_id")).cast("int").alias("position"),
                      "block_id", "latitude", "median_income", "median_house_value")


def split_column(seed: int = 1, p: float = 0.8) -> F.Column:
    """train when the salted hash fraction of (seed, block_id) is below p, else eval."""
    return F.when(tuple_fraction(f"random_split:{seed}", F.col("block_id")) < F.lit(p), F.lit("train")) \
        .otherwise(F.lit("eval"))


def random_split(spark: SparkSession, data_dir: str, seed: int = 1, p: float = 0.8) -> DataFrame:
    """Seeded, repeatable per-block 80/20 split, a function of (seed, block_id) alone."""
    return blocks(spark, data_dir).select("block_id", split_column(seed, p).alias("split"))


def ratio_columns() -> list[F.Column]:
    return [ratio(F.col("total_rooms"), F.col("households")).alias("rooms_per_household"),
            ratio(F.col("population"), F.col("total_rooms")).alias("persons_per_room")]


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms per household and persons per room, NULL for a zero or NULL divisor."""
    return blocks(spark, data_dir).select("block_id", *ratio_columns())


def feature_rows(df: DataFrame) -> DataFrame:
    return df.select("block_id", "housing_median_age", "latitude", "median_income", *ratio_columns(),
                     (F.col("median_house_value") / F.lit(LABEL_SCALE)).alias("label"))


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features, the label in hundreds of thousands, and the unused key."""
    return feature_rows(blocks(spark, data_dir))


def latitude_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude bucket on whole-degree boundaries 32..41 (0 to 10)."""
    return blocks(spark, data_dir).select(
        "block_id", "latitude", bucket(F.col("latitude"), HOUSING_LAT_BOUNDARIES).alias("bucket"))


DESIGN = LinearDesign(["housing_median_age", "median_income", "rooms_per_household", "persons_per_room"],
                      {"lat_bucket": list(range(len(HOUSING_LAT_BOUNDARIES) + 1))})


def modelling_rows(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Feature rows with split and latitude bucket, rows with any NULL feature dropped."""
    rows = blocks(spark, data_dir).select(
        "block_id", "housing_median_age", "latitude", "median_income", *ratio_columns(),
        (F.col("median_house_value") / F.lit(LABEL_SCALE)).alias("label"),
        split_column(seed).alias("split"),
        bucket(F.col("latitude"), HOUSING_LAT_BOUNDARIES).alias("lat_bucket"))
    return rows.filter(DESIGN.complete() & F.col("label").isNotNull())


def _fit(spark: SparkSession, data_dir: str):
    rows = modelling_rows(spark, data_dir)
    model = fit_least_squares(rows.filter(F.col("split") == "train"), DESIGN, "label")
    model.save(spark, job_dir(spark, "housing_linear_model"))
    return rows, model


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit on complete train blocks; predictions of complete eval blocks."""
    rows, model = _fit(spark, data_dir)
    return model.transform(rows.filter(F.col("split") == "eval")).select("block_id", "label", "prediction")


def housing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, split, add ratios and buckets, fit, and report n and RMSE per split."""
    describe_columns(spark, data_dir).write.parquet(job_dir(spark, "housing_profile"))
    rows, model = _fit(spark, data_dir)
    scored = model.transform(rows)
    e = F.col("prediction") - F.col("label")
    return (scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"))
            .select("split", "n", "rmse"))
