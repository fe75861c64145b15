"""Fitted trip features: validate, fit on train only, transform, store, reload and replay.

The transform is fitted once on the training split (two small aggregates),
then applied as a projection to eval rows, stored examples, parsed requests
and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import DAY_NAMES
from prepkit.operators import features as feat
from prepkit.operators import stats
from prepkit.operators import trips
from prepkit.operators.transform import FittedTripTransform, fit_trip_transform
from prepkit.session import job_dir, table
from prepkit.sources import requests as rq

VALID_COLUMNS = ["trip_id", "fare_amount", "dayofweek", "hourofday", "pickuplon", "pickuplat",
                 "dropofflon", "dropofflat", "passengers"]
FEATURE_COLUMNS = ["split", "trip_id", "fare_amount", "dayofweek", "hourofday", "pickuplon", "pickuplat",
                   "dropofflon", "dropofflat", "passengers", "key", "latdiff", "londiff", "euclidean"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "taxi_trips")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely filtered, projected trips whose every value is present and in bounds."""
    return trips.validated_rows(_raw(spark, data_dir)).select(*VALID_COLUMNS)


def split_feature_rows(spark: SparkSession, data_dir: str, sample: int | None = None) -> DataFrame:
    """Validated rows with their train / eval label."""
    return trips.feature_split(trips.validated_rows(_raw(spark, data_dir)), sample)


def fit(spark: SparkSession, data_dir: str, sample: int | None = None) -> tuple[DataFrame, FittedTripTransform]:
    rows = split_feature_rows(spark, data_dir, sample)
    return rows, fit_trip_transform(rows.filter(F.col("split") == "train"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day names of the valid train rows, numbered from 0 by falling count, ties ascending."""
    rows = split_feature_rows(spark, data_dir)
    return feat.vocabulary_counts(rows.filter(F.col("split") == "train"), "dayofweek")


def fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of every scaled feature over the valid train rows, saved with the transform."""
    _, fitted = fit(spark, data_dir)
    path = job_dir(spark, "trip_transform")
    fitted.save(spark, path, feature_schema(spark, fitted))
    return fitted.ranges_frame(spark).select("feature", "min", "max", "n")


def feature_schema(spark: SparkSession, fitted: FittedTripTransform):
    probe = spark.createDataFrame([], "trip_id bigint, split string, fare_amount double, dayofweek string, "
                                      "hourofday int, pickuplon double, pickuplat double, dropofflon double, "
                                      "dropofflat double, passengers bigint, key string")
    return fitted.apply(probe, ("split", "trip_id")).schema


def transformed(rows: DataFrame, fitted: FittedTripTransform) -> DataFrame:
    return fitted.apply(rows, ("split", "trip_id")).select(*FEATURE_COLUMNS)


def trip_features(spark: SparkSession, data_dir: str, sample: int | None = None,
                  output: str | None = None) -> DataFrame:
    """Train and eval rows transformed with statistics fitted on train only.

    Writes the examples as gzip Parquet partitioned by split and saves the
    transform (raw schema, output schema, ranges, vocabulary) beside them.
    """
    rows, fitted = fit(spark, data_dir, sample)
    out = transformed(rows, fitted)
    base = output or job_dir(spark, "trip_features")
    fitted.save(spark, f"{base}/transform", out.schema)
    write_examples_to(out, f"{base}/examples")
    return out


def write_examples_to(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("compression", "gzip").partitionBy("split").parquet(path)
    return path


def read_examples_from(spark: SparkSession, path: str, schema, split: str = "train",
                       shards: list[str] | None = None) -> DataFrame:
    """Rows of one split under the saved schema, optionally only the listed shard files."""
    data_schema = schema if "split" in schema.fieldNames() else None
    reader = spark.read.schema(data_schema) if data_schema is not None else spark.read
    if shards:
        part = reader.option("basePath", path).parquet(*[f"{path}/split={split}/{s}" for s in shards])
    else:
        part = reader.parquet(path).filter(F.col("split") == split)
    return part


def write_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed rows written as typed gzip shards by split, then read back."""
    base = job_dir(spark, "trip_examples")
    out = trip_features(spark, data_dir, output=base)
    return spark.read.schema(out.schema).parquet(f"{base}/examples").select(*FEATURE_COLUMNS)


def read_examples(spark: SparkSession, data_dir: str, split: str = "train",
                  shards: list[str] | None = None) -> DataFrame:
    """One split of stored examples under the saved output schema (partition-pruned)."""
    base = job_dir(spark, "trip_examples")
    trip_features(spark, data_dir, output=base)
    schema = FittedTripTransform.load_schema(spark, f"{base}/transform")
    rows = read_examples_from(spark, f"{base}/examples", schema, split, shards)
    return rows.select(*FEATURE_COLUMNS[1:])


def reload_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save, reload in a new session with no train data, and transform the eval rows."""
    rows, fitted = fit(spark, data_dir)
    path = job_dir(spark, "trip_transform")
    fitted.save(spark, path, feature_schema(spark, fitted))
    later = spark.newSession()
    reloaded = FittedTripTransform.load(later, path)
    eval_rows = split_feature_rows(later, data_dir).filter(F.col("split") == "eval")
    return transformed(eval_rows, reloaded)


def describe_trip_split(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Profile of the eval split's projected numeric columns, before validation."""
    projected = trips.filter_loose(_raw(spark, data_dir)).select(
        "pickup_datetime", *trips.model_columns(DAY_NAMES, F.lit("notneeded")))
    eval_rows = trips.feature_split(projected).filter(F.col("split") == "eval")
    cols = ["fare_amount", "hourofday", "pickuplon", "pickuplat", "dropofflon", "dropofflat", "passengers"]
    return stats.profile(eval_rows, cols, exact=exact)


def describe_trip_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile in one pass: quartiles are values within a rank error of about 1 in 10,000."""
    return describe_trip_split(spark, data_dir, exact=False)


def read_json_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per request instance, with missing or ill-typed fields listed."""
    return rq.parse_instances(table(spark, data_dir, "fare_requests"))


def encode_vocabulary_list(spark: SparkSession, data_dir: str, values: tuple[str, ...] = DAY_NAMES) -> DataFrame:
    """Each instance's day name as its position in a fixed list, -1 when absent."""
    parsed = read_json_instances(spark, data_dir)
    return parsed.select("request_id", "instance", "dayofweek",
                         feat.list_position(F.col("dayofweek"), values).alias("day_id"))


def apply_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-fitted transform replayed on complete request instances (no label)."""
    _, fitted = fit(spark, data_dir)
    instances = rq.complete_instances(read_json_instances(spark, data_dir))
    out = fitted.apply(instances.drop("missing", "parse_ok"), ("request_id", "instance"))
    return out.select("request_id", "instance", "dayofweek", "hourofday", "pickuplon", "pickuplat",
                      "dropofflon", "dropofflat", "passengers", "key", "latdiff", "londiff", "euclidean")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request field: instances, missing values, and values outside what the train trips hold.

    A day name is outside when no train trip has exactly that text, any other value when
    it is below the smallest or above the largest train value.
    """
    train = split_feature_rows(spark, data_dir).filter(F.col("split") == "train")
    names = [name for name, _ in rq.INSTANCE_FIELDS]
    ranges = feat.fit_ranges(train, [n for n in names if n != "dayofweek"])
    days = [r[0] for r in train.select("dayofweek").distinct().collect()]  # at most seven names

    def counts(name: str) -> Column:
        value = F.col(name)
        covered = value.isin(days) if name == "dayofweek" else value.between(*ranges[name][:2])
        return F.struct(F.lit(name).alias("feature"), F.count(F.lit(1)).alias("instances"),
                        F.count_if(value.isNull()).alias("missing"),
                        F.count_if(value.isNotNull() & ~F.coalesce(covered, F.lit(False))).alias("outside"))

    instances = read_json_instances(spark, data_dir).filter(F.col("instance").isNotNull())
    return instances.agg(F.array(*map(counts, names)).alias("fields")).select(F.inline("fields"))
