"""The fitted trip transform: ranges and a day vocabulary learned on train rows, replayed anywhere.

``fit`` runs one aggregate for the six ranges and one for the vocabulary over
the training rows.  The fitted state is a handful of numbers and a vocabulary.
Small vocabularies are applied as literals, so ``apply`` is a pure projection
that works the same on batches, streams and requests; large ones are joined.  ``save`` writes the raw
schema, the output schema and both tables with Spark writers below a shared
folder; ``load`` needs nothing else.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.operators import vocabulary
from prepkit.operators.features import fit_ranges, scaled, vocabulary_counts, vocabulary_id

# Features scaled to [0, 1] by their train range, in output order.
SCALED_FEATURES = ("pickuplon", "pickuplat", "dropofflon", "dropofflat", "latdiff", "londiff")

# Raw columns the transform reads (a request carries all but fare_amount and key).
RAW_SCHEMA = T.StructType([
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("dayofweek", T.StringType()),
    T.StructField("hourofday", T.LongType()),
    T.StructField("pickuplon", T.DoubleType()),
    T.StructField("pickuplat", T.DoubleType()),
    T.StructField("dropofflon", T.DoubleType()),
    T.StructField("dropofflat", T.DoubleType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("key", T.StringType()),
])


def with_differences(df: DataFrame) -> DataFrame:
    """Add raw latdiff = pickuplat - dropofflat and londiff = pickuplon - dropofflon."""
    return (df.withColumn("latdiff", F.col("pickuplat") - F.col("dropofflat"))
              .withColumn("londiff", F.col("pickuplon") - F.col("dropofflon")))


def _write_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


@dataclass
class FittedTripTransform:
    """Frozen statistics: feature -> (min, max, n) and day name -> id."""

    ranges: dict[str, tuple[float, float, int]]
    vocabulary: dict[str, int]
    vocabulary_counts: dict[str, int] = field(default_factory=dict)
    # The whole vocabulary (value, n, id) where it is too large for the two maps above.
    large_vocabulary: DataFrame | None = None

    def apply(self, df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
        """Replay the statistics on rows with the raw columns; nothing is re-fitted."""
        fare = F.col("fare_amount") if "fare_amount" in df.columns else F.lit(None).cast("double")
        key = F.col("key") if "key" in df.columns else F.lit(None).cast("string")
        if self.large_vocabulary is None:
            features = self.features(F.col)
        else:
            df = vocabulary.encode(df, "dayofweek", self.large_vocabulary, "_day_id")
            features = self.features(F.col, F.col("_day_id"))
        return df.select(*passthrough, fare.cast("double").alias("fare_amount"), *features[:7], key.alias("key"),
                         *features[7:])

    def features(self, field: Callable[[str], Column], day_id: Column | None = None) -> list[Column]:
        """The ten features from raw fields: columns of a table, or fields of a struct inside an array.

        Fields inside an array can't be joined with a large vocabulary.
        """
        if day_id is None:
            if self.large_vocabulary is not None:
                raise ValueError("values inside arrays can only be encoded with a small vocabulary")
            day_id = vocabulary_id(field("dayofweek"), self.vocabulary)
        lat, lon = field("pickuplat") - field("dropofflat"), field("pickuplon") - field("dropofflon")
        raw = {c: field(c) for c in SCALED_FEATURES[:4]} | {"latdiff": lat, "londiff": lon}
        unit = [scaled(x, *self.ranges[c][:2]).alias(c) for c, x in raw.items()]
        return [
            day_id.alias("dayofweek"),
            field("hourofday").cast("bigint").alias("hourofday"),
            *unit[:4],
            field("passengers").cast("double").alias("passengers"),
            *unit[4:],
            F.sqrt(lat * lat + lon * lon).alias("euclidean"),
        ]

    def ranges_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, float(lo) if lo is not None else None, float(hi) if hi is not None else None, int(n))
                for f, (lo, hi, n) in self.ranges.items()]
        return spark.createDataFrame(rows, "feature string, min double, max double, n bigint")

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        if self.large_vocabulary is not None:
            return self.large_vocabulary
        rows = [(v, int(self.vocabulary_counts.get(v, 0)), int(i)) for v, i in self.vocabulary.items()]
        return spark.createDataFrame(rows, "value string, n bigint, id bigint")

    def save(self, spark: SparkSession, path: str, output_schema: T.StructType) -> str:
        """Write raw schema, output schema, ranges and vocabulary below ``path``."""
        _write_text(spark, RAW_SCHEMA.json(), f"{path}/raw_schema")
        _write_text(spark, output_schema.json(), f"{path}/output_schema")
        self.ranges_frame(spark).coalesce(1).write.parquet(f"{path}/ranges")
        self.vocabulary_frame(spark).write.parquet(f"{path}/vocabulary")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedTripTransform":
        ranges = {r["feature"]: (r["min"], r["max"], r["n"])
                  for r in spark.read.parquet(f"{path}/ranges").collect()}
        return FittedTripTransform(ranges, *_small_or_large(spark.read.parquet(f"{path}/vocabulary")))

    @staticmethod
    def load_schema(spark: SparkSession, path: str, which: str = "output_schema") -> T.StructType:
        return T.StructType.fromJson(json.loads(spark.read.text(f"{path}/{which}").first()[0]))


# A vocabulary up to this size is replayed as literals, a larger one by joins.
MAX_LITERAL_VOCABULARY = 10_000


def _small_or_large(table: DataFrame) -> tuple[dict[str, int], dict[str, int], DataFrame | None]:
    """Ids and counts of a vocabulary table (value, n, id), or two empty maps and the table itself."""
    rows = table.limit(MAX_LITERAL_VOCABULARY + 1).collect()
    if len(rows) > MAX_LITERAL_VOCABULARY:
        return {}, {}, table
    return {r["value"]: r["id"] for r in rows}, {r["value"]: r["n"] for r in rows}, None


def fit_trip_transform(train: DataFrame) -> FittedTripTransform:
    """Learn the six ranges and the day vocabulary on training rows only."""
    ranges = fit_ranges(with_differences(train), SCALED_FEATURES)
    return FittedTripTransform(ranges, *_small_or_large(vocabulary_counts(train, "dayofweek")))
