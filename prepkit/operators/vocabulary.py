"""Encoding with fitted vocabularies of any size.

Ids follow falling frequency, so the ids below a fixed bound name the values that fill
most rows.  Those few are broadcast; only the rest needs a shuffle, and no value in it is frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most frequent values, which every task holds.
FREQUENT = 10_000


def encode(rows: DataFrame, column: str, vocabulary: DataFrame, name: str, spare_slots: int = 0) -> DataFrame:
    """``rows`` with ``name``, the id of ``column`` in ``vocabulary`` (value, id).

    Values that are not in the vocabulary get -1.  With ``spare_slots`` they are hashed
    to that many ids after the largest one instead; NULL stays -1.
    """
    frequent = F.broadcast(vocabulary.filter(F.col("id") < FREQUENT).select(F.col("value").alias("_value"), F.col("id").alias("_frequent")))
    found = rows.join(frequent, F.col(column) == F.col("_value"), "left").drop("_value")
    size = (vocabulary.agg(F.max("id")).first()[0] or 0) + 1 if spare_slots or not vocabulary.filter(F.col("id") >= FREQUENT).isEmpty() else 0
    known = F.col("_frequent")
    if size > FREQUENT:
        # Rows that have their id carry a spread number in place of the value, so they don't meet in one task.
        rare = vocabulary.filter(F.col("id") >= FREQUENT).select(F.lit(-1).alias("_spread"), F.col("value").alias("_value"), F.col("id").alias("_rare"))
        missing = known.isNull() & F.col(column).isNotNull()
        found = (found.withColumn("_key", F.when(missing, F.col(column)).otherwise(""))
                 .withColumn("_slot", F.when(missing, -1).otherwise(F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)).cast("int"))))
        found = found.join(rare, (F.col("_slot") == F.col("_spread")) & (F.col("_key") == F.col("_value")), "left")
        known = F.coalesce(known, F.col("_rare"))
    other = F.lit(-1)
    if spare_slots:
        other = F.when(F.col(column).isNotNull(), F.lit(size) + F.pmod(F.xxhash64(column), F.lit(spare_slots))).otherwise(-1)
    return found.select(*rows.columns, F.coalesce(known, other).cast("bigint").alias(name))
