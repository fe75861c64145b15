"""Array math on score vectors: softmax, IEEE element-wise division, non-finite audit, root Gram matrix.

Per-row math uses Spark's higher-order array functions (JVM-side).  The Gram
matrix is a blocked self-join: rows of a group are hashed into blocks of
bounded size and each (block, block) pair is one join key, so a large group's
quadratic work is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.hashing import tuple_hash

INF = float("inf")
NAN = float("nan")


def softmax(x: Column) -> Column:
    """exp(x_i - max) / sum_j exp(x_j - max), with NaN, +inf and -inf handled explicitly.

    NULL gives NULL and an empty array an empty array.  Any NaN makes every
    element NaN; +inf elements share probability 1 and the rest get 0; all -inf
    gives all NaN.
    """
    has_nan = F.exists(x, lambda v: F.isnan(v))
    n_inf = F.size(F.filter(x, lambda v: v == F.lit(INF)))
    m = F.array_max(x)
    e = F.transform(x, lambda v: F.exp(v - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    regular = F.transform(e, lambda v: v / total)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(has_nan, F.transform(x, lambda v: F.lit(NAN)))
        .when(n_inf > 0, F.transform(x, lambda v: F.when(v == F.lit(INF), F.lit(1.0) / n_inf).otherwise(F.lit(0.0))))
        .when(m == F.lit(-INF), F.transform(x, lambda v: F.lit(NAN)))
        .otherwise(regular)
    )


def ieee_divide(x: Column, y: Column) -> Column:
    """x / y under IEEE rules: x / 0 is +-inf by the sign of x, 0 / 0 and NaN give NaN; never raises."""
    xd, yd = x.cast("double"), y.cast("double")
    # NaN is checked first: Spark orders NaN above every number, so NaN > 0 is true.
    by_zero = (F.when(F.isnan(xd), F.lit(NAN)).when(xd > 0, F.lit(INF)).when(xd < 0, F.lit(-INF))
               .otherwise(F.lit(NAN)))
    return F.when(yd == 0, by_zero).otherwise(xd / yd)


def divide_arrays(a: Column, b: Column) -> Column:
    """Element-wise IEEE division; NULL when either array is NULL."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.zip_with(a, b, ieee_divide))


def nonfinite_kind(q: Column) -> Column:
    return (F.when(F.isnan(q), F.lit("nan")).when(q == F.lit(INF), F.lit("+inf"))
            .when(q == F.lit(-INF), F.lit("-inf")))


def audit_nonfinite(rows: DataFrame, numerators: str = "logits", divisors: str = "divisors",
                    quotients: str = "quotient", key: str = "row_id") -> DataFrame:
    """One row per non-finite quotient element: key, pos, numerator, divisor, quotient, kind."""
    zipped = rows.filter(F.col(quotients).isNotNull()).select(
        key, F.posexplode(F.arrays_zip(F.col(numerators).alias("numerator"), F.col(divisors).alias("divisor"),
                                       F.col(quotients).alias("quotient"))).alias("pos", "z"))
    out = zipped.select(key, F.col("pos").cast("int"), F.col("z.numerator").cast("double").alias("numerator"),
                        F.col("z.divisor").cast("int").alias("divisor"), F.col("z.quotient").alias("quotient"))
    return out.withColumn("kind", nonfinite_kind(F.col("quotient"))).filter(F.col("kind").isNotNull())


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


# Rows per block of the blocked self-join: each join task multiplies at most BLOCK x BLOCK pairs.
GRAM_BLOCK_ROWS = 256


def root_gram(rows: DataFrame, group: str = "group_id", key: str = "row_id", vector: str = "quotient",
              block_rows: int = GRAM_BLOCK_ROWS) -> DataFrame:
    """group, row_i, row_j, sqrt(q_i . q_j) for every ordered pair of equal-length vectors of a group."""
    usable = rows.filter(F.col(vector).isNotNull()).select(group, key, vector)
    sizes = usable.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = sizes.select(group, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("bigint")
                          .alias("_blocks"))
    staged = usable.join(blocks, group).withColumn(
        "_block", F.pmod(tuple_hash("gram_block", F.col(key)), F.col("_blocks")))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)
    left = staged.select(F.col(group), F.col("_block").alias("_bi"), F.explode(others).alias("_bj"),
                         F.col(key).alias("row_i"), F.col(vector).alias("_qi"))
    right = staged.select(F.col(group).alias("_g"), F.explode(others).alias("_bi2"), F.col("_block").alias("_bj2"),
                          F.col(key).alias("row_j"), F.col(vector).alias("_qj"))
    pairs = left.join(right, (F.col(group) == F.col("_g")) & (F.col("_bi") == F.col("_bi2"))
                      & (F.col("_bj") == F.col("_bj2")))
    pairs = pairs.filter(F.size("_qi") == F.size("_qj"))
    return pairs.select(group, "row_i", "row_j", F.sqrt(dot(F.col("_qi"), F.col("_qj"))).alias("value"))
