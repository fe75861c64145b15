"""Column profiles: count, mean, sample deviation, min, quartiles and max per numeric column.

Moments come from one partially aggregated pass.  Exact quartiles are order
statistics: a sketch brackets each of them, the next pass counts values one by
one inside the brackets and all together between them, and a running total over
these few counts finds the wanted ranks.  Equal values are counted before the
shuffle, and only the values at the wanted ranks reach Spark's driver.  The approximate profile uses ``percentile_approx`` sketches instead,
a single pass with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.ordering import with_running_total

QUARTILES = (0.25, 0.5, 0.75)
# A sketch's ranks are off by at most about one in so many rows.
SKETCH_ACCURACY = 10_000
PROFILE_SCHEMA = ("column string, count bigint, mean double, stddev double, min double, "
                  "p25 double, p50 double, p75 double, max double")


def _clean(c: str) -> Column:
    """The column as double with NaN treated as missing."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(columns):
        x = _clean(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        out[c] = {"count": n, "mean": row[f"m{i}"], "stddev": row[f"s{i}"] if n and n >= 2 else None,
                  "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
    return out


def _needed_ranks(n: int) -> list[int]:
    ranks = set()
    for q in QUARTILES:
        pos = q * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    return sorted(ranks)


def _brackets(df: DataFrame, columns: Sequence[str], counts: dict[str, int], margin: float) -> dict[str, list]:
    """Per column, one (low, high) pair of values around each quartile, from a sketch."""
    aggs = []
    for i, c in enumerate(columns):
        width = margin + 2 / counts[c]
        ends = [min(1.0, max(0.0, q + side)) for q in QUARTILES for side in (-width, width)]
        aggs.append(F.percentile_approx(_clean(c), ends, SKETCH_ACCURACY).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    return {c: list(zip(row[i][::2], row[i][1::2])) for i, c in enumerate(columns)}


def _values_at_ranks(df: DataFrame, columns: Sequence[str], counts: dict[str, int], brackets: dict[str, list]) -> dict:
    """(column, rank) -> value for the wanted ranks that lie in a bracket; ranks count from 0."""
    def entry(c: str) -> Column:
        value, gap = _clean(c), F.lit(float("-inf"))
        for _, high in brackets[c]:
            gap = F.when(value > high, F.lit(high)).otherwise(gap)
        inside = reduce(or_, (value.between(low, high) for low, high in brackets[c]))
        return F.struct(F.lit(c).alias("column"), F.when(inside, value).otherwise(gap).alias("value"),
                        (~inside).alias("gap"), value.isNotNull().alias("filled"))

    entries = df.select(F.explode(F.array(*map(entry, columns))).alias("e")).select("e.*").filter("filled")
    histogram = entries.groupBy("column", "value", "gap").agg(F.count(F.lit(1)).alias("n"))
    placed = with_running_total(histogram, [F.col("column"), F.col("value"), F.col("gap")], "n", "before")
    ordered = sorted(columns)
    starts = dict(zip(ordered, accumulate((counts[c] for c in ordered), initial=0)))
    wanted = [(c, r, starts[c] + r) for c in ordered for r in _needed_ranks(counts[c])]
    ranks = F.explode(F.array(*[F.struct(F.lit(r).cast("bigint").alias("rank"), F.lit(at).cast("bigint").alias("at"))
                                for _, r, at in wanted])).alias("w")
    met = placed.select("*", ranks).filter("w.at >= before AND w.at < before + n AND NOT gap")
    return {(r["column"], r["rank"]): r["value"] for r in met.select("column", "w.rank", "value").collect()}


def exact_quartiles(df: DataFrame, columns: Sequence[str], counts: dict[str, int]) -> dict[str, list]:
    """Linearly interpolated quartiles at position q(n - 1) of each column's sorted values."""
    filled, margin, at = [c for c in columns if counts[c]], 2 / SKETCH_ACCURACY, {}
    while missing := [c for c in filled if any((c, r) not in at for r in _needed_ranks(counts[c]))]:
        at |= _values_at_ranks(df, missing, counts, _brackets(df, missing, counts, margin))
        margin *= 10  # a sketch that was further off than it promises gets wider brackets

    def quartile(c: str, q: float) -> float:
        pos = q * (counts[c] - 1)
        a, b = at[c, math.floor(pos)], at[c, math.ceil(pos)]
        return a + (b - a) * (pos - math.floor(pos))

    return {c: [quartile(c, q) for q in QUARTILES] if counts[c] else [None] * 3 for c in columns}


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, list]:
    """Quartiles from ``percentile_approx`` with relative rank error about 1 / accuracy."""
    aggs = [F.percentile_approx(_clean(c), list(QUARTILES), accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    row = df.agg(*aggs).collect()[0]
    return {c: list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None, None, None]
            for i, c in enumerate(columns)}


def profile(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row per column: column, count, mean, stddev, min, p25, p50, p75, max."""
    spark: SparkSession = df.sparkSession
    m = moments(df, columns)
    if exact:
        q = exact_quartiles(df, columns, {c: m[c]["count"] for c in columns})
    else:
        q = approx_quartiles(df, columns, accuracy)
    rows = [(c, m[c]["count"], m[c]["mean"], m[c]["stddev"], m[c]["min"], *q[c], m[c]["max"])
            for c in columns]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
