"""Column builders shared by the trip, housing and request jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepkit.functions.hashing import timestamp_text

# Day names, Sunday first, three letters (the default vocabulary).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
# The alternative spelling with four- and five-letter Tuesday and Thursday.
DAY_NAMES_LONG = ("Sun", "Mon", "Tues", "Wed", "Thurs", "Fri", "Sat")


def above(c: Column, bound: float) -> Column:
    """c > bound, false for NaN (Spark orders NaN above every number)."""
    return (c > F.lit(bound)) & ~F.isnan(c)


def at_least(c: Column, bound: float) -> Column:
    """c >= bound, false for NaN."""
    return (c >= F.lit(bound)) & ~F.isnan(c)


def inside(c: Column, low: float, high: float) -> Column:
    """low < c < high, open at both ends; NaN fails because NaN < high is false."""
    return (c > F.lit(low)) & (c < F.lit(high))


def weekday(ts: Column) -> Column:
    """Weekday of a zone-free timestamp, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(ts)


def day_name(ts: Column, names: Sequence[str] = DAY_NAMES) -> Column:
    """Name of the weekday of ts from a Sunday-first list of seven names."""
    if len(names) != 7:
        raise ValueError("a day-name list has seven entries, Sunday first")
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(ts))


def fixed6(x: Column) -> Column:
    """A double with exactly six decimals; NULL as '' and NaN as 'NaN'.

    Decimals give the same text as the format string in half the time, but hold neither
    huge values nor the sign of a negative value that rounds to zero.
    """
    as_decimal = F.abs(x).between(1e-6, 1e8)
    return (F.when(x.isNull(), F.lit(""))
            .when(as_decimal, x.cast("decimal(18,6)").cast("string"))
            .otherwise(F.format_string("%.6f", x)))


def trip_key(ts: Column, plon: Column, plat: Column, dlat: Column, dlon: Column) -> Column:
    """Text key: pickup time, then pickup lon, pickup lat, dropoff lat, dropoff lon at six decimals."""
    return F.concat(
        F.coalesce(timestamp_text(ts), F.lit("")),
        fixed6(plon), fixed6(plat), fixed6(dlat), fixed6(dlon),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.when(den != 0, num / den)
