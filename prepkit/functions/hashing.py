"""Stable hashes for splits, samples, shards and crosses.

All hashes are the first 15 hexadecimal digits of an MD5 digest read as an
integer: never negative, identical in every run, partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a timestamp inside hashed keys.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Separator between the parts of a hashed tuple, and the marker of a NULL part.
PART_SEPARATOR = "\u001f"
NULL_PART = "\u0000"

# 2 ** 60: the hash range, used to turn a hash into a uniform fraction.
HASH_RANGE = float(1 << 60)


def md5_int(text: Column) -> Column:
    """First 15 hex digits of md5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def timestamp_text(ts: Column) -> Column:
    return F.date_format(ts, TIMESTAMP_TEXT)


def time_bucket(ts: Column, n: int) -> Column:
    """Bucket of a timestamp: md5_int of its text form, modulo n."""
    return F.pmod(md5_int(timestamp_text(ts)), F.lit(n)).cast("bigint")


def tuple_hash(salt: str, *parts: Column) -> Column:
    """Hash of a salted tuple; every part is cast to text and NULL has its own marker."""
    pieces = [F.lit(salt)] + [F.coalesce(p.cast("string"), F.lit(NULL_PART)) for p in parts]
    return md5_int(F.concat_ws(PART_SEPARATOR, *pieces))


def tuple_slot(salt: str, size: int, *parts: Column) -> Column:
    """Slot in [0, size) of a salted tuple."""
    return F.pmod(tuple_hash(salt, *parts), F.lit(size)).cast("bigint")


def tuple_fraction(salt: str, *parts: Column) -> Column:
    """Uniform fraction in [0, 1) of a salted tuple."""
    return tuple_hash(salt, *parts).cast("double") / F.lit(HASH_RANGE)
