"""Documents dealt to shards on a consistent-hash ring with bounded loads.

Shards own several places on a ring of cells, keys hash to a cell and go clockwise to
the next place.  A full shard passes its keys on clockwise, so no shard exceeds its
bound and few keys move when the number of shards changes.  The ring is planned from
one count for each cell; the documents themselves only meet the finished plan.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import md5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 16
PLACES = 64


def ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every place on the ring, clockwise; the lowest shard keeps a cell that several hash to."""
    owners: dict[int, int] = {}
    for shard in range(shards):
        for place in range(PLACES):
            cell = int.from_bytes(md5(f"{shard}/{place}".encode()).digest()[:8]) >> (64 - RING_BITS)
            owners.setdefault(cell, shard)
    return sorted(owners.items())


def plan(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, past, shard, slot): keys first to past of a cell go to a shard, from this slot on.

    No shard takes more than (1 + slack) times the mean; without slack, shard sizes
    differ by one at most.
    """
    places, total = ring(shards), sum(counts.values())
    room = [int(total // shards * (1 + slack)) + (1 if slack or s < total % shards else 0) for s in range(shards)]
    used = [0] * shards
    parts = []
    for cell in sorted(counts):
        first, left = 0, counts[cell]
        at = bisect_left(places, (cell, -1))
        while left:
            shard = places[at % len(places)][1]
            taken = min(left, room[shard] - used[shard])
            if taken:
                parts.append((cell, first, first + taken, shard, used[shard]))
                used[shard] += taken
                first, left = first + taken, left - taken
            at += 1
    return parts


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.  Slots
    number the rows of a shard from 0 without gaps.  Id and checksum make up the key, so
    rows with equal or null ids spread over the ring; full repeats share a cell and are
    interchangeable.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checksum = F.crc32(text.cast("binary"))
    cell = F.shiftrightunsigned(F.xxhash64("doc_id", checksum), 64 - RING_BITS)
    counts = {r.cell: r["count"] for r in docs.groupBy(cell.alias("cell")).count().collect()}
    parts = docs.sparkSession.createDataFrame(plan(counts, shards, slack), "cell bigint, first bigint, past bigint, shard int, slot bigint")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), checksum.alias("text_crc32"), cell.alias("key_cell"))
    order = Window.partitionBy("key_cell").orderBy("doc_id", "size", "text_crc32")
    rows = rows.withColumn("place", F.row_number().over(order) - 1)
    met = rows.join(parts, (F.col("key_cell") == F.col("cell")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("past")))
    return met.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("place") - F.col("first")).alias("slot"))
