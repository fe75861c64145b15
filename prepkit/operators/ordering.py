"""Global order without a single partition, and training order: shuffles, epochs, batches.

A global position (1..n over the whole table) is computed in two levels:
rows are range-partitioned on the sort key and sorted within each partition,
only the per-partition row counts (one number per partition) reach Spark's
driver, and each row's position is its partition's offset plus its rank
inside the partition.  No window runs over an unpartitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepkit.functions.hashing import tuple_hash
from prepkit.session import cut_lineage, stored


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (add tiebreakers), or rows that tie may swap
    positions between runs.  The ranged rows are checkpointed in the shared
    folder so the counts and the positions see the same partitioning, and a
    lost executor re-reads them instead of re-sampling the range bounds.
    """
    return _numbered(df.repartitionByRange(_partitions(df, partitions), *order), order, name)


def _numbered(ranged: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Positions of rows whose partitions already follow each other in ``order``."""
    ranked = cut_lineage(_ranked(ranged, order))
    return _with_places(ranked, _part_sizes(ranked), name).drop("_part", "_local")


def _ranked(ranged: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort each partition; add its number ``_part`` and each row's rank in it, ``_local``, from 0."""
    return (ranged.sortWithinPartitions(*order)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id()
                        - F.shiftleft(F.col("_part").cast("bigint"), 33)))


def _part_sizes(ranked: DataFrame) -> list[tuple[int, int]]:
    return sorted((r["_part"], r["count"]) for r in ranked.groupBy("_part").count().collect())


def _with_places(ranked: DataFrame, sizes: Sequence[tuple[int, int]], name: str) -> DataFrame:
    if not sizes:
        return ranked.withColumn(name, F.lit(None).cast("bigint"))
    return ranked.withColumn(name, (_offset_before(sizes) + F.col("_local") + 1).cast("bigint"))


def _offset_before(totals: Sequence[tuple[int, int]]) -> Column:
    """Sum of the totals of all partitions before a row's ``_part``, by its index in one literal array."""
    by_part = dict(totals)
    before = accumulate((by_part.get(part, 0) for part in range(max(by_part) + 1)), initial=0)
    return F.array(*[F.lit(total).cast("bigint") for total in before])[F.col("_part")]


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k (a bounded top-k, no full sort)."""
    if k < 1:
        raise ValueError("k >= 1")
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def shuffle_order(df: DataFrame, seed: int, epoch: int, content: Sequence[str],
                  name: str = "position") -> DataFrame:
    """Seeded per-epoch permutation, a function of (seed, epoch, row content) only.

    Rows are ordered by a salted hash of their content, ties by the content
    itself; identical rows are interchangeable, so the result does not depend
    on input order or partitioning.  Hashes are spread evenly, so each partition takes
    an equal range of them, and ``df`` is computed once, not a second time to find bounds.
    """
    return _numbered(*_shuffled(df, seed, epoch, content), name).drop("_shuffle_key")


def _shuffled(df: DataFrame, seed: int, epoch: int, content: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Rows in partitions that follow each other in the seeded order, and that order."""
    h = tuple_hash(f"shuffle:{seed}:{epoch}", *[F.col(c) for c in content])
    keyed = df.withColumn("_shuffle_key", h)
    order = [F.col("_shuffle_key")] + [F.col(c).asc_nulls_first() for c in content]
    n = _partitions(df, None)
    hash_range = F.shiftright(F.shiftright("_shuffle_key", 30) * n, 30).cast("int")  # key * n / 2^60 without overflow
    return keyed.repartitionById(n, hash_range), order


class StoredOrder:
    """Rows stored once in the order of ``shuffle_order``, to be read a range of places at a time.

    ``rows`` has each row's place (from 1) as ``name``.  The files hold the partition and the
    rank in it instead, so no second write is needed once the partitions' sizes are known, and
    ``between`` turns a range of places into bounds that the Parquet reader can skip by.
    """

    def __init__(self, df: DataFrame, seed: int, epoch: int, folder: str, name: str = "position"):
        ranked = stored(_ranked(*_shuffled(df, seed, epoch, df.columns)).drop("_shuffle_key"), folder)
        self.sizes = _part_sizes(ranked)
        self.count = sum(size for _, size in self.sizes)
        self._placed = _with_places(ranked, self.sizes, name)
        self.rows = self._placed.drop("_part", "_local")

    def _stored_at(self, place: int) -> tuple[int, int]:
        before = 0
        for part, size in self.sizes:
            if place <= before + size:
                return part, place - before - 1
            before += size
        raise IndexError(place)

    def between(self, first: int, last: int) -> DataFrame:
        """The rows at places ``first`` to ``last``, both included, as far as there are any."""
        first, last = max(first, 1), min(last, self.count)
        if first > last:
            return self.rows.limit(0)
        (low, low_rank), (high, high_rank) = self._stored_at(first), self._stored_at(last)
        part, rank = F.col("_part"), F.col("_local")
        reached = (((part > low) | ((part == low) & (rank >= low_rank)))
                   & ((part < high) | ((part == high) & (rank <= high_rank))))
        return self._placed.filter(reached).drop("_part", "_local")


def repeat_epochs(train: DataFrame, valid: DataFrame, epochs: int = 1) -> DataFrame:
    """Train rows once per epoch 1..epochs, valid rows once with epoch 1."""
    if epochs < 1:
        raise ValueError("epochs must be a finite number >= 1")
    t = train.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
    v = valid.withColumn("epoch", F.lit(1))
    return t.unionByName(v)


def train_steps(train_rows: int, epochs: int, batch_size: int) -> int:
    """Steps implied by repeating train rows for epochs in batches: ceil(rows * epochs / size)."""
    return -(-train_rows * epochs // batch_size)


def assign_batches(ordered: DataFrame, size: int, position: str = "position") -> DataFrame:
    """batch = (position - 1) div size, from 0; the short last batch is kept."""
    if size < 1:
        raise ValueError("batch size >= 1")
    return ordered.withColumn("batch", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint"))


def with_running_total(df: DataFrame, order: Sequence[Column], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """``name`` = sum of ``value`` over all rows strictly before each row in ``order``.

    Two levels, like ``with_position``: per-partition totals of a range
    partitioning reach Spark's driver (one number per partition), and each row adds
    its partition's offset to a running sum within its partition.
    """
    ranged = cut_lineage(df.repartitionByRange(_partitions(df, partitions), *order)
                         .withColumn("_part", F.spark_partition_id()))
    totals = sorted((r["_part"], r["t"] or 0) for r in
                    ranged.groupBy("_part").agg(F.sum(value).alias("t")).collect())
    if not totals:
        return ranged.withColumn(name, F.lit(None).cast("bigint")).drop("_part")
    offset = _offset_before(totals)
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(before), F.lit(0))
    return ranged.withColumn(name, (offset + local).cast("bigint")).drop("_part")
