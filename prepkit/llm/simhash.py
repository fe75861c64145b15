"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at distance ``2 r`` or less always share a variant that is at
most ``r`` flipped bits away from either, so every fingerprint emits all its
variants and equal variants meet.  Variants are shuffled by their leading bits;
one row carries a fingerprint to each leading-bit bucket that its variants fall
into, and the task that owns the bucket spells those variants out.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.llm.storage import stored

HASH_SEED = 42
# Shingles hashed at a time, and variants sorted at a time: they bound a task's memory.
SHINGLE_BLOCK = 1 << 16
VARIANT_BLOCK = 1 << 22
# Distinct fingerprints for each leading-bit bucket.
BUCKET_FINGERPRINTS = 2048


def _text_hash() -> Column:
    """Tells documents that share an id apart."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: ASCII lower case, ASCII white space, word shingles with repeats.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1:] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLE_BLOCK):
        block = ends[at:at + SHINGLE_BLOCK]
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:], block)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(ends)))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint bigint) of every document; a null text counts as empty."""

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text").cast(pa.binary())]
            signed = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), signed], ["doc_id", "text_hash", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _text_hash(), F.col("text").cast("string").alias("text")).mapInArrow(
        hashed, f"doc_id {ids}, text_hash bigint, fingerprint bigint")


@cache
def _flips(bits: int, budget: int) -> np.ndarray:
    """Every mask of at most ``budget`` ones among the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for n in range(budget + 1) for chosen in combinations(range(bits), n)],
                    np.uint64)


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking a[i] with b[i]; a root is the smallest index of its component."""
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _collisions(prints, members, budget, bits):
    """Index pairs (a, b) that link all fingerprints sharing a variant in one region.

    ``members`` index the fingerprints whose variants can fall into the region,
    ``budget`` their flips left, ``bits`` the lowest bits that are still open.
    Regions with more variants than a block are halved by their next bit.
    """
    if len(members) < 2:
        return
    masks = [_flips(bits, r) for r in range(int(budget.max()) + 1)]
    if bits and sum(int((budget == r).sum()) * len(m) for r, m in enumerate(masks)) > VARIANT_BLOCK:
        bit = (prints[members] >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            left = budget - (bit != side)
            yield from _collisions(prints, members[left >= 0], left[left >= 0], bits - 1)
        return
    low = prints[members] & np.uint64((1 << bits) - 1)
    variants = np.concatenate([(low[budget == r][:, None] ^ m).ravel() for r, m in enumerate(masks)])
    owners = np.concatenate([np.repeat(members[budget == r], len(m)) for r, m in enumerate(masks)])
    ordered = np.sort(variants)
    met = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(met):
        # A small table of the repeated variants' lowest bits leaves few variants to sort with their owners.
        table, lowest = np.zeros(1 << 20, bool), np.uint64((1 << 20) - 1)
        table[met & lowest] = True
        chosen = np.flatnonzero(table[variants & lowest])
        chosen = chosen[np.argsort(variants[chosen], kind="stable")]
        same = np.flatnonzero(variants[chosen[1:]] == variants[chosen[:-1]])
        yield owners[chosen[same]], owners[chosen[same + 1]]


def _bucket_links(max_bits: int, prefix_bits: int):
    """Function of a bucket's rows: links from each fingerprint to the smallest one of its component there."""
    radius, open_bits = max_bits // 2, 64 - prefix_bits

    def linked(rows: pa.Table) -> pa.Table:
        prints = rows.column("fingerprint").to_numpy().view(np.uint64)
        budget = radius - rows.column("flips").to_numpy().astype(np.int64)
        root = np.arange(len(prints))
        for a, b in _collisions(prints, root, budget, open_bits):
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            root = _union(root, a[near], b[near])
        moved = np.flatnonzero(root != np.arange(len(root)))
        pair = np.stack([prints[moved].view(np.int64), prints[root[moved]].view(np.int64)])
        return pa.table({"high": pair.max(axis=0), "low": pair.min(axis=0)})

    return linked


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(high, low): links that join all distinct ``fingerprint`` values at most ``max_bits`` apart.

    The links connect exactly the fingerprints that the full set of near pairs
    connects; within a crowd that shares a variant a chain replaces all pairs.
    ``max_bits`` must be even.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: both sides flip half of it")
    radius = max_bits // 2
    prefix = max(1, ceil(log2(max(1, prints.count()) / BUCKET_FINGERPRINTS)))
    masks = F.array(*[F.struct(F.lit(int(m)).cast("bigint").alias("mask"), F.lit(int(m).bit_count()).alias("flips"))
                      for m in _flips(prefix, radius)])
    spread = (prints.select("fingerprint", F.explode(masks).alias("m"))
              .select("fingerprint", "m.flips",
                      F.shiftrightunsigned("fingerprint", 64 - prefix).bitwiseXOR(F.col("m.mask")).alias("bucket")))
    return spread.groupBy("bucket").applyInArrow(_bucket_links(max_bits, prefix), "high bigint, low bigint")


def hex_digits(value: Column) -> Column:
    """16 lower-case hexadecimal digits of a bigint read as unsigned."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_hash, fingerprint) of every document, and the group ``root`` of every fingerprint."""
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(hashed.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = connected_components(near_links(prints, max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left")
    return hashed, rooted.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def _first_of_each_group(hashed: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, doc_id, text_hash): the document with the smallest id, then text hash, of each group; null ids come last."""
    place = F.struct(F.col("doc_id").isNull().alias("has_none"), "doc_id", "text_hash")
    least = hashed.groupBy("fingerprint").agg(F.min(place).alias("first"))  # small before it meets the groups
    return least.join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select("root", "first.doc_id", "first.text_hash")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint string, component_id) of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that a document reaches over links, itself
    included.  Null, empty and blank texts have fingerprint zero and link like any
    other.  Repeated rows repeat in the result; ids that are null are never the
    smallest, so component_id is null only where no document of the group has an id.
    Other columns of ``docs`` are ignored.
    """
    hashed, roots = _grouped(docs, shingle_words, max_bits)
    first = _first_of_each_group(hashed, roots).select("root", F.col("doc_id").alias("component_id"))
    groups = roots.join(first, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one document stays.

    It is the one with the smallest doc_id; where several texts share that id, or no
    document of the group has an id, the smallest hash of the text decides.  Rows that
    repeat both id and text are reduced to one.
    """
    # Plain keys without nulls, so that the join and the grouping share one shuffle of the texts.
    keys = [F.xxhash64(F.col("doc_id").isNull(), "doc_id").alias("id_hash"), "text_hash"]
    first = _first_of_each_group(*_grouped(docs, shingle_words, max_bits)).select(*keys)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_hash()).select("row", *keys)
    return rows.join(first, ["id_hash", "text_hash"], "left_semi").groupBy("id_hash", "text_hash").agg(F.first("row").alias("row")).select("row.*")
