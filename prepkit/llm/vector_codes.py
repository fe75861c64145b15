"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are improved in rounds of assigning parts to entries and moving entries to
the mean of their parts.  Between rounds every part keeps its entry and exact distance.
Where that entry did not move, only entries that moved can have come closer, so only
those are compared; parts whose own entry moved look at all entries again.

Vectors are stored in blocks, one row each, with their codes, distances and sums.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.storage import Successive, stored
from prepkit.llm.vector_blocks import finite_vectors, floored, largest_component

# Vectors in a block, and how blocks store components, codes and distances.
BLOCK_ROWS = 4096
VALUE, CODE, DISTANCE = "<i4", "u1", "<i8"


def assign(values: np.ndarray, codes: np.ndarray, distances: np.ndarray, codebooks: np.ndarray, moved: np.ndarray) -> None:
    """Bring codes and squared distances (vector, part) up to date with codebooks (part, entry, position).

    ``values`` is (vector, part, position); ``moved`` marks the entries that differ from
    those behind the given codes.  Of entries at equal distance the lowest number wins.
    """
    for part, book in enumerate(codebooks):
        own_moved = moved[part][codes[:, part]]
        for rows, entries in ((own_moved, np.arange(len(book))), (~own_moved, np.flatnonzero(moved[part]))):
            rows = np.flatnonzero(rows)
            if not len(rows) or not len(entries):
                continue
            to_entries = ((values[rows, part, None] - book[entries]) ** 2).sum(axis=2)
            near = to_entries.argmin(axis=1)
            nearest, found = to_entries[np.arange(len(rows)), near], entries[near]
            if len(entries) < len(book):
                stored_distance, entry = distances[rows, part], codes[rows, part]
                closer = (nearest < stored_distance) | (nearest == stored_distance) & (found < entry)
                rows, nearest, found = rows[closer], nearest[closer], found[closer]
            codes[rows, part], distances[rows, part] = found, nearest


def totals(values: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """(part, entry, 1 + position): how many parts each entry has, and the sums of their components."""
    columns = np.concatenate([np.ones_like(values[:, :, :1]), values], axis=2)
    return np.array([[np.bincount(codes[:, part], columns[:, part, i], entries) for i in range(columns.shape[2])]
                     for part in range(values.shape[1])], np.int64).transpose(0, 2, 1)


def _cut(rows: DataFrame, parts: int, length: int, scale: int) -> DataFrame:
    """Blocks of whole-number vectors, no part assigned yet."""
    label = rows.schema["label"].dataType.simpleString()

    def cut(batches):
        for batch in (batch.slice(at, BLOCK_ROWS) for batch in batches for at in range(0, batch.num_rows, BLOCK_ROWS)):
            values = floored(batch.column("vector"), scale, parts * length)
            codes = np.zeros((len(values), parts), np.uint8)
            lists = [pa.ListArray.from_arrays([0, len(values)], batch.column(name)) for name in ("vec_id", "label")]
            state = [pa.array([array.tobytes()]) for array in (values.astype(VALUE), codes, codes.astype(DISTANCE))]
            yield pa.RecordBatch.from_arrays([*lists, *state, pa.array([[]], pa.list_(pa.int64()))], ["ids", "labels", "values", "codes", "distances", "totals"])

    return rows.select("vec_id", "label", "vector").mapInArrow(
        cut, f"ids array<bigint>, labels array<{label}>, values binary, codes binary, distances binary, totals array<bigint>")


def _assigned(blocks: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The blocks with codes, distances and totals brought up to date."""
    parts, entries, length = codebooks.shape

    def updated(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            values, codes, distances = (np.frombuffer(row.column(name)[0].as_py(), kind) for name, kind in (("values", VALUE), ("codes", CODE), ("distances", DISTANCE)))
            values, codes, distances = values.astype(np.int64).reshape(-1, parts, length), codes.reshape(-1, parts).copy(), distances.reshape(-1, parts).copy()
            assign(values, codes, distances, codebooks, moved)
            sums = pa.array([totals(values, codes, entries).ravel()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*row.columns[:3], pa.array([codes.tobytes()]), pa.array([distances.tobytes()]), sums], row.schema.names)

    return blocks.mapInArrow(updated, blocks.schema)


def _coded(blocks: DataFrame, parts: int) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def opened(batches):
        for batch in batches:
            codes, distances = (np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, parts) for name, kind in (("codes", CODE), ("distances", DISTANCE)))
            text = pa.array([code.tobytes().hex() for code in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("ids").flatten(), batch.column("labels").flatten(), text, pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return blocks.select("ids", "labels", "codes", "distances").mapInArrow(opened, f"vec_id bigint, label {label}, code string, error bigint")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label), and the codebooks (part, entry, position).

    The rows have vec_id, label, code (two hexadecimal digits for each part) and error,
    the squared distance between the vector and what its code stands for.  Components
    become floor(scale * component).  Codebooks start with the vectors of the smallest
    vec_ids, and are improved ``rounds`` times; entries without parts stay as they are.

    Rows without a vector or with a null, NaN or infinite component are left out.
    Vectors shorter than the longest, or than a multiple of ``parts``, count as ending in
    zeros.  Repeated rows repeat in the result and count each time; rows without an id
    come last.  Components too large for exact distances raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = finite_vectors(vectors)
    size = rows.agg(F.max(F.size("vector")).alias("width"), largest_component(F.col("vector")).alias("largest")).first()
    length, largest = max(1, ceil((size.width or 0) / parts)), ceil(scale * (size.largest or 0)) + 1
    if length * (2 * largest) ** 2 >= 1 << 63:
        raise ValueError("components are too large for exact distances")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    codebooks = floored(first.column("vector"), scale, parts * length).reshape(len(first), parts, length).transpose(1, 0, 2)

    blocks, table, moved = _cut(rows, parts, length, scale), Successive("vector-blocks"), np.ones(codebooks.shape[:2], bool)
    for improved in range(rounds + 1):
        blocks = table.store(_assigned(blocks, codebooks, moved))
        if improved == rounds or not len(first):
            break
        sums = np.zeros(codebooks.size + moved.size, np.int64)
        for row in blocks.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
            sums[row.pos] = row.total
        sums = sums.reshape(*codebooks.shape[:2], length + 1)
        better = np.where(sums[:, :, :1] > 0, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), codebooks)
        codebooks, moved = better, (better != codebooks).any(axis=2)
        if not moved.any():
            break
    return _coded(blocks, parts), codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with label_error, the sum of error over the rows of the same label; rows without a label count together."""
    sums = stored(coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same_label"))).drop("same_label")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal digits, joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
