"""Hard negatives: rows of another label that score almost like an anchor's own positives.

Scores are exact inner products of whole-number vectors, found without multiplying.
A vector is stored as bit planes, one byte for every eight dimensions of a plane.  For
each anchor and each eight dimensions a table holds the sums of all 256 subsets of the
anchor's components, so a byte looks up what its eight dimensions add, and planes are
combined from the highest down by doubling.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.storage import stored
from prepkit.llm.vector_blocks import finite_vectors, floored, largest_component

# Candidates in a cell, anchors that visit a cell in one task, anchors and candidates scored at a time.
CELL_ROWS, TASK_ANCHORS, ANCHOR_BLOCK, CANDIDATE_BLOCK = 65_536, 16_384, 64, 512


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Two's complement planes of whole numbers, highest first: (row, plane, byte of eight dimensions)."""
    planes = values[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers of bit planes, with zeros up to a multiple of eight dimensions."""
    weights = 1 << np.arange(planes.shape[1] - 1, -1, -1)
    weights[0] *= -1
    return np.einsum("rpd,p->rd", np.unpackbits(planes, axis=2, bitorder="little"), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(byte of dimensions, subset, anchor): sum of each anchor's components in each subset of eight dimensions."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for i in range(8):
        tables[:, 1 << i:2 << i] = tables[:, :1 << i] + groups[:, i:i + 1]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(anchor, candidate) inner products from the anchors' tables and the candidates' planes."""
    found = np.empty((tables.shape[2], len(planes)), np.int64)
    for at in range(0, len(planes), CANDIDATE_BLOCK):
        block = planes[at:at + CANDIDATE_BLOCK]
        total = np.zeros((len(block), tables.shape[2]), np.int64)
        for plane in range(block.shape[1]):
            total <<= 1
            for group, table in enumerate(tables):
                total += table[block[:, plane, group]]
            if plane == 0:  # the sign's plane counts negative
                total *= -1
        found[:, at:at + len(block)] = total.T
    return found


def highest(values: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest values, highest first, ties by index."""
    if len(values) > k:
        least = np.partition(values, len(values) - k)[len(values) - k]
        chosen = np.concatenate([np.flatnonzero(values > least), np.flatnonzero(values == least)])[:k]
    else:
        chosen = np.arange(len(values))
    return chosen[np.argsort(-values[chosen], kind="stable")]


def _planes(column: pa.ChunkedArray, bits: int) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), bits, -1)


def _scored(cell: pa.Table, asked: pa.Table, bits: int, same_label: bool):
    """(anchor's place, candidate ids, scores) of all asked anchors; candidates share the anchor's label, or have another one."""
    if not len(cell) or not len(asked):
        return
    cell = cell.sort_by("vec_id")
    ids, planes, anchors = cell.column("vec_id").to_numpy(), _planes(cell.column("planes"), bits), from_planes(_planes(asked.column("planes"), bits))
    labels = pa.concat_arrays([part.column("label").combine_chunks() for part in (cell, asked)]).dictionary_encode().indices.to_numpy()
    labels, own = labels[:len(cell)], labels[len(cell):]
    for group in [np.flatnonzero(own == label) for label in np.unique(own)] if same_label else [np.arange(len(asked))]:
        met = np.flatnonzero(labels == own[group[0]]) if same_label else np.arange(len(cell))
        for block in np.split(group, range(ANCHOR_BLOCK, len(group), ANCHOR_BLOCK)):
            for anchor, row in zip(block, scores(subset_sums(anchors[block]), planes[met])):
                kept = slice(None) if same_label else labels != own[anchor]
                yield anchor, ids[met][kept], row[kept]


def _best_positives(bits: int, k: int):
    """Function of a cell and its anchors: the k best rows of each anchor's label, but for the anchor."""

    def chosen(cell: pa.Table, asked: pa.Table) -> pa.Table:
        rows = {"anchor_id": [], "positive_id": [], "positive_score": []}
        anchor_ids = asked.column("vec_id").to_pylist()
        for anchor, ids, row in _scored(cell, asked, bits, True):
            row, ids = row[ids != anchor_ids[anchor]], ids[ids != anchor_ids[anchor]]
            best = highest(row, k)
            rows["anchor_id"] += [anchor_ids[anchor]] * len(best)
            rows["positive_id"] += ids[best].tolist()
            rows["positive_score"] += row[best].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in rows.items()})

    return chosen


def _best_negatives(bits: int, k: int, band: tuple[int, int]):
    """Function of a cell and its anchors with positives: for each positive the k best rows of other labels in its band."""

    def chosen(cell: pa.Table, asked: pa.Table) -> pa.Table:
        rows = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        anchor_ids, positives = asked.column("vec_id").to_pylist(), asked.column("positives").to_pylist()
        for anchor, ids, row in _scored(cell, asked, bits, False):
            for positive in positives[anchor]:
                score = positive["positive_score"]
                inside = np.flatnonzero((row >= -(-band[0] * score // 100)) & (row <= band[1] * score // 100))
                best = inside[highest(row[inside], k)]
                for name, value in (("anchor_id", anchor_ids[anchor]), *positive.items()):
                    rows[name] += [value] * len(best)
                rows["negative_id"] += ids[best].tolist()
                rows["negative_score"] += row[best].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in rows.items()})

    return chosen


def _packed(vectors: DataFrame, scale: int, bits: int, width: int) -> DataFrame:
    """(vec_id, label string, planes binary), one row for each vec_id."""

    def packed(batches):
        for batch in batches:
            planes = bit_planes(floored(batch.column("vector"), scale, width), bits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in planes], pa.binary())],
                                             ["vec_id", "label", "planes"])

    rows = vectors.withColumn("label", F.col("label").cast("string")).mapInArrow(packed, "vec_id bigint, label string, planes binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row")).select("vec_id", "row.*")


def mine(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id.
    Each component becomes floor(scale * component); a score is the inner product with
    the anchor.  An anchor's positives are the best ``positives`` other rows of its
    label.  The negatives of a positive are the best ``negatives`` rows of other labels
    that score between ``band`` percent of the positive.  Equal scores rank by vec_id.

    Rows without an id, label or vector, and vectors with a null, NaN or infinite
    component take no part.  Shorter vectors count as ending in zeros.  Rows that share
    a vec_id count once, as the one with the least label.  Scores beyond 64 bits raise an error.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors).filter("vec_id IS NOT NULL AND label IS NOT NULL")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), largest_component(F.col("vector")).alias("largest")).first()
    width, bits = max(8, -(-(size.width or 0) // 8) * 8), ceil(scale * (size.largest or 0) + 1).bit_length() + 1
    if width << 2 * (bits - 1) >= 1 << 63:
        raise ValueError("components are too large for exact scores")
    packed = stored(_packed(rows, scale, bits, width), "bit-planes")

    # Rows lie in cells by label; a large label is spread over several cells, so both its rows and its anchors are.
    cells = max(ceil(size.rows / CELL_ROWS), spark.sparkContext.defaultParallelism)
    most = packed.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    spread = max(1, min(cells, ceil(most * cells / max(1, size.rows))))

    def cell_of(part):
        return F.pmod(F.xxhash64("label", part), F.lit(cells)).cast("int")

    placed = packed.withColumn("cell", cell_of(F.pmod(F.xxhash64("vec_id"), F.lit(spread)).cast("int")))
    anchors = packed.filter(is_anchor)
    copies = max(1, ceil(anchors.count() / TASK_ANCHORS))
    task = F.pmod(F.xxhash64("vec_id"), F.lit(copies)).cast("int")
    candidates = placed.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("cell", "task")

    def visit(visits: DataFrame, choose, schema: str) -> DataFrame:
        return candidates.cogroup(visits.withColumn("task", task).groupBy("cell", "task")).applyInArrow(choose, schema)

    own_cells = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(spread - 1)), cell_of))
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint"
    found = visit(anchors.withColumn("cell", F.explode(own_cells)), _best_positives(bits, positives), schema)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = (found.withColumn("place", place).filter(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = stored(anchors.join(best, "vec_id"), "anchors-with-positives")

    everywhere = asked.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    found = visit(everywhere, _best_negatives(bits, negatives, band), f"{schema}, negative_id bigint, negative_score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
