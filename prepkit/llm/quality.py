"""Text quality from document statistics: kernel ridge scores by random Fourier features, calibrated.

Cosines of random projections approximate a Gaussian kernel over the statistics,
so a linear ridge fit on them is a kernel fit.  Its normal equations are sums over
rows: each partition sums its own and Spark adds them up, whatever the number of
labelled rows.  Isotonic regression on rows kept out of the fit turns the ridge
values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 256
RIDGE = 1e-4
SEED = 20
# One labelled row in so many calibrates instead of fitting.
CALIBRATION_ONE_IN = 5
# Ridge values are binned to this step before isotonic regression.
BIN = 0.002

# Bytes by class, as text: letters of other scripts count by their UTF-8 bytes.
BYTE_CLASSES = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digit": range(0x30, 0x3A),
    "space": b" \t\r",
    "line end": b"\n",
    "sentence punctuation": b".,;:?'-()\"",
    "exclamation": b"!",
    "other symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "not ASCII": range(0x80, 0x100),
}
_CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)))
for _column, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members), _column] = 1
STATISTICS = len(BYTE_CLASSES) + 6


def statistics(text: bytes | None) -> np.ndarray:
    """Statistics of one whole UTF-8 text; zeros when it is null or empty."""
    if not text:
        return np.zeros(STATISTICS)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE / len(text)
    words, lines = text.split(), text.split(b"\n")
    distinct = set(words)
    n = max(1, len(words))
    rest = [np.log1p(len(text)) / 4, np.log1p(len(text) / n), np.log1p(len(distinct)) / np.log1p(n),
            len(distinct) / n, len(set(lines)) / len(lines), np.log1p(sum(map(len, distinct)) / max(1, len(distinct)))]
    return np.concatenate([np.sqrt(shares), rest])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats array<double>) of every row of ``docs`` (doc_id, text)."""

    def measured(batches):
        for batch in batches:
            stats = [statistics(text.as_py()) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(measured, f"doc_id {ids}, stats array<double>")


@dataclass
class QualityModel:
    """Scaling of the statistics, ridge weights and calibration curve; all sizes are fixed."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel as wide as the scaled statistics, and a constant."""
        rng = np.random.default_rng(SEED)
        directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), *self.curve)


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of the outer products of (features, label) over all rows, as one square matrix."""

    def partial(batches):
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            x = np.hstack([model.features(_matrix(batch.column("stats"))), batch.column("label").to_numpy()[:, None]])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"line": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    def added(lines: pa.Table) -> pa.Table:
        total = np.sum(lines.column("sums").to_pylist(), axis=0)
        return pa.table({"line": lines.column("line")[:1], "sums": [total]})

    sums = rows.mapInArrow(partial, "line int, sums array<double>").groupBy("line").applyInArrow(added, "line int, sums array<double>")
    lines = {r.line: r.sums for r in sums.collect()}
    return np.array([lines[i] for i in range(len(lines))]) if lines else np.zeros((FEATURES + 2, FEATURES + 2))


def isotonic(values: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve through the positive shares of bins in ascending order (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, positive, count in zip(values, positives, counts):
        blocks.append([value * count, positive, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every row of ``stats`` (doc_id, stats) that ``labels`` (doc_id, label 0 to 1) marks.

    Null labels and ids teach nothing; an id labelled more than once counts with its
    mean label.  Without any labelled row every score is 0.5.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.avg("label").alias("label"))
    rows = stats.join(known, "doc_id").select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_ONE_IN)) == 0).alias("calibrates"))
    moments = rows.select(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    mean, scale = np.nan_to_num(np.array(moments, float)).reshape(2, STATISTICS)
    model = QualityModel(mean, np.maximum(scale, 1e-3), np.zeros(FEATURES + 1))
    total = _normal_equations(rows.filter("NOT calibrates").select("stats", "label"), model)
    n = total[-2, -2]
    if not n:
        return model
    penalty = np.diag([RIDGE * n] * FEATURES + [0.0])
    model.weights = np.linalg.lstsq(total[:-1, :-1] + penalty, total[:-1, -1], rcond=None)[0]

    def valued(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"value": model.ridge(_matrix(batch.column("stats"))), "label": batch.column("label")})

    bins = (rows.filter("calibrates").select("stats", "label").mapInArrow(valued, "value double, label double")
            .groupBy(F.round(F.col("value") / BIN).alias("bin"))
            .agg(F.avg("value").alias("value"), F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy("bin").collect())
    if bins:
        model.curve = isotonic(*(np.array([r[k] for r in bins], float) for k in ("value", "positive", "n")))
    else:
        model.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``stats``."""

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch.column("stats"))))], ["doc_id", "score"])

    return stats.mapInArrow(scored, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def score_of(text: Column, model: QualityModel) -> Column:
    """Score of a text column, for filtering rows where they are."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts.cast(pa.binary())]).reshape(-1, STATISTICS)))

    return scored(text.cast("string"))
