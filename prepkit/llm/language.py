"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

Trained with follow-the-regularised-leader, whose elastic-net penalties leave most
weights at zero.  Rows are spread at random, so that every partition meets all
languages.  In each of a few rounds, partitions learn from their own rows in one
streaming pass, starting from the row-weighted average of what all had learned before.
A temperature fitted on rows that were kept out turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.storage import stored

UNKNOWN = "und"
SLOTS = 1 << 16
NGRAMS = (1, 2, 3)
# Characters hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 20
STEP, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.01
ROUNDS = 3
# One labelled row in so many fits the temperature.
# Rows that a language is learned from, at most, and the seed that draws them.
ROWS_PER_LANGUAGE, SAMPLE_SEED = 10_000, 7
CALIBRATION_ONE_IN = 10
TEMPERATURES = np.geomspace(0.02, 20, 91)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(slots, counts) of the hashed character n-grams of a whole text; nothing if it has no letter.

    Text is lower-cased and everything between letters counts as one border character.
    """
    total = np.zeros(SLOTS, np.int64)
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(points), BLOCK):
        block = points[at:at + BLOCK]
        is_letter = _letters()[block]
        if not is_letter.any():
            continue
        kept = is_letter.copy()
        kept[1:] |= is_letter[:-1]
        framed = np.concatenate([[0], np.where(is_letter, block, 0)[kept], [0]]).astype(np.uint64)
        blocks = []
        for n in NGRAMS:
            hashed = np.full(max(0, len(framed) - n + 1), n, np.uint64)
            for k in range(n):
                hashed = (hashed ^ framed[k:len(framed) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            blocks.append(hashed >> np.uint64(48))
        total += np.bincount(np.concatenate(blocks).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(total)
    return slots, total[slots]


@dataclass
class LanguageModel:
    """Inverse document frequencies, weights (slot, language) and temperature; sizes do not depend on the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[slots]
        return values / max(1e-12, np.linalg.norm(values))

    def scores(self, text: str | None) -> np.ndarray | None:
        slots, counts = ngram_counts(text)
        return self.vector(slots, counts) @ self.weights[slots] if len(slots) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        scores = self.scores(text) if self.languages else None
        if scores is None:
            return UNKNOWN, 0.0
        chances = _softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def counted(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total[ngram_counts(text.as_py())[0]] += 1
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slots, "n": total[slots]})

    sums = docs.select("text").mapInArrow(counted, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(SLOTS)
    for row in sums.collect():
        frequencies[row.slot] = row.n
    return frequencies


class _Learner:
    """Follow-the-regularised-leader state: of one partition, or the average of all."""

    def __init__(self, pull: np.ndarray, squares: np.ndarray):
        self.pull, self.squares = pull, squares

    def weights(self, slots=slice(None)) -> np.ndarray:
        pull, roots = self.pull[slots], np.sqrt(self.squares[slots])
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((SMOOTHING + roots) / STEP + L2)

    def learn(self, slots: np.ndarray, values: np.ndarray, language: int) -> None:
        weights = self.weights(slots)
        error = _softmax(values @ weights)
        error[language] -= 1
        gradient = values[:, None] * error
        before = self.squares[slots]
        after = before + gradient ** 2
        self.pull[slots] += gradient - (np.sqrt(after) - np.sqrt(before)) / STEP * weights
        self.squares[slots] = after


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` in random order over all partitions, stored; copies of a text part as well."""
    spread = rows.select("text", "lang", F.xxhash64("text", F.monotonically_increasing_id()).alias("place"))
    return stored(spread.repartition("place").sortWithinPartitions("place").drop("place"), "language-rows")


def _learned_weights(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """Weights after all rounds over ``rows``, which must be spread."""
    shape = SLOTS, len(model.languages)
    average = _Learner(np.zeros(shape), np.zeros(shape))
    for _ in range(ROUNDS):
        average = _next_average(rows, model, average)
    return average.weights()


def _next_average(rows: DataFrame, model: LanguageModel, average: _Learner) -> _Learner:
    """Row-weighted average of the states that partitions reach from ``average``, each in one pass over its rows."""
    index = {language: i for i, language in enumerate(model.languages)}
    shared = rows.sparkSession.sparkContext.broadcast((model, average))

    def learned(batches):
        model, average = shared.value
        learner, n = _Learner(average.pull.copy(), average.squares.copy()), 0
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("lang")):
                slots, counts = ngram_counts(text.as_py())
                if len(slots):
                    learner.learn(slots, model.vector(slots, counts), index[language.as_py()])
                    n += 1
        slots, languages = np.nonzero(learner.squares * n)
        yield pa.RecordBatch.from_pydict({"slot": np.append(slots, -1), "lang": np.append(languages, 0),
                                          "pull": np.append(learner.pull[slots, languages] * n, float(n)),
                                          "squares": np.append(learner.squares[slots, languages] * n, float(n))})

    sums = (rows.mapInArrow(learned, "slot bigint, lang bigint, pull double, squares double").groupBy("slot", "lang")
            .agg(F.sum("pull").alias("pull"), F.sum("squares").alias("squares")).toArrow())
    slots, languages, pulls, squares = (sums.column(c).to_numpy() for c in ("slot", "lang", "pull", "squares"))
    n, used = max(1.0, pulls[slots < 0].sum()), slots >= 0
    result = _Learner(np.zeros_like(average.pull), np.zeros_like(average.squares))
    result.pull[slots[used], languages[used]] = pulls[used] / n
    result.squares[slots[used], languages[used]] = squares[used] / n
    return result


def _fitted_temperature(rows: DataFrame, model: LanguageModel) -> float:
    """The temperature with the highest likelihood of the rows' languages."""
    index = {language: i for i, language in enumerate(model.languages)}

    def losses(batches):
        total = np.zeros(len(TEMPERATURES))
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("lang")):
                scores = model.scores(text.as_py())
                if scores is not None:
                    total -= np.log(_softmax(scores / TEMPERATURES[:, None])[:, index[language.as_py()]] + 1e-12)
        yield pa.RecordBatch.from_pydict({"t": np.arange(len(total)), "loss": total})

    best = rows.mapInArrow(losses, "t bigint, loss double").groupBy("t").agg(F.sum("loss").alias("loss")).orderBy("loss", "t").first()
    return float(TEMPERATURES[best.t]) if best and best.loss else 1.0


def fit(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of ``docs`` (text, lang) that have both; other columns are ignored.

    A language with more than about ``rows_per_language`` rows is learned from a random
    sample of that size, any other one from all of its rows.
    """
    rows = docs.select(F.col("text").cast("string").alias("text"), "lang").dropna()
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    model = LanguageModel(list(counts), np.ones(SLOTS), np.zeros((SLOTS, len(counts))))
    if counts:
        share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
        rows = _spread(rows.filter(F.rand(SAMPLE_SEED) < share[F.col("lang")]))
        frequencies = _document_frequencies(rows)
        model.idf = np.log((1 + frequencies.max()) / (1 + frequencies)) + 0.1
        kept_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_ONE_IN)) == 0
        model.weights = _learned_weights(rows.filter(~kept_out), model)
        model.temperature = _fitted_temperature(rows.filter(kept_out), model)
    return model


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when the model knows no language.  Repeated rows repeat in the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detected(batches):
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        detected, f"doc_id {ids}, lang_pred string, score double")
