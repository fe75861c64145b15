"""Smoothed next-word model: interpolated Kneser-Ney trigrams (Chen and Goodman 1999).

A word's probability after two others is discounted and shared with the probability
after one, and that with the share of different words it follows.  All tables are
grouped counts; a context's total and number of followers are counted, not windowed, so
a context that most of the vocabulary follows is combined before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.ngram import sequences

DISCOUNT = 0.75
TABLES = ("trigrams", "pairs", "bigrams", "words", "tokens")


def trigrams(sequence: Column) -> Column:
    """Array of (before, context, token) structs of three adjacent elements."""
    return F.arrays_zip(*(F.slice(sequence, start, F.size(sequence) - 2).alias(name) for start, name in enumerate(("before", "context", "token"), 1)))


@dataclass
class SmoothedModel:
    """Counts of a fitted model, one table for each kind of context.

    ``trigrams`` (before, context, token, n) and ``bigrams`` (context, token, n) hold what follows
    what; ``pairs`` (before, context) and ``words`` (context) hold each context's total and
    its number of different followers; ``tokens`` (token, n) counts the words before each token.
    """

    trigrams: DataFrame
    pairs: DataFrame
    bigrams: DataFrame
    words: DataFrame
    tokens: DataFrame

    @staticmethod
    def fit(lines: DataFrame, path: str) -> "SmoothedModel":
        """Count the pairs of lines (inputs, targets), repeats included, and save the tables below ``path``."""
        spark = lines.sparkSession

        def saved(name: str, table: DataFrame) -> DataFrame:
            table.write.parquet(f"{path}/{name}")
            return spark.read.parquet(f"{path}/{name}")

        def contexts(table: DataFrame, *key: str) -> DataFrame:
            return table.groupBy(*key).agg(F.sum("n").alias("total"), F.count("*").alias("followers"))

        three = saved("trigrams", sequences(lines).select(F.explode(trigrams(F.col("sequence"))).alias("g")).groupBy("g.before", "g.context", "g.token").agg(F.count("*").alias("n")))
        # Every pair of adjacent tokens ends a trigram, but for the first two of a line.
        first = sequences(lines).select(*(F.element_at("sequence", F.lit(i)).alias(name) for i, name in enumerate(("context", "token"), 1))).distinct()
        two = saved("bigrams", three.groupBy("context", "token").agg(F.count("*").alias("n")))
        tokens = two.select("context", "token").unionByName(first).distinct().groupBy("token").agg(F.count("*").alias("n"))
        return SmoothedModel(three, saved("pairs", contexts(three, "before", "context")), two, saved("words", contexts(two, "context")), saved("tokens", tokens))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SmoothedModel":
        return SmoothedModel(*(spark.read.parquet(f"{path}/{name}") for name in TABLES))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """(before, context, token, log_prob) of distinct ``grams`` (before, context, token)."""
        seen = self.tokens.agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).first()

        def named(table: DataFrame, level: str) -> DataFrame:
            return table.withColumnsRenamed({c: f"{c}_{level}" for c in ("n", "total", "followers")})

        met = (grams.join(named(self.trigrams, "3"), ["before", "context", "token"], "left").join(named(self.pairs, "3"), ["before", "context"], "left")
               .join(named(self.bigrams, "2"), ["context", "token"], "left").join(named(self.words, "2"), "context", "left")
               .join(named(self.tokens, "1"), "token", "left"))

        def shared(level: int, shorter: Column) -> Column:
            count, total, followers = (F.col(f"{name}_{level}") for name in ("n", "total", "followers"))
            return F.when(total.isNull(), shorter).otherwise((F.greatest(F.coalesce(count, F.lit(0)) - DISCOUNT, F.lit(0.0)) + DISCOUNT * followers * shorter) / total)

        unseen = DISCOUNT * seen.kinds / (seen.kinds + 1)
        alone = (F.greatest(F.coalesce("n_1", F.lit(0)) - DISCOUNT, F.lit(0.0)) + unseen) / F.lit(seen.total)
        return met.select("before", "context", "token", F.log(shared(3, shared(2, alone))).alias("log_prob"))

    def score(self, lines: DataFrame) -> DataFrame:
        """(book_id, line_no, positions, log_prob): natural log-probability of each pair's target words and end mark."""
        sequence = F.col("sequence")
        scored = F.slice(trigrams(sequence), F.array_position(sequence, F.lit("<sep>")).cast("int") - 1, F.size(sequence))
        places = sequences(lines, "book_id", "line_no").select("book_id", "line_no", F.explode(scored).alias("g")).select("book_id", "line_no", "g.*")
        probabilities = self.log_probabilities(places.select("before", "context", "token").distinct())
        return places.join(probabilities, ["before", "context", "token"]).groupBy("book_id", "line_no").agg(
            F.count("*").cast("int").alias("positions"), F.sum("log_prob").alias("log_prob"))
