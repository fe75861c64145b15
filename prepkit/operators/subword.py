"""Subword vocabulary by pair merging (Sennrich et al. 2016) and greedy longest-match encoding.

The corpus is reduced to a table of distinct marked words with their counts.
Each round counts adjacent symbol pairs over that table with one grouped
aggregate, takes several of the most frequent pairs whose occurrences cannot
overlap, and rewrites every word in one left-to-right pass (a small helper run
in Arrow batches, constant work per symbol).
Only the chosen pairs reach Spark's driver.  The word table's lineage is cut after
every round.

Encoding reads every text once: a small longest-prefix helper over the broadcast
vocabulary turns its marked words into ids where the text lies.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.session import cut_lineage

MARK = "_"
PAD, EOS = "<pad>", "<EOS>"
RESERVED = (PAD, EOS)



def merge_symbols(symbols, merges: set) -> list[str]:
    """One left-to-right pass joining every adjacent (previous, next) pair that is in ``merges``.

    Pairs chosen in one round never chain, so a single pass applies all of them.
    """
    out: list[str] = []
    for s in symbols:
        if out and (out[-1], s) in merges:
            out[-1] = out[-1] + s
        else:
            out.append(s)
    return out


def rewrite_words(table: DataFrame, merges: list[tuple[str, str]]) -> DataFrame:
    """Apply a round's merges to every word of the (symbols, n) table, in Arrow batches."""
    bc = table.sparkSession.sparkContext.broadcast(set(merges))

    def run(batches):
        chosen = bc.value
        for pdf in batches:
            yield pd.DataFrame({"symbols": [merge_symbols(list(s), chosen) for s in pdf["symbols"]],
                                "n": pdf["n"]})

    return table.mapInPandas(run, "symbols array<string>, n bigint")


def marked_words(texts: DataFrame, column: str) -> DataFrame:
    """word, n: every space-separated word of the texts with the end marker, counted."""
    w = F.explode(F.split(F.trim(F.col(column)), " +")).alias("word")
    return (texts.select(w).filter(F.col("word") != "")
            .select(F.concat(F.col("word"), F.lit(MARK)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _choose(candidates: list, limit: int) -> list[tuple[str, str]]:
    """The most frequent pairs whose occurrences cannot overlap.

    Two pairs can share a symbol occurrence only in a chain, where one pair's
    right symbol is the other's left; pairs with the same left (or the same
    right) symbol never overlap, so both may be merged in one round.
    """
    chosen, lefts, rights = [], set(), set()
    for x, y, _ in candidates:
        if len(chosen) >= limit:
            break
        if x in rights or y in lefts or x == y and (x in lefts or x in rights):
            continue
        chosen.append((x, y))
        lefts.add(x)
        rights.add(y)
    return chosen


def fit_vocabulary(words: DataFrame, target: int = 8192) -> list[str]:
    """Tokens in id order: the reserved two, the characters, then merged symbols in merge order.

    Merging goes on until the target is reached or no pair of symbols occurs twice.
    """
    spark: SparkSession = words.sparkSession
    table = cut_lineage(words.select(F.split("word", "").alias("symbols"), F.col("n").cast("bigint")))
    chars = sorted(r["c"] for r in table.select(F.explode("symbols").alias("c")).distinct().collect())
    vocab = list(RESERVED) + chars
    seen = set(vocab)
    while (room := target - len(vocab)) > 0:
        limit = min(room, max(32, len(vocab) // 2))
        pairs = (table.select(F.explode(F.arrays_zip(F.slice("symbols", 1, F.size("symbols") - 1).alias("x"),
                                                     F.slice("symbols", 2, F.size("symbols")).alias("y"))).alias("p"),
                              "n")
                 .groupBy(F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(F.sum("n").alias("count"))
                 .filter(F.col("count") >= 2))
        top = pairs.orderBy(F.col("count").desc(), "x", "y").limit(4 * limit).collect()
        if not top:
            break
        merges = _choose([(r["x"], r["y"], r["count"]) for r in top], limit)
        added = 0
        for x, y in merges:
            if x + y not in seen and added < room:
                seen.add(x + y)
                vocab.append(x + y)
                added += 1
        table = cut_lineage(rewrite_words(table, merges))
    return vocab


def vocabulary_frame(spark: SparkSession, tokens: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(tokens)), "id int, token string")


def _encoder(tokens: list[str]):
    index = {t: i for i, t in enumerate(tokens) if t not in RESERVED}
    longest = max((len(t) for t in index), default=1)

    def encode(word: str) -> list[int]:
        ids, i = [], 0
        while i < len(word):
            for j in range(min(len(word), i + longest), i, -1):
                if word[i:j] in index:
                    ids.append(index[word[i:j]])
                    i = j
                    break
            else:
                ids.append(len(tokens) + ord(word[i]))
                i += 1
        return ids

    return encode


def encode_texts(rows: DataFrame, keys: list[str], columns: list[str], tokens: list[str]) -> DataFrame:
    """For each text column, the ids of its marked words in order followed by the end id 1.

    A character that the vocabulary lacks gets an id of its own after all tokens: their number plus its code point.

    One pass over Arrow batches, without a shuffle; the vocabulary is broadcast, and
    its size is the target of ``fit_vocabulary``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokens)
    schema = rows.select(*keys).schema
    for column in columns:
        schema = schema.add(f"{column}_ids", T.ArrayType(T.IntegerType()))

    def run(batches):
        encode = lru_cache(maxsize=100_000)(_encoder(shared.value))
        for pdf in batches:
            out = pdf[keys].copy()
            for column in columns:
                out[f"{column}_ids"] = [[i for word in (text or "").split(" ") if word for i in encode(word + MARK)] + [1]
                                        for text in pdf[column]]
            yield out

    return rows.select(*keys, *columns).mapInPandas(run, schema)


def decode(ids: list[int], tokens: list[str]) -> str:
    """Text of an id sequence: tokens before the end id, the marker read as a space, final space dropped."""
    body = []
    for i in ids:
        if i == 1:
            break
        body.append(tokens[i] if i < len(tokens) else chr(i - len(tokens)))
    text = "".join(body).replace(MARK, " ")
    return text[:-1] if text.endswith(" ") else text
