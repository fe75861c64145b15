"""Next-line sequence jobs: bigram model, beam-search completion, subword vocabulary and encoding, tuning."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import ngram
from prepkit.operators import subword as sw
from prepkit.operators.smoothing import SmoothedModel
from prepkit.plans.verse import line_pair_dataset, line_pair_rows, normalize_prompts
from prepkit.session import cut_lineage, job_dir, stored, table


def train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_pair_rows(spark, data_dir).filter(F.col("split") == "train")


def fit_next_line_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word bigram table over `<s> input <sep> target </s>` of the train pairs, saved as a table."""
    model = ngram.bigram_table(train_pairs(spark, data_dir))
    path = output or job_dir(spark, "next_line_model")
    model.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("context", "token", "n", "prob")


def score_held_out_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Held-out pairs scored word by word under the next-line model of the train pairs.

    Writes the scores, and beside them a report of accuracy, top-5 accuracy and the share of
    lines whose every word is the model's first choice.
    """
    base = output or job_dir(spark, "held_out_lines")
    pairs = cut_lineage(line_pair_rows(spark, data_dir))
    model = ngram.bigram_table(pairs.filter(F.col("split") == "train"))
    ngram.score_targets(pairs.filter(F.col("split") != "train"), model).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    hits = {k: F.size(F.filter("target_rank", lambda r: r <= k)) for k in (1, 5)}
    positions = F.size("target_rank")
    (scores.agg((F.sum(hits[1]) / F.sum(positions)).alias("accuracy"), (F.sum(hits[5]) / F.sum(positions)).alias("accuracy_top5"),
                F.avg((hits[1] == positions).cast("int")).alias("accuracy_per_sequence"))
     .coalesce(1).write.parquet(f"{base}/report"))
    return scores


def smoothed_line_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Held-out pairs scored by a smoothed trigram model of the train pairs, which sees how the input line ends.

    Saves the model's tables, the scores, and the mean log-probability per position over all held-out pairs.
    """
    base = output or job_dir(spark, "smoothed_line_model")
    pairs = stored(line_pair_rows(spark, data_dir), "line-pairs")
    model = SmoothedModel.fit(pairs.filter(F.col("split") == "train"), f"{base}/model")
    model.score(pairs.filter(F.col("split") != "train")).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    report = scores.agg(F.sum("positions").alias("positions"), (F.sum("log_prob") / F.sum("positions")).alias("mean_log_prob"))
    report.coalesce(1).write.parquet(f"{base}/report")
    return scores


def complete_lines(spark: SparkSession, data_dir: str, width: int = 4, alpha: float = 0.6) -> DataFrame:
    """The most likely next line of every prompt by beam search over the next-line model."""
    pairs = cut_lineage(train_pairs(spark, data_dir))
    max_len = pairs.agg(F.max(F.size(ngram.words(F.col("targets"))))).first()[0] or 1
    prompts = normalize_prompts(spark, data_dir)
    out = ngram.beam_search(prompts, ngram.bigram_table(pairs), width, alpha, max_len,
                            linked=ngram.linked_table(pairs))
    return out.join(prompts, "prompt_id").select("prompt_id", "prompt", "completion", "score")


def decode_prompts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Odd prompt lines, normalised and completed; prompts and completions written side by side."""
    done = complete_lines(spark, data_dir)
    prompts = table(spark, data_dir, "verse_prompts").select("prompt_id", "set_name", "line_no")
    rows = done.join(prompts, "prompt_id").select("prompt_id", "set_name", "line_no", "prompt", "completion")
    path = output or job_dir(spark, "decoded_prompts")
    rows.repartition("set_name").sortWithinPartitions("set_name", "line_no") \
        .select("set_name", "prompt", "completion") \
        .write.mode("errorifexists").options(sep="\t", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False) \
        .partitionBy("set_name").csv(path)
    return rows


def _vocabulary(spark: SparkSession, pairs: DataFrame, target: int) -> list[str]:
    words = sw.marked_words(pairs.select(F.col("inputs").alias("t")).unionByName(
        pairs.select(F.col("targets").alias("t"))), "t")
    return sw.fit_vocabulary(words, target)


def fit_subword_vocabulary(spark: SparkSession, data_dir: str, target: int = 8192) -> DataFrame:
    """Subword vocabulary of about ``target`` entries learned from the train pairs by pair merging."""
    return sw.vocabulary_frame(spark, _vocabulary(spark, train_pairs(spark, data_dir), target))


def encode_pairs(spark: SparkSession, data_dir: str, target: int = 8192) -> DataFrame:
    """Every line pair as subword id sequences with the end id, under the train-pair vocabulary."""
    pairs = cut_lineage(line_pair_rows(spark, data_dir))
    tokens = _vocabulary(spark, pairs.filter(F.col("split") == "train"), target)
    out = sw.encode_texts(pairs, ["book_id", "line_no"], ["inputs", "targets"], tokens)
    return out.select("book_id", "line_no", "inputs_ids", "targets_ids")


def subword_dataset(spark: SparkSession, data_dir: str, target: int = 8192, output: str | None = None) -> DataFrame:
    """Pairs, a vocabulary fitted on train pairs only, and encoded examples written by split and shard."""
    base = output or job_dir(spark, "subword_dataset")
    pairs = cut_lineage(line_pair_dataset(spark, data_dir, output=f"{base}/pairs"))
    tokens = _vocabulary(spark, pairs.filter(F.col("split") == "train"), target)
    sw.vocabulary_frame(spark, tokens).coalesce(1).write.parquet(f"{base}/vocabulary")
    encoded = sw.encode_texts(pairs, ["book_id", "line_no"], ["inputs", "targets"], tokens)
    out = pairs.select("book_id", "line_no", "shard", "split").join(encoded, ["book_id", "line_no"])
    out.write.partitionBy("split", "shard").parquet(f"{base}/examples")
    return spark.read.parquet(f"{base}/examples").select(
        "book_id", "line_no", F.col("shard").cast("int"), "split", "inputs_ids", "targets_ids")


# Search space of the next-line model: additive smoothing (log-float), unigram interpolation weight
# (float), minimum word count (integer) and model order (discrete).
SEARCH_SPACE = {"smoothing": ("log", 1e-3, 1.0), "unigram_weight": ("float", 0.0, 0.5),
                "min_count": ("int", 1, 3), "order": ("choice", [1, 2])}


def draw_trials(n: int, seed: int = 1) -> list[dict]:
    rng = np.random.default_rng(seed)
    trials = []
    for i in range(n):
        t = {"trial_id": str(i)}
        for name, (kind, *args) in SEARCH_SPACE.items():
            if kind == "log":
                t[name] = float(math.exp(rng.uniform(math.log(args[0]), math.log(args[1]))))
            elif kind == "float":
                t[name] = float(rng.uniform(args[0], args[1]))
            elif kind == "int":
                t[name] = int(rng.integers(args[0], args[1] + 1))
            else:
                t[name] = args[0][int(rng.integers(0, len(args[0])))]
        trials.append(t)
    return trials


def held_out_log_likelihood(train_grams: DataFrame, eval_grams: DataFrame, trial: dict) -> float:
    """Mean log-probability per eval token under the smoothed, interpolated model of a trial.

    Both tables hold each (context, token) once with its count ``n``, so the joins never see
    the many repeats of a frequent word.
    """
    unigrams = train_grams.groupBy("token").agg(F.sum("n").alias("u"))
    vocab = unigrams.filter(F.col("u") >= trial["min_count"])
    v = vocab.count() + 1
    total = vocab.agg(F.sum("u")).first()[0] or 0
    alpha, lam = trial["smoothing"], trial["unigram_weight"]
    known = eval_grams.join(vocab.select("token", "u"), "token", "left")
    p_uni = (F.coalesce(F.col("u"), F.lit(0)) + F.lit(alpha)) / F.lit(total + alpha * v)
    if trial["order"] == 1:
        p = p_uni
        scored = known
    else:
        bigrams = train_grams.select("context", "token", F.col("n").alias("b"))
        ctx = train_grams.groupBy("context").agg(F.sum("n").alias("c"))
        scored = known.join(bigrams, ["context", "token"], "left").join(ctx, "context", "left")
        p_bi = (F.coalesce(F.col("b"), F.lit(0)) + F.lit(alpha) * p_uni) / (F.coalesce(F.col("c"), F.lit(0))
                                                                             + F.lit(alpha))
        p = F.lit(1 - lam) * p_bi + F.lit(lam) * p_uni
    return float(scored.agg(F.sum(F.col("n") * F.log(p)) / F.sum("n")).first()[0])


def tune_hyperparameters(spark: SparkSession, data_dir: str, trials: int = 8, seed: int = 1,
                         parallel_trials: int = 4) -> DataFrame:
    """Seeded trials over the next-line model's ranges; each is scored by held-out log-likelihood per token.

    Trials are independent Spark jobs, submitted from up to ``parallel_trials`` driver threads.
    """
    pairs = line_pair_rows(spark, data_dir)
    seq = ngram.pair_sequence(F.col("inputs"), F.col("targets"))
    grams = pairs.select("split", F.explode(ngram.adjacent(seq)).alias("g")).select(
        "split", "g.context", "g.token")
    grams = cut_lineage(grams.groupBy("split", "context", "token").agg(F.count(F.lit(1)).alias("n")))
    train, held = (grams.filter(F.col("split") == split).drop("split") for split in ("train", "eval"))
    drawn = draw_trials(trials, seed)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_trials, len(drawn)))) as pool:
        scores = list(pool.map(lambda t: held_out_log_likelihood(train, held, t), drawn))
    rows = [(t["trial_id"], t["smoothing"], t["unigram_weight"], t["min_count"], t["order"], score)
            for t, score in zip(drawn, scores)]
    best = max(range(len(rows)), key=lambda i: (rows[i][5], -i))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "trial_id string, smoothing double, unigram_weight double, min_count int, "
                                 "order int, objective double, best boolean")
