"""Next-line decoder evaluation: token accuracy, perplexity, BLEU (Papineni et al. 2002), ROUGE (Lin 2004).

Every statistic is first computed per row with Spark's higher-order array functions, so
the work is embarrassingly parallel; one grouped aggregate per model then sums the
per-row counts.  No n-gram table is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ORDER = 4


def tokens(text: Column) -> Column:
    """Split at runs of white space; NULL or blank text gives an empty array."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), "^\\s+|\\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\\s+"))


def ngrams(toks: str, n: int) -> str:
    """SQL expression: the n-grams of a token array, joined by single spaces."""
    return (f"IF(size({toks}) >= {n}, transform(sequence(0, size({toks}) - {n}), "
            f"i -> array_join(slice({toks}, i + 1, {n}), ' ')), array())")


def clipped_matches(cand: str, ref: str) -> str:
    """SQL expression: sum over distinct candidate grams of min(count in candidate, count in target)."""
    return (f"aggregate(array_distinct({cand}), 0, (acc, g) -> acc + "
            f"least(size(filter({cand}, x -> x = g)), size(filter({ref}, x -> x = g))))")


# Length of the longest common subsequence of c and t (Hunt and Szymanski 1977).  The running array holds, for each
# length reached, the earliest place in t where a common subsequence of that length can end.
LCS_LENGTH = """
size(aggregate(transform(c, x -> filter(sequence(0, size(t)), j -> get(t, j) = x)), CAST(array() AS array<int>),
  (ends, places) -> array_compact(transform(sequence(0, size(ends)), k ->
    least(get(ends, k), array_min(filter(places, p -> k = 0 OR p > get(ends, k - 1))))))))
"""


def f_score(m: Column, cand_total: Column, ref_total: Column) -> Column:
    p = F.when(cand_total > 0, m / cand_total)
    r = F.when(ref_total > 0, m / ref_total)
    return F.when((m > 0) & p.isNotNull() & r.isNotNull(), 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def row_statistics(decoded: DataFrame) -> DataFrame:
    """Per-row counts behind every metric, keyed by model_name."""
    staged = decoded.select(
        "model_name", "target_ids", "predicted_ids", "target_rank", "target_logprob",
        tokens(F.col("decoded_line")).alias("c"), tokens(F.col("target_line")).alias("t"))
    t, p = F.col("target_ids"), F.col("predicted_ids")
    hits = F.aggregate(F.zip_with(t, p, lambda a, b: F.when(a.isNotNull() & (a == b), 1).otherwise(0)),
                       F.lit(0), lambda acc, v: acc + v)
    cols = [
        F.col("model_name"),
        F.coalesce(F.size(t), F.lit(0)).alias("positions"),
        F.coalesce(hits, F.lit(0)).alias("hits"),
        F.coalesce(F.size(F.filter(F.col("target_rank"), lambda r: r <= 5)), F.lit(0)).alias("top5"),
        ((F.coalesce(hits, F.lit(0)) == F.size(t)) & (F.size(p) == F.size(t))).cast("int").alias("whole"),
        F.coalesce(F.aggregate(F.col("target_logprob"), F.lit(0.0), lambda acc, v: acc + v), F.lit(0.0))
        .alias("logprob_sum"),
        F.coalesce(F.size(F.col("target_logprob")), F.lit(0)).alias("logprob_n"),
        F.size("c").alias("cand_len"), F.size("t").alias("ref_len"),
    ]
    for n in range(1, MAX_ORDER + 1):
        cols.append(F.expr(clipped_matches(ngrams("c", n), ngrams("t", n))).alias(f"m{n}"))
        cols.append(F.greatest(F.size("c") - n + 1, F.lit(0)).alias(f"g{n}"))
    cols.append(F.greatest(F.size("t") - 1, F.lit(0)).alias("ref_bigrams"))
    cols.append(F.expr(LCS_LENGTH).alias("lcs"))
    stats = staged.select(*cols)
    return stats.withColumn("rouge_2_f", f_score(F.col("m2").cast("double"), F.col("g2"), F.col("ref_bigrams"))) \
        .withColumn("rouge_l_f", f_score(F.col("lcs").cast("double"), F.col("cand_len"), F.col("ref_len")))


def per_model(stats: DataFrame) -> DataFrame:
    """Sum the per-row counts per model and derive every metric."""
    sums = [F.count(F.lit(1)).alias("rows"), F.sum("positions").alias("positions"), F.sum("hits").alias("_hits"),
            F.sum("top5").alias("_top5"), F.sum("whole").alias("_whole"), F.sum("logprob_sum").alias("_lp"),
            F.sum("logprob_n").alias("_lpn"), F.sum("cand_len").alias("_c"), F.sum("ref_len").alias("_r"),
            F.avg("rouge_2_f").alias("rouge_2"), F.avg("rouge_l_f").alias("rouge_l")]
    for n in range(1, MAX_ORDER + 1):
        sums += [F.sum(f"m{n}").alias(f"_m{n}"), F.sum(f"g{n}").alias(f"_g{n}")]
    agg = stats.groupBy("model_name").agg(*sums)
    has = F.col("positions") > 0
    out = agg.select(
        "model_name", F.col("rows").cast("bigint"), F.col("positions").cast("bigint"),
        F.when(has, F.col("_hits") / F.col("positions")).alias("accuracy"),
        F.when(has, F.col("_top5") / F.col("positions")).alias("accuracy_top5"),
        F.when(has, F.col("_whole") / F.col("rows")).alias("accuracy_per_sequence"),
        F.when(F.col("_lpn") > 0, F.col("_lp") / F.col("_lpn")).alias("neg_log_perplexity"),
        *[F.when(F.col(f"_g{n}") > 0, F.col(f"_m{n}") / F.col(f"_g{n}")).otherwise(F.lit(0.0)).alias(f"p{n}")
          for n in range(1, MAX_ORDER + 1)],
        F.when(F.col("_c") > F.col("_r"), F.lit(1.0)).when(F.col("_c") == 0, F.lit(0.0))
        .otherwise(F.exp(1 - F.col("_r") / F.col("_c"))).alias("bp"),
        F.col("_c").alias("_c"), "rouge_2", "rouge_l")
    any_zero = F.lit(False)
    for n in range(1, MAX_ORDER + 1):
        any_zero = any_zero | (F.col(f"p{n}") == 0)
    log_mean = sum(F.log(F.col(f"p{n}")) for n in range(1, MAX_ORDER + 1)) / F.lit(float(MAX_ORDER))
    bleu = F.when(any_zero | (F.col("_c") == 0), F.lit(0.0)).otherwise(F.col("bp") * F.exp(log_mean))
    return out.withColumn("bleu", bleu).drop("_c")
