"""Next-line word bigram model and beam-search decoding (length penalty of Wu et al. 2016).

Fitting is an ``explode`` of adjacent word pairs and one grouped count, then
per-context normalisation.  Decoding is distributed over prompts: each step
joins the live beams with the model table on their last word and keeps the
best ``width`` hypotheses per prompt with a window limit.  The table is first
cut to the ``width`` best tokens of every context, which keeps the search
exact (no beam can place more than ``width`` children in the next beam) and
bounds the join's fan-out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepkit.operators.ordering import with_position
from prepkit.session import cut_lineage

START, SEP, END = "<s>", "<sep>", "</s>"
# Context of a line's first word when it is linked to the previous line's last word.
LINK = "<sep>|"


def words(text: Column) -> Column:
    """Words of a cleaned line, split at runs of spaces."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))


def pair_sequence(inputs: Column, targets: Column) -> Column:
    return F.concat(F.array(F.lit(START)), words(inputs), F.array(F.lit(SEP)), words(targets), F.array(F.lit(END)))


def sequences(lines: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and each pair's token ``sequence``, built once per line and not again for each of its tokens."""
    return lines.select(*keep, pair_sequence(F.col("inputs"), F.col("targets")).alias("sequence"))


def adjacent(seq: Column) -> Column:
    """Array of (context, token) structs of consecutive elements."""
    return F.arrays_zip(*(F.slice(seq, start, F.size(seq) - 1).alias(name) for start, name in enumerate(("context", "token"), 1)))


def bigram_table(pairs: DataFrame) -> DataFrame:
    """context, token, n, prob over the word sequences of all pairs (repeats counted)."""
    grams = sequences(pairs).select(F.explode(adjacent(F.col("sequence"))).alias("g")).select("g.context", "g.token")
    return with_shares(grams.groupBy("context", "token").agg(F.count(F.lit(1)).alias("n")))


def with_shares(counts: DataFrame) -> DataFrame:
    """``prob`` = n over the context's total.

    Totals are summed before they are shuffled and joined back, so no task holds all words that follow one context.
    """
    totals = counts.groupBy("context").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "context").select("context", "token", "n", (F.col("n") / F.col("_total")).alias("prob"))


def linked_table(pairs: DataFrame) -> DataFrame:
    """First target word given the last input word, as extra contexts ``<sep>|word``."""
    iw, tw = words(F.col("inputs")), words(F.col("targets"))
    firsts = pairs.filter((F.size(iw) > 0) & (F.size(tw) > 0)).select(
        F.concat(F.lit(LINK), F.try_element_at(iw, F.lit(-1))).alias("context"), F.element_at(tw, 1).alias("token"))
    return with_shares(firsts.groupBy("context", "token").agg(F.count(F.lit(1)).alias("n")))


def ranked_tokens(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tokens that can follow each context in a line, most frequent first, and where each context's tokens begin.

    The first table has context, token, position and prob, the second context, first and best:
    the position and token ranked 1.  A token's rank is ``position - first + 1``; ties go to the
    smaller token.  Positions are global, so a context that nearly every word follows is still
    sorted by many tasks, and the table isn't shuffled again to turn them into ranks.
    """
    # <sep> is sorted last and dropped afterwards: a filter on ``table`` would reach only one of the two
    # uses of its counts, and Spark would then count all pairs of words twice.
    order = [F.col("context"), F.col("token") == SEP, F.col("n").desc(), F.col("token")]
    placed = with_position(table, order).filter(F.col("token") != SEP).select("context", "token", "position", "prob")
    return placed, placed.groupBy("context").agg(F.min("position").alias("first"), F.min_by("token", "position").alias("best"))


def score_targets(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Each pair's target words and end mark with the model's best token, and the true token's rank and probability.

    ``pairs`` has one row per (book_id, line_no).  The context is the token before, and
    ``<sep>`` for the first.  Rank is NULL and probability 0 for a token never seen after its context.
    """
    grams = adjacent(F.concat(F.array(F.lit(SEP)), words(F.col("targets")), F.array(F.lit(END))))
    places = pairs.select("book_id", "line_no", F.posexplode(grams).alias("place", "g")).select(
        "book_id", "line_no", "place", "g.context", "g.token")
    tokens, contexts = ranked_tokens(table)
    scored = places.join(tokens, ["context", "token"], "left").join(contexts, "context", "left")
    rank = (F.col("position") - F.col("first") + 1).cast("int").alias("rank")
    line = F.array_sort(F.collect_list(F.struct("place", "token", "best", rank, F.coalesce("prob", F.lit(0.0)).alias("prob"))))
    return scored.groupBy("book_id", "line_no").agg(line.alias("line")).select(
        "book_id", "line_no", F.col("line.token").alias("target_tokens"), F.col("line.best").alias("predicted_tokens"),
        F.col("line.rank").alias("target_rank"), F.col("line.prob").alias("target_prob"))


def pruned(table: DataFrame, width: int) -> DataFrame:
    """The ``width`` most probable tokens of every context (ties by token)."""
    rank = F.row_number().over(Window.partitionBy("context").orderBy(F.col("prob").desc(), F.col("token")))
    return table.withColumn("_r", rank).filter(F.col("_r") <= width).select(
        "context", "token", F.log(F.col("prob")).alias("logp"))


def length_penalty(length: Column, alpha: float) -> Column:
    return F.pow((F.lit(5.0) + length) / F.lit(6.0), F.lit(alpha))


def line_ends(table: DataFrame) -> DataFrame:
    """(context, token, prob) with one end mark: the end of an input line ends a line as well."""
    token = F.when(F.col("token") == SEP, END).otherwise(F.col("token"))
    return table.groupBy("context", token.alias("token")).agg(F.sum("prob").alias("prob"))


def best_endings(table: DataFrame) -> DataFrame:
    """(context, ending, logp): the likeliest way from every context to the end mark, the mark included.

    Shortest paths over the table's words: each pass puts a word before the endings known so
    far, until none gets likelier.  Every line ends, so every context has an ending.
    """
    steps = cut_lineage(table.select("context", "token", F.log("prob").alias("step")))
    likeliest = F.max(F.struct("logp", (-F.size("ending")).alias("shorter"), "ending")).alias("best")
    known = cut_lineage(steps.filter(F.col("token") == END).select("context", F.array("token").alias("ending"), F.col("step").alias("logp")))
    while True:
        before = known.select(F.col("context").alias("token"), "ending", "logp")
        longer = steps.join(before, "token").select("context", F.concat(F.array("token"), "ending").alias("ending"), (F.col("step") + F.col("logp")).alias("logp"))
        better = longer.unionByName(known).groupBy("context").agg(likeliest).select("context", "best.ending", "best.logp")
        better = cut_lineage(better)
        changed = better.join(known.select("context", F.col("logp").alias("_logp")), "context", "left").filter("_logp IS NULL OR logp > _logp")
        if changed.isEmpty():
            return known
        known = better


def beam_search(prompts: DataFrame, table: DataFrame, width: int = 4, alpha: float = 0.6, max_len: int = 24,
                linked: DataFrame | None = None, checkpoint_every: int = 4) -> DataFrame:
    """Best continuation of every prompt: prompt_id, completion, score (log-probability / length penalty).

    ``prompts`` has prompt_id and prompt (cleaned text).  Decoding starts after
    ``<sep>``; when ``linked`` is given, the first word's context is the
    prompt's last word linked across the separator, if that context was seen.
    A continuation depends on that start context alone, so each distinct one is
    searched once and its result joined to its prompts.

    Every completion is a finished line.  Beams can go round in circles, so those still open
    after ``max_len`` words, the length of the longest known line, take the likeliest way to the end from there.
    """
    table = line_ends(table)
    model = pruned(table, width)
    if linked is not None:
        model = model.unionByName(pruned(linked, width))
    model = cut_lineage(model.select(F.col("context").alias("_ctx"), "token", F.col("logp").alias("_lp")))
    prompts = cut_lineage(prompts.select("prompt_id", "prompt"))
    contexts = model.select(F.col("_ctx").alias("context")).distinct()
    start = prompts.select("prompt_id", F.concat(F.lit(LINK), F.try_element_at(words(F.col("prompt")), F.lit(-1))).alias("lc"))
    start = start.join(contexts.withColumnRenamed("context", "lc").withColumn("_seen", F.lit(True)), "lc", "left")
    starts = cut_lineage(start.select("prompt_id", F.when(F.col("_seen"), F.col("lc")).otherwise(F.lit(SEP)).alias("start")))
    alive = starts.select("start").distinct().select("start", F.col("start").alias("last"), F.array().cast("array<string>").alias("seq"),
                                                     F.lit(0.0).alias("logp"))
    finished = None
    cached: list[DataFrame] = []
    best = Window.partitionBy("start").orderBy(F.col("logp").desc(), F.col("seq"))
    for step in range(1, max_len + 1):
        children = alive.join(model, F.col("last") == F.col("_ctx")).select(
            "start", F.col("token").alias("last"), F.concat("seq", F.array("token")).alias("seq"),
            (F.col("logp") + F.col("_lp")).alias("logp"))
        top = children.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= width).drop("_r")
        last_step = step == max_len
        if step % checkpoint_every == 0 or last_step:
            top = cut_lineage(top)
        else:
            top = top.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(top)
        done = top.filter(F.col("last") == END)
        finished = done if finished is None else finished.unionByName(done)
        alive = top.filter(F.col("last") != END)
        if step % checkpoint_every == 0:
            finished = cut_lineage(finished)
            for df in cached:
                df.unpersist()
            cached = []
            if alive.isEmpty():
                break
    if finished is None:
        finished = alive.limit(0)
    if not alive.isEmpty():
        endings = best_endings(table).select(F.col("context").alias("last"), "ending", F.col("logp").alias("_end"))
        finished = finished.unionByName(alive.join(endings, "last").select("start", F.lit(END).alias("last"), F.concat("seq", "ending").alias("seq"), (F.col("logp") + F.col("_end")).alias("logp")))
    cands = finished.withColumn("seq", F.slice("seq", 1, F.size("seq") - 1))
    scored = cands.withColumn("score", F.col("logp") / length_penalty(F.size("seq").cast("double"), alpha))
    pick = Window.partitionBy("start").orderBy(F.col("score").desc(), F.col("seq"))
    chosen = scored.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1)
    out = starts.join(chosen, "start", "left")
    return out.select("prompt_id", F.coalesce(F.array_join("seq", " "), F.lit("")).alias("completion"), "score")
