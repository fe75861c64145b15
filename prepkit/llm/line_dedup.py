"""Repeated passages removed line by line, wherever in the corpus they stand first.

Every three consecutive lines form a window.  A window that occurred before, in an
earlier document or further up, marks its lines, and the marked stretches go.  All
steps are DataFrame operations: windows are hashed where they are read, only hashes
and positions are shuffled to find repeats, and texts move once, to meet their cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.storage import stored

LINES = "split(text, '\\n', -1)"
# Lines with text, trimmed, each with its place among all lines.
FILLED = f"filter(transform({LINES}, (line, i) -> struct(i AS at, trim(BOTH ' \\t\\r' FROM line) AS line)), l -> l.line != '')"
# One entry for each three consecutive lines with text: first and last place, and 128 bits of hash.
WINDOWS = """transform(sequence(0, size(filled) - 3), i -> struct(
    filled[i].at AS first, filled[i + 2].at AS last,
    xxhash64(filled[i].line, filled[i + 1].line, filled[i + 2].line) AS hash_a,
    xxhash64(filled[i + 2].line, 3, filled[i + 1].line, filled[i].line) AS hash_b))"""
# A text of one or two such lines is one window if it has so many characters, which make it a passage.
LEAST_CHARACTERS = 100
CHARACTERS = "aggregate(filled, 0, (n, l) -> n + length(l.line))"
WHOLE = """array(struct(filled[0].at AS first, element_at(filled, -1).at AS last,
    xxhash64(size(filled), filled.line) AS hash_a, xxhash64(reverse(filled.line), size(filled)) AS hash_b))"""
# Lines before, between and after the cut stretches.
KEPT = f"""flatten(transform(sequence(0, size(cuts)), i -> slice({LINES},
    IF(i = 0, 0, cuts[i - 1].last + 1) + 1,
    IF(i = size(cuts), size({LINES}), cuts[i].first) - IF(i = 0, 0, cuts[i - 1].last + 1))))"""


def repeated_stretches(docs: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """(doc_id, text_hash, first, last): stretches of lines whose windows all occurred before.

    Places count from 0 among the lines of a text.  "Before" is the order of doc_id,
    then text hash, then place, so the first occurrence of a window is never marked.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("doc_id IS NOT NULL")
    windows = stored(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(f"{FILLED} AS filled"))
                     .filter((F.size("filled") >= 3) | (F.size("filled") > 0) & (F.expr(CHARACTERS) >= least_characters))
                     .select("doc_id", "text_hash", F.expr(f"inline(IF(size(filled) >= 3, {WINDOWS}, {WHOLE}))")), "line-windows")
    place = F.struct("doc_id", "text_hash", "first")
    origins = windows.groupBy("hash_a", "hash_b").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).filter("latest > origin")
    later = windows.join(origins.drop("latest"), ["hash_a", "hash_b"]).filter(place > F.col("origin"))
    own = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (later.select("doc_id", "text_hash", "first", "last").distinct().withColumn("starts", starts)
            .withColumn("stretch", F.sum("starts").over(own)).groupBy("doc_id", "text_hash", "stretch")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch"))


def without_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with repeated stretches of lines cut from ``text``, and ``removed_lines`` added.

    No row goes: a text made up of earlier passages becomes empty.  Texts of fewer
    than three filled lines go if all of an earlier text is the same and has at least
    ``least_characters`` characters; 0 takes all of them.  Null texts and the texts of rows without an id stay.  Rows that repeat both id and text count as one document.
    Blank lines are skipped when windows are formed, and go when they lie in a cut.
    """
    cuts = (repeated_stretches(docs, least_characters).groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts")))
    cut = cuts.select(F.col("doc_id").alias("cut_id"), "text_hash", "cuts")
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.col("text").cast("string").alias("text"))
    met = row.join(cut, (F.col("own_id") == F.col("cut_id")) & (F.xxhash64(row["text"]) == F.col("text_hash")), "left")
    removed = F.expr("coalesce(aggregate(cuts, 0, (n, c) -> n + c.last - c.first + 1), 0)")
    text = F.expr(f"IF(cuts IS NULL, text, array_join({KEPT}, '\\n'))")
    met = met.select("row", text.alias("kept_text"), removed.alias("removed"))
    return met.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                      F.col("removed").alias("removed_lines"))
