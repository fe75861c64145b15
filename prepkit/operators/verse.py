"""Verse corpus cleaning: boilerplate removal, numbered lines, verse filter, normalisation, pairs.

Order is data: every line carries (book_id, line_no) from a ``posexplode`` of
its book.  Adjacent lines are paired by one aggregate keyed on (book_id,
line_no), which hash-partitions on both keys, so even a book holding a large
share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.hashing import tuple_slot

START_MARKER = "=== START OF VERSE TEXT ==="
END_MARKER = "=== END OF VERSE TEXT ==="

# Characters Python's str.strip() removes: ASCII white space, separators 0x1c-0x1f and Unicode spaces.
UNICODE_WHITESPACE = "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
# Ends trimmed from a book body: spaces, tabs, CR and LF.
BODY_EDGES = "[ \\t\\r\\n]"

MAX_VERSE_CHARS = 49
TRAIN_SHARDS = 90
SHARDS = 100


def _quoted(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def select_books(books: DataFrame, manifest: DataFrame) -> DataFrame:
    """Books listed in the manifest, once each, with the smallest toskip (else 0) and title."""
    listed = manifest.groupBy("book_id").agg(
        F.coalesce(F.min("toskip"), F.lit(0)).cast("int").alias("toskip"), F.min("title").alias("title"))
    return books.select("book_id", "text").join(listed, "book_id").select("book_id", "title", "toskip", "text")


def strip_boilerplate(text: Column, start: str = START_MARKER, end: str = END_MARKER) -> Column:
    """The part after the first line equal to ``start`` and before the next line equal to ``end``.

    A missing marker means the beginning or the end of the text; the result is
    trimmed of spaces, tabs, CR and LF at both ends.
    """
    start_line = f"(?:^|\\n){_quoted(start)}\\r?(?:\\n|$)"
    end_line = f"(?:^|\\n){_quoted(end)}\\r?(?:\\n|$)"
    after = F.when(text.rlike(start_line), F.regexp_extract(text, f"(?s){start_line}(.*)", 1)).otherwise(text)
    before = F.when(after.rlike(end_line), F.regexp_extract(after, f"(?s)^(.*?){end_line}", 1)).otherwise(after)
    return F.regexp_replace(before, f"^{BODY_EDGES}+|{BODY_EDGES}+$", "")


def numbered_lines(books: DataFrame, body: str = "body", skip: str = "toskip") -> DataFrame:
    """Lines of each body from line_no 0 (LF split, one trailing CR removed), the first ``skip`` dropped."""
    exploded = books.select("book_id", skip, F.posexplode(F.split(F.col(body), "\n", -1)).alias("_pos", "_line"))
    return exploded.filter(F.col("_pos") >= F.col(skip)).select(
        "book_id", F.col("_pos").cast("int").alias("line_no"), F.regexp_replace("_line", r"\r\z", "").alias("line"))


def is_verse(line: Column) -> Column:
    """1 to 49 characters, no ASCII digit, and different from its upper-cased form."""
    n = F.length(line)
    return (n >= 1) & (n <= MAX_VERSE_CHARS) & ~line.rlike("[0-9]") & (F.upper(line) != line)


def normalize_verse(line: Column) -> Column:
    """Strip, lower-case, and turn each run outside a-z, apostrophe and hyphen into one space."""
    stripped = F.regexp_replace(line, f"^{UNICODE_WHITESPACE}+|{UNICODE_WHITESPACE}+$", "")
    return F.regexp_replace(F.lower(stripped), "[^a-z'-]+", " ")


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """book_id, line_no, cleaned: normalised verse lines, other lines empty."""
    return lines.select("book_id", "line_no",
                        F.when(is_verse(F.col("line")), normalize_verse(F.col("line"))).otherwise(F.lit(""))
                        .alias("cleaned"))


def adjacent_pairs(cleaned: DataFrame, book: str = "book_id") -> DataFrame:
    """(previous, current) stripped texts of consecutive non-empty lines of the same ``book``.

    Each non-empty line is emitted twice, as the target at its own line_no and
    as the input at line_no + 1; one aggregate on (book_id, line_no) then
    meets both halves of every pair.  The cleaning runs once, the shuffle is
    hash-partitioned on both keys, and a missing half (an empty line) leaves
    no pair.
    """
    present = cleaned.select(book, "line_no", F.trim(F.col("cleaned")).alias("text")).filter(F.col("text") != "")
    roles = present.select(book, F.explode(F.array(
        F.struct(F.col("line_no").alias("line_no"), F.lit(False).alias("is_input"), F.col("text").alias("text")),
        F.struct((F.col("line_no") + 1).alias("line_no"), F.lit(True).alias("is_input"), F.col("text").alias("text")),
    )).alias("r")).select(book, "r.line_no", "r.is_input", "r.text")
    met = roles.groupBy(book, "line_no").agg(
        F.max(F.when(F.col("is_input"), F.col("text"))).alias("inputs"),
        F.max(F.when(~F.col("is_input"), F.col("text"))).alias("targets"))
    return met.filter(F.col("inputs").isNotNull() & F.col("targets").isNotNull()).select(
        book, "line_no", "inputs", "targets")


def shard_of(book_id: Column, line_no: Column) -> Column:
    """Shard in [0, 100) of a pair, salted so it is independent of other splits."""
    return tuple_slot("line_pair_shard", SHARDS, book_id, line_no).cast("int")


def with_shards(pairs: DataFrame) -> DataFrame:
    shard = shard_of(F.col("book_id"), F.col("line_no"))
    return pairs.withColumn("shard", shard).withColumn(
        "split", F.when(F.col("shard") < TRAIN_SHARDS, F.lit("train")).otherwise(F.lit("eval")))


def normalize_prompt(line: Column) -> Column:
    """Lower-case, then delete every character other than a-z, space, apostrophe and hyphen."""
    return F.regexp_replace(F.lower(line), "[^a-z' -]", "")
