"""Verse corpus jobs: selected books to cleaned, numbered lines and sharded pairs of adjacent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import ordering
from prepkit.operators import verse as vs
from prepkit.session import cut_lineage, job_dir, table
from prepkit.sources.files import numbered_lines


def select_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books named in the manifest, once each, with skip count and title."""
    return vs.select_books(table(spark, data_dir, "poetry_books"), table(spark, data_dir, "corpus_manifest"))


def strip_boilerplate(spark: SparkSession, data_dir: str, start: str = vs.START_MARKER,
                      end: str = vs.END_MARKER) -> DataFrame:
    """Each book's text between its licence header and footer markers, trimmed."""
    return table(spark, data_dir, "poetry_books").select(
        "book_id", vs.strip_boilerplate(F.col("text"), start, end).alias("body"))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines (from 0) of each selected book's body, its first toskip lines dropped."""
    books = select_corpus(spark, data_dir).withColumn("body", vs.strip_boilerplate(F.col("text")))
    return vs.numbered_lines(books)


def filter_verse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line in place, blanked unless it looks like verse, with the kept flag."""
    lines = split_lines(spark, data_dir)
    kept = vs.is_verse(F.col("line"))
    return lines.select("book_id", "line_no", F.when(kept, F.col("line")).otherwise(F.lit("")).alias("line"),
                        kept.alias("kept"))


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines normalised to lower-case words of letters, apostrophes and hyphens."""
    return vs.cleaned_lines(split_lines(spark, data_dir))


def adjacent_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty cleaned line paired with the non-empty line before it in the same book."""
    return vs.adjacent_pairs(normalize_lines(spark, data_dir))


def kept_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running start and end count of kept lines per selected book, books in ascending id."""
    kept = filter_verse_lines(spark, data_dir).groupBy("book_id").agg(
        F.count(F.when(F.col("kept"), F.lit(1))).alias("kept"))
    books = select_corpus(spark, data_dir).select("book_id").join(kept, "book_id", "left") \
        .select("book_id", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"))
    ranged = ordering.with_running_total(books, [F.col("book_id")], "kept", "start_line")
    return ranged.select("book_id", "kept", "start_line", (F.col("start_line") + F.col("kept")).alias("end_line"))


def shard_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (0-99, by a salted stable hash) and split (train below 90) of every pair."""
    return vs.with_shards(adjacent_line_pairs(spark, data_dir)).select("book_id", "line_no", "shard", "split")


def line_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.with_shards(adjacent_line_pairs(spark, data_dir)).select(
        "book_id", "line_no", "inputs", "targets", "shard", "split")


def write_parallel_text(pairs: DataFrame, path: str, shard: tuple[str, ...] = ("shard",), order: tuple[str, ...] = ("book_id", "line_no")) -> str:
    """Write inputs and targets as two text datasets, line-aligned within each shard.

    Rows are put in order over all tasks, so a large shard is written by several; its
    order is that of the part numbers.  The ordered rows are stored first, so that both
    writes, and any repeated task, see the same rows in the same parts.
    """
    staged = cut_lineage(pairs.repartitionByRange(*shard, *order).sortWithinPartitions(*shard, *order))
    for side in ("inputs", "targets"):
        staged.select(*shard, F.col(side).alias("value")).write.partitionBy(*shard).option("lineSep", "\n").text(f"{path}/{side}")
    return path


def read_parallel_text(spark: SparkSession, path: str, shard: tuple[str, ...] = ("shard",)) -> DataFrame:
    """The shard columns, k (1-based line within the shard), inputs and targets from the two aligned datasets."""
    sides = [numbered_lines(spark, f"{path}/{side}", within=shard).select(*shard, F.col("line_no").alias("k"), F.col("line").alias(side))
             for side in ("inputs", "targets")]
    return sides[0].join(sides[1], [*shard, "k"])


def write_corpus_text(cleaned: DataFrame, path: str) -> str:
    """The cleaned corpus as text files in the order of book and line, with a blank line after each book."""
    (cleaned.select("book_id", "line_no", "cleaned")
     .unionByName(cleaned.groupBy("book_id").agg((F.max("line_no") + 1).alias("line_no"))
                  .withColumn("cleaned", F.lit("")))
     .repartitionByRange("book_id", "line_no").sortWithinPartitions("book_id", "line_no")
     .select(F.col("cleaned").alias("value")).write.text(path))
    return path


def line_pair_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cleaned, sharded pairs of adjacent verse lines; writes the parallel text and the cleaned corpus."""
    base = output or job_dir(spark, "line_pair_dataset")
    cleaned = cut_lineage(normalize_lines(spark, data_dir))
    pairs = cut_lineage(vs.with_shards(vs.adjacent_pairs(cleaned)).select(
        "book_id", "line_no", "inputs", "targets", "shard", "split"))
    write_parallel_text(pairs, f"{base}/pairs")
    write_corpus_text(cleaned, f"{base}/corpus")
    return pairs


def write_parallel_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs written as two line-aligned text datasets per shard, then read back."""
    path = job_dir(spark, "parallel_corpus")
    write_parallel_text(line_pair_rows(spark, data_dir), path)
    return read_parallel_text(spark, path).select("shard", "k", "inputs", "targets")


# ASCII white space other than LF.
LINE_EDGES = " \t\r\v\f"


def text_file_pairs(spark: SparkSession, text: str, output: str | None = None) -> DataFrame:
    """Pairs of neighbouring lines of plain text files, in the files' own order: line_no, inputs, targets.

    ``text`` is a path or glob.  Lines are stripped of ASCII white space at both ends, and
    an empty line parts its neighbours.  Writes inputs and targets as two line-aligned text datasets.
    """
    lines = numbered_lines(spark, text).select("path", "line_no", F.btrim("line", F.lit(LINE_EDGES)).alias("cleaned"))
    pairs = cut_lineage(vs.adjacent_pairs(lines, "path"))
    write_parallel_text(pairs, output or job_dir(spark, "text_file_pairs"), shard=(), order=("path", "line_no"))
    return pairs.select("line_no", "inputs", "targets")


def every_nth_line(spark: SparkSession, data_dir: str, n: int = 2, r: int = 1) -> DataFrame:
    """Prompt lines with line_no mod n = r (by default the odd-numbered lines)."""
    prompts = table(spark, data_dir, "verse_prompts")
    return prompts.filter(F.pmod(F.col("line_no"), F.lit(n)) == r).select("prompt_id", "set_name", "line_no", "line")


def normalize_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected prompt lines lower-cased with every character outside a-z, space, ' and - deleted."""
    return every_nth_line(spark, data_dir).select("prompt_id", vs.normalize_prompt(F.col("line")).alias("prompt"))
